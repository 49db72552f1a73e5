"""Physical plans: no shuffle in fact loads, no Python evaluation, pruned scans."""

from __future__ import annotations

import re

import pytest

from starling import jobs
from starling.plans import model, refresh


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> list[str]:
    return [line for line in plan.split("\n")
            if re.search(r"\bExchange (hashpartitioning|rangepartitioning|SinglePartition|"
                         r"RoundRobinPartitioning)", line)]


@pytest.fixture(scope="module")
def stored(spark, sf001):
    w = jobs.warehouse(spark, sf001)
    sizes = {name: w.table(name).count() for name in model.DIMENSIONS}
    return jobs.staging(spark, sf001), w.dimensions(refresh._broadcastable(sizes))


@pytest.mark.parametrize("fact", ["enrollment", "attendance", "staffing", "expenditures"])
def test_fact_loads_do_not_shuffle(stored, fact):
    st, dims = stored
    df = getattr(model, f"fact_{fact}")(st.table(fact), dims)
    plan = executed(df)
    assert shuffles(plan) == []
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", ["vw_operations_summary", "vw_dq_checks", "constraint_gate",
                                  "attendance_anomalies", "enrollment_forecast", "forecast_backtest",
                                  "latest_revision_staging", "staging_profile",
                                  "org_code_repair", "chronic_absence_by_group"])
def test_no_python_in_plans(spark, sf001, name):
    plan = executed(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    st = jobs.staging(spark, sf001)
    plan = executed(model.dim_date(st))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {"struct<SY:string>"}


def test_year_filter_prunes_fact_partitions(spark, sf001):
    from starling.plans import reports, views
    w = jobs.warehouse(spark, sf001)
    plan = executed(reports.school_breakdown(views.vw_operations_summary(w), year=2024))
    assert "dynamicpruningexpression" in plan


def test_profile_reads_each_staging_table_once_besides_the_preview(spark, sf001):
    plan = executed(jobs.staging_profile(spark, sf001))
    scans = re.findall(r"FileScan parquet .*?Location: [^\[]*\[([^\]]*)\]", plan)
    for table in ("stg_enrollment", "stg_attendance", "stg_staffing", "stg_expenditures"):
        assert sum(1 for s in scans if table in s) == 2, table


def test_held_out_trend_is_one_aggregation(spark):
    from starling.operators.stats import trend_without_last
    df = spark.createDataFrame([("a", 2019, 5), ("a", 2020, 7), ("b", 2020, 1)],
                               "g string, x int, y int")
    plan = executed(trend_without_last(df, ["g"], "x", "y"))
    assert len(shuffles(plan)) == 1
    assert "Join" not in plan
