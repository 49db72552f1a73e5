"""Reports, analyses and constraint reports against results worked out by hand.

All organizations and figures are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starling.operators.diff import stored_export_diff
from starling.plans import constraints, quality, refresh, reports, views
from starling.plans.model import Warehouse
from starling.sources.storage import latest_build, new_run_id, work_dir
from tests.builders import staging

OAK = {"ORG_CODE": "00010010", "ORG_NAME": "Oak", "ORG_TYPE": "School", "DIST_CODE": "00010000",
       "DIST_NAME": "Riverton"}
ELM = {**OAK, "ORG_CODE": "00010020", "ORG_NAME": "Elm"}
ALL = {**OAK, "ORG_CODE": "00010000", "ORG_NAME": "Riverton", "ORG_TYPE": "District"}
RATE = {"STU_GRP": "All Students", "ATTEND_PERIOD": "End of Year"}
SPENT = {"DIST_CODE": "00010000", "DIST_NAME": "Riverton", "IND_CAT": "Per Pupil",
         "IND_VALUE_TYPE": "Amount"}


@pytest.fixture(scope="module")
def st(spark):
    return staging(
        spark,
        enrollment=[{"SY": "2023", **OAK, "K_CNT": "90"}, {"SY": "2024", **OAK, "K_CNT": "100"},
                    {"SY": "2024", **ELM, "K_CNT": "1,100", "G1_CNT": "20"},
                    {"SY": "2024", **ALL, "K_CNT": "1,220"}],
        attendance=[{"SY": "2024", **OAK, **RATE, "ATTEND_RATE": "90%", "PCT_CHRON_ABS_10": "101.5%"},
                    {"SY": "2022", **ELM, **RATE, "ATTEND_RATE": "80%"},
                    {"SY": "2024", **OAK, **RATE, "STU_GRP": "Female", "ATTEND_RATE": "91%"}],
        staffing=[{"SY": "2024", **OAK, "JOBCLASS_CAT": "Teachers", "JOBCLASS": "All", "FTE_TOTAL": "5"}],
        expenditures=[{"SY": "2023", **SPENT, "IND_SUBCAT": "Total Expenditures", "IND_VALUE": "0"},
                      {"SY": "2023", **SPENT, "IND_SUBCAT": "Teachers", "IND_VALUE": "1,000.50"},
                      {"SY": "2023", **SPENT, "IND_SUBCAT": "Teachers", "IND_VALUE": "9.50"},
                      {"SY": "2022", **SPENT, "IND_SUBCAT": "Teachers", "IND_VALUE": "7"}])


@pytest.fixture(scope="module")
def w(spark, st):
    return Warehouse.derive(spark, st)


def test_breakdowns(w):
    summary = views.vw_operations_summary(w)
    for year in (None, 2024):
        rows = reports.school_breakdown(summary, year).collect()
        assert [(r.school_name, r.total_enrolled) for r in rows] == [("Elm", 1120), ("Oak", 100)]
    spent = reports.spending_breakdown(views.vw_expenditures(w), 2023).collect()
    assert [(r.subcategory, r.value) for r in spent] == [("Teachers", Decimal("1010.00"))]
    trend = reports.per_pupil_trend(views.vw_expenditures(w)).collect()
    assert [tuple(r) for r in trend] == [(2023, "Riverton", Decimal("0.00"))]
    kpi = reports.operations_kpi_trend(summary).collect()
    assert [(r.school_year, r.org_code, r.total_enrolled) for r in kpi] == [(2024, "00010000", 1220)]


def test_subgroups_and_totals_share_the_rows(w):
    view = views.vw_attendance(w)
    assert reports.subgroup_toggle(view, True).count() == 2
    assert [r.student_group for r in reports.subgroup_toggle(view, False).collect()] == ["Female"]


def test_flagged_absence_and_spending(w):
    assert {tuple(r) for r in quality.flagged_absence_and_spending(w).collect()} == {
        ("Chronic absence out of range", "Oak", 2024, "101.50"),
        ("Per-pupil spend not positive", "Riverton", 2023, "0.00")}


def test_export_diff_counts_copies(spark):
    old, new, older = (dt.datetime(2025, m, 1) for m in (2, 3, 1))
    rows = [("v", old, ["a", None], ["1"]), ("v", old, ["a", None], ["1"]), ("v", old, ["b", "x"], ["2"]),
            ("v", old, ["c", "x"], ["3"]), ("v", new, ["a", None], ["1"]), ("v", new, ["b", "x"], ["9"]),
            ("v", new, ["d", "x"], [None]), ("gone", old, ["z"], []), ("v", older, ["q"], ["1"])]
    exports = spark.createDataFrame(rows, "view_name string, exported_at timestamp_ntz, "
                                          "labels array<string>, measures array<string>")
    assert {tuple(r) for r in stored_export_diff(exports).collect()} == {
        ("v", 1, 2, 1, 1), ("gone", 0, 1, 0, 0)}
    first = stored_export_diff(exports.where(F.col("exported_at") == older)).collect()
    assert [tuple(r) for r in first] == [("v", 1, 0, 0, 0)]


def test_constraint_reports_count_violations(spark, st, w):
    twice = w.dim_school.union(w.dim_school.limit(1))
    lost = w.fact_enrollment.withColumn("school_key", F.lit(999))
    blank = w.dim_date.withColumn("sy_label", F.lit(None).cast("string"))
    broken = Warehouse(**{**w.__dict__, "dim_school": twice, "fact_enrollment": lost, "dim_date": blank})
    one = lambda df, **k: next(r.violations for r in df.collect()
                               if all(r[c] == v for c, v in k.items()))
    years, facts = w.dim_date.count(), w.fact_enrollment.count()
    assert one(constraints.validate_not_null(broken), column_name="sy_label") == years
    assert one(constraints.validate_unique(broken), table_name="dim.school") == 1
    assert one(constraints.validate_primary_key(broken), table_name="dim.school") == 1
    assert one(constraints.validate_foreign_key(broken), fact_table="fact.enrollment",
               key_column="school_key") == facts


def test_a_refused_build_can_be_inspected(spark):
    bad = staging(spark, enrollment=[{"SY": "2024", **OAK, "ORG_NAME": "O" * 201, "K_CNT": "5"}])
    root = work_dir(spark, "tests", "refused", new_run_id())
    with pytest.raises(refresh.BuildRejected):
        refresh.full_refresh(spark, bad, root)
    assert latest_build(spark, root) is None
    seen = Warehouse.load(spark, latest_build(spark, root, shelf="written"))
    wide = constraints.validate_max_length(bad, seen).where("violations > 0").collect()
    assert ("dim.school", "org_name", 200, 1) in {tuple(r) for r in wide}


FILES = ("file_name string, subject string, school_year string, revision int, "
         "extracted_at timestamp_ntz, line_count bigint")


def test_incremental_refresh_waits_for_staged_rows_and_mends_a_broken_step(spark):
    day = dt.datetime(2024, 9, 1, 12)
    log = spark.createDataFrame([("e1", "enrollment", "2024", 1, day, 2),
                                 ("e2", "enrollment", "2024", 1, day, 2)], FILES)
    first = {"SY": "2024", **OAK, "K_CNT": "5", "SOURCE_FILE": "e1"}
    root = work_dir(spark, "tests", "ahead", new_run_id())
    spark.range(3).write.parquet(f"{root}/facts/fact.enrollment/batch=1")  # left by a stopped run
    refresh.incremental_refresh(spark, staging(spark, enrollment=[first]), log, root, batches=1)
    both = staging(spark, enrollment=[first, {**first, **ELM, "SOURCE_FILE": "e2"}])
    got = {r.obj: r.rows for r in refresh.incremental_refresh(spark, both, log, root, batches=1).collect()}
    assert (got["fact.enrollment"], got["dim.school"]) == (2, 2)
    wrong = staging(spark, enrollment=[{**first, "ORG_CODE": "3", "ORG_NAME": "O" * 201,
                                        "SOURCE_FILE": "e3"}])
    more = both.enrollment.union(wrong.enrollment)
    with pytest.raises(refresh.BuildRejected):
        refresh.incremental_refresh(spark, type(both)(more, both.attendance, both.staffing,
                                                      both.expenditures), log, root, batches=1)
    assert refresh.load_incremental(spark, root).dim_school.count() == 2
