"""Properties that hold between jobs over the same staging tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starling import jobs


def test_enrollment_views_agree_on_totals(spark, sf001):
    by_grade = jobs.vw_enrollment(spark, sf001).agg(F.sum("enrolled")).first()[0]
    by_school = jobs.vw_enrollment_by_school(spark, sf001).agg(F.sum("total_enrolled")).first()[0]
    summary = jobs.vw_operations_summary(spark, sf001).agg(F.sum("total_enrolled")).first()[0]
    assert by_grade == by_school == summary


def test_flagged_rows_match_failure_counts(spark, sf001):
    checks = {r.check_name: r.fail_count for r in jobs.vw_dq_checks(spark, sf001).collect()}
    assert jobs.flagged_attendance_rate(spark, sf001).count() == checks["Attendance rate 0-100"]
    assert jobs.flagged_negative_enrollment(spark, sf001).count() == checks[
        "Enrollment non-negative"]
    assert jobs.flagged_negative_fte(spark, sf001).count() == checks["Staffing FTE non-negative"]


def test_subgroup_toggle_partitions_the_view(spark, sf001):
    from starling.plans import reports
    view = jobs.vw_staffing(spark, sf001)
    totals = reports.subgroup_toggle(view, True).count()
    details = reports.subgroup_toggle(view, False).count()
    assert totals + details == view.count() and totals > 0 and details > 0


def test_unpivot_is_fifteen_rows_per_staging_row(spark, sf001):
    assert jobs.unpivot_grades(spark, sf001).count() == 15 * jobs.staging(
        spark, sf001).enrollment.count()


def test_approximations_stay_within_bounds(spark, sf001):
    from starling.functions.cleaning import parse_year
    att = jobs.staging(spark, sf001).attendance
    exact = {r.y: r.n for r in att.select(parse_year("SY").alias("y"), "ORG_CODE")
             .where(F.col("y").isNotNull()).groupBy("y")
             .agg(F.count_distinct("ORG_CODE").alias("n")).collect()}
    approx = {r.school_year: r.approx_orgs
              for r in jobs.approx_schools_per_year(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for y, n in exact.items():
        assert abs(approx[y] - n) <= 0.05 * n


def test_quartiles_have_exact_ranks(spark, sf001):
    rows = (jobs.vw_attendance(spark, sf001)
            .where((F.col("student_group") == "All Students") & (F.col("org_type") == "School")
                   & F.col("attend_rate").isNotNull())
            .select("school_year", "attend_rate").collect())
    by_year: dict[int, list] = {}
    for r in rows:
        by_year.setdefault(r.school_year, []).append(r.attend_rate)
    got = {r.school_year: r for r in jobs.attendance_rate_quantiles(spark, sf001).collect()}
    assert got.keys() == by_year.keys()
    for y, vals in by_year.items():
        vals.sort()
        n = len(vals)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            v = got[y][col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_forecast_extends_a_straight_history(spark, sf001):
    out = jobs.enrollment_forecast(spark, sf001)
    by_school = jobs.vw_enrollment_by_school(spark, sf001)
    assert out.count() == by_school.select("org_code").distinct().count()
    assert out.where(F.col("forecast_year") != F.col("last_year") + 1).count() == 0
    assert out.where(F.col("forecast_enrolled") < 0).count() == 0


def test_snapshot_diff_counts_the_current_views(spark, sf001):
    out = {r.view_name: r for r in jobs.view_snapshot_diff(spark, sf001).collect()}
    assert len(out) == 10
    for name in ("vw_enrollment", "vw_attendance", "vw_operations_summary", "vw_dq_checks"):
        assert out[name].after_rows == getattr(jobs, name)(spark, sf001).count()
    assert out["vw_dq_checks"].before_rows == out["vw_dq_checks"].after_rows == 7
    for r in out.values():
        assert r.after_rows - r.before_rows == r.added_rows - r.removed_rows or r.changed_keys > 0


def _profile_by_parts(spark, folder):
    from starling.operators.profile import distinct_values
    from starling.plans import profiling
    st = jobs.staging(spark, folder)
    rows = [("row_count", r.table_name, None, str(r.row_count))
            for r in profiling.staging_row_counts(spark, st).collect()]
    rows += [("district_code", r.src, "DIST_CODE", r.DIST_CODE)
             for r in profiling.distinct_district_codes(st).collect()]
    rows += [("rows_per_year", r.src, r.SY, str(r.n)) for r in profiling.rows_per_year(st).collect()]
    for src, fn, col in [("enrollment", profiling.uncastable_total_cnt, "TOTAL_CNT"),
                         ("staffing", profiling.uncastable_fte_total, "FTE_TOTAL"),
                         ("attendance", profiling.uncastable_attend_rate, "ATTEND_RATE"),
                         ("expenditures", profiling.uncastable_ind_value, "IND_VALUE")]:
        rows += [("uncastable", src, col, r[0]) for r in fn(st).collect()]
    rows += [("domain", "attendance", "STU_GRP", r[0])
             for r in distinct_values(st.attendance, "STU_GRP", ordered=False).collect()]
    rows += [("domain", "staffing", "JOBCLASS_CAT", r[0])
             for r in distinct_values(st.staffing, "JOBCLASS_CAT", ordered=False).collect()]
    return rows


def test_profile_in_one_pass_equals_the_separate_profiles(spark, sf001, odd):
    for folder in (sf001, odd):
        got = [tuple(r) for r in jobs.staging_profile(spark, folder).collect()]
        previews = [r for r in got if r[0] == "preview"]
        rest = sorted((r for r in got if r[0] != "preview"), key=repr)
        assert rest == sorted(_profile_by_parts(spark, folder), key=repr)
        per_table = {}
        for r in previews:
            per_table[r[1]] = per_table.get(r[1], 0) + 1
        counts = {r[1]: int(r[3]) for r in got if r[0] == "row_count"}
        assert per_table == {s: min(5, n) for s, n in counts.items() if n > 0}
