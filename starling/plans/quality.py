"""Data-quality views: reconciliation, coverage, named checks, flagged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.profile import row_counts
from starling.operators.quality import DistinctRule, ReferenceRule, RowRule, evaluate_rules
from starling.plans.model import TOTAL_EXPENDITURES, Warehouse
from starling.sources.staging import SUBJECTS, Staging


def vw_dq_rowcounts(spark: SparkSession, staging: Staging, w: Warehouse) -> DataFrame:
    """Staging rows beside fact rows per subject; no verdict.

    Enrollment grows through the grade unpivot; the others should match.
    """
    before = row_counts(spark, staging.items(), "subject", "staging_rows")
    after = row_counts(spark, [(s, w.table(f"fact.{s}")) for s in SUBJECTS], "subject", "fact_rows")
    return before.join(after, "subject").select("subject", "staging_rows", "fact_rows")


def vw_dq_coverage(spark: SparkSession, w: Warehouse) -> DataFrame:
    """First and last school year and distinct years per fact; empty gives NULL, NULL, 0."""
    years = w.dim_date.select("date_key", "school_year")
    parts = [w.table(f"fact.{s}").select("date_key").join(years, "date_key")
             .agg(F.min("school_year").alias("first_year"),
                  F.max("school_year").alias("last_year"),
                  F.count_distinct("school_year").cast("long").alias("years_covered"))
             .select(F.lit(s).alias("subject"), "first_year", "last_year", "years_covered")
             for s in SUBJECTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def seven_rules():
    """The named validation rules of the quality page, in page order."""
    return [
        RowRule("Enrollment non-negative", "fact.enrollment", F.col("enrolled") < 0),
        RowRule("Attendance rate 0-100", "fact.attendance",
                (F.col("attend_rate") < 0) | (F.col("attend_rate") > 100)),
        RowRule("Chronic absence 0-100", "fact.attendance",
                (F.col("pct_chronic_abs_10") < 0) | (F.col("pct_chronic_abs_10") > 100)),
        RowRule("Staffing FTE non-negative", "fact.staffing", F.col("fte_total") < 0),
        RowRule("Per-pupil spend positive", "fact.expenditures",
                (F.col("ind_subcat") == F.lit(TOTAL_EXPENDITURES)) & (F.col("ind_value") <= 0)),
        ReferenceRule("Enrollment school FK valid", "fact.enrollment", "school_key",
                      "dim.school", "school_key"),
        DistinctRule("School codes unique", "dim.school", "org_code"),
    ]


def vw_dq_checks(spark: SparkSession, w: Warehouse, rules=None) -> DataFrame:
    """(check_name, fail_count, pass_fail): one row per rule, even on empty tables."""
    return evaluate_rules(spark, dict(w.tables()), rules if rules is not None else seven_rules())


def check(spark: SparkSession, w: Warehouse, name: str) -> DataFrame:
    """The result row of one named rule."""
    rule = [r for r in seven_rules() if r.name == name]
    if not rule:
        raise KeyError(name)
    return vw_dq_checks(spark, w, rule)


def _flagged(w: Warehouse, fact: DataFrame, issue: str, bad, value) -> DataFrame:
    rows = fact.where(bad)
    rows = (rows.join(w.dim_school.select("school_key", "org_name"), "school_key")
            .join(w.dim_date.select("date_key", "school_year"), "date_key"))
    return rows.select(F.lit(issue).alias("issue"), F.col("org_name").alias("school_name"),
                       "school_year", F.col(value).cast("string").alias("bad_value"))


def flagged_attendance_rate(w: Warehouse) -> DataFrame:
    """Attendance facts with a rate outside 0-100, value as text at full scale."""
    rate = F.col("attend_rate")
    return _flagged(w, w.fact_attendance, "Attendance rate out of range",
                    (rate < 0) | (rate > 100), "attend_rate")


def flagged_negative_enrollment(w: Warehouse) -> DataFrame:
    """Enrollment facts with a negative head count."""
    return _flagged(w, w.fact_enrollment, "Negative enrollment", F.col("enrolled") < 0,
                    "enrolled")


def flagged_negative_fte(w: Warehouse) -> DataFrame:
    """Staffing facts with negative FTE."""
    return _flagged(w, w.fact_staffing, "Negative FTE", F.col("fte_total") < 0, "fte_total")


def vw_dq_flagged(w: Warehouse) -> DataFrame:
    """Offending rows behind three of the rules; repeats kept.

    Empty does not mean every rule passes: range of chronic absence,
    spending and key rules have no flagged rows here.
    """
    return (flagged_attendance_rate(w).unionByName(flagged_negative_enrollment(w))
            .unionByName(flagged_negative_fte(w)))


def flagged_absence_and_spending(w: Warehouse) -> DataFrame:
    """Offending rows behind the chronic absence and per-pupil spending rules; repeats kept."""
    absent, value = F.col("pct_chronic_abs_10"), F.col("ind_value")
    rows = _flagged(w, w.fact_attendance, "Chronic absence out of range",
                    (absent < 0) | (absent > 100), "pct_chronic_abs_10").unionByName(
        _flagged(w, w.fact_expenditures, "Per-pupil spend not positive",
                 (F.col("ind_subcat") == TOTAL_EXPENDITURES) & (value <= 0), "ind_value"))
    return rows.withColumn("bad_value", F.col("bad_value").cast("decimal(20,2)").cast("string"))


QUALITY_VIEWS = ("vw_dq_rowcounts", "vw_dq_coverage", "vw_dq_checks", "vw_dq_flagged")
