"""Dashboard datasets built on the reporting views.

District rollup rows sit among schools in every view; the ``org_type`` value
that marks them is a parameter (``'District'`` by default), so these reports
never add a district to its own schools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.plans.model import TOTAL_EXPENDITURES

DISTRICT = "District"
PER_PUPIL = "Per Pupil"


def _latest_year(df: DataFrame) -> DataFrame:
    """One row holding the greatest school_year of ``df``, for a broadcast filter."""
    return df.agg(F.max("school_year").alias("_year"))


def _in_year(df: DataFrame, year: int | None) -> DataFrame:
    """Rows of one school year; ``None`` means the latest year present."""
    if year is not None:
        return df.where(F.col("school_year") == F.lit(year))
    latest = F.broadcast(_latest_year(df))  # a single row
    return df.join(latest, df["school_year"] == latest["_year"], "left_semi")


def operations_kpi_trend(summary: DataFrame, district_type: str = DISTRICT) -> DataFrame:
    """Yearly district KPIs: the operations summary's district rows, by year and name."""
    return (summary.where(F.col("org_type") == F.lit(district_type))
            .select("school_year", "district_name", "org_code", "total_enrolled", "attend_rate",
                    "pct_chronic_abs_10")
            .orderBy("school_year", F.col("district_name").asc_nulls_first(), "org_code"))


def school_breakdown(summary: DataFrame, year: int | None = None,
                     district_type: str = DISTRICT) -> DataFrame:
    """Schools of one year (latest by default), largest enrollment first.

    District rows are left out; rows with no type stay.
    """
    rows = _in_year(summary, year)
    not_district = F.col("org_type").isNull() | (F.col("org_type") != F.lit(district_type))
    return (rows.where(not_district)
            .orderBy(F.col("total_enrolled").desc_nulls_last(), F.col("org_code")))


def per_pupil_trend(expenditures: DataFrame, category: str = PER_PUPIL) -> DataFrame:
    """Total spending indicator of ``category`` by district and year; repeats kept."""
    return (expenditures.where((F.col("subcategory") == F.lit(TOTAL_EXPENDITURES))
                               & (F.col("category") == F.lit(category)))
            .select("school_year", "district_name", "value")
            .orderBy(F.col("district_name").asc_nulls_first(), "school_year"))


def spending_breakdown(expenditures: DataFrame, year: int | None = None) -> DataFrame:
    """Spending of one year (latest by default) by category and subcategory.

    Total rows are left out, and values are summed only within one value
    type, so dollars are never added to percentages.
    """
    rows = _in_year(expenditures, year)
    not_total = F.col("subcategory").isNull() | (F.col("subcategory") != F.lit(TOTAL_EXPENDITURES))
    return (rows.where(not_total)
            .groupBy("district_name", "category", "subcategory", "value_type")
            .agg(F.sum("value").alias("value")))


def subgroup_toggle(view: DataFrame, totals: bool = True) -> DataFrame:
    """Total rows (``totals=True``) or subgroup rows of the attendance or staffing view.

    The flag column is ``is_all_students`` or ``is_all``, whichever the view
    has; the two settings partition the view's rows.
    """
    flag = "is_all_students" if "is_all_students" in view.columns else "is_all"
    return view.where(F.col(flag) == F.lit(totals))
