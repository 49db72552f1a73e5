"""Post-load profiles of the staging tables.

They read raw text as staged: counts, previews, code lists, rows per raw
year, values that fail a cast, and label domains.  Their output describes
the extracts; it is not a list of load failures, since the load cleans
values before casting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions.cleaning import uncastable
from starling.operators.profile import (
    distinct_values,
    preview,
    row_counts,
    tally_facts,
    uncastable_values,
    unmatched_count,
    value_counts,
)
from starling.plans.model import MODEL_TABLES, Warehouse
from starling.sources.staging import Staging


def staging_row_counts(spark: SparkSession, st: Staging) -> DataFrame:
    """(table_name, row_count) for the four staging tables; repeats counted."""
    return row_counts(spark, st.items(), "table_name", "row_count")


def preview_staging(st: Staging, n: int = 5) -> DataFrame:
    """(table_name, row): any ``n`` rows per staging table, each row as JSON text."""
    parts = [preview(df, n).select(F.lit(s).alias("table_name"),
                                   F.to_json(F.struct(*df.columns)).alias("row"))
             for s, df in st.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_district_codes(st: Staging) -> DataFrame:
    """(src, DIST_CODE): distinct raw district codes in enrollment and staffing.

    A code that lost its leading zeros shows up beside its eight-digit form.
    """
    return (distinct_values(st.enrollment, "DIST_CODE", ordered=False)
            .select(F.lit("enrollment").alias("src"), "DIST_CODE")
            .unionByName(distinct_values(st.staffing, "DIST_CODE", ordered=False)
                         .select(F.lit("staffing").alias("src"), "DIST_CODE")))


def rows_per_year(st: Staging) -> DataFrame:
    """(src, SY, n): rows per raw year text, sorted by source then year, NULL first."""
    parts = [value_counts(df, "SY").select(F.lit(s).alias("src"), "SY", "n")
             for s, df in st.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("src", F.col("SY").asc_nulls_first())


def uncastable_total_cnt(st: Staging) -> DataFrame:
    return uncastable_values(st.enrollment, "TOTAL_CNT", T.IntegerType())


def uncastable_fte_total(st: Staging) -> DataFrame:
    return uncastable_values(st.staffing, "FTE_TOTAL", T.DecimalType(10, 2))


def uncastable_attend_rate(st: Staging) -> DataFrame:
    return uncastable_values(st.attendance, "ATTEND_RATE", T.DecimalType(10, 2))


def uncastable_ind_value(st: Staging) -> DataFrame:
    return uncastable_values(st.expenditures, "IND_VALUE", T.DecimalType(18, 2))


def student_group_domain(st: Staging) -> DataFrame:
    return distinct_values(st.attendance, "STU_GRP")


def jobclass_category_domain(st: Staging) -> DataFrame:
    return distinct_values(st.staffing, "JOBCLASS_CAT")


def model_row_counts(spark: SparkSession, w: Warehouse) -> DataFrame:
    """(obj, rows) for the nine model tables."""
    return row_counts(spark, [(name, w.table(name)) for name in MODEL_TABLES], "obj", "rows")


def enrollment_unmatched(st: Staging, w: Warehouse) -> DataFrame:
    """Enrollment staging rows whose code names no school; NULL codes count."""
    return unmatched_count(st.enrollment, "ORG_CODE", w.dim_school, "org_code",
                           "enrollment_unmatched")


# Raw columns profiled for values that fail a cast, per staging table.
PROFILE_CASTS = {
    "enrollment": [("TOTAL_CNT", T.IntegerType())],
    "staffing": [("FTE_TOTAL", T.DecimalType(10, 2))],
    "attendance": [("ATTEND_RATE", T.DecimalType(10, 2))],
    "expenditures": [("IND_VALUE", T.DecimalType(18, 2))],
}
# Label columns whose distinct values are listed, per staging table.
PROFILE_DOMAINS = {"attendance": ["STU_GRP"], "staffing": ["JOBCLASS_CAT"]}
# Staging tables whose raw district codes are listed.
PROFILE_CODE_LISTS = ("enrollment", "staffing")


def staging_profile(spark: SparkSession, st: Staging) -> DataFrame:
    """All post-load checks in one long table: (section, src, item, value).

    Sections: ``row_count``, ``preview``, ``district_code``, ``rows_per_year``
    (item is the raw year, value the count), ``uncastable`` (item is the
    column) and ``domain`` (item is the column).  Values are text; NULL raw
    values stay NULL.  The same results as the separate profiles, but each
    staging table is read once: every row yields its facts (year, codes,
    labels, uncastable values, and one row-count fact), and one aggregation
    counts them all.
    """
    none = F.lit(None).cast("string")
    parts = []
    for s, df in st.items():
        facts = [(F.lit("row_count"), none, none), (F.lit("rows_per_year"), F.col("SY"), none)]
        if s in PROFILE_CODE_LISTS:
            facts.append((F.lit("district_code"), F.lit("DIST_CODE"), F.col("DIST_CODE")))
        for c, dtype in PROFILE_CASTS.get(s, []):
            facts.append((F.when(uncastable(c, dtype), F.lit("uncastable")), F.lit(c), F.col(c)))
        for c in PROFILE_DOMAINS.get(s, []):
            facts.append((F.lit("domain"), F.lit(c), F.col(c)))
        parts.append((s, df, facts))
    tally = tally_facts(spark, parts, always=[("row_count", s) for s, _ in st.items()])
    counted = F.col("section").isin("row_count", "rows_per_year")
    profile = tally.select("section", "src", "item", F.when(counted, F.col("n").cast("string"))
                           .otherwise(F.col("value")).alias("value"))
    previews = preview_staging(st).select(
        F.lit("preview").alias("section"), F.col("table_name").alias("src"), none.alias("item"),
        F.col("row").alias("value"))
    return profile.unionByName(previews)
