"""Repair of damaged years, codes and labels in staging.

Extracts write one school year in several ways, lose the leading zeros of
codes and spell labels in different cases.  The load is strict, so such rows
drop or form groups of their own.  The repair works on a copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.sources.staging import SUBJECTS, Staging, load_staging, staging_path
from starling.sources.storage import write_table, write_tables

#: Label columns whose spellings are brought together.
LABELS = {"attendance": ["STU_GRP"], "staffing": ["JOBCLASS_CAT", "JOBCLASS"],
          "expenditures": ["IND_SUBCAT"]}
CODE_DIGITS = 8


def repair_year(c: str | Column) -> Column:
    """``SY2019`` and ``2018-19`` become ``2019``, ``1999-00`` becomes ``2000``.

    Only a span of two successive years is a school year; other text loses
    surrounding spaces and nothing else.
    """
    text = F.btrim(c)
    following = F.lpad((F.substring(text, 1, 4).try_cast("int") + 1).cast("string"), 4, "0")
    end = F.substring(text, 6, 4)
    span = text.rlike(r"^[0-9]{4}-([0-9]{2}|[0-9]{4})\z") & F.endswith(following, end)
    return (F.when(text.rlike(r"^SY[0-9]{4}\z"), F.substring(text, 3, 4))
            .when(span, following).otherwise(text))


def repair_code(c: str | Column) -> Column:
    """A code of one to seven digits gets its leading zeros back."""
    text = F.btrim(c)
    return F.when(text.rlike(r"^[0-9]{1,7}\z"), F.lpad(text, CODE_DIGITS, "0")).otherwise(text)


def common_spellings(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``(label, folded, spelling)``: the most frequent spelling of values that differ only in case.

    ``label`` names the column.  Values with a single spelling are left out,
    and ties go to the first spelling in byte order.
    """
    values = F.array(*[F.struct(F.lit(c).alias("label"), F.btrim(c).alias("spelling")) for c in columns])
    return (rows.select(F.inline(values)).where(F.col("spelling").isNotNull())
            .groupBy("label", "spelling").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("label", F.lower("spelling").alias("folded"))
            .agg(F.min(F.struct((-F.col("n")).alias("n"), "spelling"))["spelling"].alias("spelling"),
                 F.count(F.lit(1)).alias("spellings"))
            .where(F.col("spellings") > 1).drop("spellings"))


def repair_staging(st: Staging, target: str) -> Staging:
    """Write a repaired copy of the staging tables to ``target`` and read it back.

    The few differing spellings are stored first, so their known size lets
    Spark join them to the rows without a shuffle.
    """
    spark, repaired = st.enrollment.sparkSession, {}
    for subject, rows in st.items():
        for column in LABELS.get(subject, []):
            path = f"{target}/spellings/{column}"
            write_table(common_spellings(rows, [column]), path)
            known = spark.read.schema("label string, folded string, spelling string").parquet(path)
            rows = (rows.join(known.select("folded", "spelling"), F.lower(F.btrim(column)) == F.col("folded"), "left")
                    .withColumn(column, F.coalesce("spelling", F.btrim(column))).drop("folded", "spelling"))
        repaired[subject] = rows.withColumns(
            {c: repair_code(c) for c in ("ORG_CODE", "DIST_CODE") if c in rows.columns} | {"SY": repair_year("SY")})
    write_tables({staging_path(target, s): repaired[s] for s in SUBJECTS})
    return load_staging(spark, target)
