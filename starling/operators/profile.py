"""Profiling operators for freshly staged text tables.

Only counts and distinct values are shuffled; every operator reads the raw
text as staged, without cleaning it first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions.cleaning import uncastable


def row_counts(spark: SparkSession, tables: Sequence[tuple[str, DataFrame]],
               name_col: str = "table_name", count_col: str = "row_count") -> DataFrame:
    """One row per table with its row count; an empty table gives 0."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias(count_col))
             .select(F.lit(name).alias(name_col), count_col) for name, df in tables]
    if not parts:
        return spark.createDataFrame([], f"{name_col} string, {count_col} bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_values(df: DataFrame, column: str, ordered: bool = True) -> DataFrame:
    """Distinct values of one column, byte for byte, NULL as a value of its own."""
    out = df.select(column).distinct()
    return out.orderBy(F.col(column).asc_nulls_first()) if ordered else out


def value_counts(df: DataFrame, column: str, count_col: str = "n") -> DataFrame:
    """Rows per distinct value of ``column``, NULL as one group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_col))


def uncastable_values(df: DataFrame, column: str, data_type: T.DataType | str) -> DataFrame:
    """Distinct non-NULL raw values that fail a safe cast to ``data_type``."""
    return df.where(uncastable(column, data_type)).select(column).distinct()


def unmatched_count(df: DataFrame, column: str, dim: DataFrame, dim_column: str,
                    alias: str) -> DataFrame:
    """One row: how many rows of ``df`` have no equal ``column`` value in ``dim``.

    A NULL never matches.
    """
    keys = dim.select(F.col(dim_column).alias("_ref")).where(F.col("_ref").isNotNull())
    return (df.join(keys, df[column] == keys["_ref"], "left_anti")
            .agg(F.count(F.lit(1)).cast("long").alias(alias)))


def tally_facts(spark: SparkSession,
                parts: Sequence[tuple[str, DataFrame, Sequence[tuple[Column, Column, Column]]]],
                always: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """(section, src, item, value, n): how often each fact occurs, reading each table once.

    Each part names a source, its DataFrame and the facts every row yields,
    as ``(section, item, value)`` columns.  A fact whose section is NULL is
    not yielded, so a condition can be written into the section.  The facts
    of all tables are counted in one aggregation that combines them on the
    map side, so however many facts are asked for, each table is scanned
    once and only distinct facts are shuffled.  ``always`` lists
    ``(section, src)`` facts (item and value NULL) reported even when no row
    yields them, with ``n`` 0.
    """
    out = None
    for src, df, facts in parts:
        structs = [F.struct(section.cast("string").alias("section"),
                            item.cast("string").alias("item"),
                            value.cast("string").alias("value"))
                   for section, item, value in facts]
        rows = (df.select(F.lit(src).alias("src"), F.inline(F.array(*structs)))
                .where(F.col("section").isNotNull()).withColumn("_w", F.lit(1)))
        out = rows if out is None else out.unionByName(rows)
    if always:
        seeds = spark.createDataFrame([(sec, src, None, None, 0) for sec, src in always],
                                      "section string, src string, item string, value string, "
                                      "_w int")
        out = out.unionByName(seeds)
    return out.groupBy("section", "src", "item", "value").agg(
        F.sum("_w").cast("long").alias("n"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, for a visual check; reads only as much as it needs."""
    return df.limit(n)


def lines_per_file(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, file_rows): physical lines per text file, less one header line."""
    return (spark.read.text(path)
            .groupBy(F.col("_metadata.file_name").alias("file_name"))
            .agg((F.count(F.lit(1)) - F.lit(1)).cast("long").alias("file_rows")))
