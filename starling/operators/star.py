"""Star-schema building blocks: conforming, surrogate keys, lookups, unpivot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def conform_first(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the whole row that sorts first by ``order``.

    Sorting is ascending, byte order, NULL first, field by field.  Repeated
    rows collapse first in a hash aggregation that runs partially on the map
    side, so a key holding a large share of all rows is reduced to its few
    distinct variants per task before anything is shuffled; the least
    variant per key is then a ``min`` over a struct of those few rows.
    """
    variants = (df.where(F.col(key).isNotNull())
                .groupBy(key, *order).agg(F.count(F.lit(1)).alias("_rows")))
    # The row count rides along as the last field: it can only break ties
    # between identical variants, and it keeps the optimizer from discarding
    # the pre-aggregation beneath a duplicate-insensitive ``min``.
    best = F.min(F.struct(*[F.col(c) for c in order], F.col("_rows"))).alias("_best")
    return (variants.groupBy(key).agg(best)
            .select(key, *[F.col(f"_best.{c}").alias(c) for c in order]))


def bucket_count(df: DataFrame) -> int:
    """Bucket count for distributed numbering: one per shuffle partition."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def surrogate_key(df: DataFrame, natural_key: Sequence[str], key_name: str,
                  buckets: int | None = None) -> DataFrame:
    """Number the rows of a deduplicated dimension 1..n, as ``key_name``, first.

    Rows are spread over ``buckets`` by a hash of the natural key, numbered
    within each bucket in natural-key order, and shifted by the sizes of the
    buckets before them.  The only single-partition step runs over one row
    per bucket, so no task ever holds the whole dimension, and the numbering
    is a pure function of the data: rebuilding from the same rows gives the
    same keys.
    """
    n = buckets or bucket_count(df)
    cols = list(df.columns)
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*natural_key), F.lit(n)))
    order = [F.col(c).asc_nulls_first() for c in natural_key]
    numbered = keyed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    # Bucket sizes come from the numbered rows themselves; number a stored
    # or checkpointed input so the two branches do not recompute it.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy("_bucket").agg(F.max("_rn").alias("_n"))
               .select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    # ``offsets`` has at most ``n`` rows, one per bucket.
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .select((F.col("_offset") + F.col("_rn")).cast("int").alias(key_name), *cols))


def resolve_key(df: DataFrame, dim: DataFrame, on: dict[str, str] | Sequence[tuple[str, str]],
                key: str, broadcast: bool = False) -> DataFrame:
    """Swap natural-key columns of ``df`` for the dimension's surrogate ``key``.

    ``on`` maps fact columns to dimension columns.  The join is inner, so rows
    whose natural key is NULL or unknown to the dimension are dropped, and the
    fact's natural-key columns are removed.  Set ``broadcast`` only for a
    dimension of known, bounded size; otherwise the planner decides from
    statistics at plan time or from the measured size at run time.
    """
    pairs = list(on.items()) if isinstance(on, dict) else list(on)
    right = dim.select(F.col(key).alias(key), *[F.col(d).alias(f"_dim_{d}") for _, d in pairs])
    if broadcast:
        right = F.broadcast(right)
    cond: Column | None = None
    for fact_col, dim_col in pairs:
        c = df[fact_col] == right[f"_dim_{dim_col}"]
        cond = c if cond is None else cond & c
    joined = df.join(right, cond, "inner")
    drop = [f"_dim_{d}" for _, d in pairs] + [f for f, _ in pairs]
    return joined.drop(*drop)


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: dict[str, str],
                    name_col: str, value_col: str) -> DataFrame:
    """One output row per input row and listed column, NULL cells included.

    ``columns`` maps source columns to the names written into ``name_col``.
    Planned as a single ``Expand``; nothing is shuffled.
    """
    values = [F.col(src).alias(label) for src, label in columns.items()]
    return df.unpivot(list(ids), values, name_col, value_col)
