"""Intermediate tables on shared storage, and connected components over links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.sources.storage import new_run_id, work_dir, write_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared folder and read it back.

    What follows no longer depends on executors that computed the rows, and
    nothing is computed twice.
    """
    path = work_dir(df.sparkSession, "llm", f"{name}-{new_run_id()}")
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The least node of every component: ``(node, root)`` for all nodes in ``links(a, b)``.

    Each round points every node's larger neighbours to its least neighbour,
    and then every node's smaller neighbours to the least of them.  Paths
    shorten geometrically until only stars are left.  A node with very many
    neighbours is reduced by a partial ``min``, and its rows meet the result
    in a join that Spark can split.
    """
    pairs = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    pairs, before = stored(pairs, "links"), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
                          ).first()
        if state == before or not state[0]:
            return (pairs.select(F.col("high").alias("node"), F.col("low").alias("root"))
                    .union(pairs.select("low", "low").distinct()))
        before = state
        both = pairs.union(pairs.select("low", "high")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = (both.join(least, "u").where(F.col("v") > F.col("u"))
                .select(F.col("v").alias("high"), F.col("m").alias("low")).distinct())
        least = wide.groupBy("high").agg(F.min("low").alias("m"))
        near = wide.join(least, "high")
        pairs = stored(near.select("high", F.col("m").alias("low"))
                       .union(near.where(F.col("low") != F.col("m")).select("low", "m"))
                       .distinct(), "links")
