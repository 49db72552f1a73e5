"""Differences between two snapshots of the same table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIFF_COLUMNS = ("before_rows", "after_rows", "added_rows", "removed_rows", "changed_keys")


def stored_export_diff(exports: DataFrame) -> DataFrame:
    """(view_name, rows_added, rows_removed, rows_changed, rows_unchanged) of the last two exports.

    ``exports`` has one row per exported view row: ``view_name``,
    ``exported_at``, the naming ``labels`` and the ``measures``.  Copies of a
    row count one by one.  Rows that differ only in measures are changes; of
    what neither pairs nor matches, newer rows are added and older removed.
    With a single export, all of its rows are added.
    """
    times = exports.select("exported_at").distinct().orderBy(F.desc("exported_at")).limit(2)
    last = [r["exported_at"] for r in times.collect()]  # two values
    newer = F.col("exported_at") == F.lit(last[0] if last else None)
    rows = (exports.where(F.col("exported_at").isin(last) if last else F.lit(False))
            .groupBy("view_name", "labels", "measures")
            .agg(F.count_if(newer).alias("new"), F.count_if(~newer).alias("old")))
    same = F.least("new", "old")
    named = rows.groupBy("view_name", "labels").agg(
        F.sum(same).alias("same"), F.sum(F.col("new") - same).alias("new"),
        F.sum(F.col("old") - same).alias("old"))
    changed = F.least("new", "old")
    return named.groupBy("view_name").agg(
        F.sum(F.col("new") - changed).alias("rows_added"),
        F.sum(F.col("old") - changed).alias("rows_removed"), F.sum(changed).alias("rows_changed"),
        F.sum("same").alias("rows_unchanged"))


def snapshot_diff(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row comparing two snapshots of a table as multisets of rows.

    Rows compare on all columns, NULL equal to NULL, and repeated rows count
    once per copy.  Copies present in one snapshot and not the other are
    grouped by ``key``: a key that lost some copies and gained others is one
    changed key, and the remaining copies are added or removed rows.  Returns
    ``before_rows``, ``after_rows``, ``added_rows``, ``removed_rows`` and
    ``changed_keys``.

    Both snapshots are counted in one aggregation over all columns, which
    combines repeated rows on the map side; only the differing rows reach
    the second aggregation by key, equal ones as one group without a key.
    """
    cols = list(after.columns)
    side = (before.select(*cols, F.lit(1).alias("_b"), F.lit(0).alias("_a"))
            .unionByName(after.select(*cols, F.lit(0).alias("_b"), F.lit(1).alias("_a"))))
    per_row = side.groupBy(*cols).agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))
    gained = F.greatest(F.col("_a") - F.col("_b"), F.lit(0))
    lost = F.greatest(F.col("_b") - F.col("_a"), F.lit(0))
    per_key = per_row.groupBy(F.when(F.col("_a") != F.col("_b"), F.struct(*key)).alias("_key")).agg(
        F.sum("_b").alias("_b"), F.sum("_a").alias("_a"),
        F.sum(gained).alias("_gained"), F.sum(lost).alias("_lost"))
    changed = (F.col("_gained") > 0) & (F.col("_lost") > 0)
    return per_key.agg(
        F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("before_rows"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("after_rows"),
        F.coalesce(F.sum(F.when(~changed, F.col("_gained"))), F.lit(0)).cast("long")
        .alias("added_rows"),
        F.coalesce(F.sum(F.when(~changed, F.col("_lost"))), F.lit(0)).cast("long")
        .alias("removed_rows"),
        F.count_if(changed).cast("long").alias("changed_keys"))
