"""Data-quality rules and declared-constraint validation.

Rules return one result row each, ``PASS`` at zero failures and ``FAIL``
otherwise, and are evaluated so that rules over the same table share one
scan: every row rule of a table becomes one ``count_if`` in a single
aggregation.  The validators re-state constraints that a warehouse table
would declare (not-null, unique, primary key, foreign key, text width) as
counting jobs, since Parquet tables do not enforce them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _stack(row: DataFrame, names: Sequence[str], label: str, value: str) -> DataFrame:
    """Turn a one-row aggregate with columns ``names`` into (label, value) rows."""
    return row.unpivot([], list(names), label, value)


@dataclass(frozen=True)
class RowRule:
    """Fails once for every row of ``table`` where ``violation`` is true."""

    name: str
    table: str
    violation: Column


@dataclass(frozen=True)
class ReferenceRule:
    """Fails once for every row of ``table`` whose ``column`` is missing from ``dim``."""

    name: str
    table: str
    column: str
    dim: str
    dim_column: str


@dataclass(frozen=True)
class DistinctRule:
    """Fails (a 0/1 flag) when ``table`` has more rows than distinct ``column`` values."""

    name: str
    table: str
    column: str


Rule = RowRule | ReferenceRule | DistinctRule


def orphans(df: DataFrame, column: str, dim: DataFrame, dim_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NULL or has no equal in ``dim``."""
    keys = dim.select(F.col(dim_column).alias("_ref")).where(F.col("_ref").isNotNull())
    return df.join(keys, df[column] == keys["_ref"], "left_anti")


def evaluate_rules(spark: SparkSession, tables: dict[str, DataFrame],
                   rules: Sequence[Rule]) -> DataFrame:
    """(check_name, fail_count, pass_fail), one row per rule, in rule order."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[int, RowRule]]] = {}
    for i, rule in enumerate(rules):
        if isinstance(rule, RowRule):
            by_table.setdefault(rule.table, []).append((i, rule))
    for table, group in by_table.items():
        agg = tables[table].agg(*[F.count_if(r.violation).alias(f"r{i}") for i, r in group])
        stacked = _stack(agg, [f"r{i}" for i, _ in group], "_rule", "fail_count")
        names = F.create_map(*[x for i, r in group for x in (F.lit(f"r{i}"), F.lit(r.name))])
        ords = F.create_map(*[x for i, _ in group for x in (F.lit(f"r{i}"), F.lit(i))])
        parts.append(stacked.select(names[F.col("_rule")].alias("check_name"),
                                    F.col("fail_count").cast("long").alias("fail_count"),
                                    ords[F.col("_rule")].alias("_ord")))
    for i, rule in enumerate(rules):
        if isinstance(rule, ReferenceRule):
            bad = orphans(tables[rule.table], rule.column, tables[rule.dim], rule.dim_column)
            parts.append(bad.agg(F.count(F.lit(1)).alias("fail_count")).select(
                F.lit(rule.name).alias("check_name"), F.col("fail_count").cast("long"),
                F.lit(i).alias("_ord")))
        elif isinstance(rule, DistinctRule):
            t = tables[rule.table]
            flag = (F.count(F.lit(1)) != F.count_distinct(F.col(rule.column))).cast("long")
            parts.append(t.agg(flag.alias("fail_count")).select(
                F.lit(rule.name).alias("check_name"), "fail_count", F.lit(i).alias("_ord")))
    if not parts:
        return spark.createDataFrame([], "check_name string, fail_count bigint, pass_fail string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.select("check_name", "fail_count",
                       F.when(F.col("fail_count") == 0, F.lit("PASS"))
                       .otherwise(F.lit("FAIL")).alias("pass_fail"), "_ord")
            .orderBy("_ord").drop("_ord"))


def count_nulls(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, violations): NULLs per required column."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _stack(agg, columns, "column_name", "violations").select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("violations").cast("long"))


def count_duplicate_keys(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """(table_name, key_columns, violations): rows beyond the first per key value.

    Rows with a NULL key column are ignored.
    """
    present = F.lit(True)
    for c in key:
        present = present & F.col(c).isNotNull()
    extra = F.count_if(present) - F.count_distinct(*[F.col(c) for c in key])
    return df.agg(extra.cast("long").alias("violations")).select(
        F.lit(table_name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
        "violations")


def count_primary_key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """(table_name, key_column, violations): NULL keys plus repeated keys."""
    c = F.col(key)
    bad = F.count_if(c.isNull()) + F.count(c) - F.count_distinct(c)
    return df.agg(bad.cast("long").alias("violations")).select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "violations")


def count_overlong(df: DataFrame, table_name: str, widths: Sequence[tuple[str, int]]) -> DataFrame:
    """(table_name, column_name, max_length, violations) for text wider than declared.

    Width is counted in characters; NULL passes.  One scan per table.
    """
    agg = df.agg(*[F.count_if(F.char_length(F.col(c)) > F.lit(w)).alias(c) for c, w in widths])
    limits = F.create_map(*[x for c, w in widths for x in (F.lit(c), F.lit(w))])
    return _stack(agg, [c for c, _ in widths], "column_name", "violations").select(
        F.lit(table_name).alias("table_name"), "column_name",
        limits[F.col("column_name")].alias("max_length"), F.col("violations").cast("long"))


def table_constraints(df: DataFrame, table_name: str, required: Sequence[str] = (),
                      unique: Sequence[Sequence[str]] = (), primary_key: str | None = None,
                      widths: Sequence[tuple[str, int]] = (),
                      references: Sequence[tuple[str, DataFrame, str]] = (),
                      row_count: bool = False) -> DataFrame:
    """(table_name, constraint_name, violations) for one table in a single scan.

    Checks ``not_null(c)`` for each required column, ``unique(a,b)`` for each
    natural key (rows beyond the first per value, NULL keys ignored),
    ``primary_key(k)`` (NULL plus repeated keys), ``max_length(c,n)`` and
    ``foreign_key(c)`` for each reference ``(column, dim, dim_column)``: a
    NULL key or one missing from the dimension.  References are resolved by
    left joins against the dimensions' distinct keys, so the table itself is
    read once and never multiplied.  With ``row_count`` the same scan also
    reports the table's rows under the name ``rows``.
    """
    rows = df
    metrics: list[tuple[str, Column]] = []
    if row_count:
        metrics.append(("rows", F.count(F.lit(1))))
    for c in required:
        metrics.append((f"not_null({c})", F.count_if(F.col(c).isNull())))
    for key in unique:
        present = F.lit(True)
        for c in key:
            present = present & F.col(c).isNotNull()
        metrics.append((f"unique({','.join(key)})",
                        F.count_if(present) - F.count_distinct(*[F.col(c) for c in key])))
    if primary_key is not None:
        k = F.col(primary_key)
        metrics.append((f"primary_key({primary_key})",
                        F.count_if(k.isNull()) + F.count(k) - F.count_distinct(k)))
    for c, w in widths:
        metrics.append((f"max_length({c},{w})", F.count_if(F.char_length(F.col(c)) > F.lit(w))))
    for i, (column, dim, dim_column) in enumerate(references):
        keys = (dim.select(F.col(dim_column).alias(f"_ref{i}")).where(F.col(f"_ref{i}").isNotNull())
                .distinct())
        rows = rows.join(keys, rows[column] == keys[f"_ref{i}"], "left")
        metrics.append((f"foreign_key({column})", F.count_if(F.col(f"_ref{i}").isNull())))
    aliases = [f"m{i}" for i in range(len(metrics))]
    agg = rows.agg(*[m.cast("long").alias(a) for (_, m), a in zip(metrics, aliases)])
    names = F.create_map(*[x for (n, _), a in zip(metrics, aliases) for x in (F.lit(a), F.lit(n))])
    return _stack(agg, aliases, "_m", "violations").select(
        F.lit(table_name).alias("table_name"), names[F.col("_m")].alias("constraint_name"),
        "violations")


def reference_violations(df: DataFrame, table_name: str,
                         references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """(table_name, key_column, violations) for the references of one fact.

    Each reference ``(column, dim, dim_column)`` counts fact rows whose key
    is NULL or has no equal in the dimension (an anti-join, so repeated
    dimension keys never multiply fact rows).
    """
    parts = [orphans(df.select(column), column, dim, dim_column)
             .agg(F.count(F.lit(1)).cast("long").alias("violations"))
             .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("key_column"),
                     "violations")
             for column, dim, dim_column in references]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
