"""Declared constraints of the model, checked as counting jobs.

Parquet tables do not enforce keys, NOT NULL or text widths, so each
constraint becomes a count of violating rows.  The build is published only
when every count is zero (see ``refresh.full_refresh``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.quality import (
    count_duplicate_keys,
    count_nulls,
    count_overlong,
    count_primary_key_violations,
    reference_violations,
    table_constraints,
)
from starling.plans.model import (
    DIMENSION_KEYS,
    FACTS,
    MODEL_TABLES,
    MODEL_WIDTHS,
    REFERENCES,
    REQUIRED_COLUMNS,
    Warehouse,
)
from starling.sources.staging import EXTRACT_COLUMNS, Staging


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_not_null(w: Warehouse) -> DataFrame:
    """(table_name, column_name, violations): NULLs per required column."""
    return _union([count_nulls(w.table(t), t, cols) for t, cols in REQUIRED_COLUMNS.items()])


def validate_unique(w: Warehouse) -> DataFrame:
    """(table_name, key_columns, violations): repeated natural keys per dimension."""
    return _union([count_duplicate_keys(w.table(t), t, natural)
                   for t, (_, natural) in DIMENSION_KEYS.items()])


def validate_primary_key(w: Warehouse) -> DataFrame:
    """(table_name, key_column, violations): NULL or repeated surrogate keys."""
    return _union([count_primary_key_violations(w.table(t), t, key)
                   for t, (key, _) in DIMENSION_KEYS.items()])


def validate_foreign_key(w: Warehouse) -> DataFrame:
    """(fact_table, key_column, violations) for the eleven fact references."""
    parts = []
    for fact in FACTS:
        refs = [(col, w.table(dim), col) for f, col, dim in REFERENCES if f == fact]
        parts.append(reference_violations(w.table(fact), fact, refs)
                     .withColumnRenamed("table_name", "fact_table"))
    return _union(parts)


def validate_max_length(st: Staging, w: Warehouse) -> DataFrame:
    """(table_name, column_name, max_length, violations) for staging and model text."""
    parts = [count_overlong(df, f"stg.{s}", EXTRACT_COLUMNS[s]) for s, df in st.items()]
    parts += [count_overlong(w.table(t), t, widths) for t, widths in MODEL_WIDTHS.items()]
    return _union(parts)


def constraint_gate(w: Warehouse) -> DataFrame:
    return constraint_report(w).where(F.col("constraint_name") != F.lit("rows"))


def constraint_report(w: Warehouse) -> DataFrame:
    """(table_name, constraint_name, violations), one row per model constraint.

    Constraint names read ``not_null(col)``, ``unique(cols)``,
    ``primary_key(col)``, ``foreign_key(col)`` and ``max_length(col,n)``.
    Each table is scanned once for all of its constraints, references
    included; the same scan reports each table's row count as a
    ``rows`` entry, which ``constraint_gate`` leaves out.  Model widths are checked here;
    staging widths belong to the extracts and are reported by
    ``validate_max_length``.
    """
    parts = []
    for table in MODEL_TABLES:
        key = DIMENSION_KEYS.get(table)
        refs = [(col, w.table(dim), col) for f, col, dim in REFERENCES if f == table]
        parts.append(table_constraints(
            w.table(table), table, REQUIRED_COLUMNS.get(table, ()),
            unique=[key[1]] if key else (), primary_key=key[0] if key else None,
            widths=MODEL_WIDTHS.get(table, ()), references=refs, row_count=True))
    return _union(parts)
