"""Compare a Spark result with a DuckDB statement over the same staging tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("stg_enrollment", "stg_attendance", "stg_staffing", "stg_expenditures",
          "extract_files")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0)
                 for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_rows, duck_rows) -> tuple[bool, str]:
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:5]
    only_b = [r for r in b if r not in sa][:5]
    return False, (f"spark {len(a)} rows, sql {len(b)} rows; only in spark: {only_a}; "
                   f"only in sql: {only_b}")
