"""Small staging tables built row by row for tests; unnamed columns are NULL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starling.sources.staging import SUBJECTS, Staging, staging_schema

EXTRACTED = dt.datetime(2024, 9, 1, 12, 0, 0)


def table(spark: SparkSession, subject: str, rows: list[dict]) -> DataFrame:
    schema = staging_schema(subject)
    filled = []
    for r in rows:
        r = dict(r)
        r.setdefault("SOURCE_FILE", f"{subject}_v1.csv")
        r.setdefault("EXTRACTED_AT", EXTRACTED)
        filled.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(filled, schema)


def staging(spark: SparkSession, **rows: list[dict]) -> Staging:
    return Staging(**{s: table(spark, s, rows.get(s, [])) for s in SUBJECTS})
