"""Raw CSV files held as text, one file per row, parsed into staging rows.

Fields may stand in double quotes and then hold commas, line breaks and
doubled quotes.  The text of every field stays as it is; an empty field is
NULL.  Records that don't fit their file's header are set apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.sources.staging import (
    EXTRACT_COLUMNS,
    LINEAGE_COLUMNS,
    SUBJECTS,
    extract_schema,
    staging_path,
)
from starling.sources.storage import write_table, write_tables

QUOTED = '"(?:[^"]++|"")*+"'
#: A record: quoted fields, which begin after a comma or a line, and other text of its line.
RECORD = f'(?:(?<![^,\\r\\n]){QUOTED}|[^,"\\r\\n]++|[,"])++'
#: A field behind its comma.
FIELD = f",({QUOTED}(?=,|\\z)|[^,]*+)"
#: A piece of a file: some thousand whole records with the line breaks behind them.
PIECE = f"(?:{RECORD}[\\r\\n]*+){{1,4096}}+"
#: Spark setting for the rows that are read from Parquet at once.
READ_ROWS = "spark.sql.parquet.columnarReaderBatchSize"
#: Cores for each task that reads whole files, as it holds the text of a Parquet page twice.
READER_CORES = 4


def record_fields(record: Column) -> Column:
    """Fields of one CSV record as text; NULL for empty ones."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1))
    return F.transform(raw, lambda f: F.nullif(
        F.when(f.rlike(f"^{QUOTED}\\z"), F.replace(F.substr(f, F.lit(2), F.length(f) - 2),
                                                   F.lit('""'), F.lit('"'))).otherwise(f), F.lit("")))


def read_by_few(files: DataFrame) -> DataFrame:
    """The same rows, read by one task for every ``READER_CORES`` cores.

    A page of a Parquet file can hold hundreds of megabytes of text.  A task
    reads its pages one after another, so an executor holds few of them at once.
    """
    return files.coalesce(max(1, files.sparkSession.sparkContext.defaultParallelism // READER_CORES))


def parse_records(files: DataFrame) -> DataFrame:
    """Every record after the header: ``file_name, subject, extracted_at, record, fields, fits``.

    ``fits`` is false for a record with more or fewer fields than the header,
    and for all records of a file whose header isn't the subject's.
    """
    wanted = F.create_map(*[x for s in SUBJECTS for x in (
        F.lit(s), F.array(*[F.lit(name) for name, _ in EXTRACT_COLUMNS[s]]))])[F.col("subject")]
    origin = ["file_name", "subject", "extracted_at"]
    # Only pieces leave the task that holds a file's whole text, so its size doesn't
    # multiply by its records, and the records of a large file are parsed by many tasks.
    pieces = (read_by_few(files).select(*origin, F.regexp_extract_all("content", F.lit(PIECE), F.lit(0)).alias("pieces"))
              .select(*origin, "pieces", F.regexp_extract(F.get("pieces", F.lit(0)), RECORD, 0).alias("header"))
              .select(*origin, "header", F.posexplode_outer("pieces").alias("at", "piece"))
              .repartition("file_name", "at"))
    records = F.regexp_extract_all("piece", F.lit(RECORD), F.lit(0))
    first = F.when(F.col("at") == 0, 2).otherwise(1)
    return (pieces.select(*origin, "at", F.coalesce(record_fields(F.col("header")) == wanted, F.lit(False))
                          .alias("known"), records.alias("records"))
            .select(*origin, "known", F.explode(F.slice("records", first, F.size("records"))).alias("record"))
            .withColumn("fields", record_fields(F.col("record")))
            .withColumn("fits", F.col("known") & (F.size("fields") == F.size(wanted)))
            .drop("known"))


def stage_csv_files(spark: SparkSession, files: DataFrame, target: str) -> DataFrame:
    """Write the four staging tables and ``rejected`` under ``target``; count records per file.

    ``files`` has ``file_name, subject, extracted_at, content``.  Returns
    ``file_name, subject, records, staged_rows, rejected_rows`` with a row for
    every file, empty ones included.
    """
    # A row is a whole file: reading some thousand at once would take all of them into memory.
    rows = spark.conf.get(READ_ROWS)
    spark.conf.set(READ_ROWS, "1")
    try:
        write_table(parse_records(files), f"{target}/records")
    finally:
        spark.conf.set(READ_ROWS, rows)
    parsed = spark.read.parquet(f"{target}/records")
    lineage = [F.col("file_name").alias(LINEAGE_COLUMNS[0]),
               F.col("extracted_at").cast("timestamp_ntz").alias(LINEAGE_COLUMNS[1])]
    tables = {staging_path(target, s): parsed.where(F.col("fits") & (F.col("subject") == s)).select(
        *[F.col("fields")[i].alias(f.name) for i, f in enumerate(extract_schema(s).fields)], *lineage)
        for s in SUBJECTS}
    tables[f"{target}/rejected"] = parsed.where(~F.col("fits")).select(
        "file_name", "subject", "extracted_at", "record")
    write_tables(tables)
    counts = parsed.groupBy(F.col("file_name").alias("of")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("fits").alias("ok"))
    n, ok = F.coalesce("n", F.lit(0)), F.coalesce("ok", F.lit(0))
    return files.join(counts, files["file_name"] == counts["of"], "left").select(
        "file_name", "subject", n.alias("records"), ok.alias("staged_rows"),
        (n - ok).alias("rejected_rows"))
