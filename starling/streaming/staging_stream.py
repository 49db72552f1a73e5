"""Stream arriving extract rows into the staging tables and keep their counts current.

Each subject's landing folder is read as a file stream.  Rows are appended
to that subject's staging table through the file sink, whose commit log
makes every row land exactly once even when the job stops and restarts.
A stateful aggregation keeps, per subject, the number of staged rows and
the latest extraction time seen; with no watermark, late rows (an old
school year extracted after newer ones) are accepted, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starling.sources.staging import SUBJECTS, staging_path, staging_schema


def _write_counts(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)
    return write


def start_staging_streams(spark: SparkSession, landing: dict[str, str], target: str,
                          checkpoints: str, files_per_trigger: int | None = None,
                          available_now: bool = False) -> list[StreamingQuery]:
    """Start staging rows that land as Parquet files under ``landing[subject]``.

    Appends to ``target/stg_<subject>.parquet`` and keeps ``target/staging_counts``
    (subject, staging_rows, last_extracted_at) current.  Returns the running
    queries; with ``available_now`` they stop once everything landed so far
    has been processed.  A batch takes all files that wait, or at most
    ``files_per_trigger``.
    """
    limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    streams = {subject: (spark.readStream.schema(staging_schema(subject)).options(**limit)
                         .parquet(landing[subject]))
               for subject in SUBJECTS}
    writers = []
    for subject, stream in streams.items():
        writers.append(stream.writeStream.format("parquet")
                       .option("path", staging_path(target, subject))
                       .option("checkpointLocation", f"{checkpoints}/{subject}")
                       .outputMode("append"))
    tallies = None
    for subject, stream in streams.items():
        t = stream.select(F.lit(subject).alias("subject"), "EXTRACTED_AT")
        tallies = t if tallies is None else tallies.unionByName(t)
    counts = (tallies.groupBy("subject")
              .agg(F.count(F.lit(1)).alias("staging_rows"),
                   F.max("EXTRACTED_AT").alias("last_extracted_at")))
    writers.append(counts.writeStream.outputMode("complete")
                   .foreachBatch(_write_counts(f"{target}/staging_counts"))
                   .option("checkpointLocation", f"{checkpoints}/counts"))
    if available_now:
        writers = [w.trigger(availableNow=True) for w in writers]
    return [w.start() for w in writers]


def stream_staging(spark: SparkSession, landing: dict[str, str], target: str,
                   checkpoints: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stage everything landed so far, then stop; return the counts table.

    Rerunning with the same checkpoints picks up only files that landed since.
    """
    for q in start_staging_streams(spark, landing, target, checkpoints, files_per_trigger,
                                   available_now=True):
        q.awaitTermination()
    return read_counts(spark, target)


def read_counts(spark: SparkSession, target: str) -> DataFrame:
    """(subject, staging_rows, last_extracted_at) for all four subjects; 0 when none."""
    subjects = spark.createDataFrame([(s,) for s in SUBJECTS], "subject string")
    try:
        counts = spark.read.parquet(f"{target}/staging_counts")
    except AnalysisException:
        counts = spark.createDataFrame([], "subject string, staging_rows bigint, "
                                           "last_extracted_at timestamp_ntz")
    return (subjects.join(counts, "subject", "left")
            .select("subject", F.coalesce("staging_rows", F.lit(0)).cast("long")
                    .alias("staging_rows"), "last_extracted_at"))
