"""Table storage: the shared work folder, table writes and published builds.

A build is written to a fresh folder of its own and becomes visible only when
its publication record is written last, so an interrupted build is never read
and a rerun simply writes a new folder.  Readers take the newest published
build.  All locations live under the shared folder that the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local path.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


#: Setting that names the folder for stored tables, if not ``spark.checkpoint.dir``.
ROOT_SETTING = "spark.starling.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables, the same one in every session.

    It comes from ``spark.starling.dir`` or else from ``spark.checkpoint.dir``.
    Only where neither is set does the folder that the session itself uses for
    checkpoints serve; Spark names that one anew for each application.
    """
    path = spark.conf.get(ROOT_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:  # a remote (Spark Connect) session has no local context
            path = None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared work area, e.g. ``work_dir(spark, 'warehouse')``."""
    return "/".join([shared_dir(spark), "starling", *parts])


def new_run_id() -> str:
    """A sortable, unique name for one run's output folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a DataFrame as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_tables(tables: dict[str, DataFrame], threads: int = 4,
                 partition_by: list[str] | None = None) -> None:
    """Write independent tables (path -> DataFrame) as concurrent Spark jobs.

    Each write is its own job; submitting them from several driver threads
    lets the scheduler run their stages side by side instead of one job
    leaving the cluster idle while a small stage finishes.
    """
    if len(tables) <= 1 or threads <= 1:
        for path, df in tables.items():
            write_table(df, path, partition_by=partition_by)
        return
    with ThreadPoolExecutor(max_workers=min(threads, len(tables))) as pool:
        futures = [pool.submit(write_table, df, path, "overwrite", partition_by)
                   for path, df in tables.items()]
        for f in futures:
            f.result()


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths``: names, sizes and modification times.

    File contents are not read.  The digest combines a sum of per-file
    hashes, so it is computed in parallel and does not depend on listing
    order; any added, removed, resized or rewritten file changes it.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(paths).select("path", "length", "modificationTime"))
    h = F.pmod(F.xxhash64("path", "length", "modificationTime"), F.lit(2147483647))
    row = files.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("s"),
                    F.max("modificationTime").alias("t")).first()
    return hashlib.sha1(f"{row['n']}|{row['s']}|{row['t']}".encode()).hexdigest()[:20]


def publish(spark: SparkSession, root: str, build_id: str, summary: DataFrame,
            source: str = "any", shelf: str = "published") -> None:
    """Mark ``root/builds/build_id`` as published by writing its record last.

    The record lands under ``<shelf>/source=<source>/build=<build_id>``, so
    finding the newest build of one input is a listing, not a query.  The
    shelf ``written`` lists complete builds whose constraints aren't checked.
    """
    write_table(summary, f"{root}/{shelf}/source={source}/build={build_id}")


def latest_build(spark: SparkSession, root: str, source: str | None = None,
                 shelf: str = "published", folder: str = "builds") -> str | None:
    """Folder of the newest published build under ``root``, or None.

    With ``source``, only builds made from input with that fingerprint count.
    """
    where = f"{root}/{shelf}" + (f"/source={source}" if source is not None else "")
    try:
        files = spark.read.parquet(where).inputFiles()
    except AnalysisException:
        return None
    builds = [seg[len("build="):] for f in files for seg in f.split("/") if seg.startswith("build=")]
    return f"{root}/{folder}/{max(builds)}" if builds else None
