"""Staging sources: the four raw extracts, read verbatim as text.

Every extract column is nullable text.  Numbers keep their thousands
separators and percent signs and codes keep their leading zeros, so nothing
is inferred or cast on the way in; cleaning happens when facts are loaded.
Each staged row also carries the extract file it came from (``SOURCE_FILE``)
and the time that file was extracted (``EXTRACTED_AT``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUBJECTS = ("enrollment", "attendance", "staffing", "expenditures")

# Declared extract columns with their maximum text widths, in file order.
EXPENDITURES_COLUMNS = [
    ("SY", 10), ("DIST_CODE", 20), ("DIST_NAME", 200), ("IND_CAT", 200),
    ("IND_SUBCAT", 200), ("IND_VALUE", 50), ("IND_VALUE_TYPE", 50),
]
ENROLLMENT_COLUMNS = [
    ("SY", 10), ("DIST_CODE", 20), ("DIST_NAME", 200), ("ORG_CODE", 20),
    ("ORG_NAME", 200), ("ORG_TYPE", 50), ("TOTAL_CNT", 20),
    ("PK_CNT", 20), ("K_CNT", 20), ("G1_CNT", 20), ("G2_CNT", 20), ("G3_CNT", 20),
    ("G4_CNT", 20), ("G5_CNT", 20), ("G6_CNT", 20), ("G7_CNT", 20), ("G8_CNT", 20),
    ("G9_CNT", 20), ("G10_CNT", 20), ("G11_CNT", 20), ("G12_CNT", 20), ("SP_CNT", 20),
    ("AIAN_PCT", 20), ("AS_PCT", 20), ("BAA_PCT", 20), ("HL_PCT", 20), ("MNHL_PCT", 20),
    ("NHPI_PCT", 20), ("WH_PCT", 20), ("FE_PCT", 20), ("MA_PCT", 20), ("NB_PCT", 20),
    ("EL_CNT", 20), ("EL_PCT", 20), ("FLNE_CNT", 20), ("FLNE_PCT", 20),
    ("HN_CNT", 20), ("HN_PCT", 20), ("LI_CNT", 20), ("LI_PCT", 20),
    ("ECD_CNT", 20), ("ECD_PCT", 20), ("SWD_CNT", 20), ("SWD_PCT", 20),
]
STAFFING_COLUMNS = [
    ("SY", 10), ("DIST_CODE", 20), ("DIST_NAME", 200), ("ORG_CODE", 20),
    ("ORG_NAME", 200), ("ORG_TYPE", 50), ("JOBCLASS_CAT", 200), ("JOBCLASS", 200),
    ("FTE_TOTAL", 20),
    ("AIAN_CNT", 20), ("AIAN_PCT", 20), ("AS_CNT", 20), ("AS_PCT", 20),
    ("BAA_CNT", 20), ("BAA_PCT", 20), ("HL_CNT", 20), ("HL_PCT", 20),
    ("MNHL_CNT", 20), ("MNHL_PCT", 20), ("NHPI_CNT", 20), ("NHPI_PCT", 20),
    ("WH_CNT", 20), ("WH_PCT", 20), ("FE_CNT", 20), ("FE_PCT", 20),
    ("MA_CNT", 20), ("MA_PCT", 20),
]
ATTENDANCE_COLUMNS = [
    ("SY", 10), ("ATTEND_PERIOD", 20), ("DIST_CODE", 20), ("DIST_NAME", 200),
    ("ORG_CODE", 20), ("ORG_NAME", 200), ("ORG_TYPE", 50), ("STU_GRP", 100),
    ("ATTEND_RATE", 20), ("CNT_AVG_ABS", 20), ("PCT_ABS_10_DAYS", 20),
    ("PCT_CHRON_ABS_10", 20), ("PCT_CHRON_ABS_20", 20), ("PCT_UNEXC_10_DAYS", 20),
    ("DISTRICT_AND_SCHOOL", 400),
]

EXTRACT_COLUMNS = {
    "enrollment": ENROLLMENT_COLUMNS,
    "attendance": ATTENDANCE_COLUMNS,
    "staffing": STAFFING_COLUMNS,
    "expenditures": EXPENDITURES_COLUMNS,
}

LINEAGE_COLUMNS = ("SOURCE_FILE", "EXTRACTED_AT")

# Columns that identify one staged fact: a later revision of the same key
# replaces the earlier one.
NATURAL_KEYS = {
    "enrollment": ("SY", "ORG_CODE"),
    "attendance": ("SY", "ORG_CODE", "ATTEND_PERIOD", "STU_GRP"),
    "staffing": ("SY", "ORG_CODE", "JOBCLASS_CAT", "JOBCLASS"),
    "expenditures": ("SY", "DIST_CODE", "IND_CAT", "IND_SUBCAT"),
}


def extract_schema(subject: str) -> T.StructType:
    """All-text schema of one extract file, in file order."""
    return T.StructType([T.StructField(name, T.StringType(), True)
                         for name, _ in EXTRACT_COLUMNS[subject]])


def staging_schema(subject: str) -> T.StructType:
    """Schema of a staging table: the extract columns plus their lineage."""
    return T.StructType(extract_schema(subject).fields + [
        T.StructField("SOURCE_FILE", T.StringType(), True),
        T.StructField("EXTRACTED_AT", T.TimestampNTZType(), True),
    ])


def staging_table_name(subject: str) -> str:
    return f"stg_{subject}"


@dataclass(frozen=True)
class Staging:
    """The four staging tables of one load."""

    enrollment: DataFrame
    attendance: DataFrame
    staffing: DataFrame
    expenditures: DataFrame

    def table(self, subject: str) -> DataFrame:
        return getattr(self, subject)

    def items(self):
        return [(s, self.table(s)) for s in SUBJECTS]


def read_staging_table(spark: SparkSession, path: str, subject: str) -> DataFrame:
    """Read one staged table stored as Parquet, checked against its schema.

    Columns are selected by name and in declared order, so a table written
    with extra or reordered columns still yields the declared shape; a
    missing column or a non-text column is an error.
    """
    df = spark.read.parquet(path)
    expected = staging_schema(subject)
    actual = {f.name: f.dataType for f in df.schema.fields}
    timestamps = (T.TimestampType(), T.TimestampNTZType())
    for field in expected.fields:
        if field.name not in actual:
            raise ValueError(f"{path}: missing column {field.name}")
        both_times = actual[field.name] in timestamps and field.dataType in timestamps
        if actual[field.name] != field.dataType and not both_times:
            raise ValueError(
                f"{path}: column {field.name} is {actual[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in expected.fields])


def staging_path(folder: str, subject: str) -> str:
    """Path of a subject's staging table under ``folder``, for readers and writers alike."""
    return f"{folder}/{staging_table_name(subject)}.parquet"


def load_staging(spark: SparkSession, source_dir: str) -> Staging:
    """The four staging tables under ``source_dir`` (``stg_<subject>.parquet``)."""
    return Staging(**{
        s: read_staging_table(spark, staging_path(source_dir, s), s)
        for s in SUBJECTS})


def read_staging_csv(spark: SparkSession, path: str, subject: str,
                     extracted_at: Column | None = None) -> DataFrame:
    """Read raw CSV extracts verbatim as text, failing on malformed rows.

    The schema is declared rather than inferred, so ``00420000`` keeps its
    leading zero and ``1,103`` its comma.  The header is checked against the
    declared column names (``enforceSchema=False``) and any row whose shape
    does not fit makes the read fail.  Lineage comes from the file itself:
    its name, and unless ``extracted_at`` is given, its modification time.
    """
    df = (spark.read.schema(extract_schema(subject))
          .option("header", True)
          .option("enforceSchema", False)
          .option("mode", "FAILFAST")
          .option("escape", '"')
          .option("multiLine", True)
          .csv(path))
    when = extracted_at if extracted_at is not None else F.col("_metadata.file_modification_time")
    return df.select(
        *[F.col(f.name) for f in extract_schema(subject).fields],
        F.col("_metadata.file_name").alias("SOURCE_FILE"),
        when.cast("timestamp_ntz").alias("EXTRACTED_AT"),
    )


EXTRACT_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("subject", T.StringType(), False),
    T.StructField("school_year", T.StringType(), False),
    T.StructField("revision", T.IntegerType(), False),
    T.StructField("extracted_at", T.TimestampNTZType(), False),
    T.StructField("line_count", T.LongType(), False),
])


def read_extract_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract file log: one row per delivered file with its line count."""
    return spark.read.parquet(f"{source_dir}/extract_files.parquet").select(
        *[F.col(f.name).cast(f.dataType) for f in EXTRACT_FILES_SCHEMA.fields])
