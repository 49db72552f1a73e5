"""Star schema of the school-district warehouse: five dimensions, four facts.

Dimensions carry an integer surrogate key numbered 1..n and a unique natural
key; facts carry surrogate keys and typed measures.  Text comparisons are byte
for byte, so ``'All Students '`` and ``'all students'`` are labels of their
own.  A fact row is kept only when all its lookups succeed (inner joins);
repeated staging rows become repeated facts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.cleaning import (
    clean_count,
    clean_decimal,
    clean_percent,
    parse_year,
    rollup_flag,
    school_year_label,
)
from starling.operators.star import conform_first, resolve_key, surrogate_key, unpivot_columns
from starling.sources.staging import Staging

# Grade columns of the enrollment extract with the grade code each one holds,
# in grade order.
GRADE_COLUMNS = {
    "PK_CNT": "PK", "K_CNT": "K", "G1_CNT": "G1", "G2_CNT": "G2", "G3_CNT": "G3",
    "G4_CNT": "G4", "G5_CNT": "G5", "G6_CNT": "G6", "G7_CNT": "G7", "G8_CNT": "G8",
    "G9_CNT": "G9", "G10_CNT": "G10", "G11_CNT": "G11", "G12_CNT": "G12", "SP_CNT": "SP",
}

# The grade dimension: code, order and label of each grade.
GRADES = [
    ("PK", 0, "Pre-K"), ("K", 1, "Kindergarten"),
    ("G1", 2, "Grade 1"), ("G2", 3, "Grade 2"), ("G3", 4, "Grade 3"),
    ("G4", 5, "Grade 4"), ("G5", 6, "Grade 5"), ("G6", 7, "Grade 6"),
    ("G7", 8, "Grade 7"), ("G8", 9, "Grade 8"), ("G9", 10, "Grade 9"),
    ("G10", 11, "Grade 10"), ("G11", 12, "Grade 11"), ("G12", 13, "Grade 12"),
    ("SP", 14, "Special/Ungraded"),
]

# Labels that mark total rows stored beside their details.
ALL_STUDENTS = "All Students"
ALL_JOBS = "All"
TOTAL_EXPENDITURES = "Total Expenditures"

# Version of the stored model: change it whenever the stored layout or a
# rule of the model changes, so builds made under the old rules are not reused.
MODEL_VERSION = "m4"

DIMENSIONS = ("dim.school", "dim.date", "dim.grade", "dim.student_group", "dim.jobclass")
FACTS = ("fact.enrollment", "fact.attendance", "fact.staffing", "fact.expenditures")
MODEL_TABLES = DIMENSIONS + FACTS

# Surrogate and natural keys of each dimension.
DIMENSION_KEYS = {
    "dim.date": ("date_key", ("school_year",)),
    "dim.school": ("school_key", ("org_code",)),
    "dim.grade": ("grade_key", ("grade_code",)),
    "dim.student_group": ("student_group_key", ("student_group",)),
    "dim.jobclass": ("jobclass_key", ("jobclass_cat", "jobclass")),
}

# Fact-to-dimension references: (fact, key column, dimension).
REFERENCES = [
    ("fact.enrollment", "school_key", "dim.school"),
    ("fact.enrollment", "date_key", "dim.date"),
    ("fact.enrollment", "grade_key", "dim.grade"),
    ("fact.attendance", "school_key", "dim.school"),
    ("fact.attendance", "date_key", "dim.date"),
    ("fact.attendance", "student_group_key", "dim.student_group"),
    ("fact.staffing", "school_key", "dim.school"),
    ("fact.staffing", "date_key", "dim.date"),
    ("fact.staffing", "jobclass_key", "dim.jobclass"),
    ("fact.expenditures", "school_key", "dim.school"),
    ("fact.expenditures", "date_key", "dim.date"),
]

# Columns that may never be NULL, per model table.
REQUIRED_COLUMNS = {
    "dim.date": ("date_key", "school_year", "sy_label"),
    "dim.school": ("school_key", "org_code"),
    "dim.grade": ("grade_key", "grade_code", "grade_order", "grade_label"),
    "dim.student_group": ("student_group_key", "student_group", "is_all_students"),
    "dim.jobclass": ("jobclass_key", "jobclass_cat", "jobclass", "is_all"),
    "fact.enrollment": ("school_key", "date_key", "grade_key"),
    "fact.attendance": ("school_key", "date_key", "student_group_key"),
    "fact.staffing": ("school_key", "date_key", "jobclass_key"),
    "fact.expenditures": ("school_key", "date_key"),
}

# Stored columns and types of each model table.
TABLE_COLUMNS = {
    "dim.school": [("school_key", "int"), ("org_code", "string"), ("org_name", "string"),
                   ("org_type", "string"), ("dist_code", "string"), ("dist_name", "string")],
    "dim.date": [("date_key", "int"), ("school_year", "int"), ("sy_label", "string")],
    "dim.grade": [("grade_key", "int"), ("grade_code", "string"), ("grade_order", "int"),
                  ("grade_label", "string")],
    "dim.student_group": [("student_group_key", "int"), ("student_group", "string"),
                          ("is_all_students", "boolean")],
    "dim.jobclass": [("jobclass_key", "int"), ("jobclass_cat", "string"), ("jobclass", "string"),
                     ("is_all", "boolean")],
    "fact.enrollment": [("school_key", "int"), ("date_key", "int"), ("grade_key", "int"),
                        ("enrolled", "int")],
    "fact.attendance": [("school_key", "int"), ("date_key", "int"), ("student_group_key", "int"),
                        ("attend_period", "string"), ("attend_rate", "decimal(5,2)"),
                        ("avg_days_absent", "decimal(6,2)"),
                        ("pct_chronic_abs_10", "decimal(5,2)"),
                        ("pct_chronic_abs_20", "decimal(5,2)")],
    "fact.staffing": [("school_key", "int"), ("date_key", "int"), ("jobclass_key", "int"),
                      ("fte_total", "decimal(10,1)")],
    "fact.expenditures": [("school_key", "int"), ("date_key", "int"), ("ind_cat", "string"),
                          ("ind_subcat", "string"), ("ind_value", "decimal(18,2)"),
                          ("ind_value_type", "string")],
}
TABLE_SCHEMAS = {name: ", ".join(f"{c} {t}" for c, t in cols)
                 for name, cols in TABLE_COLUMNS.items()}

# Facts are stored partitioned by school year, so a year filter on the date
# dimension prunes fact files at run time.
FACT_PARTITION = "date_key"

# Declared text widths of model columns.
MODEL_WIDTHS = {
    "dim.date": [("sy_label", 9)],
    "dim.school": [("org_code", 20), ("org_name", 200), ("org_type", 50),
                   ("dist_code", 20), ("dist_name", 200)],
    "dim.grade": [("grade_code", 10), ("grade_label", 20)],
    "dim.student_group": [("student_group", 100)],
    "dim.jobclass": [("jobclass_cat", 200), ("jobclass", 200)],
    "fact.attendance": [("attend_period", 20)],
    "fact.expenditures": [("ind_cat", 200), ("ind_subcat", 200), ("ind_value_type", 50)],
}


# ---------------------------------------------------------------- dimensions

def key_dimension(rows: DataFrame, table: str) -> DataFrame:
    """Number a deduplicated dimension 1..n on its surrogate key column."""
    key, natural = DIMENSION_KEYS[table]
    return surrogate_key(rows, list(natural), key)


def school_years(staging: Staging) -> DataFrame:
    """Every school year that casts from any staging table, with its label.

    Years are cast first and deduplicated after, so ``'2019'`` and
    ``' 2019 '`` are one year; years absent from every source are not filled in.
    """
    years = None
    for _, df in staging.items():
        y = df.select(parse_year("SY").alias("school_year")).where(F.col("school_year").isNotNull())
        years = y if years is None else years.unionByName(y)
    return years.distinct().select("school_year",
                                   school_year_label("school_year").alias("sy_label"))


def dim_date(staging: Staging) -> DataFrame:
    """The school-year dimension: ``school_years`` keyed 1..n as ``date_key``."""
    return key_dimension(school_years(staging), "dim.date")


ORG_COLUMNS = ["ORG_CODE", "ORG_NAME", "ORG_TYPE", "DIST_CODE", "DIST_NAME"]


def organizations(staging: Staging) -> DataFrame:
    """One row per non-NULL organization code in enrollment, attendance or staffing.

    The whole source row with the smallest name (byte order, NULL first)
    supplies the attributes, ties broken by type, district code and district
    name; so a renamed school shows its alphabetically first name.  District
    rollup rows are organizations too.  Spending rows contribute nothing.
    """
    orgs = (staging.enrollment.select(*ORG_COLUMNS)
            .unionByName(staging.attendance.select(*ORG_COLUMNS))
            .unionByName(staging.staffing.select(*ORG_COLUMNS)))
    best = conform_first(orgs, "ORG_CODE", ["ORG_NAME", "ORG_TYPE", "DIST_CODE", "DIST_NAME"])
    return best.select(F.col("ORG_CODE").alias("org_code"), F.col("ORG_NAME").alias("org_name"),
                       F.col("ORG_TYPE").alias("org_type"), F.col("DIST_CODE").alias("dist_code"),
                       F.col("DIST_NAME").alias("dist_name"))


def dim_school(staging: Staging) -> DataFrame:
    """The organization dimension: ``organizations`` keyed 1..n as ``school_key``."""
    return key_dimension(organizations(staging), "dim.school")


def dim_grade(spark: SparkSession) -> DataFrame:
    """The fifteen grades, keyed by grade order plus one."""
    rows = [(order + 1, code, order, label) for code, order, label in GRADES]
    return spark.createDataFrame(
        rows, "grade_key int, grade_code string, grade_order int, grade_label string")


def student_groups(staging: Staging) -> DataFrame:
    """Distinct non-NULL student groups, flagging the all-students total."""
    return (staging.attendance.select(F.col("STU_GRP").alias("student_group"))
            .where(F.col("student_group").isNotNull()).distinct()
            .select("student_group",
                    rollup_flag({"student_group": ALL_STUDENTS}).alias("is_all_students")))


def dim_student_group(staging: Staging) -> DataFrame:
    """The student group dimension, keyed 1..n as ``student_group_key``."""
    return key_dimension(student_groups(staging), "dim.student_group")


def job_classes(staging: Staging) -> DataFrame:
    """Distinct (category, class) pairs with both parts present; flags (All, All)."""
    return (staging.staffing.select(F.col("JOBCLASS_CAT").alias("jobclass_cat"),
                                    F.col("JOBCLASS").alias("jobclass"))
            .where(F.col("jobclass_cat").isNotNull() & F.col("jobclass").isNotNull())
            .distinct()
            .select("jobclass_cat", "jobclass",
                    rollup_flag({"jobclass_cat": ALL_JOBS, "jobclass": ALL_JOBS}).alias("is_all")))


def dim_jobclass(staging: Staging) -> DataFrame:
    """The job class dimension, keyed 1..n as ``jobclass_key``."""
    return key_dimension(job_classes(staging), "dim.jobclass")


# --------------------------------------------------------------------- facts

def unpivot_grades(enrollment: DataFrame) -> DataFrame:
    """Fifteen rows per enrollment row, one per grade column, text kept as is."""
    return unpivot_columns(enrollment.select("SY", "ORG_CODE", *GRADE_COLUMNS), ["SY", "ORG_CODE"],
                           GRADE_COLUMNS, "grade_code", "enrolled_text")


@dataclass(frozen=True)
class Dimensions:
    school: DataFrame
    date: DataFrame
    grade: DataFrame
    student_group: DataFrame
    jobclass: DataFrame
    # Dimensions known to be small enough to broadcast into fact loads.
    broadcastable: frozenset = frozenset({"grade"})

    def small(self, name: str) -> bool:
        return name in self.broadcastable


def _school_and_year(df: DataFrame, dims: Dimensions, code_col: str = "ORG_CODE") -> DataFrame:
    keyed = resolve_key(df, dims.school, {code_col: "org_code"}, "school_key",
                        broadcast=dims.small("school"))
    return resolve_key(keyed.withColumn("_year", parse_year("SY")).drop("SY"), dims.date,
                       {"_year": "school_year"}, "date_key", broadcast=dims.small("date"))


def fact_enrollment(enrollment: DataFrame, dims: Dimensions) -> DataFrame:
    """One row per staging row and grade cell with a usable head count.

    School and year are looked up once per staging row, before its grades
    become rows.  Counts lose their thousands separators and are safe-cast;
    NULL counts (blanks, markers, decimals) drop, zeros and negatives stay.
    """
    rows = _school_and_year(enrollment.select("SY", "ORG_CODE", *GRADE_COLUMNS), dims)
    cells = (unpivot_columns(rows, ["school_key", "date_key"], GRADE_COLUMNS, "grade_code", "enrolled_text")
             .withColumn("enrolled", clean_count("enrolled_text")).drop("enrolled_text")
             .where(F.col("enrolled").isNotNull()))
    keyed = resolve_key(cells, dims.grade, {"grade_code": "grade_code"}, "grade_key",
                        broadcast=dims.small("grade"))
    return keyed.select("school_key", "date_key", "grade_key", "enrolled")


def fact_attendance(attendance: DataFrame, dims: Dimensions) -> DataFrame:
    """One row per staging row matching a school, year and student group.

    Rates lose only their ``%`` sign and become decimal(5,2) on a 0-100 scale;
    average days absent become decimal(6,2).  NULL measures are kept.
    """
    rows = attendance.select(
        "SY", "ORG_CODE", "STU_GRP", F.col("ATTEND_PERIOD").alias("attend_period"),
        clean_percent("ATTEND_RATE").alias("attend_rate"),
        clean_decimal("CNT_AVG_ABS", 6, 2).alias("avg_days_absent"),
        clean_percent("PCT_CHRON_ABS_10").alias("pct_chronic_abs_10"),
        clean_percent("PCT_CHRON_ABS_20").alias("pct_chronic_abs_20"))
    keyed = _school_and_year(rows, dims)
    keyed = resolve_key(keyed, dims.student_group, {"STU_GRP": "student_group"},
                        "student_group_key", broadcast=dims.small("student_group"))
    return keyed.select("school_key", "date_key", "student_group_key", "attend_period",
                        "attend_rate", "avg_days_absent", "pct_chronic_abs_10",
                        "pct_chronic_abs_20")


def fact_staffing(staffing: DataFrame, dims: Dimensions) -> DataFrame:
    """One row per staging row matching a school, year and job class; FTE as decimal(10,1)."""
    rows = staffing.select("SY", "ORG_CODE", "JOBCLASS_CAT", "JOBCLASS",
                           clean_decimal("FTE_TOTAL", 10, 1).alias("fte_total"))
    keyed = _school_and_year(rows, dims)
    keyed = resolve_key(keyed, dims.jobclass,
                        {"JOBCLASS_CAT": "jobclass_cat", "JOBCLASS": "jobclass"},
                        "jobclass_key", broadcast=dims.small("jobclass"))
    return keyed.select("school_key", "date_key", "jobclass_key", "fte_total")


def fact_expenditures(expenditures: DataFrame, dims: Dimensions) -> DataFrame:
    """One row per spending row whose district code names an organization.

    The district is looked up as an organization code, so a code that lost
    its leading zeros drops.  Values lose their thousands separators and
    become decimal(18,2); ``'12.5%'`` and ``'$5'`` stay as NULL values.
    """
    rows = expenditures.select(
        "SY", "DIST_CODE", F.col("IND_CAT").alias("ind_cat"),
        F.col("IND_SUBCAT").alias("ind_subcat"),
        clean_decimal("IND_VALUE", 18, 2).alias("ind_value"),
        F.col("IND_VALUE_TYPE").alias("ind_value_type"))
    keyed = _school_and_year(rows, dims, code_col="DIST_CODE")
    return keyed.select("school_key", "date_key", "ind_cat", "ind_subcat", "ind_value",
                        "ind_value_type")


# ----------------------------------------------------------------- warehouse

@dataclass(frozen=True)
class Warehouse:
    """The nine model tables, as DataFrames.

    ``derive`` plans them lazily from staging; ``load`` reads a written build.
    """

    dim_school: DataFrame
    dim_date: DataFrame
    dim_grade: DataFrame
    dim_student_group: DataFrame
    dim_jobclass: DataFrame
    fact_enrollment: DataFrame
    fact_attendance: DataFrame
    fact_staffing: DataFrame
    fact_expenditures: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name.replace(".", "_"))

    def tables(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in MODEL_TABLES]

    def dimensions(self, broadcastable: frozenset = frozenset({"grade"})) -> Dimensions:
        return Dimensions(self.dim_school, self.dim_date, self.dim_grade,
                          self.dim_student_group, self.dim_jobclass, broadcastable)

    @staticmethod
    def derive(spark: SparkSession, staging: Staging) -> "Warehouse":
        dims = derive_dimensions(spark, staging)
        return Warehouse.from_dimensions(staging, dims)

    @staticmethod
    def from_dimensions(staging: Staging, dims: Dimensions) -> "Warehouse":
        return Warehouse(
            dim_school=dims.school, dim_date=dims.date, dim_grade=dims.grade,
            dim_student_group=dims.student_group, dim_jobclass=dims.jobclass,
            fact_enrollment=fact_enrollment(staging.enrollment, dims),
            fact_attendance=fact_attendance(staging.attendance, dims),
            fact_staffing=fact_staffing(staging.staffing, dims),
            fact_expenditures=fact_expenditures(staging.expenditures, dims))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Warehouse":
        return Warehouse(**{name.replace(".", "_"): read_model_table(spark, path, name)
                            for name in MODEL_TABLES})

    def with_tables(self, **tables: DataFrame) -> "Warehouse":
        return replace(self, **tables)


def read_model_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One stored model table, in its declared column order, even when empty."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{path}/{name}")
    return df.select(*[c for c, _ in TABLE_COLUMNS[name]])


# Builders of each dimension's rows before numbering.
DIMENSION_ROWS = {
    "dim.school": organizations,
    "dim.date": school_years,
    "dim.student_group": student_groups,
    "dim.jobclass": job_classes,
}


def derive_dimensions(spark: SparkSession, staging: Staging) -> Dimensions:
    return Dimensions(school=dim_school(staging), date=dim_date(staging), grade=dim_grade(spark),
                      student_group=dim_student_group(staging), jobclass=dim_jobclass(staging))
