"""Reporting views: facts joined back to readable names.

No view sorts its rows or removes district rows; district rollups sit beside
their schools, told apart by ``org_type``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.plans.model import Warehouse


def _head(w: Warehouse, df: DataFrame) -> tuple[DataFrame, list]:
    """Join school and year names onto rows carrying school_key and date_key."""
    joined = (df.join(w.dim_date.select("date_key", "school_year", "sy_label"), "date_key")
              .join(w.dim_school.select("school_key", "org_code", "org_name", "org_type",
                                        "dist_name"), "school_key"))
    head = [F.col("school_year"), F.col("sy_label"), F.col("org_code"),
            F.col("org_name").alias("school_name"), F.col("org_type"),
            F.col("dist_name").alias("district_name")]
    return joined, head


def vw_enrollment(w: Warehouse) -> DataFrame:
    """Enrollment by grade with school, year and grade names; one row per fact row."""
    joined, head = _head(w, w.fact_enrollment)
    joined = joined.join(w.dim_grade, "grade_key")
    return joined.select(*head, "grade_code", "grade_label", "grade_order", "enrolled")


def enrollment_totals(w: Warehouse) -> DataFrame:
    """(school_key, date_key, total_enrolled): grade rows summed per school and year."""
    return (w.fact_enrollment.groupBy("school_key", "date_key")
            .agg(F.sum("enrolled").cast("long").alias("total_enrolled")))


def vw_enrollment_by_school(w: Warehouse) -> DataFrame:
    """Total enrollment per school and year, summed over its grade rows."""
    joined, head = _head(w, enrollment_totals(w))
    return joined.select(*head, "total_enrolled")


def vw_attendance(w: Warehouse) -> DataFrame:
    """Attendance for every student group and period, with names."""
    joined, head = _head(w, w.fact_attendance)
    joined = joined.join(w.dim_student_group, "student_group_key")
    return joined.select(*head, "student_group", "is_all_students", "attend_period",
                         "attend_rate", "avg_days_absent", "pct_chronic_abs_10",
                         "pct_chronic_abs_20")


def vw_staffing(w: Warehouse) -> DataFrame:
    """Staff FTE for every job class, with names."""
    joined, head = _head(w, w.fact_staffing)
    joined = joined.join(w.dim_jobclass, "jobclass_key")
    return joined.select(*head, "jobclass_cat", "jobclass", "is_all", "fte_total")


def vw_expenditures(w: Warehouse) -> DataFrame:
    """Spending indicators by district and year, renamed, without codes."""
    joined = (w.fact_expenditures
              .join(w.dim_date.select("date_key", "school_year", "sy_label"), "date_key")
              .join(w.dim_school.select("school_key", "dist_name"), "school_key"))
    return joined.select("school_year", "sy_label", F.col("dist_name").alias("district_name"),
                         F.col("ind_cat").alias("category"),
                         F.col("ind_subcat").alias("subcategory"),
                         F.col("ind_value").alias("value"),
                         F.col("ind_value_type").alias("value_type"))


def all_students_attendance(w: Warehouse) -> DataFrame:
    """All Students means per school and year, across periods, each skipping NULLs."""
    totals = w.dim_student_group.where(F.col("is_all_students")).select("student_group_key")
    return (w.fact_attendance.join(totals, "student_group_key", "left_semi")
            .groupBy("school_key", "date_key")
            .agg(F.avg("attend_rate").alias("attend_rate"),
                 F.avg("avg_days_absent").alias("avg_days_absent"),
                 F.avg("pct_chronic_abs_10").alias("pct_chronic_abs_10")))


def vw_operations_summary(w: Warehouse) -> DataFrame:
    """Flagship dataset: one row per school and year that has enrollment.

    Total enrollment beside the unweighted All Students attendance means
    across periods (NULL when the school-year has no such attendance).
    Both sides are aggregated before they meet, on the same keys, so the
    outer join needs no further shuffle and grades never multiply periods.
    """
    combined = enrollment_totals(w).join(all_students_attendance(w),
                                         ["school_key", "date_key"], "left")
    joined, head = _head(w, combined)
    return joined.select(*head, "total_enrolled", "attend_rate", "avg_days_absent",
                         "pct_chronic_abs_10")


def attendance_by_school(w: Warehouse) -> DataFrame:
    """All Students attendance means per school and year, with or without enrollment."""
    joined, head = _head(w, all_students_attendance(w))
    return joined.select(*head, "attend_rate", "avg_days_absent", "pct_chronic_abs_10")


REPORTING_VIEWS = {
    "vw_enrollment": vw_enrollment,
    "vw_enrollment_by_school": vw_enrollment_by_school,
    "vw_attendance": vw_attendance,
    "vw_staffing": vw_staffing,
    "vw_expenditures": vw_expenditures,
    "vw_operations_summary": vw_operations_summary,
}
