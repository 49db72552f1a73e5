"""Runnable jobs of the school-district warehouse.

Every job takes a Spark session and the folder holding the staging tables
(``stg_enrollment``, ``stg_attendance``, ``stg_staffing``,
``stg_expenditures`` and ``extract_files``, as Parquet) and returns a
DataFrame.  Jobs over the model read the current published build: the
newest one made from exactly the current staging files, built first by a
full refresh when there is none.  Profiles and analyses of the extracts
read staging directly.  Everything stored goes under the shared work
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.diff import stored_export_diff
from starling.plans import (
    attendance,
    comparisons,
    constraints,
    insights,
    profiling,
    quality,
    refresh,
    repair,
    reports,
    suppression,
    versions,
    views,
)
from starling.plans.model import MODEL_VERSION, Warehouse, unpivot_grades as _unpivot_grades
from starling.sources.csv_files import stage_csv_files
from starling.sources.staging import (
    SUBJECTS,
    Staging,
    load_staging,
    read_extract_files,
    read_staging_table,
    staging_path,
)
from starling.sources.storage import (
    fingerprint,
    latest_build,
    new_run_id,
    publish,
    work_dir,
    write_tables,
)


LOG = logging.getLogger(__name__)
#: Session note of the staging folder that the named views show.
VIEWS_OF = "spark.starling.views"


def staging(spark: SparkSession, source_dir: str) -> Staging:
    """The four staging tables under ``source_dir``."""
    return load_staging(spark, source_dir)


def staging_paths(source_dir: str) -> list[str]:
    """Paths of the four staging tables under ``source_dir``."""
    return [staging_path(source_dir, s) for s in SUBJECTS]


def current_build(spark: SparkSession, source_dir: str) -> str:
    """Folder of the published build of the staging tables in ``source_dir``.

    The newest build made from exactly the current staging files; when there
    is none (first use, or staging has changed since), a full refresh runs
    first.  If that build is refused, the last published one still serves.
    """
    root = warehouse_root(spark, source_dir)
    source = build_source(spark, source_dir)
    build = latest_build(spark, root, source)
    if build is None:
        try:
            refresh.full_refresh(spark, staging(spark, source_dir), root, source)
            build = latest_build(spark, root, source)
            follow_views(spark, source_dir, build)
        except refresh.BuildRejected as refused:
            build = latest_build(spark, root)
            if build is None:
                raise
            LOG.warning("reading the last published build, which is older than staging: %s", refused)
    return build


def follow_views(spark: SparkSession, source_dir: str, build: str) -> None:
    """Point the ten named views at a new build, if they show this staging folder."""
    if spark.conf.get(VIEWS_OF, None) == source_key(source_dir):
        refresh.name_views(spark, staging(spark, source_dir), Warehouse.load(spark, build))


def open_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name the ten views over the last published build, without rebuilding; list them.

    For sessions that only read: the tables are stored, the names are the session's own.
    """
    build = latest_build(spark, warehouse_root(spark, source_dir))
    if build is None:
        raise FileNotFoundError(f"nothing is published for {source_dir}; run full_refresh first")
    spark.conf.set(VIEWS_OF, source_key(source_dir))
    refresh.name_views(spark, staging(spark, source_dir), Warehouse.load(spark, build))
    return spark.createDataFrame([(name,) for name in refresh.VIEW_NAMES], "view_name string")


def candidate(spark: SparkSession, source_dir: str) -> Warehouse:
    """The build of the current staging files, published or refused, for constraint reports."""
    root, source = warehouse_root(spark, source_dir), build_source(spark, source_dir)
    build = latest_build(spark, root, source, shelf="written")
    if build is None:
        try:
            refresh.full_refresh(spark, staging(spark, source_dir), root, source)
            follow_views(spark, source_dir, latest_build(spark, root, source))
        except refresh.BuildRejected as refused:
            LOG.warning("not published: %s", refused)
        build = latest_build(spark, root, source, shelf="written")
    return Warehouse.load(spark, build)


def build_source(spark: SparkSession, source_dir: str) -> str:
    """What a build is made from: the model version and the staging files' fingerprint."""
    return f"{MODEL_VERSION}-{fingerprint(spark, staging_paths(source_dir))}"


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The current published build as DataFrames; queries read stored tables."""
    return Warehouse.load(spark, current_build(spark, source_dir))


def derived_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The model planned lazily from staging, without reading or writing a build."""
    return Warehouse.derive(spark, staging(spark, source_dir))


# ---------------------------------------------------------------- dimensions

def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """School-year dimension: every castable year of any staging table, labelled."""
    return warehouse(spark, source_dir).dim_date


def dim_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """Organization dimension: one row per organization code, first name wins."""
    return warehouse(spark, source_dir).dim_school


def dim_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grade dimension: the fifteen grades with their order and label."""
    return warehouse(spark, source_dir).dim_grade


def dim_student_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Student group dimension, flagging the all-students total."""
    return warehouse(spark, source_dir).dim_student_group


def dim_jobclass(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job class dimension, flagging the (All, All) grand total."""
    return warehouse(spark, source_dir).dim_jobclass


# --------------------------------------------------------------------- facts

def unpivot_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifteen rows per enrollment row, one per grade column, text kept."""
    return _unpivot_grades(staging(spark, source_dir).enrollment)


def _natural(w: Warehouse, fact: DataFrame) -> DataFrame:
    return (fact.join(w.dim_school.select("school_key", "org_code"), "school_key")
            .join(w.dim_date.select("date_key", "school_year"), "date_key"))


def fact_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment facts reported by natural keys: org_code, school_year, grade_code."""
    w = warehouse(spark, source_dir)
    return (_natural(w, w.fact_enrollment).join(w.dim_grade, "grade_key")
            .select("org_code", "school_year", "grade_code", "enrolled"))


def fact_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendance facts reported by natural keys, measures cleaned."""
    w = warehouse(spark, source_dir)
    return (_natural(w, w.fact_attendance).join(w.dim_student_group, "student_group_key")
            .select("org_code", "school_year", "student_group", "attend_period", "attend_rate",
                    "avg_days_absent", "pct_chronic_abs_10", "pct_chronic_abs_20"))


def fact_staffing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staffing facts reported by natural keys, FTE cleaned."""
    w = warehouse(spark, source_dir)
    return (_natural(w, w.fact_staffing).join(w.dim_jobclass, "jobclass_key")
            .select("org_code", "school_year", "jobclass_cat", "jobclass", "fte_total"))


def fact_expenditures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending facts reported by the district's code and school year."""
    w = warehouse(spark, source_dir)
    return _natural(w, w.fact_expenditures).select(
        "org_code", "school_year", "ind_cat", "ind_subcat", "ind_value", "ind_value_type")


# ------------------------------------------------------------ reporting views

def vw_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment by grade with school, year and grade names."""
    return views.vw_enrollment(warehouse(spark, source_dir))


def vw_enrollment_by_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total enrollment per organization and year."""
    return views.vw_enrollment_by_school(warehouse(spark, source_dir))


def vw_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendance for every student group and period, with names."""
    return views.vw_attendance(warehouse(spark, source_dir))


def vw_staffing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff FTE for every job class, with names."""
    return views.vw_staffing(warehouse(spark, source_dir))


def vw_expenditures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending indicators by district and year, without codes."""
    return views.vw_expenditures(warehouse(spark, source_dir))


def vw_operations_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: enrollment and All Students attendance per school and year."""
    return views.vw_operations_summary(warehouse(spark, source_dir))


# -------------------------------------------------------------- quality views

def vw_dq_rowcounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging rows beside fact rows, per subject."""
    return quality.vw_dq_rowcounts(spark, staging(spark, source_dir), warehouse(spark, source_dir))


def vw_dq_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """First year, last year and distinct years per fact."""
    return quality.vw_dq_coverage(spark, warehouse(spark, source_dir))


def flagged_absence_and_spending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows behind the chronic absence and per-pupil spending rules."""
    return quality.flagged_absence_and_spending(warehouse(spark, source_dir))


def export_history_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed per view between the two latest exports in ``view_exports``."""
    return stored_export_diff(spark.read.parquet(f"{source_dir}/view_exports.parquet"))


def vw_dq_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven named quality rules, one row each."""
    return quality.vw_dq_checks(spark, warehouse(spark, source_dir))


def vw_dq_flagged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows behind three of the rules, with the bad value as text."""
    return quality.vw_dq_flagged(warehouse(spark, source_dir))


def check_enrollment_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: enrollment facts with a negative head count."""
    return quality.check(spark, warehouse(spark, source_dir), "Enrollment non-negative")


def check_attendance_rate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: attendance rates outside 0-100."""
    return quality.check(spark, warehouse(spark, source_dir), "Attendance rate 0-100")


def check_chronic_absence_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: ten-day chronic absence outside 0-100."""
    return quality.check(spark, warehouse(spark, source_dir), "Chronic absence 0-100")


def check_fte_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: staffing facts with negative FTE."""
    return quality.check(spark, warehouse(spark, source_dir), "Staffing FTE non-negative")


def check_per_pupil_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: total-spending facts that are zero or negative."""
    return quality.check(spark, warehouse(spark, source_dir), "Per-pupil spend positive")


def check_enrollment_school_fk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: enrollment facts whose school key has no school."""
    return quality.check(spark, warehouse(spark, source_dir), "Enrollment school FK valid")


def check_school_codes_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: whether any organization code occurs twice (a 0/1 flag)."""
    return quality.check(spark, warehouse(spark, source_dir), "School codes unique")


def flagged_attendance_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendance facts with a rate outside 0-100."""
    return quality.flagged_attendance_rate(warehouse(spark, source_dir))


def flagged_negative_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment facts with a negative head count."""
    return quality.flagged_negative_enrollment(warehouse(spark, source_dir))


def flagged_negative_fte(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staffing facts with negative FTE."""
    return quality.flagged_negative_fte(warehouse(spark, source_dir))


# ------------------------------------------------------------ staging profile

def staging_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each staging table, repeats included."""
    return profiling.staging_row_counts(spark, staging(spark, source_dir))


def preview_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any five rows of each staging table, as JSON text."""
    return profiling.preview_staging(staging(spark, source_dir))


def distinct_district_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw district codes in enrollment and staffing."""
    return profiling.distinct_district_codes(staging(spark, source_dir))


def rows_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per raw school-year text in each staging table, sorted."""
    return profiling.rows_per_year(staging(spark, source_dir))


def uncastable_total_cnt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw TOTAL_CNT values that do not cast to an integer."""
    return profiling.uncastable_total_cnt(staging(spark, source_dir))


def uncastable_fte_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw FTE_TOTAL values that do not cast to decimal(10,2)."""
    return profiling.uncastable_fte_total(staging(spark, source_dir))


def uncastable_attend_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ATTEND_RATE values that do not cast to decimal(10,2)."""
    return profiling.uncastable_attend_rate(staging(spark, source_dir))


def uncastable_ind_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw IND_VALUE values that do not cast to decimal(18,2)."""
    return profiling.uncastable_ind_value(staging(spark, source_dir))


def student_group_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct student-group labels, NULL included."""
    return profiling.student_group_domain(staging(spark, source_dir))


def jobclass_category_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct job-class categories, NULL included."""
    return profiling.jobclass_category_domain(staging(spark, source_dir))


def staging_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """All post-load profiles of staging in one long table."""
    return profiling.staging_profile(spark, staging(spark, source_dir))


def model_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the nine model tables."""
    return profiling.model_row_counts(spark, warehouse(spark, source_dir))


def enrollment_unmatched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment staging rows whose code names no school."""
    return profiling.enrollment_unmatched(staging(spark, source_dir), warehouse(spark, source_dir))


def file_row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each logged extract file's data lines beside its staged rows."""
    return refresh.file_row_reconciliation(read_extract_files(spark, source_dir),
                                           staging(spark, source_dir))


# ---------------------------------------------------------------- constraints

def validate_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs per required model column."""
    return constraints.validate_not_null(candidate(spark, source_dir))


def validate_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated natural keys per dimension."""
    return constraints.validate_unique(candidate(spark, source_dir))


def validate_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated surrogate keys per dimension."""
    return constraints.validate_primary_key(candidate(spark, source_dir))


def validate_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose key has no dimension row, per reference."""
    return constraints.validate_foreign_key(candidate(spark, source_dir))


def validate_max_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text longer than its declared width, per staging and model column."""
    return constraints.validate_max_length(staging(spark, source_dir),
                                           candidate(spark, source_dir))


def constraint_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per declared model constraint, as checked before publishing."""
    return constraints.constraint_gate(candidate(spark, source_dir))


# ----------------------------------------------------------- dashboard data

def latest_year(w: Warehouse, fact: DataFrame) -> int | None:
    """Latest school year of a fact, from the column that its files are partitioned by."""
    years = w.dim_date.join(fact.select("date_key").distinct(), "date_key", "left_semi")
    return years.agg(F.max("school_year")).first()[0]


def operations_kpi_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly district KPIs from the district rows of the summary."""
    return reports.operations_kpi_trend(vw_operations_summary(spark, source_dir))


def school_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schools of the latest school year, largest first."""
    w = warehouse(spark, source_dir)
    return reports.school_breakdown(views.vw_operations_summary(w), latest_year(w, w.fact_enrollment))


def per_pupil_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total per-pupil spending by district and year."""
    return reports.per_pupil_trend(vw_expenditures(spark, source_dir))


def spending_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending of the latest school year by category and subcategory."""
    w = warehouse(spark, source_dir)
    return reports.spending_breakdown(views.vw_expenditures(w), latest_year(w, w.fact_expenditures))


def subgroup_toggle(spark: SparkSession, source_dir: str) -> DataFrame:
    """The All Students rows of the attendance view."""
    return reports.subgroup_toggle(vw_attendance(spark, source_dir), totals=True)


# ------------------------------------------------------------------ insights

def latest_revision_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write revision-resolved staging tables; report kept rows per file."""
    target = work_dir(spark, "revised", new_run_id())
    tables = insights.latest_revision(staging(spark, source_dir))
    write_tables({staging_path(target, s): df for s, df in tables.items()})
    return insights.kept_rows_per_file(
        {s: spark.read.parquet(staging_path(target, s)) for s in tables})


def duplicate_staging_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging rows that occur more than once, with their copies."""
    return insights.duplicate_staging_rows(staging(spark, source_dir))


def school_name_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every name an organization code carried, with its years."""
    return insights.school_name_history(staging(spark, source_dir))


def organization_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each organization's names with the years they were valid.

    Also writes the enrollment, attendance and staffing facts with the name
    valid in their year.
    """
    root, run = warehouse_root(spark, source_dir), new_run_id()
    w = warehouse(spark, source_dir)
    write_tables({f"{root}/named/{run}/versions": versions.organization_versions(staging(spark, source_dir))})
    found = spark.read.parquet(f"{root}/named/{run}/versions")
    write_tables({f"{root}/named/{run}/{name}": df
                  for name, df in versions.facts_with_valid_names(w, found).items()})
    return found


def district_rollup_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each district's own total beside the sum over its schools."""
    w = warehouse(spark, source_dir)
    return insights.district_rollup_reconciliation(views.vw_enrollment_by_school(w), w)


def students_per_teacher(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolled students per teacher FTE per organization and year."""
    w = warehouse(spark, source_dir)
    return insights.students_per_teacher(views.vw_enrollment_by_school(w), views.vw_staffing(w))


def chronic_absence_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean chronic absence per student group and year, schools only."""
    return insights.chronic_absence_by_group(vw_attendance(spark, source_dir))


def org_code_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes that lost leading zeros, padded back to eight digits."""
    return insights.org_code_repair(staging(spark, source_dir))


def approx_schools_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct organizations reporting attendance per year."""
    return insights.approx_schools_per_year(staging(spark, source_dir).attendance)


def attendance_rate_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of school attendance rates per year."""
    return insights.attendance_rate_quantiles(vw_attendance(spark, source_dir))


def enrollment_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next year's enrollment per organization from its trend."""
    return insights.enrollment_forecast(
        insights.current_enrollment(staging(spark, source_dir).enrollment))


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast error per organization when its last year is held out and predicted."""
    return insights.forecast_backtest(
        insights.current_enrollment(staging(spark, source_dir).enrollment))


def attendance_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Organization-years whose attendance departs from history and peers."""
    return insights.attendance_anomalies(views.attendance_by_school(warehouse(spark, source_dir)))


def attendance_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of years in which an organization's attendance kept one level."""
    return attendance.attendance_change_points(warehouse(spark, source_dir))


def expected_chronic_absence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chronic absence of schools beside what their students' needs suggest."""
    return attendance.expected_chronic_absence(staging(spark, source_dir).enrollment, warehouse(spark, source_dir))


def grade_progression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each class of students beside itself one grade and year earlier."""
    return comparisons.grade_progression(staging(spark, source_dir).enrollment)


def staff_student_representation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Populations among staff and students per organization and year."""
    return comparisons.staff_student_representation(staging(spark, source_dir))


def comparable_districts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten districts most like each district in size and student needs."""
    work = work_dir(spark, "peers", new_run_id())
    return comparisons.comparable_districts(staging(spark, source_dir).enrollment, work)


def suppressed_count_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """What published totals reveal of each withheld head count."""
    return suppression.suppressed_count_bounds(staging(spark, source_dir).enrollment)


def district_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment, attendance, staff and spending per district and year, from current rows."""
    run = f"{warehouse_root(spark, source_dir)}/current_rows/{new_run_id()}"
    current = refresh.stored_staging(
        spark, comparisons.current_staging(staging(spark, source_dir)), f"{run}/staging")
    return comparisons.district_scorecard(refresh.write_build(spark, current, f"{run}/build"))


def dropped_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the staging rows that give no fact, with the reason; count them per file."""
    rows = comparisons.dropped_rows(staging(spark, source_dir), warehouse(spark, source_dir))
    target = f"{warehouse_root(spark, source_dir)}/dropped/{new_run_id()}"
    write_tables({f"{target}/{s}": df for s, df in rows.items()})
    return comparisons.dropped_row_counts(
        {s: spark.read.schema(df.schema).parquet(f"{target}/{s}") for s, df in rows.items()})


# ---------------------------------------------------------------- build jobs

def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Build folder for one staging source, under the shared work area."""
    return work_dir(spark, "warehouse", source_key(source_dir))


def source_key(source_dir: str) -> str:
    """A short stable name for a staging folder, usable as a path segment."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


def stage_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the delivered extracts as text tables in a new folder; report rows per table."""
    extracts = {s: read_staging_table(spark, staging_path(source_dir, s), s)
                for s in SUBJECTS}
    return refresh.stage_extracts(spark, extracts, work_dir(spark, "staging", new_run_id()))


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and publish the model from the staging tables in ``source_dir``."""
    root, source = warehouse_root(spark, source_dir), build_source(spark, source_dir)
    counts = refresh.full_refresh(spark, staging(spark, source_dir), root, source)
    follow_views(spark, source_dir, latest_build(spark, root, source))
    return counts


def repair_and_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per model table before and after damaged years, codes and labels are repaired.

    The repaired staging tables and their build are stored beside the
    published ones, which stay as they are.
    """
    root = f"{warehouse_root(spark, source_dir)}/repaired"
    before = profiling.model_row_counts(spark, warehouse(spark, source_dir)).toDF("obj", "rows_before")
    repaired = repair.repair_staging(staging(spark, source_dir), f"{root}/staging/{new_run_id()}")
    after = refresh.full_refresh(spark, repaired, root).toDF("obj", "rows_after")
    return before.join(after, "obj")


def publish_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the ten views over the current build (refreshed first if stale).

    From then on they follow every new build of this folder in the session;
    later sessions name them with :func:`open_views`.
    """
    w = warehouse(spark, source_dir)
    spark.conf.set(VIEWS_OF, source_key(source_dir))
    return refresh.publish_views(spark, staging(spark, source_dir), w)


def export_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot the ten views of the current build for the reporting tool."""
    root = warehouse_root(spark, source_dir)
    return refresh.export_views(spark, staging(spark, source_dir), warehouse(spark, source_dir),
                                root)


def view_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the latest delivery of extract files changed in each of the ten views.

    Builds the model from the staged rows of earlier files, stores a snapshot
    of its views and one of the current build's views, and compares the two.
    """
    st = staging(spark, source_dir)
    earlier = refresh.before_latest_delivery(read_extract_files(spark, source_dir), st)
    run = f"{warehouse_root(spark, source_dir)}/snapshots/{new_run_id()}"
    previous = refresh.write_build(spark, earlier, f"{run}/previous_build")
    before = refresh.snapshot_views(spark, earlier, previous, f"{run}/before")
    after = refresh.snapshot_views(spark, st, warehouse(spark, source_dir), f"{run}/after")
    return refresh.view_snapshot_diff(before, after)


def data_quality_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute and store the quality datasets of the current build."""
    return refresh.data_quality_refresh(spark, staging(spark, source_dir),
                                        current_build(spark, source_dir))


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply staged extract files in arrival order to an incrementally kept model."""
    root = work_dir(spark, "incremental", MODEL_VERSION, source_key(source_dir))
    return refresh.incremental_refresh(spark, staging(spark, source_dir),
                                       read_extract_files(spark, source_dir), root)


def staged_csv_folder(spark: SparkSession, source_dir: str) -> tuple[str, DataFrame]:
    """Folder of the staging tables made from ``csv_files``, and the counts per file.

    The same files are staged once: a later run finds what an earlier one
    finished, and a run that stopped halfway counts for nothing.
    """
    path = f"{source_dir}/csv_files.parquet"
    root, source = work_dir(spark, "csv", source_key(source_dir)), fingerprint(spark, [path])
    folder = latest_build(spark, root, source)
    if folder is None:
        load = new_run_id()
        counts = stage_csv_files(spark, spark.read.parquet(path), f"{root}/builds/{load}")
        publish(spark, root, load, counts, source)
        folder = f"{root}/builds/{load}"
    record = f"{root}/published/source={source}/build={folder.rsplit('/', 1)[1]}"
    return folder, spark.read.parquet(record)


def load_csv_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw CSV files, set malformed records apart, and count both per file."""
    return staged_csv_folder(spark, source_dir)[1].select(
        "file_name", "subject", "records", "staged_rows", "rejected_rows")


def csv_to_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """From the raw CSV files to published and exported views; returns the operations summary."""
    folder = staged_csv_folder(spark, source_dir)[0]
    publish_views(spark, folder)
    export_views(spark, folder)
    return vw_operations_summary(spark, folder)
