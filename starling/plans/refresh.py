"""Build jobs: stage extracts, rebuild or refresh the model, publish and export views.

A full refresh writes every table of a new build into its own folder, checks
the declared constraints, and only then writes the build's publication
record; readers always take the newest published build, so a failed or
interrupted refresh never replaces a good one and rerunning is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.diff import snapshot_diff
from starling.operators.profile import lines_per_file, row_counts
from starling.operators.star import conform_first, surrogate_key
from starling.plans import constraints, quality
from starling.plans.model import (
    DIMENSION_KEYS,
    DIMENSION_ROWS,
    DIMENSIONS,
    FACT_PARTITION,
    FACTS,
    ORG_COLUMNS,
    TABLE_COLUMNS,
    TABLE_SCHEMAS,
    Dimensions,
    Warehouse,
    derive_dimensions,
    dim_date as _dim_date,
    dim_grade,
    dim_jobclass as _dim_jobclass,
    dim_student_group as _dim_student_group,
    fact_expenditures,
    key_dimension,
    read_model_table,
)
from starling.plans.quality import QUALITY_VIEWS
from starling.plans.views import REPORTING_VIEWS
from starling.sources.staging import SUBJECTS, Staging, load_staging, staging_path
from starling.sources.storage import (
    latest_build,
    new_run_id,
    publish,
    table_exists,
    work_dir,
    write_table,
    write_tables,
)

# A dimension with at most this many rows is broadcast into fact loads.
BROADCAST_MAX_ROWS = 200_000


class BuildRejected(RuntimeError):
    """A build violated declared constraints and was not published."""


def _counts(spark: SparkSession, tables: list[tuple[str, DataFrame]]) -> DataFrame:
    return row_counts(spark, tables, "obj", "rows")


def _broadcastable(counts: dict[str, int]) -> frozenset:
    small = {name.split(".", 1)[1] for name, n in counts.items()
             if name.startswith("dim.") and n <= BROADCAST_MAX_ROWS}
    return frozenset(small | {"grade"})


def write_build(spark: SparkSession, st: Staging, build: str) -> Warehouse:
    """Write the five dimensions, then the four facts keyed against them.

    Each dimension's rows are first stored unnumbered in the build's work
    area and numbered from there, so numbering reads a small stored table
    instead of deriving it from staging twice.  Facts read the dimensions
    back from storage, so every fact shares one numbering, and each
    dimension's measured size decides whether it is broadcast; a larger one
    is joined by shuffle instead.
    """
    work = f"{build}/_work"
    write_tables({f"{work}/{name}": rows(st) for name, rows in DIMENSION_ROWS.items()})
    keyed = {name: key_dimension(_read_unkeyed(spark, work, name), name)
             for name in DIMENSION_ROWS}
    keyed["dim.grade"] = dim_grade(spark)
    write_tables({f"{build}/{name}": keyed[name] for name in DIMENSIONS})
    loaded = {name: read_model_table(spark, build, name) for name in DIMENSIONS}
    sizes = {r["obj"]: r["rows"] for r in _counts(spark, list(loaded.items())).collect()}
    stored = Dimensions(loaded["dim.school"], loaded["dim.date"], loaded["dim.grade"],
                        loaded["dim.student_group"], loaded["dim.jobclass"],
                        _broadcastable(sizes))
    w = Warehouse.from_dimensions(st, stored)
    # Rows of one school year meet before the write; Spark splits large years
    # and joins small ones, so no task writes a file for every year.
    write_tables({f"{build}/{name}": w.table(name).hint("rebalance", FACT_PARTITION)
                  for name in FACTS}, partition_by=[FACT_PARTITION])
    return Warehouse.load(spark, build)


def stored_staging(spark: SparkSession, st: Staging, folder: str) -> Staging:
    """Write derived staging rows under ``folder`` and read them back.

    A build reads staging about a dozen times; stored rows are derived once.
    """
    write_tables({staging_path(folder, s): df for s, df in st.items()})
    return load_staging(spark, folder)


def _read_unkeyed(spark: SparkSession, work: str, name: str) -> DataFrame:
    key = DIMENSION_KEYS[name][0]
    cols = [(c, t) for c, t in TABLE_COLUMNS[name] if c != key]
    schema = ", ".join(f"{c} {t}" for c, t in cols)
    return spark.read.schema(schema).parquet(f"{work}/{name}").select(*[c for c, _ in cols])


def gate(spark: SparkSession, w: Warehouse) -> DataFrame:
    """Check a build's constraints; return its (obj, rows) when all pass.

    One scan per table yields both the violations and the row counts.
    Raises ``BuildRejected`` when any constraint is violated.
    """
    report = constraints.constraint_report(w).collect()  # one row per constraint
    bad = [r for r in report if r["constraint_name"] != "rows" and r["violations"] > 0]
    if bad:
        listed = ", ".join(f"{r['table_name']}.{r['constraint_name']}={r['violations']}"
                           for r in bad)
        raise BuildRejected(f"build violates constraints: {listed}")
    counts = [(r["table_name"], r["violations"]) for r in report
              if r["constraint_name"] == "rows"]
    return spark.createDataFrame(counts, "obj string, rows bigint")


def full_refresh(spark: SparkSession, st: Staging, root: str, source: str = "any") -> DataFrame:
    """Rebuild the whole model from staging as a new published build.

    Returns (obj, rows) for the nine model tables.  Staging is only read.  A
    build that violates a constraint stays readable as the latest written one,
    for reports on what is wrong, but isn't published.
    ``source`` records which input the build was made from (see
    ``storage.fingerprint``), so readers can tell whether it is current.
    """
    build_id = new_run_id()
    build = f"{root}/builds/{build_id}"
    w = write_build(spark, st, build)
    publish(spark, root, build_id, spark.range(1), source, shelf="written")
    summary = gate(spark, w)
    publish(spark, root, build_id, summary, source)
    return spark.read.parquet(f"{root}/published/source={source}/build={build_id}").select(
        "obj", "rows")


def current_build(spark: SparkSession, root: str) -> Warehouse:
    path = latest_build(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published build under {root}")
    return Warehouse.load(spark, path)


def view_frames(spark: SparkSession, st: Staging, w: Warehouse) -> dict[str, DataFrame]:
    """The six reporting and four quality views over one build."""
    frames = {name: fn(w) for name, fn in REPORTING_VIEWS.items()}
    frames["vw_dq_rowcounts"] = quality.vw_dq_rowcounts(spark, st, w)
    frames["vw_dq_coverage"] = quality.vw_dq_coverage(spark, w)
    frames["vw_dq_checks"] = quality.vw_dq_checks(spark, w)
    frames["vw_dq_flagged"] = quality.vw_dq_flagged(w)
    return frames


VIEW_NAMES = tuple(REPORTING_VIEWS) + QUALITY_VIEWS


# Natural key of each view's rows, for telling changed rows from added ones.
VIEW_KEYS = {
    "vw_enrollment": ("school_year", "org_code", "grade_code"),
    "vw_enrollment_by_school": ("school_year", "org_code"),
    "vw_attendance": ("school_year", "org_code", "student_group", "attend_period"),
    "vw_staffing": ("school_year", "org_code", "jobclass_cat", "jobclass"),
    "vw_expenditures": ("school_year", "district_name", "category", "subcategory", "value_type"),
    "vw_operations_summary": ("school_year", "org_code"),
    "vw_dq_rowcounts": ("subject",),
    "vw_dq_coverage": ("subject",),
    "vw_dq_checks": ("check_name",),
    "vw_dq_flagged": ("issue", "school_name", "school_year"),
}


def view_snapshot_diff(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """(view_name, before_rows, after_rows, added_rows, removed_rows, changed_keys).

    Compares two snapshots of the ten views, view by view, with
    :func:`starling.operators.diff.snapshot_diff` over each view's natural key.
    Pass stored snapshots (see :func:`snapshot_views`): each comparison then
    starts from a scan instead of replanning a build.
    """
    parts = [snapshot_diff(before[n], after[n], VIEW_KEYS[n])
             .select(F.lit(n).alias("view_name"), "*") for n in VIEW_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def before_latest_delivery(files: DataFrame, st: Staging) -> Staging:
    """Staging as it stood before the latest delivery of extract files.

    Rows of every file that arrived at the latest arrival time are left out,
    so the views over this staging are the ones exported before that delivery.
    Finding the arrival times reads all of staging, so they are stored first.
    """
    spark = files.sparkSession
    path = work_dir(spark, "arrivals", new_run_id())
    write_table(arrivals(files, st), path)
    times = spark.read.parquet(path)
    latest = times.agg(F.max("arrived_at")).scalar()
    earlier = times.where(F.col("arrived_at") < latest).select(F.col("file_name").alias("_f"))
    return Staging(**{s: df.join(earlier, df["SOURCE_FILE"] == earlier["_f"], "left_semi")
                      for s, df in st.items()})


def name_views(spark: SparkSession, st: Staging, w: Warehouse) -> None:
    """Point the ten named views at one build."""
    for name, df in view_frames(spark, st, w).items():
        df.createOrReplaceTempView(name)


def publish_views(spark: SparkSession, st: Staging, w: Warehouse) -> DataFrame:
    """Create or replace the ten named views over one build; return (view_name, rows)."""
    name_views(spark, st, w)
    return row_counts(spark, [(n, spark.table(n)) for n in VIEW_NAMES], "view_name", "rows")


def snapshot_views(spark: SparkSession, st: Staging, w: Warehouse,
                   target: str) -> dict[str, DataFrame]:
    """Write each view of a build to ``target/<view_name>``; return them read back."""
    frames = view_frames(spark, st, w)
    write_tables({f"{target}/{name}": frames[name] for name in VIEW_NAMES})
    return {name: spark.read.parquet(f"{target}/{name}") for name in VIEW_NAMES}


def export_views(spark: SparkSession, st: Staging, w: Warehouse, target: str) -> DataFrame:
    """Snapshot each view of a build into a new export under ``target``.

    The export's record is written last, so a stop leaves the previous export
    whole; :func:`latest_export` finds the newest complete one.  Returns
    (view_name, rows) as read back from the snapshots.
    """
    export = new_run_id()
    snapshots = snapshot_views(spark, st, w, f"{target}/exports/{export}")
    counts = row_counts(spark, [(n, snapshots[n]) for n in VIEW_NAMES], "view_name", "rows")
    publish(spark, target, export, counts, shelf="exported")
    return spark.read.parquet(f"{target}/exported/source=any/build={export}").select(
        "view_name", "rows")


def latest_export(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest complete export under ``target``, one subfolder per view."""
    return latest_build(spark, target, shelf="exported", folder="exports")


def data_quality_refresh(spark: SparkSession, st: Staging, build: str) -> DataFrame:
    """Recompute and store the quality datasets of the build at ``build``; return the checks."""
    w = Warehouse.load(spark, build)
    out = f"{build}/quality/{new_run_id()}"
    datasets = {
        "vw_dq_rowcounts": quality.vw_dq_rowcounts(spark, st, w),
        "vw_dq_coverage": quality.vw_dq_coverage(spark, w),
        "vw_dq_checks": quality.vw_dq_checks(spark, w),
        "vw_dq_flagged": quality.vw_dq_flagged(w),
    }
    write_tables({f"{out}/{name}": df for name, df in datasets.items()})
    return spark.read.parquet(f"{out}/vw_dq_checks")


# ------------------------------------------------------------------ staging

def stage_extracts(spark: SparkSession, extracts: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each extract verbatim as a staging table; return (table_name, row_count).

    Nothing is cast, trimmed or removed; the counts are read back from the
    written tables.
    """
    write_tables({staging_path(target, s): extracts[s] for s in SUBJECTS})
    return row_counts(spark, [(s, spark.read.parquet(staging_path(target, s)))
                              for s in SUBJECTS], "table_name", "row_count")


def file_row_reconciliation(files: DataFrame, st: Staging) -> DataFrame:
    """Each logged extract file's data lines beside the rows staged from it."""
    staged = None
    for s, df in st.items():
        part = (df.groupBy("SOURCE_FILE").agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(s).alias("subject"), "SOURCE_FILE", "row_count"))
        staged = part if staged is None else staged.unionByName(part)
    joined = files.join(staged, (files["subject"] == staged["subject"])
                        & (files["file_name"] == staged["SOURCE_FILE"]), "left")
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
    file_rows = (F.col("line_count") - F.lit(1)).cast("long")
    return joined.select("file_name", file_rows.alias("file_rows"), rows.alias("row_count"),
                         (file_rows == rows).alias("matches"))


def csv_file_row_reconciliation(spark: SparkSession, csv_path: str, staged: DataFrame) -> DataFrame:
    """Each delivered CSV file's data lines beside the rows staged from it.

    Lines are counted from the files themselves (less one header line), so a
    row lost in loading, or a quoted line break that joined two lines into
    one row, shows up as a mismatch.
    """
    lines = lines_per_file(spark, csv_path)
    rows = staged.groupBy(F.col("SOURCE_FILE").alias("file_name")).agg(
        F.count(F.lit(1)).alias("row_count"))
    count = F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
    return (lines.join(rows, "file_name", "left")
            .select("file_name", "file_rows", count.alias("row_count"),
                    (F.col("file_rows") == count).alias("matches")))


# -------------------------------------------------------- incremental refresh

def arrivals(files: DataFrame, st: Staging) -> DataFrame:
    """(file_name, arrived_at, first_at, last_at) for every extract file with staged rows.

    Logged files arrive at their extraction time; a staged file missing from
    the log arrives at the latest extraction time of its rows.  A file that
    the log names before its rows are staged hasn't arrived yet.  ``first_at``
    and ``last_at`` bound the extraction times of the file's rows.
    """
    staged = None
    for _, df in st.items():
        part = df.groupBy(F.col("SOURCE_FILE").alias("file_name")).agg(
            F.min("EXTRACTED_AT").alias("first_at"), F.max("EXTRACTED_AT").alias("last_at"))
        staged = part if staged is None else staged.unionByName(part)
    staged = staged.groupBy("file_name").agg(F.min("first_at").alias("first_at"),
                                             F.max("last_at").alias("last_at"))
    logged = files.select("file_name", F.col("extracted_at").alias("logged_at"))
    return (staged.join(logged, "file_name", "left")
            .select("file_name", F.coalesce("logged_at", "last_at").alias("arrived_at"),
                    "first_at", "last_at"))


def _extend_keys(prev: DataFrame, new: DataFrame, natural: list[str], key: str) -> DataFrame:
    """Keep ``prev`` rows and keys; number unseen natural keys after the current maximum."""
    unseen = new.join(prev.select(*natural), natural, "left_anti")
    top = prev.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top")).first()["_top"]
    numbered = surrogate_key(unseen, natural, key)
    numbered = numbered.select((F.col(key) + F.lit(top)).cast("int").alias(key),
                               *[c for c in new.columns])
    return prev.unionByName(numbered)


def _extend_school(prev: DataFrame, st: Staging) -> DataFrame:
    """Merge new organization rows into the school dimension, keeping existing keys.

    The winning row per code is the least by (name, type, district code,
    district name), NULL first, over old and new rows alike, exactly as a full
    rebuild would choose.
    """
    orgs = (st.enrollment.select(*ORG_COLUMNS).unionByName(st.attendance.select(*ORG_COLUMNS))
            .unionByName(st.staffing.select(*ORG_COLUMNS)))
    cand = conform_first(orgs, "ORG_CODE", ["ORG_NAME", "ORG_TYPE", "DIST_CODE", "DIST_NAME"])
    cand = cand.select(F.col("ORG_CODE").alias("org_code"), F.col("ORG_NAME").alias("org_name"),
                       F.col("ORG_TYPE").alias("org_type"), F.col("DIST_CODE").alias("dist_code"),
                       F.col("DIST_NAME").alias("dist_name"))
    attrs = ["org_name", "org_type", "dist_code", "dist_name"]
    merged = (prev.unionByName(cand.withColumn("school_key", F.lit(None).cast("int")))
              .groupBy("org_code")
              .agg(F.min(F.struct(*attrs)).alias("_a"), F.max("school_key").alias("school_key")))
    merged = merged.select("school_key", "org_code", *[F.col(f"_a.{c}").alias(c) for c in attrs])
    known = merged.where(F.col("school_key").isNotNull())
    fresh = merged.where(F.col("school_key").isNull()).drop("school_key")
    return _extend_keys(known, fresh, ["org_code"], "school_key")


def incremental_refresh(spark: SparkSession, st: Staging, files: DataFrame, root: str,
                        batches: int = 4) -> DataFrame:
    """Apply extract files not yet applied, in arrival order, in up to ``batches`` steps.

    After every step the model equals a full rebuild over all rows staged so
    far (natural keys, attributes and facts as multisets); surrogate keys of
    existing dimension rows never change, so earlier facts stay valid and
    only new fact rows are written.  Each step's model is checked against the
    declared constraints, and ``BuildRejected`` ends the run before a step that
    violates one counts.  The applied-file log is written last in each step, so
    a stopped run resumes without applying a file twice.
    Returns (obj, rows) of the model after the last step.
    """
    log_path = f"{root}/applied"
    applied = (spark.read.parquet(log_path) if table_exists(spark, log_path)
               else spark.createDataFrame([], "file_name string, batch int"))
    done = applied.agg(F.coalesce(F.max("batch"), F.lit(0)).alias("b")).first()["b"]
    pending = arrivals(files, st).join(applied, "file_name", "left_anti")
    # One row per pending file, split into steps in arrival order.  The plan
    # is written down before any step runs, so appending to the log cannot
    # reshuffle the steps still to come.
    plan_path = f"{root}/plans/{new_run_id()}"
    write_table(split_by_arrival(pending, batches), plan_path)
    plan = spark.read.parquet(plan_path)
    steps = [r["step"] for r in plan.select("step").distinct().orderBy("step").collect()]
    for step in steps:
        batch = done + 1
        step_files = plan.where(F.col("step") == step)
        _apply_batch(spark, st, applied, step_files, root, batch, done)
        gate(spark, load_step(spark, root, batch))
        write_table(step_files.select("file_name").withColumn("batch", F.lit(batch)), log_path,
                    mode="append")
        applied = spark.read.parquet(log_path)
        done = batch
    if not done:
        return _counts(spark, Warehouse.derive(spark, st).tables())  # nothing is staged yet
    return _counts(spark, load_incremental(spark, root).tables())


def split_by_arrival(pending: DataFrame, batches: int, time_col: str = "arrived_at",
                     step_col: str = "step") -> DataFrame:
    """Add ``step_col`` (1..``batches``): consecutive runs of rows by ``time_col``.

    Step boundaries are approximate quantiles of the time, found by a
    distributed aggregation, so the rows are never sorted in one task.  Rows
    with the same time always share a step; a step may be empty, and then it
    is simply absent.
    """
    # Times may carry no time zone; the session zone orders them the same
    # way (times in a clock-change gap can tie, and then share a step).
    micros = F.unix_micros(F.col(time_col).cast("timestamp"))
    probs = [i / batches for i in range(1, batches)]
    cuts = (pending.select(micros.cast("double").alias("_t")).approxQuantile("_t", probs, 1e-4)
            if probs else [])
    step = F.lit(1)
    for cut in sorted(set(cuts)):
        step = step + F.when(micros.cast("double") > F.lit(cut), 1).otherwise(0)
    return pending.withColumn(step_col, step.cast("int"))


def _take(st: Staging, file_list: DataFrame) -> Staging:
    # A plain semi join: adaptive execution broadcasts the file list when its
    # measured size is small and shuffles it otherwise.
    names = file_list.select(F.col("file_name").alias("_f"))
    return Staging(**{s: df.join(names, df["SOURCE_FILE"] == names["_f"], "left_semi")
                      for s, df in st.items()})


def _within(st: Staging, step_files: DataFrame) -> Staging:
    """Rows of a step's files; the step's extraction times prune the scans."""
    span = step_files.agg(F.min("first_at").alias("a"), F.max("last_at").alias("b")).first()
    time = F.col("EXTRACTED_AT")
    near = Staging(**{s: df.where((time >= F.lit(span["a"])) & (time <= F.lit(span["b"])))
                      for s, df in st.items()})
    return _take(near, step_files)


def _apply_batch(spark, st, applied, step_files, root, batch, prev_batch):
    new = _within(st, step_files)
    if prev_batch == 0:
        dims = derive_dimensions(spark, new)
    else:
        prev = _load_dims(spark, root, prev_batch)
        dims = Dimensions(
            school=_extend_school(prev.school, new),
            date=_extend_keys(prev.date, _dim_date(new).drop("date_key"),
                              ["school_year"], "date_key"),
            grade=dim_grade(spark),
            student_group=_extend_keys(prev.student_group,
                                       _dim_student_group(new).drop("student_group_key"),
                                       ["student_group"], "student_group_key"),
            jobclass=_extend_keys(prev.jobclass, _dim_jobclass(new).drop("jobclass_key"),
                                  ["jobclass_cat", "jobclass"], "jobclass_key"))
    for name, df in zip(DIMENSIONS, [dims.school, dims.date, dims.grade, dims.student_group,
                                     dims.jobclass]):
        write_table(df, f"{root}/dims/batch={batch}/{name}")
    stored = _load_dims(spark, root, batch)
    delta = Warehouse.from_dimensions(new, stored)
    facts = {name: delta.table(name) for name in FACTS}
    if prev_batch > 0:
        # Earlier spending rows whose district code only now names an organization.
        prev_codes = _load_dims(spark, root, prev_batch).school.select("org_code")
        added = stored.school.join(prev_codes, "org_code", "left_anti")
        earlier = _take(st, applied.select("file_name")).expenditures
        earlier = earlier.join(added.select(F.col("org_code").alias("DIST_CODE")), "DIST_CODE",
                               "left_semi")
        facts["fact.expenditures"] = facts["fact.expenditures"].unionByName(
            fact_expenditures(earlier, stored))
    for name, df in facts.items():
        write_table(df, f"{root}/facts/{name}/batch={batch}")


def _load_dims(spark: SparkSession, root: str, batch: int) -> Dimensions:
    t = {name: read_model_table(spark, f"{root}/dims/batch={batch}", name) for name in DIMENSIONS}
    return Dimensions(t["dim.school"], t["dim.date"], t["dim.grade"], t["dim.student_group"],
                      t["dim.jobclass"])


def load_incremental(spark: SparkSession, root: str) -> Warehouse:
    """The incrementally maintained model as of its last committed step."""
    done = spark.read.parquet(f"{root}/applied").agg(F.max("batch").alias("b")).first()["b"]
    return load_step(spark, root, done)


def load_step(spark: SparkSession, root: str, done: int) -> Warehouse:
    """The incrementally maintained model as step ``done`` left it."""
    dims = _load_dims(spark, root, done)
    tables = {"dim_school": dims.school, "dim_date": dims.date, "dim_grade": dims.grade,
              "dim_student_group": dims.student_group, "dim_jobclass": dims.jobclass}
    for name in FACTS:
        df = spark.read.schema(f"{TABLE_SCHEMAS[name]}, batch int").parquet(f"{root}/facts/{name}")
        tables[name.replace(".", "_")] = df.where(F.col("batch") <= F.lit(done)).drop("batch")
    return Warehouse(**tables)
