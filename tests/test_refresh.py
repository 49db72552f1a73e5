"""Builds: reruns, the constraint gate, incremental refresh, streaming and CSV staging."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starling.plans import refresh
from starling.plans.model import Warehouse
from starling.sources.staging import Staging, load_staging, read_staging_csv, read_extract_files
from starling.sources.storage import latest_build, new_run_id, work_dir
from starling.streaming.staging_stream import stream_staging
from tests.builders import staging, table


def natural(w: Warehouse) -> dict[str, list]:
    """Each model table as a sorted list of rows without surrogate keys."""
    school = w.dim_school.select("school_key", "org_code")
    year = w.dim_date.select("date_key", "school_year")
    out = {
        "dim.school": w.dim_school.drop("school_key"),
        "dim.date": w.dim_date.drop("date_key"),
        "dim.grade": w.dim_grade.drop("grade_key"),
        "dim.student_group": w.dim_student_group.drop("student_group_key"),
        "dim.jobclass": w.dim_jobclass.drop("jobclass_key"),
        "fact.enrollment": w.fact_enrollment.join(school, "school_key").join(year, "date_key")
        .join(w.dim_grade.select("grade_key", "grade_code"), "grade_key")
        .drop("school_key", "date_key", "grade_key"),
        "fact.attendance": w.fact_attendance.join(school, "school_key").join(year, "date_key")
        .join(w.dim_student_group.select("student_group_key", "student_group"),
              "student_group_key").drop("school_key", "date_key", "student_group_key"),
        "fact.staffing": w.fact_staffing.join(school, "school_key").join(year, "date_key")
        .join(w.dim_jobclass.select("jobclass_key", "jobclass_cat", "jobclass"), "jobclass_key")
        .drop("school_key", "date_key", "jobclass_key"),
        "fact.expenditures": w.fact_expenditures.join(school, "school_key")
        .join(year, "date_key").drop("school_key", "date_key"),
    }
    return {k: sorted((tuple(r) for r in df.select(sorted(df.columns)).collect()), key=repr)
            for k, df in out.items()}


def test_full_refresh_is_repeatable(spark, sf0001):
    st = load_staging(spark, sf0001)
    root = work_dir(spark, "tests", "repeat", new_run_id())
    first = {r.obj: r.rows for r in refresh.full_refresh(spark, st, root).collect()}
    b1 = latest_build(spark, root)
    second = {r.obj: r.rows for r in refresh.full_refresh(spark, st, root).collect()}
    b2 = latest_build(spark, root)
    assert first == second and first["dim.grade"] == 15 and b1 != b2
    w1, w2 = Warehouse.load(spark, b1), Warehouse.load(spark, b2)
    for name, df in w1.tables():
        a = sorted((tuple(r) for r in df.collect()), key=repr)
        b = sorted((tuple(r) for r in w2.table(name).collect()), key=repr)
        assert a == b, name


def test_gate_refuses_to_publish(spark):
    # An organization name longer than its declared 200 characters breaks a width rule.
    good = staging(spark, enrollment=[{"SY": "2024", "ORG_CODE": "00010010", "ORG_NAME": "Oak",
                                       "PK_CNT": "5"}])
    bad = staging(spark, enrollment=[{"SY": "2024", "ORG_CODE": "00010010", "ORG_NAME": "O" * 201,
                                      "PK_CNT": "5"}])
    root = work_dir(spark, "tests", "gate", new_run_id())
    refresh.full_refresh(spark, good, root)
    published = latest_build(spark, root)
    with pytest.raises(refresh.BuildRejected, match="max_length"):
        refresh.full_refresh(spark, bad, root)
    assert latest_build(spark, root) == published
    names = [r.org_name for r in Warehouse.load(spark, published).dim_school.collect()]
    assert names == ["Oak"]


def _files_before(st: Staging, files, cutoff):
    keep = files.where(F.col("extracted_at") < F.lit(cutoff))
    names = keep.select(F.col("file_name").alias("_f"))
    part = Staging(**{s: df.join(names, df["SOURCE_FILE"] == names["_f"], "left_semi")
                      for s, df in st.items()})
    return part, keep


def test_incremental_equals_full_rebuild(spark, sf0001):
    st = load_staging(spark, sf0001)
    files = read_extract_files(spark, sf0001)
    root = work_dir(spark, "tests", "incremental", new_run_id())
    early, early_files = _files_before(st, files, dt.datetime(2016, 1, 1))
    refresh.incremental_refresh(spark, early, early_files, root, batches=2)
    assert natural(refresh.load_incremental(spark, root)) == natural(Warehouse.derive(spark, early))
    counts = {r.obj: r.rows for r in
              refresh.incremental_refresh(spark, st, files, root, batches=3).collect()}
    full = Warehouse.derive(spark, st)
    assert natural(refresh.load_incremental(spark, root)) == natural(full)
    assert counts == {name: df.count() for name, df in full.tables()}
    applied = spark.read.parquet(f"{root}/applied")
    assert applied.count() == applied.select("file_name").distinct().count()
    again = {r.obj: r.rows for r in refresh.incremental_refresh(spark, st, files, root).collect()}
    assert again == counts


def test_incremental_picks_up_spending_of_new_districts(spark):
    early = dt.datetime(2020, 1, 1)
    late = dt.datetime(2021, 1, 1)
    exp = table(spark, "expenditures", [
        {"SY": "2019", "DIST_CODE": "00020000", "IND_CAT": "Per Pupil",
         "IND_SUBCAT": "Total Expenditures", "IND_VALUE": "10", "SOURCE_FILE": "x1",
         "EXTRACTED_AT": early}])
    enr = table(spark, "enrollment", [
        {"SY": "2019", "ORG_CODE": "00020000", "ORG_NAME": "Late", "PK_CNT": "3",
         "SOURCE_FILE": "e1", "EXTRACTED_AT": late}])
    empty = staging(spark)
    st = Staging(enrollment=enr, attendance=empty.attendance, staffing=empty.staffing,
                 expenditures=exp)
    files = spark.createDataFrame([("x1", "expenditures", "2019", 1, early, 2),
                                   ("e1", "enrollment", "2019", 1, late, 2)],
                                  "file_name string, subject string, school_year string, "
                                  "revision int, extracted_at timestamp_ntz, line_count bigint")
    root = work_dir(spark, "tests", "late", new_run_id())
    refresh.incremental_refresh(spark, st, files, root, batches=2)
    assert natural(refresh.load_incremental(spark, root)) == natural(Warehouse.derive(spark, st))
    assert refresh.load_incremental(spark, root).fact_expenditures.count() == 1


def test_streaming_load_matches_batch_and_survives_restart(spark, tmp_path):
    base = work_dir(spark, "tests", "stream", new_run_id())
    landing = {s: f"{base}/landing/{s}" for s in ("enrollment", "attendance", "staffing",
                                                  "expenditures")}
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2019, 6, 1)
    first = staging(spark, enrollment=[{"SY": "2020", "ORG_CODE": "1", "EXTRACTED_AT": t0}] * 2,
                    attendance=[{"SY": "2020", "ORG_CODE": "1", "EXTRACTED_AT": t0}],
                    staffing=[{"SY": "2020", "EXTRACTED_AT": t0}],
                    expenditures=[{"SY": "2020", "EXTRACTED_AT": t0}])
    for s, df in first.items():
        df.write.mode("append").parquet(landing[s])
    got = {r.subject: (r.staging_rows, r.last_extracted_at) for r in
           stream_staging(spark, landing, f"{base}/staged", f"{base}/ckpt").collect()}
    assert got["enrollment"] == (2, t0)
    # A late row: an older school year, extracted earlier than rows already staged.
    late = staging(spark, enrollment=[{"SY": "2018", "ORG_CODE": "1", "EXTRACTED_AT": t1}])
    late.enrollment.write.mode("append").parquet(landing["enrollment"])
    got = {r.subject: (r.staging_rows, r.last_extracted_at) for r in
           stream_staging(spark, landing, f"{base}/staged", f"{base}/ckpt").collect()}
    assert got == {"enrollment": (3, t0), "attendance": (1, t0), "staffing": (1, t0),
                   "expenditures": (1, t0)}
    staged = spark.read.parquet(f"{base}/staged/stg_enrollment.parquet")
    assert staged.count() == 3


def test_csv_extracts_stay_verbatim(spark, tmp_path):
    # Made-up extract lines: a quoted name with a comma, codes with leading zeros.
    header = "SY,DIST_CODE,DIST_NAME,IND_CAT,IND_SUBCAT,IND_VALUE,IND_VALUE_TYPE"
    lines = [header,
             '2024,00420000,"Springs, North",Per Pupil,Total Expenditures,"23,722.90",Amount',
             "2024,420000,NORTH ,Per Pupil,Teachers,12.5%,Percent",
             ' 2024 ,00420000,,Per Pupil,Teachers,,Amount']
    d = Path(tmp_path) / "csv"
    d.mkdir()
    (d / "exp_2024_v1.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    df = read_staging_csv(spark, str(d), "expenditures")
    rows = df.orderBy("DIST_NAME").collect()
    assert [(r.SY, r.DIST_CODE, r.DIST_NAME, r.IND_VALUE) for r in rows] == [
        (" 2024 ", "00420000", None, None), ("2024", "420000", "NORTH ", "12.5%"),
        ("2024", "00420000", "Springs, North", "23,722.90")]
    assert {r.SOURCE_FILE for r in rows} == {"exp_2024_v1.csv"}
    recon = refresh.csv_file_row_reconciliation(spark, str(d), df).collect()
    assert [tuple(r) for r in recon] == [("exp_2024_v1.csv", 3, 3, True)]
    (d / "bad.csv").write_text(header + "\n2024,1,2,3,4,5,6,7\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_staging_csv(spark, str(d), "expenditures").write.format("noop").mode(
            "overwrite").save()


@pytest.mark.parametrize("batches", [1, 2, 3, 7])
def test_split_by_arrival_keeps_arrival_order(spark, batches):
    base = dt.datetime(2020, 1, 1)
    times = [base + dt.timedelta(days=d) for d in [0, 0, 1, 5, 5, 5, 9, 30, 31, 31, 400]]
    pending = spark.createDataFrame([(f"f{i}", t) for i, t in enumerate(times)],
                                    "file_name string, arrived_at timestamp").repartition(3)
    rows = refresh.split_by_arrival(pending, batches).collect()
    assert sorted(r.file_name for r in rows) == sorted(f"f{i}" for i in range(len(times)))
    steps = {r.step for r in rows}
    assert steps <= set(range(1, batches + 1))
    same_time = {}
    for r in rows:
        same_time.setdefault(r.arrived_at, set()).add(r.step)
    assert all(len(s) == 1 for s in same_time.values())
    spans = {s: [r.arrived_at for r in rows if r.step == s] for s in steps}
    order = sorted(steps)
    for a, b in zip(order, order[1:]):
        assert max(spans[a]) < min(spans[b])


def test_snapshot_diff_of_a_single_delivery(spark):
    # Every made-up row comes from files extracted at one time, so nothing
    # was exported before the latest delivery: every view row is added.
    st = staging(spark,
                 enrollment=[{"SY": "2024", "ORG_CODE": "00010010", "ORG_NAME": "Oak",
                              "ORG_TYPE": "School", "K_CNT": "12", "G1_CNT": "1,003"},
                             {"SY": "2024", "ORG_CODE": "00010010", "ORG_NAME": "Oak",
                              "ORG_TYPE": "School", "K_CNT": "12", "G1_CNT": "1,003"}],
                 attendance=[{"SY": "2024", "ORG_CODE": "00010010", "ORG_NAME": "Oak",
                              "STU_GRP": "All Students", "ATTEND_PERIOD": "End of Year",
                              "ATTEND_RATE": "94.9%"}])
    files = spark.createDataFrame([], "file_name string, subject string, school_year string, "
                                      "revision int, extracted_at timestamp_ntz, "
                                      "line_count bigint")
    earlier = refresh.before_latest_delivery(files, st)
    assert all(df.count() == 0 for _, df in earlier.items())
    run = work_dir(spark, "tests", "snapshots", new_run_id())
    before = refresh.snapshot_views(spark, earlier,
                                    refresh.write_build(spark, earlier, f"{run}/previous"),
                                    f"{run}/before")
    after = refresh.snapshot_views(spark, st, Warehouse.derive(spark, st), f"{run}/after")
    out = {r.view_name: r for r in refresh.view_snapshot_diff(before, after).collect()}
    assert tuple(out["vw_enrollment"])[1:] == (0, 4, 4, 0, 0)
    assert tuple(out["vw_operations_summary"])[1:] == (0, 1, 1, 0, 0)
    assert tuple(out["vw_attendance"])[1:] == (0, 1, 1, 0, 0)
    assert out["vw_dq_checks"].before_rows == out["vw_dq_checks"].after_rows == 7
    assert out["vw_dq_checks"].changed_keys == 0


def test_rows_before_a_delivery_are_found_without_reading_other_subjects(spark, sf0001):
    st = load_staging(spark, sf0001)
    earlier = refresh.before_latest_delivery(read_extract_files(spark, sf0001), st)
    before, now = (sum(rows.count() for _, rows in x.items()) for x in (earlier, st))
    assert 0 < before < now
    assert not any("stg_attendance" in f for f in earlier.enrollment.inputFiles())
