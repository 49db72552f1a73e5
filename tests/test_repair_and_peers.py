"""Repaired staging, comparable districts and named views; all figures are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from starling import jobs
from starling.operators.peers import nearest_peers
from starling.plans import refresh, repair
from starling.sources.storage import new_run_id, work_dir, write_tables
from starling.sources.staging import SUBJECTS, staging_path
from tests.builders import staging

LATER = dt.datetime(2025, 1, 1)


def _nearest(x: np.ndarray, names: list[str], peers: int) -> dict[str, list[str]]:
    out = {}
    for i, at in enumerate(x):
        far = np.sqrt(((x - at) ** 2).sum(1))
        order = sorted((j for j in range(len(x)) if j != i), key=lambda j: (far[j], names[j]))
        out[names[i]] = [(names[j], round(far[j], 9)) for j in order[:peers]]
    return out


@pytest.mark.parametrize("n, features, cell_points, ties", [
    (700, 2, 5, False), (600, 3, 8, True), (400, 4, 20, False), (7, 2, 20, True), (30, 1, 1, True)])
def test_peers_equal_comparing_all_pairs(spark, n, features, cell_points, ties):
    draw = np.random.default_rng(n)
    x = np.exp(draw.normal(size=(n, features)))            # a few far outliers
    if ties:
        x = np.floor(x * 2)
        x[: n // 3] = x[0]                                 # a third of the rows are alike
    names = [f"{i:05d}" for i in draw.permutation(n)]
    columns = [f"f{i}" for i in range(features)]
    points = spark.createDataFrame([(name, *map(float, v)) for name, v in zip(names, x)], ["name", *columns])
    got: dict = {}
    work = work_dir(spark, "tests", new_run_id())
    for r in nearest_peers(points, columns, 10, work, cell_points).orderBy("name", "peer_rank").collect():
        got.setdefault(r["name"], []).append((r["peer"], round(r["distance"], 9)))
    assert got == _nearest(x, names, 10)


def test_years_and_codes_are_repaired(spark):
    years = {"SY2019": "2019", "2018-19": "2019", "1999-00": "2000", " 2019 ": "2019", "2018-2019": "2019",
             "2018-20": "2018-20", "2018-2020": "2018-2020", "sy2019": "sy2019", "SY19": "SY19", "": "", None: None,
             "2018-19x": "2018-19x"}
    codes = {"420000": "00420000", " 7 ": "00000007", "00420000": "00420000", "12a": "12a", "": "", None: None,
             "123456789": "123456789"}
    for cases, fix in ((years, repair.repair_year), (codes, repair.repair_code)):
        rows = spark.createDataFrame([(k,) for k in cases], "raw string").select("raw", fix("raw").alias("fixed"))
        assert {r.raw: r.fixed for r in rows.collect()} == cases


def test_staging_takes_the_most_frequent_spelling(spark):
    labels = ["All Students", "all students ", "All Students", "ALL STUDENTS", "female", "Female", "Other ", None]
    jobs_ = [("Teachers", "ALL"), ("teachers", "All"), ("teachers", None)]
    st = staging(spark, attendance=[{"SY": "SY2024", "ORG_CODE": "42 ", "STU_GRP": g, "ORG_NAME": " x "} for g in labels],
                 staffing=[{"JOBCLASS_CAT": a, "JOBCLASS": b} for a, b in jobs_])
    got = repair.repair_staging(st, work_dir(spark, "tests", new_run_id()))
    rows = got.attendance.collect()
    assert sorted(str(r.STU_GRP) for r in rows) == ["All Students"] * 4 + ["Female"] * 2 + ["None", "Other"]
    assert {(r.SY, r.ORG_CODE, r.ORG_NAME) for r in rows} == {("2024", "00000042", " x ")}
    assert sorted(map(str, ((r.JOBCLASS_CAT, r.JOBCLASS) for r in got.staffing.collect()))) == [
        "('teachers', 'ALL')", "('teachers', 'ALL')", "('teachers', None)"]
    assert st.attendance.where("STU_GRP = 'ALL STUDENTS'").count() == 1


def test_repair_shows_what_each_table_gains(spark):
    org = {"ORG_CODE": "00010010", "ORG_NAME": "Oak", "ORG_TYPE": "School", "DIST_CODE": "00010000"}
    st = staging(spark, enrollment=[{**org, "SY": "2024", "K_CNT": "9"}, {**org, "SY": "2024-25", "K_CNT": "8"},
                                    {**org, "SY": "2024", "ORG_CODE": "10010", "K_CNT": "7"}])
    folder = work_dir(spark, "tests", new_run_id())
    write_tables({staging_path(folder, s): st.table(s) for s in SUBJECTS})
    got = {r.obj: (r.rows_before, r.rows_after) for r in jobs.repair_and_refresh(spark, folder).collect()}
    assert len(got) == 9
    assert (got["dim.school"], got["dim.date"], got["fact.enrollment"]) == ((2, 1), (1, 2), (2, 3))


def test_named_views_follow_new_rows_and_open_in_later_sessions(spark):
    org = {"ORG_CODE": "00010010", "ORG_NAME": "Oak", "ORG_TYPE": "School", "SY": "2024"}
    folder, other = (work_dir(spark, "tests", new_run_id()) for _ in range(2))

    def stage(where, counts):
        st = staging(spark, enrollment=[{**org, "K_CNT": n} for n in counts])
        write_tables({staging_path(where, s): st.table(s) for s in SUBJECTS})

    stage(folder, ["1"]), stage(other, ["1", "2", "3"])
    jobs.publish_views(spark, folder)
    stage(folder, ["1", "2"])
    assert jobs.vw_enrollment(spark, folder).count() == spark.table("vw_enrollment").count() == 2
    jobs.full_refresh(spark, other)                  # another folder's build leaves the names alone
    assert spark.table("vw_enrollment").count() == 2
    later = spark.newSession()
    assert not later.catalog.tableExists("vw_enrollment")
    assert {r[0] for r in jobs.open_views(later, folder).collect()} == set(refresh.VIEW_NAMES)
    assert later.table("vw_enrollment").count() == 2
    with pytest.raises(FileNotFoundError):
        jobs.open_views(later, work_dir(spark, "tests", new_run_id()))
