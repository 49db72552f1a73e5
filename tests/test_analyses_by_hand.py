"""Analyses of staging and the model against results worked out by hand; all figures are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from starling import jobs
from starling.plans import profiling, refresh, versions
from starling.plans.model import Warehouse
from starling.sources.staging import SUBJECTS, staging_path
from starling.sources.storage import latest_build, new_run_id, work_dir, write_tables
from tests.builders import staging

DAY = dt.datetime(2024, 9, 1)
OAK = {"ORG_CODE": "00010010", "ORG_NAME": "Oak", "ORG_TYPE": "School", "DIST_CODE": "00010000", "DIST_NAME": "Town"}
ELM = {**OAK, "ORG_CODE": "00010020", "ORG_NAME": "Elm"}
TOWN = {**OAK, "ORG_CODE": "00010000", "ORG_NAME": "Town", "ORG_TYPE": "District"}
END = {"STU_GRP": "Female", "ATTEND_PERIOD": "End of Year"}
TEACHERS = {"JOBCLASS_CAT": "Teachers", "JOBCLASS": "All"}


@pytest.fixture(scope="module")
def st(spark):
    return staging(
        spark,
        enrollment=[{"SY": "2022", **OAK, "K_CNT": "30"}, {"SY": "2023", **OAK, "ORG_NAME": "Old Oak", "K_CNT": "40"},
                    {"SY": " 2024 ", **OAK, "K_CNT": "50", "G1_CNT": "10"}, {"SY": "2024", **ELM, "K_CNT": "20"},
                    {"SY": "2024", **TOWN, "K_CNT": "90"}, {"SY": "2023", **TOWN, "DIST_CODE": "10000", "K_CNT": "*"},
                    {"SY": "n/a", **OAK, "ORG_NAME": "Wrong"}],
        attendance=[{"SY": "2024", **OAK, **END, "PCT_CHRON_ABS_10": "10%"},
                    {"SY": "2024", **ELM, **END, "PCT_CHRON_ABS_10": "20%"},
                    {"SY": "2024", **ELM, **END, "PCT_CHRON_ABS_10": "*"},
                    {"SY": "2024", **TOWN, **END, "PCT_CHRON_ABS_10": "90%"},
                    {"SY": "2024", **OAK, **END, "ATTEND_PERIOD": "March", "PCT_CHRON_ABS_10": "80%"},
                    {"SY": "2024", "STU_GRP": None}],
        staffing=[{"SY": "2024", **OAK, **TEACHERS, "FTE_TOTAL": "4.0"},
                  {"SY": "2024", **ELM, **TEACHERS, "FTE_TOTAL": "0"},
                  {"SY": "2024", "ORG_CODE": "999", "JOBCLASS_CAT": None, "JOBCLASS": "All"}],
        expenditures=[{"SY": "2024", "DIST_CODE": "10000"}])


@pytest.fixture(scope="module")
def w(spark, st):
    return Warehouse.derive(spark, st)


@pytest.fixture(scope="module")
def folder(spark, st):
    path = work_dir(spark, "tests", new_run_id())
    write_tables({staging_path(path, s): st.table(s) for s in SUBJECTS})
    return path


def test_a_name_that_comes_back_is_a_new_version(spark, st, w):
    found = versions.organization_versions(st)
    assert sorted(tuple(r) for r in found.where("org_code != '999'").collect()) == [
        ("00010000", "Town", 2023, 2024), ("00010010", "Oak", 2022, 2022), ("00010010", "Oak", 2024, 2024),
        ("00010010", "Old Oak", 2023, 2023), ("00010020", "Elm", 2024, 2024)]
    facts = versions.facts_with_valid_names(w, found)
    named = facts["fact.enrollment"].join(w.dim_date, "date_key").where("org_name like '%Oak'")
    assert sorted((r.school_year, r.org_name, r.enrolled) for r in named.collect()) == [
        (2022, "Oak", 30), (2023, "Old Oak", 40), (2024, "Oak", 10), (2024, "Oak", 50)]
    assert all(facts[name].count() == w.table(name).count() for name in facts)


def test_most_rows_give_a_year_its_name(spark):
    rows = [{**OAK, "SY": y, "ORG_NAME": n} for y, n in [
        ("2020", "B"), ("2020", " B "), ("2020", "A"), ("2021", "B"), ("2021", "A"), ("2024", "A"), ("2024", " ")]]
    found = versions.organization_versions(staging(spark, staffing=rows)).collect()
    assert sorted(tuple(r)[1:] for r in found) == [("A", 2021, 2024), ("B", 2020, 2020)]


def test_label_domains_are_sorted_with_null(st):
    assert [r[0] for r in profiling.student_group_domain(st).collect()] == [None, "Female"]
    assert [r[0] for r in profiling.jobclass_category_domain(st).collect()] == [None, "Teachers"]


def test_file_lines_beside_staged_rows(spark, st):
    files = spark.createDataFrame(
        [("enrollment_v1.csv", "enrollment", 8), ("staffing_v1.csv", "staffing", 9), ("lost.csv", "staffing", 3),
         ("attendance_v1.csv", "staffing", 1)], "file_name string, subject string, line_count long")
    assert {tuple(r) for r in refresh.file_row_reconciliation(files, st).collect()} == {
        ("enrollment_v1.csv", 7, 7, True), ("staffing_v1.csv", 8, 3, False), ("lost.csv", 2, 0, False),
        ("attendance_v1.csv", 0, 0, True)}


def test_exports_hold_the_views(spark, folder):
    counts = {r.view_name: r.rows for r in jobs.export_views(spark, folder).collect()}
    assert counts == {
        "vw_enrollment": 6, "vw_enrollment_by_school": 5, "vw_attendance": 5, "vw_staffing": 2, "vw_expenditures": 0,
        "vw_operations_summary": 5, "vw_dq_rowcounts": 4, "vw_dq_coverage": 4, "vw_dq_checks": 7, "vw_dq_flagged": 0}
    export = refresh.latest_export(spark, jobs.warehouse_root(spark, folder))
    stored = spark.read.parquet(f"{export}/vw_enrollment").where("org_code = '00010020'").collect()
    assert [(r.school_year, r.enrolled) for r in stored] == [(2024, 20)]


def test_quality_refresh_returns_the_stored_checks(spark, folder):
    rows = jobs.data_quality_refresh(spark, folder).collect()
    assert len({r.check_name for r in rows}) == 7 and {r.fail_count for r in rows} == {0}
    assert latest_build(spark, jobs.warehouse_root(spark, folder))
