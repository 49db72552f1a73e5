"""CSV loading and comparisons against results worked out by hand; all figures are made up."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starling import jobs
from starling.plans import refresh
from starling.sources.csv_files import READER_CORES, parse_records, read_by_few, stage_csv_files
from starling.sources.staging import EXTRACT_COLUMNS, load_staging
from starling.sources.storage import new_run_id, work_dir
from tests.builders import staging

DAY = dt.datetime(2024, 9, 1)
LATER = dt.datetime(2025, 1, 1)
OAK = {"ORG_CODE": "00010000", "ORG_NAME": "Oak", "ORG_TYPE": "District", "DIST_CODE": "00010000"}
FILES = "file_name string, subject string, extracted_at timestamp_ntz, content string"


def _header(subject: str) -> str:
    return ",".join(f'"{name}"' for name, _ in EXTRACT_COLUMNS[subject])


def test_csv_records_are_staged_or_set_apart(spark):
    good = ['2024,0042,"Springs, ""North""\nEnd",Per Pupil, x ,"23,722.90",""',
            ",,,,,,", '2024,0042,N 5" pipe,a,b,c,d']
    text = "\n".join([_header("expenditures"), good[0], "", "2024,too,few", *good[1:],
                      "1,2,3,4,5,6,7,8"]) + "\n"
    files = spark.createDataFrame([("a.csv", "expenditures", DAY, text), ("empty.csv", "staffing", DAY, ""),
                                   ("head.csv", "staffing", DAY, _header("staffing")),
                                   ("wrong.csv", "attendance", DAY, _header("staffing") + "\n1,2\n3")], FILES)
    target = work_dir(spark, "tests", "csv", new_run_id())
    got = {r[0]: tuple(r)[2:] for r in stage_csv_files(spark, files, target).collect()}
    assert got == {"a.csv": (5, 3, 2), "empty.csv": (0, 0, 0), "head.csv": (0, 0, 0), "wrong.csv": (2, 0, 2)}
    rows = load_staging(spark, target).expenditures.collect()
    assert {tuple(r)[:7] for r in rows} == {
        ("2024", "0042", 'Springs, "North"\nEnd', "Per Pupil", " x ", "23,722.90", None), (None,) * 7,
        ("2024", "0042", 'N 5" pipe', "a", "b", "c", "d")}
    assert {(r.SOURCE_FILE, r.EXTRACTED_AT) for r in rows} == {("a.csv", DAY)}
    assert spark.read.parquet(f"{target}/rejected").count() == 4


def test_large_csv_files_are_parsed_in_pieces(spark):
    lines = ['2024,0042,"Springs\n\nEnd",a,b,"1,0",%d' % i for i in range(9000)]
    files = spark.createDataFrame(
        [("a.csv", "expenditures", DAY, "\r\n".join([_header("expenditures"), *lines])),
         ("b.csv", "staffing", DAY, "\n".join([_header("expenditures"), *lines, "x"]))], FILES)
    parsed = parse_records(files)
    got = parsed.where("fits").select("file_name", F.get("fields", F.lit(2)), F.get("fields", F.lit(6))).collect()
    assert sorted(map(tuple, got)) == sorted(("a.csv", "Springs\n\nEnd", str(i)) for i in range(9000))
    assert parsed.where("NOT fits").count() == 9001
    # Rows leave what they are taken from behind: no record carries its file's text along.
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    steps = [line for line in plan.splitlines() if "Generate " in line]
    assert steps and all(re.search(r"\), \[\d[\d, ]*\], (true|false), \[", line) for line in steps)


def test_few_tasks_read_whole_csv_files(spark):
    rows = spark.range(0, 64, 1, 64)
    few = read_by_few(rows)
    assert few.rdd.getNumPartitions() <= max(1, spark.sparkContext.defaultParallelism // READER_CORES)
    assert sorted(r[0] for r in few.collect()) == list(range(64))
    files = rows.selectExpr("string(id) file_name", "'staffing' subject", "now() extracted_at", "'a' content")
    assert "Coalesce" in parse_records(files)._jdf.queryExecution().toString()


def test_csv_files_are_parsed_like_by_the_csv_module(spark, sf0001):
    files = spark.read.parquet(f"{sf0001}/csv_files.parquet").collect()
    want = {}
    for f in files:
        header, *records = [r for r in csv.reader(io.StringIO(f.content, newline="")) if r]
        fit = sum(len(r) == len(header) for r in records)
        want[f.file_name] = (f.subject, len(records), fit, len(records) - fit)
    first = jobs.staged_csv_folder(spark, sf0001)[0]
    assert {r[0]: tuple(r)[1:] for r in jobs.load_csv_files(spark, sf0001).collect()} == want
    assert jobs.staged_csv_folder(spark, sf0001)[0] == first   # the same files are staged once


def test_csv_files_reach_the_summary(spark, sf0001):
    summary = jobs.csv_to_dashboard(spark, sf0001)
    assert summary.count() > 0
    assert summary.count() == summary.select("org_code", "school_year").distinct().count()
    assert spark.table("vw_operations_summary").count() == summary.count()


@pytest.fixture(scope="module")
def district(spark):
    spent = {"SY": "2024", "DIST_CODE": "00010000", "IND_CAT": "Per Pupil", "IND_SUBCAT": "Total Expenditures"}
    pupils = {"STU_GRP": "All Students", "ATTEND_PERIOD": "End of Year"}
    return staging(
        spark,
        enrollment=[{"SY": "2024", **OAK, "K_CNT": "7", "EXTRACTED_AT": DAY},
                    {"SY": "2024 ", **OAK, "K_CNT": "100", "EXTRACTED_AT": LATER},
                    {"SY": "2024", **OAK, "ORG_CODE": "2", "ORG_TYPE": "School", "K_CNT": "-"},
                    {"SY": "?", **OAK, "K_CNT": "1"}],
        attendance=[{"SY": "2022", **OAK, **pupils, "STU_GRP": "Female", "ATTEND_RATE": "91%"},
                    {"SY": "2024", **OAK, **pupils, "ATTEND_RATE": "90%"}, {"SY": "2024", **OAK}],
        staffing=[{"SY": "2024", **OAK, "JOBCLASS_CAT": "All", "JOBCLASS": "All", "FTE_TOTAL": "8"},
                  {"SY": "2024", **OAK, "JOBCLASS_CAT": "All", "FTE_TOTAL": "8"}],
        expenditures=[{**spent, "IND_VALUE": "20,000"}, {**spent, "DIST_CODE": "10000", "IND_VALUE": "1"}])


def test_scorecard_model_reads_stored_current_rows(spark, sf0001, monkeypatch):
    read, build = [], refresh.write_build
    monkeypatch.setattr(refresh, "write_build", lambda s, st, path: read.append(st) or build(s, st, path))
    jobs.district_scorecard(spark, sf0001)
    assert all("/current_rows/" in f for _, rows in read[0].items() for f in rows.inputFiles())
