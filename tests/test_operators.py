"""Generic operators against brute-force versions on small, odd inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from starling.operators.diff import snapshot_diff
from starling.operators.quality import (
    DistinctRule,
    ReferenceRule,
    RowRule,
    evaluate_rules,
    table_constraints,
)
from starling.operators.star import conform_first, surrogate_key, unpivot_columns
from starling.operators.stats import leave_one_out_z, linear_trend, moments, trend_without_last


@pytest.mark.parametrize("buckets", [1, 3, 8, 64])
def test_surrogate_key_numbers_one_to_n(spark, buckets):
    keys = [f"k{i:03d}" for i in range(200)] + ["", " ", "K001"]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(5)
    out = surrogate_key(df, ["k"], "key", buckets=buckets).collect()
    assert sorted(r.key for r in out) == list(range(1, len(keys) + 1))
    assert sorted(r.k for r in out) == sorted(keys)


def test_surrogate_key_is_a_function_of_the_data(spark):
    rows = [(f"c{i % 37}", i % 3) for i in range(111)]
    a = spark.createDataFrame(rows, "a string, b int").distinct()
    b = spark.createDataFrame(list(reversed(rows)), "a string, b int").repartition(7).distinct()
    ka = {(r.a, r.b): r.key for r in surrogate_key(a, ["a", "b"], "key", 4).collect()}
    kb = {(r.a, r.b): r.key for r in surrogate_key(b, ["a", "b"], "key", 4).collect()}
    assert ka == kb


def test_conform_first_matches_sorting_each_group(spark):
    rows = [("1", None, "x"), ("1", "B", "a"), ("1", "A", None), ("1", "A", "b"),
            ("2", "Z", None), ("2", "Z", "q"), (None, "N", "n"), ("3", "É", "e"), ("3", "E", "f")]
    df = spark.createDataFrame(rows, "code string, name string, kind string")
    got = {r.code: (r.name, r.kind) for r in conform_first(df, "code", ["name", "kind"]).collect()}

    def order(v):
        return (v is not None, v.encode("utf-8") if v is not None else b"")

    want = {}
    for code, name, kind in rows:
        if code is None:
            continue
        cand = (name, kind)
        if code not in want or (order(cand[0]), order(cand[1])) < (order(want[code][0]),
                                                                   order(want[code][1])):
            want[code] = cand
    assert got == want


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([("2019", "a", "1", None), ("2019", "a", "1", None)],
                               "SY string, ORG string, A_CNT string, B_CNT string")
    out = unpivot_columns(df, ["SY", "ORG"], {"A_CNT": "A", "B_CNT": "B"}, "g", "v").collect()
    assert sorted((r.g, r.v) for r in out) == [("A", "1"), ("A", "1"), ("B", None), ("B", None)]


def test_linear_trend_matches_least_squares(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(5):
        n = g + 1
        xs = 2005 + np.arange(n) * 2
        ys = 100 + 7 * g * (xs - 2005) + rng.integers(-5, 5, n)
        rows += [(f"g{g}", int(x), int(y)) for x, y in zip(xs, ys)]
    rows.append(("g9", 2010, None))
    df = spark.createDataFrame(rows, "g string, x int, y int")
    got = {r.g: r for r in linear_trend(df, ["g"], "x", "y", x_origin=2000.0).collect()}
    for g in range(5):
        pts = [(x, y) for k, x, y in rows if k == f"g{g}"]
        xs = np.array([p[0] for p in pts], float)
        ys = np.array([p[1] for p in pts], float)
        if len(pts) > 1:
            slope, icept = np.polyfit(xs, ys, 1)
        else:
            slope, icept = 0.0, ys[0]
        r = got[f"g{g}"]
        assert r.n == len(pts)
        assert r.slope == pytest.approx(slope, abs=1e-6)
        assert r.intercept == pytest.approx(icept, rel=1e-9, abs=1e-6)
        assert r.last_x == int(xs.max())
    assert got["g9"].n == 0


def test_trend_without_last_matches_a_refit(spark):
    rng = np.random.default_rng(11)
    rows = []
    for g in range(6):
        xs = sorted(rng.choice(np.arange(2007, 2027), size=g + 1, replace=False))
        rows += [(f"g{g}", int(x), int(rng.integers(0, 3000))) for x in xs]
    rows += [("g2", 2030, None), ("g9", None, 5)]
    df = spark.createDataFrame(rows, "g string, x int, y int").repartition(3)
    got = {r.g: r for r in trend_without_last(df, ["g"], "x", "y", x_origin=2000.0).collect()}
    assert "g9" not in got
    for g in range(6):
        pts = sorted((x, y) for k, x, y in rows if k == f"g{g}" and x is not None and y is not None)
        held, rest = pts[-1], pts[:-1]
        r = got[f"g{g}"]
        assert (r.n, r.held_x, r.held_y) == (len(rest), held[0], held[1])
        if not rest:
            assert r.slope is None and r.intercept is None and r.mean_y is None
            continue
        xs = np.array([p[0] for p in rest], float)
        ys = np.array([p[1] for p in rest], float)
        slope, icept = np.polyfit(xs, ys, 1) if len(rest) > 1 else (0.0, ys[0])
        assert r.slope == pytest.approx(slope, abs=1e-6)
        assert r.intercept == pytest.approx(icept, rel=1e-9, abs=1e-5)
        assert r.mean_y == pytest.approx(ys.mean())


def test_leave_one_out_z_matches_numpy(spark):
    vals = [1.0, 2.0, 4.0, 8.0, 3.0, None]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v double")
    stats = df.groupBy("g").agg(*moments(F.col("v"), "m"))
    out = df.join(stats, "g").select(
        "v", leave_one_out_z(F.col("v"), F.col("m_n"), F.col("m_s"), F.col("m_ss"), 3).alias("z"))
    got = {r.v: r.z for r in out.collect() if r.v is not None}
    present = [v for v in vals if v is not None]
    for v in present:
        others = list(present)
        others.remove(v)
        want = (v - np.mean(others)) / np.std(others, ddof=1)
        assert got[v] == pytest.approx(want, rel=1e-9)


def test_rules_fail_and_pass(spark):
    fact = spark.createDataFrame([(1, -1), (2, 5), (9, None)], "k int, v int")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "k int, code string")
    rules = [RowRule("neg", "fact", F.col("v") < 0), ReferenceRule("fk", "fact", "k", "dim", "k"),
             DistinctRule("uniq", "dim", "k"), RowRule("none", "fact", F.col("v") > 100)]
    got = [tuple(r) for r in evaluate_rules(spark, {"fact": fact, "dim": dim}, rules).collect()]
    assert got == [("neg", 1, "FAIL"), ("fk", 1, "FAIL"), ("uniq", 1, "FAIL"),
                   ("none", 0, "PASS")]


def test_table_constraints_see_corruption(spark):
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (3, None), (4, "a")],
                                "key int, code string")
    fact = spark.createDataFrame([(1,), (3,), (7,), (None,)], "key int")
    dcheck = {r.constraint_name: r.violations for r in table_constraints(
        dim, "dim", ["key", "code"], unique=[["code"]], primary_key="key",
        widths=[("code", 0)]).collect()}
    assert dcheck == {"not_null(key)": 1, "not_null(code)": 1, "unique(code)": 1,
                      "primary_key(key)": 2, "max_length(code,0)": 4}
    fcheck = {r.constraint_name: r.violations for r in table_constraints(
        fact, "fact", ["key"], references=[("key", dim, "key")]).collect()}
    assert fcheck == {"not_null(key)": 1, "foreign_key(key)": 2}


def _diff_by_hand(before, after, key_len):
    from collections import Counter
    b, a = Counter(before), Counter(after)
    gained, lost = Counter(), Counter()
    for row in set(b) | set(a):
        gained[row[:key_len]] += max(a[row] - b[row], 0)
        lost[row[:key_len]] += max(b[row] - a[row], 0)
    changed = {k for k in gained if gained[k] > 0 and lost[k] > 0}
    return (len(before), len(after),
            sum(v for k, v in gained.items() if k not in changed),
            sum(v for k, v in lost.items() if k not in changed), len(changed))


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_snapshot_diff_matches_counting_by_hand(spark, seed):
    rng = np.random.default_rng(seed)
    keys = ["a", "b", None, "c ", "C"]
    vals = [1.5, 2.0, None]

    def rows(n):
        return [(keys[rng.integers(len(keys))], int(rng.integers(2)),
                 vals[rng.integers(len(vals))]) for _ in range(n)]

    before = rows(40)
    after = before[:25] + rows(20) + before[:3]
    schema = "k string, j int, v double"
    got = snapshot_diff(spark.createDataFrame(before, schema).repartition(3),
                        spark.createDataFrame(after, schema), ["k", "j"]).first()
    assert tuple(got) == _diff_by_hand(before, after, 2)


def test_snapshot_diff_of_equal_and_empty_snapshots(spark):
    rows = [("a", 1, 1.0), ("a", 1, 1.0), (None, None, None)]
    df = spark.createDataFrame(rows, "k string, j int, v double")
    assert tuple(snapshot_diff(df, df, ["k", "j"]).first()) == (3, 3, 0, 0, 0)
    empty = df.limit(0)
    assert tuple(snapshot_diff(empty, df, ["k", "j"]).first()) == (0, 3, 3, 0, 0)
    assert tuple(snapshot_diff(empty, empty, ["k"]).first()) == (0, 0, 0, 0, 0)


def test_tally_facts_matches_counting_by_hand(spark):
    from collections import Counter

    from starling.operators.profile import tally_facts
    rows = [("2019", "x"), ("2019", "x"), (None, "y"), (" 2019 ", None), ("2020", "x")]
    df = spark.createDataFrame(rows, "sy string, lbl string").repartition(2)
    empty = spark.createDataFrame([], "sy string, lbl string")
    facts = [(F.lit("year"), F.col("sy"), F.lit(None)),
             (F.lit("label"), F.lit("lbl"), F.col("lbl")),
             (F.when(F.col("lbl") == "x", F.lit("is_x")), F.lit(None), F.lit(None))]
    got = {tuple(r[:4]): r.n for r in
           tally_facts(spark, [("t", df, facts), ("e", empty, facts)],
                       always=[("rows", "t"), ("rows", "e")]).collect()}
    want = Counter()
    for sy, lbl in rows:
        want[("year", "t", sy, None)] += 1
        want[("label", "t", "lbl", lbl)] += 1
        if lbl == "x":
            want[("is_x", "t", None, None)] += 1
    want[("rows", "t", None, None)] += 0
    want[("rows", "e", None, None)] += 0
    assert got == dict(want)
