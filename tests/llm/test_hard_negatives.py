"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, name string, score int"


def _by_hand(rows, every=50):
    rows = {r["vec_id"]: r for r in rows if r["label"] is not None and r["embedding"]
            and len(r["embedding"]) == 8 and all(x is not None and np.isfinite(x) for x in r["embedding"])}
    ids = sorted(rows)
    x = np.floor(256 * np.array([rows[i]["embedding"] for i in ids])).astype(np.int64)
    label = np.array([(rows[i]["label"] + (i % 7 == 0)) % 10 if i % 7 == 0 else rows[i]["label"] for i in ids])
    out = []
    for a, anchor in enumerate(ids):
        if anchor % every:
            continue
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if label[i] == label[a] and i != a][:5]:
            fit = [n for n in order if label[n] != label[a] and 50 * score[p] <= 100 * score[n] <= 95 * score[p]]
            out += [(anchor, ids[p], r + 1, ids[n], int(score[p]), int(score[n])) for r, n in enumerate(fit[:3])]
    return sorted(out)


@pytest.mark.parametrize("block, spread", [(150, 0.2), (16_384, 0.2), (300, 3.0)])
def test_negatives_equal_scoring_all_pairs(spark, block, spread):
    draw = np.random.default_rng(block)
    x = draw.normal(size=(1500, 8)) * np.exp(spread * draw.normal(size=(1500, 1)))
    x = x.round(1)                       # many equal scores
    x[200:700] = x[200]                  # one vector with very many copies
    rows = [(i, v.tolist(), int(l), "n", 1) for i, (v, l) in enumerate(zip(x, draw.integers(0, 4, 1500)))]
    rows[200:700] = [(*r[:2], 1 + (r[0] % 50 == 3), *r[3:]) for r in rows[200:700]]
    rows += [(2000, None, 1, None, None), (2050, [1.0] * 8, None, None, None), (2100, [float("nan")] * 8, 1, "", 0),
             (2150, [None, 1.0] * 4, 1, "", 0), (2200, [1.0], 1, "", 0), (2250, [0.0] * 8, 2, "", 0),
             (2300, [-9.0] * 8, 3, "", 0), rows[50], rows[51], (2350, [float("inf")] * 8, 1, "", 0)]
    data = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine_hard_negatives(hard_negatives.whole_numbers(data), F.col("vec_id") % 50 == 0,
                                             block=block).collect()
    assert sorted(map(tuple, got)) == _by_hand(data.collect())


def test_few_rows_and_none(spark):
    data = spark.createDataFrame([(0, [1.0] * 8, 1, "", 0), (50, [1.0] * 8, 2, "", 0)], SCHEMA)
    mine = lambda d: hard_negatives.mine_hard_negatives(hard_negatives.whole_numbers(d), F.col("vec_id") % 50 == 0)
    assert mine(data).count() == mine(data.limit(0)).count() == 0


def test_later_dimensions_are_left_out_of_the_index():
    draw = np.random.default_rng(1)
    x = np.floor(draw.normal(size=(400, 64)) * 50 * np.geomspace(1, 0.01, 64))
    index = hard_negatives.BlockIndex(np.arange(400), np.zeros(400, int), x)
    score = x[:20] @ x.T
    level = np.sort(score, 1)[:, -5]
    who, what, found = index.reaching(x[:20], np.zeros(20, int), level, True)
    assert sorted(zip(who, what)) == sorted(zip(*np.nonzero(score >= level[:, None])))
    assert (found == score[who, what]).all()
