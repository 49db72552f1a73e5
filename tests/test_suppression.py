"""Bounds of withheld head counts; all figures are made up."""

from __future__ import annotations

import itertools

import numpy as np

from starling.plans.suppression import suppressed_count_bounds
from tests.builders import staging

GRADES = {"K": "K_CNT", "G1": "G1_CNT", "G2": "G2_CNT"}


def _possible(cells: list, total: int | None, most: int) -> list[tuple]:
    """Every way to fill one row's hidden cells (``None``)."""
    open_ = [i for i, c in enumerate(cells) if c is None]
    out = []
    for guess in itertools.product(range(most + 1), repeat=len(open_)):
        full = list(cells)
        for i, v in zip(open_, guess):
            full[i] = v
        if not open_ or total is None or sum(full) == total:
            out.append(tuple(full))
    return out


def _by_trying(rows: list[tuple], most: int) -> dict:
    """Bounds by trying all tables; the district comes first.  ``most`` stands for no limit."""
    ways = [_possible(cells, total, most) for cells, total in rows]
    tables = [t for t in itertools.product(*ways)
              if all(sum(s[g] for s in t[1:]) <= t[0][g] for g in range(len(GRADES)))]
    out = {}
    for r, (cells, _) in enumerate(rows):
        for g, name in enumerate(GRADES):
            if cells[g] is None:
                seen = [t[r][g] for t in tables] or [w[g] for w in ways[r]]
                out[r, name] = (min(seen), max(seen)) if seen else (None, None)
    return out


def test_bounds_equal_trying_all_tables(spark):
    draw, most, rows, want = np.random.default_rng(5), 16, [], {}
    for case in range(150):
        true = draw.integers(0, 3, (3, 3))
        true[0] = true[1:].sum(0) + draw.integers(0, 2, 3)
        if case % 5 == 0:
            true[0] = draw.integers(0, 3, 3)               # often without a solution
        table = []
        for r, cells in enumerate(true):
            shown = [None if draw.random() < 0.5 else int(c) for c in cells]
            table.append((shown, int(cells.sum()) + int(case % 7 == 0 and r == 1) * int(draw.integers(-3, 2))))
            code = f"{case:04d}{r:04d}"
            rows.append({"SY": "2024", "ORG_CODE": code, "DIST_CODE": f"{case:04d}0000",
                         "ORG_TYPE": "School" if r else "District", "TOTAL_CNT": str(table[-1][1]),
                         **{c: "*" if v is None else str(v) for c, v in zip(GRADES.values(), shown)}})
        table = [(cells, total if total >= 0 else None) for cells, total in table]
        want |= {(f"{case:04d}{r:04d}", g): b for (r, g), b in _by_trying(table, most).items()}
    got = {(r.org_code, r.grade_code): (r.lower_bound, r.upper_bound)
           for r in suppressed_count_bounds(staging(spark, enrollment=rows).enrollment).collect()}
    assert got.keys() == want.keys()
    for key, (low, high) in want.items():
        # A total below zero isn't usable, so nothing limits the cells but the trial's own range.
        assert got[key] == (low, None if high == most else high), key


def test_rows_without_totals_and_districts(spark):
    school = {"SY": "2024", "DIST_CODE": "D", "ORG_TYPE": "School"}
    district = {"SY": "2024", "ORG_CODE": "D", "DIST_CODE": "D", "ORG_TYPE": "District"}
    rows = [{**district, "TOTAL_CNT": "*", "K_CNT": "1,000", "G1_CNT": "N/A"},
            {**school, "ORG_CODE": "A", "TOTAL_CNT": "", "K_CNT": "*", "G1_CNT": "-4"},
            {**school, "ORG_CODE": "B", "TOTAL_CNT": "700", "K_CNT": "600", "G1_CNT": "*"},
            {**school, "ORG_CODE": "C", "TOTAL_CNT": "9", "K_CNT": "*", "G1_CNT": "", "DIST_CODE": None},
            {**school, "ORG_CODE": "E", "TOTAL_CNT": "9", "K_CNT": "12", "G1_CNT": "*", "DIST_CODE": "none"},
            {**school, "ORG_CODE": "F", "TOTAL_CNT": "9", "K_CNT": "*"},          # two current rows
            {**school, "ORG_CODE": "F", "TOTAL_CNT": "8", "K_CNT": "*"},
            {**school, "ORG_CODE": None, "TOTAL_CNT": "8", "K_CNT": "*"}]
    rows.append(rows[2])
    enrollment = staging(spark, enrollment=rows).enrollment
    got = {(r.org_code, r.grade_code): (r.lower_bound, r.upper_bound)
           for r in suppressed_count_bounds(enrollment).collect()}
    assert got == {("D", "G1"): (100, None), ("A", "K"): (0, 400), ("A", "G1"): (0, None), ("B", "G1"): (100, 100),
                   ("C", "K"): (0, 9), ("C", "G1"): (0, 9), ("E", "G1"): (None, None)}
    assert suppressed_count_bounds(enrollment.limit(0)).count() == 0
