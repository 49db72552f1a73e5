"""The Merkle manifest against a plain tree over small rows."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starling.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, siblings int, tree string"


def _h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text) -> str:
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _climb(nodes: list[tuple[str, list[int]]], proofs: dict[int, list[tuple[str, str]]]) -> str:
    """Root over ``(digest, leaves below)``; notes every leaf's siblings."""
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            for i, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1:])))
            above.append((_h(*[d for d, _ in run]), [leaf for _, below in run for leaf in below]))
        nodes = above
    return nodes[0][0]


def _documents(spark, sizes):
    rows = [(7 * i % 10_007, "s" if i % 3 else None, lang, i, f"Text É {i}" if i % 11 else None, i, "x")
            for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("levels, sizes", [
    (1, {"en": 70, None: 1, "é": 9, "de": 8, "zz": 65}), (2, {"en": 700, "fr": 64, None: 65}), (3, {"en": 1}),
    (1, {f"l{i}": 1 + i % 3 for i in range(80)})])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, levels, sizes):
    monkeypatch.setattr(manifest, "RANGE_ROWS", 50)
    docs = _documents(spark, sizes)
    rows = sorted(docs.collect(), key=lambda r: r["doc_id"])
    proofs = {r["doc_id"]: [] for r in rows}
    subroots = []
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        mine = [(_leaf(r, r["text"]), [r["doc_id"]]) for r in rows if r["lang"] == lang]
        subroots.append((_climb(mine, proofs), [i for _, below in mine for i in below]))
    of = {i: digest for digest, below in subroots for i in below}
    root = _climb(subroots, proofs)
    got = {r["doc_id"]: r for r in manifest.verify_documents(docs, manifest.tampered_text(), levels).collect()}
    assert got.keys() == proofs.keys()
    for r in rows:
        found = got[r["doc_id"]]
        assert (found["leaf"], found["subroot"], found["root"]) == (_leaf(r, r["text"]), of[r["doc_id"]], root)
        assert [tuple(s) for s in found["siblings"]] == proofs[r["doc_id"]]
        changed = r["text"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 3 == 0
        digest = _leaf(r, r["text"].replace("T", "t") if changed else r["text"])
        for left, right in proofs[r["doc_id"]]:
            digest = _h(left, digest, right)
        assert (found["folded_root"], found["verified"]) == (digest, not changed)


def test_odd_rows_have_proofs_and_empty_tables_none(spark):
    docs = _documents(spark, {"en": 20}).union(spark.createDataFrame(
        [(None,) * 7, (None,) * 7, (1, None, "en", None, "A" * 100_000, None, None)], SCHEMA))
    rows = manifest.verify_documents(docs, F.col("text")).collect()
    assert len(rows) == 23 and all(r["verified"] for r in rows)
    assert manifest.verify_documents(docs.limit(0), F.col("text")).count() == 0


def test_closed_form_places_are_those_of_the_log():
    for n in (1, 2, 8, 9, 64, 65, 100, 512):
        leaves = [_h(str(i)) for i in range(n)]
        levels = manifest.height(n)
        log, nodes = manifest.append_log(leaves, levels), leaves
        for level in range(levels + 1):
            at = [64 * manifest.log_position(level, i, n) for i in range(len(nodes))]
            assert [log[p:p + 64] for p in at] == nodes
            nodes = [_h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
