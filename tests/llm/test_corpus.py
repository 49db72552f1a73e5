"""Near-duplicates, mixing, tokens, packing and vector search against plain versions."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starling.llm import mixing, neighbours, packing, simhash, token_counts, tokens
from starling.llm.tables import connected_components
from starling.llm.tokens import WordEncoder, tokenizer_path

DOCS = "doc_id long, text string, lang string, source string, key string, size int"
ODD = ["Hello,World  it's I'LL <|endoftext|>x a\x1cb", "", None, " \n", "x　y\x85z q", "ΣΑΣ. İx ﬁ ﬁ.",
       "a" * 3000, "ab, " * 400 + "?!" * 300, "<|ENDOFTEXT|> <|startoftext|>"]


def _documents(spark, n=300):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(draw.choices(words, k=draw.randint(1, 90))), "en",
             draw.choice(["a", "b", "é", None]), "k", i) for i in range(n)]
    rows += [(1000 + i, t, None, "a", None, None) for i, t in enumerate(ODD)]
    rows += [rows[0], (2000, rows[5][1], "en", "b", "k", 1), (2001, rows[5][1] + " w1", "en", "b", "k", 1)]
    return spark.createDataFrame(rows, DOCS)


def _groups(prints: np.ndarray, radius: int) -> np.ndarray:
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
    root = np.arange(len(prints))
    while True:
        new = np.array([root[row].min() for row in near])
        if (new == root).all():
            return root
        root = new


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_planes_find_all_groups(radius):
    draw = np.random.default_rng(radius)
    base = draw.integers(0, 2 ** 63, 200, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (3, 900), dtype=np.uint64)
    near = base[draw.integers(0, 200, 900)] ^ flips[0] ^ flips[1] ^ flips[2]
    prints = np.unique(np.concatenate([base, near, [np.uint64(0)]]))
    a, b = simhash.near_links(prints, radius)
    root = dict(zip(a.tolist(), b.tolist()))
    assert [root.get(p, p) for p in prints.tolist()] == prints[_groups(prints, radius)].tolist()


def test_documents_are_grouped_like_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 4)   # divides buckets that hold more
    docs = _documents(spark)
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    prints = np.array([int(r["fingerprint"], 16) for r in rows], np.uint64)
    root, least = _groups(prints, 2), {}
    for g, r in zip(root, rows):
        least[g] = min(least.get(g, r["doc_id"]), r["doc_id"])
    assert [r["component_id"] for r in rows] == [least[g] for g in root]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(least.values()))
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(3, text, "x"), (3, text, "x"), (3, text, "other column"), (4, text, "x"), (None, text, "x"),
            (5, text.upper(), "x"), (7, "quite another text here", "x"), (7, text, "x"), (None, "alone", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept.collect()) == [
        ("3", text), ("7", "quite another text here"), ("None", "alone")]


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r["node"], r["root"]) for r in got} == (
        {(i, 0) for i in range(61)} | {(i, 100) for i in range(100, 150)})


def _targets(sizes, weights, most):
    target, capped = {}, set()
    while True:
        free = [s for s in sizes if s not in capped]
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        target.update({s: left * weights[s] / sum(weights[f] for f in free) for s in free})
        over = [s for s in free if target[s] > most * sizes[s] + 1e-9]
        if not over:
            return target
        for s in over:
            target[s] = most * sizes[s]
            capped.add(s)


def test_the_mix_meets_every_budget(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 20)
    docs = _documents(spark)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes: dict = {}
    taken: dict = {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    order = sorted(s for s in sizes if s is not None) + [None]
    want = _targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    copies = {}
    for r in rows:
        copies[r["doc_id"]] = copies.get(r["doc_id"], 0) + r["copies"]
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns
    got = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert got == {k: n for k, n in copies.items() if n}
    assert mixing.mix_sources(docs.limit(0)).count() == mixing.take_mix(docs.limit(0)).count() == 0


def test_ids_equal_the_library(spark):
    path = tokenizer_path("word_bpe_49k.json")
    words, library = WordEncoder(path), Tokenizer.from_file(path)
    for text in ODD:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == want, text


def test_ids_of_blocks_equal_the_library(monkeypatch):
    monkeypatch.setattr(tokens, "BLOCK_BYTES", 500)
    path = tokenizer_path("word_bpe_49k.json")
    words, library = WordEncoder(path), Tokenizer.from_file(path)
    texts = [*ODD, "Él comió ñandú, ÀÉÎ Œuvre straße Žluťoučký İstanbul ŉa ǅ e\u0301te\u0301 ªº µm ſo ĸ"] * 3
    texts += [tokens.LETTERS, " ".join(tokens.LETTERS), *map("x{}y.".format, tokens.LETTERS)]
    found = [ids[a:b].tolist() for ids, starts in words.encode_blocks(pa.array(["", *texts]).slice(1))
             for a, b in zip(starts, starts[1:])]
    assert found == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("chunk, overlap", [(64, 4), (200, 16), (1000, 32)])
def test_spliced_counts_equal_whole_encoding(chunk, overlap):
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    texts = [t for t in ODD if t] + ["it's 12a é́ " * 200, "é" * 900 + " b " * 300, " " * 900 + "z"]
    for text in texts:
        want = len(library.encode(text, add_special_tokens=False).ids)
        assert token_counts.count_in_chunks(library, text, chunk, overlap) == want, text[:40]


def test_token_counts_of_documents(spark):
    docs = _documents(spark)
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = token_counts.count_tokens(docs, limit=100).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = texts[r["doc_id"]]
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 100)
    pieces = docs.select(token_counts.token_count("text", tokenizer_path("piece_bpe_32k.model")).alias("n"))
    assert pieces.where("n > 0").count() >= 300


@pytest.mark.parametrize("counts", [{}, {4: 3}, {1: 1000}, {60: 50, 41: 70, 30: 90, 9: 31, 100: 5}])
def test_configurations_hold_every_document_once(counts):
    histogram = np.zeros(101, np.int64)
    histogram[list(counts)] = list(counts.values())
    held = np.zeros(101, np.int64)
    for whole, parts in packing.choose_configurations(histogram):
        assert 0 < sum(length * n for length, n in parts) <= 100
        for length, n in parts:
            held[length] += whole * n
    assert (held == histogram).all()


def test_packed_sequences_restore_every_document(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 50)
    docs = _documents(spark)
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    want = sorted((r["doc_id"], *library.encode(r["text"] or "", add_special_tokens=False).ids, 1)
                  for r in docs.collect())
    rows = packing.pack_documents(docs, size=256, keep_ids=True).collect()
    ends: dict = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
    total = sum(r["length"] for r in rows)
    assert max(ends.values()) <= 256 and len(ends) <= 1.03 * -(-total // 256)
    once = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        once[r["doc_id"], r["start"]] = r["ids"]
    got = {}
    for (doc, _), ids in once.items():
        got.setdefault(doc, []).extend(ids)
    assert sorted({w[0]: w for w in want}.values()) == sorted((d, *ids) for d, ids in got.items())
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(3000, 16))
    x[100:400] = x[100]          # one vector with very many copies
    rows = [(i, v.tolist(), "label") for i, v in enumerate(x)]
    rows += [(5000, None, ""), (5020, [0.0] * 16, ""), (5040, [float("nan")] * 16, ""),
             (5060, [1.0, None] * 8, ""), (5080, [1.0], ""), rows[40]]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    from pyspark.sql import functions as F
    got: dict = {}
    for r in neighbours.nearest_vectors(data, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        found.sort()
        score = x @ x[q]
        assert [f[0] for f in found] == list(range(1, 21)) and q not in [f[1] for f in found]
        assert np.allclose([f[2] for f in found], score[[f[1] for f in found]])
        score[q] = -np.inf
        hits += len({f[1] for f in found} & set(np.lexsort((np.arange(3000), -score.round(9)))[:20].tolist()))
    assert hits >= 0.9 * 20 * len(got)
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in neighbours.nearest_vectors(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 5.0)]
    assert neighbours.nearest_vectors(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_tied_neighbours_are_those_with_the_least_ids(spark):
    from pyspark.sql import functions as F
    draw = np.random.default_rng(0)
    x = draw.integers(-3, 4, (1000, 6))
    x[1:, 0], x[0] = 1, [1, 0, 0, 0, 0, 0]     # every vector scores 1 with the first
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x.astype(float))],
                                 "vec_id long, embedding array<double>").where(F.expr("exists(embedding, x -> x != 0)"))
    got = neighbours.nearest_vectors(data.limit(250), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(i, 1.0) for i in range(1, 21)]
    score = draw.integers(0, 4, (300, 90)).astype(float)
    names = np.array([draw.permutation(90) for _ in range(300)])
    for row, name, top in zip(score, names, neighbours._nearest(score, names, 21)):
        assert sorted(top) == sorted(np.lexsort((name, -row))[:21])
