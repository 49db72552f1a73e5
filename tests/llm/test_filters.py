"""Language, quality, toxicity, licence and divergence operators on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from starling.llm import (
    divergence_rules,
    language_id,
    licenses,
    quality_classifier,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, score double, pick_id int"
WORDS = {"en": "the of and to in is that house water green people often".split(),
         "fr": "le la les et dans une que maison verte gens souvent être".split(),
         "de": "der die und das nicht ein Haus Wasser grün Leute oft über".split()}


def _text(lang: str, n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


@pytest.fixture(scope="module")
def documents(spark):
    """Invented texts with odd rows: null, empty, no letters, repeated and very long."""
    rows = [(i, _text(lang, 60, i), lang, "s", 0.5, i)
            for i, lang in enumerate(["en", "fr", "de"] * 40)]
    rows += [(500, None, "en", None, None, None), (501, "", None, "s", None, None),
             (502, " 12 -- 7\n", "fr", "s", None, None), (503, _text("de", 200_000, 1), None, "s", 1.0, 1),
             (504, _text("en", 60, 0), "en", "s", 0.1, 3), (504, _text("en", 60, 0), "en", "s", 0.1, 3)]
    return spark.createDataFrame(rows, SCHEMA)


def test_held_out_languages_are_found(documents):
    rows = language_id.identify_languages(documents).collect()
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == documents.count()
    wrong = [i for i in range(120) if got[i]["lang_pred"] != ["en", "fr", "de"][i % 3]]
    assert not wrong
    assert {got[i]["lang_pred"] for i in (500, 501, 502)} == {"und"}
    assert got[503]["lang_pred"] == "de" and not got[503]["ambiguous"]
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_unclear_documents_are_dropped_with_all_columns_kept(documents):
    kept = language_id.keep_identified(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(120), 503, 504}


def test_languages_of_empty_tables_and_without_labels(spark, documents):
    assert language_id.identify_languages(documents.limit(0)).count() == 0
    unlabelled = documents.drop("lang").selectExpr("*", "cast(null as string) lang")
    assert {r["lang_pred"] for r in language_id.identify_languages(unlabelled).collect()} == {"und"}


@pytest.mark.parametrize("n", [1, 2, 3, 5, 6, 12])
def test_codewords_differ_in_several_bits(n):
    code = language_id.codewords(n)
    apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
    assert len(code) == n and all(d >= max(1, 2 ** (n - 2) if n <= 5 else 5) for d in apart)


def test_ordinal_grades_follow_the_ratings(spark):
    marks = {0: "zzz qqq", 1: "mmm", 2: "house", 3: "house green water"}
    rows = [(i, f"{marks[i % 4]} {_text('en', 6, i)} {marks[i % 4]}", i % 4) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    odd = spark.createDataFrame([(900, None, None), (901, "  ", None)], docs.schema)
    model = quality_classifier.train(docs.union(odd), docs.select("doc_id", "grade"))
    assert (np.diff(model.thresholds) >= 0).all()
    got = {r["doc_id"]: r for r in quality_classifier.grade_documents(
        docs.union(odd), docs.select("doc_id", "grade")).collect()}
    unseen = [i for i in range(400) if got[i]["held_out"]]
    mean = [np.mean([got[i]["expected_grade"] for i in unseen if i % 4 == g]) for g in range(4)]
    assert mean == sorted(mean) and mean[3] - mean[0] > 1.5
    assert got[900]["tail_probability"] == got[901]["tail_probability"] == 0


def test_grade_shares_dont_follow_the_size_of_the_sample(spark):
    docs = spark.createDataFrame([(i, _text("en", 40, i), int(i % 10 > 0)) for i in range(600)],
                                 "doc_id long, text string, grade int")
    model = quality_classifier.train(docs, docs.select("doc_id", "grade"), per_grade=40)
    unseen = model.tails([_text("en", 40, i) for i in range(1000, 1200)])
    assert np.median(unseen) > 0.8


def test_grades_without_ratings(spark, documents):
    none = spark.createDataFrame([], "doc_id long, grade int")
    rows = quality_classifier.grade_documents(documents, none).collect()
    assert len(rows) == documents.count()
    assert quality_classifier.grade_documents(documents.limit(0), none).count() == 0


def test_toxic_documents_are_found_and_clean_ones_left_alone(spark):
    # The abusive words are made up for the test.
    rude = ["blorgface", "snarfwit", "grubling"]
    rows = []
    for i in range(400):
        words = _text("en", 80, i).split()
        if i % 4 == 0:
            for k in (5, 30, 55):
                words.insert(k, rude[(i // 4 + k) % 3] + "!")
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)],
                                 "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).collect()
    unseen = [r for r in got if r["held_out"] and r["doc_id"] < 400]
    assert sum(r["predicted"] != (r["doc_id"] % 4 == 0) for r in unseen) <= 0.05 * len(unseen)
    assert all(0 <= r["score"] <= 1 for r in got)
    assert {r["predicted"] for r in got if r["doc_id"] >= 900} == {0}
    one_class = toxicity.score_toxicity(docs.select("doc_id", "text"),
                                        docs.where("toxic = 0").select("doc_id", "toxic"))
    assert one_class.where("predicted = 1").count() == 0


def test_toxicity_of_empty_tables_and_very_long_texts(spark):
    # The abusive word is made up for the test.
    rows = [(i, _text("en", 40, i) + " blorgface " * (i % 3 == 0) + _text("en", 40, -i), int(i % 3 == 0)) for i in range(200)]
    rows += [(900, _text("en", 150_000, 1), None), (901, (_text("en", 60, 2) + " blorgface ") * 900, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = lambda d, known: toxicity.score_toxicity(d.select("doc_id", "text"), known.select("doc_id", "toxic"))
    got = {r["doc_id"]: r["predicted"] for r in score(docs, docs).where("doc_id >= 900").collect()}
    assert got == {900: 0, 901: 1}
    assert score(docs.limit(0), docs).count() == 0
    assert score(docs, docs.limit(0)).count() == 202


def test_toxic_wording_of_a_small_language_is_learned(spark):
    # The abusive words are made up for the test.
    rows = []
    for i in range(2000):
        lang = "fr" if i % 20 == 0 else "en"
        toxic = i % 10 in (1, 2, 3) or i % 100 == 0
        word = {"fr": "vilgrognard", "en": "blorgface"}[lang] if toxic else ""
        rows.append((i, f"{_text(lang, 20, i)} {word} {_text(lang, 20, -i)} {word}", int(toxic), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(
        docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).where("held_out").collect()}
    small = [got[i] for i, _, toxic, lang in rows if i in got and toxic and lang == "fr"]
    assert small and all(small)
    assert not any(got[i] for i, _, toxic, _ in rows if i in got and not toxic)


def test_words_of_one_copied_document_tell_nothing(spark):
    rows = [(i, f"{_text('en', 40, i)} w{i}", 0) for i in range(300)]
    rows += [(i, f"{_text('en', 40, -1)} onlyhere {_text('en', 40, -2)}", 1) for i in range(300, 360)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert toxicity.telling_words(docs, docs) == b""


def test_toxic_share_doesnt_follow_the_size_of_the_sample(spark):
    docs = spark.createDataFrame([(i, _text("en", 40, i), int(i % 10 == 0)) for i in range(600)],
                                 "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs, per_class=40)
    assert np.abs(model.score([_text("en", 40, i) for i in range(9)]) - 0.1).max() < 0.05


@pytest.mark.parametrize("text, want", [
    ("Words first\nLicensed under the Apache License, Version 2.0.\nAnd more.", ["Apache-2.0"]),
    ("# Released under the\n# MIT License.", ["MIT"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
    ("Licensed under the GNU GPL, version 2. Use either version 2 of the License, or (at your "
     "option) any later version.", ["GPL-2.0-only"]),
    ("Licensed under CC BY-NC 4.0. Released under the MIT License.", ["CC-BY-NC", "MIT"]),
    ("The licence of poets is well known.", []), ("", []), (None, []),
])
def test_licences_by_sentences(spark, text, want):
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["licenses"] == want


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def test_licences_of_standard_headers(spark):
    cases = [(mark + text.replace("\n", f"\n{mark}"), [name], 0) for mark in ("", "# ", "// ", " * ", "-- ")
             for text, name in ((APACHE, "Apache-2.0"), (GPL, "GPL-3.0-or-later"), (MPL, "MPL-2.0"))]
    cases += [
        ("# Licensed under the MIT License\n# Copyright 2020 Foo", ["MIT"], 0),
        ("This project is licensed under the MIT License - see the LICENSE file", ["MIT"], 0),
        ("/* SPDX-License-Identifier: Apache-2.0 */\nint x;", ["Apache-2.0"], 0),
        ("// SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR MIT\nand more",
         ["GPL-2.0-or-later", "MIT"], 0),
        ("SPDX-License-Identifier: Made-Up-1.0", [], 1),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.",
         ["Apache-2.0", "MIT"], 0),
        ("Many compare the GPL and the MIT license.", [], 0),
        ("Licensed under the Apache License, Version 1.1", [], 1),
        ("Licensed under the GNU GPL v2 or later", ["GPL-2.0-or-later"], 0),
        ("Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
         ["CC-BY-NC-SA"], 0),
        ("Licensed under a Creative Commons Attribution 4.0 International License", ["CC-BY"], 0)]
    docs = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "doc_id long, text string")
    got = {r["doc_id"]: (r["licenses"], r["unknown"]) for r in licenses.scan_licenses(docs).collect()}
    assert [(c[0], *got[i]) for i, c in enumerate(cases)] == cases


@pytest.mark.parametrize("text, want", [
    ("the license " + "- " * 100_000, []), ("the license" + " " * 100_000 + "x", []),
    ("released under the MIT License. " + "-/ \n" * 100_000, ["MIT"]), ("license " + "a" * 300_000, []),
    ("SPDX-License-Identifier: " + "MIT OR " * 100_000 + "ISC", ["ISC", "MIT"]),
    ("Licensed under the MIT License. " * 20_000, ["MIT"]),
    ("Neither the name of " + "x " * 100_000 + ". released under the" + " the" * 50_000, [])])
def test_very_long_texts_have_licences(spark, text, want):
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["licenses"] == want


def test_a_rule_needs_its_sentences_in_order(spark):
    names = ["bsd-source", "bsd-grant", "bsd-source", "bsd-binary", "mit-grant"]
    from pyspark.sql import functions as F
    found = spark.range(1).select(licenses.match_rules(F.array(*map(F.lit, names)))["found"]).first()[0]
    assert found == ["BSD-2-Clause", "MIT"]


def _counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {k for i in range(len(words) - 7) if found[tuple(words[i:i + 8])] > 1
               for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_rule_counts_equal_counting_by_hand(spark, documents):
    odd = [(700, "a b c d e f g h " * 3 + "x\n\nx\nx \n", "en", "s", None, None),
           (701, "### $$ <b>|\x1c é z\n" * 30, None, None, None, None),
           (702, "one", "xx", "s", None, None)]
    docs = documents.union(spark.createDataFrame(odd, SCHEMA))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = divergence_rules.apply_rules(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        want = _counts(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"],
                r["n_repeat_words"]) == want, r["doc_id"]
        assert r["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert r["kept"] in ((False,) if r["base_failed"] else (True, False))
    assert divergence_rules.apply_rules(docs.limit(0)).count() == 0


def test_rules_reject_another_distribution(spark):
    rows = [(i, _text("en", 100, i), "en") for i in range(60)]
    rows.append((99, " ".join(f"{i}%{i}#" for i in range(100)), "en"))
    got = {r["doc_id"]: r["kept"] for r in divergence_rules.apply_rules(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not got.pop(99) and all(got.values())


def _distance(p: list[float], q: list[float]) -> float:
    p, q = np.array(p), np.array(q)
    m = (p + q) / 2
    return float(np.sqrt(sum((a[a > 0] * np.log2(a[a > 0] / m[a > 0])).sum() for a in (p, q)) / 2))


def test_rules_reject_texts_without_their_languages_common_words(spark):
    """Made-up texts: 40 common words make up half of each, random letters the rest."""
    draw = random.Random(4)

    def letters() -> str:
        return "".join(draw.choices("abcdefghijklmnop", k=6))

    common = {lang: [f"{lang}{letters()}" for _ in range(40)] for lang in ("xa", "yb")}

    def text(lang: str) -> str:
        return " ".join(draw.choices(common[lang], [1 / k for k in range(1, 41)])[0] if draw.random() < 0.5
                        else letters() for _ in range(120))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["xa", "yb"] * 60)]
    rows += [(200, text("xa").upper(), "xa"), (201, text("yb"), "xa"), (202, " ".join(letters() for _ in range(120)), "xa"),
             (203, " ".join(letters() for _ in range(40)), "xa")]                 # too short to compare
    got = {r["doc_id"]: r for r in divergence_rules.apply_rules(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert {i for i, r in got.items() if not r["kept"]} == {201, 202}

    words = {i: t.lower().split() for i, t, _ in rows}
    counts = Counter(w for i, _, lang in rows if lang == "xa" for w in words[i])
    ranked = [w for w, _ in counts.most_common(128)]       # those after the 40 common ones are tied
    for i in (60, 62, 200, 201, 202):                        # not those whose words win the ties
        shares = [[sum(c[w] for w in part) / sum(c.values()) for part in (ranked[:8], ranked[8:32], ranked[32:])]
                  for c in (Counter(words[i]), counts)]
        want = _distance(*[[*s, 1 - sum(s)] for s in shares])
        assert got[i]["word_distance"] == pytest.approx(want, abs=0.05)
