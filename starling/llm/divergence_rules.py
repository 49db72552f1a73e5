"""Quality rules by distribution divergence.

Two histograms of a document, of its character classes and of its language's
most common words, are compared with those of all documents in the language
by Jensen-Shannon distance.  The common words are counted in a few groups by
rank: single words are too rare in a short text for a fair comparison.
Documents that are too short even for that are spared it.  Counts of words, symbols, repeated
lines and repeated passages come with the verdict, and plain rules on them
go first.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.mixing import SPACES
from starling.llm.tables import stored

#: Last rank of each group of common words, and candidates that are tracked to find them.
GROUP_ENDS, TRACKED = (8, 32, 128), 16384
#: Bits of a word's hash that tell its group: one in 512 other words passes for a common one.
SLOT_BITS = 16
#: Words in a passage that counts as repeated when it occurs again.
PASSAGE = 8
#: Least words of any kept document, and most percent of its words in repeated passages.
MIN_WORDS, MAX_REPEATED = 20, 30
#: Least words for a comparison, and the largest distances that are kept.
FAIR_WORDS, MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE = 50, 0.28, 0.28


def _left(text: Column, removed: str) -> Column:
    """Number of characters that stay when a pattern is removed."""
    return F.length(F.regexp_replace(text, removed, "")).cast("long")


def _divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, from 0 to 1."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda c: c / F.greatest(total, F.lit(1)))


def _repeated_words(windows: Column) -> Column:
    """Words that lie in a passage found at least twice, from the passages' hashes."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twice(s: Column) -> Column:
        same = lambda x, i, j: (j >= 0) & (j < F.size(s)) & (F.get(s, j)["h"] == x["h"])
        return F.transform(F.filter(s, lambda x, i: same(x, i, i - 1) | same(x, i, i + 1)),
                           lambda x: x["i"])

    # A one-element array binds the sorted passages, so they are made once.
    starts = F.array_sort(F.get(F.transform(F.array(placed), twice), F.lit(0)))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, i: F.struct((i + PASSAGE).alias("end"),
                              (s["n"] + i + PASSAGE - F.greatest(s["end"], i)).alias("n")))["n"]
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(0)


def _slot(word: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(word), 64 - SLOT_BITS).cast("int")


def _measured(documents: DataFrame) -> DataFrame:
    """Counts of every document, its words and its character classes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \\t-\\r]+")).otherwise(
        F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    return (documents.select(
                "doc_id", "lang", words.alias("words"), F.length(text).cast("long").alias("n_chars"),
                _left(text, "[ \\t-\\r]+").alias("word_chars"),
                _left(text, "[^#*$%&|<>]+").alias("n_symbols"),
                _left(text, "[^\\p{L}]+").alias("n_letters"), _left(text, "[^0-9]+").alias("n_digits"),
                F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0]
                .cast("long").alias("n_dup_lines"))
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("classes", F.array("n_letters", "n_digits", "n_symbols",
                                           F.col("n_chars") - F.col("word_chars"),
                                           F.col("word_chars") - F.col("n_letters")
                                           - F.col("n_digits") - F.col("n_symbols"))))


def language_references(documents: DataFrame) -> DataFrame:
    """Histograms of all text in each language: one row per language.

    Returns ``of_lang, everything, class_shares, word_groups, common_shares``.  The
    row with ``everything`` covers all documents and serves those without a
    language.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("lang", F.array(
        _left(text, "[^\\p{L}]+"), _left(text, "[^0-9]+"), _left(text, "[^#*$%&|<>]+"),
        F.length(text) - _left(text, "[ \\t-\\r]+"), F.length(text).cast("long")).alias("n"))
    n = [F.sum(F.col("n")[i]) for i in range(5)]
    classes = (rows.rollup("lang").agg(
        F.grouping("lang").alias("everything"),
        F.array(n[0], n[1], n[2], n[3], n[4] - n[0] - n[1] - n[2] - n[3]).alias("classes"),
        n[4].alias("chars"))
        .select("lang", "everything", _shares(F.col("classes"), F.col("chars")).alias("class_shares")))
    words = documents.select("lang", F.explode(F.split(
        F.btrim(F.lower(text), F.lit(SPACES)), "[ \\t-\\r]+")).alias("word"))
    starts = (0, *GROUP_ENDS)
    shares = [F.aggregate(F.slice("top", start + 1, end - start), F.lit(0).cast("long"), lambda n, t: n + t["count"])
              / F.col("total") for start, end in zip(starts, GROUP_ENDS)]
    rank = lambda slot: F.array_position("slots", slot)
    group = lambda slot: F.when(rank(slot) > 0, sum((rank(slot) > start).cast("int") for start in starts[:-1]))
    common = (words.rollup("lang").agg(
        F.grouping("lang").alias("everything"), F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(word, {GROUP_ENDS[-1]}, {TRACKED})").alias("top"))
        .withColumn("slots", F.transform("top.item", _slot))
        .select(F.col("lang").alias("l"), F.col("everything").alias("e"),
                F.transform(F.sequence(F.lit(0), F.lit((1 << SLOT_BITS) - 1)), lambda slot: F.coalesce(
                    group(slot), F.lit(0)).cast("tinyint")).alias("word_groups"),
                F.array(*shares).alias("common_shares")))
    return (classes.join(common, F.col("lang").eqNullSafe(F.col("l"))
                         & (F.col("everything") == F.col("e")))
            .select(F.col("lang").alias("of_lang"), "everything", "class_shares", "word_groups",
                    "common_shares"))


def apply_rules(documents: DataFrame) -> DataFrame:
    """Counts and verdict of every document, one row per input row.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, class_distance, word_distance, kept``.  Null
    and empty texts have no words and fail.  Documents with a null language
    are compared with all documents.
    """
    # Stored, the few rows have a known size, and the texts' words stay where they are.
    references = stored(language_references(documents), "references")
    hashes = F.col("hashes")
    windows = F.when(F.col("n_words") >= PASSAGE, F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - PASSAGE),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(PASSAGE)]))).otherwise(
            F.array().cast("array<bigint>"))
    found = [F.col("n_words") - F.size(F.array_remove("groups", F.lit(g + 1).cast("tinyint")))
             for g in range(len(GROUP_ENDS))]
    others = F.col("n_words") - sum(found)
    rest = 1 - F.aggregate("common_shares", F.lit(0.0), lambda s, x: s + x)
    same_language = (F.col("lang").eqNullSafe(F.col("of_lang"))
                     & (F.col("everything") == F.col("lang").isNull().cast("int")))
    measured = (_measured(documents).withColumn("windows", windows)
                .withColumn("n_repeat_words", _repeated_words(F.col("windows")).cast("long"))
                .join(references, same_language, "left")
                .withColumn("groups", F.transform("words", lambda w: F.get("word_groups", _slot(F.lower(w))))))
    fair = F.col("n_words") >= FAIR_WORDS
    far = ((F.col("class_distance") > MAX_CLASS_DISTANCE)
           | (F.col("word_distance") > MAX_WORD_DISTANCE))
    return (measured
            .withColumn("class_distance", _divergence(_shares(F.col("classes"), F.col("n_chars")),
                                                      F.col("class_shares")))
            .withColumn("word_distance", _divergence(
                _shares(F.array(*found, others), F.col("n_words")),
                F.concat("common_shares", F.array(F.greatest(rest, F.lit(0.0))))))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "class_distance", "word_distance",
                    (~F.col("base_failed") & ~(fair & F.coalesce(far, F.lit(False)))).alias("kept")))


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality rules over the ``documents`` table."""
    return apply_rules(spark.read.parquet(f"{source_dir}/documents.parquet"))
