"""Toxicity by compression distance.

There are two zstandard dictionaries: one is trained on ordinary text, the
other lists the words that tell toxic documents from ordinary ones.  Windows
of a document are compressed with the ordinary dictionary alone and with both.
Text that only the toxic dictionary knows gets shorter with it; ordinary text
does not.  Words enter the windows
as codes of equal length, so only whole words match and long ones count no
more than short ones.  How often and how much
the windows of a document shrink is turned into a score by thresholds that
are calibrated on labelled documents.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.features import descend, held_out, in_blocks, pick_rows
from starling.llm.tables import stored

#: Most labelled documents per class that are learned from, each with its whole text.
PER_CLASS = 4000
#: Windows of an ordinary document that the ordinary dictionary may learn from.
SAMPLED_WINDOWS = 48
#: Words in a window, and bytes that a window must shrink by to count.
WINDOW, GAIN = 32, 2
ORDINARY_BYTES = 8192
#: A telling word occurs in so many toxic documents at least, so many times as often as in
#: ordinary ones, and is so improbable if both classes used it alike.
LEAST_DOCUMENTS, TIMES_AS_OFTEN, MAX_CHANCE = 4, 20, 1e-3
LEVEL = 3
SIGNS = string.punctuation.encode()


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(None, SIGNS).split()


def _codes(words: Iterable[bytes]) -> bytes:
    """Eight bytes for each word."""
    return b"".join(map(xxhash.xxh64_digest, words))


def _windows(words: list[bytes]) -> Iterable[bytes]:
    codes, step = _codes(words), 8 * WINDOW
    return (codes[i:i + step] for i in range(0, len(codes), step))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    kept = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    kept.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=kept, write_content_size=False,
                                    write_dict_id=False, write_checksum=False)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a dictionary; samples that are too few to choose from are taken whole."""
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray   # of the two measures and a constant

    def measures(self, texts: Iterable[str | None]) -> np.ndarray:
        """Bytes saved by the toxic dictionary, in all and per window, as logarithms."""
        plain = _compressor(self.ordinary or b" ").compress
        # The library doesn't find the last bytes of a dictionary, so no word stands there.
        both = _compressor((self.ordinary or b" ") + self.toxic + bytes(16)).compress
        rows = []
        for text in texts:
            saved = n = 0
            for window in _windows(_words(text)):
                n += 1
                saved += max(0, len(plain(window)) - len(both(window)) - GAIN + 1)
            rows.append((np.log1p(saved), np.log1p(10 * saved / max(n, 1)), 1.0))
        return np.array(rows).reshape(-1, 3)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.measures(texts) @ self.weights, -30, 30)))


def _learned() -> Column:
    """True for the documents that words are counted in; the others are for calibration."""
    return F.crc32(F.col("doc_id").cast("string")) % 8 != 0


def telling_words(documents: DataFrame, labels: DataFrame) -> bytes:
    """Codes of the words that toxic documents share and ordinary ones hardly have.

    Every labelled document of ``documents`` counts with its whole text, near
    copies as one.  What a word needs doesn't depend on how many toxic
    documents there are without it, so the wording of a small language counts
    like that of a large one.  The most shared words stand last, where
    references to them are shortest.
    """
    @F.arrow_udf("struct<sketch: long, codes: array<long>>")
    def read(texts: pa.Array) -> pa.Array:
        sketches, found = [], []
        for text in (t for block in in_blocks(texts) for t in block):
            codes = np.frombuffer(_codes(_words(text)), ">u8").astype(np.uint64)
            # Near copies share nearly all pairs of words, so mostly also the least one.
            pairs = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ codes[1:]
            sketches.append((pairs if len(pairs) else codes).min(initial=np.uint64(2**64 - 1)))
            found.append(np.unique(codes))
        ends = np.cumsum([0, *map(len, found)])
        codes = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(np.array(sketches, np.uint64).view(np.int64)),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes))],
            ["sketch", "codes"])

    known = (labels.where(F.col("toxic").isNotNull() & ~held_out() & _learned())
             .select("doc_id", (F.col("toxic") == 1).cast("long").alias("toxic")))
    toxic, ordinary = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)),
                                F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    if not toxic or not ordinary:
        return b""
    n, usual, share = F.col("n"), F.col("usual"), toxic / (toxic + ordinary)
    # Chernoff's bound on the chance of n or more toxic documents among n + usual.
    chance = (n * F.log(n / (n + usual) / share) + F.when(
        usual > 0, usual * F.log(usual / (n + usual) / (1 - share))).otherwise(0))
    rows = (documents.where(~held_out() & _learned()).select("doc_id", read("text").alias("read"))
            .join(known, "doc_id").groupBy("read.sketch", "toxic")
            .agg(F.min_by("read.codes", "doc_id").alias("codes"))
            .select(F.explode("codes").alias("code"), "toxic")
            .groupBy("code").agg(F.sum("toxic").alias("n"), F.sum(1 - F.col("toxic")).alias("usual"))
            .where((n >= LEAST_DOCUMENTS) & (n * ordinary > TIMES_AS_OFTEN * usual * toxic))
            .where(chance > -np.log(MAX_CHANCE)).select("n", "code").toArrow()
            .sort_by([("n", "ascending"), ("code", "ascending")]))
    return rows["code"].to_numpy().astype(">i8").tobytes()


def _sampled_windows(texts: pa.Array) -> pa.Array:
    """Windows of each text, evenly spread from its beginning to its end."""
    found = []
    for text in (t for block in in_blocks(texts) for t in block):
        windows = list(_windows(_words(text)))
        at = np.linspace(0, len(windows) - 1, min(SAMPLED_WINDOWS, len(windows))).astype(int)
        found.append([windows[i] for i in at])
    return pa.array(found, pa.list_(pa.binary()))


def calibrate(measures: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Weights of the measures, by logistic regression on both classes.

    ``share`` is that of toxic documents among all labelled ones.  The classes
    are weighted to it, so a score means the same however many were sampled.
    """
    weight = np.where(toxic == 1, share / toxic.sum(), (1 - share) / (1 - toxic).sum())

    def gradient(w: np.ndarray) -> np.ndarray:
        p = 1 / (1 + np.exp(-np.clip(measures @ w, -30, 30)))
        return measures.T @ (weight * (p - toxic)) + 1e-3 * w * [1, 1, 0]

    return descend(gradient, np.zeros(3), 800, 0.2)


def train(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Learn from labelled documents that are not held out.

    At most ``per_class`` documents of each class are used, with their whole
    texts.  One part gives the words and the ordinary dictionary, the other
    the calibration.  Texts are read in Spark tasks; the driver gets telling
    words, some windows and the measures.  Without both classes every score is
    the share of toxic documents.
    """
    known = labels.where(~held_out() & F.col("toxic").isNotNull())
    rated, share = known.agg(F.count(F.lit(1)), F.avg((F.col("toxic") == 1).cast("int"))).first()
    texts = stored(documents.select("doc_id", "text").join(
        F.broadcast(pick_rows(known, "toxic", per_class)), F.col("doc_id") == F.col("pick_id"))
        .select("doc_id", "text", (F.col("pick_label") == 1).cast("int").alias("toxic")), "labelled")
    both = lambda rows: rows.select("toxic").distinct().count() == 2
    if not both(texts):
        smooth = ((share or 0) * rated + 0.5) / (rated + 1)
        return ToxicityModel(b"", b"", np.array([0, 0, np.log(smooth / (1 - smooth))]))

    sampled = F.arrow_udf(_sampled_windows, "array<binary>")
    windows = (texts.where(_learned() & (F.col("toxic") == 0)).select("doc_id", sampled("text").alias("windows"))
               .toArrow().sort_by([("doc_id", "ascending")]))
    model = ToxicityModel(_dictionary([w for row in windows["windows"].to_pylist() for w in row], ORDINARY_BYTES),
                          telling_words(texts, texts.select("doc_id", "toxic")), np.zeros(3))

    @F.arrow_udf("array<double>")
    def measures(texts: pa.Array) -> pa.Array:
        return pa.array([row for block in in_blocks(texts) for row in model.measures(block)],
                        pa.list_(pa.float64()))

    rest = texts.where(~_learned())
    rows = ((rest if both(rest) else texts).select("doc_id", "toxic", measures("text").alias("measures"))
            .toArrow().sort_by([("doc_id", "ascending")]))
    return ToxicityModel(model.ordinary, model.toxic, calibrate(
        np.array(rows["measures"].to_pylist()), rows["toxic"].to_numpy().astype(float), share))


def toxicity(spark: SparkSession, model: ToxicityModel, text: str = "text") -> Column:
    """Score of a text column from 0 to 1; null and empty texts get the score of no finding."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *map(shared.value.score, in_blocks(texts))]))

    return score(F.col(text))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document, one row per input row.

    Null and empty texts get the score of a text in which nothing is found.
    ``labels`` has ``doc_id`` and ``toxic``, 1 for toxic documents.
    """
    model = train(documents, labels)
    return (documents.select("doc_id", held_out().alias("held_out"),
                             toxicity(documents.sparkSession, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from ``labels``."""
    return score_toxicity(spark.read.parquet(f"{source_dir}/documents.parquet"),
                          spark.read.parquet(f"{source_dir}/labels.parquet"))
