"""Hashed byte n-gram features of whole texts, and bounded training samples.

Texts become fixed-length vectors: the counts of their lower-cased byte
n-grams, hashed into ``dims`` bins, as square roots of shares.  The vectors
have length one, so documents of any size are comparable and a linear model
on them is a Hellinger-style comparison of n-gram distributions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes and texts that are counted at once; longer texts are counted in slices.
BLOCK_BYTES, BLOCK_TEXTS = 1 << 20, 128
#: Multipliers that spread n-grams of one to four bytes over the bins.
MIX = np.uint32(0x9E3779B1)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def _count_block(block: list[bytes], dims: int, orders: tuple[int, ...]) -> np.ndarray:
    n, lengths = len(block), np.array([len(t) for t in block])
    data = np.frombuffer(b"".join(block), np.uint8).astype(np.uint32)
    ends = np.cumsum(lengths)
    row = np.repeat(np.arange(n), lengths) * dims
    total = np.zeros(n * dims + dims, np.int64)
    gram = data.copy()
    for order in range(1, max(orders) + 1):
        if order > 1:
            gram[:-1] = gram[1:]  # the gram one byte later, extended at its front
            gram = (gram << np.uint32(8)) ^ data ^ (gram >> np.uint32(24))
            # Grams that would run into the next text are counted in a spare row.
            over = ends[lengths >= order - 1] - (order - 1)
            row[over] = n * dims
        if order in orders:
            bins = ((gram * MIX) ^ np.uint32(order * 0x85EBCA6B & 0xFFFFFFFF)) * MIX
            bins = (bins >> np.uint32(7)) % np.uint32(dims)
            total += np.bincount(row + bins, minlength=total.size)
    return total[: n * dims].reshape(n, dims)


def ngram_features(texts: list[str | None], dims: int,
                   orders: tuple[int, ...] = (2, 3)) -> np.ndarray:
    """One vector of ``dims`` values per text; zeros for null or one-byte texts."""
    out = np.zeros((len(texts), dims), np.float32)
    overlap, block, where, size = max(orders) - 1, [], [], 0

    def flush() -> None:
        if block:
            np.add.at(out, where, _count_block(block, dims, orders))
            block.clear(), where.clear()

    for i, text in enumerate(texts):
        data = (text or "").lower().encode("utf-8", "replace")
        for start in range(0, max(1, len(data)), BLOCK_BYTES):
            block.append(data[start:start + BLOCK_BYTES + overlap])
            where.append(i)
            size += len(block[-1])
            if size >= BLOCK_BYTES or len(block) >= BLOCK_TEXTS:
                flush()
                size = 0
    flush()
    norm = out.sum(1, keepdims=True)
    return np.sqrt(out / np.maximum(norm, 1))


def in_blocks(texts: pa.Array, rows: int = 512) -> Iterator[list[str | None]]:
    """The texts of an Arrow column as lists of at most ``rows``, to bound memory."""
    for start in range(0, len(texts), rows):
        yield texts.slice(start, rows).to_pylist()


def pick_rows(labelled: DataFrame, label: str, per_label: int, doc_id: str = "doc_id") -> DataFrame:
    """At most ``per_label`` documents of each label, in the order of a hash of their ids.

    The choice depends only on the ids, so a rerun learns from the same rows.
    Of a frequent label, only ids below a cut of the hash are ranked.  The cut
    follows from the label's count and leaves about as many as are wanted, so
    no task gets more, however many rows a label has.
    """
    known = labelled.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("pick_id"), F.col(label).alias("pick_label")).distinct()
    counts = known.groupBy(F.col("pick_label").alias("of_label")).agg(F.count(F.lit(1)).alias("rows"))
    place = F.xxhash64("pick_id").cast("double") / 2.0 ** 64 + 0.5
    # Six standard deviations above the mean, so hardly ever too few ids are left.
    enough = per_label + 6 * per_label ** 0.5 + 36
    order = Window.partitionBy("pick_label").orderBy(F.xxhash64("pick_id"), "pick_id")
    return (known.join(counts, F.col("pick_label") == F.col("of_label"))
            .where(place * F.col("rows") <= enough)
            .withColumn("pick_rank", F.row_number().over(order))
            .where(F.col("pick_rank") <= per_label).select("pick_id", "pick_label"))


def training_vectors(documents: DataFrame, picked: DataFrame, dims: int,
                     orders: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the picked documents, brought to the Spark driver.

    Their size is the number of picked rows times ``dims`` half-precision
    values, whatever the length of the texts.  ``picked`` must be bounded.
    """
    @F.arrow_udf("binary")
    def vector(text: pa.Array) -> pa.Array:
        return pa.array([v.tobytes() for block in in_blocks(text)
                         for v in ngram_features(block, dims, orders).astype(np.float16)],
                        pa.binary())

    rows = (documents.select("doc_id", "text")
            .join(F.broadcast(picked), F.col("doc_id") == F.col("pick_id"))
            .select("pick_id", "pick_label", vector("text").alias("v")).toArrow()
            .sort_by([("pick_id", "ascending")]))
    x = np.frombuffer(b"".join(rows["v"].to_pylist()), np.float16).reshape(-1, dims)
    return x.astype(np.float32), np.array(rows["pick_label"].to_pylist(), object)


def descend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Minimise a smooth function by Adam with a rate that falls to zero."""
    w, m, v = start.astype(np.float64), np.zeros(start.shape), np.zeros(start.shape)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        step = (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-9)
        w = w - rate * (1 - (t - 1) / steps) * step
    return w
