"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is one if most hashes of the document's word
shingles have it.  Documents whose fingerprints differ in few bits are
linked, and linked documents form a group.

Fingerprints are compared in vertical form.  Bit ``j`` of 64 fingerprints
lies in one machine word, so one exclusive-or compares that bit of a
fingerprint with 64 others.  Carry-save counters of two bits add up the
differences of all 64 at once, and a block of comparisons is abandoned as
soon as every distance in it exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.features import in_blocks
from starling.llm.tables import connected_components, stored

SHINGLE_WORDS, MAX_BITS = 3, 2
#: Shingles whose bits are counted at once.
VOTES = 1 << 14
#: Fingerprints of one bucket that are compared in one group; larger buckets are
#: divided into parts, and every pair of parts is compared.
GROUP = 8192
#: Fingerprints that share one block of comparisons; small buckets are put together.
BLOCK = 512


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without a word."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        tokens, words = [b" ".join(tokens)], 1
    digest, space = xxhash.xxh64_intdigest, b" "
    ones, total = np.zeros(64, np.int64), len(tokens) - words + 1
    for start in range(0, total, VOTES):
        part = tokens[start:min(start + VOTES, total) + words - 1]
        hashes = [digest(space.join(s), 42) for s in zip(*(part[i:] for i in range(words)))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def near_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all distinct fingerprints within ``radius`` of each other.

    Returns fingerprints and the least fingerprint of their group in
    ``prints``, one link for each that isn't itself the least.
    """
    prints = np.unique(prints)
    n, root = len(prints), np.arange(len(prints))
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1,
                         bitorder="little")
    planes = np.packbits(np.pad(bits, ((0, -n % 64), (0, 0))), axis=0,
                         bitorder="little").T.copy().view("<u8")   # bit x word of 64 prints
    flips = np.where(bits.T.astype(bool), ~np.uint64(0), np.uint64(0))   # bit x print
    width = BLOCK // 64
    for first in range(0, planes.shape[1], width):
        block = planes[:, first:first + width]
        for top in range(0, min(n, (first + width) * 64), BLOCK):
            rows = np.arange(top, min(top + BLOCK, n))
            # Each pair is compared once: later prints with earlier ones are done already.
            after = (first * 64 + np.arange(block.shape[1] * 64))[None, :]
            done = (after <= rows[:, None]) | (after >= n)
            over = np.packbits(done, axis=1, bitorder="little").view("<u8")
            count = np.zeros((radius.bit_length(), *over.shape), np.uint64)
            for j in range(64):
                carry = block[j] ^ flips[j, rows][:, None]
                for digit in count:
                    digit ^= carry
                    carry = carry & ~digit
                over = over | carry
                if j % 8 == 7:
                    # Distances above the radius that the counter still holds.
                    above, equal = np.zeros_like(over), ~np.zeros_like(over)
                    for place in reversed(range(len(count))):
                        if radius >> place & 1:
                            equal &= count[place]
                        else:
                            above |= equal & count[place]
                            equal &= ~count[place]
                    over |= above
                    open_ = (~over).any(1)
                    if not open_.all():
                        rows, over, count = rows[open_], over[open_], count[:, open_]
                    if not len(rows):
                        break
            if len(rows):
                left, right = np.nonzero(np.unpackbits((~over).view(np.uint8), axis=1,
                                                       bitorder="little"))
                root = _join(root, rows[left], first * 64 + right)
    linked = root != np.arange(n)
    return prints[linked], prints[root[linked]]


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked positions; every root is the least of its group."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]


def _bucket_keys(radius: int) -> list:
    """Keys of which two fingerprints within ``radius`` share at least one.

    The bits are cut into ``radius + 2`` pieces, of which at least two are
    equal; every two pieces make a key.
    """
    cuts = np.linspace(0, 64, radius + 3).astype(int)
    piece = [F.shiftrightunsigned(F.shiftleft("print", int(64 - b)), int(64 - b + a))
             for a, b in zip(cuts, cuts[1:])]
    return [F.xxhash64(F.lit(i), F.lit(j), piece[i], piece[j])
            for i, j in combinations(range(len(piece)), 2)]


def fingerprint_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``radius`` bits.

    ``prints`` holds distinct fingerprints in a column ``print``.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def links() -> pa.RecordBatch:
            a, b = near_links(np.concatenate(waiting).view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)),
                                               pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            for group in batch.column(0):
                waiting.append(group.values.to_numpy(zero_copy_only=False))
                size += len(waiting[-1])
                if size >= BLOCK:
                    yield links()
                    waiting, size = [], 0
        if waiting:
            yield links()

    wide = prints.select("print", F.explode(F.array(*_bucket_keys(radius))).alias("bucket"))
    parts = (wide.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
             .select("bucket", F.ceil(F.col("n") / GROUP).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    groups = (wide.join(parts, "bucket").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .groupBy("bucket", F.least("own", "other"), F.greatest("own", "other"))
              .agg(F.collect_list("print").alias("prints")))
    return groups.select("prints").mapInArrow(compare, "a long, b long")


def _row_key(documents: DataFrame) -> Column:
    """What tells a document's row from others: rows with equal keys are copies of each other."""
    doc, text = documents["doc_id"], documents["text"]
    return F.struct(doc.isNull().alias("unnamed"), doc.alias("doc_id"), F.xxhash64(text).alias("text"))


def _grouped(documents: DataFrame, words: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """Key and fingerprint of every row, and the group's root of every fingerprint."""
    @F.arrow_udf("long")
    def prints_of(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t, words) for block in in_blocks(texts) for t in block]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    prints = stored(documents.select(_row_key(documents).alias("key"), prints_of("text").alias("print")),
                    "fingerprints")
    firsts = prints.groupBy("print").agg(F.min("key").alias("first"))
    roots = connected_components(fingerprint_links(firsts.select("print"), radius))
    return prints, (firsts.join(roots, F.col("print") == F.col("node"), "left")
                    .select("print", "first", F.coalesce("root", "print").alias("root")))


def near_duplicate_groups(documents: DataFrame, words: int = SHINGLE_WORDS,
                          radius: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document, one row per input row.

    Returns ``doc_id, fingerprint, component_id``: 16 hex digits, and the
    least document id that can be reached over links.  Null texts count as
    empty; all texts without a word share fingerprint 0 and so one group.
    Rows that repeat a document id get the same group if their texts are near.
    """
    prints, grouped = _grouped(documents, words, radius)
    least = grouped.groupBy("root").agg(F.min("first")["doc_id"].alias("component_id"))
    groups = grouped.join(least, "root").select("print", "component_id")
    return prints.join(groups, "print").select(
        "key.doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS,
                         radius: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group: the one with the least id.

    Documents without an id stay only where their group has no other.  Of
    repeated rows one stays.
    """
    grouped = _grouped(documents, words, radius)[1]
    kept = grouped.groupBy("root").agg(F.min("first").alias("kept")).select("kept")
    keyed = documents.select(_row_key(documents).alias("key"), F.struct(*documents.columns).alias("row"))
    return (keyed.join(kept, F.col("key") == F.col("kept"), "left_semi")
            .dropDuplicates(["key"]).select("row.*"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
