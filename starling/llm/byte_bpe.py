"""Byte-level BPE of a whole corpus, each distinct word encoded once.

Texts are cut into words by the tokenizer's split pattern.  A block of
documents lists its distinct words, and each document keeps its words as
places in that list.  The words of all blocks meet in one shuffle by their
hash, where every distinct word is encoded a single time.  The ids go back to
the blocks and take their places in the documents.  Words and places travel
compressed, a bucket of a block's words as one row.  The documents' places pass through the
same shuffles, so that no table has to be stored between them.  Decoding joins ids with the
table of the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are split into words before they are encoded.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANKS = "byte_bpe_multi_50k.tiktoken"
#: Characters of a block of documents; a longer text is a block of its own.
BLOCK = 1 << 23
#: Characters of text whose distinct words share a bucket, on average.
BUCKET = 1 << 25


def ranks_path(name: str = RANKS) -> str:
    """Path of a file of ranks in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def _packed(numbers: np.ndarray | list[int]) -> bytes:
    """Compressed whole numbers, their low bytes first and then their high ones."""
    return zstandard.compress(np.asarray(numbers, "<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def split_words(documents: DataFrame, buckets: int, block: int = BLOCK) -> DataFrame:
    """Documents as places in their block's list of distinct words.

    Returns rows of two kinds.  One row of a block has the ``doc_ids``, the
    ``lengths`` of the documents in words, and the ``places`` of these words.
    The others have the block's ``words`` of one ``bucket`` of hashes, their
    ``lengths`` in bytes, and the steps between their ``places``.  Documents
    have a negative ``bucket``, another one for each block.
    """
    names = ["block", "doc_ids", "bucket", "words", "lengths", "places"]
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary(), pa.binary()]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, key = regex.compile(PATTERN).findall, TaskContext.get().partitionId() << 32
        ids, texts, known, size = [], [], {}, 0

        def listed() -> pa.RecordBatch:
            places = np.concatenate(texts)
            words, place = [w.encode() for w in known], np.empty(len(known), np.int32)
            bucket = np.array([crc32(w) % buckets for w in words], np.int64)
            # Frequent words come first, as small numbers take less room.  Equally frequent
            # ones stand by bucket, so that most steps in a bucket are 1.
            order = np.lexsort((bucket, -np.bincount(places, minlength=len(known))))
            words, bucket, place[order] = [words[i] for i in order], bucket[order], np.arange(len(known))
            rows = [(key, ids, -1 - key, None, _packed(list(map(len, texts))), _packed(place[places]))]
            order = np.argsort(bucket, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if words else []:
                mine = [words[i] for i in at]
                rows.append((key, None, bucket[at[0]], zstandard.compress(b"".join(mine), 1),
                             _packed(list(map(len, mine))), _packed(np.diff(at, prepend=0))))
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or ""
                if ids and size + len(text) > block:
                    yield listed()
                    key, ids, texts, known, size = key + 1, [], [], {}, 0
                ids.append(doc.as_py())
                texts.append(np.array([known.setdefault(w, len(known)) for w in find(text)], np.int32))
                size += len(text)
        if ids:
            yield listed()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        split, "block long, doc_ids array<long>, bucket long, words binary, lengths binary, places binary")


def encode_buckets(split: DataFrame, path: str) -> DataFrame:
    """The rows of ``split_words`` with ``ids`` for words, every distinct word encoded once.

    The ``lengths`` of words are then those of their ids.  Rows of documents stay as they are.
    """
    def encode(rows: pa.Table) -> pa.Table:
        if rows["bucket"][0].as_py() < 0:
            return rows.drop_columns("bucket").rename_columns(["block", "doc_ids", "ids", "lengths", "places"])
        library, known, ids, lengths = _encoding(path).encode_ordinary, {}, [], []
        for words, size in zip(rows["words"], rows["lengths"]):
            data, ends, found = zstandard.decompress(words.as_py()), np.cumsum(_unpacked(size.as_py())), []
            for start, end in zip([0, *ends[:-1]], ends):
                word = data[start:end]
                if word not in known:
                    known[word] = library(word.decode())
                found.append(known[word])
            ids.append(_packed([i for word in found for i in word]))
            lengths.append(_packed(list(map(len, found))))
        return pa.table({"block": rows["block"], "doc_ids": rows["doc_ids"], "ids": pa.array(ids, pa.binary()),
                         "lengths": pa.array(lengths, pa.binary()), "places": rows["places"]})

    return split.groupBy("bucket").applyInArrow(
        encode, "block long, doc_ids array<long>, ids binary, lengths binary, places binary")


def _reassemble(rows: pa.Table) -> pa.Table:
    """Ids of a block's documents from the ids of its words."""
    documents, buckets = rows.filter(pc.is_null(rows["ids"])), rows.filter(pc.is_valid(rows["ids"]))
    part = lambda name: [_unpacked(b.as_py()) for b in buckets[name]] or [np.zeros(0, np.int32)]
    at, n = np.concatenate([np.cumsum(a) for a in part("places")]), np.concatenate(part("lengths"))
    ids, first, length = np.concatenate(part("ids")), np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
    first[at], length[at] = np.cumsum(n) - n, n
    row = documents.to_pylist()[0]
    word, ends = _unpacked(row["places"]), np.cumsum([0, *_unpacked(row["lengths"])])
    n = length[word]
    found = ids[np.repeat(first[word] - np.cumsum(n) + n, n) + np.arange(n.sum())]
    starts = np.concatenate([[0], np.cumsum(n)])[ends]
    return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()),
                     "ids": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(found, pa.int32()))})


def encode_documents(documents: DataFrame, ranks: str | None = None, block: int = BLOCK,
                     bucket: int = BUCKET) -> DataFrame:
    """``doc_id, ids`` of every document, one row per input row.

    The ids are those that the tokenizer's library gives for the whole text,
    without special tokens.  Null and empty texts have none.  ``ranks`` is the
    path of a file of ranks that all executors can read.
    """
    size = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    split = split_words(documents, size // bucket + 1, block)
    return (encode_buckets(split, ranks or ranks_path()).groupBy("block")
            .applyInArrow(_reassemble, "doc_id long, ids array<int>"))


def decode_ids(spark: SparkSession, ids: str | Column = "ids", ranks: str | None = None) -> Column:
    """Bytes of a column of ids; null for null.

    The table of the tokens' bytes is as long as the vocabulary, so every task
    has it and looks ids up by position.
    """
    encoding = _encoding(ranks or ranks_path())
    table = spark.sparkContext.broadcast(
        [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)])

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        token = table.value.__getitem__
        return pa.array([b"".join(map(token, i.values.to_pylist())) if i.is_valid else None for i in ids],
                        pa.binary())

    return decode(ids)


def document_encodings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of the ``documents`` table and the texts they decode to, as digests."""
    rows = encode_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return (rows.select("doc_id", "ids", decode_ids(spark).alias("decoded"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
