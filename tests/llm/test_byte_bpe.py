"""Byte-level BPE against the tokenizer's library, and back to the texts."""

from __future__ import annotations

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from starling.llm import byte_bpe
from starling.sources import storage

ODD = ["", None, " ", "it's I'LL  we've\n\n x\t\r\n", "a\x1cb\x85c d e", "日本語 текст ١٢٣ ½", "é" * 5000,
       "👩‍👩‍👧 <|endoftext|> �\x00", "!" * 300 + " " * 300 + "z", "''s 's'S"]
SCHEMA = "doc_id long, text string, ids int, word string, block string"


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(2)
    words = [" the", " house", "s", ", ", "\n", " 12", "'t", "  ", "Ärger", " x"]
    rows = [(i, "".join(draw.choices(words, k=draw.randint(0, 80))), i, "w", None) for i in range(200)]
    rows += [(1000 + i, t, None, None, "b") for i, t in enumerate(ODD)] + [rows[5], (None, "no id", 1, "", "")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("block, bucket", [(1, 1 << 25), (500, 900), (1 << 24, 1000)])
def test_ids_are_those_of_the_library(documents, block, bucket):
    library: tiktoken.Encoding = byte_bpe._encoding(byte_bpe.ranks_path())
    got = byte_bpe.encode_documents(documents, block=block, bucket=bucket).collect()
    want = [(r["doc_id"], library.encode_ordinary(r["text"] or "")) for r in documents.collect()]
    assert sorted(map(str, want)) == sorted(str((r["doc_id"], r["ids"])) for r in got)


def test_no_table_is_stored_between_the_shuffles(spark, documents, tmp_path):
    spark.conf.set(storage.ROOT_SETTING, str(tmp_path))
    try:
        assert byte_bpe.encode_documents(documents, block=500, bucket=900).count() == documents.count()
    finally:
        spark.conf.unset(storage.ROOT_SETTING)
    assert not list(tmp_path.iterdir())


def test_ids_decode_to_the_texts(spark, documents):
    rows = byte_bpe.encode_documents(documents).select("doc_id", byte_bpe.decode_ids(spark).alias("text"))
    want = sorted((str(r["doc_id"]), (r["text"] or "").encode()) for r in documents.collect())
    assert sorted((str(r["doc_id"]), bytes(r["text"])) for r in rows.collect()) == want


def test_other_ranks_and_empty_tables(spark, documents):
    path = byte_bpe.ranks_path("byte_bpe_50k.tiktoken")
    library = byte_bpe._encoding(path)
    got = byte_bpe.encode_documents(documents.where("doc_id = 1005"), path).first()["ids"]
    assert got == library.encode_ordinary(ODD[5])
    assert byte_bpe.encode_documents(documents.limit(0)).count() == 0
    nothing = spark.range(1).select(F.lit(None).cast("array<int>").alias("ids"))
    assert nothing.select(byte_bpe.decode_ids(spark)).first()[0] is None
