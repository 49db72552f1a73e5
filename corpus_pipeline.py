"""From raw documents to packed training sequences, stage by stage.

Every stage reads all rows that the one before it kept.  The first four
return the columns of ``documents``; the last one returns the place of every
piece of every document in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.llm import language_id, mixing, packing, quality_classifier, simhash
from starling.llm.tables import stored


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters, and those of unclear language."""
    return language_id.keep_identified(docs)


def usable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that most likely miss the usable grade, as rated in ``labels``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality_classifier.keep_usable(docs, quality_classifier.ratings(labels))


def unrepeated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target weight; documents taken twice come twice."""
    return mixing.take_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", identified),
    ("quality_classifier", usable),
    ("near_duplicates", unrepeated),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
