"""Mixing sources to target weights, by exact token budgets.

Every source gets a share of all words by its weight, but never more than a
set multiple of its own size.  Its documents are put in the order of a hash
of their ids, cut into ranges, and running totals of words are made from the
totals of the ranges and of the rows within each.  The budget is cut exactly
there; a budget above the source's size repeats whole epochs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.tables import stored

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source is taken at most this many times.
MAX_EPOCHS = 3
#: Documents in one range of hash keys, on average.
RANGE_ROWS = 50_000
SPACES = " \t\n\u000b\f\r"


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0,
                  F.size(F.split(trimmed, "[ \\t-\\r]+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word budget of every source: ``(source, source_size, target)``.

    ``sizes`` has one row per source.  A source whose share would exceed its
    limit gets the limit, and the others share the excess by weight.  In the
    order of limit by weight the limited sources come first, so running
    totals of limits and weights show where the common level lies.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everything = Window.partitionBy()
    before = Window.orderBy("reach", "place").rowsBetween(Window.unboundedPreceding, -1)
    limited = F.col("reach") <= F.col("level")
    level = ((F.sum("source_size").over(everything) - F.sum(F.when(limited, F.col("most")).otherwise(0))
              .over(everything)) / F.sum(F.when(~limited, F.col("weight"))).over(everything))
    return (sizes.withColumn("place", place)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                               (F.col("place") % len(weights) + 1).cast("int")))
            .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("reach", F.col("most") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("most").over(before), F.lit(0)))
                        / (F.sum("weight").over(everything)
                           - F.coalesce(F.sum("weight").over(before), F.lit(0))))
            .withColumn("share", level)
            .select("source", "source_size",
                    F.when(limited, F.col("most")).otherwise(F.col("weight") * F.col("share"))
                    .alias("target")))


def mix_sources(documents: DataFrame, weights: Sequence[float] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How much of every document the mix takes, one row per input row.

    Returns ``doc_id, source, size, source_size, target, taken, copies`` and
    the document's place in its source, ``key``.  ``taken`` counts words and
    adds up to the source's target; only the document at the cut is taken in
    part.  ``copies`` is the nearest number of whole documents.  Null texts
    have size 0, and null is a source of its own.  Documents without a word
    are never taken.  Rows that repeat a document id count one by one.
    """
    rows = stored(documents.select("doc_id", "source", word_count("text").alias("size"),
                                   F.xxhash64(F.col("doc_id"), F.lit("mix")).alias("key")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs).withColumnRenamed("source", "of")
    ranges = rows.count() // RANGE_ROWS + 1
    ranged = rows.withColumn("range", F.least(
        F.floor((F.col("key").cast("double") / 2.0 ** 64 + 0.5) * ranges), F.lit(ranges - 1)))
    earlier = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(F.col("source").alias("of"), F.col("range").alias("part"))
              .agg(F.sum("size").alias("words"))
              .select("of", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
              .join(targets.withColumnRenamed("of", "target_of"), F.col("of").eqNullSafe(F.col("target_of")))
              .drop("target_of"))
    inside = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("start") - F.col("ran")))
    return (ranged.withColumn("ran", F.sum("size").over(inside) - F.col("size"))
            .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("part")))
            .withColumn("epochs", epochs)
            .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
            .withColumn("last", part)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + F.col("last")).cast("long").alias("taken"),
                    F.when(F.col("size") > 0, F.col("epochs") + (2 * F.col("last") >= F.col("size"))
                           .cast("int")).otherwise(0).cast("int").alias("copies"), "key"))


def take_mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS,
             max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, all columns kept.

    Copies depend only on a document's source and its place there, so the
    texts meet a table with one row per source and aren't moved for it.
    """
    place = F.struct("key", "doc_id")
    cuts = stored(mix_sources(documents, weights, max_epochs).where(F.col("size") > 0)
                  .groupBy(F.col("source").alias("of"))
                  .agg(F.min("copies").alias("least"), F.max("copies").alias("most"),
                       F.max_by(place, F.struct("copies", "key", "doc_id")).alias("last")), "cuts")
    own = F.struct(F.xxhash64(documents["doc_id"], F.lit("mix")).alias("key"),
                   documents["doc_id"].alias("doc_id"))
    copies = F.when(own <= cuts["last"], cuts["most"]).otherwise(cuts["least"])
    return (documents.join(cuts, documents["source"].eqNullSafe(cuts["of"]))
            .where(F.length(F.btrim(documents["text"], F.lit(SPACES))) > 0)
            .select(F.explode(F.array_repeat(F.struct(*[documents[c] for c in documents.columns]),
                                             copies)).alias("taken")).select("taken.*"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of the ``documents`` table: words taken of every document."""
    return mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("key")
