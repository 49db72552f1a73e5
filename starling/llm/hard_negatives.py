"""Hard negatives: rows of another label that score nearly as high as a positive.

Scores are inner products of whole-number vectors.  The search is a threshold
join.  Blocks of vectors have an inverted index over groups of dimensions.  A
vector isn't listed under its last dimensions if these alone, by their norms,
can't lift any score to the threshold.  Partial scores are added up over the
index, vectors whose remaining norm can't reach a threshold any more are
dropped, and only the others are scored in full.  Thresholds start high.  They
are lowered on a small pilot index until every window has enough rows there,
which is then a safe threshold for the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.tables import stored

POSITIVES, NEGATIVES = 5, 3
#: A negative's score in percent of the positive's: least and most.
LEAST, MOST = 50, 95
#: Vectors of a block, queries that are scored together, and vectors of the pilot index.
BLOCK, TILE, PILOT = 16_384, 64, 4096
#: Dimensions that share one list of the index, and how a threshold is lowered.
SLAB, LOWER = 8, 0.85


class BlockIndex:
    """Inverted index of one block of vectors."""

    def __init__(self, names: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.names, self.labels = names, labels
        self.order = np.argsort(-(vectors ** 2).sum(0), kind="stable")   # the heaviest dimensions first
        self.vectors = vectors[:, self.order]
        self.rest = self._rest(self.vectors)

    @staticmethod
    def _rest(vectors: np.ndarray) -> np.ndarray:
        """Norm of each vector from every slab on, and 0 behind the last one."""
        slabs = np.add.reduceat(vectors ** 2, np.arange(0, vectors.shape[1], SLAB), axis=1)
        return np.sqrt(np.pad(np.cumsum(slabs[:, ::-1], 1)[:, ::-1], ((0, 0), (0, 1)))).T

    def reaching(self, queries: np.ndarray, labels: np.ndarray, level: np.ndarray,
                 same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of a query and a vector that score at least the query's level, and their scores.

        With ``same``, both have the same label, else different ones.
        """
        queries = queries[:, self.order]
        rest, lowest = self._rest(queries), level.min()
        # The slabs that list a vector; the bound leaves room for rounding.
        listed = (self.rest * rest.max(1)[:, None] * (1 + 1e-9) + 1e-6 >= lowest)[:-1].sum(0)
        score = np.zeros((len(queries), len(self.vectors)))
        for slab in range(listed.max(initial=0)):
            dims, rows = slice(slab * SLAB, (slab + 1) * SLAB), np.flatnonzero(listed > slab)
            score[:, rows] += queries[:, dims] @ self.vectors[rows, dims].T
        fits = (labels[:, None] == self.labels) == same
        bound = score + rest[listed].T * self.rest[listed, np.arange(len(listed))] * (1 + 1e-9) + 1e-6
        fits &= bound >= level[:, None]
        for slab in np.unique(listed[fits.any(0)]):
            rows, dims = np.flatnonzero(fits.any(0) & (listed == slab)), slice(slab * SLAB, None)
            score[:, rows] += queries[:, dims] @ self.vectors[rows, dims].T
        who, what = np.nonzero(fits & (score >= level[:, None]))
        return who, what, score[who, what]

    def best(self, queries: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray,
             same: bool, most: int, level: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """The first ``most`` vectors of each query in each of its windows of scores.

        Returns query, window, vector and score.  ``low`` and ``high`` have a
        row per query and a column per window.
        """
        who, what, score = self.reaching(queries, labels, low.min(1) if level is None else level, same)
        order = np.lexsort((self.names[what], -score, who))
        who, what, score = who[order], what[order], score[order]
        found = []
        for window in range(low.shape[1]):
            at = np.flatnonzero((score >= low[who, window]) & (score <= high[who, window]))
            at = at[np.arange(len(at)) - np.searchsorted(who[at], who[at]) < most]
            found.append((who[at], np.full(len(at), window), what[at], score[at]))
        return tuple(map(np.concatenate, zip(*found)))

    def lowered(self, queries: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray,
                same: bool, most: int) -> np.ndarray:
        """Least score that counts in each window: that of its last row here, or ``low`` if it isn't full."""
        out, todo = low.copy(), np.arange(len(queries))
        top = np.linalg.norm(queries, axis=1) * self.rest[0].max(initial=0)
        level = np.minimum(high.max(1), top)
        while len(todo):
            level[todo] = np.where(level[todo] > 0.05 * top[todo], LOWER * level[todo], -np.inf)
            who, window, _, score = self.best(queries[todo], labels[todo], low[todo], high[todo], same, most,
                                              np.maximum(level[todo], low[todo].min(1)))
            count, last = np.zeros((len(todo), low.shape[1]), int), np.full((len(todo), low.shape[1]), np.inf)
            np.add.at(count, (who, window), 1)
            np.minimum.at(last, (who, window), score)
            full = count == most
            out[todo] = np.where(full, last, low[todo])
            todo = todo[~(full | (low[todo] > high[todo])).all(1) & (level[todo] > low[todo].min(1))]
        return out


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = len(vectors)
    if not rows:
        return np.zeros((0, 1))
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows, -1)


def threshold_join(vectors: DataFrame, queries: DataFrame, same: bool, most: int,
                   block: int = BLOCK) -> DataFrame:
    """``query, window, name, score``: the first ``most`` vectors in each window of every query.

    ``vectors`` has ``name, label, vector``, ``queries`` the same and the
    bounds ``low`` and ``high`` of its windows.  Every vector goes to one
    block, and the queries pass by it as a stream.
    """
    spark = vectors.sparkSession
    blocks = vectors.count() // block + 1
    pilot = vectors.orderBy(F.xxhash64("name", "label"), "name").limit(PILOT).toArrow()
    index = spark.sparkContext.broadcast(None if not pilot.num_rows else BlockIndex(
        pilot["name"].to_numpy(), pilot["label"].to_numpy(), _matrix(pilot["vector"])))

    @F.arrow_udf("array<double>")
    def lowered(vector: pa.Array, label: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
        q, of, low, high = _matrix(vector), label.to_numpy(), _matrix(low), _matrix(high)
        return pa.array([row for at in range(0, len(q), TILE) for row in index.value.lowered(
            *(a[at:at + TILE] for a in (q, of, low, high)), same, most)], pa.list_(pa.float64()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, built = None, [], None
        for batch in batches:
            kind = 2 * batch["block"].to_numpy() + batch["asks"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(kind)) + 1), len(kind)]
            for start, end in zip(edges, edges[1:]):
                part = batch.slice(start, end - start)
                if start == end:
                    continue
                if kind[start] // 2 != at:
                    at, held, built = kind[start] // 2, [], None
                name, label, vector = part["name"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"])
                if not kind[start] % 2:
                    held.append((name, label, vector))
                    continue
                if built is None and held:
                    built, held = BlockIndex(*map(np.concatenate, zip(*held))), []
                low, high = _matrix(part["low"]), _matrix(part["high"])
                for i in range(0, len(name) if built else 0, TILE):
                    who, window, what, score = built.best(
                        *(a[i:i + TILE] for a in (vector, label, low, high)), same, most)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(name[i + who]), pa.array(window, pa.int32()), pa.array(built.names[what]),
                         pa.array(score.astype(np.int64))], ["query", "window", "name", "score"])

    none = F.lit(None).cast("array<double>")
    columns = ["block", "asks", "name", "label", "vector", "low", "high"]
    listed = vectors.select(F.pmod(F.xxhash64("name", "label"), F.lit(blocks)).alias("block"), F.lit(0).alias("asks"),
                            "name", "label", "vector", none.alias("low"), none.alias("high"))
    asking = (queries.withColumn("low", lowered("vector", "label", "low", "high"))
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
              .withColumn("asks", F.lit(1)).select(columns))
    found = (listed.union(asking).repartition(blocks, "block").sortWithinPartitions("block", "asks")
             .mapInArrow(search, "query long, window int, name long, score long"))
    return _first(found, ["query", "window"], "name", most)


def _first(rows: DataFrame, key: list[str], name: str, most: int) -> DataFrame:
    """The ``most`` rows of each key with the highest scores, ties by the smaller name."""
    order = Window.partitionBy(*key).orderBy(F.desc("score"), name)
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST,
                        block: int = BLOCK) -> DataFrame:
    """The hardest negatives for every anchor and each of its positives.

    ``rows`` has ``vec_id``, a whole-number ``label`` and ``vector``, an array
    of whole numbers.  Scores and their parts must stay below 2**53.  An
    anchor's positives are the ``positives`` other rows of its label with the
    highest scores.  The negatives of a positive have another label and score
    ``least`` to ``most`` percent of its score; the first ``negatives`` are
    returned, ties by smaller ids, as ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    Rows take no part if their label, vector or a component is null, or if
    their vector's length isn't the most frequent one.  Repeated rows count
    once.  Equal vectors of a label are searched once, and of their ids only
    those that can be among the first are kept.
    """
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                        & F.forall("vector", lambda x: x.isNotNull())).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"),
        is_anchor.alias("anchor"))
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where((F.size("vector") == (length["n"] if length else 0)) & (F.size("vector") > 0))
    kept = F.dense_rank().over(Window.partitionBy("label", "vector").orderBy("vec_id"))
    groups = stored(usable.withColumn("place", kept).where(F.col("place") <= max(positives + 1, negatives))
                    .groupBy("label", "vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
                    .select(F.col("ids")[0].alias("name"), "label", "vector", "ids"), "vectors")
    anchors = stored(usable.where("anchor").select("vec_id", "label", "vector").distinct()
                     .join(groups, ["label", "vector"]).select(F.col("vec_id").alias("anchor_id"), "name"), "anchors")
    asking = groups.join(anchors.select("name").distinct(), "name", "left_semi").select("name", "label", "vector")
    ids = groups.select("name", F.explode("ids").alias("vec_id"))

    everything = [F.array(F.lit(x).cast("double")) for x in (-np.inf, np.inf)]
    near = threshold_join(groups, asking.withColumns(dict(zip(("low", "high"), everything))), True, positives + 1,
                          block)
    near = stored(_first(near.join(ids, "name").select("query", "vec_id", "score"), ["query"], "vec_id",
                         positives + 1), "positives")

    # The window of a positive is named by its place.  Below zero no score fits.
    def bound(s: Column, percent: int, rounding: int, none: int) -> Column:
        part = F.floor((s["score"] * percent + rounding) / 100)
        return F.when(s["score"] >= 0, part).otherwise(none).cast("double")

    windows = (near.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "score"))).alias("s"))
               .select(F.col("query").alias("name"), F.transform("s", lambda s: bound(s, least, 99, 1)).alias("low"),
                       F.transform("s", lambda s: bound(s, most, 0, 0)).alias("high")))
    found = threshold_join(groups, asking.join(windows, "name"), False, negatives, block)
    found = _first(found.join(ids, "name").select("query", "window", "vec_id", "score"), ["query", "window"],
                   "vec_id", negatives)

    own = Window.partitionBy("anchor_id").orderBy("place")
    pairs = (anchors.join(near.withColumnRenamed("vec_id", "positive_id"), F.col("name") == F.col("query"))
             .where(F.col("anchor_id") != F.col("positive_id")).withColumn("nearest", F.row_number().over(own))
             .where(F.col("nearest") <= positives)
             .select("anchor_id", "positive_id", F.col("score").alias("positive_score"),
                     F.col("query").alias("of"), (F.col("place") - 1).alias("of_window")))
    return (pairs.join(found, (F.col("of") == F.col("query")) & (F.col("of_window") == F.col("window")))
            .select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))


def whole_numbers(embeddings: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` with components in steps of 1/256, null where one isn't finite.

    Every seventh id has the next label, so that some labels are wrong as in practice.
    """
    value = lambda x: x.cast("double")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(value(x)) & (F.abs(value(x)) < float("inf")))
    return embeddings.select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.when(finite, F.transform("embedding", lambda x: F.floor(value(x) * 256))).alias("vector"))


def embedding_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth row of the ``embeddings`` table."""
    rows = whole_numbers(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return mine_hard_negatives(rows, F.col("vec_id") % 50 == 0)
