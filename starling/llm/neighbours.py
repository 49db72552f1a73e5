"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree splits space by random directions at the median of a sample.  A
query walks all trees through one priority queue: the branch that costs least
to cross into comes next, whichever tree it is in.  The vectors in the leaves
it reaches are ranked by their exact inner product.  How many leaves a query
has to visit is measured on the sample.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.tables import stored

NEIGHBOURS, TREES, LEAF = 20, 3, 256
#: Vectors that the trees are fitted on, and queries that measure the recall there.
SAMPLE, TRIALS, WANTED_RECALL = 20_000, 150, 0.96
#: Vectors and queries that meet in one group.
GROUP_VECTORS, GROUP_QUERIES = 16_384, 4096


@dataclass(frozen=True)
class Forest:
    """Trees as heaps: node ``n`` has children ``2n+1`` and ``2n+2``; leaves are the last level."""
    directions: np.ndarray   # tree x node x dimension
    cuts: np.ndarray         # tree x node
    visits: int = 1          # leaves that a query visits

    @property
    def leaves(self) -> int:
        return self.cuts.shape[1] + 1

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """Leaf of every vector in every tree."""
        out = np.zeros((len(x), len(self.cuts)), np.int64)
        for t, (directions, cuts) in enumerate(zip(self.directions, self.cuts)):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(cuts):
                right = np.einsum("ij,ij->i", x, directions[node]) > cuts[node]
                node = 2 * node + 1 + right
            out[:, t] = node - len(cuts)
        return out

    def visit(self, q: np.ndarray, visits: int | None = None) -> list[tuple[int, int]]:
        """``(tree, leaf)`` in the order of one priority queue shared by all trees."""
        side = self.directions @ q - self.cuts
        queue, found, inner = [(0.0, t, 0) for t in range(len(side))], [], side.shape[1]
        while queue and len(found) < (visits or self.visits):
            cost, t, node = heapq.heappop(queue)
            while node < inner:
                s = side[t, node]
                near, far = (2 * node + 2, 2 * node + 1) if s > 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(queue, (cost + float(s * s), t, far))
                node = near
            found.append((t, node - inner))
        return found


def fit_forest(sample: np.ndarray, total: int) -> Forest:
    """Fit the trees for ``total`` vectors like those of the sample, and measure the visits."""
    n, dims = sample.shape
    depth = int(max(0, np.ceil(np.log2(max(1, min(total / LEAF, n / 32))))))
    draw, nodes = np.random.default_rng(7), 2 ** depth - 1
    directions = draw.normal(size=(TREES, nodes, dims))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    cuts = np.zeros((TREES, nodes))
    for t in range(TREES):
        node = np.zeros(n, np.int64)
        for _ in range(depth):
            along = np.einsum("ij,ij->i", sample, directions[t, node])
            order = np.lexsort((along, node))
            first = np.flatnonzero(np.r_[True, np.diff(node[order]) > 0])
            middle = (first + np.r_[first[1:], n]) // 2
            cuts[t, node[order][first]] = (along[order][middle] + along[order][middle - 1]) / 2
            node = 2 * node + 1 + (along > cuts[t, node])
    forest = Forest(directions, cuts)
    leaf = forest.leaf_of(sample)
    needed = []
    for q in range(0, n, max(1, n // TRIALS)):
        score = sample @ sample[q]
        score[q] = -np.inf
        best = np.argsort(-score)[:min(NEIGHBOURS, n - 1)]
        place = np.full((TREES, forest.leaves), TREES * forest.leaves)
        for i, (t, at) in enumerate(forest.visit(sample[q], TREES * forest.leaves)):
            place[t, at] = i + 1
        needed.append(place[np.arange(TREES), leaf[best]].min(1))
    reached = np.sort(np.concatenate(needed)) if needed else np.ones(1)
    visits = reached[min(len(reached) - 1, int(WANTED_RECALL * len(reached)))] if len(reached) else 1
    return Forest(directions, cuts, int(visits))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _nearest(score: np.ndarray, names: np.ndarray, n: int) -> np.ndarray:
    """Columns of the ``n`` best scores in each row, ties by the smaller name."""
    top = np.argpartition(-score, n - 1, axis=1)[:, :n]
    last = np.take_along_axis(score, top, 1).min(1)
    tied = np.flatnonzero(np.isfinite(last) & ((score >= last[:, None]).sum(1) > n))
    top[tied] = np.lexsort((names[tied], -score[tied]))[:, :n]
    return top


def _search_group(vectors: pa.Table, queries: pa.Table) -> pa.Table:
    """Best candidates of each query among the leaves that it visits in this group."""
    schema = pa.schema([("query", pa.int64()), ("rep", pa.int64()), ("score", pa.float64())])
    if not vectors.num_rows or not queries.num_rows:
        return schema.empty_table()
    matrix = lambda c: np.stack([v.values.to_numpy() for v in c.combine_chunks()]).astype(float)
    x, q = matrix(vectors["vector"]), matrix(queries["asked"])
    rep, leaf = vectors["rep"].to_numpy(), vectors["leaf"].to_numpy()
    visited = [v.as_py() for v in queries["leaves"]]
    who, what = np.repeat(np.arange(len(q)), list(map(len, visited))), np.concatenate(visited)
    best = np.full((len(q), NEIGHBOURS + 1), -np.inf)
    found = np.zeros((len(q), NEIGHBOURS + 1), np.int64)
    for at in np.unique(leaf):
        mine, rows = np.flatnonzero(leaf == at), who[what == at]
        score = np.hstack([best[rows], q[rows] @ x[mine].T])
        names = np.hstack([found[rows], np.broadcast_to(rep[mine], (len(rows), len(mine)))])
        top = _nearest(score, names, NEIGHBOURS + 1)
        best[rows] = np.take_along_axis(score, top, 1)
        found[rows] = np.take_along_axis(names, top, 1)
    row, column = np.nonzero(np.isfinite(best))
    return pa.table([queries["query"].to_numpy()[row], found[row, column], best[row, column]],
                    schema=schema)


def nearest_vectors(embeddings: DataFrame, is_query: Column) -> DataFrame:
    """The nearest vectors of every query by inner product, itself left out.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id.
    Null vectors, zero vectors, and vectors with null or infinite values or
    another length than most take no part.  Equal vectors are searched once
    and then stand for all their ids, of which no query needs more than the
    first ones.  Repeated rows count once.
    """
    spark = embeddings.sparkSession
    rows = embeddings.where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", "embedding", is_query.alias("asks"))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(
        F.desc("count"), "n").first()
    dims = length["n"] if length else 1
    rows = rows.where(F.size("embedding") == dims)
    first = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = stored(rows.select("vec_id", "embedding").withColumn("place", first)
                      .where(F.col("place") <= NEIGHBOURS + 1).groupBy("embedding")
                      .agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
                      .select(F.col("ids")[0].alias("rep"), "ids", F.col("embedding").alias("vector")),
                      "vectors")
    asking = stored(rows.where("asks").select("vec_id", "embedding").distinct().join(
        distinct, F.col("embedding") == F.col("vector")).select(F.col("vec_id").alias("query_id"), "rep"),
        "queries")
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("rep"), "rep").limit(SAMPLE).select("vector").toArrow()
    x = np.array(sample["vector"].to_pylist(), float).reshape(-1, dims)
    shared = spark.sparkContext.broadcast(fit_forest(x, total) if len(x) else None)
    leaves = shared.value.leaves if len(x) else 1
    bins = 2 ** int(max(0, np.ceil(np.log2(max(1, total / GROUP_VECTORS)))))

    @F.arrow_udf("array<long>")
    def leaf_of(vectors: pa.Array) -> pa.Array:
        x = np.array(vectors.to_pylist(), float).reshape(-1, dims)
        return pa.array(list(shared.value.leaf_of(x)) if len(x) else [], pa.list_(pa.int64()))

    @F.arrow_udf("array<struct<tree:int,leaf:long>>")
    def visit(vectors: pa.Array) -> pa.Array:
        return pa.array([[{"tree": t, "leaf": at} for t, at in shared.value.visit(np.array(q, float))]
                         for q in vectors.to_pylist()],
                        pa.list_(pa.struct([("tree", pa.int32()), ("leaf", pa.int64())])))

    # Neighbouring leaves share a bin; a leaf that outgrows a bin is dealt over several.
    def bin_of(leaf: Column, within: Column | float) -> Column:
        return F.floor((leaf + within) * F.lit(bins / leaves)).cast("int")

    within = F.pmod(F.xxhash64("rep"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    visits = stored(asking.select("rep").distinct().join(distinct.select("rep", "vector"), "rep")
                    .select(F.col("rep").alias("query"), F.inline(visit("vector")))
                    .withColumn("bin", F.explode(F.sequence(bin_of(F.col("leaf"), F.lit(0.0)),
                                                            bin_of(F.col("leaf"), F.lit(1 - 1e-7)))))
                    .groupBy("query", "tree", "bin").agg(F.collect_list("leaf").alias("leaves")), "visits")
    # A bin's vectors are copied only if more queries visit it than fit in one group.
    blocks = (visits.groupBy(F.col("tree").alias("of_tree"), F.col("bin").alias("of_bin")).count()
              .withColumn("blocks", F.ceil(F.col("count") / GROUP_QUERIES).cast("int")))
    visited = (F.col("tree") == F.col("of_tree")) & (F.col("bin") == F.col("of_bin"))
    indexed = (distinct.select("rep", "vector", F.posexplode(leaf_of("vector")).alias("tree", "leaf"))
               .withColumn("bin", bin_of(F.col("leaf"), within)).join(blocks, visited)
               .select("rep", "vector", "tree", "leaf", "bin",
                       F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))
    searched = (visits.join(blocks, visited).join(distinct.select("rep", "vector"), F.col("query") == F.col("rep"))
                .select("query", F.col("vector").alias("asked"), "tree", "bin", "leaves",
                        F.pmod(F.xxhash64("query"), F.col("blocks")).cast("int").alias("block")))
    key = ["tree", "bin", "block"]
    found = (indexed.groupBy(*key).cogroup(searched.groupBy(*key))
             .applyInArrow(_search_group, "query long, rep long, score double")
             .groupBy("query", "rep").agg(F.max("score").alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "rep")
    top = (found.withColumn("place", F.row_number().over(best))
           .where(F.col("place") <= NEIGHBOURS + 1).join(distinct.select("rep", "ids"), "rep")
           .select("query", "score", F.explode("ids").alias("vec_id")))
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asking.join(top, F.col("rep") == F.col("query")).where(F.col("query_id") != F.col("vec_id"))
            .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= NEIGHBOURS)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest vectors of every twentieth row of the ``embeddings`` table."""
    return nearest_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"),
                           F.col("vec_id") % 20 == 0)
