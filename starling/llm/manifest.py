"""Merkle manifest of a dataset: one digest that vouches for every document.

Each language has a tree over its documents in the order of their ids, and a
last tree joins the languages.  Every eight nodes become one digest.  Aligned
blocks of a tree are built in separate tasks.  A builder appends each node to
the block's log as soon as the node is complete, children before parents, so
a node's place in the log follows from the sizes of the subtrees before it.
Proofs read siblings from those places, and nothing else of a tree.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.tables import stored

#: Children of a node, and levels that one task builds above its leaves.
FANOUT, LEVELS = 8, 3
#: Characters of a digest.
WIDTH = 64
#: Documents that are numbered in one range, on average.
RANGE_ROWS = 50_000
SIBLINGS = "siblings array<struct<left:string,right:string>>"


def leaf_digest(text: str | Column = "text") -> Column:
    """Digest of a document: its fields in order, each with its length in bytes.

    A null field is ``-``, which no other value gives.
    """
    def field(c: Column) -> Column:
        value = c.cast("string")
        return F.when(c.isNull(), "-").otherwise(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))

    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.concat(*[field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")],
                           field(text)), 256)


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def append_log(leaves: list[str], levels: int) -> str:
    """Digests of all nodes over ``leaves``, up to ``levels`` above them, in completion order."""
    log, waiting = [], [[] for _ in range(levels)]
    for i, node in enumerate(leaves, 1):
        log.append(node)
        for run in waiting:
            run.append(node)
            if len(run) < FANOUT and i < len(leaves):
                break
            node = sha256("".join(run).encode()).hexdigest()
            log.append(node)
            run.clear()
    return "".join(log)


def log_position(level: int, index: int, leaves: int) -> int:
    """Place in the log of node ``index`` of a level.

    The node follows its last leaf and the nodes that end there below it.
    Before that leaf stand the earlier leaves and all subtrees they fill.
    """
    last = min((index + 1) * FANOUT ** level, leaves) - 1
    place, filled = last + level, last // FANOUT
    while filled:
        place, filled = place + filled, filled // FANOUT
    return place


def sibling_steps(log: str, leaves: int, levels: int) -> list[list[tuple[str, str]]]:
    """For every leaf and level, the digests left and right of its ancestor there."""
    runs, size = [], leaves
    for level in range(levels):
        at = [WIDTH * log_position(level, i, leaves) for i in range(size)]
        nodes = [log[p:p + WIDTH] for p in at]
        runs.append(["".join(nodes[i:i + FANOUT]) for i in range(0, size, FANOUT)])
        size = len(runs[-1])
    steps = []
    for i in range(leaves):
        path = []
        for level in runs:
            run, child = level[i // FANOUT], WIDTH * (i % FANOUT)
            path.append((run[:child], run[child + WIDTH:]))
            i //= FANOUT
        steps.append(path)
    return steps


def fold(leaf: Column, siblings: Column) -> Column:
    """Root that a leaf gives together with the siblings on its way up."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _build(nodes: DataFrame, levels: int) -> DataFrame:
    """Logs of all blocks over ``nodes(tree, number, total, digest)``."""
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        total = rows["total"][0].as_py()
        log = append_log(rows["digest"].to_pylist(), min(levels, height(total)))
        return pa.table({"tree": rows["tree"][:1], "block": rows["block"][:1], "total": [total],
                         "log": [log], "top": [log[-WIDTH:]]})

    return stored(nodes.select("tree", "total", "digest", "number", _block(levels)).groupBy("tree", "block")
                  .applyInArrow(build, "tree long, block long, total long, log string, top string"), "log")


def _block(levels: int) -> Column:
    return F.floor(F.col("number") / FANOUT ** levels).alias("block")


def _grow(nodes: DataFrame, most: int, levels: int) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """Build trees of at most ``most`` leaves, tier by tier; the nodes and logs of each tier, and the tops."""
    block = FANOUT ** levels
    tiers = [(nodes, _build(nodes, levels))]
    tops = tiers[0][1].where(F.col("total") <= block)
    while most > block:
        most = -(-most // block)
        nodes = tiers[-1][1].where(F.col("total") > block).select(
            "tree", F.col("block").alias("number"), F.ceil(F.col("total") / block).alias("total"),
            F.col("top").alias("digest"))
        tiers.append((nodes, _build(nodes, levels)))
        tops = tops.union(tiers[-1][1].where(F.col("total") <= block))
    return tiers, tops.select("tree", "top")


def _address(nodes: DataFrame, logs: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Add to all ``nodes`` their siblings up to the root.

    ``above(tree, number, siblings)`` has those of the blocks' tops.
    """
    names = nodes.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema) + ", " + SIBLINGS

    def address(rows: pa.Table, log: pa.Table) -> pa.Table:
        rows, total = rows.sort_by("number"), log["total"][0].as_py()
        upper = [(s["left"], s["right"]) for s in log["siblings"][0].as_py()]
        steps = [path + upper for path in sibling_steps(log["log"][0].as_py(), rows.num_rows,
                                                        min(levels, height(total)))]
        sides = [pa.array([pair[i] for path in steps for pair in path], pa.string()) for i in (0, 1)]
        ends = pa.array([len(steps[0]) * i for i in range(len(steps) + 1)], pa.int32())
        siblings = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["left", "right"]))
        return rows.select(names).append_column("siblings", siblings)

    paths = above.withColumnRenamed("number", "block")
    return (nodes.withColumn("block", _block(levels)).groupBy("tree", "block")
            .cogroup(logs.join(paths, ["tree", "block"]).groupBy("tree", "block"))
            .applyInArrow(address, schema))


def _descend(tiers: list[tuple[DataFrame, DataFrame]], tops: DataFrame, levels: int) -> DataFrame:
    """The leaves of all trees with their siblings, from those of the trees' own tops."""
    above = None
    for nodes, logs in reversed(tiers):
        ended = tops.join(logs.where(F.col("total") <= FANOUT ** levels).select("tree"), "tree", "left_semi")
        above = ended if above is None else ended.unionByName(above.select("tree", "number", "siblings"))
        above = _address(nodes, logs, above, levels)
    return above


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``tree``, the place of its language, its ``number`` there and the tree's ``total``.

    Leaves are sorted in ranges, and each range is numbered from the sizes of
    the ranges before it.
    """
    order = ["lang", "doc_id", "leaf"]
    ranged = stored(leaves.repartitionByRange(leaves.count() // RANGE_ROWS + 1, *order)
                    .withColumn("part", F.spark_partition_id()), "ranges")
    sizes = ranged.groupBy(F.col("lang").alias("of"), F.col("part").alias("of_part")).count()
    earlier = Window.partitionBy("of").orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
              .withColumn("total", F.sum("count").over(Window.partitionBy("of")))
              .withColumn("tree", F.dense_rank().over(Window.orderBy("of")).cast("long") - 1))
    inside = Window.partitionBy("lang", "part").orderBy("doc_id", "leaf")
    return stored(ranged.withColumn("within", F.row_number().over(inside) - 1)
                  .join(starts, F.col("lang").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
                  .withColumn("number", F.col("before") + F.col("within"))
                  .select("tree", "number", "total", F.col("leaf").alias("digest"),
                          *[c for c in leaves.columns if c not in ("lang", "leaf")]), "leaves")


def inclusion_proofs(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Proof that each leaf belongs to the dataset, one row per row of ``leaves``.

    ``leaves`` is a stored table of ``lang, doc_id, leaf`` and further columns,
    which are kept.  Returns them with ``subroot``, the digest of the language,
    ``root``, that of the dataset, and ``siblings``: pairs of the digests left
    and right of the way from the leaf up to the root.  Null languages form a
    tree of their own, null ids come first in theirs, and repeated rows are
    leaves one by one.  An empty table gives no rows.  One task builds
    ``levels`` levels over a block of leaves.
    """
    nodes = _numbered(leaves)
    most = nodes.agg(F.max("total"), F.max("tree")).first()
    trees, subroots = _grow(nodes, most[0] or 0, levels)
    languages = (most[1] or 0) + 1
    joined, root = _grow(subroots.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("number"),
        F.lit(languages).cast("long").alias("total"), F.col("top").alias("digest")), languages, levels)
    first = leaves.sparkSession.range(1).select(
        F.col("id").alias("tree"), F.col("id").alias("number"),
        F.array().cast(SIBLINGS.split(" ", 1)[1]).alias("siblings"))
    tops = stored(_descend(joined, first, levels).select(
        F.col("number").alias("tree"), F.lit(0).cast("long").alias("number"), "siblings"), "paths")
    top = root.first()
    return (_descend(trees, tops, levels).withColumnRenamed("digest", "leaf")
            .join(subroots.withColumnRenamed("top", "subroot"), "tree")
            .withColumn("root", F.lit(top["top"] if top else None).cast("string"))
            .drop("tree", "number", "total"))


def verify_documents(documents: DataFrame, presented: Column, levels: int = LEVELS) -> DataFrame:
    """Prove every document against the dataset, with ``presented`` as its text.

    Returns ``doc_id, leaf, subroot, root, siblings``, the ``folded_root``
    that the presented text gives, and whether it is ``verified``, one row per
    input row.  A presented text that differs from the stored one fails.
    """
    leaves = stored(documents.select("lang", "doc_id", leaf_digest().alias("leaf"),
                                     leaf_digest(presented).alias("presented")), "digests")
    return (inclusion_proofs(leaves, levels)
            .withColumn("folded_root", fold(F.col("presented"), F.col("siblings")))
            .withColumn("verified", F.col("folded_root") == F.col("root")).drop("presented"))


def tampered_text() -> Column:
    """The text, with its capitals A-Z made small in a third of the documents."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0,
                  F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests and proofs of the ``documents`` table, a third of it tampered with as a trial."""
    rows = verify_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tampered_text())
    proof = F.array_join(F.transform("siblings", lambda s: F.concat(s["left"], s["right"])), "")
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
                       "folded_root", "verified")
