"""Exact search for the rows most like each row, without comparing all pairs.

Points lie in a grid whose lines are quantiles of each feature.  A point first
looks at its own cell, or the smallest cell around it with enough points, and
learns how far its nearest peers are at most.  Then it visits only the cells
within that distance.  Everything is equi-joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.sources.storage import write_table

#: Points of a grid cell, on average.
CELL_POINTS = 20


def _distance(a: str, b: str) -> Column:
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x))


def _first(rows: DataFrame, key: str, order: list[str], most: int, place: str) -> DataFrame:
    window = Window.partitionBy(key).orderBy(*order)
    return rows.withColumn(place, F.row_number().over(window)).where(F.col(place) <= most)


def nearest_peers(points: DataFrame, features: Sequence[str], peers: int, work: str,
                  cell_points: int = CELL_POINTS) -> DataFrame:
    """``name, peer_rank, peer, distance``: the ``peers`` nearest other rows of each row.

    ``points`` has a unique ``name`` and numeric ``features`` without nulls;
    nearness is Euclidean and equal distances go by ``peer``.  Points with equal
    features are searched once, and only the first of them can be peers.
    Intermediate tables are written under ``work``, a folder of this run.
    """
    spark, most = points.sparkSession, peers + 1

    def kept(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    rows = kept(points.select("name", F.array(*[F.col(f).cast("double") for f in features]).alias("at")), "points")
    places = kept(_first(rows, "at", ["name"], most, "n").groupBy("at")
                  .agg(F.array_sort(F.collect_list("name")).alias("names"))
                  .withColumn("place", F.col("names")[0]), "places")

    # Each feature has 2 ** levels intervals with about equally many points.
    levels = max(0, round(log2(max(1.0, places.count() / cell_points)) / len(features)))
    shares = [i / 2 ** levels for i in range(1, 2 ** levels)]
    spread = places.select(*[F.col("at")[i].alias(f"at{i}") for i in range(len(features))])
    cuts = spread.approxQuantile(spread.columns, shares, 1e-3) if shares else [[]] * len(features)

    def interval(feature: int, value: Column) -> Column:
        lines = F.array(*map(F.lit, cuts[feature])) if cuts[feature] else F.array().cast("array<double>")
        return F.size(F.filter(lines, lambda line: line < value))

    grid = places.withColumn("cell", F.array(*[interval(i, F.col("at")[i]) for i in range(len(features))]))
    wide = (grid.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
            .withColumn("cell", F.transform("cell", lambda c: F.floor(c / F.pow(F.lit(2), F.col("level"))).cast("int"))))
    members = wide.groupBy("level", "cell").agg(F.sum(F.size("names")).alias("members"))
    around = (wide.join(members, ["level", "cell"])
              .where((F.col("members") >= most) | (F.col("level") == levels))
              .groupBy(F.col("place").alias("of")).agg(F.min(F.struct("level", "cell")).alias("cell"),
                                                       F.first("at").alias("from")))
    near = (around.select("of", "from", "cell.level", "cell.cell").join(wide, ["level", "cell"])
            .select("of", "from", _distance("from", "at").alias("distance"), F.explode("names").alias("peer")))
    found = F.count(F.lit(1))
    reach = kept(_first(near, "of", ["distance"], most, "n").groupBy("of").agg(
        F.first("from").alias("from"),
        F.when(found == most, F.max("distance")).otherwise(float("inf")).alias("reach")), "reach")

    # The reach is widened a little, as it is a rounded number.
    edge, visits = F.col("reach") * (1 + 1e-9) + 1e-12, reach
    for i in range(len(features)):
        visits = visits.withColumn(f"cell{i}", F.explode(F.sequence(
            interval(i, F.col("from")[i] - edge), interval(i, F.col("from")[i] + edge))))
    visits = visits.select("of", "from", "reach", F.array(*[f"cell{i}" for i in range(len(features))]).alias("cell"))
    best = (visits.join(grid, "cell").withColumn("distance", _distance("from", "at"))
            .where(F.col("distance") <= F.col("reach"))
            .select("of", "distance", F.explode("names").alias("peer")))
    best = _first(best, "of", ["distance", "peer"], most, "n").drop("n")
    others = (rows.join(places.select("at", "place"), "at").join(best, F.col("place") == F.col("of"))
              .where(F.col("name") != F.col("peer")))
    return _first(others, "name", ["distance", "peer"], peers, "peer_rank").select(
        "name", "peer_rank", "peer", "distance")
