"""Statistical operators built from aggregations.

Each statistic is assembled from sums that Spark combines partially on the
map side, so a group of any size is reduced without being gathered into one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def linear_trend(df: DataFrame, group: Sequence[str], x: str, y: str,
                 x_origin: float = 0.0) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per group.

    Returns the group columns with ``n`` (points with both values),
    ``slope`` and ``intercept`` (at ``x = 0``), plus ``last_x`` and ``last_y``
    (the point with the greatest ``x``).  With a single point, or all points
    at one ``x``, the slope is 0 and the line is flat through the mean.
    ``x_origin`` shifts ``x`` before summing to keep the sums small.
    """
    slope, intercept = _line(x_origin)
    return linear_trend_sums(df, group, x, y, x_origin).select(
        *group, "n", slope.alias("slope"), intercept.alias("intercept"), "last_x", "last_y")


def linear_trend_sums(df: DataFrame, group: Sequence[str], x: str, y: str,
                      x_origin: float = 0.0) -> DataFrame:
    """Per group: ``n`` and the sums ``_sx``, ``_sy``, ``_sxx``, ``_sxy`` of the
    points with both values (``x`` shifted by ``x_origin``), plus the last point."""
    xs = F.col(x).cast("double") - F.lit(x_origin)
    ys = F.col(y).cast("double")
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv = F.when(both, xs)
    yv = F.when(both, ys)
    return df.groupBy(*group).agg(
        F.count(xv).alias("n"),
        F.sum(xv).alias("_sx"), F.sum(yv).alias("_sy"),
        F.sum(xv * xv).alias("_sxx"), F.sum(xv * yv).alias("_sxy"),
        F.max_by(F.col(y), F.when(both, F.col(x))).alias("last_y"),
        F.max(F.when(both, F.col(x))).alias("last_x"),
    )


def _line(x_origin: float) -> tuple[Column, Column]:
    """Slope and intercept (at unshifted ``x = 0``) from the columns of
    :func:`linear_trend_sums`; flat through the mean when ``x`` does not vary."""
    n = F.col("n").cast("double")
    den = n * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = F.when((F.col("n") > 1) & (F.abs(den) > F.lit(1e-12)),
                   F.try_divide(n * F.col("_sxy") - F.col("_sx") * F.col("_sy"), den)
                   ).otherwise(F.lit(0.0))
    mean_x = F.try_divide(F.col("_sx"), n)
    mean_y = F.try_divide(F.col("_sy"), n)
    return slope, mean_y - slope * mean_x - slope * F.lit(x_origin)


def moments(value: Column, prefix: str) -> list[Column]:
    """Count, sum and sum of squares of ``value``, for mean and deviation later."""
    v = value.cast("double")
    return [F.count(v).alias(f"{prefix}_n"), F.sum(v).alias(f"{prefix}_s"),
            F.sum(v * v).alias(f"{prefix}_ss")]


def leave_one_out_z(value: Column, n: Column, s: Column, ss: Column,
                    min_n: int = 3) -> Column:
    """z-score of ``value`` against its group's other members.

    ``n``, ``s`` and ``ss`` are the group's count, sum and sum of squares
    including ``value``.  NULL when fewer than ``min_n`` others remain or
    they do not vary.
    """
    v = value.cast("double")
    m = (n - F.lit(1)).cast("double")
    mean = F.try_divide(s - v, m)
    var = F.try_divide((ss - v * v) - m * mean * mean, m - F.lit(1.0))
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    return F.when((m >= F.lit(min_n)) & (sd > F.lit(1e-9)), F.try_divide(v - mean, sd))


def trend_without_last(df: DataFrame, group: Sequence[str], x: str, y: str,
                       x_origin: float = 0.0) -> DataFrame:
    """Least-squares line per group fitted without the group's last point.

    The last point (greatest ``x``) is held out: the returned ``slope`` and
    ``intercept`` come from the other points, ``n`` counts those points, and
    ``held_x`` and ``held_y`` give the held-out point so a caller can score
    a projection against it, and ``mean_y`` is the mean of the other points.  One aggregation suffices: the held-out point's
    terms are subtracted from the group's sums.  Each group is expected to
    hold one point per ``x``.  With one remaining point the line is flat
    through it; with none, ``slope`` and ``intercept`` are NULL.
    """
    full = linear_trend_sums(df, group, x, y, x_origin)
    lx = F.col("last_x").cast("double") - F.lit(x_origin)
    ly = F.col("last_y").cast("double")
    rest = full.select(
        *group, (F.col("n") - F.lit(1)).alias("n"),
        (F.col("_sx") - lx).alias("_sx"), (F.col("_sy") - ly).alias("_sy"),
        (F.col("_sxx") - lx * lx).alias("_sxx"), (F.col("_sxy") - lx * ly).alias("_sxy"),
        F.col("last_x").alias("held_x"), F.col("last_y").alias("held_y"))
    slope, intercept = _line(x_origin)
    fitted = F.col("n") > F.lit(0)
    return rest.where(F.col("n") >= F.lit(0)).select(
        *group, "n", F.when(fitted, slope).alias("slope"),
        F.when(fitted, intercept).alias("intercept"),
        F.when(fitted, F.col("_sy") / F.col("n").cast("double")).alias("mean_y"),
        "held_x", "held_y")
