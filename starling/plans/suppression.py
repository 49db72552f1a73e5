"""How closely published totals give away withheld head counts.

A small count is withheld to protect students, but the organization's total
and the district's counts are published.  Together they can leave few
possible values, or one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions.cleaning import clean_count
from starling.operators.cell_bounds import UNLIMITED, ColumnSets
from starling.plans.comparisons import current_organizations
from starling.plans.model import GRADE_COLUMNS

#: Roles of a row in its district's year: a school with a usable total, one without, the district.
TOTALLED, OPEN, DISTRICT = 0, 1, 2
_KNOWN = [f"known_{i}" for i in range(len(GRADE_COLUMNS))]
_LIMITS = ("of string, school_year int, role int, mask int, "
           "least array<bigint>, elsewhere array<bigint>, most array<bigint>")


def _organizations(enrollment: DataFrame) -> DataFrame:
    """The one current row of each organization and year, with its hidden grades as a bit mask."""
    def cell(c: str) -> Column:
        count = clean_count(c).cast("long")
        return F.when(F.col(c).isNull(), 0).when(count >= 0, count).otherwise(-1).alias(c)

    # Counts are cleaned below the aggregation, so later steps don't repeat it.
    columns = list(GRADE_COLUMNS)
    single = (current_organizations(enrollment)
              .groupBy(F.col("ORG_CODE").alias("org_code"), "school_year")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.min(F.struct("ORG_TYPE", "DIST_CODE", clean_count("TOTAL_CNT").cast("long").alias("total"),
                                  *map(cell, columns))).alias("row"))
              .where(F.col("rows") == 1).select("org_code", "school_year", "row.*"))
    hidden = [F.when(F.col(c) < 0, 1 << i).otherwise(0) for i, c in enumerate(columns)]
    rows = single.select("org_code", "school_year", "ORG_TYPE", "DIST_CODE", sum(hidden).cast("int").alias("mask"),
                         F.when(F.col("total") >= 0, F.col("total")).alias("total"),
                         *[F.greatest(c, F.lit(0).cast("long")).alias(k) for c, k in zip(columns, _KNOWN)])
    school, district = F.col("ORG_TYPE") == "School", F.col("ORG_TYPE") == "District"
    return (rows.withColumn("room", F.when(F.col("mask") > 0, F.col("total") - sum(F.col(k) for k in _KNOWN)))
            .withColumn("of", F.when(school, F.col("DIST_CODE")).when(district, F.col("org_code")))
            .withColumn("role", F.when(district, DISTRICT).when(F.col("room").isNull() & (F.col("mask") > 0), OPEN)
                        .otherwise(TOTALLED)))


def _district_limits(rows: pd.DataFrame) -> Iterator[tuple]:
    """Limits per role and mask in one district's year; none without a district row or a solution."""
    districts, schools = rows[rows.role == DISTRICT], rows[rows.role != DISTRICT]
    if districts.empty or (schools.least_room < 0).any():
        return
    district, grades = districts.iloc[0], len(_KNOWN)
    mask, by_schools = int(district["mask"]), schools[_KNOWN].sum().to_numpy(np.int64)
    spare = district[_KNOWN].to_numpy(np.int64) - by_schools
    hidden = [g for g in range(grades) if mask >> g & 1]
    together = UNLIMITED if pd.isna(district.room) else int(district.room) - int(by_schools[hidden].sum())
    if any(spare[g] < 0 for g in range(grades) if g not in hidden) or (hidden and together < 0):
        return

    # Only grades that a school hides need a place in the sets.
    used = [g for g in range(grades) if (schools["mask"].to_numpy() >> g & 1).any()]
    def packed(wide: int) -> int:
        return sum(1 << i for i, g in enumerate(used) if wide >> g & 1)

    totalled = schools[(schools.role == TOTALLED) & (schools["mask"] > 0)]
    sets = ColumnSets(len(used), {packed(int(m)): int(r) for m, r in zip(totalled["mask"], totalled.room)},
                      [int(spare[g]) for g in used], packed(mask), together if hidden else UNLIMITED)
    if not sets.solvable:
        return

    masks = np.array([packed(int(m)) for m in totalled["mask"]], np.int64)
    elsewhere, most = np.full((2, len(masks), grades), UNLIMITED)
    open_most = np.full(grades, UNLIMITED)
    for i, g in enumerate(used):
        elsewhere[:, g], most[:, g], open_most[g] = sets.cell_limits(i, masks)
    for m, e, u in zip(totalled["mask"], elsewhere, most):
        yield TOTALLED, m, None, e, u
    for m in schools.loc[schools.role == OPEN, "mask"]:
        yield OPEN, m, None, None, open_most
    if hidden:
        least, greatest = np.zeros(grades, np.int64), np.full(grades, UNLIMITED)
        for g in hidden:
            least[g] = by_schools[g] + sets.least_load(packed(1 << g))
            if together < UNLIMITED:
                rest = mask & ~(1 << g)
                greatest[g] = (int(district.room) - sum(int(by_schools[h]) for h in hidden if h != g)
                               - sets.least_load(packed(rest)))
        yield DISTRICT, mask, least, None, greatest


def _limits(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    def known(values: np.ndarray | None) -> list | None:
        return None if values is None else [None if v >= UNLIMITED // 2 else int(v) for v in values]

    found = [(*key, role, mask, *map(known, limits)) for role, mask, *limits in _district_limits(rows)]
    return pd.DataFrame(found, columns=["of", "school_year", "role", "mask", "least", "elsewhere", "most"])


def suppressed_count_bounds(enrollment: DataFrame) -> DataFrame:
    """Least and greatest possible value of every withheld head count.

    A grade is withheld if it has text that isn't a count from 0 up.  An
    organization's grades add up to its total, where that is usable, and per
    grade a district's schools have at most the district's own count.  Where a
    district's year contradicts itself, only the organizations' own totals
    count; an organization that contradicts itself gets nulls.  A null upper
    bound otherwise means that there is no limit.  Organizations with several
    different current rows are left out.

    Schools are first added up per set of withheld grades, so a task gets a
    bounded number of rows for a district, however many schools it has.
    """
    rows = _organizations(enrollment)
    limits = (rows.where(F.col("of").isNotNull())
              .groupBy("of", "school_year", "role", "mask")
              .agg(F.sum("room").alias("room"), F.min("room").alias("least_room"),
                   *[F.sum(k).alias(k) for k in _KNOWN])
              .groupBy("of", "school_year").applyInPandas(_limits, _LIMITS))
    hidden = rows.where(F.col("mask") > 0).select("org_code", "school_year", "of", "role", "mask", "room")
    alone = F.when(F.bit_count("mask") == 1, F.col("room"))
    grades = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(code).alias("grade_code"))
                       for i, code in enumerate(GRADE_COLUMNS.values())])
    possible = F.coalesce(F.col("room") >= 0, F.lit(True))
    return (hidden.join(limits, ["of", "school_year", "role", "mask"], "left")
            .select("*", F.inline(grades)).where(F.col("mask").bitwiseAND(F.expr("shiftleft(1, i)")) != 0)
            .select("org_code", "school_year", "grade_code",
                    F.when(possible, F.greatest(F.lit(0).cast("long"), F.get("least", "i"), alone,
                                                F.col("room") - F.get("elsewhere", "i"))).alias("lower_bound"),
                    F.when(possible, F.least("room", F.get("most", "i"))).alias("upper_bound")))
