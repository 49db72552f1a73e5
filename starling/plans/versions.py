"""Names of organizations with the years they were valid.

The organization dimension has one name per code.  Renamed schools would show
it in every year, also before it was theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.cleaning import parse_year
from starling.plans.model import Warehouse
from starling.sources.staging import Staging

#: Facts that are kept per organization and year.
NAMED_FACTS = ("fact.enrollment", "fact.attendance", "fact.staffing")


def organization_versions(st: Staging) -> DataFrame:
    """``(org_code, org_name, valid_from, valid_to)``: one row per run of years with one name.

    A year's name is the one on most of its rows, ties going to the first in
    byte order.  Years without rows don't end a version, and a name that comes
    back later starts a new one.
    """
    name = F.btrim("ORG_NAME")
    parts = [df.select(F.col("ORG_CODE").alias("org_code"), name.alias("org_name"),
                       parse_year("SY").alias("school_year"))
             .where(F.col("org_code").isNotNull() & (F.col("org_name") != "") & F.col("school_year").isNotNull())
             for df in (st.enrollment, st.attendance, st.staffing)]
    yearly = (parts[0].union(parts[1]).union(parts[2])
              .groupBy("org_code", "school_year", "org_name").agg((-F.count(F.lit(1))).alias("rows"))
              .groupBy("org_code", "school_year").agg(F.min(F.struct("rows", "org_name"))["org_name"].alias("org_name")))
    years = Window.partitionBy("org_code").orderBy("school_year")
    renamed = (F.col("org_name") != F.lag("org_name").over(years)).cast("int")
    return (yearly.withColumn("renamed", F.coalesce(renamed, F.lit(0)))
            .withColumn("version", F.sum("renamed").over(years))
            .groupBy("org_code", "version", "org_name")
            .agg(F.min("school_year").alias("valid_from"), F.max("school_year").alias("valid_to"))
            .select("org_code", "org_name", "valid_from", "valid_to"))


def facts_with_valid_names(w: Warehouse, versions: DataFrame) -> dict[str, DataFrame]:
    """Each fact with ``org_name``, the name valid in its year; null outside every version.

    Names are first given the facts' own keys, one row per organization and
    year, so a fact meets them by equal keys.
    """
    names = (versions.join(w.dim_school.select("school_key", "org_code"), "org_code")
             .withColumn("school_year", F.explode(F.sequence("valid_from", "valid_to")))
             .join(w.dim_date.select("date_key", "school_year"), "school_year")
             .select("school_key", "date_key", "org_name"))
    return {name: w.table(name).join(names, ["school_key", "date_key"], "left") for name in NAMED_FACTS}
