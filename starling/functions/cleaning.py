"""Cleaning of raw text values into typed columns.

Each function is a column expression.  A value that does not parse becomes
NULL instead of failing the load.  Safe casts trim surrounding white space
and accept one leading sign; anything else that is not a number (``*``,
``N/A``, ``--``, an empty string) gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_cast(c: ColumnLike, data_type: T.DataType | str) -> Column:
    """Cast, giving NULL where the value does not fit the type."""
    return _col(c).try_cast(data_type)


def uncastable(c: ColumnLike, data_type: T.DataType | str) -> Column:
    """True for a non-NULL value that the safe cast turns into NULL."""
    return _col(c).isNotNull() & safe_cast(c, data_type).isNull()


def _strip(c: ColumnLike, text: str) -> Column:
    return F.replace(_col(c), F.lit(text), F.lit(""))


def parse_year(c: ColumnLike) -> Column:
    """School year as an integer, with nothing removed first.

    ``' 2019 '`` gives 2019; ``'2018-19'``, ``'SY2019'`` and ``''`` give NULL.
    """
    return safe_cast(c, T.IntegerType())


def clean_count(c: ColumnLike) -> Column:
    """Head count: thousands separators removed, then a safe integer cast."""
    return safe_cast(_strip(c, ","), T.IntegerType())


def clean_decimal(c: ColumnLike, precision: int, scale: int) -> Column:
    """Decimal measure: thousands separators removed, then a safe decimal cast.

    The value is rounded half up to ``scale``; overflow gives NULL.
    """
    return safe_cast(_strip(c, ","), T.DecimalType(precision, scale))


def clean_percent(c: ColumnLike, precision: int = 5, scale: int = 2) -> Column:
    """Percentage on a 0-100 scale: the ``%`` sign removed, nothing divided.

    ``'94.9%'`` gives 94.90; ``'1000.0%'`` overflows decimal(5,2) to NULL.
    """
    return safe_cast(_strip(c, "%"), T.DecimalType(precision, scale))


def school_year_label(year: ColumnLike) -> Column:
    """Label of a school year named by its ending year: 2026 -> '2025-2026'."""
    y = _col(year)
    return F.concat((y - F.lit(1)).cast("string"), F.lit("-"), y.cast("string"))


def rollup_flag(labels: dict[str, str]) -> Column:
    """True when every column equals its total label, otherwise false.

    NULL labels give false, so the flag itself is never NULL.
    """
    cond = F.lit(True)
    for column, label in labels.items():
        cond = cond & (F.col(column) == F.lit(label))
    return F.coalesce(cond, F.lit(False))
