"""Column functions: cleaning of raw text values and small derived labels."""

from starling.functions.cleaning import (
    clean_count,
    clean_decimal,
    clean_percent,
    parse_year,
    rollup_flag,
    safe_cast,
    school_year_label,
    uncastable,
)

__all__ = [
    "clean_count", "clean_decimal", "clean_percent", "parse_year", "rollup_flag",
    "safe_cast", "school_year_label", "uncastable",
]
