"""Column expressions: identifier cleaning, parsing, quality flags, rates."""

from ledgerloom.functions.cleaning import (
    clean_device_id,
    clean_id,
    missing_hyphen_flag,
    parse_failed,
    parse_number,
    parse_timestamp,
    prefix_flag,
    strip_edges,
)
from ledgerloom.functions.rates import count_where, rate, rounded

__all__ = [
    "clean_device_id",
    "clean_id",
    "count_where",
    "missing_hyphen_flag",
    "parse_failed",
    "parse_number",
    "parse_timestamp",
    "prefix_flag",
    "rate",
    "rounded",
    "strip_edges",
]
