"""Scalar column functions: parsing, hashing, routing."""

from returnflow.functions.parsing import (
    MEASURE_TYPE,
    TOTAL_TYPE,
    cast_line_no,
    cast_measure,
    hash_identifier,
    month_start,
    normalize_label,
    parse_amount,
    parse_report_date,
    parse_utc_timestamp,
    utc_date,
)

__all__ = [
    "MEASURE_TYPE", "TOTAL_TYPE", "cast_line_no", "cast_measure",
    "hash_identifier", "month_start", "normalize_label", "parse_amount",
    "parse_report_date", "parse_utc_timestamp", "utc_date",
]
