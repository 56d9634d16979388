"""Column expressions that turn filed text into typed values.

Every function here takes and returns a ``Column`` and uses only built-in
Spark expressions, so they stay inside whole-stage code generation and never
raise on dirty input: anything unreadable becomes NULL, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Measures are stored with two decimal places; sums widen to 30 digits.
MEASURE_TYPE = DecimalType(20, 2)
TOTAL_TYPE = DecimalType(30, 2)

# Accepted reporting-date layouts, tried in this order, each with the exact
# shape of text it can read (checked first, so the date parser never has to
# fail on text of another shape).
DATE_FORMATS = (
    ("M/d/yyyy", r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"),
    ("yyyy-MM-dd", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
)

_BELOW_ZERO = r"\A-(?=[0-9.]*[1-9])[0-9]*\.?[0-9]*(?:[eE][+-]?[0-9]+)?\z"
_EDGE_SPACE = r"\A[\s\p{Cntrl}]+|[\s\p{Cntrl}]+\z"
_NUMBER_WITH_FRACTION = r"\A([+-]?)([0-9]*)(?:\.[0-9]*)?\z"


# What a cast to a number ignores at either end of a text.
_BLANKS = "".join(map(chr, range(33)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_date(c: Column | str) -> Column:
    """Read a reporting date written ``M/d/yyyy`` or ``yyyy-MM-dd``.

    The text is not trimmed and the year must have four digits; anything
    else is NULL.
    """
    c = _col(c)
    return F.coalesce(*[F.when(c.rlike(shape), F.try_to_date(c, fmt)) for fmt, shape in DATE_FORMATS])


def parse_amount(c: Column | str) -> Column:
    """Read a formatted measure: a number with or without thousands commas, or a dash for zero.

    Parses straight to ``decimal(20,2)`` (never through a double), so values
    such as ``NaN``, ``12d`` or an empty string become NULL.
    """
    digits = _ungrouped(c)
    return F.coalesce(digits.try_cast(MEASURE_TYPE), F.when(digits == "-", F.lit(0).cast(MEASURE_TYPE)))


def _ungrouped(c: Column | str) -> Column:
    return F.translate(F.trim(_col(c)), ",", "")


def is_negative(c: Column | str, formatted: bool) -> Column:
    """Whether a measure as filed is below zero, however small or large.

    The sign is read from the text, as ``-0.004`` rounds to zero and a number
    with too many digits has no decimal value.
    """
    text = F.trim(_col(c), F.lit(_BLANKS))
    if formatted:
        text = F.translate(text, ",", "")
    return text.startswith("-") & text.rlike(_BELOW_ZERO)


def cast_measure(c: Column | str) -> Column:
    """Read a plain measure as filed; commas or dashes make it NULL."""
    return _col(c).try_cast(MEASURE_TYPE)


def cast_line_no(c: Column | str) -> Column:
    """Read a line number, truncating any fraction (``3.7`` -> 3, ``.5`` -> 0).

    Surrounding white space is ignored; text that is not a plain decimal
    number, or does not fit an int, is NULL.
    """
    raw = _col(c)
    s = F.regexp_replace(raw, _EDGE_SPACE, "")
    sign = F.regexp_extract(s, _NUMBER_WITH_FRACTION, 1)
    digits = F.regexp_extract(s, _NUMBER_WITH_FRACTION, 2)
    readable = s.rlike(_NUMBER_WITH_FRACTION) & s.rlike("[0-9]")
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    # Plain integers (nearly every line) take the direct cast; the rest are parsed.
    return F.coalesce(raw.try_cast("int"), F.when(readable, whole.try_cast("int")))


def normalize_label(c: Column | str) -> Column:
    """Trim, then capitalise each space-separated word (``" NORTH-EAST ZONE "`` -> ``North-east Zone``)."""
    return F.initcap(F.trim(_col(c)))


def hash_identifier(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the value's UTF-8 text (unsalted)."""
    return F.sha2(_col(c).cast("string"), 256)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def parse_utc_timestamp(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Read local text as a UTC wall-clock time, independent of the session time zone."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" +0000")), F.lit(fmt + " Z"))
