"""Strict numeric parsing, plus sums and ratios of decimal amounts.

Spark's casts accept exponents, 'NaN' and non-ASCII digits; these parsers return null for them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, regexp_extract, try_divide, when
from pyspark.sql.types import DecimalType

from gridmart.functions.text import SPACE_CLASS

_NUMERAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_INTEGER = r"[+-]?\d++"
_WHOLE_NUMBER = r"[+-]?(?:\d++\.?0*+|\.0++)"


def _padded_pattern(pattern: str) -> str:
    return rf"\A{SPACE_CLASS}*+({pattern}){SPACE_CLASS}*+\z"


def _extract_match(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it matches ``pattern``, otherwise null.

    Most values need no trimming, so an exact match is tried first.
    """
    padded = _padded_pattern(pattern)
    return when(text.rlike(rf"\A{pattern}\z"), text).when(
        text.rlike(padded), regexp_extract(text, padded, 1)
    )


def is_numeral(text: Column) -> Column:
    """Check whether the trimmed text is ASCII digits with an optional sign and decimal point."""
    return text.rlike(_padded_pattern(_NUMERAL))


def parse_amount(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal, rounding half away from zero; return null on invalid input or overflow."""
    return _extract_match(text, _NUMERAL).try_cast(data_type)


def parse_integer(text: Column) -> Column:
    """Parse a bigint: '007' gives 7, but '7.0' gives null."""
    return _extract_match(text, _INTEGER).try_cast("bigint")


def parse_whole_number(text: Column) -> Column:
    """Parse a bigint, allowing a zero fraction: '007' and '7.0' give 7, but '12.5' gives null."""
    return (
        _extract_match(text, _WHOLE_NUMBER)
        .try_cast(DecimalType(19, 0))
        .try_cast("bigint")
    )


def total(amount: Column | str, data_type: DecimalType) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(data_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to keep more digits than decimal division; a zero divisor gives null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(amount: Column | str) -> Column:
    """Average a group's decimals as a double; ``avg`` would limit it to six decimal places."""
    return safe_divide(F.sum(amount), count(amount))
