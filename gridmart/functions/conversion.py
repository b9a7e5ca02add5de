"""Conversion of strings to warehouse column types, with error codes for failed conversions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, when
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, VarcharType

from gridmart.functions.dates import FEED_DATE_FORMATS, parse_date
from gridmart.functions.numbers import is_numeral, parse_amount, parse_integer


def convert_to_type(
    text: Column, data_type: DataType, date_formats: Sequence[str] = FEED_DATE_FORMATS
) -> Column:
    """Parse a string as a bigint, decimal or date (null if invalid); string types pass through."""
    if isinstance(data_type, LongType):
        return parse_integer(text)
    if isinstance(data_type, DecimalType):
        return parse_amount(text, data_type)
    if isinstance(data_type, DateType):
        return parse_date(text, date_formats)
    return text


def conversion_error(text: Column, converted: Column, data_type: DataType) -> Column:
    """Return an error code if ``text`` is invalid for ``data_type``, otherwise null.

    ``converted`` is the result of applying ``convert_to_type`` to ``text``.
    """
    if isinstance(data_type, VarcharType):
        return when(length(text) > data_type.length, "too_long")
    if isinstance(data_type, DecimalType):
        reason = when(is_numeral(text), "overflow").otherwise("not_a_number")
    else:
        reason = lit(
            "not_a_date" if isinstance(data_type, DateType) else "not_an_integer"
        )
    return when(converted.isNull() & text.isNotNull(), reason)
