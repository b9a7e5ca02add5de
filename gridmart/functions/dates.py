"""Date parsing and formatting. Results do not depend on other rows or the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    floor,
    lit,
    make_date,
    month,
    regexp_replace,
    reverse,
    split,
    when,
    year,
)

from gridmart.functions.text import SPACE_CLASS

# A column is treated as a date column if its lowercase name contains one of these keywords.
DATE_COLUMN_KEYWORDS = ("data", "date")

# Date formats are regex templates with {year}, {month} and {day} placeholders.
ISO = r"{year}-{month}-{day}(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
YEAR_FIRST = "{year}/{month}/{day}"
DAY_FIRST = "{day}/{month}/{year}"
MONTH_FIRST = "{month}/{day}/{year}"
PADDED_DAY_FIRST = r"(?=\d\d/\d\d/){day}/{month}/{year}"
FEED_DATE_FORMATS = (ISO, YEAR_FIRST, DAY_FIRST)
MONTH_FIRST_DATE_FORMATS = (ISO, YEAR_FIRST, MONTH_FIRST)

_YEAR = r"(?!0000)\d{4}"
_PLAIN_ISO = rf"\A{_YEAR}-\d\d-\d\d\z"


def is_date_column(name: Column) -> Column:
    """Check a normalized column name for a date keyword. Substrings match, as in 'updated_by'."""
    return reduce(or_, (name.contains(keyword) for keyword in DATE_COLUMN_KEYWORDS))


def _rewrite_as_iso(text: Column, layouts: Sequence[str]) -> Column:
    """Rewrite text as year-month-day using the first matching format; non-matches become '--'."""
    indices = range(len(layouts))
    alternatives = "|".join(
        layout.format(
            year=f"(?<y{n}>{_YEAR})", month=rf"(?<m{n}>\d\d?)", day=rf"(?<d{n}>\d\d?)"
        )
        for n, layout in zip(indices, layouts)
    )
    replacement = "-".join(
        "".join(f"${{{part}{n}}}" for n in indices) for part in "ymd"
    )
    pattern = rf"(?s)\A(?:{SPACE_CLASS}*+(?:{alternatives}){SPACE_CLASS}*+|.*+)\z"
    return regexp_replace(text, pattern, replacement)


def parse_date(text: Column, layouts: Sequence[str] = FEED_DATE_FORMATS) -> Column:
    """Parse trimmed text using the formats in ``layouts``; return null for invalid dates."""
    iso = _rewrite_as_iso(text, layouts)
    if ISO in layouts:
        iso = when(text.rlike(_PLAIN_ISO), text).otherwise(iso)
    return iso.try_cast("date")


def format_date(date_col: Column) -> Column:
    """Format a date as dd/MM/yyyy. Avoids ``date_format``, which uses the session time zone."""
    return array_join(reverse(split(date_col.cast("string"), "-")), "/")


def standardize_date(
    text: Column, layouts: Sequence[str] = FEED_DATE_FORMATS
) -> Column:
    """Reformat a date string as dd/MM/yyyy; return null for invalid dates."""
    return format_date(parse_date(text, layouts))


def year_month(date_col: Column) -> Column:
    """Format a date as yyyy-MM."""
    return date_col.cast("string").substr(1, 7)


def to_month_index(date_col: Column) -> Column:
    """Return the number of months since January of year 0, for month arithmetic and ranges."""
    return year(date_col) * 12 + month(date_col) - 1


def format_month_index(index: Column) -> Column:
    """Format a ``to_month_index`` value as yyyy-MM."""
    return year_month(make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1)))
