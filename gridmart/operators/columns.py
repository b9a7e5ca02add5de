"""Schema-agnostic transformations that are applied by column name."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from gridmart.functions.dates import (
    DATE_COLUMN_KEYWORDS,
    FEED_DATE_FORMATS,
    format_date,
    parse_date,
)

ColumnRules = Mapping[str, Callable[[Column], Column]]

_DATE_COMPATIBLE_TYPES = (StringType, DateType, TimestampType, TimestampNTZType)


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even one with dots such as 'cód._tarifa'."""
    return col("`" + name.replace("`", "``") + "`")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names and replace spaces with '_'. Raise if any names collide."""
    names = [name.strip().lower().replace(" ", "_") for name in df.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}")
    return df.toDF(*names)


def apply_rules(df: DataFrame, rules: ColumnRules) -> DataFrame:
    """Transform each column that has a rule; rules for missing columns are ignored."""
    matched_cols = [name for name in df.columns if name in rules]
    return df.withColumns(
        {name: rules[name](column_named(name)) for name in matched_cols}
    )


def find_date_columns(df: DataFrame) -> list[str]:
    """Return the columns that have a date keyword in their name and a date-compatible type."""
    return [
        field.name
        for field in df.schema
        if any(keyword in field.name.lower() for keyword in DATE_COLUMN_KEYWORDS)
        and isinstance(field.dataType, _DATE_COMPATIBLE_TYPES)
    ]


def standardize_date_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    formats: Sequence[str] = FEED_DATE_FORMATS,
) -> DataFrame:
    """Format date columns as dd/MM/yyyy strings; unparseable values become null.

    ``columns`` defaults to the result of ``find_date_columns``.
    """

    def to_date(name: str) -> Column:
        if isinstance(df.schema[name].dataType, StringType):
            return parse_date(column_named(name), formats)
        return column_named(name).cast("date")

    columns = find_date_columns(df) if columns is None else columns
    return df.withColumns({name: format_date(to_date(name)) for name in columns})
