"""Raw feed transformations shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, DateType, DecimalType

from gridmart.functions.conversion import convert_to_type
from gridmart.functions.text import clean_person_name, normalize_city, normalize_label
from gridmart.operators.columns import apply_rules
from gridmart.operators.dedup import first_per_key, last_per_key
from gridmart.operators.joins import lookup_join, union_all
from gridmart.schema import CUSTOMERS, POSITION, READINGS, Feed
from gridmart.sources.tables import read_feed

LOCATION_RULES = {"cidade": normalize_city, "estado": normalize_label}
CUSTOMER_RULES = {"nome_cliente": clean_person_name, **LOCATION_RULES}


def deduplicate_rows(raw_df: DataFrame, feed: Feed, *extra_aggs: Column) -> DataFrame:
    """Deduplicate on all raw feed columns, keeping the first occurrence."""
    return first_per_key(raw_df, feed.columns, POSITION, *extra_aggs)


def normalize_locations(df: DataFrame) -> DataFrame:
    """Normalize the city and state columns, where present."""
    return apply_rules(df, LOCATION_RULES)


def normalize_text_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Normalize the location columns and, for the customer feed, customer names."""
    return apply_rules(df, CUSTOMER_RULES if feed is CUSTOMERS else LOCATION_RULES)


def cast_columns(df: DataFrame, column_types: Mapping[str, DataType]) -> DataFrame:
    """Cast date and decimal columns from strings; unparseable values become null."""
    casts = {
        name: convert_to_type(col(name), data_type)
        for name, data_type in column_types.items()
        if isinstance(data_type, (DateType, DecimalType)) and name in df.columns
    }
    return df.withColumns(casts)


def clean_and_cast(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Normalize text columns and cast dates and decimals, keeping all rows."""
    return cast_columns(normalize_text_columns(raw_df, feed), feed.types)


def get_latest_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest record for each id, cleaned and cast. Rows with a null id are dropped.

    Casting comes first because dates and decimals shuffle and aggregate faster than strings.
    """
    rows_with_id = raw_df.filter(col(feed.id).isNotNull())
    return last_per_key(clean_and_cast(rows_with_id, feed), [feed.id], POSITION)


def get_customer_attributes(customers: DataFrame, *attribute_cols: str) -> DataFrame:
    """Return each customer's latest attributes, such as state and type, trimmed and uppercased."""
    normalized_cols = [
        normalize_label(col(name)).alias(name) for name in attribute_cols
    ]
    rows_with_id = customers.filter(col(CUSTOMERS.id).isNotNull())
    versions = rows_with_id.select(CUSTOMERS.id, POSITION, *normalized_cols)
    return last_per_key(versions, [CUSTOMERS.id], POSITION).drop(POSITION)


def join_customer_attributes(
    df: DataFrame, attributes: DataFrame, readings: DataFrame
) -> DataFrame:
    """Join customer ``attributes`` to ``df``, which is derived from the raw ``readings``."""
    return lookup_join(
        df, attributes, [CUSTOMERS.id], spread_by=[READINGS.id], key_source=readings
    )


def for_each_feed(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[Feed],
    check: Callable[[DataFrame, Feed], DataFrame],
) -> DataFrame:
    """Run ``check`` on each raw feed and union the results, with a leading ``feed`` name column."""
    return union_all(
        check(read_feed(spark, data_dir, feed), feed).select(
            lit(feed.name).alias("feed"), "*"
        )
        for feed in feeds
    )
