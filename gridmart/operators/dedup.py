"""Deduplication of rows and keys.

These operators use aggregations instead of windows, so hot keys are partially aggregated before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, max_by, min_by

from gridmart.operators.columns import column_named
from gridmart.operators.joins import split_by_key_filter, within_broadcast_limit
from gridmart.workspace import materialize


def first_per_key(
    df: DataFrame, key: Sequence[str], order: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``order`` for each key, with ``extra_aggs`` appended.

    Null keys compare equal. Rows with the same key and ``order`` must be exact duplicates.
    """
    return _select_row_per_key(df, key, order, min_by, extra_aggs)


def last_per_key(
    df: DataFrame, key: Sequence[str], order: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order`` for each key. See ``first_per_key``."""
    return _select_row_per_key(df, key, order, max_by, extra_aggs)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Find and materialize the ``key`` values that occur more than once, including null."""
    counts = df.groupBy(key).agg(count("*").alias("_rows"))
    return materialize(counts.filter(col("_rows") > 1).select(key))


def reduce_duplicates(
    df: DataFrame, key: str, reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the equivalent of ``reducer(df)`` without shuffling most rows that have a unique key.

    ``reducer`` must operate per ``key`` and leave single-row groups unchanged. Duplicates are
    detected by shuffling only the key column.
    """
    if within_broadcast_limit(df):
        return reducer(df)
    candidates, unique_rows = split_by_key_filter(df, find_duplicate_keys(df, key), key)
    return reducer(candidates).unionByName(unique_rows)


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    agg_func: Callable[[Column, str], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    # One aggregate per column, rather than one struct, lets Spark prune unused columns and use
    # hash aggregation whenever the remaining ones are fixed-width.
    value_cols = [name for name in df.columns if name not in key]
    value_aggs = [
        agg_func(column_named(name), order).alias(name) for name in value_cols
    ]
    deduped = df.groupBy(*map(column_named, key)).agg(*value_aggs, *extra_aggs)
    return deduped.select(
        *map(column_named, df.columns + deduped.columns[len(df.columns) :])
    )
