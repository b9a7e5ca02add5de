"""Range partitioning with explicit bounds, for running a sorted sweep in parallel.

``repartitionByRange`` does not expose its bounds, which a sweep needs in order to replicate the
rows shared by adjacent ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, expr, get, lit, when

RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 16


def sample_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """Sample about ``n_rows`` rows without shuffling them. Smaller inputs are returned in full."""
    return df.sample(n_rows / max(df.count(), n_rows), seed=0)


def compute_range_bounds(df: DataFrame, key: Column) -> list:
    """Return ascending bounds on a non-null key that split the rows into similarly sized ranges.

    The bounds are estimated from a bounded sample and only affect which task processes a row.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_samples = n_partitions * RANGES_PER_PARTITION * SAMPLES_PER_RANGE
    sample = sample_rows(df, n_samples).select(key.alias("key"))
    return sorted({row.key for row in sample.collect()})[
        SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
    ]


def range_partition_id(key: Column, split_points: Sequence) -> Column:
    """Return the number of ascending ``split_points`` at or below the key, using binary search."""
    if not split_points:
        return lit(0)
    bounds = expr(f"array({', '.join(map(_to_sql_literal, split_points))})")
    strides = lit([1 << bit for bit in reversed(range(len(split_points).bit_length()))])

    def search_step(index: Column, stride: Column) -> Column:
        return when(get(bounds, index + stride - 1) <= key, index + stride).otherwise(
            index
        )

    return aggregate(strides, lit(0), search_step)


def _to_sql_literal(point: bytes | int) -> str:
    return f"{point}L" if isinstance(point, int) else f"X'{point.hex()}'"
