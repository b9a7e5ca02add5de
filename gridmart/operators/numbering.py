"""Gap-free row numbers without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from gridmart.functions.constants import typed_literal
from gridmart.workspace import checkpoint


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, sorted by ``order`` and starting at ``start``.

    Rows are numbered within each partition of a distributed sort, then offset by the row count of
    the preceding partitions. Range bounds are sampled, so the sorted rows are checkpointed to
    ensure that a retried task sees the same rows. ``order`` should have no ties.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )
    row_number = (
        col("_slot")
        + get(
            typed_literal(_compute_partition_offsets(sorted_df), "array<bigint>"),
            "_range",
        )
        + start
    )
    return sorted_df.withColumn(output_col, row_number).drop("_range", "_slot")


def _compute_partition_offsets(sorted_df: DataFrame) -> list[int]:
    """Return the per-partition offsets that convert ``_slot`` ids to global row positions."""
    n_partitions = sorted_df.rdd.getNumPartitions()
    if n_partitions <= 1:
        return [0]
    offsets, preceding_rows = [0] * n_partitions, 0
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_slot"), count("*")).collect()
    )
    for partition_id, first_row_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = preceding_rows - first_row_id
        preceding_rows += n_rows
    return offsets
