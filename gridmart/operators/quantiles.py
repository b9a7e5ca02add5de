"""Exact quantiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from gridmart.operators.joins import join_null_safe


def exact_percentiles(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    band_width: int,
) -> DataFrame:
    """Compute exact discrete ``percentiles`` of ``value_col`` for each key.

    Percentile p is the smallest value with at least p percent of the values at or below it.

    Spark's ``percentile_disc`` holds all distinct values of a group in one buffer. This function
    instead counts equal values and ranks them within bands of ``band_width``, then accumulates only
    the band totals for each key. Keys with only null values are omitted.
    """
    count = col("count")
    value_counts = (
        df.dropna(subset=value_col)
        .groupBy(*key, value_col)
        .count()
        .withColumn("_band", floor(col(value_col) / band_width))
    )
    key_window = Window.partitionBy(*key)
    band_offsets = (
        value_counts.groupBy(*key, "_band")
        .agg(F.sum(count).alias("count"))
        .select(
            *key,
            "_band",
            (F.sum(count).over(key_window.orderBy("_band")) - count).alias("_below"),
            F.sum(count).over(key_window).alias("_total"),
        )
    )
    rank_in_band = F.sum(count).over(
        Window.partitionBy(*key, "_band").orderBy(value_col)
    )
    ranked = join_null_safe(
        value_counts.withColumn("_rank", rank_in_band),
        band_offsets,
        [*key, "_band"],
        "inner",
    )
    scaled_rank = (col("_below") + col("_rank")) * 100
    return ranked.groupBy(*key).agg(
        *(
            F.min(
                when(scaled_rank >= col("_total") * percentile, col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
