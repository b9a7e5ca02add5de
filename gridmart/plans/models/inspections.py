"""Evaluation of the inspection ranking against actual meter inspection outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, floor, lit

from gridmart.functions.numbers import safe_divide
from gridmart.functions.text import normalize_label
from gridmart.plans.models.expected_consumption import rank_customers_for_inspection
from gridmart.schema import CUSTOMERS, LOSSES, READINGS
from gridmart.sources.tables import read_feeds, read_inspections
from gridmart.workspace import checkpoint

NUM_RANK_BUCKETS = 10
# Conclusive inspection outcomes. Any other outcome, such as "no access", is inconclusive.
POSITIVE_OUTCOMES = ("FRAUDE", "DEFEITO")
NEGATIVE_OUTCOME = "REGULAR"


def compute_hit_rates(
    ranking: DataFrame, inspections: DataFrame, n_bands: int = NUM_RANK_BUCKETS
) -> DataFrame:
    """Compute the hit rate of inspected customers per equal-sized bucket of a gap-free ``rank``.

    A customer is a hit if any inspection found fraud or a fault. ``lift`` is the bucket's hit rate
    divided by the overall hit rate of ranked customers.
    """
    outcome = normalize_label(col("resultado"))
    inspected = (
        inspections.filter(outcome.isin(*POSITIVE_OUTCOMES, NEGATIVE_OUTCOME))
        .groupBy(CUSTOMERS.id)
        .agg(bool_or(outcome.isin(*POSITIVE_OUTCOMES)).alias("found"))
    )
    bucket = (
        floor((col("rank") - 1) * n_bands / max(ranking.count(), 1)).cast("int") + 1
    )
    bucket_counts = checkpoint(
        ranking.join(inspected, CUSTOMERS.id, "left")
        .groupBy(bucket.alias("band"))
        .agg(
            count("*").alias("n_customers"),
            count("found").alias("n_inspected"),
            count_if("found").alias("n_findings"),
        )
    )
    (overall_rate,) = bucket_counts.agg(
        safe_divide(F.sum("n_findings"), F.sum("n_inspected"))
    ).first()
    hit_rate = safe_divide(col("n_findings"), col("n_inspected"))
    return bucket_counts.withColumns(
        {"hit_rate": hit_rate, "lift": safe_divide(hit_rate, lit(overall_rate))}
    )


def inspection_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often inspectors found fraud or a fault per decile of the inspection ranking."""
    ranking = rank_customers_for_inspection(
        *read_feeds(spark, data_dir, READINGS, CUSTOMERS, LOSSES)
    )
    return compute_hit_rates(ranking, read_inspections(spark, data_dir))
