"""Approximate reports built from fixed-size sketches to minimize shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullif,
    percentile_approx,
    struct,
    trunc,
    when,
    year,
)

from gridmart.functions.dates import parse_date, year_month
from gridmart.functions.text import normalize_city
from gridmart.operators.joins import union_all
from gridmart.plans.feeds import (
    get_latest_records,
    get_customer_attributes,
    join_customer_attributes,
)
from gridmart.schema import CUSTOMERS, INCIDENTS, READINGS
from gridmart.sources.committed import write_version
from gridmart.sources.tables import read_feed, read_feeds
from gridmart.workspace import resolve_job_folder

# 2^14 HLL registers give a 0.8% standard error; quantile rank error is at most 1/2000 of a group.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_PERCENT = 1


def monthly_customer_sketches(readings: DataFrame) -> DataFrame:
    """Compute the raw reading count and a HyperLogLog sketch of customer ids for each month."""
    sketch = hll_sketch_agg(CUSTOMERS.id, SKETCH_BITS)
    return (
        readings.dropna(subset=CUSTOMERS.id)
        .withColumn("month", trunc(parse_date(col(READINGS.date)), "month"))
        .groupBy("month")
        .agg(count("month").alias("n_rows"), sketch.alias("sketch"))
        .filter(col("n_rows") > 0)
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct customers per month, per year and overall."""
    month = year_month(col("month"))
    periods = explode(array(month, month.substr(1, 4), lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
        )
    )


def estimate_amount_quantiles(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the ``QUANTILES`` of consumption per reading, by customer type and year."""
    facts = get_latest_records(readings, READINGS).dropna(
        subset=[READINGS.date, "consumo_kwh"]
    )
    quantile_values = percentile_approx(
        "consumo_kwh", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join_customer_attributes(
            facts, get_customer_attributes(customers, "tipo_cliente"), readings
        )
        .groupBy("tipo_cliente", year(READINGS.date).alias("ano"))
        .agg(
            count("*").alias("n_readings"),
            *(
                quantile_values[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, value: Column, min_percent: int = HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Return the values that make up at least ``min_percent`` percent of all non-null values.

    The first pass finds candidates with a fixed number of counters and has no false negatives.
    The second pass counts those candidates exactly to remove false positives.
    """
    values = df.select(value.alias("found"))
    (candidates,) = values.freqItems(["found"], support=min_percent / 200).first()
    candidate_value = when(col("found").isin(candidates), col("found").cast("string"))
    counts = values.groupBy(candidate_value.alias("value")).agg(
        count("found").alias("approx_rows")
    )
    return (
        counts.agg(
            F.sum("approx_rows").alias("source_rows"),
            collect_list(struct("value", "approx_rows")).alias("candidates"),
        )
        .select("source_rows", inline("candidates"))
        .filter(col("approx_rows") * 100 >= col("source_rows") * min_percent)
        .select("value", "source_rows", "approx_rows")
        .dropna()
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate active customers per month, per year and overall."""
    sketches = monthly_customer_sketches(read_feed(spark, data_dir, READINGS))
    folder = f"{resolve_job_folder(spark, output_dir)}/monthly_customer_sketches"
    return estimate_active_customers(write_version(sketches, folder))


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate consumption quantiles per customer type and year, to set outlier thresholds."""
    return estimate_amount_quantiles(*read_feeds(spark, data_dir, READINGS, CUSTOMERS))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customers in the readings and heavy-hitter cities in the incidents."""
    readings, incidents = read_feeds(spark, data_dir, READINGS, INCIDENTS)
    heavy_hitters = {
        "readings": find_heavy_hitters(readings, col(CUSTOMERS.id)),
        "incidents": find_heavy_hitters(
            incidents, nullif(normalize_city(col("cidade")), lit(""))
        ),
    }
    return union_all(
        df.select(lit(name).alias("source"), "*") for name, df in heavy_hitters.items()
    )
