"""Reports on customer growth, reading gaps and consumption drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from gridmart.functions.calendar import is_in_calendar
from gridmart.functions.dates import format_month_index, to_month_index, year_month
from gridmart.functions.numbers import safe_divide
from gridmart.functions.text import normalize_label
from gridmart.plans.feeds import get_latest_records
from gridmart.plans.reports.consumption import aggregate_customer_months
from gridmart.schema import CUSTOMERS, ENERGY_TOTAL, READINGS
from gridmart.sources.tables import read_feed

BASELINE_MONTHS = 6
MIN_BASELINE_MONTHS = 3


def count_sign_ups(customers: DataFrame) -> DataFrame:
    """Count new and cumulative customers by state, customer type and sign-up month."""
    cumulative_window = Window.partitionBy("estado", "tipo_cliente").orderBy("ano_mes")
    return (
        get_latest_records(customers, CUSTOMERS)
        .dropna(subset=CUSTOMERS.date)
        .groupBy(
            "estado",
            normalize_label(col("tipo_cliente")).alias("tipo_cliente"),
            year_month(col(CUSTOMERS.date)).alias("ano_mes"),
        )
        .agg(count("*").alias("new_customers"))
        .withColumn("total_customers", F.sum("new_customers").over(cumulative_window))
    )


def find_missing_month_ranges(readings: DataFrame) -> DataFrame:
    """Return each range of consecutive missing months between a customer's readings."""
    day = col(READINGS.date)
    month = col("month")
    prev_month = col("previous")
    return (
        get_latest_records(readings, READINGS)
        .filter(col(CUSTOMERS.id).isNotNull() & is_in_calendar(day))
        .select(CUSTOMERS.id, to_month_index(day).alias("month"))
        .distinct()
        .withColumn(
            "previous", lag(month).over(Window.partitionBy(CUSTOMERS.id).orderBy(month))
        )
        .filter(month - prev_month > 1)
        .select(
            CUSTOMERS.id,
            format_month_index(prev_month + 1).alias("first_month"),
            format_month_index(month - 1).alias("last_month"),
            (month - prev_month - 1).alias("n_months"),
        )
    )


def detect_sudden_drops(readings: DataFrame) -> DataFrame:
    """Return the months in which a customer's consumption is below half its trailing mean."""
    baseline_window = (
        Window.partitionBy(CUSTOMERS.id)
        .orderBy("month")
        .rangeBetween(-BASELINE_MONTHS, -1)
    )
    total_kwh = col("total_kwh")
    recent_kwh = col("recent_kwh")
    n_months = col("baseline_months")
    return (
        aggregate_customer_months(readings)
        .dropna(subset=[CUSTOMERS.id, "total_kwh"])
        .withColumns(
            {
                "recent_kwh": F.sum(total_kwh).over(baseline_window).cast(ENERGY_TOTAL),
                "baseline_months": count(total_kwh).over(baseline_window).cast("int"),
            }
        )
        # Cross-multiplying keeps the comparison in exact decimals.
        .filter(
            (n_months >= MIN_BASELINE_MONTHS)
            & (recent_kwh > 0)
            & (total_kwh * n_months * 2 < recent_kwh)
        )
        .select(
            CUSTOMERS.id,
            format_month_index(col("month")).alias("ano_mes"),
            total_kwh,
            safe_divide(recent_kwh, n_months).alias("baseline_kwh"),
            n_months,
        )
    )


def customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new and cumulative customers per state, type and month."""
    return count_sign_ups(read_feed(spark, data_dir, CUSTOMERS))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month ranges in which a customer's meter was not read."""
    return find_missing_month_ranges(read_feed(spark, data_dir, READINGS))


def consumption_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a customer's consumption drops over 50%, as possible theft or faults."""
    return detect_sudden_drops(read_feed(spark, data_dir, READINGS))
