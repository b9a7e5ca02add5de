"""Reports on the readings by customer attribute and calendar period.

All reports take raw feeds and use only the latest version of each reading and customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    grouping,
    lit,
    quarter,
    row_number,
    when,
    year,
)

from gridmart.functions.calendar import calendar_attributes, is_in_calendar, semester
from gridmart.functions.dates import format_month_index, to_month_index
from gridmart.functions.numbers import safe_divide, total
from gridmart.operators.joins import lookup_join
from gridmart.plans.feeds import (
    get_latest_records,
    get_customer_attributes,
    join_customer_attributes,
)
from gridmart.plans.locations.dimension import build_members, extract_locations
from gridmart.schema import CUSTOMERS, ENERGY_TOTAL, LOCATION_COLUMNS, READINGS
from gridmart.sources.committed import write_version
from gridmart.sources.tables import read_feeds
from gridmart.workspace import resolve_job_folder

CALENDAR_COLUMNS = ("ano_mes", "trimestre", "eh_final_de_semana")


def denormalize_readings(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich each reading with customer type, location, location key and calendar attributes."""
    location_keys = build_members(extract_locations(customers)).select(
        *LOCATION_COLUMNS, "id_cidade_estado"
    )
    latest_customers = get_latest_records(customers, CUSTOMERS).select(
        CUSTOMERS.id, "tipo_cliente", *LOCATION_COLUMNS
    )
    attributes = lookup_join(
        latest_customers, location_keys, LOCATION_COLUMNS, spread_by=[CUSTOMERS.id]
    )
    facts = (
        get_latest_records(readings, READINGS)
        .select(*READINGS.columns)
        .drop("tipo_medicao")
    )
    day = col(READINGS.date)
    calendar = calendar_attributes(when(is_in_calendar(day), day))
    denormalized = join_customer_attributes(facts, attributes, readings)
    return denormalized.withColumns({name: calendar[name] for name in CALENDAR_COLUMNS})


def aggregate_customer_months(readings: DataFrame) -> DataFrame:
    """Aggregate dated readings by customer and month index, including null customer ids.

    The result has one row per customer and month regardless of reading volume, so it can be
    joined and windowed by customer without skew.
    """
    return (
        get_latest_records(readings, READINGS)
        .dropna(subset=READINGS.date)
        .groupBy(CUSTOMERS.id, to_month_index(col(READINGS.date)).alias("month"))
        .agg(
            count("*").alias("n_readings"),
            count("consumo_kwh").alias("n_amounts"),
            F.sum("consumo_kwh").alias("total_kwh"),
        )
    )


def aggregate_consumption_by_month(
    readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute consumption and reading and customer counts by month, state and customer type."""
    attribute_cols = ("estado", "tipo_cliente")
    return (
        aggregate_customer_months(readings)
        .join(get_customer_attributes(customers, *attribute_cols), CUSTOMERS.id, "left")
        .groupBy("month", *attribute_cols)
        .agg(
            F.sum("n_readings").alias("n_readings"),
            count(CUSTOMERS.id).alias("n_customers"),
            F.sum("total_kwh").cast(ENERGY_TOTAL).alias("total_kwh"),
            safe_divide(F.sum("total_kwh"), F.sum("n_amounts")).alias("mean_kwh"),
        )
        .select(format_month_index(col("month")).alias("ano_mes"), "*")
        .drop("month")
    )


def compute_consumption_subtotals(
    readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Roll up consumption by quarter, semester, year and overall, per state and across states."""
    day = col(READINGS.date)
    levels = ["ano", "semestre", "trimestre"]
    facts = get_latest_records(readings, READINGS).filter(is_in_calendar(day))
    # Pre-aggregate by quarter, because grouping sets replicate each input row once per set.
    quarterly_totals = (
        join_customer_attributes(
            facts, get_customer_attributes(customers, "estado"), readings
        )
        .withColumns(dict(zip(levels, (year(day), semester(day), quarter(day)))))
        .groupBy("estado", *levels)
        .agg(count("*").alias("n_readings"), F.sum("consumo_kwh").alias("total_kwh"))
    )
    periods = [levels[:depth] for depth in range(len(levels) + 1)]
    grouping_sets = [
        [*state, *period] for state in (["estado"], []) for period in periods
    ]
    rollup_level = sum(grouping(level) for level in levels)
    return (
        quarterly_totals.groupingSets(grouping_sets, "estado", *levels)
        .agg(
            get(lit(["quarter", "semester", "year", "all"]), rollup_level).alias(
                "period"
            ),
            (grouping("estado") == 1).alias("all_states"),
            F.sum("n_readings").alias("n_readings"),
            total("total_kwh", ENERGY_TOTAL).alias("total_kwh"),
        )
        .select("period", "all_states", "estado", *levels, "n_readings", "total_kwh")
    )


def rank_top_consumers(
    readings: DataFrame, customers: DataFrame, top: int = 10
) -> DataFrame:
    """Return the ``top`` consumers per state and year, with their share of its consumption."""
    group_cols = ["estado", "ano"]
    yearly_totals = (
        get_latest_records(readings, READINGS)
        .dropna(subset=[READINGS.date, "consumo_kwh"])
        .groupBy(CUSTOMERS.id, year(READINGS.date).alias("ano"))
        .agg(F.sum("consumo_kwh").alias("total_kwh"))
        .join(get_customer_attributes(customers, "estado").dropna(), CUSTOMERS.id)
    )
    # With rank as the only window function, each task keeps just its top N before the shuffle.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("total_kwh"), CUSTOMERS.id
    )
    top_ranked = yearly_totals.withColumn(
        "rank", row_number().over(rank_window)
    ).filter(col("rank") <= top)
    state_totals = yearly_totals.groupBy(*group_cols).agg(
        F.sum("total_kwh").alias("state_kwh")
    )
    share = safe_divide(col("total_kwh"), col("state_kwh")).alias("share")
    return top_ranked.join(state_totals, group_cols).select(
        *group_cols, "rank", CUSTOMERS.id, "total_kwh", share
    )


def readings_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized reporting table with one wide row per reading."""
    denormalized = denormalize_readings(
        *read_feeds(spark, data_dir, READINGS, CUSTOMERS)
    )
    return write_version(
        denormalized, f"{resolve_job_folder(spark, output_dir)}/readings_star"
    )


def monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly consumption by state and customer type."""
    return aggregate_consumption_by_month(
        *read_feeds(spark, data_dir, READINGS, CUSTOMERS)
    )


def consumption_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumption with subtotals by calendar period, per state and overall."""
    return compute_consumption_subtotals(
        *read_feeds(spark, data_dir, READINGS, CUSTOMERS)
    )


def top_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten largest consumers of each state and year."""
    return rank_top_consumers(*read_feeds(spark, data_dir, READINGS, CUSTOMERS))
