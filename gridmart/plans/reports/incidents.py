"""Reports on technical incidents by location and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number, unix_date

from gridmart.functions import calendar
from gridmart.functions.numbers import mean, safe_divide, total
from gridmart.functions.text import normalize_label
from gridmart.operators.joins import join_null_safe, union_all
from gridmart.operators.quantiles import exact_percentiles
from gridmart.plans.feeds import get_latest_records
from gridmart.schema import CUSTOMERS, HOURS_TOTAL, INCIDENTS, LOCATION_COLUMNS
from gridmart.sources.tables import read_feed, read_feeds
from gridmart.workspace import checkpoint

REPAIR_HOURS_COLUMN = "tempo_reparo_h"


def compute_reliability_by_location(
    customers: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Compute incidents per thousand customers and repair time statistics for each location."""
    repairs = checkpoint(
        get_latest_records(incidents, INCIDENTS).select(
            INCIDENTS.id, *LOCATION_COLUMNS, REPAIR_HOURS_COLUMN
        )
    )
    customer_locations = get_latest_records(customers, CUSTOMERS).select(
        CUSTOMERS.id, *LOCATION_COLUMNS
    )
    n_customers = F.count(CUSTOMERS.id)
    n_incidents = F.count(INCIDENTS.id)
    location_stats = (
        union_all([repairs, customer_locations])
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            n_customers.alias("n_customers"),
            n_incidents.alias("n_incidents"),
            safe_divide(n_incidents * 1000, n_customers).alias("per_thousand"),
            mean(REPAIR_HOURS_COLUMN).alias("mean_h"),
        )
    )
    percentiles = {"median_h": 50, "p90_h": 90}
    repair_percentiles = exact_percentiles(
        repairs, LOCATION_COLUMNS, REPAIR_HOURS_COLUMN, percentiles, band_width=1000
    )
    return join_null_safe(location_stats, repair_percentiles, LOCATION_COLUMNS, "left")


def _aggregate_by_day(incidents: DataFrame, *group_cols: str) -> DataFrame:
    return incidents.groupBy(*group_cols, col(INCIDENTS.date).alias("data")).agg(
        F.count("*").alias("n_incidents"), F.sum(REPAIR_HOURS_COLUMN).alias("total_h")
    )


def build_daily_series(incidents: DataFrame) -> DataFrame:
    """Count incidents per state for every day in the overall range, with a rolling 7-day sum."""
    is_valid = calendar.is_in_calendar(col(INCIDENTS.date)) & col("estado").isNotNull()
    daily_totals = checkpoint(
        _aggregate_by_day(
            get_latest_records(incidents, INCIDENTS).filter(is_valid), "estado"
        )
    )
    start_date, end_date = (
        lit(day).cast("date") for day in _get_iso_date_range(daily_totals)
    )
    states = daily_totals.select("estado").distinct()
    date_spine = states.withColumn(
        "data", explode(calendar.date_range(start_date, end_date))
    )
    rolling_window = Window.partitionBy("estado").orderBy("data").rowsBetween(-6, 0)
    return (
        date_spine.join(daily_totals, ["estado", "data"], "left")
        .fillna(0, ["n_incidents", "total_h"])
        .withColumn("incidents_7d", F.sum("n_incidents").over(rolling_window))
    )


def _get_iso_date_range(df: DataFrame) -> tuple[str | None, str | None]:
    return df.agg(F.min("data").cast("string"), F.max("data").cast("string")).first()


def aggregate_repairs_by_weekday(incidents: DataFrame) -> DataFrame:
    """Compute the incident count and mean repair time by incident type and weekday."""
    day = col(INCIDENTS.date)
    weekday = col("numero_dia_semana")
    count = col("n_incidents")
    return (
        get_latest_records(incidents, INCIDENTS)
        .filter(calendar.is_in_calendar(day))
        .groupBy(
            normalize_label(col("tipo_ocorrencia")).alias("tipo_ocorrencia"),
            calendar.iso_weekday(day).alias("numero_dia_semana"),
        )
        .agg(
            F.count("*").alias("n_incidents"), mean(REPAIR_HOURS_COLUMN).alias("mean_h")
        )
        .select(
            "tipo_ocorrencia",
            weekday,
            calendar.weekday_name(weekday).alias("nome_dia_semana"),
            calendar.is_weekend(weekday).alias("eh_final_de_semana"),
            count,
            (count / F.sum(count).over(Window.partitionBy("tipo_ocorrencia"))).alias(
                "share"
            ),
            "mean_h",
        )
    )


def sessionize_incidents(incidents: DataFrame) -> DataFrame:
    """Group each location's incidents into sessions of consecutive days."""
    valid_incidents = get_latest_records(incidents, INCIDENTS).dropna(
        subset=[INCIDENTS.date, "estado"]
    )
    daily_totals = _aggregate_by_day(
        valid_incidents.filter(col("cidade") != ""), *LOCATION_COLUMNS
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    session_id = unix_date("data") - row_number().over(
        Window.partitionBy(*LOCATION_COLUMNS).orderBy("data")
    )
    return (
        daily_totals.withColumn("run", session_id)
        .groupBy(*LOCATION_COLUMNS, "run")
        .agg(
            F.min("data").alias("first_day"),
            F.max("data").alias("last_day"),
            F.sum("n_incidents").alias("n_incidents"),
            total("total_h", HOURS_TOTAL).alias("total_h"),
        )
        .drop("run")
    )


def city_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare locations by incidents per thousand customers and by repair time."""
    return compute_reliability_by_location(
        *read_feeds(spark, data_dir, CUSTOMERS, INCIDENTS)
    )


def daily_incident_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a gap-free daily series of incidents per state."""
    return build_daily_series(read_feed(spark, data_dir, INCIDENTS))


def repair_time_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repair times on weekends and working days, per incident type."""
    return aggregate_repairs_by_weekday(read_feed(spark, data_dir, INCIDENTS))


def incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each location's incidents on consecutive days into episodes, such as storms."""
    return sessionize_incidents(read_feed(spark, data_dir, INCIDENTS))
