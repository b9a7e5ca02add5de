"""The calendar dimension."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from gridmart.functions.calendar import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    calendar_attributes,
)
from gridmart.functions.dates import parse_date
from gridmart.operators.joins import union_all
from gridmart.schema import FEEDS, Feed
from gridmart.sources.catalog import Namespace
from gridmart.sources.tables import read_feed
from gridmart.workspace import resolve_job_folder

TABLE_NAME = "dim_calendario"


def build_calendar_days(
    spark: SparkSession,
    start_date: date = CALENDAR_START_DATE,
    end_date: date = CALENDAR_END_DATE,
) -> DataFrame:
    """Build one row of calendar attributes per day from ``start_date`` through ``end_date``."""
    day = date_add(lit(start_date.isoformat()), col("id").cast("int"))
    days = spark.range((end_date - start_date).days + 1, numPartitions=1).select(
        day.alias("data")
    )
    return days.withColumns(calendar_attributes(col("data")))


def load_calendar(
    namespace: Namespace,
    start_date: date = CALENDAR_START_DATE,
    end_date: date = CALENDAR_END_DATE,
) -> DataFrame:
    """Overwrite the namespace's calendar table and return it."""
    days = build_calendar_days(namespace.spark, start_date, end_date)
    table = namespace.table(
        TABLE_NAME, {field.name: field.dataType for field in days.schema}
    )
    table.replace(days)
    return table.read()


def with_row_counts(days: DataFrame, feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Add an ``n_<feed>`` column with each feed's raw row count per day."""
    feed_dates = union_all(
        raw.select(parse_date(col(feed.date)).alias("data"), lit(1).alias(feed.name))
        for feed, raw in feeds.items()
    )
    count_exprs = {f"n_{feed.name}": F.count(feed.name) for feed in feeds}
    daily_counts = feed_dates.groupBy("data").agg(
        *(count.alias(name) for name, count in count_exprs.items())
    )
    return days.join(daily_counts, "data", "left").fillna(0, list(count_exprs))


def calendar_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the calendar and return it with daily row counts per feed to show days with no data."""
    days = load_calendar(Namespace(spark, resolve_job_folder(spark, output_dir)))
    return with_row_counts(
        days, {feed: read_feed(spark, data_dir, feed) for feed in FEEDS}
    )
