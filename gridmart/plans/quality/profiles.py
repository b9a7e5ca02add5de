"""Profiling of column values and late-arriving data in the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, length, lit, posexplode, struct, when

from gridmart.functions.dates import format_month_index, to_month_index, parse_date
from gridmart.functions.text import trim
from gridmart.plans.feeds import deduplicate_rows, for_each_feed
from gridmart.schema import DELIVERY_DATE, FEEDS, INCIDENTS, LOSSES, READINGS, Feed


def column_profiles(raw: DataFrame, feed: Feed) -> DataFrame:
    """Compute null, blank and distinct counts, max length and mode for each feed column."""
    value, count = col("value"), col("count")
    string_values = array(*(col(name).cast("string") for name in feed.columns))
    grouped = raw.select(posexplode(string_values).alias("index", "value")).groupBy(
        "index", "value"
    )
    # Add a zero-count null per column so that an empty feed's columns still appear in the profile.
    placeholders = raw.sparkSession.range(len(feed.columns), numPartitions=1)
    placeholders = placeholders.select(col("id").cast("int"), lit(None), lit(0))
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("negated"), value))
    )
    return (
        grouped.count()
        .union(placeholders)
        .groupBy("index")
        .agg(
            get(lit(feed.columns), "index").alias("column_name"),
            F.sum(count).alias("n_rows"),
            F.sum(when(value.isNull(), count)).alias("n_null"),
            F.sum(when(trim(value) == "", count).otherwise(0)).alias("n_blank"),
            F.count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["negated"]).alias("top_count"),
        )
        .drop("index")
    )


def delivery_delays(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count distinct rows by event month and delivery delay in months."""
    month = to_month_index(col("day"))
    delay = to_month_index(col(DELIVERY_DATE)) - month
    counts = (
        deduplicate_rows(raw, feed)
        .withColumn("day", parse_date(col(feed.date)))
        .groupBy(month.alias("month"), delay.alias("months_late"))
        .agg(F.count("day").alias("n_rows"))
        .filter(col("n_rows") > 0)
    )
    month_window = Window.partitionBy("month")
    cumulative_rows = F.sum("n_rows").over(month_window.orderBy("months_late"))
    return counts.select(
        format_month_index(col("month")).alias("ano_mes"),
        "months_late",
        "n_rows",
        (cumulative_rows / F.sum("n_rows").over(month_window)).alias("share_arrived"),
    )


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four raw feeds."""
    return for_each_feed(spark, data_dir, FEEDS, column_profiles)


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late facts arrive, to size the lookback window for incremental loads."""
    return for_each_feed(
        spark, data_dir, (READINGS, INCIDENTS, LOSSES), delivery_delays
    )
