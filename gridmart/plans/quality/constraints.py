"""Validation of the raw feeds against warehouse constraints. Checks return the violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from gridmart.functions.conversion import convert_to_type, conversion_error
from gridmart.operators.dedup import first_per_key
from gridmart.operators.joins import lookup_join, with_orphan_flag
from gridmart.plans.feeds import deduplicate_rows, for_each_feed
from gridmart.schema import CUSTOMERS, FEEDS, ID, POSITION, READINGS, Feed
from gridmart.sources.tables import read_feed, read_feeds
from gridmart.workspace import materialize


def get_first_versions(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the first row for each id, with the id's row count and distinct version count."""
    rows = raw.dropna(subset=feed.id).select(feed.id, POSITION, *feed.columns[1:])
    versions = deduplicate_rows(rows, feed, count("*").alias("copies"))
    count_exprs = F.sum("copies").alias("n_rows"), count("*").alias("n_versions")
    return first_per_key(versions, [feed.id], POSITION, *count_exprs).drop("copies")


def primary_key_violations(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return ids that are null or shared by distinct rows. Exact duplicates are ignored."""
    is_null = col("id").isNull()
    return (
        deduplicate_rows(raw, feed)
        .withColumnRenamed(feed.id, "id")
        .groupBy("id")
        .agg(
            when(is_null, "null").otherwise("repeated").alias("problem"),
            count("*").alias("n_rows"),
            F.min(POSITION).alias("first_posicao"),
            F.max(POSITION).alias("last_posicao"),
        )
        .filter(is_null | (col("n_rows") > 1))
    )


def find_orphan_readings(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Return distinct readings with an unknown customer, plus that customer's orphan count."""
    # Duplicate rows share the same orphan flag, so only the orphans need to be deduplicated.
    flagged = with_orphan_flag(readings, customers, CUSTOMERS.id, [POSITION])
    orphans = materialize(deduplicate_rows(flagged.filter("is_orphan"), READINGS))
    counts = orphans.groupBy(CUSTOMERS.id).agg(count("*").alias("customer_orphans"))
    return lookup_join(orphans, counts, [CUSTOMERS.id], spread_by=[POSITION]).select(
        POSITION,
        READINGS.id,
        CUSTOMERS.id,
        "data_medicao",
        "consumo_kwh",
        "customer_orphans",
    )


def type_violations(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return each raw value that violates its warehouse column type, with the reason."""
    column_types = {name: dtype for name, dtype in feed.types.items() if dtype != ID}
    checks = [
        struct(
            lit(name).alias("column_name"),
            conversion_error(col(name), convert_to_type(col(name), dtype), dtype).alias(
                "problem"
            ),
            col(name).alias("value"),
        )
        for name, dtype in column_types.items()
    ]
    results = raw.select(POSITION, inline(array(*checks)))
    return results.dropna(subset="problem").distinct()


def keep_first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first reading per id, distinguishing exact duplicates from conflicting versions."""
    return get_first_versions(read_feed(spark, data_dir, READINGS), READINGS)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the null and duplicate ids that would fail each feed's load."""
    return for_each_feed(spark, data_dir, FEEDS, primary_key_violations)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings whose customer does not exist."""
    return find_orphan_readings(*read_feeds(spark, data_dir, READINGS, CUSTOMERS))


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the length, precision and date type violations in all feeds."""
    return for_each_feed(spark, data_dir, FEEDS, type_violations)
