"""Incremental customer jobs: upserts, change history, and point-in-time joins with readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from gridmart.functions.text import normalize_label
from gridmart.operators.dedup import last_per_key, reduce_duplicates
from gridmart.operators.history import build_change_history, lookup_as_of
from gridmart.plans.deliveries import split_at
from gridmart.plans.feeds import get_latest_records, clean_and_cast, normalize_locations
from gridmart.schema import (
    CUSTOMERS,
    DELIVERY_DATE,
    LOCATION_COLUMNS,
    POSITION,
    READINGS,
    to_dataframe_schema,
)
from gridmart.sources.committed import VersionedTable, write_version
from gridmart.sources.tables import read_feed, read_feeds
from gridmart.workspace import resolve_job_folder


def customer_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the customer table, whose ``action`` column records the result of the last merge."""
    schema = to_dataframe_schema(CUSTOMERS.types).add("action", "string")
    return VersionedTable(spark, f"{output_dir}/current_customers", schema)


def merge_customers(table: VersionedTable, delivery: DataFrame) -> None:
    """Upsert a raw delivery by customer id into a new table version, replacing entire rows."""
    attributes = struct(*CUSTOMERS.columns[1:])
    existing = table.read().select(CUSTOMERS.id, attributes.alias("old"))
    incoming = get_latest_records(delivery, CUSTOMERS).select(
        CUSTOMERS.id, attributes.alias("new")
    )
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    table.write(
        existing.join(incoming, CUSTOMERS.id, "full")
        .withColumn("merged", coalesce(new, old))
        .select(CUSTOMERS.id, "merged.*", action.alias("action"))
    )


def build_customer_history(customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one row per period of unchanged location and type."""
    normalized = normalize_locations(customers.dropna(subset=CUSTOMERS.id))
    normalized = normalized.withColumn(
        "tipo_cliente", normalize_label(col("tipo_cliente"))
    )
    return build_change_history(
        normalized,
        CUSTOMERS.id,
        POSITION,
        [*LOCATION_COLUMNS, "tipo_cliente"],
        DELIVERY_DATE,
    )


def join_customers_as_of_reading(
    readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each reading's latest version to the last customer row delivered by the reading date."""
    latest_readings = reduce_duplicates(
        readings.dropna(subset=READINGS.id),
        READINGS.id,
        lambda duplicates: last_per_key(duplicates, [READINGS.id], POSITION),
    )
    facts = clean_and_cast(latest_readings, READINGS).select(
        READINGS.id, CUSTOMERS.id, READINGS.date
    )
    customer_versions = normalize_locations(customers).select(
        CUSTOMERS.id,
        DELIVERY_DATE,
        col(POSITION).alias("customer_posicao"),
        *LOCATION_COLUMNS,
    )
    return lookup_as_of(
        facts,
        customer_versions,
        CUSTOMERS.id,
        fact_day=READINGS.date,
        known_from=DELIVERY_DATE,
        order="customer_posicao",
        spread_by=[READINGS.id],
        key_source=readings,
    )


def upsert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the incremental customer delivery, running the initial load first if needed."""
    table = customer_table(spark, resolve_job_folder(spark, output_dir))
    initial, incremental = split_at(read_feed(spark, data_dir, CUSTOMERS))
    if table.newest() is None:
        merge_customers(table, initial)
    merge_customers(table, incremental)
    return table.read()


def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history of each customer's location and type, with validity periods."""
    history = build_customer_history(read_feed(spark, data_dir, CUSTOMERS))
    return write_version(
        history, f"{resolve_job_folder(spark, output_dir)}/customer_history"
    )


def readings_as_of_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's location as of each reading, so later moves do not alter past readings."""
    return join_customers_as_of_reading(
        *read_feeds(spark, data_dir, READINGS, CUSTOMERS)
    )
