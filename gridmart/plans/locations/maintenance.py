"""Jobs that write the location dimension."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from gridmart.functions.keys import composite_key_text, try_composite_key
from gridmart.operators.joins import lookup_join
from gridmart.operators.numbering import with_row_number
from gridmart.plans.deliveries import yearly_deliveries
from gridmart.plans.locations.dimension import (
    LocationStore,
    parse_legacy_dimension,
    member_sort_order,
    extract_locations,
)
from gridmart.schema import CUSTOMERS, INCIDENTS, LOCATION_KEYS, LOCATION_COLUMNS
from gridmart.sources.tables import read_feed, read_feeds, read_legacy_locations
from gridmart.workspace import resolve_job_folder

log = logging.getLogger(__name__)


def audit_composite_keys(df: DataFrame) -> DataFrame:
    """Compare each stored composite key with its expected value and count the rows sharing it."""
    city_key = col("id_cidade")
    state_key = col("id_estado")
    df = df.withColumnRenamed("id_cidade_estado", "old_key")
    key_counts = df.groupBy("old_key").agg(count("old_key").alias("sharing"))
    new_key = try_composite_key(city_key, state_key)
    return lookup_join(df, key_counts, ["old_key"], spread_by=df.columns).select(
        *df.columns,
        new_key.alias("new_key"),
        when(new_key.isNotNull(), composite_key_text(city_key, state_key)).alias(
            "key_text"
        ),
        "sharing",
        (~new_key.eqNullSafe(col("old_key"))).alias("changed"),
    )


def build_location_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dimension from customer locations, store it and export it as CSV."""
    store = LocationStore(spark, resolve_job_folder(spark, output_dir))
    store.rebuild(extract_locations(read_feed(spark, data_dir, CUSTOMERS)))
    store.export()
    key_text = composite_key_text(col("id_cidade"), col("id_estado"))
    members = store.place_keys().withColumn("key_text", key_text)
    return with_row_number(members, member_sort_order(), "sort_no")


def extend_location_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add new incident locations to the stored dimension, preserving all existing keys.

    If the output directory has no dimension, the legacy dimension is imported first.
    """
    store = LocationStore(spark, resolve_job_folder(spark, output_dir))
    if not store.exists():
        store.adopt(parse_legacy_dimension(read_legacy_locations(spark, data_dir)))
    version = store.versions.next_number()
    n_added = store.extend(extract_locations(read_feed(spark, data_dir, INCIDENTS)))
    log.info("Added %d places to the location dimension", n_added)
    is_new = col("since_version") == version
    members = store.members().select(
        *LOCATION_COLUMNS, *LOCATION_KEYS, is_new.alias("is_new")
    )
    return with_row_number(members, member_sort_order(), "sort_no")


def dimension_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the dimension incrementally from yearly incident batches, retaining every version."""
    store = LocationStore(spark, resolve_job_folder(spark, output_dir))
    for _, batch in yearly_deliveries(read_feed(spark, data_dir, INCIDENTS)):
        store.extend(extract_locations(batch))
    return store.members().select(*LOCATION_COLUMNS, *LOCATION_KEYS, "since_version")


def unpadded_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List locations whose composite keys would collide if incidents used the legacy key format.

    This is a dry run in the shared workspace that shows the impact of enabling ``legacy_keys``.
    """
    customers, incidents = read_feeds(spark, data_dir, CUSTOMERS, INCIDENTS)
    store = LocationStore(spark, resolve_job_folder(spark), legacy_keys=True)
    store.rebuild(extract_locations(customers))
    store.extend(extract_locations(incidents))
    audit = audit_composite_keys(store.place_keys())
    return audit.filter(col("sharing") > 1).drop("key_text", "changed")


def repair_dimension_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the legacy dimension's composite keys, and store a corrected version of the dimension.

    The repair applies to the latest stored version, preserving members added after the import.
    """
    store = LocationStore(spark, resolve_job_folder(spark, output_dir))
    legacy = parse_legacy_dimension(read_legacy_locations(spark, data_dir))
    if not store.exists():
        store.adopt(legacy)
    store.repair()
    return audit_composite_keys(legacy).drop(*LOCATION_COLUMNS)
