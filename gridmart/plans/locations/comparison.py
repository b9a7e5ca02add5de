"""Read-only jobs that compare the feeds with a stored location dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from gridmart.operators.joins import join_null_safe, lookup_join, union_all
from gridmart.plans.feeds import normalize_locations
from gridmart.plans.locations.dimension import (
    get_legacy_members,
    parse_legacy_dimension,
    assign_surrogate_keys,
    extract_locations,
)
from gridmart.plans.locations.states import get_min_state_keys
from gridmart.schema import CUSTOMERS, INCIDENTS, LOCATION_COLUMNS, POSITION
from gridmart.sources.tables import read_feed, read_legacy_locations


def count_rows_by_location(customers: DataFrame, incidents: DataFrame) -> DataFrame:
    """Count the raw customer and incident rows for each normalized location."""
    is_customer = col("is_customer")
    rows = union_all(
        [
            customers.select(*LOCATION_COLUMNS, lit(True).alias("is_customer")),
            incidents.select(*LOCATION_COLUMNS, lit(False).alias("is_customer")),
        ]
    )
    return (
        normalize_locations(rows)
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            count_if(is_customer).alias("customer_rows"),
            count_if(~is_customer).alias("incident_rows"),
        )
    )


def find_unmatched_locations(
    legacy_dim: DataFrame, customers: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Find feed locations missing from the dimension, flagging new states and known city names."""
    existing = normalize_locations(legacy_dim.select(*LOCATION_COLUMNS)).distinct()
    unmatched = join_null_safe(
        count_rows_by_location(customers, incidents),
        existing,
        LOCATION_COLUMNS,
        "left_anti",
    )
    for column in LOCATION_COLUMNS:
        known_values = existing.select(
            column, lit(True).alias(f"known_{column}")
        ).distinct()
        unmatched = lookup_join(
            unmatched, known_values, [column], spread_by=LOCATION_COLUMNS
        )
    return unmatched.select(
        *LOCATION_COLUMNS,
        (col("estado").isNotNull() & col("known_estado").isNull()).alias("new_state"),
        col("known_cidade").isNotNull().alias("known_name"),
        "customer_rows",
        "incident_rows",
    )


def lookup_legacy_keys(rows: DataFrame, legacy_dim: DataFrame) -> DataFrame:
    """Look up keys by normalized location, falling back to state, and record the match type."""
    members = get_legacy_members(legacy_dim).withColumn("matched", lit("pair"))
    state_keys = get_min_state_keys(
        parse_legacy_dimension(legacy_dim)
    ).withColumnRenamed("id_estado", "state_key")
    enriched = lookup_join(rows, members, LOCATION_COLUMNS, spread_by=[POSITION])
    enriched = lookup_join(
        enriched, state_keys, ["estado"], spread_by=[POSITION], key_source=rows
    )
    matches_state_only = col("matched").isNull() & col("state_key").isNotNull()
    return enriched.withColumns(
        {
            "id_estado": when(matches_state_only, col("state_key")).otherwise(
                col("id_estado")
            ),
            "matched": when(matches_state_only, "state").otherwise(
                coalesce("matched", lit("none"))
            ),
        }
    ).drop("state_key")


def build_key_mapping(legacy_dim: DataFrame, customers: DataFrame) -> DataFrame:
    """Map each location's legacy keys to those a rebuild from the customers would assign."""
    key_pair = struct("id_cidade", "id_estado")
    dimension_versions = [
        get_legacy_members(legacy_dim).select(*LOCATION_COLUMNS, key_pair.alias("old")),
        assign_surrogate_keys(extract_locations(customers)).select(
            *LOCATION_COLUMNS, key_pair.alias("new")
        ),
    ]
    old, new = F.max("old"), F.max("new")
    return (
        union_all(dimension_versions)
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            old["id_cidade"].alias("old_id_cidade"),
            old["id_estado"].alias("old_id_estado"),
            new["id_cidade"].alias("new_id_cidade"),
            new["id_estado"].alias("new_id_estado"),
            when(old.isNull(), "added")
            .when(new.isNull(), "dropped")
            .when(old == new, "kept")
            .otherwise("renumbered")
            .alias("status"),
        )
    )


def find_new_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the dimension merge and return the locations it would add."""
    return find_unmatched_locations(
        read_legacy_locations(spark, data_dir),
        read_feed(spark, data_dir, CUSTOMERS),
        read_feed(spark, data_dir, INCIDENTS),
    )


def lookup_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each incident's location keys in the legacy dimension without adding members."""
    incidents = read_feed(spark, data_dir, INCIDENTS).select(
        POSITION, INCIDENTS.id, *LOCATION_COLUMNS
    )
    return lookup_legacy_keys(
        normalize_locations(incidents), read_legacy_locations(spark, data_dir)
    )


def rebuild_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map legacy location keys to rebuilt keys so that loaded facts can be rekeyed."""
    return build_key_mapping(
        read_legacy_locations(spark, data_dir), read_feed(spark, data_dir, CUSTOMERS)
    )
