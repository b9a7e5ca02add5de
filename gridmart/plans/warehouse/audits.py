"""Bulk load audits: rejected records, and errors in loaded rows that no constraint covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from gridmart.operators.joins import lookup_join, union_all
from gridmart.plans.warehouse.bulk_load import TableLoad, load_handed_over
from gridmart.plans.warehouse.star import open_table
from gridmart.schema import (
    CUSTOMER_TABLE,
    FILE_ID,
    INCIDENT_TABLE,
    LOCATION_KEYS,
    LOCATION_TABLE,
    LOCATION_COLUMNS,
    STAR_SCHEMA_TABLES,
)
from gridmart.sources.catalog import Namespace

LOCATION_KEYED_TABLES = (CUSTOMER_TABLE, INCIDENT_TABLE)


def read_all_rejects(namespace: Namespace) -> DataFrame:
    """Return the records that caused a file to be rejected, across all tables."""
    return union_all(
        TableLoad(namespace, table)
        .rejects()
        .select(lit(table.name).alias("table_name"), "*")
        for table in STAR_SCHEMA_TABLES
    )


def find_location_key_violations(namespace: Namespace) -> DataFrame:
    """Count loaded rows that would join incorrectly on the composite key, per table and file.

    ``problem`` is 'unknown_place' (location missing from the dimension), 'other_keys' (keys differ
    from the dimension's) or 'shared_key' (several locations share the key, causing join fan-out).
    """
    key_struct = struct(*LOCATION_KEYS)
    composite_key = LOCATION_KEYS[-1]
    dimension = open_table(namespace, LOCATION_TABLE).read()
    members = dimension.select(*LOCATION_COLUMNS, key_struct.alias("member_keys"))
    locations_per_key = dimension.groupBy(composite_key).agg(
        count(composite_key).alias("n_places")
    )
    loaded = union_all(
        open_table(namespace, table).read().withColumn("table_name", lit(table.name))
        for table in LOCATION_KEYED_TABLES
    )
    key_counts = loaded.groupBy(
        "table_name", FILE_ID, *LOCATION_COLUMNS, *LOCATION_KEYS
    ).count()
    joined = lookup_join(
        key_counts, members, LOCATION_COLUMNS, spread_by=key_counts.columns
    )
    joined = lookup_join(
        joined,
        locations_per_key,
        [composite_key],
        spread_by=key_counts.columns,
        key_source=key_counts,
    )
    violation = (
        when(col("member_keys").isNull(), "unknown_place")
        .when(col("member_keys") != key_struct, "other_keys")
        .when(col("n_places") > 1, "shared_key")
    )
    return (
        joined.groupBy("table_name", FILE_ID, violation.alias("problem"))
        .agg(F.sum("count").alias("n_rows"))
        .dropna(subset="problem")
    )


def refused_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered files and list rejected records, with reasons, for offices to correct."""
    return read_all_rejects(
        load_handed_over(spark, data_dir, output_dir, STAR_SCHEMA_TABLES)
    )


def check_location_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load customers, incidents and locations, and count the rows with location key violations."""
    tables = (LOCATION_TABLE, *LOCATION_KEYED_TABLES)
    return find_location_key_violations(
        load_handed_over(spark, data_dir, output_dir, tables)
    )
