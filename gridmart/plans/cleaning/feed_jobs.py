"""Feed cleaning jobs: deduplicate, standardize values, add location keys and write CSV.

The transformations accept any feed with a ``posicao`` column and pass unrecognized columns through
unchanged. Cleaned rows are materialized once and reused for both the export and the returned
DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gridmart.operators.columns import (
    ColumnRules,
    apply_rules,
    normalize_headers,
    standardize_date_columns,
)
from gridmart.operators.dedup import first_per_key
from gridmart.operators.joins import lookup_join
from gridmart.plans.feeds import CUSTOMER_RULES, LOCATION_RULES
from gridmart.plans.locations.dimension import LocationStore, extract_locations
from gridmart.plans.locations.states import derive_state_keys
from gridmart.schema import (
    CLEANED_SUFFIX,
    CUSTOMERS,
    DELIVERY_DATE,
    INCIDENTS,
    LOSSES,
    POSITION,
    READINGS,
)
from gridmart.sources.csv_export import read_export, write_export
from gridmart.sources.tables import read_feed, read_feeds
from gridmart.workspace import resolve_job_folder, materialize

log = logging.getLogger(__name__)


def clean_feed(raw_df: DataFrame, rules: ColumnRules = LOCATION_RULES) -> DataFrame:
    """Normalize headers, deduplicate rows, then apply column rules and standardize dates.

    Deduplication keeps the first occurrence and compares raw values, so rows that differ only in
    case or whitespace are both kept.
    """
    df = normalize_headers(raw_df).drop(DELIVERY_DATE)
    deduped = first_per_key(df, df.drop(POSITION).columns, POSITION)
    return standardize_date_columns(apply_rules(deduped, rules))


def write_cleaned(cleaned: DataFrame, name: str, output_dir: str) -> str:
    """Overwrite the CSV export ``<name>_tratado`` and return its path."""
    path = f"{output_dir}/{name}{CLEANED_SUFFIX}"
    write_export(cleaned.drop(POSITION), path)
    return path


def transform_customers(
    customers: DataFrame, store: LocationStore, output_dir: str
) -> DataFrame:
    """Rebuild the location dimension from customers, then clean and write them with its keys."""
    store.rebuild(extract_locations(customers))
    cleaned = clean_feed(customers, CUSTOMER_RULES)
    enriched = materialize(store.with_keys(cleaned, customers))
    write_cleaned(store.with_padded_keys(enriched), CUSTOMERS.name, output_dir)
    return enriched


def transform_incidents(
    incidents: DataFrame, store: LocationStore, output_dir: str
) -> DataFrame:
    """Clean the incidents, add new locations to the dimension and write them with location keys.

    If the dimension does not exist, the incidents are written without key columns.
    """
    cleaned = clean_feed(incidents)
    if store.exists():
        log.info(
            "Added %d places to the location dimension",
            store.extend(extract_locations(incidents)),
        )
        cleaned = store.with_keys(cleaned, incidents)
    else:
        log.warning(
            "There is no location dimension: incidents are written without keys"
        )
    cleaned = materialize(cleaned)
    write_cleaned(cleaned, INCIDENTS.name, output_dir)
    return cleaned


def transform_losses(
    losses: DataFrame, state_keys: DataFrame | None, output_dir: str
) -> DataFrame:
    """Clean the losses and write them with their state key, which is null for unmatched states.

    If ``state_keys`` is None, the losses are written without a key column.
    """
    cleaned = clean_feed(losses)
    if state_keys is not None:
        cleaned = lookup_join(cleaned, state_keys, ["estado"], spread_by=[POSITION])
    else:
        log.warning("There is no location dimension: losses are written without keys")
    cleaned = materialize(cleaned)
    write_cleaned(cleaned, LOSSES.name, output_dir)
    return cleaned


def clean_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the customers, rebuild the location dimension from them and add location keys."""
    job_dir = resolve_job_folder(spark, output_dir)
    customers = read_feed(spark, data_dir, CUSTOMERS)
    return transform_customers(customers, LocationStore(spark, job_dir), job_dir)


def clean_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the incidents and add location keys, extending the customer-derived dimension."""
    job_dir = resolve_job_folder(spark, output_dir)
    store = LocationStore(spark, job_dir)
    if not store.exists():
        store.rebuild(extract_locations(read_feed(spark, data_dir, CUSTOMERS)))
    return transform_incidents(read_feed(spark, data_dir, INCIDENTS), store, job_dir)


def clean_losses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the losses and add state keys, without modifying the location dimension."""
    job_dir = resolve_job_folder(spark, output_dir)
    store = LocationStore(spark, job_dir)
    if store.exists():
        state_keys = store.state_keys()
    else:
        state_keys = derive_state_keys(
            *read_feeds(spark, data_dir, CUSTOMERS, INCIDENTS)
        )
    return transform_losses(read_feed(spark, data_dir, LOSSES), state_keys, job_dir)


def clean_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the meter readings, standardize their dates and write them."""
    cleaned = materialize(clean_feed(read_feed(spark, data_dir, READINGS)))
    write_cleaned(cleaned, READINGS.name, resolve_job_folder(spark, output_dir))
    return cleaned


def export_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw customers to CSV for a bulk loader, then read the export back."""
    path = f"{resolve_job_folder(spark, output_dir)}/{CUSTOMERS.name}"
    write_export(read_feed(spark, data_dir, CUSTOMERS), path)
    return read_export(spark, path, CUSTOMERS.schema)
