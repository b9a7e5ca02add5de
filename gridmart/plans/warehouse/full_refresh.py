"""Full refresh of the star schema from the raw feeds. Quarantines invalid rows, not whole files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.types import DecimalType, VarcharType

from gridmart.functions.conversion import convert_to_type, conversion_error
from gridmart.operators.dedup import reduce_duplicates
from gridmart.operators.joins import (
    lookup_join,
    sparse_lookup_join,
    union_all,
    with_orphan_flag,
)
from gridmart.operators.numbering import with_row_number
from gridmart.plans.feeds import deduplicate_rows, normalize_text_columns, cast_columns
from gridmart.plans.locations.dimension import (
    LocationStore,
    member_sort_order,
    extract_locations,
)
from gridmart.plans.warehouse.bulk_load import TableLoad
from gridmart.plans.warehouse.star import (
    in_dependency_order,
    lacks_primary_key,
    open_table,
)
from gridmart.schema import (
    CUSTOMERS,
    ENERGY,
    ENERGY_TOTAL,
    FEEDS,
    FILE_ID,
    INCIDENTS,
    POSITION,
    STAR_SCHEMA_TABLES,
    Feed,
    Table,
)
from gridmart.sources.catalog import Namespace
from gridmart.sources.committed import write_version
from gridmart.sources.tables import read_feed
from gridmart.workspace import resolve_job_folder, materialize

# A row is quarantined under the first of these rules that it violates.
REJECTION_RULES = ("bad_value", "null_id", "unknown_customer", "repeated_id")


def _with_violated_rule(df: DataFrame, table: Table) -> DataFrame:
    """Add the first row-level ``rule`` violated, if any. Invalid dates are nulled, not rejected."""
    conversion_errors = [
        conversion_error(col(name), convert_to_type(col(name), dtype), dtype)
        for name, dtype in table.types.items()
        if isinstance(dtype, (VarcharType, DecimalType))
    ]
    rule = when(coalesce(*conversion_errors).isNotNull(), "bad_value")
    rule = rule.when(lacks_primary_key(table), "null_id")
    if table.parent:
        rule = rule.when(col("is_orphan"), "unknown_customer")
    return df.withColumn("rule", rule).drop("is_orphan")


def _flag_duplicate_ids(df: DataFrame, feed: Feed) -> DataFrame:
    """Flag all but the first otherwise valid row of each id as 'repeated_id'."""
    duplicate_ids = materialize(
        df.filter(col("rule").isNull())
        .groupBy(feed.id)
        .agg(F.min(POSITION).alias("first"), count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
        .drop("n_rows")
    )
    joined = sparse_lookup_join(df, duplicate_ids, [feed.id], spread_by=[POSITION])
    rule = coalesce("rule", when(col(POSITION) > col("first"), "repeated_id"))
    return joined.withColumn("rule", rule).drop("first")


class FullRefresh:
    """Overwrites the five tables of a namespace from the feeds, so reruns are idempotent."""

    def __init__(self, feeds: Mapping[Feed, DataFrame], namespace: Namespace):
        self.feeds, self.namespace = feeds, namespace
        self.store = LocationStore(namespace.spark, namespace.folder)

    def run(self) -> DataFrame:
        """Load all tables and return a row count reconciliation for each."""
        self.store.rebuild(extract_locations(self.feeds[CUSTOMERS]))
        self.store.extend(extract_locations(self.feeds[INCIDENTS]))
        return union_all(
            in_dependency_order(self.namespace.spark, STAR_SCHEMA_TABLES, self._refresh)
        )

    def _refresh(self, table: Table) -> DataFrame:
        """Write the table and its quarantined rows, and return its reconciliation row."""
        if feed := next((feed for feed in self.feeds if feed.name == table.name), None):
            cleaned = materialize(_with_violated_rule(self._keyed(feed, table), table))
            flagged = _flag_duplicate_ids(cleaned, feed)
        else:
            cleaned = flagged = _with_violated_rule(self.store.place_keys(), table)
        table_load = TableLoad(self.namespace, table)
        is_valid = col("rule").isNull()
        rejected = write_version(
            flagged.filter(~is_valid), f"{table_load.stored.folder}_quarantine"
        )
        table_load.replace(_with_serial_key(flagged.filter(is_valid), table))
        return _reconcile_stages(
            table, self.feeds.get(feed), cleaned, rejected, table_load.stored.read()
        )

    def _keyed(self, feed: Feed, table: Table) -> DataFrame:
        """Deduplicate and normalize the feed, adding location keys and an orphan flag as needed."""
        raw = self.feeds[feed].select(POSITION, *feed.columns)
        deduplicated = reduce_duplicates(
            raw, feed.id, lambda duplicates: deduplicate_rows(duplicates, feed)
        )
        df = normalize_text_columns(deduplicated, feed)
        if "id_cidade" in table.types:
            df = self.store.with_keys(df, raw)
        elif "id_estado" in table.types:
            df = lookup_join(
                df, self.store.state_keys(), ["estado"], spread_by=[POSITION]
            )
        if parent := table.parent:
            parent_df = open_table(self.namespace, parent).read()
            df = with_orphan_flag(
                df, parent_df, parent.key[0], [POSITION], key_source=raw
            )
        return df


def _with_serial_key(df: DataFrame, table: Table) -> DataFrame:
    df = cast_columns(df, table.types).withColumn(FILE_ID, lit(None).cast("bigint"))
    return (
        with_row_number(df, member_sort_order(), table.serial) if table.serial else df
    )


def _reconcile_stages(
    table: Table,
    raw: DataFrame | None,
    cleaned: DataFrame,
    rejected: DataFrame,
    loaded: DataFrame,
) -> DataFrame:
    """Count each stage independently so that rows lost between stages can be detected."""
    stages = [
        cleaned.select(lit("clean").alias("stage")),
        rejected.select(col("rule").alias("stage")),
        loaded.select(
            lit("loaded").alias("stage"), _sum_amount_columns(table).alias("amount")
        ),
    ]
    if raw is not None:
        stages.append(raw.select(lit("raw").alias("stage")))
    stage = col("stage")
    return union_all(stages).agg(
        lit(table.name).alias("table_name"),
        when(lit(raw is not None), count_if(stage == "raw")).alias("rows_raw"),
        count_if(stage == "clean").alias("rows_clean"),
        *(count_if(stage == rule).alias(rule) for rule in REJECTION_RULES),
        count_if(stage == "loaded").alias("rows_loaded"),
        F.sum("amount").cast(ENERGY_TOTAL).alias("amount_total"),
    )


def _sum_amount_columns(table: Table) -> Column:
    """Sum a row's non-null decimal columns, returning null if there are none."""
    total = lit(None).cast(ENERGY)
    for name, dtype in table.types.items():
        if isinstance(dtype, DecimalType):
            total = coalesce(total + col(name), total, col(name))
    return total


def raw_to_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, key and load the four feeds, quarantine invalid rows and reconcile row counts."""
    feeds = {feed: read_feed(spark, data_dir, feed) for feed in FEEDS}
    return FullRefresh(
        feeds, Namespace(spark, resolve_job_folder(spark, output_dir))
    ).run()
