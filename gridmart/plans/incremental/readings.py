"""A month-partitioned readings table with upserts for late-arriving rows and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit

from gridmart.functions.dates import year_month
from gridmart.operators.dedup import find_duplicate_keys
from gridmart.operators.joins import (
    prefilter_by_keys,
    split_by_key_filter,
    union_all,
    filter_by_key_ranges,
)
from gridmart.plans.deliveries import yearly_deliveries
from gridmart.plans.feeds import get_latest_records, clean_and_cast
from gridmart.schema import POSITION, READINGS
from gridmart.sources.committed import BatchedTable, PartitionedTable
from gridmart.sources.tables import read_feed
from gridmart.workspace import resolve_job_folder, materialize

SCHEMA = (
    "id_medicao bigint, posicao bigint, id_cliente bigint, data_medicao date, "
    "consumo_kwh decimal(15,2), tipo_medicao string, ano_mes string"
)
UNDATED_PARTITION = "unknown"


class MonthlyReadingsTable:
    """Stores the latest version of each reading and quarantines rows with a null id."""

    def __init__(self, spark: SparkSession, output_dir: str):
        table_path = f"{output_dir}/monthly_readings"
        self.table = PartitionedTable(
            spark, table_path, SCHEMA, "ano_mes", sort_by=[READINGS.id]
        )
        self.quarantine = BatchedTable(
            spark, f"{table_path}_quarantine", READINGS.schema
        )

    def merge(self, delivery: DataFrame) -> list[str]:
        """Upsert a raw delivery and return the month partitions that were rewritten.

        A row replaces the stored one only if its position is higher, so merges are idempotent and
        order-independent. Only the ids are shuffled to find those already stored or duplicated in
        the delivery; all other rows are inserted without comparison.
        """
        self._set_aside(delivery.filter(col(READINGS.id).isNull()))
        delivery = delivery.dropna(subset=READINGS.id)
        columns = self.table.schema.names
        month = coalesce(year_month(col(READINGS.date)), lit(UNDATED_PARTITION))
        existing = filter_by_key_ranges(self.table.read(), delivery, READINGS.id)
        existing_ids = prefilter_by_keys(
            existing.select(READINGS.id), delivery, READINGS.id
        )
        duplicate_ids = find_duplicate_keys(
            delivery.select(READINGS.id).union(existing_ids), READINGS.id
        )
        conflict_candidates, inserts = split_by_key_filter(
            delivery, duplicate_ids, READINGS.id
        )
        existing = prefilter_by_keys(existing, duplicate_ids, READINGS.id).select(
            READINGS.id,
            col(POSITION).alias("old_position"),
            col("ano_mes").alias("old_month"),
        )
        upserts = materialize(
            get_latest_records(conflict_candidates, READINGS)
            .join(existing, READINGS.id, "left")
            .filter(
                col("old_position").isNull() | (col(POSITION) > col("old_position"))
            )
        )
        changes = union_all([upserts, clean_and_cast(inserts, READINGS)]).withColumn(
            "ano_mes", month
        )
        months = (
            changes.select(explode(array("ano_mes", "old_month"))).dropna().distinct()
        )
        affected_months = sorted(month for (month,) in months.collect())
        if affected_months:
            updated_ids = upserts.select(READINGS.id, "old_month").dropna()
            stale_candidates, unchanged = split_by_key_filter(
                self.table.read(only=affected_months), updated_ids, READINGS.id
            )
            # Avoid an anti join: Spark would run it before the filter, on all rows of these months.
            retained = stale_candidates.join(updated_ids, READINGS.id, "left").filter(
                col("old_month").isNull()
            )
            self.table.replace(
                affected_months,
                union_all([retained, changes]).select(*columns),
                unchanged,
            )
        return affected_months

    def _set_aside(self, rows: DataFrame) -> None:
        """Append rows to the quarantine table, skipping positions it already contains."""
        existing_positions = prefilter_by_keys(
            self.quarantine.read().select(POSITION), rows, POSITION
        )
        self.quarantine.append(
            rows.distinct().join(existing_positions, POSITION, "left_anti")
        )


def merge_reading_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the readings one delivery year at a time, rewriting only the affected partitions."""
    readings = MonthlyReadingsTable(spark, resolve_job_folder(spark, output_dir))
    for _, delivery in yearly_deliveries(read_feed(spark, data_dir, READINGS)):
        readings.merge(delivery)
    return readings.table.read()
