"""Streaming jobs that assign location keys to incident reports and compute windowed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, window

from gridmart.plans.feeds import clean_and_cast, normalize_locations
from gridmart.plans.locations.dimension import (
    LocationStore,
    parse_legacy_dimension,
    extract_locations,
)
from gridmart.schema import DELIVERY_DATE, INCIDENTS, LOCATION_COLUMNS, POSITION
from gridmart.sources.committed import BatchedTable, VersionedTable
from gridmart.sources.tables import read_feed, read_legacy_locations
from gridmart.streaming.job import StreamJob, force_state_commit

KEYED_SCHEMA = (
    "posicao bigint, id_ocorrencia bigint, cidade string, estado string, "
    "id_cidade bigint, id_estado bigint, id_cidade_estado bigint"
)
WINDOWS_SCHEMA = "estado string, window_start date, n_reports bigint, n_late bigint"
WINDOW_DAYS = 7
LATE_AFTER_DAYS = 30


class IncidentKeyingJob(StreamJob):
    """Adds each batch's new locations to the dimension, then appends its rows with surrogate keys.

    Replays are idempotent: the batch's locations are already stored, so no key is assigned twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        store: LocationStore | None = None,
    ):
        super().__init__(spark, folder)
        self.store = store or LocationStore(spark, self.folder)
        self.keyed = BatchedTable(spark, f"{self.folder}/keyed", KEYED_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(POSITION, INCIDENTS.id, *LOCATION_COLUMNS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.extend(extract_locations(batch_df))
        self.keyed.append(
            self.store.with_keys(normalize_locations(batch_df), batch_df), batch_id
        )

    def result(self) -> DataFrame:
        return self.keyed.read()


class IncidentWindowsJob(StreamJob):
    """Counts reports per state in sliding event-time windows, counting very late ones separately.

    There is no watermark because late reports must still be counted. The state store holds one row
    per ``estado`` and day.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.windows = VersionedTable(spark, f"{self.folder}/windows", WINDOWS_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        delay_days = datediff(DELIVERY_DATE, INCIDENTS.date)
        # Use timestamp_ntz so windows align to day boundaries in any session time zone.
        event_time = col(INCIDENTS.date).cast("timestamp_ntz")
        return (
            clean_and_cast(stream, INCIDENTS)
            .filter(col("estado").isNotNull() & (delay_days >= 0))
            .groupBy("estado", window(event_time, f"{WINDOW_DAYS} days", "1 day"))
            .agg(
                count_if(delay_days <= LATE_AFTER_DAYS).alias("n_reports"),
                count_if(delay_days > LATE_AFTER_DAYS).alias("n_late"),
            )
            .withColumn("window_start", col("window.start").cast("date"))
            .drop("window")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.windows.is_committed(batch_id):
            force_state_commit(batch_df)
        # The batch holds new totals for changed windows. Totals never decrease, so take the max.
        max_counts = (F.max(name).alias(name) for name in ("n_reports", "n_late"))
        windows = (
            self.windows.read().unionByName(batch_df).groupBy("estado", "window_start")
        )
        self.windows.write(windows.agg(*max_counts), batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()


def stream_incident_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream incidents and assign location keys, adding new locations to the legacy dimension."""
    job = IncidentKeyingJob(spark, output_dir)
    if not job.store.exists():
        job.store.adopt(parse_legacy_dimension(read_legacy_locations(spark, data_dir)))
    return job.backfill(read_feed(spark, data_dir, INCIDENTS))


def stream_incident_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream incident reports into seven-day sliding window counts per state."""
    return IncidentWindowsJob(spark, output_dir).backfill(
        read_feed(spark, data_dir, INCIDENTS)
    )
