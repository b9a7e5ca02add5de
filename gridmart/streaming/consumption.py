"""Streaming jobs that incrementally update consumption metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from gridmart.functions.dates import format_month_index, to_month_index
from gridmart.functions.numbers import total
from gridmart.plans.feeds import (
    get_latest_records,
    get_customer_attributes,
    clean_and_cast,
    join_customer_attributes,
)
from gridmart.schema import CUSTOMERS, DELIVERY_DATE, ENERGY_TOTAL, POSITION, READINGS
from gridmart.sources.committed import UpsertedTable, VersionedTable
from gridmart.sources.tables import read_feed, read_feeds
from gridmart.streaming.job import StreamJob, force_state_commit
from gridmart.workspace import materialize

_LEDGER_ENTRY_STRUCT = "struct<estado: string, month: int, kwh: decimal(15,2)>"
LEDGER_SCHEMA = f"id_medicao bigint, posicao bigint, batch bigint, booked {_LEDGER_ENTRY_STRUCT}, withdrawn {_LEDGER_ENTRY_STRUCT}"
TOTALS_SCHEMA = "estado string, month int, n_readings bigint, total_kwh decimal(25,2)"
LATEST_SCHEMA = (
    "id_cliente bigint, posicao bigint, id_medicao bigint, data_medicao date, "
    "consumo_kwh decimal(15,2)"
)


def _signed_delta(entry_col: str, sign: int) -> Column:
    entry = col(entry_col)
    return struct(
        entry["estado"].alias("estado"),
        entry["month"].alias("month"),
        lit(sign).alias("n_readings"),
        (entry["kwh"] if sign > 0 else -entry["kwh"]).alias("total_kwh"),
    )


class MonthlyConsumptionJob(StreamJob):
    """Maintains totals per state and month, retracting values superseded by corrections.

    A ledger stores each reading's current contribution and the one its last correction retracted.
    Each batch looks up only its own IDs, upserts only its own entries and applies their deltas.
    """

    def __init__(self, customers: DataFrame, folder: str | None = None):
        super().__init__(customers.sparkSession, folder)
        self.states = materialize(get_customer_attributes(customers, "estado"))
        self.ledger = UpsertedTable(
            self.spark, f"{self.folder}/ledger", LEDGER_SCHEMA, READINGS.id, [POSITION]
        )
        self.totals = VersionedTable(self.spark, f"{self.folder}/totals", TOTALS_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        entries = self._entries(batch_df).withColumn(
            "batch", lit(batch_id).cast("bigint")
        )
        self.ledger.upsert(entries, batch_id)
        deltas = array(_signed_delta("booked", 1), _signed_delta("withdrawn", -1))
        totals = (
            self.ledger.read(only=[batch_id])
            .filter(col("batch") == batch_id)
            .select(inline(deltas))
            .dropna(subset="month")
            .unionByName(self.totals.read())
            .groupBy("estado", "month")
            .agg(
                F.sum("n_readings").alias("n_readings"),
                total("total_kwh", ENERGY_TOTAL).alias("total_kwh"),
            )
        )
        self.totals.write(totals.filter(col("n_readings") > 0), batch_id)

    def _entries(self, batch_df: DataFrame) -> DataFrame:
        """Build ledger entries for readings that are new or supersede the stored version."""
        entry = struct(
            "estado",
            to_month_index(col(READINGS.date)).alias("month"),
            col("consumo_kwh").alias("kwh"),
        )
        incoming_df = join_customer_attributes(
            get_latest_records(batch_df, READINGS), self.states, batch_df
        )
        existing_df = self.ledger.current(matching=batch_df).select(
            READINGS.id,
            col(POSITION).alias("old_position"),
            col("booked").alias("withdrawn"),
        )
        return (
            incoming_df.select(READINGS.id, POSITION, entry.alias("booked"))
            .join(existing_df, READINGS.id, "left")
            .filter(
                col("old_position").isNull() | (col(POSITION) > col("old_position"))
            )
        )

    def result(self) -> DataFrame:
        month = format_month_index(col("month")).alias("ano_mes")
        return self.totals.read().select("estado", month, "n_readings", "total_kwh")


class LatestReadingsJob(StreamJob):
    """Maintains each customer's latest reading by date, breaking ties by highest position.

    Readings with a null date or dated after their delivery are ignored. The state store holds one
    reading per customer, and each batch upserts only the customers with a newer reading.
    """

    has_large_state = True
    _BY_RECENCY = (READINGS.date, POSITION, READINGS.id, "consumo_kwh")

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.latest = UpsertedTable(
            spark,
            f"{self.folder}/latest",
            LATEST_SCHEMA,
            CUSTOMERS.id,
            self._BY_RECENCY,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        typed_df = clean_and_cast(stream.dropna(subset=CUSTOMERS.id), READINGS)
        # Spark emits every customer in a batch, changed or not. The batch timestamp is stable on
        # replay and identifies new readings. Negating it ranks a stored reading above duplicates.
        negated_batch_ts = -unix_micros(current_timestamp())
        reading = struct(*self._BY_RECENCY, negated_batch_ts.alias("age"))
        valid_reading = when(col(READINGS.date) <= col(DELIVERY_DATE), reading)
        readings = typed_df.select(CUSTOMERS.id, valid_reading.alias("reading"))
        latest_df = readings.groupBy(CUSTOMERS.id).agg(
            F.max("reading").alias("reading")
        )
        return (
            latest_df.select(CUSTOMERS.id, "reading.*")
            .filter(col("age") == negated_batch_ts)
            .drop("age")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.latest.is_committed(batch_id):
            force_state_commit(batch_df)
        else:
            self.latest.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.latest.current()


def stream_monthly_consumption(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream readings into monthly totals per state, applying all corrections."""
    readings, customers = read_feeds(spark, data_dir, READINGS, CUSTOMERS)
    return MonthlyConsumptionJob(customers, output_dir).backfill(readings)


def stream_latest_reading(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream readings into a table of the latest reading per customer."""
    return LatestReadingsJob(spark, output_dir).backfill(
        read_feed(spark, data_dir, READINGS)
    )
