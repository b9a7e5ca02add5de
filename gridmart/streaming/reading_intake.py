"""Streaming jobs that clean and validate meter readings as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from gridmart.functions.conversion import convert_to_type, conversion_error
from gridmart.functions.dates import standardize_date, year_month
from gridmart.functions.numbers import parse_amount, total
from gridmart.operators.joins import union_all, with_orphan_flag
from gridmart.schema import (
    CUSTOMERS,
    DATE,
    DELIVERY_DATE,
    ENERGY,
    ENERGY_TOTAL,
    ID,
    POSITION,
    READINGS,
    to_dataframe_schema,
)
from gridmart.sources.committed import BatchedTable
from gridmart.sources.tables import read_feed, read_feeds
from gridmart.streaming.job import StreamJob, force_state_commit
from gridmart.workspace import checkpoint

CLEANED_SCHEMA = (
    "id_medicao bigint, id_cliente bigint, raw_date string, data_medicao string, "
    "consumo_kwh string, tipo_medicao string"
)

# Reject reason for a conversion error in each column, in order of precedence.
REJECT_REASON_BY_COLUMN = {
    "data_medicao": "bad_date",
    "consumo_kwh": "bad_amount",
    "tipo_medicao": "too_long",
}


class ReadingCleaningJob(StreamJob):
    """Appends deduplicated readings. Uses no watermark, as duplicates can arrive months late."""

    has_large_state = True

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.cleaned = BatchedTable(spark, f"{self.folder}/cleaned", CLEANED_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        raw_date = col(READINGS.date)
        date_cols = {"raw_date": raw_date, READINGS.date: standardize_date(raw_date)}
        return stream.select(*READINGS.columns).dropDuplicates().withColumns(date_cols)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.cleaned.is_committed(batch_id):
            force_state_commit(batch_df)
        self.cleaned.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.cleaned.read()


class ReadingValidationJob(StreamJob):
    """Routes typed valid rows to ``accepted`` and raw rejects, with a reason, to ``quarantine``."""

    def __init__(self, customers: DataFrame, folder: str | None = None):
        super().__init__(customers.sparkSession, folder)
        self.customers = customers
        accepted_schema = to_dataframe_schema(
            {POSITION: ID, **READINGS.types, DELIVERY_DATE: DATE}
        )
        quarantine_schema = READINGS.schema.add("verdict", "string")
        self.accepted = BatchedTable(
            self.spark, f"{self.folder}/accepted", accepted_schema
        )
        self.quarantine = BatchedTable(
            self.spark, f"{self.folder}/quarantine", quarantine_schema
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        col_types = {name: READINGS.types[name] for name in REJECT_REASON_BY_COLUMN}
        typed_cols = {name: col(f"typed_{name}") for name in col_types}
        reject_reason = when(col(READINGS.id).isNull(), "null_id")
        for name, reason in REJECT_REASON_BY_COLUMN.items():
            error = conversion_error(col(name), typed_cols[name], col_types[name])
            reject_reason = reject_reason.when(error.isNotNull(), reason)
        validated_df = checkpoint(
            with_orphan_flag(batch_df, self.customers, CUSTOMERS.id, [POSITION])
            .withColumns(
                {
                    f"typed_{name}": convert_to_type(col(name), col_types[name])
                    for name in col_types
                }
            )
            .withColumn(
                "verdict", reject_reason.when(col("is_orphan"), "unknown_customer")
            )
        )
        self.accepted.append(
            validated_df.filter(col("verdict").isNull()).withColumns(typed_cols),
            batch_id,
        )
        self.quarantine.append(validated_df.dropna(subset="verdict"), batch_id)

    def result(self) -> DataFrame:
        """Return row counts and total kWh of both outputs, by delivery month and ``verdict``."""
        amount = parse_amount(col("consumo_kwh"), ENERGY)
        outputs = [
            self.accepted.read().withColumn("verdict", lit("accepted")),
            self.quarantine.read().withColumn("consumo_kwh", amount),
        ]
        return (
            union_all(
                output.select(DELIVERY_DATE, "verdict", "consumo_kwh")
                for output in outputs
            )
            .groupBy(year_month(col(DELIVERY_DATE)).alias("ano_mes"), "verdict")
            .agg(
                count("*").alias("n_rows"),
                total("consumo_kwh", ENERGY_TOTAL).alias("total_kwh"),
            )
        )


def stream_clean_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream readings, deduplicating them and standardizing their dates."""
    return ReadingCleaningJob(spark, output_dir).backfill(
        read_feed(spark, data_dir, READINGS)
    )


def stream_validate_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream readings through warehouse type and foreign key checks, and summarize the results."""
    readings, customers = read_feeds(spark, data_dir, READINGS, CUSTOMERS)
    return ReadingValidationJob(customers, output_dir).backfill(readings)
