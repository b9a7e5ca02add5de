"""Streaming jobs that ingest each raw file exactly once as it arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_date,
    map_from_arrays,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from gridmart.functions.dates import year_month
from gridmart.plans.landing.file_cleaning import deduplicate_records
from gridmart.schema import DELIVERY_DATE, FILE_ID
from gridmart.sources.committed import BatchedTable
from gridmart.sources.csv_scan import CsvScan, filter_csv_files, feed_name, spread
from gridmart.sources.filesystem import literal
from gridmart.sources.folders import contents, files_without_rows, named, path_level
from gridmart.sources.tables import read_landed_files
from gridmart.streaming.job import StreamJob
from gridmart.workspace import checkpoint

RECORDS_SCHEMA = (
    "feed string, id_arquivo bigint, record_no bigint, fields map<string, string>"
)
ARRIVALS_SCHEMA = (
    "id_arquivo bigint, pasta string, nome string, feed string, entrega date, error string, "
    "n_records bigint, n_kept bigint"
)


class FileIngestionJob(StreamJob):
    """Appends each file's deduplicated ``records``, partitioned by feed, and logs ``arrivals``."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.records = BatchedTable(spark, f"{self.folder}/records", RECORDS_SCHEMA)
        self.arrivals = BatchedTable(spark, f"{self.folder}/arrivals", ARRIVALS_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_csv_files(stream)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        scan = CsvScan(spread(batch_df))
        records = deduplicate_records(scan).withColumn(
            "fields", map_from_arrays("names", "values")
        )
        self.records.append(
            records.withColumn("output", col("feed")), batch_id, ["output"]
        )
        written_counts = (
            self.records.read(only=[batch_id])
            .groupBy(FILE_ID)
            .agg(count("*").alias("n_kept"))
        )
        file_stats = (
            scan.files()
            .withColumn("feed", feed_name())
            .join(written_counts, FILE_ID, "left")
        )
        self.arrivals.append(file_stats, batch_id)

    def feed_records(self, feed: str) -> DataFrame:
        """Return the ingested records for ``feed``."""
        return self.records.read().filter(col("feed") == feed)

    def result(self) -> DataFrame:
        """Return file and record counts per feed and delivery month."""
        is_readable = col("error").isNull()
        return (
            self.arrivals.read()
            .groupBy("feed", year_month(col(DELIVERY_DATE)).alias("ano_mes"))
            .agg(
                count_if(is_readable).alias("files_read"),
                count("error").alias("files_failed"),
                F.sum(when(is_readable, col("n_records"))).alias("rows_read"),
                F.sum("n_kept").alias("rows_kept"),
            )
            .fillna(0)
        )


class FolderWatchJob(FileIngestionJob):
    """A ``FileIngestionJob`` that watches the landing directories under ``root``."""

    def __init__(self, spark: SparkSession, root: str, folder: str | None = None):
        super().__init__(spark, folder)
        self.root = root

    def watch(self, **trigger) -> StreamingQuery:
        """Start ingesting files as they arrive. Large files are read in parallel splits."""
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        # By default Spark ignores a file that was copied in with a week-old modification time.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        raw_files = reader.load(f"{literal(self.root)}/*", "binaryFile", schema)
        files = _with_landing_metadata(
            contents(raw_files, "modificationTime"), to_date("modificationTime")
        )
        return self.start(files.drop("modificationTime"), **trigger)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the batch along with any new empty or hidden files, which the file source skips."""
        skipped_files = _with_landing_metadata(
            files_without_rows(self.spark, self.root, depth=2), current_date()
        )
        skipped_files = checkpoint(
            filter_csv_files(skipped_files).join(
                self.arrivals.read(), FILE_ID, "left_anti"
            )
        )
        super().write_batch(
            batch_df.unionByName(skipped_files, allowMissingColumns=True), batch_id
        )


def _with_landing_metadata(files: DataFrame, delivery_date: Column) -> DataFrame:
    files_with_ids = files.withColumns(
        {FILE_ID: xxhash64("path"), DELIVERY_DATE: delivery_date}
    )
    return named(files_with_ids, path_level(2), path_level(1))


def stream_file_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the landed files, ingesting each once, and return counts per feed and month."""
    files = read_landed_files(spark, data_dir)
    return FileIngestionJob(spark, output_dir).backfill(files, order=FILE_ID)
