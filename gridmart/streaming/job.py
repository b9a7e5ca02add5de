"""Common streaming job support: checkpointing, restart recovery and backfill from a stored feed."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, size
from pyspark.sql.streaming import StreamingQuery

from gridmart.functions.constants import typed_literal
from gridmart.functions.keys import zero_pad
from gridmart.operators.joins import estimate_size_bytes
from gridmart.schema import POSITION
from gridmart.sources import filesystem
from gridmart.sources.committed import BatchedTable
from gridmart.workspace import resolve_job_folder

MIN_BACKFILL_BATCHES = 3
MAX_BACKFILL_BATCHES = 1000
BACKFILL_BYTES_PER_CORE = 64 * 2**20

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamJob(ABC):
    """Base class for streaming jobs that resume from a checkpoint and tables in one directory.

    After a restart, Spark replays the last batch with the same batch ID. Each table is written by
    batch ID and skips IDs it has already committed, which gives exactly-once output.
    """

    # Whether streaming state grows with the input and should be stored on disk, not on the heap.
    has_large_state = False

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_job_folder(spark, folder)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of new or updated rows from the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start a query on ``stream``. Without a trigger, process all available data and stop."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**(trigger or {"availableNow": True}))
        )
        with _use_rocksdb_state_store(stream.sparkSession, self.has_large_state):
            return writer.start()

    def backfill(
        self,
        source_df: DataFrame,
        order: str = POSITION,
        batch_bytes: int | None = None,
    ) -> DataFrame:
        """Stream a stored table through the job's inbox by ``order`` and return the ``result``.

        The table is split into batches once, and the query restarts from its checkpoint for each
        batch, like a scheduled job. Calling this method again resumes an interrupted backfill.
        Each batch holds about ``batch_bytes`` of input, by default one task's worth per core.
        """
        inbox = f"{self.folder}/inbox"
        staging_table = BatchedTable(
            self.spark, f"{self.folder}/backfill", source_df.schema
        )
        if not staging_table.committed():
            parallelism = self.spark.sparkContext.defaultParallelism
            batch_bytes = batch_bytes or parallelism * BACKFILL_BYTES_PER_CORE
            n_batches = min(
                estimate_size_bytes(source_df) // batch_bytes, MAX_BACKFILL_BATCHES
            )
            n_batches = max(n_batches, MIN_BACKFILL_BATCHES)
            bucketed_df = source_df.withColumn(
                "batch", _range_bucket(source_df, order, n_batches)
            )
            staging_table.append(bucketed_df, subfolders=["batch"])
        (staging_dir,) = staging_table.committed().values()
        reader = self.spark.readStream.schema(source_df.schema).option(
            "recursiveFileLookup", True
        )
        if filesystem.exists(self.spark, inbox):
            self.start(reader.parquet(filesystem.literal(inbox))).awaitTermination()
        for batch_dir in filesystem.glob(self.spark, staging_dir, "batch=*"):
            filesystem.move(self.spark, batch_dir, f"{inbox}/{basename(batch_dir)}")
            self.start(reader.parquet(filesystem.literal(inbox))).awaitTermination()
        return self.result()


def force_state_commit(batch_df: DataFrame) -> None:
    """Evaluate an already written batch, since Spark only commits state for batches it computes."""
    batch_df.write.format("noop").mode("append").save()


def _range_bucket(df: DataFrame, order: str, n_buckets: int) -> Column:
    """Map each non-null ``order`` value to one of ``n_buckets`` ranges of similar row count."""
    quantiles = [i / n_buckets for i in range(1, n_buckets)]
    (bounds,) = df.agg(percentile_approx(order, quantiles, 30 * n_buckets)).first()
    exceeded_bounds = F.filter(
        typed_literal(bounds or [], "array<bigint>"), lambda bound: col(order) > bound
    )
    return zero_pad(size(exceeded_bounds), len(str(n_buckets)))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession, wanted: bool) -> Iterator[None]:
    """Temporarily enable the RocksDB state store if ``wanted`` and no provider is configured."""
    should_enable = wanted and spark.conf.get(_STATE_STORE_SETTING, None) is None
    if should_enable:
        spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        if should_enable:
            spark.conf.unset(_STATE_STORE_SETTING)
