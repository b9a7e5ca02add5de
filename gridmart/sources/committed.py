"""Parquet tables with atomic commits.

Overwriting a folder deletes the old data before the new data exists, and a failed append leaves
partial output. To avoid both, each write goes to a new numbered subfolder and is committed once
Spark adds the ``_SUCCESS`` marker. Data is never deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from itertools import islice
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from gridmart.operators.columns import column_named
from gridmart.operators.joins import prefilter_by_keys, union_all, filter_by_key_ranges
from gridmart.sources import filesystem
from gridmart.sources.tables import create_empty_df


class _CommittedTable:
    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def committed(self) -> dict[int, str]:
        """Return a mapping of commit id to folder, in ascending order."""
        return dict(sorted(self._newest_first()))

    def newest(self) -> int | None:
        """Return the latest commit id, or None if there are no commits."""
        return next((commit_id for commit_id, _ in self._newest_first()), None)

    def next_number(self) -> int:
        """Return the next commit id, starting at 1 for a new table."""
        return (self.newest() or 0) + 1

    def is_committed(self, commit_id: int) -> bool:
        """Return whether the write with this id has been committed."""
        return bool(
            filesystem.glob(self.spark, self.folder, f"{commit_id:06d}-*/_SUCCESS")
        )

    def _newest_first(self) -> Iterator[tuple[int, str]]:
        """Yield each commit's id and folder, newest first, checking ``_SUCCESS`` markers lazily."""
        folders = filesystem.glob(self.spark, self.folder, "[0-9]*-*")
        writes = ((int(basename(path).split("-")[0]), path) for path in folders)
        for commit_id, path in sorted(writes, reverse=True):
            if filesystem.exists(self.spark, f"{path}/_SUCCESS"):
                yield commit_id, path

    def _new_folder(self, commit_id: int | None) -> str | None:
        """Return a new path for ``commit_id``, or None if it is already committed (a replay)."""
        if commit_id is None:
            commit_id = self.next_number()
        elif self.is_committed(commit_id):
            return None
        return f"{self.folder}/{commit_id:06d}-{uuid.uuid4().hex[:12]}"

    def _save(self, df: DataFrame, folder: str, *partition_by: str) -> None:
        columns = map(column_named, dict.fromkeys([*self.schema.names, *partition_by]))
        writer = df.select(*columns).write.mode("append").partitionBy(*partition_by)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)

    def _load(self, folders: Collection[str], **options: str) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).options(**options)
        return reader.parquet(*map(filesystem.literal, folders))


class VersionedTable(_CommittedTable):
    """A table where each write is a full snapshot. Earlier versions remain readable."""

    def read(self, version: int | None = None) -> DataFrame:
        """Read ``version``, defaulting to the latest (an empty DataFrame for a new table)."""
        if version is not None:
            return self._load([self.committed()[version]])
        return self._load([path for _, path in islice(self._newest_first(), 1)])

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` unless ``version`` already exists. ``df`` may be derived from this table."""
        if folder := self._new_folder(version):
            self._save(df, folder)


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the next version of the table in ``folder`` and read it back."""
    table = VersionedTable(df.sparkSession, folder, df.schema)
    table.write(df)
    return table.read()


class BatchedTable(_CommittedTable):
    """A table built from atomically appended batches."""

    _RESTART_MARK = "_REPLACES_EARLIER"

    def batches(self) -> dict[int, str]:
        """Return the active batch folders by id: the last full overwrite and all later batches."""
        active_batches = []
        for batch_id, path in self._newest_first():
            active_batches.append((batch_id, path))
            if filesystem.exists(self.spark, f"{path}/{self._RESTART_MARK}"):
                break
        return dict(sorted(active_batches))

    def read(self, only: Collection[int] | None = None) -> DataFrame:
        """Read the active batches, optionally restricted to the batch ids in ``only``."""
        paths = [
            path
            for batch_id, path in self.batches().items()
            if only is None or batch_id in only
        ]
        return self._load(paths, recursiveFileLookup="true")

    def append(
        self, df: DataFrame, batch_id: int | None = None, subfolders: Sequence[str] = ()
    ) -> None:
        """Append ``df`` unless ``batch_id`` is already committed.

        ``subfolders`` lists extra columns of ``df`` that are used only to partition the output.
        """
        if folder := self._new_folder(batch_id):
            self._save(df, folder, *subfolders)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df`` unless ``batch_id`` is already committed."""
        if folder := self._new_folder(batch_id):
            filesystem.write_text(self.spark, f"{folder}/{self._RESTART_MARK}", "")
            self._save(df, folder)


class UpsertedTable(BatchedTable):
    """A merge-on-read table with one row per key, where each batch stores only changed rows.

    The current version of a key is the one that ranks highest by ``order``. Every ``compact_every``
    batches, the incoming batch is compacted with the current rows and supersedes earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: str,
        order: Sequence[str],
        compact_every: int = 100,
    ):
        super().__init__(spark, folder, schema)
        self.key = key
        self.order = order
        self.compact_every = compact_every

    def current(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key. ``matching`` prunes the scan, but extra keys may remain."""
        versions = self.read()
        if matching is not None and self.batches():
            versions = filter_by_key_ranges(versions, matching, self.key)
            versions = prefilter_by_keys(versions, matching, self.key)
        return self._latest(versions)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` by key unless ``batch_id`` is already committed."""
        if len(self.batches()) < self.compact_every:
            self.append(df.sortWithinPartitions(self.key), batch_id)
        else:
            versions = self.read().unionByName(df.select(*self.schema.names))
            self.replace(self._latest(versions).orderBy(self.key), batch_id)

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_row = F.max(
            struct(*dict.fromkeys([*self.order, *self.schema.names]))
        ).alias("row")
        return (
            versions.groupBy(self.key)
            .agg(latest_row)
            .select("row.*")
            .select(*self.schema.names)
        )


class PartitionedTable(_CommittedTable):
    """A table where each commit overwrites selected partitions without rewriting the others.

    Partition values must be strings that need no escaping in a folder name. Files are sorted by
    the ``sort_by`` columns to enable data skipping.
    """

    _KEPT_LIST = "_kept_partitions.json"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition_column: str,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, folder, schema)
        self.column = partition_column
        self.sort_by = sort_by

    def partitions(self) -> dict[str, str]:
        """Map each partition value to the subfolder of the commit that last wrote it."""
        latest_path = next((path for _, path in self._newest_first()), None)
        if not latest_path:
            return {}
        unchanged = json.loads(
            filesystem.read_text(self.spark, f"{latest_path}/{self._KEPT_LIST}")
        )
        new_paths = filesystem.glob(self.spark, latest_path, f"{self.column}=*")
        return unchanged | {
            basename(path).partition("=")[2]: basename(latest_path)
            for path in new_paths
        }

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally restricted to the partition values in ``only``."""
        paths_by_commit = defaultdict(list)
        for value, commit_dir in self.partitions().items():
            if only is None or value in only:
                base_path = f"{self.folder}/{commit_dir}"
                paths_by_commit[base_path].append(f"{base_path}/{self.column}={value}")
        dfs = [
            self._load(paths, basePath=base_path)
            for base_path, paths in paths_by_commit.items()
        ]
        return union_all([self._load([]), *dfs])

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        retained_df: DataFrame | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, dropping any partition that receives no rows.

        ``retained_df`` holds existing rows to keep. They were read from those partitions, so they
        need no shuffle.
        """
        unchanged = {
            value: commit_dir
            for value, commit_dir in self.partitions().items()
            if value not in partitions
        }
        folder = self._new_folder(None)
        filesystem.write_text(
            self.spark, f"{folder}/{self._KEPT_LIST}", json.dumps(unchanged)
        )
        # Rebalance to avoid small files while still splitting oversized partitions.
        df = df.hint("rebalance", self.column)
        df = df if retained_df is None else df.unionByName(retained_df)
        self._save(
            df.sortWithinPartitions(self.column, *self.sort_by), folder, self.column
        )
