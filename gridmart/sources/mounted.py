"""Distributed I/O for large numbers of small files on a file system mounted on all executors.

Spark lists input files on the driver and assigns only a few to each task, and its writer spawns a
process to set permissions on every local file and directory. Here, paths are stored in a column and
tasks open their files directly. Task functions are nested so executors need not import them.
"""

from __future__ import annotations

import os
import uuid
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from gridmart.sources import filesystem

SCHEME = "file:"
BYTES_PER_BATCH = 4 * 2**20


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if ``path`` is not on the local file system."""
    qualified_path = filesystem.qualify_path(spark, path)
    return (
        qualified_path.removeprefix(SCHEME)
        if qualified_path.startswith(SCHEME)
        else None
    )


def list_files(folders: DataFrame) -> DataFrame:
    """Expand each ``folder`` to one row per non-hidden file, adding ``path`` and ``length``."""

    def list_partition(batches):
        for batch in batches:
            row_indices, paths, lengths = [], [], []
            for row_index, folder in enumerate(batch["folder"].to_pylist()):
                for entry in os.scandir(folder) if os.path.isdir(folder) else ():
                    if entry.is_file() and not entry.name.startswith((".", "_")):
                        row_indices.append(row_index)
                        paths.append(entry.path)
                        lengths.append(entry.stat().st_size)
            file_batch = batch.take(pa.array(row_indices, pa.int64()))
            file_batch = file_batch.append_column("path", pa.array(paths, pa.string()))
            yield file_batch.append_column("length", pa.array(lengths, pa.int64()))

    return folders.mapInArrow(
        list_partition, f"{folders.schema.toDDL()}, path string, length bigint"
    )


def with_contents(files: DataFrame) -> DataFrame:
    """Add a ``conteudo`` column with each file's bytes to the output of ``list_files``."""

    def read_partition(batches):
        for batch in batches:
            contents, n_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                with open(path, "rb") as file:
                    contents.append(file.read())
                n_bytes += len(contents[-1])
                if n_bytes >= BYTES_PER_BATCH or end == len(batch):
                    chunk = batch.slice(end - len(contents), len(contents))
                    yield chunk.append_column(
                        "conteudo", pa.array(contents, pa.binary())
                    )
                    contents, n_bytes = [], 0

    return files.mapInArrow(read_partition, f"{files.schema.toDDL()}, conteudo binary")


def write_lines(lines: DataFrame, staging_dir: str) -> None:
    """Write each ``line`` to its ``path``. A file's lines must be contiguous in one partition.

    Each file is written to ``staging_dir`` and then renamed, so task retries are idempotent.
    """

    def iter_text_chunks(batches):
        for batch in batches:
            runs = pc.run_end_encode(batch["path"])
            grouped = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch["line"]
            )
            joined = pc.binary_join(grouped, pa.scalar("\n", batch["line"].type))
            yield from zip(runs.values.to_pylist(), joined)

    def write_partition(batches):
        os.makedirs(staging_dir, exist_ok=True)
        temp_path = f"{staging_dir}/.{uuid.uuid4().hex}"
        for path, chunks in groupby(iter_text_chunks(batches), itemgetter(0)):
            with open(temp_path, "wb") as file:
                for _, text in chunks:
                    file.writelines([text.as_buffer(), b"\n"])
            os.makedirs(os.path.dirname(path), exist_ok=True)
            os.replace(temp_path, path)
        yield from ()

    lines.select("path", "line").mapInArrow(write_partition, "path string").collect()


def move_folders(moves: DataFrame) -> None:
    """Move each ``folder`` to its ``new_path``, skipping any moved by an earlier task attempt."""

    def apply_moves(batches):
        for batch in batches:
            for folder, new_path in zip(
                batch["folder"].to_pylist(), batch["new_path"].to_pylist()
            ):
                os.makedirs(os.path.dirname(new_path), exist_ok=True)
                try:
                    os.rename(folder, new_path)
                except FileNotFoundError:
                    if not os.path.isdir(new_path):
                        raise
        yield from ()

    parallelism = moves.sparkSession.sparkContext.defaultParallelism
    moves.repartition(parallelism, "folder").mapInArrow(
        apply_moves, "path string"
    ).collect()
