"""Helpers for running NumPy and Arrow code on size-bounded batch slices inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from gridmart.sources.filesystem import write_bytes
from gridmart.workspace import resolve_job_folder

SLICE_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = "gridmart-sources.zip"
_distribution_lock = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, once per application.

    Skipped if the package was loaded from an archive, as ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    with _distribution_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        path = f"{resolve_job_folder(spark)}/{_ARCHIVE_NAME}"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)


def map_slices(
    df: DataFrame,
    payload_column: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to Arrow batch slices with about ``SLICE_BYTES`` in ``payload_column``."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch[payload_column]):
                yield func(batch[row_slice])
                # Arrow's pool would retain freed memory that the executor's other processes need.
                pa.default_memory_pool().release_unused()

    distribute_package(df.sparkSession)
    return df.mapInArrow(map_batches, schema)


def bounded_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a string or binary array into contiguous slices of about ``max_bytes``.

    A slice may exceed the limit, but by less than the size of its last value.
    """
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(values)])]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a flat ``dtype`` array and its row offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets_buf, data_buf = column.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a flat numeric array into a binary column, using ``offsets`` as row boundaries."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between consecutive offsets."""
    data, byte_offsets = unpack(parts, np.uint8)
    return pack(data, byte_offsets[offsets])
