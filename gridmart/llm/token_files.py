"""Store a tokenized corpus as one stream of ids in ``doc_id`` order, compressed with static rANS.

The output folder contains ``blocks/``, where each Parquet row is an independent rANS block of whole
documents, and ``manifest.json``, which holds the shared frequency table and each shard's offset in
the stream. The manifest is written last, so a folder without one is incomplete. Parquet is only the
container format: it lets Spark commit, split and skip blocks on any file system.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, spark_partition_id, xxhash64

from gridmart.functions.constants import typed_literal
from gridmart.llm.batches import (
    bounded_slices,
    map_slices,
    lengths_to_offsets,
    pack,
    distribute_package,
    unpack,
)
from gridmart.llm.corpus import select_id_and_text
from gridmart.llm.rans import Checkpoint, FrequencyTable, scaled_frequencies
from gridmart.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    TokenizerFile,
    encode_with_eos,
    token_id_upper_bound,
)
from gridmart.sources.filesystem import literal, read_text, write_text
from gridmart.workspace import materialize

FORMAT = "interleaved-rans/1"
BLOCK_TOKENS = 1 << 20
ROW_GROUP_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}
BLOCK_SCHEMA = (
    "start_in_shard bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "words binary, "
    "checkpoints array<struct<first_word: bigint, states: binary, n_tokens: bigint, crc32: bigint>>"
)

_CHECKPOINT_TYPE = pa.struct(
    zip(Checkpoint._fields, (pa.int64(), pa.binary(), pa.int64(), pa.int64()))
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the stream to a new folder.

    Null text is treated as empty and produces only ``end_id``. Every row is written: a null
    ``doc_id`` sorts first, and rows with the same ``doc_id`` are adjacent in a deterministic order.
    A very long text produces a larger block with more checkpoints. Other columns are ignored, and
    empty input produces an empty stream. Fails if the folder already contains blocks.
    """
    vocab_size = max(token_id_upper_bound(tokenizer), end_id + 1)
    compact_dtype = np.min_scalar_type(vocab_size - 1)

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = unpack(
            encode_with_eos(batch["text"], tokenizer, end_id), TOKEN_ID_DTYPE
        )
        return batch.select(["doc_id"]).append_column(
            "ids", pack(ids.astype(compact_dtype), offsets)
        )

    tokens = map_slices(
        select_id_and_text(docs), "text", tokenize, "doc_id bigint, ids binary"
    )
    # These two sort keys are only tie-breakers; they spread a skewed doc_id across shards.
    tokens = tokens.withColumns(
        {"tie": xxhash64("ids"), "origin": spark_partition_id()}
    )
    tokens = materialize(tokens, compression="zstd")
    frequencies = scaled_frequencies(_count_ids(tokens, compact_dtype, vocab_size))
    (
        tokens.orderBy("doc_id", "tie", "origin")
        .select("doc_id", "ids")
        .mapInArrow(
            partial(_encode_shard, frequencies, compact_dtype, block_tokens),
            BLOCK_SCHEMA,
        )
        .withColumn("shard", spark_partition_id())
        .write.options(**ROW_GROUP_OPTIONS)
        .parquet(f"{folder}/blocks", compression="none")
    )
    manifest = {
        "format": FORMAT,
        "end_id": end_id,
        "shard_starts": _compute_shard_offsets(_read_blocks(docs.sparkSession, folder)),
        "frequencies": frequencies.tolist(),
    }
    write_text(docs.sparkSession, f"{folder}/manifest.json", json.dumps(manifest))


class TokenFileReader:
    """Reads the output of ``write_token_files``. A corrupt block fails the task that decodes it."""

    def __init__(self, spark: SparkSession, folder: str):
        manifest = json.loads(read_text(spark, f"{folder}/manifest.json"))
        if manifest["format"] != FORMAT:
            raise ValueError(f"{folder} is in the unknown format {manifest['format']}")
        distribute_package(spark)
        self.n_tokens = manifest["shard_starts"][-1]
        self._frequencies = np.array(manifest["frequencies"])
        shard_start = get(
            typed_literal(manifest["shard_starts"], "array<bigint>"), "shard"
        )
        self._blocks = _read_blocks(spark, folder).withColumn(
            "start", shard_start + col("start_in_shard")
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the stream and packed ``ids``."""
        decode = partial(_decode_documents, self._frequencies)
        return self._blocks.mapInArrow(
            decode, "doc_id bigint, start bigint, ids binary"
        )

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Read the token range ``[start, stop)`` as segments with ``start`` and ``ids`` columns.

        Decoding begins at the nearest checkpoint, not at the start of a block.
        """
        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        blocks = self._blocks.filter(overlaps).select("start", "words", "checkpoints")
        decode = partial(_decode_range, self._frequencies, start, stop)
        return blocks.mapInArrow(decode, "start bigint, ids binary")


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.schema(f"{BLOCK_SCHEMA}, shard int")
    return reader.parquet(f"{literal(folder)}/blocks")


def _count_ids(tokens: DataFrame, dtype: np.dtype, vocab_size: int) -> np.ndarray:
    """Count each token id across the corpus. Each task pre-aggregates to at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for rows in bounded_slices(batch["ids"]):
                counts += np.bincount(
                    unpack(batch["ids"][rows], dtype)[0], minlength=vocab_size
                )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    totals = np.zeros(vocab_size, np.int64)
    for token_id, total in partial_counts.groupBy("id").sum("n").collect():
        totals[token_id] = total
    return totals


def _compute_shard_offsets(blocks: DataFrame) -> list[int]:
    sizes = dict(blocks.groupBy("shard").sum("n_tokens").collect())
    n_shards = max(sizes, default=-1) + 1
    return lengths_to_offsets(
        [sizes.get(shard, 0) for shard in range(n_shards)]
    ).tolist()


def _encode_shard(
    frequencies: np.ndarray,
    dtype: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    codec, start = FrequencyTable(frequencies), 0
    for batch in batches:
        for rows in bounded_slices(batch["ids"], block_tokens * dtype.itemsize):
            ids, offsets = unpack(batch["ids"][rows], dtype)
            words, checkpoints = codec.encode(ids)
            yield pa.record_batch(
                {
                    "start_in_shard": [start],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.array(
                        [batch["doc_id"][rows].to_pylist()], pa.list_(pa.int64())
                    ),
                    "lengths": [np.diff(offsets)],
                    "words": [words],
                    "checkpoints": pa.array([checkpoints], pa.list_(_CHECKPOINT_TYPE)),
                }
            )
            start += len(ids)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            (block,) = batch.slice(row_index, 1).to_pylist()
            yield block | {
                "checkpoints": [Checkpoint(**fields) for fields in block["checkpoints"]]
            }


def _decode_documents(
    frequencies: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = FrequencyTable(frequencies)
    for block in _iter_blocks(batches):
        segments = [
            codec.decode(block["words"], checkpoint)
            for checkpoint in block["checkpoints"]
        ]
        offsets = lengths_to_offsets(block["lengths"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": block["start"] + offsets[:-1],
                "ids": pack(np.concatenate(segments), offsets),
            }
        )


def _decode_range(
    frequencies: np.ndarray, start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = FrequencyTable(frequencies)
    for block in _iter_blocks(batches):
        offset = block["start"]
        for checkpoint in block["checkpoints"]:
            slice_start = max(start - offset, 0)
            slice_stop = min(stop - offset, checkpoint.n_tokens)
            if slice_start < slice_stop:
                ids = codec.decode(block["words"], checkpoint)[slice_start:slice_stop]
                yield pa.record_batch(
                    {"start": [offset + slice_start], "ids": [ids.tobytes()]}
                )
            offset += checkpoint.n_tokens
