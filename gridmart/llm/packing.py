"""Pack tokenized documents into as few fixed-length training sequences as possible.

Spark builds a histogram of chunk lengths, ``packing_plan`` turns it into packing patterns, and
Spark assigns the n-th chunk of each length to the n-th slot of that length in the plan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from gridmart.llm.batches import map_slices, lengths_to_offsets, pack, unpack
from gridmart.llm.corpus import select_id_and_text
from gridmart.llm.packing_plan import MAX_CAPACITY, PackingPlan, plan_sequences
from gridmart.llm.tokenizing import TOKEN_ID_DTYPE, TokenizerFile, encode_with_eos
from gridmart.workspace import materialize

MAX_SEQUENCE_LENGTH = 2048


def chunk_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    eos_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, the zero-based chunk index ``piece``, the chunk's ``start`` in the document,
    its ``length`` and its packed ``ids``. Every chunk but a document's first fills a sequence. Null
    text is treated as empty and yields one chunk containing only the EOS token. Rows with a null or
    duplicate ``doc_id`` are chunked normally, other columns are ignored, and empty input produces
    empty output.
    """

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = unpack(
            encode_with_eos(batch["text"], tokenizer, eos_id), TOKEN_ID_DTYPE
        )
        n_chunks = -(-np.diff(offsets) // capacity)
        doc_index = np.repeat(np.arange(len(batch)), n_chunks)
        chunk_index = (
            np.arange(len(doc_index)) - lengths_to_offsets(n_chunks)[doc_index]
        )
        chunk_offsets = np.append(
            0,
            offsets[doc_index + 1] - (n_chunks[doc_index] - 1 - chunk_index) * capacity,
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": chunk_index.astype(np.int32),
                "start": chunk_offsets[:-1] - offsets[doc_index],
                "length": np.diff(chunk_offsets),
                "ids": pack(ids, chunk_offsets),
            }
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_slices(select_id_and_text(docs), "text", chunk_batch, schema)


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` within it, both zero-based and without gaps.

    ``chunks`` must have a ``length`` between 1 and ``capacity``. Input columns are preserved, but
    any existing ``sequence_id`` or ``offset`` is replaced. Duplicate rows get different slots.
    """
    if not 0 < capacity <= MAX_CAPACITY:
        raise ValueError(f"A sequence holds 1 to {MAX_CAPACITY} tokens, not {capacity}")
    # Materialize the ids so that retried tasks see the same order, even among duplicate rows.
    id_cols = {"shard": spark_partition_id(), "serial": monotonically_increasing_id()}
    indexed = chunks.select(struct("*").alias("row"), "length").withColumns(id_cols)
    materialized = materialize(indexed, compression="zstd")
    counts = materialize(materialized.groupBy("length", "shard").count())
    placement = _lookup_placement(
        plan_sequences(_build_histogram(counts, capacity)), col("length"), col("rank")
    )

    # Rank within each shard to avoid skew, even if a third of the chunks have the same length.
    cumulative_window = Window.partitionBy("length").orderBy("shard")
    shard_offsets = counts.withColumn(
        "earlier", F.sum("count").over(cumulative_window) - col("count")
    )
    shard_window = Window.partitionBy("length", "shard").orderBy("serial")
    ranked = materialized.join(shard_offsets, ["length", "shard"]).withColumn(
        "rank", col("earlier") + row_number().over(shard_window) - 1
    )
    passthrough_cols = [
        name for name in chunks.columns if name.lower() not in ("sequence_id", "offset")
    ]
    assigned = ranked.withColumn("place", placement)
    return assigned.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), "place.*"
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return each sequence's packed ``ids`` with the ``doc_ids`` and ``lengths`` of its chunks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _build_histogram(counts: DataFrame, capacity: int) -> np.ndarray:
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for index, total in counts.groupBy(length).sum("count").collect():
        histogram[index] = total
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _lookup_placement(plan: PackingPlan, length: Column, rank: Column) -> Column:
    """Return a chunk's sequence id and offset, given its rank among chunks of the same length.

    A run is one slot of one pattern across all the consecutive sequences that repeat the pattern.
    """
    runs, first_sequence_id = [], 0
    for lengths, repeats in plan:
        runs += [
            (n, first_sequence_id, offset, repeats)
            for n, offset in zip(lengths, lengths_to_offsets(lengths))
        ]
        first_sequence_id += repeats
    chunk_lengths, sequence_ids, offsets, run_sizes = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    run_starts = lengths_to_offsets(run_sizes)

    @arrow_udf("sequence_id bigint, offset bigint")
    def find_slot(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        position = (
            run_starts[np.searchsorted(chunk_lengths, lengths.to_numpy())]
            + ranks.to_numpy()
        )
        run_index = np.searchsorted(run_starts, position, side="right") - 1
        arrays = [
            sequence_ids[run_index] + position - run_starts[run_index],
            offsets[run_index],
        ]
        return pa.StructArray.from_arrays(arrays, ["sequence_id", "offset"])

    return find_slot(length, rank)
