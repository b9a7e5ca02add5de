"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Shuffling one row per (shingle, document) pair would move many times the corpus size and cause skew
on common shingles. Instead, distinct texts are hash-partitioned into blocks. Each block
pre-aggregates its shingle counts and sends them as packed arrays to hash-range buckets, and each
bucket returns the global counts in the same order. All partitioning is keyed by content, so task
retries produce the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from gridmart.llm.batches import lengths_to_offsets, pack, distribute_package, unpack
from gridmart.llm.weighted_minhash import splitmix64_finalize

MAX_CACHED_DIGESTS = 100_000

_COUNT_DTYPE = np.dtype("<f4")


@dataclass(frozen=True)
class WeightingConfig:
    """Settings for converting a text to a weighted set of shingles.

    Attributes:
        shingle_words: Lower-cased words per shingle. A shorter text forms a single shingle.
        rare_share: IDF smoothing factor. Shingles found in less than about this fraction of the
            texts get similar weights. Without it, near duplicates would down-weight their shared
            shingles relative to their edits.
        block_bytes: Target bytes of text per block. Bounds task memory and does not affect results.
    """

    shingle_words: int = 5
    rare_share: float = 0.001
    block_bytes: int = 6 << 20

    def idf(self, doc_freqs: np.ndarray, n_texts: int) -> np.ndarray:
        """Return the smoothed IDF of shingles that occur in ``doc_freqs`` distinct texts."""
        smoothing = 1 + self.rare_share * n_texts
        return 1 + np.log((n_texts + smoothing) / (doc_freqs + smoothing))


class ShingleVector(NamedTuple):
    """The shingles a text shares with other texts, plus the total weight of those unique to it."""

    digest: str
    shingles: np.ndarray
    weights: np.ndarray
    private_weight: float
    mean_idf: float


def map_shingle_vectors(
    texts: DataFrame,
    n_texts: int,
    n_bytes: int,
    weighting: WeightingConfig,
    map_fn: Callable[[Iterator[ShingleVector]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each block of vectors, with exactly one vector per distinct text.

    Args:
        texts: DataFrame with ``text`` and ``digest`` columns. May contain duplicates.
        n_texts: The number of distinct texts.
        n_bytes: The total size of the distinct texts.
    """
    spark = texts.sparkSession
    distribute_package(spark)
    n_blocks = max(
        n_bytes // weighting.block_bytes + 1, spark.sparkContext.defaultParallelism
    )
    blocks = (
        texts.mapInArrow(_compress_distinct, "digest string, text binary")
        .withColumn("block", pmod(xxhash64("digest"), lit(n_blocks)))
        .repartition("block")
    )
    count_block = partial(_count_block_frequencies, weighting, n_blocks)
    totals_df = (
        blocks.groupBy("block")
        .applyInArrow(
            lambda block: count_block(block),
            "bucket long, asker long, shingles binary, n binary",
        )
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_frequencies, "bucket long, asker long, n binary")
    )

    def map_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        return map_fn(_compute_block_weights(weighting, n_texts, block, totals))

    return (
        blocks.groupBy("block")
        .cogroup(totals_df.groupBy("asker"))
        .applyInArrow(map_block, schema)
    )


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Return the 64-bit hash of each shingle of ``width`` lower-cased words."""
    words = text.lower().encode().split() or [b""]
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - width + 1, 1)
    shingles = hashes[:n_shingles].copy()
    for offset in range(1, min(width, len(words))):
        shingles = splitmix64_finalize(shingles) + hashes[offset : offset + n_shingles]
    return shingles


def _compress_distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts, with best-effort deduplication per task so duplicates do not skew a block."""
    compress = zstandard.ZstdCompressor(level=1).compress
    seen = set()
    for batch in batches:
        digests, texts = [], []
        if len(seen) > MAX_CACHED_DIGESTS:
            seen.clear()
        for digest, text in zip(batch["digest"].to_pylist(), batch["text"]):
            if digest not in seen:
                seen.add(digest)
                digests.append(digest)
                texts.append(compress(text.as_buffer()))
        columns = {
            "digest": pa.array(digests, pa.string()),
            "text": pa.array(texts, pa.binary()),
        }
        yield pa.record_batch(columns)


def _term_counts(
    block: pa.Table, width: int
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct shingles and their term frequencies, keyed by digest."""
    decompress = zstandard.ZstdDecompressor().decompress
    texts = dict(zip(block["digest"].to_pylist(), block["text"].to_pylist()))
    return {
        digest: np.unique(
            shingle_hashes(decompress(text).decode(), width), return_counts=True
        )
        for digest, text in texts.items()
    }


def _count_block_frequencies(
    weighting: WeightingConfig, n_buckets: int, block: pa.Table
) -> pa.Table:
    terms = _term_counts(block, weighting.shingle_words).values()
    shingles, doc_freqs = np.unique(
        np.concatenate([hashes for hashes, _ in terms]), return_counts=True
    )
    # Buckets are contiguous hash ranges, so their totals align with these shingles in bucket order.
    buckets = ((shingles >> 32) * n_buckets >> 32).astype(np.int64)
    offsets = np.flatnonzero(np.diff(buckets, prepend=-1, append=n_buckets))
    return pa.table(
        {
            "bucket": buckets[offsets[:-1]],
            "asker": pa.repeat(block["block"][0], len(offsets) - 1),
            "shingles": pack(shingles, offsets),
            "n": pack(doc_freqs.astype(_COUNT_DTYPE), offsets),
        }
    )


def _sum_bucket_frequencies(questions: pa.Table) -> pa.Table:
    shingles, offsets = unpack(questions["shingles"], np.uint64)
    inverse = np.unique(shingles, return_inverse=True)[1]
    totals = np.bincount(inverse, unpack(questions["n"], _COUNT_DTYPE)[0]).astype(
        _COUNT_DTYPE
    )
    return questions.select(["bucket", "asker"]).append_column(
        "n", pack(totals[inverse], offsets)
    )


def _compute_block_weights(
    weighting: WeightingConfig, n_texts: int, block: pa.Table, totals: pa.Table
) -> Iterator[ShingleVector]:
    terms = _term_counts(block, weighting.shingle_words)
    inverse = np.unique(
        np.concatenate([hashes for hashes, _ in terms.values()]), return_inverse=True
    )[1]
    all_doc_freqs = unpack(totals.sort_by("bucket")["n"], _COUNT_DTYPE)[0][inverse]
    bounds = pairwise(lengths_to_offsets([len(hashes) for hashes, _ in terms.values()]))
    for (digest, (shingles, counts)), (start, stop) in zip(terms.items(), bounds):
        doc_freqs = all_doc_freqs[start:stop].astype(np.float64)
        weights = counts * weighting.idf(doc_freqs, n_texts)
        is_shared = doc_freqs > 1
        private_weight = weights[~is_shared].sum()
        mean_idf = weights.sum() / counts.sum()
        yield ShingleVector(
            digest, shingles[is_shared], weights[is_shared], private_weight, mean_idf
        )
