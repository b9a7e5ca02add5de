"""Bottom-k sketches of word shingles: compact fingerprints that can be merged and compared.

A sketch holds the k smallest distinct 64-bit hashes of a set in ascending order. This is a uniform
sample that is consistent across sets, so it supports estimates of Jaccard similarity and
containment (Broder, 1997) and of cardinality (Bar-Yossef et al., 2002). Results are exact for sets
with fewer than k members. Only built-in Spark functions are used.

A null sketch is treated as empty. Sketches must be used with the same k they were built with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gridmart.llm.corpus import text_or_empty
from gridmart.llm.expressions import index_range, let, split_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
SHINGLES_PER_CHUNK = 4096

_SIGN_BIT = -(1 << 63)


def compute_sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of all lowercased ``shingle_size``-word shingles in a text.

    A text with fewer words yields a single shingle; null or blank text yields none. Long texts are
    sketched in chunks, which are then merged.
    """

    def sketch_words(words: Column) -> Column:
        n_shingles = greatest(
            size(words) - shingle_size + 1, least(size(words), lit(1))
        )

        def merge_chunk(acc: Column, offset: Column) -> Column:
            starts = sequence(
                offset, least(offset + SHINGLES_PER_CHUNK, n_shingles) - 1
            )
            hashes = transform(
                starts,
                lambda i: xxhash64(*(get(words, i + n) for n in range(shingle_size))),
            )
            return merge(acc, hashes, k)

        return aggregate(
            index_range(lit(0), n_shingles, SHINGLES_PER_CHUNK),
            _empty_sketch(),
            merge_chunk,
        )

    return let(split_words(lower(text_or_empty(text))), sketch_words)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of their union."""
    return F.slice(
        sort_array(array_union(_sketch_or_empty(left), _sketch_or_empty(right))), 1, k
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sets, returning 1 if both are empty."""

    def intersection_ratio(union: Column) -> Column:
        return _overlap_ratio(
            union, array_intersect(_sketch_or_empty(left), _sketch_or_empty(right))
        )

    return coalesce(let(merge(left, right, k), intersection_ratio), lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` contained in ``reference``; 1 if ``query`` is empty.

    A full sketch can only test membership up to its largest hash. Returns null if the reference set
    is so much larger that no query hash falls within that range.
    """
    query, reference = _sketch_or_empty(query), _sketch_or_empty(reference)
    max_hash = coalesce(get(reference, k - 1), lit(~_SIGN_BIT))
    hashes_in_range = let(
        max_hash, lambda limit: F.filter(query, lambda value: value <= limit)
    )
    return when(size(query) == 0, 1.0).otherwise(
        _overlap_ratio(hashes_in_range, reference)
    )


def estimate_distinct_count(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate cardinality from the fraction of the hash range covered by the k smallest hashes."""
    range_fraction = get(sketch, k - 1) / float(1 << 64) + 0.5
    return coalesce(
        try_divide(lit(k - 1), range_fraction), size(_sketch_or_empty(sketch))
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Serialize a sketch as 16 hexadecimal digits per hash, in ascending order."""
    digits = transform(
        sketch, lambda value: lpad(F.hex(value.bitwiseXOR(_SIGN_BIT)), 16, "0")
    )
    return concat_ws("", digits)


def sketch_from_hex(fingerprint: Column) -> Column:
    """Deserialize a sketch encoded by ``sketch_to_hex``."""
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(
        hex_hashes, lambda x: conv(x, 16, -10).cast("long").bitwiseXOR(_SIGN_BIT)
    )


def fingerprint_documents(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Add the ``sketch`` of each row's text and its estimated ``n_shingles``, without a shuffle.

    Identical texts get identical sketches; null or empty text gets an empty sketch. Rows are
    processed independently. Existing columns with these names are overwritten and all others are
    preserved. Empty input produces empty output.
    """
    sketched = docs.withColumn("sketch", compute_sketch(col("text"), k))
    return sketched.withColumn("n_shingles", estimate_distinct_count(col("sketch"), k))


def merge_sketches_by_key(
    sketches: DataFrame, key_cols: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the rows' sketches into one ``sketch`` per grouping key, such as a source.

    The rank limit is pushed below the shuffle, so each task emits at most k hashes per key.
    """
    hashes = sketches.select(
        struct(*key_cols).alias("key"), explode_outer("sketch").alias("hash")
    )
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    return (
        hashes.distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
        .groupBy("key")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )


def _empty_sketch() -> Column:
    return array().cast("array<bigint>")


def _sketch_or_empty(sketch: Column) -> Column:
    return coalesce(sketch, _empty_sketch())


def _overlap_ratio(sample: Column, reference: Column) -> Column:
    return try_divide(size(array_intersect(sample, reference)), size(sample))
