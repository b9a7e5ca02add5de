"""Null-safe, skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    width_bucket,
    xxhash64,
)

from gridmart.workspace import checkpoint, materialize

MAX_BROADCAST_ROWS = 200_000
ROWS_PER_SALT = 10_000
MAX_SALTS_PER_KEY = 20_000
MAX_HOT_KEYS = 10_000
FILTER_WORDS = 1 << 20
KEY_RANGES = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    where: Column | None = None,
) -> DataFrame:
    """Join on null-safe equality, keeping the left keys. For hot keys, use ``lookup_join``."""
    right_aliases = {name: f"_other_{name}" for name in key}
    key_conditions = [col(name).eqNullSafe(col(right_aliases[name])) for name in key]
    conditions = key_conditions if where is None else [*key_conditions, where]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    *,
    spread_by: Sequence[Column | str],
    table_rows: int | None = None,
    key_source: DataFrame | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Left join ``facts`` to ``lookup_df`` on ``key``, using null-safe equality.

    A lookup table that is known to be small is broadcast. Otherwise hot keys are salted: their
    facts are distributed across several tasks and their lookup rows are replicated to each one.

    Args:
        spread_by: Fact columns that vary within a key. The salt is their hash rather than a random
            number, so a retried task sends each row to the same partition.
        table_rows: Row count of the lookup table, if its rows have a bounded width. If omitted, the
            optimizer's size estimate is compared with the session's broadcast threshold.
        key_source: A DataFrame with roughly the same keys as ``facts`` that is cheaper to count.
        where: An additional join condition on the columns of both sides.
    """
    if table_rows is not None and table_rows <= MAX_BROADCAST_ROWS:
        lookup_df = broadcast(lookup_df)
    elif not within_broadcast_limit(lookup_df):
        # Equal values of different types hash differently, so cast all keys to the facts' types.
        key_hash = xxhash64(
            *(col(name).try_cast(dict(facts.dtypes)[name]) for name in key)
        )
        hot_keys = _find_hot_keys(facts if key_source is None else key_source, key_hash)
        salt = pmod(xxhash64(*spread_by), "_salts")
        all_salts = explode(sequence(lit(0), col("_salts") - 1))
        facts = _with_salt(facts, hot_keys, key_hash, salt)
        lookup_df = _with_salt(lookup_df, hot_keys, key_hash, all_salts)
        key = [*key, "_salt"]
    return join_null_safe(facts, lookup_df, key, "left", where).drop("_salt")


def sparse_lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    *,
    spread_by: Sequence[Column | str],
    where: Column | None = None,
) -> DataFrame:
    """Run a ``lookup_join`` that few facts match, shuffling only the candidate matches.

    Both sides are read more than once, so they should be materialized or cheap to compute.
    """
    if within_broadcast_limit(lookup_df):
        return lookup_join(facts, lookup_df, key, spread_by=spread_by, where=where)
    candidates, unmatched = split_by_key_filter(facts, lookup_df, key[0])
    return union_all(
        [
            lookup_join(candidates, lookup_df, key, spread_by=spread_by, where=where),
            unmatched,
        ]
    )


def with_orphan_flag(
    df: DataFrame,
    parents: DataFrame,
    key: str,
    spread_by: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``is_orphan``, which is true if the row's ``key`` is non-null and not in ``parents``.

    If given, ``key_source`` must contain every key in ``df``. Orphan keys are then found from its
    key column alone, and few non-orphan rows are shuffled.
    """
    parent_keys = parents.select(key).distinct().withColumn("is_orphan", lit(False))
    # Raw rows can be exact duplicates that differ only in their source partition.
    salt_cols = [*spread_by, spark_partition_id()]
    if key_source is None or within_broadcast_limit(parent_keys):
        joined = lookup_join(df, parent_keys, [key], spread_by=salt_cols)
        return joined.withColumn(
            "is_orphan", coalesce("is_orphan", col(key).isNotNull())
        )
    orphan_keys = (
        key_source.select(key).dropna().distinct().join(parent_keys, key, "left_anti")
    )
    orphan_keys = materialize(orphan_keys).withColumn("is_orphan", lit(True))
    return sparse_lookup_join(df, orphan_keys, [key], spread_by=salt_cols).fillna(
        False, "is_orphan"
    )


def prefilter_by_keys(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the ``target`` rows that may match the batch; false positives are possible.

    The table is filtered during the scan, so a merge shuffles little more than the matching rows.
    This uses a Bloom filter of the batch's keys, with ``FILTER_WORDS`` 64-bit words of which only
    the non-zero ones are stored. That bounds the broadcast size regardless of the batch size.
    """
    return split_by_key_filter(target, batch, key)[0]


def split_by_key_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys_df`` and definite non-matches.

    See ``prefilter_by_keys`` for details of the Bloom filter.
    """
    key_hash = xxhash64(col(key).cast(df.schema[key].dataType))
    word_index = pmod(key_hash, lit(FILTER_WORDS)).alias("_word")
    shifts = (
        shiftrightunsigned(key_hash, 40 + 6 * n).cast("int") % 64 for n in range(3)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("bigint"), shift) for shift in shifts
    )
    key_mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    bloom_filter = keys_df.groupBy(word_index).agg(bit_or(key_mask).alias("_bits"))
    joined = df.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    might_match = col("_bits").isNotNull() & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return joined.filter(might_match).select(*df.columns), joined.filter(
        ~might_match
    ).select(*df.columns)


def filter_by_key_ranges(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``target`` to a few ranges that cover the batch's numeric keys.

    Range predicates enable data skipping on sorted files. A batch of new keys with a few
    corrections to old ones reads only the relevant pages, not all the history in between.
    """
    min_max_aggs = F.min(key), F.max(key)
    min_key, max_key = batch.agg(*min_max_aggs).first()
    if min_key is None:
        return target.limit(0)
    bucket = width_bucket(key, lit(min_key), lit(max_key), KEY_RANGES)
    ranges = batch.dropna(subset=key).groupBy(bucket).agg(*min_max_aggs).collect()
    predicates = (col(key).between(lower, upper) for _, lower, upper in ranges)
    return target.filter(reduce(lambda a, b: a | b, predicates))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the file size for file-backed tables."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def within_broadcast_limit(df: DataFrame) -> bool:
    """Compare the optimizer's size estimate with ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def _find_hot_keys(facts: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hashes and salt counts of the most frequent keys; other keys join unsalted.

    The limit makes the list safe to broadcast, and the checkpoint gives both sides the same list.
    """
    n_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS_PER_KEY))
    return checkpoint(
        facts.groupBy(key_hash.alias("_hash"))
        .count()
        .filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), "_hash")
        .limit(MAX_HOT_KEYS)
        .select("_hash", n_salts.alias("_salts"))
    )


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, key_hash: Column, salt: Column
) -> DataFrame:
    return (
        df.withColumn("_hash", key_hash)
        .join(broadcast(hot_keys), "_hash", "left")
        .fillna(1, "_salts")
        .select(*df.columns, salt.alias("_salt"))
    )
