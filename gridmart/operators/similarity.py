"""Exact edit-distance matching without all-pairs comparison within a block.

Two strings within k edits become equal after deleting up to k characters from each, so candidate
pairs can be found with an equi-join on these deletion variants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

# The variant count grows polynomially with length, so longer strings are matched by segments.
LONGEST_BY_DELETION = 40


def _generate_deletion_variants(
    df: DataFrame, text: str, max_deletions: int
) -> DataFrame:
    """Generate every ``variant`` of ``text`` with up to ``max_deletions`` characters deleted.

    Deletion positions are stored in descending order as ``cut_0``, ``cut_1`` and so on. Position 0
    means no deletion.
    """
    variants = df.withColumn("variant", col(text))
    max_position = F.length(text)
    for step in range(max_deletions):
        position = col(f"cut_{step}")
        shortened = when(position > 0, overlay("variant", lit(""), position, 1))
        variants = variants.withColumn(
            f"cut_{step}", explode(sequence(lit(0), max_position))
        )
        variants = variants.withColumn("variant", shortened.otherwise(col("variant")))
        max_position = greatest(position - 1, lit(0))
    return variants


def _repartition_for_explode(df: DataFrame, text: str) -> DataFrame:
    """Repartition before an explode, since AQE would size tasks for the smaller input."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), text
    )


def build_single_edit_edges(
    nodes: DataFrame, block_cols: Sequence[str], text: str
) -> DataFrame:
    """Build edges that connect exactly the nodes reachable through single edits within a block.

    Strings that differ at the same position all link to the minimum node rather than to each other,
    so there is at most one edge per character.

    Args:
        nodes: One row per distinct block and text, identified by ``node``.
    """
    node, position = col("node"), col("cut_0")
    # Represent each variant by two 64-bit hashes to keep the shuffle size linear in string length.
    hashes = {
        f"hash_{seed}": xxhash64(lit(seed), *block_cols, "variant") for seed in range(2)
    }
    variants = _generate_deletion_variants(
        _repartition_for_explode(nodes, text), text, 1
    ).withColumns(hashes)
    variant_window = Window.partitionBy(*hashes).orderBy(position)
    deletion_match = F.max(when(position == 0, node)).over(variant_window)
    substitution_match = F.min(node).over(variant_window.rangeBetween(0, 0))
    edges = variants.select(
        node, coalesce(deletion_match, substitution_match).alias("other")
    )
    return edges.filter(node != col("other"))


def find_nearest_matches(
    probes: DataFrame,
    targets: DataFrame,
    block_cols: Sequence[str],
    text: str,
    max_edits: int,
) -> DataFrame:
    """Find each probe's ``nearest`` target in the same block and its edit ``distance``.

    Probes with no target within ``max_edits`` are omitted, and ties go to the target that sorts
    first. Both DataFrames must contain distinct, non-null combinations of block and text.
    """
    probes = _repartition_for_explode(probes.select(*block_cols, text), text)
    targets = _repartition_for_explode(
        targets.select(*block_cols, col(text).alias("nearest")), "nearest"
    )
    is_short = F.length("nearest") <= LONGEST_BY_DELETION
    index = _build_deletion_index(
        targets.filter(is_short), block_cols, max_edits
    ).unionByName(_build_segment_index(targets.filter(~is_short), max_edits))
    distance = levenshtein(text, "nearest", max_edits)
    best_match = F.min(struct("distance", "nearest"))
    return (
        _build_probe_signatures(probes, text, max_edits)
        # Force a sort-merge join: the optimizer underestimates the index and might broadcast it.
        .join(index.hint("merge"), [*block_cols, "signature"])
        .withColumn("distance", distance)
        .filter(col("distance") >= 0)
        .groupBy(*block_cols, text)
        .agg(
            best_match["nearest"].alias("nearest"),
            best_match["distance"].alias("distance"),
        )
    )


def _build_deletion_index(
    targets: DataFrame, block_cols: Sequence[str], max_edits: int
) -> DataFrame:
    """Index the targets by the hashes of their deletion variants.

    Targets that differ only at the deleted positions are equidistant, so only the minimum is kept.
    """
    position_cols = [f"cut_{step}" for step in range(max_edits)]
    return (
        _generate_deletion_variants(targets, "nearest", max_edits)
        .groupBy(*block_cols, xxhash64("variant").alias("signature"), *position_cols)
        .agg(F.min("nearest").alias("nearest"))
        .drop(*position_cols)
    )


def _segment_signatures(
    text: str, length: Column, shift: Column, max_edits: int
) -> Column:
    """Generate a signature for each of ``max_edits + 1`` segments of a string of ``length``.

    By the pigeonhole principle, ``max_edits`` edits leave at least one segment unchanged.
    """
    n_segments = max_edits + 1
    width = floor(length / n_segments).cast("int")
    segments = [substr(text, width * n + shift + 1, width) for n in range(n_segments)]
    hashes = [xxhash64(length, lit(n), segment) for n, segment in enumerate(segments)]
    return explode(array(*hashes)).alias("signature")


def _build_segment_index(targets: DataFrame, max_edits: int) -> DataFrame:
    signatures = _segment_signatures("nearest", F.length("nearest"), lit(0), max_edits)
    return targets.select("*", signatures)


def _build_probe_signatures(probes: DataFrame, text: str, max_edits: int) -> DataFrame:
    length = F.length(text)
    short_variants = _generate_deletion_variants(
        probes.filter(length <= LONGEST_BY_DELETION + max_edits), text, max_edits
    )
    offsets = explode(sequence(lit(-max_edits), lit(max_edits)))
    long_probes = probes.filter(length > LONGEST_BY_DELETION - max_edits)
    long_probes = long_probes.withColumn("growth", offsets).withColumn("shift", offsets)
    segment_signatures = _segment_signatures(
        text, length + col("growth"), col("shift"), max_edits
    )
    return short_variants.select(
        *probes.columns, xxhash64("variant").alias("signature")
    ).unionByName(long_probes.select(*probes.columns, segment_signatures))
