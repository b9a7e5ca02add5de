"""Near-duplicate clustering with weighted MinHash LSH over TF-IDF shingles.

1. Exact duplicates are removed and each distinct text becomes a TF-IDF vector (``shingle_weights``).
2. Consistent weighted samples of the vector are hashed into LSH bands (``weighted_minhash``).
3. Texts connected through shared bands form a *candidate component*.
4. Within it, texts that share a band are linked if their exact weighted Jaccard similarity meets
   the threshold. A cluster is a connected component of those links.

Candidate pairs are never shuffled and bucket sizes are not capped. A candidate component too large
for one task is split into blocks (``slab``), each of which is first compared with the component's
``hub``, its most typical text. A text left unlinked to the hub (``loose``) is then compared only
with blocks containing a text it shares a band with. The cost therefore scales with the number of
candidates, even when a long chain of small buckets produces a very large component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from gridmart.llm.batches import unpack
from gridmart.llm.corpus import text_or_empty
from gridmart.llm.shingle_weights import (
    ShingleVector,
    WeightingConfig,
    map_shingle_vectors,
)
from gridmart.llm.weighted_minhash import band_keys, consistent_samples
from gridmart.operators.components import with_connected_components
from gridmart.operators.joins import lookup_join
from gridmart.workspace import materialize

_SIGNATURE_SCHEMA = (
    "node string, load long, bands array<long>, features binary, weights binary"
)
_SIGNATURE_COLUMNS = {
    "node": pa.string(),
    "load": pa.int64(),
    "bands": pa.list_(pa.int64()),
    "features": pa.binary(),
    "weights": pa.binary(),
}
_WEIGHT_DTYPE = np.dtype("<f4")
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold, LSH and blocking settings for near-duplicate detection.

    Attributes:
        threshold: Minimum weighted Jaccard similarity for two texts to be linked.
        n_bands, band_size: LSH banding parameters. The defaults miss one pair in 17,000 at a
            similarity of 0.8, and fewer than one in a million at 0.85 or above.
        slab_texts, slab_shingles: Average block size in texts and shingles. They bound a task's
            runtime and memory and do not affect results.
    """

    threshold: float = 0.8
    weighting: WeightingConfig = WeightingConfig()
    n_bands: int = 32
    band_size: int = 6
    slab_texts: int = 256
    slab_shingles: int = 1 << 19


def cluster_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the lowest ``doc_id`` in its cluster.

    Null text is treated as empty, and all texts without words form one cluster. Texts are never
    truncated. Clustering depends only on the text, so rows with a null or duplicate ``doc_id`` are
    clustered normally; ``class_id`` is null only if every id in the cluster is null. Other columns
    are ignored, and empty input produces empty output.
    """
    digests = _compute_digests(docs)
    joined = _join_representatives(
        digests, _select_representatives(docs, digests, rule)
    )
    return joined.select(
        "doc_id", coalesce("keeper.doc_id", "doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` (nulls last) in each cluster, with all its columns.

    Ties on both id and text are broken by the sort order of the rows serialized as JSON.
    """
    hashed = docs.select(
        struct("*").alias("row"), "doc_id", _text_digest().alias("digest")
    )
    joined = _join_representatives(
        hashed, _select_representatives(docs, _compute_digests(docs), rule)
    )
    same_id = col("keeper.doc_id").eqNullSafe(col("doc_id"))
    representatives = (
        joined.filter(same_id & (col("keeper.digest") == col("digest")))
        .groupBy("digest")
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return (
        joined.filter(col("keeper").isNull())
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _text_digest() -> Column:
    return substring(sha2(text_or_empty(), 256), 1, 32)


def _compute_digests(docs: DataFrame) -> DataFrame:
    n_bytes = octet_length(text_or_empty())
    return materialize(
        docs.select("doc_id", _text_digest().alias("digest"), n_bytes.alias("n_bytes"))
    )


def _join_representatives(df: DataFrame, representatives: DataFrame) -> DataFrame:
    salt_cols = ["doc_id", spark_partition_id()]
    return lookup_join(
        df,
        representatives,
        ["digest"],
        spread_by=salt_cols,
        table_rows=representatives.count(),
    )


def _select_representatives(
    docs: DataFrame, digests: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Map each ``digest`` in a multi-row cluster to its representative's id and digest (``keeper``)."""
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    distinct_texts = materialize(
        digests.groupBy("digest", "n_bytes").agg(
            F.min(sort_key).alias("keeper"), count("*").alias("n_rows")
        )
    )
    n_texts, n_bytes = distinct_texts.agg(count("*"), F.sum("n_bytes")).first()
    texts = docs.select(_text_digest().alias("digest"), text_or_empty().alias("text"))
    signatures = map_shingle_vectors(
        texts,
        n_texts,
        n_bytes or 0,
        rule.weighting,
        partial(_compute_signatures, rule),
        _SIGNATURE_SCHEMA,
    )
    components = _verified_components(materialize(signatures), rule)
    components = components.select(
        substring("node", -32, 32).alias("digest"), "component"
    )
    clustered = (
        distinct_texts.join(components, "digest", "left")
        .filter(col("component").isNotNull() | (col("n_rows") > 1))
        .withColumn("component", coalesce("component", "digest"))
    )
    clustered = materialize(clustered)
    representatives = clustered.groupBy("component").agg(
        F.min("keeper").alias("keeper")
    )
    members = lookup_join(
        clustered.drop("keeper"), representatives, ["component"], spread_by=["digest"]
    )
    return materialize(members.select("digest", "keeper"))


def _compute_signatures(
    rule: NearDuplicateConfig, vectors: Iterator[ShingleVector]
) -> pa.Table:
    """Compute LSH signatures, skipping texts with too little shared weight to meet the threshold.

    Shingles unique to a text never match, so they are merged into one trailing feature with their
    total weight. Neither optimization changes a similarity or the band collision probability.
    """
    signatures = []
    for vector in vectors:
        shared_weight = vector.weights.sum()
        if shared_weight < (rule.threshold - _ROUNDING_TOLERANCE) * (
            shared_weight + vector.private_weight
        ):
            continue
        features = np.append(vector.shingles, np.uint64(int(vector.digest[:16], 16)))
        weights = np.append(vector.weights, vector.private_weight).astype(_WEIGHT_DTYPE)
        has_weight = weights > 0
        n_samples = rule.n_bands * rule.band_size
        samples = consistent_samples(
            features[has_weight], weights[has_weight], n_samples
        )
        signatures.append(
            {
                # The mean IDF prefix sorts the most typical text first, making it the hub.
                "node": f"{vector.mean_idf:07.4f}{vector.digest}",
                "load": max(len(features), rule.slab_shingles // rule.slab_texts),
                "bands": band_keys(samples, rule.n_bands),
                "features": features.tobytes(),
                "weights": weights.tobytes(),
            }
        )
    return pa.Table.from_pylist(signatures, pa.schema(_SIGNATURE_COLUMNS))


def _candidate_components(signatures: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``load`` and the ``hub`` of its candidate component."""
    node_bands = signatures.select("node", explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    edges = lookup_join(
        node_bands, buckets.filter("size > 1"), ["band"], spread_by=["node"]
    )
    components = with_connected_components(
        signatures.select("node", "load"), edges.select("node", "first")
    )
    return materialize(components.withColumnRenamed("component", "hub"))


def _verified_components(signatures: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Return the ``component`` of each ``node`` that has candidates, using only verified links."""
    vectors = signatures.drop("load")
    nodes = materialize(
        _link_within_blocks(_candidate_components(signatures), vectors, rule)
    )
    multi_block_nodes = nodes.filter("n_slabs > 1")
    if multi_block_nodes.filter("label != hub").isEmpty():
        return nodes.select("node", col("label").alias("component"))
    labels = multi_block_nodes.filter("node = label").select("node")
    merged = with_connected_components(
        labels, _link_across_blocks(multi_block_nodes, vectors, rule)
    )
    resolved = lookup_join(
        nodes, merged.withColumnRenamed("node", "label"), ["label"], spread_by=["node"]
    )
    return resolved.select("node", coalesce("component", "label").alias("component"))


def _link_within_blocks(
    nodes: DataFrame, vectors: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Set each node's ``label`` to the lowest connected node in its block, including the hub."""
    sizes = nodes.groupBy("hub").agg(
        _required_block_count(lit(True), rule).alias("n_slabs"),
        count("*").alias("n_nodes"),
    )
    members = lookup_join(nodes, sizes, ["hub"], spread_by=["node"]).filter(
        "n_nodes > 1"
    )
    assigned_block = array(pmod(xxhash64("node"), "n_slabs"))
    block_ids = when(col("node") == col("hub"), _below(col("n_slabs"))).otherwise(
        assigned_block
    )
    members = members.join(vectors, "node").withColumn("label", col("node"))
    linked = _link_tiles(members.withColumn("slab", explode(block_ids)), ["slab"], rule)
    return linked.drop("label").withColumnRenamed("merged", "label").distinct()


def _link_across_blocks(
    nodes: DataFrame, vectors: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Find edges between labels per block pair. Nodes not linked to the hub get separate blocks."""
    nodes = nodes.withColumn("loose", col("label") != col("hub"))
    is_unlinked = col("loose")
    sizes = nodes.groupBy("hub").agg(
        _required_block_count(is_unlinked, rule).alias("n_loose"),
        _required_block_count(~is_unlinked, rule).alias("n_joined"),
    )
    block_id = when(is_unlinked, pmod(xxhash64("node"), "n_loose")).otherwise(
        col("n_loose") + pmod(xxhash64("node"), "n_joined")
    )
    assigned = lookup_join(nodes, sizes, ["hub"], spread_by=["node"]).withColumn(
        "slab", block_id
    )
    pair_members = (
        assigned.join(
            _find_candidate_blocks(
                assigned.join(vectors.select("node", "bands"), "node")
            ),
            "node",
        )
        .join(vectors, "node")
        .withColumn("partner", explode("partners"))
        .withColumns(
            {"low": least("slab", "partner"), "high": greatest("slab", "partner")}
        )
    )
    return _link_tiles(pair_members.drop("partners"), ["low", "high"], rule).select(
        "label", "merged"
    )


def _find_candidate_blocks(members: DataFrame) -> DataFrame:
    """Return the candidate blocks (``partners``) of each ``node`` that could gain a link.

    Buckets whose members all have the same label are skipped, and a node already linked to the hub
    can only gain a link to one that is not.
    """
    node_bands = members.select(
        "node", "label", "slab", "loose", explode("bands").alias("band")
    )
    buckets = node_bands.groupBy("band").agg(
        collect_set("slab").alias("slabs"),
        collect_set(when(col("loose"), col("slab"))).alias("loose_slabs"),
        (F.min("label") < F.max("label")).alias("unsettled"),
    )
    candidate_blocks = when(col("loose"), col("slabs")).otherwise(col("loose_slabs"))
    return (
        lookup_join(
            node_bands, buckets.filter("unsettled"), ["band"], spread_by=["node"]
        )
        .filter("unsettled")
        .groupBy("node")
        .agg(array_distinct(flatten(collect_list(candidate_blocks))).alias("partners"))
    )


def _required_block_count(condition: Column, rule: NearDuplicateConfig) -> Column:
    load = when(condition, least("load", lit(rule.slab_shingles))).otherwise(0)
    return ceil(F.sum(load) / rule.slab_shingles)


def _below(limit: Column) -> Column:
    return sequence(lit(0), limit - 1)


def _link_tiles(
    members: DataFrame, tile: list[str], rule: NearDuplicateConfig
) -> DataFrame:
    schema = (
        "node string, hub string, load long, n_slabs long, label string, merged string"
    )
    grouped = members.groupBy("hub", *tile)
    return grouped.applyInArrow(
        lambda table: _link_block_pair(rule.threshold, table), schema
    )


def _link_block_pair(threshold: float, tile: pa.Table) -> pa.Table:
    """Merge the labels of texts that share a band and meet the threshold, keeping the lowest.

    A pair is skipped if it is already connected, or if its weight totals rule out a match.
    """
    label_names, labels = np.unique(tile["label"].to_pylist(), return_inverse=True)
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    features, offsets = unpack(tile["features"], np.uint64)
    vocabulary, features = np.unique(features, return_inverse=True)
    weights = unpack(tile["weights"], _WEIGHT_DTYPE)[0].astype(np.float64)
    total_weights = np.add.reduceat(weights, offsets[:-1])
    shared_weights = total_weights - weights[offsets[1:] - 1]
    features = np.split(features, offsets[1:-1])
    weights = np.split(weights, offsets[1:-1])
    dense_weights = np.zeros(len(vocabulary))
    for i in range(1, len(tile)):
        min_overlap = (
            (total_weights[:i] + total_weights[i])
            * (threshold - _ROUNDING_TOLERANCE)
            / (1 + threshold)
        )
        can_match = np.minimum(shared_weights[:i], shared_weights[i]) >= min_overlap
        candidates = np.flatnonzero(can_match & (labels[:i] != labels[i]))
        dense_weights[features[i]] = weights[i]
        for j in candidates[(bands[candidates] == bands[i]).any(axis=1)].tolist():
            low, high = sorted((labels[j], labels[i]))
            if low == high:
                continue
            if (
                np.minimum(dense_weights[features[j]], weights[j]).sum()
                >= min_overlap[j]
            ):
                labels[labels == high] = low
        dense_weights[features[i]] = 0
    members = tile.select(["node", "hub", "load", "n_slabs", "label"])
    return members.append_column("merged", pa.array(label_names[labels].tolist()))
