import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from gridmart.llm import near_duplicates
from gridmart.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from gridmart.llm.queries import find_near_duplicates
from gridmart.llm.shingle_weights import WeightingConfig
from gridmart.llm.weighted_minhash import consistent_samples
from tests.llm.samples import documents, make_edge_case_rows, sort_rows, words


def brute_force_clusters(rows):
    """Cluster by exact weighted Jaccard similarity over all pairs of texts that share a shingle.

    Each cluster is labeled with its minimum document ID.
    """
    shingles = {}
    for text in {text or "" for _, text in rows}:
        tokens = text.lower().encode().split()
        shingles[text] = Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        )
    inverted_index = defaultdict(list)
    for text, shingle_counts in shingles.items():
        for shingle in shingle_counts:
            inverted_index[shingle].append(text)
    smoothing = 1 + len(shingles) / 1000
    total_weights = Counter()
    intersection_weights = Counter()
    for shingle, texts in inverted_index.items():
        idf = 1 + math.log((len(shingles) + smoothing) / (len(texts) + smoothing))
        total_weights.update({text: idf * shingles[text][shingle] for text in texts})
        for a, b in combinations(texts, 2):
            intersection_weights[a, b] += idf * min(
                shingles[a][shingle], shingles[b][shingle]
            )
    clusters = {text: {text} for text in shingles}
    for (a, b), weight in intersection_weights.items():
        if (
            weight / (total_weights[a] + total_weights[b] - weight) >= 0.8
            and clusters[a] is not clusters[b]
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    ids_by_cluster = defaultdict(list)
    for doc_id, text in rows:
        ids_by_cluster[min(clusters[text or ""])] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, min(ids_by_cluster[min(clusters[text or ""])], default=None))
        for doc_id, text in rows
    ]


def apply_random_edits(tokens, n_edits, rng):
    edited = list(tokens)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.random()}"
    return edited


def make_near_duplicate_corpus():
    """Build a corpus of near duplicates and partially overlapping texts.

    It contains many variants of one text at varying edit distances, a long chain of
    successive edits, and otherwise unrelated texts that share a passage.
    """
    rng, original, revision, shared_passage = (
        random.Random(0),
        words(150, 1),
        words(150, 2),
        words(60, 3),
    )
    texts = [apply_random_edits(original, n % 6, rng) for n in range(90)]
    texts += [apply_random_edits(text, 1, rng) for text in texts[:40]]
    texts += [revision := apply_random_edits(revision, 2, rng) for _ in range(25)]
    texts += [words(80, 10 + n) + shared_passage for n in range(40)]
    rng.shuffle(texts)
    return [(100 + n, " ".join(text)) for n, text in enumerate(texts)]


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2**64, 300, np.uint64)
    weights_a, weights_b = rng.exponential(3, (2, 300)).astype(np.float32)
    collisions = consistent_samples(features, weights_a, 4000) == consistent_samples(
        features, weights_b, 4000
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collisions.mean() == pytest.approx(similarity, abs=0.025)


def test_clusters_match_brute_force_with_split_candidate_groups_and_edge_cases(spark):
    rows = make_near_duplicate_corpus() + make_edge_case_rows()
    config = NearDuplicateConfig(
        weighting=WeightingConfig(block_bytes=20_000), slab_texts=8
    )
    actual = cluster_near_duplicates(documents(spark, rows), config).collect()
    assert sort_rows(actual) == sort_rows(brute_force_clusters(rows))


def test_chain_of_overlapping_texts_avoids_all_pairs_comparison(spark):
    tokens = words(12_200, 4)
    rows = [
        (start, " ".join(tokens[start : start + 200])) for start in range(0, 12_000, 20)
    ]
    config = NearDuplicateConfig(slab_texts=4)
    with patch.object(
        near_duplicates, "_link_tiles", wraps=near_duplicates._link_tiles
    ) as link_tiles_spy:
        actual = cluster_near_duplicates(documents(spark, rows), config).collect()

    assert sort_rows(actual) == sort_rows(brute_force_clusters(rows))
    n_blocks = len(rows) / config.slab_texts
    n_tile_rows = link_tiles_spy.call_args.args[0].count()
    assert link_tiles_spy.call_count == 2 and n_tile_rows < 0.05 * n_blocks * len(rows)


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    text = " ".join(words(200, 1))
    unique_rows = [(1, text), (1, "same id, other text"), (None, "no id"), (8, None)]
    duplicates = [
        (1, text),
        (None, text),
        (5, text.upper() + " more"),
        (None, "no id"),
        (9, " "),
    ]
    actual = drop_near_duplicates(documents(spark, unique_rows + duplicates))
    assert sort_rows(actual.collect()) == sort_rows(
        documents(spark, unique_rows).collect()
    )


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_clusters_match_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force_clusters(sample_texts.items())
    assert sort_rows(find_near_duplicates(spark, sample_dir).collect()) == sort_rows(
        expected
    )
