import re

import pytest
from pyspark.sql.functions import col

from gridmart.llm import fingerprints
from gridmart.llm.fingerprints import fingerprint_documents, compute_sketch
from tests.llm.samples import documents, make_df, make_edge_case_rows, words
from tests.support import get_physical_plan


def shingles(text):
    tokens = (text or "").lower().encode().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def compare_sketches(spark, words_a, words_b, k):
    pair = make_df(
        spark, [(" ".join(words_a), " ".join(words_b))], "a string, b string"
    )
    sketches = pair.select(*(compute_sketch(col(name), k).alias(name) for name in "ab"))
    a, b = col("a"), col("b")
    return sketches.select(
        fingerprints.estimate_jaccard(a, b, k),
        fingerprints.estimate_containment(a, b, k),
        fingerprints.estimate_distinct_count(b, k),
    ).first()


@pytest.mark.parametrize("n, k, tolerance", [(10, 128, 1e-12), (3000, 1024, 0.12)])
def test_sketch_estimates_approximate_exact_values(spark, n, k, tolerance):
    words_a = words(2 * n, 1) + words(n, 2)
    words_b = words(2 * n, 1) + words(3 * n, 3)
    a = shingles(" ".join(words_a))
    b = shingles(" ".join(words_b))
    expected = (len(a & b) / len(a | b), len(a & b) / len(a), len(b))
    assert tuple(compare_sketches(spark, words_a, words_b, k)) == pytest.approx(
        expected, rel=tolerance
    )


def test_estimates_for_empty_sets(spark):
    assert tuple(compare_sketches(spark, [], [], 8)) == (1, 1, 0)
    assert tuple(compare_sketches(spark, ["word"], [], 8)) == (0, 0, 0)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    tokens = words(10_000, 1)
    chunks = [(1, " ".join(tokens[i : i + 704])) for i in range(0, 10_000, 700)]
    docs = documents(spark, [*chunks, (1, None), (None, " ".join(tokens)), (3, "")])
    merged = dict(
        fingerprints.merge_sketches_by_key(
            fingerprint_documents(docs), ["doc_id"]
        ).collect()
    )
    assert merged[1] == merged[None] and len(merged[1]) == 128 and merged[3] == []


def test_edge_case_sketches_round_trip_through_hex(spark):
    fingerprinted = fingerprint_documents(documents(spark, make_edge_case_rows()))
    round_tripped = fingerprints.sketch_from_hex(
        fingerprints.sketch_to_hex(col("sketch"))
    )
    rows = fingerprinted.withColumn("again", round_tripped).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert (
            row.again == row.sketch == sorted(set(row.sketch)) and row.digest == "mine"
        )
        assert row.n_shingles == pytest.approx(len(shingles(row.text)), rel=0.25)
    assert fingerprint_documents(documents(spark, [])).isEmpty()
    assert not re.search("Python|Arrow", get_physical_plan(fingerprinted))
