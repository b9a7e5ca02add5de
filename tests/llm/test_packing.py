import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest

from gridmart.llm import packing_plan
from gridmart.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_chunks_to_sequences,
)
from gridmart.llm.queries import pack_sequences
from tests.llm.samples import (
    documents,
    make_df,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    sort_rows,
    unpacked,
)


def reference_chunks(doc_id, ids, capacity):
    ids = ids + [0]
    ends = list(range(len(ids), 0, -capacity))[::-1]
    bounds = enumerate(zip([0, *ends], ends))
    return [
        (doc_id, index, start, end - start, ids[start:end])
        for index, (start, end) in bounds
    ]


def count_gapless_sequences(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    return len(sequence_lengths)


def test_enumerates_all_exact_patterns_for_observed_lengths():
    histogram = np.bincount([1, 2, 3, 5, 6, 7, 11, 12], minlength=13)
    candidates = combinations_with_replacement([12, 11, 7, 6, 5, 3, 2, 1, 0], 3)
    actual = packing_plan.enumerate_exact_patterns(histogram).T.tolist()
    assert sort_rows(actual) == sort_rows(
        pattern for pattern in candidates if sum(pattern) == 12
    )


def test_pattern_fitting_finds_optimal_packing_that_best_fit_misses():
    histogram = np.bincount(
        [51] * 60 + [27] * 60 + [26] * 60 + [23] * 60 + [46] * 30, minlength=101
    )
    patterns, repeats = packing_plan.fit_repeats(
        packing_plan.enumerate_exact_patterns(histogram), histogram
    )
    repeats_by_pattern = dict(zip(map(tuple, patterns.T.tolist()), repeats))
    assert repeats_by_pattern == pytest.approx(
        {(51, 26, 23): 60, (46, 27, 27): 30}, abs=0.1
    )
    assert packing_plan.count_sequences(packing_plan.plan_sequences(histogram)) == 90
    assert packing_plan.count_sequences(packing_plan.pack_best_fit(histogram)) > 90


@pytest.mark.parametrize(
    "n_pieces, typical", [(1, 9), (300, 4), (300, 200), (500_000, 70)]
)
def test_plan_assigns_every_chunk_exactly_once(n_pieces, typical):
    lengths = (
        np.random.default_rng(0).exponential(typical, n_pieces).astype(int) % 256 + 1
    )
    plan = packing_plan.plan_sequences(np.bincount(lengths, minlength=257))
    assigned_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern) <= 256
        assigned_counts.update(
            {length: n * repeats for length, n in Counter(pattern).items()}
        )
    assert assigned_counts == Counter(lengths.tolist())
    assert packing_plan.count_sequences(plan) <= 1.02 * lengths.sum() / 256 + 1


def test_edge_case_rows_are_chunked_assigned_and_assembled(spark, byte_tokenizer):
    doc_ids, texts = zip(*make_edge_case_rows())
    assigned = assign_chunks_to_sequences(
        chunk_documents(documents(spark, make_edge_case_rows()), byte_tokenizer, 0, 64),
        64,
    )
    chunks = assigned.collect()
    encoded = zip(doc_ids, encode_with_reference_tokenizer(byte_tokenizer, texts))
    expected = [
        chunk for doc_id, ids in encoded for chunk in reference_chunks(doc_id, ids, 64)
    ]
    assert sort_rows(
        (*chunk[:4], unpacked(chunk.ids)) for chunk in chunks
    ) == sort_rows(expected)
    sequences = {
        row.sequence_id: unpacked(row.ids)
        for row in assemble_sequences(assigned).collect()
    }
    assert len(sequences) == count_gapless_sequences(chunks, 64)
    for chunk in chunks:
        assert sequences[chunk.sequence_id][chunk.offset :][: chunk.length] == unpacked(
            chunk.ids
        )


def test_handles_empty_input_column_collisions_and_invalid_lengths(
    spark, byte_tokenizer
):
    assert assign_chunks_to_sequences(
        chunk_documents(documents(spark, []), byte_tokenizer, 0)
    ).isEmpty()
    assigned = assign_chunks_to_sequences(
        make_df(spark, [(4, 9, 9)] * 4, "length bigint, offset bigint, rank bigint"), 8
    )
    assert sort_rows(assigned.collect()) == [
        (4, 9, 0, 0),
        (4, 9, 0, 4),
        (4, 9, 1, 0),
        (4, 9, 1, 4),
    ]
    with pytest.raises(ValueError, match="2 pieces"):
        assign_chunks_to_sequences(
            make_df(spark, [(9,), (None,), (1,)], "length bigint"), 8
        )


def test_sample_packing_is_near_optimal(
    spark, sample_dir, sample_texts, byte_tokenizer
):
    chunks = pack_sequences(spark, sample_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(np.uint32(chunk[4])))
        for doc_id, ids in zip(
            sample_texts,
            encode_with_reference_tokenizer(byte_tokenizer, sample_texts.values()),
        )
        for chunk in reference_chunks(doc_id, ids, 2048)
    ]
    assert sort_rows(chunk[:5] for chunk in chunks) == sort_rows(expected)
    assert (
        count_gapless_sequences(chunks, 2048)
        < sum(chunk.length for chunk in chunks) / 2048 + 3
    )
