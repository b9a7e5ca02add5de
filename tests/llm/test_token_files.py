import zlib

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from gridmart.llm import rans
from gridmart.llm.queries import store_token_ids
from gridmart.llm.token_files import TokenFileReader, write_token_files
from tests.llm.samples import (
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    sort_rows,
    unpacked,
)


def skewed_ids(n):
    return (np.random.default_rng(n).zipf(1.3, n) % 100_000).astype("<u4")


def build_frequency_table(ids):
    return rans.FrequencyTable(rans.scaled_frequencies(np.bincount(ids)))


@pytest.mark.parametrize(
    "ids", [*map(skewed_ids, (1, 511, 513, 70_001)), np.full(999, 5, "<u4")]
)
def test_block_round_trip(ids):
    table = build_frequency_table(ids)
    stream, checkpoints = table.encode(ids)
    assert np.array_equal(
        np.concatenate(
            [table.decode(stream, checkpoint) for checkpoint in checkpoints]
        ),
        ids,
    )


def test_large_block_compresses_near_entropy_and_decodes_from_checkpoint():
    ids = skewed_ids(1_200_000)
    table = build_frequency_table(ids)
    stream, (first, middle, _) = table.encode(ids)
    probs = np.unique(ids, return_counts=True)[1] / len(ids)
    assert 8 * len(stream) / len(ids) < 1.02 * -(probs * np.log2(probs)).sum()
    masked_stream = bytes(4 * middle.first_word) + stream[4 * middle.first_word :]
    assert np.array_equal(
        table.decode(masked_stream, middle), ids[first.n_tokens :][: middle.n_tokens]
    )


def test_decode_raises_on_corrupt_block():
    ids = skewed_ids(5000)
    table = build_frequency_table(ids)
    stream, (checkpoint,) = table.encode(ids)
    # Deliberately corrupt the block by flipping a bit or truncating it.
    for corrupted in (
        stream[:100] + bytes([stream[100] ^ 1]) + stream[101:],
        stream[:-8],
    ):
        with pytest.raises(rans.CorruptBlockError):
            table.decode(corrupted, checkpoint)


def test_edge_case_rows_round_trip_in_order(spark, folder, word_tokenizer):
    doc_ids, texts = zip(*make_edge_case_rows())
    write_token_files(
        documents(spark, make_edge_case_rows()),
        folder,
        word_tokenizer,
        70_000,
        block_tokens=20,
    )
    reader = TokenFileReader(spark, folder)
    rows = sorted(reader.documents().collect(), key=lambda row: row.start)
    expected = zip(
        doc_ids,
        (
            ids + [70_000]
            for ids in encode_with_reference_tokenizer(word_tokenizer, texts)
        ),
    )
    assert sort_rows((row.doc_id, unpacked(row.ids)) for row in rows) == sort_rows(
        expected
    )
    assert [row.doc_id for row in rows] == sorted(
        doc_ids, key=lambda n: -1 if n is None else n
    )
    stream = []
    for row in rows:
        assert row.start == len(stream)
        stream += unpacked(row.ids)
    assert reader.n_tokens == len(stream)
    parts = sorted(reader.stretch(7, 900).collect())
    assert unpacked(b"".join(part.ids for part in parts)) == stream[7:900]


def test_empty_stream_round_trips_and_is_not_overwritten(spark, folder, word_tokenizer):
    write_token_files(documents(spark, []), folder, word_tokenizer, 2)
    assert TokenFileReader(spark, folder).documents().isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, []), folder, word_tokenizer, 2)


def test_sample_checksums_match_reference(
    spark, sample_dir, sample_texts, word_tokenizer
):
    expected, offset = [], 0
    for doc_id, ids in zip(
        sample_texts,
        encode_with_reference_tokenizer(word_tokenizer, sample_texts.values()),
    ):
        expected.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.uint32(ids + [2])))
        )
        offset += len(ids) + 1
    assert sort_rows(store_token_ids(spark, sample_dir).collect()) == sort_rows(
        expected
    )
