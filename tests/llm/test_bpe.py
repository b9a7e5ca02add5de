import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridmart.llm import bpe, tokenizing
from gridmart.llm.queries import round_trip_bpe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    sort_rows,
    unpacked,
)


def generate_random_texts():
    rng = random.Random(0)
    fragments = [*"ab .,!-'\n\t\r  1s", "the", "'ll", " ", " ", "é", "́", "日", "—"]
    fragments += ["<|endoftext|>", "aaaa", "....", "0000", "Σ"]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]


def test_trie_encoding_matches_reference_on_random_texts(byte_tokenizer):
    texts = generate_random_texts()
    codec = bpe.Codec(byte_tokenizer)
    encoded = codec.encode(pa.array(texts))
    assert list(map(unpacked, encoded.to_pylist())) == encode_with_reference_tokenizer(
        byte_tokenizer, texts
    )
    assert codec.decode(encoded).to_pylist() == texts


@pytest.mark.parametrize("name", ["byte_tokenizer", "word_tokenizer"])
def test_chunked_encoding_matches_reference_when_cache_overflows(
    request, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 5000)
    tokenizer = request.getfixturevalue(name)
    texts = generate_random_texts() + EDGE_CASE_TEXTS[1:]
    actual = []
    for start in range(0, len(texts), 500):
        actual += tokenizing.encode_with_eos(
            pa.array(texts)[start : start + 500], tokenizer, 7
        )
    expected = [ids + [7] for ids in encode_with_reference_tokenizer(tokenizer, texts)]
    assert [unpacked(ids.as_py()) for ids in actual] == expected


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(byte_tokenizer):
    spec = json.loads(byte_tokenizer.content)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = tokenizing.TokenizerFile(json.dumps(spec))
    actual = tokenizing.encode_with_eos(
        pa.array(EDGE_CASE_TEXTS[1:]), tokenizer, 0
    ).to_pylist()
    assert [unpacked(ids)[:-1] for ids in actual] == encode_with_reference_tokenizer(
        tokenizer, EDGE_CASE_TEXTS[1:]
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec(tokenizer)


def test_shared_prefixes_are_encoded_once():
    merges = bpe.MergeTable([("b", "c"), ("a", "b"), ("ab", "d")])
    visited = []
    original_extend = merges.extend
    merges.extend = lambda *args: visited.append(args[-1]) or original_extend(*args)
    actual = dict(bpe.encode_trie(bpe.build_trie(["abc", "abd", "ab", "abdd"]), merges))
    assert actual == {
        "ab": ["ab"],
        "abc": ["a", "bc"],
        "abd": ["abd"],
        "abdd": ["abd", "d"],
    }
    assert sorted(visited) == ["ab", "c", "d", "d"]


def test_edge_case_rows_round_trip(spark, byte_tokenizer):
    doc_ids, texts = zip(*make_edge_case_rows())
    encoded = bpe.encode_documents(
        documents(spark, make_edge_case_rows()), byte_tokenizer
    )
    actual = [(row.doc_id, unpacked(row.ids)) for row in encoded.collect()]
    assert sort_rows(actual) == sort_rows(
        zip(doc_ids, encode_with_reference_tokenizer(byte_tokenizer, texts))
    )
    decoded = bpe.decode_documents(encoded, byte_tokenizer).collect()
    assert sort_rows(decoded) == sort_rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )
    assert bpe.encode_and_decode(documents(spark, []), byte_tokenizer).isEmpty()


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(spark, byte_tokenizer):
    ids = [64, 172, 253, 50256, 99_999, 127]
    encoded = make_df(
        spark,
        [(1, np.array(ids, "<u4").tobytes()), (2, None)],
        "doc_id bigint, ids binary",
    )
    expected = Tokenizer.from_str(byte_tokenizer.content).decode(
        ids, skip_special_tokens=False
    )
    assert dict(bpe.decode_documents(encoded, byte_tokenizer).collect()) == {
        1: expected,
        2: "",
    }


def test_sample_digests_match_reference(
    spark, sample_dir, sample_texts, byte_tokenizer
):
    encoded = encode_with_reference_tokenizer(byte_tokenizer, sample_texts.values())
    expected = [
        (
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (np.uint32(ids), text.encode())),
        )
        for (doc_id, text), ids in zip(sample_texts.items(), encoded)
    ]
    assert sort_rows(round_trip_bpe(spark, sample_dir).collect()) == sort_rows(expected)
