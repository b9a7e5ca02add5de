"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from gridmart.llm import secret_scan
from gridmart.llm.queries import find_secrets
from tests.llm.samples import documents, make_df, make_edge_case_rows, sort_rows
from tests.support import get_physical_plan

HEX_SECRET = "9f2c4e71b08d5a36c1e7f40b92d68a53"
HIGH_ENTROPY_SECRET = "q7Zr2LwP9xKd4TmVb8NsY3hGf6Jc"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_findings(text):
    findings = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(pattern_index for _, pattern_index, _ in findings)
    digest = hashlib.sha256(
        ",".join(span for *_, span in findings).encode()
    ).hexdigest()
    return counts[0], counts[1], counts[2], digest


def scan_texts(spark, texts):
    rows = (
        secret_scan.scan_documents(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    ]


def test_regex_findings_match_python_reference(spark, tmp_path, sample_texts):
    rng = random.Random(0)
    fragments = [
        "token",
        "Api_Key",
        "ſecret",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "abc",
        "AKIA",
    ]
    fragments += [HEX_SECRET[:12], "Q7ZR2LWP", "secret=token = "]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += [f"é{HEX_SECRET} " * 5000, *sample_texts.values()]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = find_secrets(spark, str(tmp_path))
    assert sort_rows(row[:5] for row in result.collect()) == sort_rows(
        (doc_id, *reference_findings(text)) for doc_id, text in rows
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))


def test_sliding_window_entropy_matches_brute_force(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcdef", range(1, 7), k=n)) for n in range(8, 90)]
    peak_entropy = secret_scan.peak_entropy(col("text"), "abcdef", 8)
    for text, actual in (
        make_df(spark, zip(texts), "text string").select("text", peak_entropy).collect()
    ):
        window_counts = (
            Counter(text[i : i + 8]).values() for i in range(len(text) - 7)
        )
        expected = max(
            sum(n / 8 * math.log2(8 / n) for n in counts) for counts in window_counts
        )
        assert actual == pytest.approx(expected, abs=1e-6)


def test_entropy_scan_detects_keys_without_known_pattern(spark):
    keys = [
        HIGH_ENTROPY_SECRET,
        "A" * 200 + HIGH_ENTROPY_SECRET + "A" * 200,
        HEX_SECRET.upper(),
        HIGH_ENTROPY_SECRET.upper(),
    ]
    kinds = ["entropy_base64", "entropy_base64", "entropy_hex", "entropy_base36"]
    assert scan_texts(spark, [f"😀 see {key}." for key in keys]) == [
        [pair] for pair in zip(kinds, keys)
    ]


def test_allowlist_suppresses_false_positives_but_not_regex_matches(spark):
    benign_strings = [
        "Zwanzigjahrverpflichtungsbox",
        "QuickBrownFoxJumpsOverLazyDogs",
        "unpack64BitFloatsQuickly2",
        "docs/v2/quick-brown_fox/Jumps-lazy",
        "3f2c4e71-b08d-5a36-c1e7-f40b92d68a53",
        "abcdefghijklmnopqrstuvwxyzABCDEF0123",
        "90817263549081726354",
        HIGH_ENTROPY_SECRET + "EXAMPLE",
    ]
    assert scan_texts(spark, [" ".join(benign_strings), "token=EXAMPLE"]) == [
        [],
        [("assign", "token=EXAMPLE")],
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        f'😀 token = "{HEX_SECRET}" and {HIGH_ENTROPY_SECRET}': '😀 [SECRET]" and [SECRET]',
        f"{HEX_SECRET}\n{HEX_SECRET} é": "[SECRET]\n[SECRET] é",
        f"passwd={HEX_SECRET}.tail.{HEX_SECRET}.more end": "[SECRET] end",
    }
    rows = make_edge_case_rows() + list(enumerate(cases))
    docs = documents(spark, rows).withColumn("n_chars", lit(-1))
    redacted = secret_scan.redact_documents(docs)
    expected = [(doc_id, cases.get(text, text)) for doc_id, text in rows]
    assert redacted.columns == docs.columns
    assert sort_rows(
        redacted.select("doc_id", "text", "n_chars", "spans").collect()
    ) == sort_rows(
        (doc_id, text, len(text) if text in cases.values() else -1, "mine")
        for doc_id, text in expected
    )
    assert secret_scan.redact_documents(documents(spark, [])).isEmpty()
