import re
from collections import Counter

from pyspark.sql.functions import col, isnull, length, raise_error, repeat

from gridmart.llm import quality_rules
from gridmart.llm.quality_rules import RuleProfile, Rule
from gridmart.llm.queries import apply_quality_rules
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_prose,
    words,
)
from tests.support import get_physical_plan

# Synthetic low-quality texts, keyed by the rule expected to reject each one.
LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(49, 1),
    "repetitive": " ".join(words(20, 2) * 4),
    "symbols": " | ".join(words(80, 3)),
    "capitals": generate_prose(80, 4).upper(),
    "few_letters": " ".join(map(str, range(1000, 1080))),
    "word_length": " ".join(word * 4 for word in words(80, 5)),
    "duplicate_lines": generate_prose(80, 6) + "\nHome" * 9,
    "bullet_lines": "\n".join(f"- {word}" for word in words(60, 7)),
    "teaser_lines": generate_prose(80, 8).replace(".", "..."),
    "filler": generate_prose(80, 9) + " Lorem ipsum dolor",
}


def reference_counts(text):
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def test_counts_match_python_reference(spark, tmp_path, sample_texts):
    half_repeated = " ".join([*words(13, 1), *words(26, 2), *words(13, 1)])
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        *sample_texts.values(),
        half_repeated,
        "a a a a",
        "a\n \n \na\r\na",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = apply_quality_rules(spark, str(tmp_path))
    actual = result.collect()
    assert sort_rows(row[:-1] for row in actual) == sort_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    passing_ids = (
        quality_rules.filter_by_rules(documents(spark, rows)).select("doc_id").collect()
    )
    assert sort_rows(passing_ids) == sort_rows(
        [row.doc_id] for row in actual if row.kept
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))


def test_each_rule_rejects_its_low_quality_text_and_accepts_prose(spark):
    rejection_flags = (
        rule.rejects(col("text")).alias(rule.name) for rule in quality_rules.ALL_RULES
    )
    docs = documents(
        spark, enumerate([generate_prose(50, 0), *LOW_QUALITY_TEXTS.values()])
    )
    clean_row, *low_quality_rows = (
        docs.orderBy("doc_id").select(*rejection_flags).collect()
    )
    assert not any(clean_row)
    assert [
        name for name, row in zip(LOW_QUALITY_TEXTS, low_quality_rows) if not row[name]
    ] == []


def test_evaluation_preserves_rows_and_filtering_preserves_columns(spark):
    docs = documents(spark, make_edge_case_rows())
    evaluated = quality_rules.evaluate_quality_rules(docs).collect()
    assert len(evaluated) == len(make_edge_case_rows())
    passing_rows = [
        (row.doc_id, row.text) for row in evaluated if row.rejected_by is None
    ]
    assert len(passing_rows) == 2
    assert sort_rows(quality_rules.filter_by_rules(docs).collect()) == sort_rows(
        documents(spark, passing_rows).collect()
    )
    assert quality_rules.evaluate_quality_rules(documents(spark, [])).isEmpty()


def test_cascade_orders_rules_by_marginal_rejections_per_cost():
    cheap, redundant, expensive, never_rejects = (Rule(name, isnull) for name in "abcd")
    outcomes = {
        frozenset([cheap, redundant]): 50,
        frozenset([expensive]): 60,
        frozenset(): 100,
    }
    profile = RuleProfile(
        {never_rejects: 5, expensive: 100, redundant: 2, cheap: 1}, outcomes
    )
    assert profile.cascade() == [cheap, expensive, redundant, never_rejects]


def test_profiling_measures_rule_costs(spark):
    slow = Rule(
        "slow", lambda text: quality_rules.BASE_RULES[1].rejects(repeat(text, 40))
    )
    fast = Rule("fast", lambda text: length(text) > 0)
    docs = documents(spark, [(n, generate_prose(200, n)) for n in range(40)])
    profile = quality_rules.profile_rules(docs, [slow, fast])
    assert profile.outcomes == {frozenset([slow, fast]): 40}
    assert profile.cascade() == [fast, slow]
    assert (
        0
        < sum(
            quality_rules.profile_rules(docs, [fast], sample_size=15).outcomes.values()
        )
        < 30
    )


def test_evaluation_short_circuits_after_first_failed_rule(spark):
    raising_rule = Rule("failing", lambda text: raise_error(text).cast("boolean"))
    rejected_by = quality_rules.first_failed_rule(
        col("text"), [quality_rules.BASE_RULES[0], raising_rule]
    )
    assert (
        documents(spark, [(1, "short")]).select(rejected_by).first()[0] == "too_short"
    )


def test_rule_results_match_quality_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    evaluated = (
        apply_quality_rules(spark, sample_dir)
        .filter("n_words >= 50")
        .join(labels, "doc_id")
    )
    assert evaluated.filter("kept = (quality = 1)").count() > 0.99 * evaluated.count()
