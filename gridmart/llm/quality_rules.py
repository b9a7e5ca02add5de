"""Heuristic quality rules, evaluated as a cascade that short-circuits on the first rejection.

The rules are profiled on a sample and ordered by rejections per unit of cost, so most low-quality
text never reaches the expensive ones. The order affects only runtime, not which texts are kept.
All rules use only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    java_method,
    least,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from gridmart.llm.corpus import text_or_empty
from gridmart.llm.expressions import WORD_PATTERN, index_range, let, split_words
from gridmart.llm.ranges import sample_rows

PROFILE_SAMPLE_SIZE = 1000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_NGRAM_SIZE = 3


def count_word_chars(words: Column) -> Column:
    """Count the code points in an array of words."""
    return F.length(concat_ws("", words)).cast("long")


def count_symbols(text: Column) -> Column:
    """Count characters that are typical of markup, tables and spam."""
    return _count_matches(text, "[#*$%&|<>]")


def count_duplicate_lines(text: Column) -> Column:
    """Count lines that duplicate an earlier line, ignoring lines without words."""
    return let(_lines(text), lambda lines: size(lines) - _count_distinct(lines)).cast(
        "long"
    )


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by any repeated trigram, including its first occurrence."""
    starts = let(let(words, _word_ngrams), _repeated_ngram_indexes)
    return let(starts, _count_covered_words).cast("long")


def fails_base_rules(n_words: Column, n_repeated_words: Column) -> Column:
    """Return whether a text fails ``BASE_RULES``, using precomputed counts."""
    return _is_short(n_words) | _is_repetitive(n_words, n_repeated_words)


def _is_short(n_words: Column) -> Column:
    return n_words < MIN_WORDS


def _is_repetitive(n_words: Column, n_repeated_words: Column) -> Column:
    return 100 * n_repeated_words > MAX_REPEATED_PERCENT * n_words


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _count_distinct(values: Column) -> Column:
    return size(array_distinct(values))


def _lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _matching_line_ratio(text: Column, pattern: str) -> Column:
    def compute_ratio(lines: Column) -> Column:
        return try_divide(
            size(F.filter(lines, lambda line: line.rlike(pattern))), size(lines)
        )

    return let(_lines(text), compute_ratio)


def _word_ngrams(words: Column) -> Column:
    starts = index_range(lit(0), size(words) - REPEAT_NGRAM_SIZE + 1)
    return transform(
        starts,
        lambda start: concat_ws(
            " ", *(words[start + i] for i in range(REPEAT_NGRAM_SIZE))
        ),
    )


def _repeated_ngram_indexes(windows: Column) -> Column:
    """Return ascending indexes of repeated n-grams, found by sorting so duplicates are adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                get(sorted_entries, i - 1).window, get(sorted_entries, i + 1).window
            )

        return sort_array(F.filter(sorted_entries, is_duplicate).start)

    entries = transform(
        windows, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
    )
    duplicate_starts = let(sort_array(entries), find_duplicate_starts)
    return when(_count_distinct(windows) < size(windows), duplicate_starts).otherwise(
        array()
    )


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts,
        lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_NGRAM_SIZE)),
    )
    return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)


def _has_abnormal_word_length(words: Column) -> Column:
    mean_length = try_divide(count_word_chars(words), size(words))
    return let(mean_length, lambda length: ~length.between(3, 10))


def _has_excessive_repetition(words: Column) -> Column:
    return _is_repetitive(size(words).cast("long"), count_repeated_words(words))


def _has_mostly_duplicate_lines(lines: Column) -> Column:
    return _count_distinct(lines) < 0.5 * size(lines)


@dataclass(frozen=True)
class Rule:
    """A named predicate on non-null text. True rejects the text; false or null accepts it."""

    name: str
    rejects: Callable[[Column], Column]


BASE_RULES = (
    Rule("too_short", lambda text: _is_short(size(split_words(text)))),
    Rule("repetitive", lambda text: let(split_words(text), _has_excessive_repetition)),
)
STYLE_RULES = (
    Rule("symbols", lambda text: count_symbols(text) > 0.02 * F.length(text)),
    Rule(
        "capitals", lambda text: _count_matches(text, r"\p{Lu}") > 0.4 * F.length(text)
    ),
    Rule(
        "few_letters",
        lambda text: _count_matches(text, r"[^\p{L}\s\p{M}]") > 0.4 * F.length(text),
    ),
    Rule("word_length", lambda text: let(split_words(text), _has_abnormal_word_length)),
    Rule(
        "duplicate_lines", lambda text: let(_lines(text), _has_mostly_duplicate_lines)
    ),
    Rule(
        "bullet_lines", lambda text: _matching_line_ratio(text, r"^\s*[-*•·]\s") > 0.9
    ),
    Rule(
        "teaser_lines", lambda text: _matching_line_ratio(text, r"(\.\.\.|…)\s*$") > 0.5
    ),
    Rule("filler", lambda text: text.rlike("(?i)lorem ipsum")),
)
ALL_RULES = BASE_RULES + STYLE_RULES


@dataclass(frozen=True)
class RuleProfile:
    """Rule timings and rejection counts measured on a sample.

    Attributes:
        nanos: Total runtime of each rule, in nanoseconds.
        outcomes: For each set of rules, the number of texts rejected by exactly that set.
    """

    nanos: dict[Rule, int]
    outcomes: dict[frozenset[Rule], int]

    def cascade(self) -> list[Rule]:
        """Order rules by rejections per unit of cost, counting only texts that pass earlier rules."""
        ordered_rules: list[Rule] = []

        def compute_priority(rule: Rule) -> tuple[float, int]:
            remaining = (
                failed_rules
                for failed_rules in self.outcomes
                if failed_rules.isdisjoint(ordered_rules)
            )
            n_rejected = sum(
                self.outcomes[failed_rules]
                for failed_rules in remaining
                if rule in failed_rules
            )
            return n_rejected / max(self.nanos[rule], 1), -self.nanos[rule]

        while len(ordered_rules) < len(self.nanos):
            ordered_rules.append(
                max(
                    (rule for rule in self.nanos if rule not in ordered_rules),
                    key=compute_priority,
                )
            )
        return ordered_rules


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = PROFILE_SAMPLE_SIZE
) -> RuleProfile:
    """Run and time every rule on about ``sample_size`` rows.

    Each rule is timed on the executor, so the costs exclude scheduling overhead.
    """

    def time_rule(rule: Rule, text: Column) -> Column:
        def read_nano_time() -> Column:
            return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

        rejected = coalesce(rule.rejects(text), lit(False))
        return struct(
            read_nano_time().alias("began"),
            rejected.alias("rejected"),
            read_nano_time().alias("ended"),
        )

    trials = let(
        text_or_empty(), lambda text: array(*(time_rule(rule, text) for rule in rules))
    )
    durations = (
        col("trials")[i].ended - col("trials")[i].began for i in range(len(rules))
    )
    groups = (
        sample_rows(docs, sample_size)
        .select(trials.alias("trials"))
        .groupBy("trials.rejected")
        .agg(count("*").alias("n"), array(*map(F.sum, durations)).alias("nanos"))
        .collect()
    )
    return RuleProfile(
        {rule: sum(group.nanos[i] for group in groups) for i, rule in enumerate(rules)},
        {frozenset(compress(rules, group.rejected)): group.n for group in groups},
    )


def first_failed_rule(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule to reject the text, or null. Later rules are skipped."""

    def evaluate_rules(bound_text: Column) -> Column:
        return coalesce(*(when(rule.rejects(bound_text), rule.name) for rule in rules))

    return let(text, evaluate_rules)


def evaluate_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = ALL_RULES
) -> DataFrame:
    """Add ``rejected_by``: the name of a rule that rejects the row's full text, or null if none does.

    If several rules reject a text, the one reported depends on the profiled order. Null text is
    treated as empty and is therefore too short. Rows are evaluated independently, regardless of
    ``doc_id``. An existing ``rejected_by`` column is replaced, other columns are preserved, and
    empty input produces empty output.
    """
    return docs.withColumn("rejected_by", _profiled_first_failed_rule(docs, rules))


def filter_by_rules(docs: DataFrame, rules: Sequence[Rule] = ALL_RULES) -> DataFrame:
    """Return the rows that pass ``evaluate_quality_rules``, unchanged."""
    return docs.filter(_profiled_first_failed_rule(docs, rules).isNull())


def _profiled_first_failed_rule(docs: DataFrame, rules: Sequence[Rule]) -> Column:
    return first_failed_rule(text_or_empty(), profile_rules(docs, rules).cascade())
