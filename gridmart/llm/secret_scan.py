"""Detect and redact credentials, using regexes for known formats and entropy for unknown ones.

A candidate is a long run of characters from one class. It is flagged as a secret if its Shannon
entropy in any sliding window reaches the class threshold, unless it matches the allow list. The
scan uses only built-in Spark functions and requires no shuffle.
"""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from gridmart.llm.corpus import text_or_empty
from gridmart.llm.expressions import index_range, let, prefix_scan

REDACTION_PLACEHOLDER = "[SECRET]"

_SPANS_SCHEMA = "array<struct<start: bigint, order: int, end: bigint, kind: string>>"


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. Matches that do not also match ``required`` are dropped."""

    kind: str
    pattern: str
    required: str = ""


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet used for keys, with its entropy threshold in bits per character.

    A candidate must match ``required``, which excludes strings handled by a narrower class.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    required: str


_VALUE_CHAR_CLASS = "[A-Za-z0-9+/_.=-]"
_ASSIGNMENT_PREFIX = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        f"{_ASSIGNMENT_PREFIX}{_VALUE_CHAR_CLASS}+",
        required=f"^{_ASSIGNMENT_PREFIX}{_VALUE_CHAR_CLASS}{{6}}",
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
_ALPHANUMERIC = string.ascii_letters + string.digits
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0, required="[A-Fa-f]"),
    CharacterClass(
        "entropy_base36", string.ascii_uppercase + string.digits, 20, 3.5, "[G-Z]"
    ),
    CharacterClass("entropy_base64", _ALPHANUMERIC + "+/_-", 20, 3.7, required="[g-z]"),
)
# Common false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z]))++[0-9]{0,4}$",  # words and camelCase names
    r"^[a-z]*+(?:[0-9]{0,4}[A-Z][a-z]{2,}+)++[0-9]{0,4}$",  # camelCase names with numbers
    r"^(?:(?:[A-Z]?[a-z]*+|[A-Z]++)[0-9]*+(?:[/_+-]|$))++$",  # paths, slugs and snake_case names
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"(?i:example|placeholder|changeme|dummy|x{6})",  # placeholders in documentation
    r"(?i:abcdefgh|01234567|12345678|qwertyui)",  # alphabets and keyboard rows
)


@dataclass(frozen=True)
class SecretScanner:
    """Configurable secret detector. ``allow_list`` suppresses only entropy findings."""

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def spans(self, text: Column) -> Column:
        """Return all findings as ``kind``, ``start`` and ``end`` (exclusive).

        Offsets are zero-based code points. Spans are sorted by start, then by rule order. Spans of
        the same kind do not overlap.
        """

        def find_all(bound_text: Column) -> Column:
            indexed_rules = enumerate((*self.shapes, *self.classes))
            return sort_array(
                concat(*(self._find(bound_text, *entry) for entry in indexed_rules))
            )

        findings = let(text_or_empty(text), find_all)
        return transform(findings, lambda span: span.dropFields("order"))

    def _find(
        self, text: Column, order: int, rule: SecretPattern | CharacterClass
    ) -> Column:
        if isinstance(rule, SecretPattern):
            return _find_spans(
                text, rule.pattern, order, rule.kind, lambda x: x.rlike(rule.required)
            )

        def is_secret(candidate: Column) -> Column:
            is_allowed = candidate.rlike("|".join(self.allow_list) or "(?!)")
            has_high_entropy = (
                peak_entropy(candidate, rule.alphabet, rule.window) >= rule.min_bits
            )
            return candidate.rlike(rule.required) & ~is_allowed & has_high_entropy

        char_class = f"[{re.escape(rule.alphabet)}]"
        pattern = f"(?<!{char_class}){char_class}{{{rule.window},}}+"
        return _find_spans(text, pattern, order, rule.kind, is_secret)


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum entropy, in bits per character, of any ``window`` consecutive characters.

    With c the count of each character, the entropy is log2(window) - sum(c log2 c) / window. The sum
    is updated incrementally as characters enter and leave the window. The candidate must contain
    only characters from ``alphabet`` and be at least ``window`` characters long.
    """
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    term_lookup = lit(terms)

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def update(acc: Column, symbol: Column, delta: int) -> Column:
        count = acc.counts[symbol]
        counts = transform(
            acc.counts, lambda n, i: when(i == symbol, n + delta).otherwise(n)
        )
        return make_state(
            counts,
            acc.total - term_lookup[count] + term_lookup[count + delta],
            acc.lowest,
        )

    def find_min_window_sum(symbols: Column) -> Column:
        def slide(acc: Column, i: Column) -> Column:
            state = make_state(acc.counts, acc.total, least(acc.lowest, acc.total))
            return let(
                update(state, symbols[i - window], -1),
                lambda x: update(x, symbols[i], 1),
            )

        initial = make_state(
            array_repeat(lit(0), len(alphabet)), lit(0.0), lit(math.inf)
        )
        first_window = aggregate(
            F.slice(symbols, 1, window), initial, lambda acc, x: update(acc, x, 1)
        )
        indices = index_range(lit(window), size(symbols))
        return aggregate(
            indices, first_window, slide, lambda acc: least(acc.lowest, acc.total)
        )

    symbols = transform(split(candidate, ""), lambda x: instr(lit(alphabet), x) - 1)
    return F.round(math.log2(window) - let(symbols, find_min_window_sum) / window, 6)


def scan_documents(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add a ``spans`` column with all secrets found in each row's full text.

    Null or empty text has no spans. Rows are scanned independently, any existing ``spans`` column
    is replaced, and other columns are preserved. Empty input produces empty output.
    """
    return docs.withColumn("spans", scanner.spans(col("text")))


def redact_documents(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, with ``REDACTION_PLACEHOLDER``.

    All rows and columns are preserved, and null text stays null. If ``n_chars`` is present, it is
    recomputed for redacted text.
    """
    text = col("text")

    def redact(spans: Column) -> Column:
        return when(size(spans) == 0, text).otherwise(
            _redact_spans(text_or_empty(text), spans)
        )

    redacted_df = docs.withColumn("text", let(scanner.spans(text), redact))
    if "n_chars" not in docs.columns:
        return redacted_df
    n_chars = when(text.contains(REDACTION_PLACEHOLDER), length(text)).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars)


def _find_spans(
    text: Column,
    pattern: str,
    order: int,
    kind: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return the spans of the matches that satisfy ``predicate``.

    Offsets are computed as a prefix sum of gap and match lengths.
    """

    def make_span(match: Column, end: Column) -> Column:
        span = struct(end - length(match), lit(order), end, lit(kind))
        return when(predicate(match), span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, prefix_scan(lengths, operator.add), make_span)
        accepted = F.filter(spans, lambda span: span.isNotNull())
        return when(size(matches) > 0, accepted).otherwise(array()).cast(_SPANS_SCHEMA)

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Join the text segments outside the spans with ``REDACTION_PLACEHOLDER``."""

    def join_gaps(inputs: Column) -> Column:
        def extract_gap(index: Column) -> Column:
            start = coalesce(get(inputs.reach, index - 1), lit(0))
            stop = coalesce(get(spans, index).start, size(inputs.letters))
            gap = array_join(
                transform(index_range(start, stop), lambda i: inputs.letters[i]), ""
            )
            return when((start < stop) | index.isin(lit(0), size(spans)), gap)

        return array_join(
            transform(sequence(lit(0), size(spans)), extract_gap), REDACTION_PLACEHOLDER
        )

    running_max_end = prefix_scan(spans.end, greatest)
    return let(
        struct(split(text, "").alias("letters"), running_max_end.alias("reach")),
        join_gaps,
    )
