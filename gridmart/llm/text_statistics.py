"""Language-agnostic text statistics used as classifier features."""

from __future__ import annotations

import math
import sys
import unicodedata
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from gridmart.llm.batches import distribute_package
from gridmart.llm.corpus import text_or_empty

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "distinct_words",
    "distinct_trigrams",
    "distinct_lines",
    "doubled_words",
    "commonest_word",
    "capitals",
    "letters",
    "digits",
    "pauses",
    "exclamations",
    "symbols",
)
_CAPITAL, _LETTER, _DIGIT, _PAUSE, _EXCLAMATION, _SYMBOL, _SPACE = range(7)


def compute_text_statistics(spark: SparkSession, text: Column) -> Column:
    """Return the statistics of the full text as an array in ``STATISTIC_NAMES`` order.

    All values are 0 if the text is null or has no words.
    """

    @arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [measure(text.as_py()) for text in texts], pa.list_(pa.float64())
        )

    distribute_package(spark)
    return statistics_udf(text_or_empty(text))


def measure(text: str) -> list[float]:
    """Compute the ``STATISTIC_NAMES`` values for one text: three log-scaled sizes, then ratios."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTIC_NAMES)
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    counts = Counter(words)
    word_to_id = dict(zip(counts, range(len(counts))))
    word_ids = np.fromiter(map(word_to_id.get, words), np.int64, len(words))
    trigrams = np.sort(
        (word_ids[:-2] * len(counts) + word_ids[1:-1]) * len(counts) + word_ids[2:]
    )
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    category_counts = np.bincount(
        _character_category_table()[code_points], minlength=_SPACE
    )[:_SPACE]
    return [
        math.log(len(words)),
        math.log(category_counts.sum() / len(words)),
        math.log(len(words) / len(lines)),
        len(counts) / len(words),
        1 - np.count_nonzero(trigrams[1:] == trigrams[:-1]) / max(len(trigrams), 1),
        len(set(lines)) / len(lines),
        np.count_nonzero(word_ids[1:] == word_ids[:-1]) / len(words),
        (max(counts.values()) - 1) / len(words),
        *(category_counts / category_counts.sum()).tolist(),
    ]


@cache
def _character_category_table() -> np.ndarray:
    """Build a lookup table from code point to character category.

    Characters beyond the first two Unicode planes are nearly all ideographs and count as letters.
    """
    categories = np.full(sys.maxunicode + 1, _LETTER, np.uint8)
    categories[:0x20000] = [
        _classify_character(chr(code_point)) for code_point in range(0x20000)
    ]
    return categories


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _SPACE
    if character in "!?":
        return _EXCLAMATION
    is_punctuation = character in ".,;:'\"。、，" or category in (
        "Pd",
        "Ps",
        "Pe",
        "Pi",
        "Pf",
    )
    return _PAUSE if is_punctuation else _SYMBOL
