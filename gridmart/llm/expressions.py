"""Helpers for array expressions that scale near-linearly with text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    A named column does not guarantee this: the optimizer may inline its expression into a filter
    or a lambda, where it is re-evaluated for every element.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def index_range(start: Column, stop: Column, step: int = 1) -> Column:
    """Build an index array like Python's ``range``, empty unless ``start < stop``."""
    return when(start < stop, sequence(start, stop - 1, lit(step))).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative operation.

    The stride doubles on each pass. This avoids appending to an accumulator, which would copy it
    for every element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        n_passes = ceil(log2(size(array) + 1))
        return aggregate(index_range(lit(0), n_passes), array, scan_step)

    return let(values, scan)
