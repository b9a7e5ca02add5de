"""Composite location keys: the city key followed by a fixed-width state key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lpad,
    raise_error,
    try_add,
    try_multiply,
    when,
)

CITY_DIGITS = 3
STATE_DIGITS = 2


def zero_pad(key: Column, digits: int) -> Column:
    """Zero-pad the key to at least ``digits`` digits; unlike ``lpad``, this never truncates."""
    text = key.cast("string")
    return when(key.between(0, 10**digits - 1), lpad(text, digits, "0")).otherwise(text)


def composite_key(
    city_key: Column, state_key: Column, state_digits: int = STATE_DIGITS
) -> Column:
    """Build the numeric composite key. Fails the job if a state key overflows ``state_digits``."""
    limit = 10**state_digits
    overflow_error = raise_error(lit(f"A state key does not fit {state_digits} digits"))
    return when(state_key >= limit, overflow_error).otherwise(
        city_key * limit + state_key
    )


def try_composite_key(
    city_key: Column, state_key: Column, state_digits: int = STATE_DIGITS
) -> Column:
    """Build the numeric composite key, or return null if either key is null or out of range."""
    limit = 10**state_digits
    key = try_add(try_multiply(city_key, lit(limit)), state_key)
    return when((city_key >= 0) & state_key.between(0, limit - 1), key)


def composite_key_text(
    city_key: Column, state_key: Column, state_digits: int = STATE_DIGITS
) -> Column:
    """Build the composite key as a zero-padded string: city 7 in state 3 is '00703'."""
    return concat(zero_pad(city_key, CITY_DIGITS), zero_pad(state_key, state_digits))


def unpadded_composite_key(city_key: Column, state_key: Column) -> Column:
    """Concatenate the keys without padding, as in legacy dimensions. Such keys can collide."""
    return concat(city_key.cast("string"), state_key.cast("string")).cast("bigint")
