"""State keys, handled as a small in-memory map because the composite key limits their number."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_element_at

from gridmart.functions.constants import typed_literal
from gridmart.plans.feeds import normalize_locations
from gridmart.schema import POSITION

# Limit on the number of states collected to the driver, regardless of key width.
MAX_STATES = 10_000


class StateKeyOverflow(ValueError):
    """Raised when the number of states exceeds the composite key's capacity."""


def collect_state_aggregates(df: DataFrame, *agg_exprs: Column) -> list[Row]:
    """Collect per-state aggregates to the driver, including the null state."""
    state_rows = (
        df.groupBy("estado").agg(*agg_exprs).orderBy("estado").take(MAX_STATES + 1)
    )
    if len(state_rows) > MAX_STATES:
        raise StateKeyOverflow(f"There are more than {MAX_STATES} states")
    return state_rows


def collect_ordered_states(df: DataFrame, order_col: str) -> list[str]:
    """Collect the distinct non-null states, sorted by their minimum ``order_col`` value."""
    state_rows = collect_state_aggregates(df, F.min(order_col).alias("first"))
    non_null_rows = [row for row in state_rows if row.estado is not None]
    return [row.estado for row in sorted(non_null_rows, key=lambda row: row.first)]


def assign_state_keys(
    states: Sequence[str], start: int, digits: int | None = None
) -> dict[str, int]:
    """Assign consecutive keys from ``start``, checking that they fit in ``digits`` if given."""
    if digits and states and start + len(states) > 10**digits:
        raise StateKeyOverflow(f"A state key does not fit {digits} digits")
    return {state: key for key, state in enumerate(states, start)}


def _to_map_literal(keys: Mapping[str, int]) -> Column:
    return typed_literal(dict(keys), "map<string, bigint>")


def lookup_state_key(keys: Mapping[str, int]) -> Column:
    """Look up the row's state in ``keys``, returning null if it is missing."""
    return try_element_at(_to_map_literal(keys), col("estado"))


def create_state_key_df(spark: SparkSession, keys: Mapping[str, int]) -> DataFrame:
    """Create a DataFrame of state keys that Spark knows is small enough to broadcast."""
    return spark.tvf.explode(_to_map_literal(keys)).toDF("estado", "id_estado")


def get_min_state_keys(dimension: DataFrame) -> DataFrame:
    """Return the minimum non-null key per state, so that lookup joins do not fan out."""
    non_null_df = dimension.dropna(subset=["estado", "id_estado"])
    return non_null_df.groupBy("estado").agg(F.min("id_estado").alias("id_estado"))


def derive_state_keys(customers: DataFrame, incidents: DataFrame) -> DataFrame:
    """Derive the state keys of a dimension built from customers and extended with incidents.

    The keys depend only on the states, so no city column is read and nothing is written.
    """
    customer_states = collect_ordered_states(
        normalize_locations(customers.select("estado")), "estado"
    )
    incident_states = collect_ordered_states(
        normalize_locations(incidents.select(POSITION, "estado")), POSITION
    )
    keys = assign_state_keys(list(dict.fromkeys(customer_states + incident_states)), 1)
    return create_state_key_df(customers.sparkSession, keys)
