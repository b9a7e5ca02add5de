"""Location dimension with one member per (city, state) and three surrogate keys.

A full build assigns keys to city names and states alphabetically. An incremental load preserves
existing keys and assigns keys to new pairs and states in order of first appearance. A member with
a null state has neither a state key nor a composite key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
)

from gridmart.functions import keys
from gridmart.functions.numbers import parse_whole_number
from gridmart.operators.dedup import first_per_key
from gridmart.operators.joins import join_null_safe, lookup_join, union_all
from gridmart.operators.numbering import with_row_number
from gridmart.plans.feeds import normalize_locations
from gridmart.plans.locations.states import (
    lookup_state_key,
    get_min_state_keys,
    assign_state_keys,
    collect_state_aggregates,
    create_state_key_df,
    collect_ordered_states,
)
from gridmart.schema import LOCATION_KEYS, LOCATION_TABLE, LOCATION_COLUMNS, POSITION
from gridmart.sources.committed import VersionedTable
from gridmart.sources.csv_export import write_export
from gridmart.sources.tables import create_empty_df

# ``source`` records the member's origin, if provided. A ``retired`` row is a duplicate spelling of
# a member in an imported legacy dimension; it is retained so that its keys are never reused.
STORED_SCHEMA = (
    "cidade string, estado string, id_cidade bigint, id_estado bigint, id_cidade_estado bigint, "
    "since_version int, source string, retired boolean"
)


def member_sort_order() -> list[Column]:
    """Return the dimension's storage sort order: state (nulls last), then city."""
    return [asc_nulls_last("estado"), asc("cidade")]


def extract_locations(feed: DataFrame) -> DataFrame:
    """Return a raw feed's distinct normalized locations, with min position as ``first_seen``."""
    locations = normalize_locations(feed.select(POSITION, *LOCATION_COLUMNS))
    return locations.groupBy(*LOCATION_COLUMNS).agg(F.min(POSITION).alias("first_seen"))


def parse_legacy_dimension(legacy: DataFrame) -> DataFrame:
    """Normalize the legacy dimension's locations and parse its string keys, keeping all rows."""
    parsed_keys = {key: parse_whole_number(col(key)) for key in LOCATION_KEYS}
    return normalize_locations(legacy).withColumns(parsed_keys)


def get_legacy_members(legacy: DataFrame) -> DataFrame:
    """Parse and deduplicate the legacy dimension, keeping the first row per location."""
    return first_per_key(
        parse_legacy_dimension(legacy), LOCATION_COLUMNS, POSITION
    ).drop(POSITION)


def assign_surrogate_keys(
    locations: DataFrame, state_digits: int | None = None
) -> DataFrame:
    """Key distinct ``locations`` alphabetically from 1. Same-named cities share a city key."""
    state_keys = assign_state_keys(
        collect_ordered_states(locations, "estado"), 1, state_digits
    )
    # The state count was bounded above, so the per-city lists are small. Using them avoids a join.
    details = collect_list(struct(*locations.drop("cidade").columns))
    cities = with_row_number(
        locations.groupBy("cidade").agg(details.alias("details")),
        ["cidade"],
        "id_cidade",
    )
    members = cities.select("cidade", inline("details"), "id_cidade")
    return members.withColumn("id_estado", lookup_state_key(state_keys))


def build_members(
    locations: DataFrame, state_digits: int = keys.STATE_DIGITS
) -> DataFrame:
    """Assign city, state and composite keys. ``state_digits`` limits the number of states."""
    composite = keys.composite_key(col("id_cidade"), col("id_estado"), state_digits)
    return assign_surrogate_keys(locations, state_digits).withColumn(
        "id_cidade_estado", composite
    )


class LocationStore:
    """Versioned storage for the location dimension in an output directory.

    Args:
        state_digits: Number of digits reserved for the state in the composite key.
        legacy_keys: Leave the state unpadded in the composite key of a location added to an
            existing state. These keys can collide; use only for data already keyed this way.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        *,
        state_digits: int = keys.STATE_DIGITS,
        legacy_keys: bool = False,
    ):
        self.export_path = f"{output_dir}/{LOCATION_TABLE.name}"
        self.versions = VersionedTable(
            spark, f"{self.export_path}_versions", STORED_SCHEMA
        )
        self.state_digits = state_digits
        self.legacy_keys = legacy_keys

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return self.version() is not None

    def version(self) -> int | None:
        """Return the latest committed version number, if any."""
        return self.versions.newest()

    def members(self, version: int | None = None) -> DataFrame:
        """Return one row per location in the given or latest version; empty if none is stored."""
        return self.versions.read(version).filter(~col("retired")).drop("retired")

    def place_keys(self) -> DataFrame:
        """Return each location with its three surrogate keys."""
        return self.members().select(*LOCATION_COLUMNS, *LOCATION_KEYS)

    def state_keys(self) -> DataFrame:
        """Return each state with its surrogate key."""
        state_rows = collect_state_aggregates(
            get_min_state_keys(self.versions.read()), F.min("id_estado")
        )
        return create_state_key_df(self.versions.spark, dict(state_rows))

    def rebuild(self, locations: DataFrame) -> None:
        """Rebuild the dimension from ``locations``, reassigning all keys."""
        self.replace(build_members(locations, self.state_digits))

    def adopt(self, legacy: DataFrame) -> None:
        """Replace the dimension with parsed legacy rows; only the first per location is active."""
        first_positions = legacy.groupBy(*LOCATION_COLUMNS).agg(
            F.min(POSITION).alias(POSITION)
        )
        active = first_positions.select(POSITION, lit(False).alias("retired"))
        self.replace(legacy.join(active, POSITION, "left").fillna(True, "retired"))

    def repair(self) -> None:
        """Write a new version with composite keys recomputed from the city and state keys."""
        composite = keys.try_composite_key(
            col("id_cidade"), col("id_estado"), self.state_digits
        )
        self.replace(self.versions.read().withColumn("id_cidade_estado", composite))

    def extend(self, locations: DataFrame) -> int:
        """Insert new members from distinct ``locations`` by ``first_seen`` and return their count.

        Nothing is written if there are no new locations, so the merge is idempotent.
        """
        existing = self.versions.read()
        new_locations = join_null_safe(
            locations, existing, LOCATION_COLUMNS, "left_anti"
        )
        new_locations = with_row_number(new_locations, ["first_seen"], "arrival")
        state_stats = collect_state_aggregates(
            union_all([existing, new_locations]),
            count("arrival").alias("n_unseen"),
            F.min("arrival").alias("first_arrival"),
            F.min("id_estado").alias("key"),
            F.max("id_estado").alias("last_state"),
            F.max("id_cidade").alias("last_city"),
        )
        n_added = sum(state.n_unseen for state in state_stats)
        if n_added:
            self.replace(union_all([existing, self._keyed(new_locations, state_stats)]))
        return n_added

    def replace(self, df: DataFrame) -> None:
        """Sort rows that already have surrogate keys and write them as the next version."""
        empty_df = create_empty_df(self.versions.spark, self.versions.schema)
        defaults = {"since_version": self.versions.next_number(), "retired": False}
        aligned_df = (
            union_all([empty_df, df]).select(*empty_df.columns).fillna(defaults)
        )
        self.versions.write(aligned_df.orderBy(*member_sort_order()))

    def with_keys(self, cleaned: DataFrame, raw: DataFrame) -> DataFrame:
        """Join the three location keys onto ``cleaned``, which derives from the feed ``raw``."""
        locations = normalize_locations(raw.select(*LOCATION_COLUMNS))
        return lookup_join(
            cleaned,
            self.place_keys(),
            LOCATION_COLUMNS,
            spread_by=[POSITION],
            key_source=locations,
        )

    def with_padded_keys(self, df: DataFrame) -> DataFrame:
        """Format the three location keys as zero-padded strings."""
        city_key = col("id_cidade")
        state_key = col("id_estado")
        composite = col("id_cidade_estado")
        digits = keys.CITY_DIGITS + self.state_digits
        return df.withColumns(
            {
                "id_cidade": keys.zero_pad(city_key, keys.CITY_DIGITS),
                "id_estado": keys.zero_pad(state_key, self.state_digits),
                "id_cidade_estado": keys.zero_pad(composite, digits),
            }
        )

    def export(self) -> None:
        """Overwrite the CSV export with the latest version."""
        members = self.place_keys().orderBy(*member_sort_order())
        write_export(self.with_padded_keys(members), self.export_path)

    def _keyed(self, new_locations: DataFrame, state_stats: Sequence[Row]) -> DataFrame:
        """Assign the next sequential keys to new locations, reusing existing state keys."""

        def get_max_key(field: str) -> int:
            return max(
                (row[field] for row in state_stats if row[field] is not None), default=0
            )

        affected_states = [
            row for row in state_stats if row.n_unseen and row.estado is not None
        ]
        affected_states.sort(key=lambda row: row.first_arrival)
        existing_keys = {
            row.estado: row.key for row in affected_states if row.key is not None
        }
        new_states = [row.estado for row in affected_states if row.key is None]
        state_keys = existing_keys | assign_state_keys(
            new_states, get_max_key("last_state") + 1, self.state_digits
        )
        city_key = col("arrival") + get_max_key("last_city")
        state_key = lookup_state_key(state_keys)
        composite = keys.composite_key(city_key, state_key, self.state_digits)
        if self.legacy_keys:
            unpadded = keys.unpadded_composite_key(
                city_key, lookup_state_key(existing_keys)
            )
            composite = coalesce(unpadded, composite)
        return new_locations.withColumns(
            dict(zip(LOCATION_KEYS, (city_key, state_key, composite)))
        )
