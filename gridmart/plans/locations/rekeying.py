"""Migration of loaded facts to the surrogate keys of a rebuilt location dimension."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from gridmart.concurrency import run_concurrently
from gridmart.operators.joins import lookup_join, union_all
from gridmart.plans.feeds import get_latest_records
from gridmart.plans.locations.comparison import lookup_legacy_keys
from gridmart.plans.locations.dimension import (
    LocationStore,
    parse_legacy_dimension,
    extract_locations,
)
from gridmart.schema import (
    CUSTOMERS,
    ID,
    INCIDENT_TABLE,
    INCIDENTS,
    LOCATION_KEYS,
    LOSS_TABLE,
    LOSSES,
    LOCATION_COLUMNS,
    POSITION,
    Table,
    to_dataframe_schema,
)
from gridmart.sources.committed import VersionedTable
from gridmart.sources.tables import read_feed, read_feeds, read_legacy_locations
from gridmart.workspace import resolve_job_folder

FACT_TABLES = (INCIDENT_TABLE, LOSS_TABLE)
_KEYS_STRUCT = "struct<id_cidade: bigint, id_estado: bigint, id_cidade_estado: bigint>"
KEY_MAP_SCHEMA = f"cidade string, estado string, old {_KEYS_STRUCT}, new {_KEYS_STRUCT}"


class KeyedFactStore:
    """Versioned storage for incident and loss facts and the dimension version they reference.

    A *release* pins one version of each fact table and of the dimension. It is committed after
    all three are written, and readers resolve versions through it. Publishing is therefore atomic:
    even if a job fails, readers see the old facts with the old keys or the new facts with the new.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        base_dir = f"{output_dir}/keyed_facts"
        self._store = LocationStore(spark, base_dir)
        self._facts = {
            table: VersionedTable(
                spark,
                f"{base_dir}/{table.name}",
                to_dataframe_schema({POSITION: ID, **table.types}),
            )
            for table in FACT_TABLES
        }
        self._key_maps = VersionedTable(spark, f"{base_dir}/key_map", KEY_MAP_SCHEMA)
        self._releases = VersionedTable(
            spark, f"{base_dir}/releases", "dimension_version int"
        )

    def release(self) -> int | None:
        """Return the latest release number, if any."""
        return self._releases.newest()

    def facts(self, table: Table, release: int) -> DataFrame:
        """Read a fact table as of the given release."""
        return self._facts[table].read(release)

    def dimension(self, release: int) -> DataFrame:
        """Return the locations and keys of the dimension version pinned by the release."""
        (version,) = self._releases.read(release).first()
        return self._store.members(version).select(*LOCATION_COLUMNS, *LOCATION_KEYS)

    def key_map(self, release: int) -> DataFrame:
        """Return each location's ``old`` and ``new`` keys from the release's key migration."""
        return self._key_maps.read(release)

    def load(self, legacy: DataFrame, incidents: DataFrame, losses: DataFrame) -> int:
        """Publish the latest record of each fact with keys from the legacy dimension."""
        self._store.adopt(parse_legacy_dimension(legacy))
        keyed_facts = {
            INCIDENT_TABLE: lookup_legacy_keys(
                get_latest_records(incidents, INCIDENTS), legacy
            ),
            LOSS_TABLE: self._with_state_keys(get_latest_records(losses, LOSSES)),
        }
        return self._publish(keyed_facts, self._next_release())

    def rekey(self, customers: DataFrame) -> int:
        """Rebuild the dimension from customers and publish the facts with the new keys.

        Facts are joined on location because their old keys can be null or non-unique. Locations
        found only in incidents are appended to the new dimension.
        """
        old_release = self.release()
        new_release = self._next_release()
        incidents, losses = (
            self.facts(table, old_release).drop(*LOCATION_KEYS) for table in FACT_TABLES
        )
        self._store.rebuild(extract_locations(customers))
        self._store.extend(
            incidents.groupBy(*LOCATION_COLUMNS).agg(
                F.min(POSITION).alias("first_seen")
            )
        )
        dimensions = {
            "old": self.dimension(old_release),
            "new": self._store.place_keys(),
        }
        combined = union_all(
            members.select(*LOCATION_COLUMNS, struct(*LOCATION_KEYS).alias(label))
            for label, members in dimensions.items()
        )
        self._key_maps.write(
            combined.groupBy(*LOCATION_COLUMNS).agg(
                *(F.max(x).alias(x) for x in dimensions)
            ),
            new_release,
        )
        new_keys = self.key_map(new_release).select(*LOCATION_COLUMNS, "new.*")
        rekeyed_facts = {
            INCIDENT_TABLE: lookup_join(
                incidents, new_keys, LOCATION_COLUMNS, spread_by=[POSITION]
            ),
            LOSS_TABLE: self._with_state_keys(losses),
        }
        return self._publish(rekeyed_facts, new_release)

    def _with_state_keys(self, losses: DataFrame) -> DataFrame:
        return lookup_join(
            losses, self._store.state_keys(), ["estado"], spread_by=[POSITION]
        )

    def _next_release(self) -> int:
        """Return the next release number, skipping any used by jobs that failed to publish."""
        return max(
            table.next_number() for table in (self._key_maps, *self._facts.values())
        )

    def _publish(self, facts: Mapping[Table, DataFrame], release: int) -> int:
        writes = [
            partial(self._facts[table].write, df, release)
            for table, df in facts.items()
        ]
        run_concurrently(self.spark, writes)
        version = lit(self._store.version()).alias("dimension_version")
        self._releases.write(
            self.spark.range(1, numPartitions=1).select(version), release
        )
        return release


def compare_fact_keys(
    store: KeyedFactStore, table: Table, old_release: int, new_release: int
) -> DataFrame:
    """Return each fact's keys in ``new_release`` with its most granular key in ``old_release``."""
    keys = [name for name in LOCATION_KEYS if name in table.types]
    old_keys = store.facts(table, old_release).select(
        *table.key, struct(*keys).alias("old")
    )
    return (
        store.facts(table, new_release)
        .join(old_keys, list(table.key))
        .select(
            lit(table.name).alias("table_name"),
            col(table.key[0]).alias("id"),
            col("old")[keys[-1]].alias("old_key"),
            *(
                key if key in keys else lit(None).cast(ID).alias(key)
                for key in LOCATION_KEYS
            ),
            (col("old") != struct(*keys)).alias("changed"),
        )
    )


def rekey_loaded_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the dimension from customers and migrate the stored facts to the new keys.

    If the output directory has no facts, they are first loaded with the legacy dimension's keys.
    """
    store = KeyedFactStore(spark, resolve_job_folder(spark, output_dir))
    old_release = store.release() or store.load(
        read_legacy_locations(spark, data_dir),
        *read_feeds(spark, data_dir, INCIDENTS, LOSSES),
    )
    new_release = store.rekey(read_feed(spark, data_dir, CUSTOMERS))
    return union_all(
        compare_fact_keys(store, table, old_release, new_release)
        for table in FACT_TABLES
    )
