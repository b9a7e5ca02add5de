"""Tests for rekeying loaded facts after the dimension keys are reassigned."""

from gridmart.plans.locations.rekeying import (
    FACT_TABLES,
    KeyedFactStore,
    compare_fact_keys,
    rekey_loaded_facts,
)
from gridmart.schema import (
    CUSTOMERS,
    INCIDENT_TABLE,
    INCIDENTS,
    LOCATION_KEYS,
    LOSS_TABLE,
    LOSSES,
    LOCATION_COLUMNS,
)
from gridmart.sources.committed import VersionedTable
from gridmart.sources.tables import LEGACY_LOCATION_SCHEMA
from tests.support import (
    assert_rows,
    make_df,
    query,
    make_raw_feed_df,
    parametrize_runs,
    stop_at_call,
)


def test_rekey_updates_fact_location_keys_atomically(spark, folder):
    legacy_rows = [
        (1, "ITU", "SP", "57", "01", "5701"),
        (2, "UNA", "SP", "570", "1", "5701"),
    ]
    legacy_rows += [(3, "ABA", "BA", "1.0", "1", "101")]
    locations = [
        ("Una", "SP"),
        ("Itú", "sp"),
        ("Aba", "BA"),
        ("Xa", "AC"),
        ("Itu", None),
        ("Oz", "SP"),
    ]
    incident_rows = [
        (n, None, *location, "Queda", "2") for n, location in enumerate(locations, 1)
    ]
    loss_rows = [
        (1, None, "BA", "1", None),
        (1, None, "AC", "1", None),
        (2, None, "RJ", None, None),
    ]
    customers_df = make_raw_feed_df(
        spark,
        CUSTOMERS,
        [(None, None, *location, None, None) for location in locations[1:3]],
    )
    store = KeyedFactStore(spark, folder)
    first_release = store.load(
        make_df(spark, legacy_rows, LEGACY_LOCATION_SCHEMA),
        make_raw_feed_df(spark, INCIDENTS, incident_rows),
        make_raw_feed_df(spark, LOSSES, loss_rows),
    )

    with stop_at_call(VersionedTable, "write", 6):
        store.rekey(customers_df)
    assert store.release() == first_release
    assert_rows(
        store.dimension(first_release).select("id_cidade"), [(1,), (57,), (570,)]
    )

    second_release = store.rekey(customers_df)
    assert_rows(
        compare_fact_keys(store, INCIDENT_TABLE, first_release, second_release).drop(
            "table_name"
        ),
        [
            (1, 5701, 3, 2, 302, True),
            (2, 5701, 2, 2, 202, True),
            (3, 101, 1, 1, 101, False),
            (4, None, 4, 3, 403, True),
            (5, None, 5, None, None, True),
            (6, None, 6, 2, 602, True),
        ],
    )
    assert_rows(
        compare_fact_keys(store, LOSS_TABLE, first_release, second_release).drop(
            "table_name"
        ),
        [(1, None, None, 3, None, True), (2, None, None, None, None, False)],
    )
    third_release = store.rekey(customers_df)
    for table in FACT_TABLES:
        assert_rows(
            store.facts(table, third_release),
            store.facts(table, second_release).collect(),
        )
        before_df, after_df = (
            store.facts(table, release).drop(*LOCATION_KEYS)
            for release in (first_release, third_release)
        )
        assert_rows(after_df, before_df.collect())


@parametrize_runs([rekey_loaded_facts])
def test_each_fact_appears_once_with_matching_location_keys(spark, run):
    fact_ids_sql = """SELECT id_ocorrencia FROM current_incidents
        UNION ALL SELECT id_perda FROM current_losses"""
    assert_rows(run.result.select("id"), query(run.data_dir, fact_ids_sql))
    store = KeyedFactStore(spark, run.output_dir)
    fact_locations_df = store.facts(INCIDENT_TABLE, store.release()).select(
        *LOCATION_COLUMNS, *LOCATION_KEYS
    )
    assert fact_locations_df.subtract(store.dimension(store.release())).isEmpty()
