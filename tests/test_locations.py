"""Tests for the location dimension and the feed jobs that look up its surrogate keys."""

import pytest

from gridmart.plans.cleaning import feed_jobs
from gridmart.plans.locations import comparison, maintenance
from gridmart.plans.locations.dimension import LocationStore, parse_legacy_dimension
from gridmart.plans.locations.states import StateKeyOverflow, derive_state_keys
from gridmart.schema import (
    CUSTOMERS,
    INCIDENTS,
    LOCATION_KEYS,
    LOSSES,
    LOCATION_COLUMNS,
)
from gridmart.sources.tables import LEGACY_LOCATION_SCHEMA
from tests.support import assert_rows, make_df, make_raw_feed_df, read_csv_parts

INITIAL_LOCATIONS = [
    ("ITU", "SP", 2, 2, 202),
    ("BONITO", "BA", 1, 1, 101),
    ("BONITO", "SP", 1, 2, 102),
]
ADDED_LOCATIONS = [
    ("UNA", "BA", 3, 1, 301),
    ("ITU", "BA", 4, 1, 401),
    ("XAPURI", "AC", 5, 3, 503),
    ("ITU", None, 6, None, None),
]


def places(spark, locations):
    rows = [(*location[:2], position) for position, location in enumerate(locations)]
    return make_df(spark, rows, "cidade string, estado string, first_seen int")


def test_extend_continues_key_sequence_and_is_idempotent(spark, folder):
    store = LocationStore(spark, folder)
    store.rebuild(places(spark, INITIAL_LOCATIONS))

    assert store.extend(places(spark, ADDED_LOCATIONS + INITIAL_LOCATIONS)) == 4
    assert store.extend(places(spark, ADDED_LOCATIONS)) == 0

    assert list(store.versions.committed()) == [1, 2]
    assert_rows(store.place_keys(), INITIAL_LOCATIONS + ADDED_LOCATIONS)
    assert_rows(
        store.members(1).select(*LOCATION_COLUMNS, *LOCATION_KEYS), INITIAL_LOCATIONS
    )


def test_export_is_sorted_and_zero_padded(spark, folder):
    store = LocationStore(spark, folder)
    store.rebuild(places(spark, [("ITU", None), *INITIAL_LOCATIONS]))
    store.export()

    assert read_csv_parts(store.export_path) == (
        [*LOCATION_COLUMNS, *LOCATION_KEYS],
        [
            ["BONITO", "BA", "001", "01", "00101"],
            ["BONITO", "SP", "001", "02", "00102"],
            ["ITU", "SP", "002", "02", "00202"],
            ["ITU", "", "002", "", ""],
        ],
    )


def test_legacy_keys_leave_only_known_states_unpadded(spark, folder):
    store = LocationStore(spark, folder, legacy_keys=True)
    store.rebuild(places(spark, INITIAL_LOCATIONS))
    store.extend(places(spark, ADDED_LOCATIONS))

    added_df = store.members().filter("since_version = 2").select("id_cidade_estado")
    assert_rows(added_df, [(31,), (41,), (503,), (None,)])


def test_state_key_overflows_at_100_states_unless_widened(spark, folder):
    locations = [("ITU", f"S{number:03d}") for number in range(100)]
    store = LocationStore(spark, folder)
    with pytest.raises(StateKeyOverflow):
        store.rebuild(places(spark, locations))
    store.rebuild(places(spark, locations[:99]))
    with pytest.raises(StateKeyOverflow):
        store.extend(places(spark, locations))
    assert store.members().count() == 99

    wide_key_store = LocationStore(spark, f"{folder}/wide", state_digits=3)
    wide_key_store.rebuild(places(spark, locations))
    assert_rows(
        wide_key_store.place_keys().filter("id_estado = 100"),
        [("ITU", "S099", 1, 100, 1100)],
    )


def test_keys_of_alternate_spellings_are_not_reused(spark, folder):
    legacy_rows = [
        (1, "Itu", "SP", "1", "5", "105"),
        (2, "ITÚ ", "sp", "9.0", "07", "907"),
    ]
    store = LocationStore(spark, folder)
    store.adopt(
        parse_legacy_dimension(make_df(spark, legacy_rows, LEGACY_LOCATION_SCHEMA))
    )

    for location in [("UNA", "SP"), ("UNA", "BA")]:
        store.extend(places(spark, [location]))

    expected = [
        ("ITU", "SP", 1, 5, 105),
        ("UNA", "SP", 10, 5, 1005),
        ("UNA", "BA", 11, 8, 1108),
    ]
    assert_rows(store.place_keys(), expected)


def test_key_repair_preserves_previous_version(spark, odd_dir, folder):
    maintenance.repair_dimension_keys(spark, odd_dir, folder)

    versions = LocationStore(spark, folder).versions
    invalid_key_filter = "id_cidade_estado <> id_cidade * 100 + id_estado"
    assert not versions.read(1).filter(invalid_key_filter).isEmpty()
    assert versions.read(2).filter(invalid_key_filter).isEmpty()
    assert versions.read(1).count() == versions.read(2).count()


@pytest.fixture
def feeds(spark):
    return (
        make_raw_feed_df(
            spark, CUSTOMERS, [(1, "Sr. Zé", "Itú", "sp", " x", "2020-1-2")] * 2
        ),
        make_raw_feed_df(
            spark, INCIDENTS, [(5, "2024-02-30", "Una", "ba", "Queda, total", "1.50")]
        ),
        make_raw_feed_df(
            spark,
            LOSSES,
            [(7, "2024-03-01", " BA", "1", "2"), (8, None, "AC", None, "3")],
        ),
    )


def test_cleaned_feeds_are_written_in_loader_format(spark, feeds, folder):
    customers_df, incidents_df, losses_df = feeds
    store = LocationStore(spark, folder)
    for _ in range(2):
        feed_jobs.transform_customers(customers_df, store, folder)
        feed_jobs.transform_incidents(incidents_df, store, folder)
        feed_jobs.transform_losses(losses_df, store.state_keys(), folder)

    assert read_csv_parts(f"{folder}/clientes_tratado") == (
        [*CUSTOMERS.columns, *LOCATION_KEYS],
        [["1", "Ze", "ITU", "SP", " x", "02/01/2020", "001", "01", "00101"]],
    )
    assert read_csv_parts(f"{folder}/ocorrencias_tecnicas_tratado") == (
        [*INCIDENTS.columns, *LOCATION_KEYS],
        [["5", "", "UNA", "BA", "Queda, total", "1.50", "2", "2", "202"]],
    )
    header, records = read_csv_parts(f"{folder}/perdas_energia_tratado")
    assert header == [*LOSSES.columns, "id_estado"]
    assert sorted(map(",".join, records)) == ["7,01/03/2024,BA,1,2,2", "8,,AC,,3,"]
    assert store.members().count() == 2


def test_facts_have_no_location_keys_when_dimension_is_missing(spark, feeds, folder):
    _, incidents_df, losses_df = feeds
    store = LocationStore(spark, folder)
    feed_jobs.transform_incidents(incidents_df, store, folder)
    feed_jobs.transform_losses(losses_df, None, folder)

    assert (
        read_csv_parts(f"{folder}/ocorrencias_tecnicas_tratado")[0] == INCIDENTS.columns
    )
    assert read_csv_parts(f"{folder}/perdas_energia_tratado")[0] == LOSSES.columns
    assert not store.exists()


def test_key_repair_preserves_members_added_by_extension(spark, odd_dir, folder):
    extended_df = maintenance.extend_location_dimension(spark, odd_dir, folder)
    assert not extended_df.filter("is_new").isEmpty()
    maintenance.repair_dimension_keys(spark, odd_dir, folder)

    members_df = LocationStore(spark, folder).members()
    preserved_columns = (*LOCATION_COLUMNS, "id_cidade", "id_estado")
    assert_rows(
        members_df.select(*preserved_columns),
        extended_df.select(*preserved_columns).collect(),
    )
    assert members_df.filter(
        "id_cidade_estado != id_cidade * 100 + id_estado"
    ).isEmpty()


def test_state_count_is_unlimited_without_composite_key(spark):
    customers_df = make_raw_feed_df(
        spark, CUSTOMERS, [(n, "", "", f"{n:03d}", "", "") for n in range(1, 121)]
    )
    expected = [(f"{n:03d}", n) for n in range(1, 121)]

    assert_rows(
        derive_state_keys(customers_df, make_raw_feed_df(spark, INCIDENTS, [])),
        expected,
    )
    key_mapping_df = comparison.build_key_mapping(
        make_df(spark, [], LEGACY_LOCATION_SCHEMA), customers_df
    )
    assert_rows(key_mapping_df.select("estado", "new_id_estado"), expected)
