"""Tests for incremental merges: idempotency, out-of-order batches and failure recovery."""

from datetime import date, timedelta

import pytest

from gridmart.plans.incremental.customers import (
    customer_table,
    merge_customers,
    join_customers_as_of_reading,
)
from gridmart.plans.incremental.readings import MonthlyReadingsTable
from gridmart.schema import CUSTOMERS, READINGS
from gridmart.sources.committed import PartitionedTable
from tests.support import (
    LARGE_DATA_CONF,
    DELIVERY_DATE,
    assert_rows,
    make_df,
    make_raw_feed_df,
    settings,
    count_shuffled_rows,
    stop_at_call,
)

# Each row is (position, reading ID, reading date).
DELIVERIES = {
    1: [
        (1, 10, "2024-01-05"),
        (2, 11, "2024-02-05"),
        (3, 12, "2024-03-05"),
        (4, None, None),
    ],
    2: [(5, 10, "2024-02-06"), (6, 13, "junk"), (0, 12, "2024-04-01")],
}
EXPECTED_MERGED_ROWS = [
    (10, 5, "2024-02"),
    (11, 2, "2024-02"),
    (12, 3, "2024-03"),
    (13, 6, "unknown"),
]


def merge(readings, batch_id):
    rows = [
        (position, key, 1, day, "1", None, DELIVERY_DATE)
        for position, key, day in DELIVERIES[batch_id]
    ]
    return readings.merge(make_df(readings.table.spark, rows, READINGS.schema))


def assert_merged(readings):
    assert_rows(
        readings.table.read().select("id_medicao", "posicao", "ano_mes"),
        EXPECTED_MERGED_ROWS,
    )
    assert_rows(readings.quarantine.read().select("posicao"), [(4,)])


def test_correction_rewrites_only_affected_month_partitions(spark, folder):
    readings = MonthlyReadingsTable(spark, folder)
    merge(readings, 1)
    march_partition = readings.table.partitions()["2024-03"]

    assert merge(readings, 2) == ["2024-01", "2024-02", "unknown"]
    assert merge(readings, 1) == []
    assert readings.table.partitions()["2024-03"] == march_partition
    assert_merged(readings)


@pytest.mark.parametrize("first, second", [(1, 2), (2, 1)])
def test_failed_merge_can_be_retried_in_either_batch_order(
    spark, folder, first, second
):
    readings = MonthlyReadingsTable(spark, folder)
    merge(readings, first)
    rows_before_failure = readings.table.read().collect()
    with stop_at_call(PartitionedTable, "_save", 1):
        merge(readings, second)
    assert_rows(readings.table.read(), rows_before_failure)

    merge(readings, second)
    assert_merged(readings)


def test_second_batch_in_same_year_updates_quarantine(spark, folder):
    readings = MonthlyReadingsTable(spark, folder)
    rows = [(None, n, None, None, None) for n in (1, 2)]
    for batch in (rows[:1], rows):
        readings.merge(make_raw_feed_df(spark, READINGS, batch))

    assert_rows(readings.quarantine.read().select("posicao"), [(1,), (2,)])


def test_customer_upsert_replaces_entire_row(spark, folder):
    def make_customers_df(*rows):
        full_rows = [
            (key, name, None, None, customer_type, None)
            for key, name, customer_type in rows
        ]
        return make_raw_feed_df(spark, CUSTOMERS, full_rows)

    table = customer_table(spark, folder)
    merge_customers(
        table, make_customers_df((1, "Ana", "x"), (2, "Bia", None), (3, "Cris", "y"))
    )
    updates_df = make_customers_df(
        (1, "Ana", None), (2, "Dra. BIA", None), (4, "Dé", "z")
    )
    for expected_actions in (
        ["updated", "unchanged", "unchanged", "inserted"],
        ["unchanged"] * 4,
    ):
        merge_customers(table, updates_df)
        stored_df = table.read().select("id_cliente", "tipo_cliente", "action")
        assert_rows(
            stored_df, zip([1, 2, 3, 4], [None, None, "y", "z"], expected_actions)
        )


def test_as_of_join_shuffles_readings_once_regardless_of_customer_version_count(spark):
    def date_at(offset):
        return date(2023, 1, 1) + timedelta(offset)

    customer_history = [
        (n, 1, None, f"C{n}", "SP", None, None, date_at(3 * n)) for n in range(50)
    ]
    customer_history.append((50, 2, None, "ITU", "SP", None, None, date_at(0)))
    rows = [
        (n, 1 if n < 160 else 2, str(date_at(n)), None, None) for n in range(-1, 2000)
    ]
    readings_df = make_raw_feed_df(spark, READINGS, [(5, 2, None, None, None), *rows])

    with settings(spark, LARGE_DATA_CONF):
        joined_df = join_customers_as_of_reading(
            readings_df, make_df(spark, customer_history, CUSTOMERS.schema)
        )
        assert sum(count_shuffled_rows(joined_df)) < 1.5 * len(rows)

    expected_cities = [
        (n, f"C{min(n // 3, 49)}" if n < 160 else "ITU") for n in range(2000)
    ]
    assert_rows(
        joined_df.select("id_medicao", "cidade"), [(-1, None), *expected_cities]
    )


def test_correction_does_not_shuffle_unchanged_rows_in_partition(
    spark, folder, monkeypatch
):
    readings = MonthlyReadingsTable(spark, folder)
    shuffled_row_counts = []
    original_save = PartitionedTable._save
    rows = [(n, n, 1, "2024-01-05", "1", None, DELIVERY_DATE) for n in range(1000)]
    readings.merge(make_df(spark, rows, READINGS.schema))

    def spy_save(table, df, *args):
        shuffled_row_counts.extend(count_shuffled_rows(df))
        original_save(table, df, *args)

    monkeypatch.setattr(PartitionedTable, "_save", spy_save)
    with settings(spark, LARGE_DATA_CONF):
        readings.merge(make_df(spark, [(1000, *rows[7][1:])], READINGS.schema))

    assert 0 < sum(shuffled_row_counts) < 50
    expected = [(n, 1000 if n == 7 else n) for n in range(1000)]
    assert_rows(readings.table.read().select("id_medicao", "posicao"), expected)
