"""Tests that a full refresh of a large feed shuffles only candidate duplicates and orphans."""

from gridmart.operators import joins
from gridmart.operators.dedup import reduce_duplicates
from gridmart.plans.warehouse.full_refresh import _flag_duplicate_ids
from gridmart.schema import READINGS
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    make_df,
    settings,
    count_shuffled_rows,
)


def test_flags_duplicate_ids_and_orphans_without_shuffling_other_rows(spark):
    readings = [(n, n, n % 50, None) for n in range(2000)]
    readings += [(2000, 7, None, None), (2001, -1, 99, None)]
    readings = make_df(
        spark, readings, "posicao bigint, id_medicao bigint, id bigint, rule string"
    )

    with settings(spark, LARGE_DATA_CONF):
        duplicate_flags_df = _flag_duplicate_ids(readings, READINGS)
        orphan_flags_df = joins.with_orphan_flag(
            readings, spark.range(50), "id", ["posicao"], readings
        )
        assert (
            sum(
                count_shuffled_rows(duplicate_flags_df)
                + count_shuffled_rows(orphan_flags_df)
            )
            < 100
        )

    assert (
        duplicate_flags_df.count()
        == orphan_flags_df.filter("is_orphan IS NOT NULL").count()
        == 2002
    )
    assert_rows(
        duplicate_flags_df.dropna(subset="rule").select("posicao", "rule"),
        [(2000, "repeated_id")],
    )
    assert_rows(orphan_flags_df.filter("is_orphan").select("posicao"), [(2001,)])


def test_deduplication_is_exact_despite_filter_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    keys = [(None,), *((n,) for n in range(200))]

    with settings(spark, LARGE_DATA_CONF):
        df = make_df(spark, keys + keys[:30], "key bigint")
        assert_rows(
            reduce_duplicates(
                df, "key", lambda duplicates_df: duplicates_df.distinct()
            ),
            keys,
        )
