"""Tests for the generic operators against brute-force references and under data skew."""

import math
from datetime import date, timedelta
from functools import cache
from itertools import combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, spark_partition_id, when

from gridmart.operators import similarity
from gridmart.operators.columns import normalize_headers, standardize_date_columns
from gridmart.operators.components import with_connected_components
from gridmart.operators.dedup import first_per_key, last_per_key
from gridmart.operators.history import build_change_history, lookup_as_of
from gridmart.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    with_orphan_flag,
    filter_by_key_ranges,
)
from gridmart.operators.numbering import with_row_number
from gridmart.operators.quantiles import exact_percentiles
from gridmart.sources.committed import PartitionedTable
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    make_df,
    get_physical_plan,
    settings,
)

START_DATE = date(2024, 1, 1)


@cache
def edit_distance(a, b):
    if not (a and b):
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return [(node, min(component)) for node, component in components.items()]


def random_words(seed, count):
    rng = Random(seed)
    words = ("".join(rng.choices("abø💡", k=rng.randint(1, 8))) for _ in range(count))
    return sorted({(rng.choice("xy"), word) for word in words})


def test_deduplication_preserves_entire_row_including_nulls(spark):
    rows = [
        ("a", 2, None, "y"),
        ("a", 1, 5, None),
        (None, 3, 1, "z"),
        (None, 4, None, None),
    ]
    df = make_df(
        spark, rows, "key string, position int, number int, text string"
    ).repartition(3)

    assert_rows(first_per_key(df, ["key"], "position"), rows[1:3])
    assert_rows(last_per_key(df, ["key"], "position"), [rows[0], rows[3]])


def test_normalize_headers_rejects_name_collisions(spark):
    assert normalize_headers(spark.range(1).toDF(" Data Adesão ")).columns == [
        "data_adesão"
    ]
    with pytest.raises(ValueError, match="a_b"):
        normalize_headers(make_df(spark, [], "`A b` int, a_b int"))


def test_standardizes_only_date_compatible_columns(spark):
    df = make_df(
        spark, [("x", START_DATE, 7)], "updated_by string, Data date, data_count int"
    )

    assert_rows(standardize_date_columns(df), [(None, "01/01/2024", 7)])
    assert_rows(standardize_date_columns(df, ["Data"]), [("x", "01/01/2024", 7)])


def test_row_numbers_are_contiguous_across_partitions(spark):
    with settings(spark, LARGE_DATA_CONF):
        numbered_df = with_row_number(
            spark.range(5000).repartition(7), [desc("id")], "n", start=10
        )

        assert numbered_df.rdd.getNumPartitions() > 1
        assert_rows(numbered_df, [(value, 5009 - value) for value in range(5000)])
        assert with_row_number(spark.range(0), ["id"], "n").isEmpty()


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_distributes_hot_key_across_partitions(spark, hot_key):
    n_rows, id_col = 900_000, col("id")
    facts_df = spark.range(n_rows).withColumn(
        "key", when(id_col % 3 == 0, hot_key).otherwise(id_col)
    )
    lookup_df = make_df(spark, [(None, 1), (7, 1), (8, 1)], "key int, found int")

    with settings(spark, LARGE_DATA_CONF):
        joined_df = lookup_join(facts_df, lookup_df, ["key"], spread_by=["id"])
        partition_counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(F.count("*"), F.count("found"))
            .collect()
        )

    _, row_counts, match_counts = zip(*partition_counts)
    assert (sum(row_counts), sum(match_counts)) == (n_rows, n_rows // 3 + 2)
    assert max(row_counts) < n_rows / 5


def test_orphan_check_distributes_exact_duplicates_across_partitions(spark):
    duplicates_df = spark.range(800_000, numPartitions=32).select(
        (col("id") * 0).alias("key")
    )

    with settings(spark, LARGE_DATA_CONF):
        flagged_df = with_orphan_flag(
            duplicates_df, spark.range(1, 5).toDF("key"), "key", ["key"]
        )
        partition_counts = (
            flagged_df.groupBy(spark_partition_id())
            .agg(count_if("is_orphan"))
            .collect()
        )

    _, orphan_counts = zip(*partition_counts)
    assert sum(orphan_counts) == 800_000 and max(orphan_counts) < 300_000


@pytest.mark.parametrize("step", [1_000_000, 7])
def test_prefilter_avoids_shuffling_stored_table_for_any_batch_size(spark, step):
    stored_df = spark.range(1_000_000)
    batch_df = spark.range(0, 1_000_000, step).selectExpr("int(id)")
    with settings(spark, LARGE_DATA_CONF):
        filtered_df = prefilter_by_keys(stored_df, batch_df, "id")
        assert filtered_df.filter(f"id % {step} = 0").count() == batch_df.count()
        assert filtered_df.count() <= 1.01 * batch_df.count()
        plan = get_physical_plan(filtered_df)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(id" not in plan


def test_key_range_filter_prunes_pages_of_sorted_table_for_sparse_keys(spark, folder):
    table = PartitionedTable(
        spark, folder, "id bigint, part string", "part", sort_by=["id"]
    )
    unsorted_df = spark.range(1_000_000).selectExpr(
        "id * 7919 % 1000000 AS id", "'a' AS part"
    )
    table.replace(["a"], unsorted_df)
    keys = [(0,), (500_000,), (999_999,)]

    result_df = filter_by_key_ranges(
        table.read(), make_df(spark, [*keys, (None,)], "id bigint"), "id"
    )

    assert sorted(row[:1] for row in result_df.collect()) == keys
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 100_000
    assert filter_by_key_ranges(
        table.read(), make_df(spark, [(None,)], "id bigint"), "id"
    ).isEmpty()


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    chain = Random(4).sample(range(300), 300)
    edges = [*pairwise(chain), *((350, leaf) for leaf in range(300, 390)), (395, 395)]

    result_df = with_connected_components(
        spark.range(400).toDF("node"), make_df(spark, edges, "a long, b long")
    )
    assert_rows(result_df, reference_connected_components(range(400), edges))


def test_single_edit_edges_yield_same_components_as_brute_force(spark):
    words = random_words(1, 300)
    reference_edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(words), 2)
        if a[0] == b[0] and edit_distance(a[1], b[1]) == 1
    ]
    node_rows = [(node_id, *word) for node_id, word in enumerate(words)]
    nodes_df = make_df(spark, node_rows, "node int, block string, text string")

    edges = similarity.build_single_edit_edges(nodes_df, ["block"], "text").collect()
    assert {tuple(sorted(edge)) for edge in edges} <= set(reference_edges)
    assert reference_connected_components(
        range(len(words)), edges
    ) == reference_connected_components(range(len(words)), reference_edges)


@pytest.mark.parametrize("longest_by_deletion", [4, 40])
def test_nearest_matches_agree_with_brute_force(
    spark, monkeypatch, longest_by_deletion
):
    monkeypatch.setattr(similarity, "LONGEST_BY_DELETION", longest_by_deletion)
    probes = random_words(2, 400)
    targets = random_words(3, 120)
    expected = []
    for block, word in probes:
        distance, nearest = min(
            (edit_distance(word, t), t) for b, t in targets if b == block
        )
        expected += [(block, word, nearest, distance)] * (distance <= 2)

    input_dfs = [
        make_df(spark, words, "block string, text string")
        for words in (probes, targets)
    ]
    assert_rows(
        similarity.find_nearest_matches(*input_dfs, ["block"], "text", 2), expected
    )


@pytest.mark.parametrize("block_size", [1, 7, 10_000])
def test_change_history_is_independent_of_block_size(spark, block_size):
    rng = Random(6)
    rows = [
        (
            rng.choice([1, 1, 1, 2]),
            n,
            rng.choice(["a", "a", "a", None]),
            START_DATE + timedelta(n),
        )
        for n in range(-20, 150)
    ]
    expected = []
    for key, key_rows in groupby(sorted(rows), lambda row: row[0]):
        starts = [next(run)[2:] for _, run in groupby(key_rows, lambda row: row[2])]
        ends = [day for _, day in starts[1:]] + [None]
        expected += [
            (key, n + 1, *starts[n], end, end is None) for n, end in enumerate(ends)
        ]

    df = make_df(spark, rows, "key int, position bigint, value string, day date")
    assert_rows(
        build_change_history(df, "key", "position", ["value"], "day", block_size),
        expected,
    )


def test_as_of_lookup_returns_highest_version_known_on_fact_date(spark):
    rng = Random(7)
    versions = [
        (n % 3, START_DATE + timedelta(n + rng.randrange(70)), n) for n in range(90)
    ]
    facts = [
        (key, START_DATE + timedelta(n))
        for key in (0, 1, 2, 9, None)
        for n in range(-3, 170)
    ]
    expected = [
        (
            key,
            day,
            max(
                (n for k, known_from, n in versions if k == key and known_from <= day),
                default=None,
            ),
        )
        for key, day in facts
    ]

    result_df = lookup_as_of(
        make_df(spark, [*facts, (1, None)], "key int, day date"),
        make_df(
            spark, [*versions, (None, START_DATE, 99)], "key int, known date, n int"
        ),
        "key",
        fact_day="day",
        known_from="known",
        order="n",
        spread_by=["day"],
    )
    assert_rows(result_df, [*expected, (1, None, None)])


def test_percentiles_are_exact_across_buckets(spark):
    rng = Random(8)
    group_sizes = {"one": 1, "ten": 10, None: 777}
    groups = {
        key: sorted(rng.choices(range(-50, 50), k=size))
        for key, size in group_sizes.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in [None, *values]]
    percentiles = {"p50": 50, "p90": 90}

    result_df = exact_percentiles(
        make_df(spark, rows, "key string, v int"), ["key"], "v", percentiles, 7
    )
    assert_rows(
        result_df,
        [
            (
                key,
                *(
                    values[math.ceil(len(values) * p / 100) - 1]
                    for p in percentiles.values()
                ),
            )
            for key, values in groups.items()
        ],
    )
