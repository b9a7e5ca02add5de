"""Tests that the approximate reports stay within their error bounds."""

from bisect import bisect_left, bisect_right

from gridmart.plans.reports import sketches
from tests.support import query, parametrize_runs


@parametrize_runs([sketches.approx_active_customers])
def test_active_customer_estimates_are_within_five_percent(run):
    expected = query(
        run.data_dir,
        """SELECT period, count(*), count(DISTINCT id_cliente) FROM (
            SELECT id_cliente,
                unnest([strftime(data_c, '%Y-%m'), strftime(data_c, '%Y'), 'all']) AS period
            FROM reading_rows WHERE id_cliente IS NOT NULL AND data_c IS NOT NULL
        ) GROUP BY period""",
    )
    actual = run.result.collect()

    for (*actual_fields, estimate), (*expected_fields, exact_count) in zip(
        sorted(actual), sorted(expected), strict=True
    ):
        assert actual_fields == expected_fields
        assert abs(estimate - exact_count) <= max(2, exact_count * 0.05)


@parametrize_runs([sketches.approx_consumption_quantiles])
def test_quantiles_are_observed_values_within_rank_tolerance(run):
    groups = query(
        run.data_dir,
        """SELECT tipo_c, year(data_c), list(consumo_c ORDER BY consumo_c) FROM labelled_readings
        WHERE data_c IS NOT NULL AND consumo_c IS NOT NULL GROUP BY ALL""",
    )
    actual = run.result.collect()
    actual_by_group = {(row.tipo_cliente, row.ano): row for row in actual}

    assert len(actual) == len(groups)
    for customer_type, year, amounts in groups:
        row, tolerance = actual_by_group[customer_type, year], len(amounts) * 0.005 + 1
        assert row.n_readings == len(amounts)
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


@parametrize_runs([sketches.approx_heavy_keys])
def test_heavy_hitters_match_exact_result_at_one_percent_threshold(run):
    expected = query(
        run.data_dir,
        """SELECT source, value, sum(count(*)) OVER (PARTITION BY source) AS total, count(*) AS n
        FROM (
            SELECT 'readings' AS source, id_cliente::VARCHAR AS value FROM reading_rows
            UNION ALL SELECT 'incidents', cidade_c FROM incident_rows
        ) WHERE value <> '' GROUP BY source, value QUALIFY n * 100 >= total""",
    )
    assert sorted(run.result.collect()) == sorted(expected)
