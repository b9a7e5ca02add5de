"""Tests that the models beat naive baselines on holdout data and handle edge cases."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, when

from gridmart.plans.models import (
    customer_patterns,
    expected_consumption,
    inspections,
    loss_forecast,
    repair_time,
)
from gridmart.schema import CUSTOMERS, INCIDENTS, LOSSES, READINGS
from gridmart.sources.tables import read_feeds
from tests.support import (
    assert_rows,
    make_df,
    query,
    make_raw_feed_df,
    parametrize_runs,
)

ELIGIBLE_CUSTOMERS_SQL = """SELECT id_cliente, nullif(tipo_c, '') AS kind,
        kind IS NOT NULL AND data_c < DATE '2021-01-01' AS trains
    FROM current_customers WHERE id_cliente IN (
        SELECT id_cliente FROM current_readings WHERE consumo_c > 0 AND data_c IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 12)"""
HOLDOUT_INCIDENTS_SQL = """SELECT id_ocorrencia, tempo_c FROM current_incidents
    WHERE data_c >= DATE '2024-07-01'"""
READINGS_TO_ESTIMATE_SQL = """SELECT id_medicao, id_cliente, consumo_c FROM current_readings
    WHERE id_cliente IS NOT NULL AND data_c IS NOT NULL
        AND (consumo_c IS NULL OR strftime(data_c, '%Y-%m') = '2024-12')"""

SAMPLE_DATASETS = ("sample", "large sample")


def error_ratio(actual, predicted, baseline):
    actual = actual.astype(float)
    return (actual - predicted).abs().sum() / (actual - baseline).abs().sum()


@parametrize_runs([repair_time.predict_repair_time], SAMPLE_DATASETS)
def test_repair_time_model_beats_median_baseline(run):
    result_df, sample_dir = run.result, run.data_dir
    [(median,)] = query(
        sample_dir,
        """SELECT median(tempo_c::DOUBLE) FROM current_incidents
        WHERE tempo_c > 0 AND data_c < DATE '2024-07-01'""",
    )

    assert_rows(result_df.drop("predicted_h"), query(sample_dir, HOLDOUT_INCIDENTS_SQL))
    pdf = result_df.where("actual_h > 0").toPandas()
    assert error_ratio(pdf.actual_h, pdf.predicted_h, median) <= 0.75


@parametrize_runs([loss_forecast.forecast_state_losses], SAMPLE_DATASETS)
def test_loss_forecast_beats_mean_baseline(run):
    result_df, sample_dir = run.result, run.data_dir
    pdf = result_df.toPandas()
    totals_pdf = pd.DataFrame(
        query(
            sample_dir,
            """SELECT estado_c, strftime(data_c, '%Y-%m'),
                sum(coalesce(tecnica_c, 0) + coalesce(nao_tecnica_c, 0))
            FROM current_losses WHERE data_c IS NOT NULL GROUP BY ALL""",
        ),
        columns=["estado", "ano_mes", "kwh"],
    )
    train_pdf = totals_pdf[totals_pdf.ano_mes.between("2022-01", "2024-06")].astype(
        {"kwh": float}
    )
    state_means = (
        train_pdf.groupby("estado")
        .kwh.agg(["mean", "size"])
        .query("size >= 24")["mean"]
    )

    expected_keys = [
        (state, f"2024-{month:02d}")
        for state in state_means.index
        for month in range(7, 13)
    ]
    assert sorted(zip(pdf.estado, pdf.ano_mes)) == expected_keys
    assert np.isfinite(pdf.forecast_kwh).all() and (pdf.forecast_kwh >= 0).all()
    reported_pdf = pdf.merge(totals_pdf)
    assert (reported_pdf.actual_kwh == reported_pdf.kwh).all()
    assert (
        error_ratio(pdf.actual_kwh, pdf.forecast_kwh, pdf.estado.map(state_means))
        <= 0.7
    )


def test_missing_reports_do_not_bias_forecast(spark):
    def seasonal_kwh(month):
        return round(1000 + 300 * math.cos(month * math.pi / 6))

    reports = [
        (month * 2 + section, month_start(month), "TB", str(seasonal_kwh(month)), None)
        for month in range(30)
        for section in range(1 if month in (6, 18, 27, 28, 29) else 2)
    ]
    forecasts_df = loss_forecast.compute_loss_forecasts(
        make_raw_feed_df(spark, LOSSES, reports)
    )

    expected = [
        ("TB", f"2024-{month + 1:02d}", None, 2.0 * seasonal_kwh(month))
        for month in range(6, 12)
    ]
    assert_rows(forecasts_df, expected)


@parametrize_runs([expected_consumption.estimate_missing_readings], SAMPLE_DATASETS)
def test_imputed_readings_beat_customer_mean_baseline(run):
    result_df, sample_dir = run.result, run.data_dir
    customer_means = query(
        sample_dir,
        """SELECT id_cliente, avg(consumo_c) FROM current_readings
        WHERE data_c < DATE '2024-12-01' AND consumo_c IS NOT NULL GROUP BY ALL""",
    )

    assert_rows(
        result_df.drop("estimated_kwh"), query(sample_dir, READINGS_TO_ESTIMATE_SQL)
    )
    pdf = result_df.toPandas().assign(
        usual=lambda x: x.id_cliente.map(dict(customer_means))
    )
    pdf = pdf.dropna()
    assert error_ratio(pdf.actual_kwh, pdf.estimated_kwh, pdf.usual) <= 0.85


def test_holdout_amounts_do_not_leak_into_estimates(spark, odd_dir):
    readings_df, customers_df = read_feeds(spark, odd_dir, READINGS, CUSTOMERS)
    masked_amount = when(col(READINGS.date).startswith("2024-12"), "1").otherwise(
        col("consumo_kwh")
    )
    estimate_dfs = [
        expected_consumption.impute_amounts(feed_df, customers_df).drop("actual_kwh")
        for feed_df in (
            readings_df,
            readings_df.withColumn("consumo_kwh", masked_amount),
        )
    ]
    assert_rows(estimate_dfs[0], estimate_dfs[1].collect())


@parametrize_runs([customer_patterns.classify_customer_type], SAMPLE_DATASETS)
def test_customer_type_model_beats_majority_class_baseline(run):
    result_df, sample_dir = run.result, run.data_dir
    customers = query(sample_dir, ELIGIBLE_CUSTOMERS_SQL)
    majority_class = pd.Series(
        [label for _, label, is_train in customers if is_train]
    ).mode()[0]

    assert_rows(
        result_df.drop("predicted_type"), [row[:2] for row in customers if not row[2]]
    )
    pdf = result_df.dropna(subset="recorded_type").toPandas()
    accuracy = (pdf.predicted_type == pdf.recorded_type).mean()
    assert accuracy >= (pdf.recorded_type == majority_class).mean() + 0.1


@parametrize_runs([customer_patterns.segment_customers], SAMPLE_DATASETS)
def test_segments_are_compact_and_ordered_by_consumption_level(spark, run):
    result_df, sample_dir = run.result, run.data_dir
    features_sql = """SELECT id_cliente, avg(ln(consumo_c)), stddev_pop(ln(consumo_c))
        FROM current_readings WHERE consumo_c > 0 AND id_cliente IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 12"""
    assert_rows(result_df.drop("segment"), query(sample_dir, features_sql))

    pdf = result_df.toPandas()
    features = pdf[["level", "spread"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.segment).mean()
    squared_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.level.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) + 1 == pdf.segment).mean() >= 0.98
    assert (
        squared_distances[pdf.index, pdf.segment - 1].sum()
        <= 0.35 * (scaled_features.values**2).sum()
    )
    assert spark.read.parquet(f"{run.output_dir}/segment_centres/*").count() == 5


@parametrize_runs(
    [repair_time.predict_repair_time, expected_consumption.estimate_missing_readings],
    ["odd"],
)
def test_edge_case_rows_get_finite_estimates(job, run):
    result_df, data_dir = run.result, run.data_dir
    expected_sql = (
        HOLDOUT_INCIDENTS_SQL
        if job is repair_time.predict_repair_time
        else READINGS_TO_ESTIMATE_SQL
    )

    assert_rows(result_df.drop(result_df.columns[-1]), query(data_dir, expected_sql))
    assert all(math.isfinite(row[-1]) and row[-1] > 0 for row in result_df.collect())


def month_start(month_offset):
    return f"{2022 + month_offset // 12}-{month_offset % 12 + 1}-1"


def monthly_readings(spark, amounts_by_customer):
    rows = [
        (customer_id * 100 + month, customer_id, month_start(month), str(kwh), None)
        for customer_id, amounts in amounts_by_customer.items()
        for month, kwh in enumerate(amounts)
    ]
    return make_raw_feed_df(spark, READINGS, rows)


@pytest.mark.parametrize(
    "sign_up, predicted", [("2020-01-01", "MORADIA"), ("2022-01-01", None)]
)
def test_customer_type_model_handles_zero_or_one_training_row(
    spark, folder, sign_up, predicted
):
    readings_df = monthly_readings(spark, {1: [5] * 12, 2: [9] * 12})
    customers_df = make_raw_feed_df(
        spark, CUSTOMERS, [(1, "", "", "", "Moradia", sign_up), (2, *[""] * 5)]
    )

    result_df = customer_patterns.predict_customer_types(
        readings_df, customers_df, folder
    )
    assert_rows(result_df.where("id_cliente = 2"), [(2, None, predicted)])


def test_fewer_customers_than_segments(spark, folder):
    readings_df = monthly_readings(
        spark, {1: [9] * 12, 2: [5] * 12, 3: [5] * 12, 4: [7] * 11}
    )

    result_df = customer_patterns.segment_by_consumption(readings_df, folder)
    assert_rows(result_df.select("id_cliente", "segment"), [(1, 2), (2, 1), (3, 1)])


def test_sustained_consumption_drop_matching_losses_ranks_first(spark):
    amounts = {
        customer_id: [100 + customer_id] * 24 for customer_id in range(10, 40)
    } | {
        1: [300] * 12 + [60] * 12,
        2: [60] * 12 + [300] * 12,
        3: [300] * 20 + [0] + [300] * 3,
    }
    customers_df = make_raw_feed_df(
        spark, CUSTOMERS, [(key, "", "", "TB", "Moradia", "") for key in amounts]
    )
    losses = [
        (n, month_start(n), "TB", "500", "50" if n < 12 else "290") for n in range(24)
    ]

    ranking_df = expected_consumption.rank_customers_for_inspection(
        monthly_readings(spark, amounts),
        customers_df,
        make_raw_feed_df(spark, LOSSES, losses),
    )
    rows = ranking_df.orderBy("rank").collect()

    assert [row.rank for row in rows] == list(range(1, len(amounts) + 1))
    assert [(row.id_cliente, row.low_months) for row in rows[:3]] == [
        (1, 12),
        (3, 1),
        (2, 12),
    ]
    assert rows[0].score > 10 * rows[1].score and not any(row.score for row in rows[3:])


def test_customer_type_model_learns_every_class(spark):
    label = col("id") % 25
    features = array_to_vector(array(label + col("id") / 1000)).alias("features")
    train_df = spark.range(200).select(
        label.cast("string").alias("recorded_type"), features
    )

    predictions_df = customer_patterns.fit_type_model(train_df).transform(train_df)
    assert predictions_df.where("prediction = label").count() == 200


def test_repair_time_model_distinguishes_rare_incident_types(spark, folder):
    cases = product(range(1100), ("2024-01-01", "2024-07-01"))
    rows = [
        (n, day, "", "SP", f"k{type_id}", str(1 + type_id % 9))
        for n, (type_id, day) in enumerate(cases)
    ]

    predictions_df = repair_time.predict_repair_hours(
        make_raw_feed_df(spark, INCIDENTS, rows), folder
    )
    assert predictions_df.where("abs(predicted_h / actual_h - 1) < 0.3").count() > 1090


def test_hit_rates_count_each_conclusively_inspected_customer_once(spark):
    ranking_df = spark.range(1, 7).selectExpr("id AS id_cliente", "id AS rank")
    inspection_results = [
        (1, "Regular"),
        (1, " fraude"),
        (2, "Sem acesso"),
        (3, "DEFEITO"),
        (4, "Regular"),
    ]
    inspection_results += [(None, "Fraude"), (5, None)]
    inspection_results = make_df(
        spark, inspection_results, "id_cliente bigint, resultado string"
    )

    assert_rows(
        inspections.compute_hit_rates(ranking_df, inspection_results, n_bands=3),
        [(1, 2, 1, 1, 1.0, 1.5), (2, 2, 2, 1, 0.5, 0.75), (3, 2, 0, 0, None, None)],
    )


@parametrize_runs([inspections.inspection_hit_rates], ["large sample"])
def test_top_ranking_band_has_above_average_hit_rate(run):
    assert run.result.where("band = 1").first().lift > 1.2
