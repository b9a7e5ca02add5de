import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from gridmart.llm import quality_classifier as classifier
from gridmart.llm.queries import score_quality
from gridmart.llm.text_statistics import STATISTIC_NAMES, measure
from tests.llm.samples import documents, make_edge_case_rows, sort_rows, generate_prose


def make_training_df(spark, statistics, labels):
    columns = {
        "statistics": pa.array(statistics, pa.list_(pa.float64())),
        "label": pa.array(labels, pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def test_statistics_match_hand_computed_values():
    actual = dict(zip(STATISTIC_NAMES, measure("Aa b b b\nAa b b b\n\n#1!.")))
    assert actual["distinct_words"] == pytest.approx(3 / 9)
    assert actual["distinct_trigrams"] == pytest.approx(5 / 7)
    assert actual["distinct_lines"] == pytest.approx(2 / 3)
    assert actual["doubled_words"] == pytest.approx(4 / 9)
    assert [14 * actual[name] for name in STATISTIC_NAMES[-6:]] == pytest.approx(
        [2, 8, 1, 1, 1, 1]
    )


def test_random_fourier_features_approximate_gaussian_kernel():
    settings = classifier.KernelSettings(n_features=20_000, bandwidth=2.0)
    a, b = classifier.RandomFourierFeatures.draw(np.ones(2), settings)(
        pa.array([[0.0, 1.0], [2.0, 0.0]])
    )
    assert a @ b == pytest.approx(np.exp(-5 / 8), abs=0.02)


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    scores, positive_rates = classifier.fit_isotonic_regression(
        [(1, 0, 0), (1, 0.2, 1), (3, 1.8, 1), (2, 2, 2)]
    )
    assert (scores.tolist(), positive_rates.tolist()) == ([0, 0.5, 1], [0, 0.5, 1])


def test_distributed_fit_solves_normal_equations_and_calibrates_scores(spark):
    rng = np.random.default_rng(0)
    points = np.zeros((6000, len(STATISTIC_NAMES)))
    points[:, :2] = rng.normal(size=(6000, 2))
    true_probabilities = np.exp(-(points**2).sum(axis=1) / 2)
    labels = (rng.random(6000) < true_probabilities).astype(int)
    training_df = make_training_df(
        spark, [*points, points[0], None], [*labels, None, 1]
    )
    model = classifier.fit_quality_model(training_df)
    features = model.features(pa.array(list(points)))
    gradient = (
        features.T @ (features @ model.weights + labels.mean() - labels)
        + 0.1 * model.weights
    )
    assert np.abs(gradient).max() < 1e-6
    scored = (
        training_df.dropna()
        .select("statistics", model.score(col("statistics")))
        .collect()
    )
    errors = [abs(np.exp(-(x[0] ** 2 + x[1] ** 2) / 2) - score) for x, score in scored]
    assert np.mean(errors) < 0.04


def test_scores_edge_case_rows_and_drops_only_low_quality_documents(spark):
    clean_texts = [generate_prose(60 + n, n) for n in range(60)]
    texts = clean_texts + [text.upper() for text in clean_texts[:20]]
    model = classifier.fit_quality_model(
        make_training_df(spark, map(measure, texts), [1] * 60 + [0] * 20)
    )
    scored = classifier.score_documents(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert len({row.score for row in scored if not row.text}) == 1
    rows = [
        (1, generate_prose(90, 99)),
        (1, generate_prose(90, 99)),
        (2, generate_prose(90, 98).upper()),
    ]
    filtered = classifier.filter_by_score(documents(spark, rows), model)
    assert sort_rows(filtered.collect()) == sort_rows(
        documents(spark, rows[:2]).collect()
    )
    assert classifier.score_documents(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels, score", [([], 1), ([0, 0], 0), ([1, None], 1)])
def test_insufficient_labels_produce_constant_score(spark, labels, score):
    model = classifier.fit_quality_model(
        make_training_df(spark, [measure("a")] * len(labels), labels)
    )
    assert (
        classifier.score_documents(documents(spark, [(1, "b")]), model).first().score
        == score
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rows = score_quality(spark, str(tmp_path)).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.97
    )
