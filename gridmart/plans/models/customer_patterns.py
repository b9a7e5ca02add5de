"""Customer type classification and segmentation based on consumption level and variability."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    cos,
    count,
    covar_pop,
    dayofyear,
    get,
    lit,
    log,
    nullif,
    sin,
    stddev_pop,
)

from gridmart.concurrency import run_concurrently
from gridmart.functions.constants import typed_literal
from gridmart.functions.text import normalize_label
from gridmart.operators.numbering import with_row_number
from gridmart.plans.feeds import get_latest_records
from gridmart.plans.models.registry import save_and_reload_model
from gridmart.schema import CUSTOMERS, READINGS
from gridmart.sources.committed import write_version
from gridmart.sources.tables import read_feed, read_feeds
from gridmart.workspace import checkpoint, resolve_job_folder

MIN_READINGS = 12
TRAINING_SIGN_UP_END = "2021-01-01"
NUM_SEGMENTS = 5
KMEANS_SEEDS = (1, 2, 3)


def _build_consumption_features(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute log consumption mean and stddev for each customer with enough positive readings."""
    return (
        readings.filter(col(CUSTOMERS.id).isNotNull() & (col("consumo_kwh") > 0))
        .withColumn("size", log("consumo_kwh"))
        .groupBy(CUSTOMERS.id)
        .agg(
            count("*").alias("n_readings"),
            avg("size").alias("level"),
            stddev_pop("size").alias("spread"),
            *extra_aggs,
        )
        .filter(col("n_readings") >= MIN_READINGS)
        .drop("n_readings")
    )


def fit_type_model(train_df: DataFrame) -> PipelineModel:
    """Fit Gaussian naive Bayes in one pass to predict ``recorded_type`` from ``features``."""
    stages = [
        StringIndexer(inputCol="recorded_type", outputCol="label"),
        NaiveBayes(modelType="gaussian", rawPredictionCol="", probabilityCol=""),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict_customer_types(
    readings: DataFrame,
    customers: DataFrame,
    output_dir: str,
    training_end: str = TRAINING_SIGN_UP_END,
) -> DataFrame:
    """Train on labeled customers who signed up before ``training_end`` and classify the rest."""
    angle = dayofyear(READINGS.date) * (2 * math.pi / 365.25)
    fourier_terms = {"summer": cos(angle), "autumn": sin(angle)}
    features_df = _build_consumption_features(
        get_latest_records(readings, READINGS).dropna(subset=READINGS.date),
        *(covar_pop("size", term).alias(name) for name, term in fourier_terms.items()),
    )
    recorded_type = nullif(normalize_label(col("tipo_cliente")), lit(""))
    is_training = recorded_type.isNotNull() & (col(CUSTOMERS.date) < training_end)
    labels_df = get_latest_records(customers, CUSTOMERS).select(
        CUSTOMERS.id,
        recorded_type.alias("recorded_type"),
        is_training.eqNullSafe(True).alias("trains"),
    )
    feature_vector = array_to_vector(array("level", "spread", *fourier_terms))
    dataset = checkpoint(features_df.join(labels_df, CUSTOMERS.id)).withColumn(
        "features", feature_vector
    )
    train_df = dataset.filter("trains")
    inference_df = dataset.filter("NOT trains")
    if train_df.isEmpty():
        null_prediction = lit(None).cast("string").alias("predicted_type")
        return inference_df.select(CUSTOMERS.id, "recorded_type", null_prediction)
    indexer, classifier = save_and_reload_model(
        fit_type_model(train_df), output_dir, "customer_type"
    ).stages
    predicted_type = get(
        typed_literal(indexer.labels, "array<string>"), col("prediction").cast("int")
    )
    return classifier.transform(inference_df).select(
        CUSTOMERS.id, "recorded_type", predicted_type.alias("predicted_type")
    )


def _with_clusters(features_df: DataFrame) -> DataFrame:
    """Add ``cluster`` using the lowest-cost of several k-means fits on the scaled features."""
    feature_cols = ("level", "spread")
    stddevs = features_df.agg(*(stddev_pop(name) for name in feature_cols)).first()
    if not any(stddevs):
        return features_df.withColumn("cluster", lit(0))
    scaled = array(
        *(col(name) / (stddev or 1.0) for name, stddev in zip(feature_cols, stddevs))
    )
    scaled_df = features_df.withColumn("features", array_to_vector(scaled))
    k_means = partial(
        KMeans, k=NUM_SEGMENTS, maxIter=100, tol=2e-3, predictionCol="cluster"
    )
    fit_tasks = [partial(k_means(seed=seed).fit, scaled_df) for seed in KMEANS_SEEDS]
    models = run_concurrently(features_df.sparkSession, fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).drop("features")


def segment_by_consumption(readings: DataFrame, output_dir: str) -> DataFrame:
    """Assign segments numbered by ascending level and write centroids to ``segment_centres``."""
    clustered = _with_clusters(
        checkpoint(_build_consumption_features(get_latest_records(readings, READINGS)))
    )
    centroids = clustered.groupBy("cluster").agg(
        avg("level").alias("level"),
        avg("spread").alias("spread"),
        count("*").alias("size"),
    )
    centroids = with_row_number(centroids, ["level", "spread"], "segment")
    centroids = write_version(centroids, f"{output_dir}/segment_centres")
    segments = centroids.select("cluster", col("segment").cast("int"))
    return clustered.join(broadcast(segments), "cluster").drop("cluster")


def classify_customer_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict customer types from readings, to fill missing types and validate recorded ones."""
    feeds = read_feeds(spark, data_dir, READINGS, CUSTOMERS)
    return predict_customer_types(*feeds, resolve_job_folder(spark, output_dir))


def segment_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by consumption level and variability."""
    return segment_by_consumption(
        read_feed(spark, data_dir, READINGS), resolve_job_folder(spark, output_dir)
    )
