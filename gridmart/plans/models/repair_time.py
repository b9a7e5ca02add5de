"""Repair time prediction from an incident's type, state and weekday."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    lit,
    log,
    percentile_approx,
    pmod,
    weekday,
    xxhash64,
)

from gridmart.functions.text import normalize_label
from gridmart.plans.feeds import get_latest_records
from gridmart.plans.models.registry import save_and_reload_model
from gridmart.schema import INCIDENTS
from gridmart.sources.tables import read_feed
from gridmart.workspace import checkpoint, resolve_job_folder

TRAINING_END = "2024-07-01"

# Feature hashing bounds the model size on free-text input without dropping any values.
NUM_HASH_BUCKETS = 1 << 20


def _hash_features() -> Column:
    features = {
        "kind": normalize_label(col("tipo_ocorrencia")),
        "state": col("estado"),
        "weekday": weekday(INCIDENTS.date),
    }
    hashes = (xxhash64(lit(name), value) for name, value in features.items())
    return array(*(pmod(value, NUM_HASH_BUCKETS).cast("string") for value in hashes))


def fit_repair_model(train_df: DataFrame) -> PipelineModel:
    """Fit a log-linear regression to the median repair time of each feature combination.

    Medians are robust to data entry errors and keep the regression input small regardless of the
    training set size.
    """
    hours = col("tempo_reparo_h")
    median_log_hours = percentile_approx(log(hours), 0.5, 200)
    medians = (
        train_df.filter(hours > 0)
        .groupBy(_hash_features().alias("traits"))
        .agg(median_log_hours.alias("label"), count("*").alias("weight"))
    )
    # A one-hour prior with negligible weight allows fitting even when the training set is empty.
    prior = train_df.sparkSession.range(1, numPartitions=1)
    prior = prior.select(lit(["prior"]), lit(0.0), lit(1e-6))
    stages = [
        CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=NUM_HASH_BUCKETS + 1
        ),
        LinearRegression(weightCol="weight", regParam=1e-4, standardization=False),
    ]
    return Pipeline(stages=stages).fit(checkpoint(medians.union(prior)))


def predict_repair_hours(
    incidents: DataFrame, output_dir: str, training_end: str = TRAINING_END
) -> DataFrame:
    """Train on incidents before ``training_end``, save the model and score those from then on."""
    latest = get_latest_records(incidents, INCIDENTS)
    is_training = col(INCIDENTS.date) < training_end
    model = save_and_reload_model(
        fit_repair_model(latest.filter(is_training)), output_dir, "repair_time"
    )
    return model.transform(
        latest.filter(~is_training).withColumn("traits", _hash_features())
    ).select(
        INCIDENTS.id,
        col("tempo_reparo_h").alias("actual_h"),
        exp("prediction").alias("predicted_h"),
    )


def predict_repair_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return predicted and actual repair times for incidents after the training period."""
    return predict_repair_hours(
        read_feed(spark, data_dir, INCIDENTS), resolve_job_folder(spark, output_dir)
    )
