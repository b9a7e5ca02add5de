"""Quality scoring with kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, making the fit
linear: each partition computes partial sums of the normal equations, and only that small system is
collected and solved on the driver. Isotonic regression then maps ridge scores to the observed
fraction of high-quality texts. It is fitted on leave-one-out scores, so every labelled row is used
for both training and calibration without leakage. The data is not downsampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    stddev_pop,
    width_bucket,
)

from gridmart.llm.batches import distribute_package
from gridmart.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics

MIN_SCORE = 0.7
CALIBRATION_BINS = 200
# Floor on the standard deviation, so that a near-constant statistic cannot dominate distances.
MIN_SPREAD = 0.05


@dataclass(frozen=True)
class KernelSettings:
    """Random feature count, kernel bandwidth in standard deviations, and ridge penalty."""

    n_features: int = 256
    bandwidth: float = 4.0
    ridge: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class RandomFourierFeatures:
    """Feature map whose dot products approximate a Gaussian kernel."""

    directions: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, settings: KernelSettings
    ) -> RandomFourierFeatures:
        """Sample a feature map for inputs with the given standard deviations."""
        rng = np.random.default_rng(settings.seed)
        directions = rng.normal(size=(len(stddevs), settings.n_features))
        phases = rng.uniform(0, 2 * np.pi, settings.n_features)
        return cls(directions / (settings.bandwidth * stddevs[:, None]), phases)

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        inputs = statistics.flatten().to_numpy().reshape(-1, len(self.directions))
        return np.sqrt(2 / len(self.phases)) * np.cos(
            inputs @ self.directions + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and calibration curve, with the positive class rate ``prior`` as intercept."""

    features: RandomFourierFeatures
    prior: float
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the probability that a text with the given statistics is high quality."""

        @arrow_udf("double")
        def predict_probability(batch: pa.Array) -> pa.Array:
            ridge_scores = self.prior + self.features(batch) @ self.weights
            return pa.array(
                np.interp(ridge_scores, self.ridge_scores, self.probabilities).round(9)
            )

        return predict_probability(statistics)


def fit_quality_model(
    examples: DataFrame, settings: KernelSettings = KernelSettings()
) -> QualityModel:
    """Fit a model on ``statistics`` and a ``label`` of 1 (high quality) or 0, in three passes.

    Rows with a null or any other label are ignored, and duplicate rows each count. If all labels
    are equal, every text gets that label as its score. With no examples, there is no evidence to
    reject a text, so every text scores 1.
    """
    distribute_package(examples.sparkSession)
    is_valid = col("label").isin(0, 1) & col("statistics").isNotNull()
    examples = examples.filter(is_valid).select(
        "statistics", col("label").cast("double")
    )
    stddevs = (stddev_pop(col("statistics")[i]) for i in range(len(STATISTIC_NAMES)))
    prior, *stddevs = examples.agg(
        coalesce(avg("label"), lit(1.0)),
        *(greatest(stddev, lit(MIN_SPREAD)) for stddev in stddevs),
    ).first()
    feature_map = RandomFourierFeatures.draw(np.array(stddevs), settings)
    if prior in (0, 1):
        constant_curve = np.array([prior])
        return QualityModel(
            feature_map,
            prior,
            np.zeros(settings.n_features),
            constant_curve,
            constant_curve,
        )
    system = _normal_equations(examples, feature_map, prior)
    # Avoid ``inv``: threaded LU hangs in some OpenBLAS builds once the process has forked a JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(system[:, :-1])
    inverse = (eigenvectors / (eigenvalues + settings.ridge)) @ eigenvectors.T
    weights = inverse @ system[:, -1]
    bins = _leave_one_out_bins(examples, feature_map, prior, weights, inverse)
    return QualityModel(feature_map, prior, weights, *fit_isotonic_regression(bins))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column computed only from each row's full text.

    Null text is treated as empty, and rows are scored independently. An existing ``score`` column
    is replaced, other columns are preserved, and empty input produces empty output.
    """
    return docs.withColumn("score", _score_text(docs, model))


def filter_by_score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return docs.filter(_score_text(docs, model) >= min_score)


def fit_isotonic_regression(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on (count, score sum, label sum) bins sorted by score.

    Returns the mean score and mean label of each pool, both in ascending order.
    """
    pools: list[np.ndarray] = []
    for pool in np.array(bins, float):
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _score_text(docs: DataFrame, model: QualityModel) -> Column:
    return model.score(compute_text_statistics(docs.sparkSession, col("text")))


def _normal_equations(
    examples: DataFrame, feature_map: RandomFourierFeatures, prior: float
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'(y - prior)], summed per partition, then by matrix row."""
    n_features = len(feature_map.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features, n_features + 1))
        for batch in batches:
            features = feature_map(batch["statistics"])
            total += features.T @ np.column_stack(
                [features, batch["label"].to_numpy() - prior]
            )
        yield pa.record_batch({"line": np.arange(n_features), "sums": list(total)})

    def sum_matrix_row(partials: pa.Table) -> pa.Table:
        sums = (
            partials["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_features + 1)
        )
        return pa.table({"line": partials["line"][:1], "sums": [sums.sum(axis=0)]})

    schema = "line bigint, sums array<double>"
    # Coalesce to at most one partial matrix per core, regardless of the number of input files.
    coalesced = examples.coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    matrix_rows = (
        coalesced.mapInArrow(sum_partition, schema)
        .groupBy("line")
        .applyInArrow(sum_matrix_row, schema)
    )
    return np.array([row.sums for row in sorted(matrix_rows.collect())])


def _leave_one_out_bins(
    examples: DataFrame,
    feature_map: RandomFourierFeatures,
    prior: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, float, float]]:
    """Bin examples by leave-one-out score, computed from their leverage without refitting."""

    @arrow_udf("double")
    def predict_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        features = feature_map(statistics)
        leverage = ((features @ inverse) * features).sum(axis=1)
        return pa.array(
            (prior + features @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        )

    bins = (
        examples.select(
            "label", predict_leave_one_out("statistics", "label").alias("score")
        )
        .groupBy(width_bucket("score", lit(-0.5), lit(1.5), CALIBRATION_BINS))
        .agg(count("*"), F.sum("score"), F.sum("label"))
    )
    return [row[1:] for row in sorted(bins.collect())]
