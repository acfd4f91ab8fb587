"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel, so fitting needs only fixed-size normal
equations, which each partition accumulates independently. They are accumulated per fold, giving
every labelled text an out-of-fold score. These scores are used to select the ridge penalty and fit
the isotonic calibration.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from wattlake.llm.arrays import as_matrix
from wattlake.llm.tasks import small_batches, sum_arrays
from wattlake.llm.text_statistics import features, text_statistics
from wattlake.session import ensure_checkpointed, ship_library, staged

FOLDS = 4
# Bin centres for the calibration histogram of ridge scores fitted to 0/1 labels.
SCORE_GRID = np.linspace(-0.5, 1.5, 1_025)
# A task's normal equations are as large as a few thousand rows, so it should aggregate many more.
_EXAMPLES_PER_TASK = 20_000
_MIN_STD = 0.01


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features approximating a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, num_components: int, seed: int
    ) -> "FourierFeatures":
        """Sample features for the kernel ``exp(-sum(((x - y) / bandwidths) ** 2) / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), num_components)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, num_components))

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        cosines = np.cos(vectors @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(vectors))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, and the knots of an isotonic calibration curve."""

    expand: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def probability(self, vectors: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each feature vector."""
        return np.interp(
            self.expand(vectors) @ self.weights, self.knots, self.probabilities
        )


def isotonic_regression(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit non-decreasing rates to ``positives / counts`` by pooling adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([positives, counts, np.ones(len(counts))]):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.concatenate(
        [np.full(int(size), num_pos / count) for num_pos, count, size in pools]
    )


def extract_features(documents: DataFrame) -> DataFrame:
    """Return a materialised table of ``doc_id`` and ``point``, the full text's feature vector.

    Null text is treated as empty, and every row is included regardless of its id. Extra columns are
    ignored, and empty input returns no rows.
    """
    feature_vector = array(*features().values()).alias("point")
    with small_batches(documents.sparkSession):
        return staged(
            text_statistics(documents, "doc_id").select("doc_id", feature_vector)
        )


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for ridge weights from the Gram matrix of features and label, with the label last."""
    return np.linalg.solve(
        gram[:-1, :-1] + penalty * np.eye(len(gram) - 1), gram[:-1, -1]
    )


def _cross_fit(fold_grams: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Return the total out-of-fold squared error and the weights fitted with each fold held out."""
    weights = np.array(
        [
            _solve_ridge(fold_grams.sum(axis=0) - held_out, penalty)
            for held_out in fold_grams
        ]
    )
    residual_coefs = np.column_stack([weights, -np.ones(FOLDS)])
    return np.einsum("fi,fij,fj->", residual_coefs, fold_grams, residual_coefs), weights


def _normal_equations(examples: DataFrame, feature_map: FourierFeatures) -> np.ndarray:
    def compute_gram_matrices(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.column_stack(
            [feature_map(as_matrix(batch["point"])), batch["label"].to_numpy()]
        )
        folds = (rows[batch["fold"].to_numpy() == fold] for fold in range(FOLDS))
        return np.array([fold.T @ fold for fold in folds])

    num_columns = len(feature_map.phases) + 2
    return sum_arrays(
        examples, compute_gram_matrices, (FOLDS, num_columns, num_columns)
    )


def _fit_calibration(
    examples: DataFrame, feature_map: FourierFeatures, fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        out_of_fold_weights = fold_weights[batch["fold"].to_numpy()]
        scores = (feature_map(as_matrix(batch["point"])) * out_of_fold_weights).sum(
            axis=1
        )
        bins = np.searchsorted((SCORE_GRID[1:] + SCORE_GRID[:-1]) / 2, scores)
        sample_weights = batch["label"].to_numpy(), None
        return np.array(
            [np.bincount(bins, weight, len(SCORE_GRID)) for weight in sample_weights]
        )

    positives, counts = sum_arrays(examples, compute_histograms, (2, len(SCORE_GRID)))
    if not (non_empty := counts > 0).any():
        return np.zeros(1), np.full(1, 0.5)
    return SCORE_GRID[non_empty], isotonic_regression(
        positives[non_empty], counts[non_empty]
    )


def fit_quality(
    doc_features: DataFrame,
    labels: DataFrame,
    num_components: int = 256,
    bandwidth: float = 4.0,
    penalties: Sequence[float] = (0.01, 0.1, 1.0, 10.0),
    seed: int = 0,
) -> QualityModel:
    """Fit on ``extract_features`` rows whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    ``bandwidth`` is measured in standard deviations of each feature over all texts. Other label
    values and null ids are ignored, and multiple labels for one id are averaged. If there are no
    labels, the model scores every text 0.5.
    """
    feature_indices = range(len(features()))
    stddevs = doc_features.agg(
        *(stddev_pop(col("point")[i]) for i in feature_indices)
    ).first()
    scales = np.array([max(stddev or 0, _MIN_STD) for stddev in stddevs])
    feature_map = FourierFeatures.draw(bandwidth * scales, num_components, seed)

    valid_labels = labels.where(col("quality").isin(0, 1))
    num_partitions = valid_labels.count() // _EXAMPLES_PER_TASK + 1
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    # Assign duplicate texts to the same fold to prevent leakage between folds.
    fold = pmod(xxhash64("point"), lit(FOLDS)).alias("fold")
    examples = doc_features.join(mean_labels, "doc_id").select("point", "label", fold)
    examples = ensure_checkpointed(examples.repartition(num_partitions))

    fold_grams = _normal_equations(examples, feature_map)
    cv_results = {penalty: _cross_fit(fold_grams, penalty) for penalty in penalties}
    best_penalty = min(cv_results, key=lambda penalty: cv_results[penalty][0])
    calibration = _fit_calibration(examples, feature_map, cv_results[best_penalty][1])
    return QualityModel(
        feature_map, _solve_ridge(fold_grams.sum(axis=0), best_penalty), *calibration
    )


def score_quality(doc_features: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each row, including null or duplicate ids."""

    @arrow_udf("double")
    def predict_probability(batch: pa.Array) -> pa.Array:
        return pa.array(model.probability(as_matrix(batch)))

    ship_library(doc_features.sparkSession)
    return doc_features.select("doc_id", predict_probability("point").alias("score"))
