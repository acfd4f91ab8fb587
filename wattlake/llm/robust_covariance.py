"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

A group's MCD estimate is the mean and covariance of the fixed-size subset of its rows with the
smallest covariance determinant. It is fitted with concentration steps (C-steps): select the rows
closest to the current estimate, then re-estimate. Each step is one aggregation that sums moments
into narrow distance buckets ("shells") before the shuffle, so a task receives only a few hundred
rows per group regardless of group size.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    log2,
    percentile,
    rint,
    sort_array,
    struct,
)

from wattlake.llm.arrays import as_lists, as_matrix, sizes_to_offsets
from wattlake.llm.tasks import Batches, Columns, map_partitions
from wattlake.operators.skew import join_materialized_lookup
from wattlake.session import stored

SHELLS_PER_DOUBLING = 16
_STEP_SCHEMA = (
    "scope string, count bigint, centre array<double>, whitening array<double>, "
    "log_det double, settled boolean"
)
_IQR_OF_NORMAL = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    powers = (shape + k for k in range(int(value) + 100))
    return sum(
        math.exp(p * math.log(half_value) - half_value - math.lgamma(p + 1))
        for p in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def with_distances(
    points: DataFrame, models: DataFrame, n_features: int, how: str
) -> DataFrame:
    """Join points to models on ``scope`` and add the Mahalanobis ``squared_distance``."""
    model_params = models.select("scope", "centre", "whitening")
    joined = join_materialized_lookup(
        points, model_params, ["scope"], "point_id", how, counts=models
    )
    whitened = [
        " + ".join(
            f"whitening[{i * n_features + j}] * (point[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_features)
    ]
    squared_distance = expr(" + ".join(f"pow({axis}, 2)" for axis in whitened))
    return joined.withColumn("squared_distance", squared_distance).drop(
        "centre", "whitening"
    )


def _initial_models(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Initialize each scope's model from medians and interquartile ranges.

    Rounding limits the number of distinct values the exact percentile has to track.
    """
    axes = range(len(floors))
    quartiles = [
        percentile(rint(col("point")[i] * 16 / floor) * floor / 16, [0.25, 0.5, 0.75])
        for i, floor in enumerate(floors)
    ]
    scales = [
        f"hypot((q[{i}][2] - q[{i}][0]) / {_IQR_OF_NORMAL}, {floors[i]})" for i in axes
    ]
    diagonal = [f"1 / {scales[i]}" if i == j else "0D" for i in axes for j in axes]
    aggregates = count("*").alias("count"), array(quartiles).alias("q")
    summary = points.groupBy("scope").agg(*aggregates)
    return summary.selectExpr(
        "scope",
        "count",
        "transform(q, axis -> axis[1]) AS centre",
        f"array({', '.join(diagonal)}) AS whitening",
        "double('inf') AS log_det",
        "false AS settled",
    )


def _shell_moments(points: DataFrame, n_features: int) -> DataFrame:
    """Aggregate each shell's count, sums and sums of products per scope, ordered by distance."""
    shell = F.floor(log2(col("squared_distance") + 1 / 64) * SHELLS_PER_DOUBLING)
    terms = ["1D", *(f"point[{i}]" for i in range(n_features))]
    sums = [
        f"sum({terms[i]} * {terms[j]})"
        for i, j in zip(*np.tril_indices(n_features + 1))
    ]
    shells = points.groupBy("scope", shell.alias("shell")).agg(
        expr(f"array({', '.join(sums)})").alias("moments")
    )
    sorted_shells = sort_array(collect_list(struct("shell", "moments")))
    return shells.groupBy("scope").agg(sorted_shells["moments"].alias("shells"))


def _concentration_step(
    batches: Batches, floors: Sequence[float], support: float, tolerance: float
) -> Iterator[Columns]:
    """Refit each model on its innermost shells, giving the boundary shell a fractional weight."""
    n_features = len(floors)
    tril_indices = np.tril_indices(n_features + 1)
    # Truncating the tails of a Gaussian shrinks its covariance by this factor.
    shrinkage = (
        chi_square_cdf(chi_square_quantile(support, n_features), n_features + 2)
        / support
    )
    for batch in batches:
        shells = as_matrix(batch["shells"].flatten())
        lengths = batch["shells"].value_lengths().to_numpy()
        offsets = sizes_to_offsets(lengths)[:-1]
        preceding_counts = np.cumsum(shells[:, 0]) - shells[:, 0]
        cutoffs = (
            np.ceil(support * batch["count"].to_numpy()) + preceding_counts[offsets]
        )
        weights = (
            (np.repeat(cutoffs, lengths) - preceding_counts) / shells[:, 0]
        ).clip(0, 1)
        sums = np.add.reduceat(shells * weights[:, None], offsets)
        moments = np.zeros((len(batch), n_features + 1, n_features + 1))
        moments[:, *tril_indices] = moments[:, *tril_indices[::-1]] = sums / sums[:, :1]
        centres = moments[:, 0, 1:]
        scatter = moments[:, 1:, 1:] - centres[:, :, None] * centres[:, None, :]
        cholesky_factors = np.linalg.cholesky(
            scatter / shrinkage + np.diag(np.square(floors))
        )
        log_det = 2 * np.log(np.diagonal(cholesky_factors, axis1=1, axis2=2)).sum(
            axis=1
        )
        yield {
            "scope": batch["scope"],
            "count": batch["count"],
            "centre": as_lists(centres),
            "whitening": as_lists(
                np.linalg.inv(cholesky_factors).reshape(
                    len(batch), n_features * n_features
                )
            ),
            "log_det": log_det,
            "settled": batch["log_det"].to_numpy() - log_det < tolerance,
        }


def fit_mcd(
    points: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit one MCD model per ``scope`` and return the models as a materialized DataFrame.

    Each input row needs a ``point_id`` and a finite ``point`` vector. ``support`` is the fraction
    of a scope's points used for its estimate. The squared ``floors`` are added to the variances to
    keep the covariance nonsingular when a feature is nearly constant. A scope converges once its
    log determinant decreases by less than ``tolerance``. ``whitening`` is the inverse of the
    covariance's Cholesky factor, in row-major order.
    """
    n_features = len(floors)
    step = partial(
        _concentration_step, floors=floors, support=support, tolerance=tolerance
    )
    unconverged = stored(_initial_models(points, floors))
    converged = unconverged.limit(0)
    while not unconverged.isEmpty():
        shells = _shell_moments(
            with_distances(points, unconverged, n_features, "inner"), n_features
        )
        previous = unconverged.select("scope", "count", "log_det")
        models = stored(
            map_partitions(shells.join(previous, "scope"), step, _STEP_SCHEMA)
        )
        converged = converged.union(models.where("settled"))
        unconverged = models.where("NOT settled")
    return stored(converged.drop("settled"))
