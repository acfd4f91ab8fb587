"""Test the kernel classifier's components against reference formulas, and its held-out accuracy."""

import numpy as np
import pytest

from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from wattlake.llm import quality_model, queries
from wattlake.llm.text_statistics import features


def make_labels_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    fourier_features = quality_model.FourierFeatures.draw(bandwidths, 20_000, seed=1)(
        points
    )[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert fourier_features @ fourier_features.T == pytest.approx(kernel, abs=0.04)


def test_isotonic_regression_matches_max_min_formula():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 9, 25)
    positives = rng.binomial(counts, np.linspace(0.1, 0.9, 25))
    expected = [
        max(
            min(
                positives[start:end].sum() / counts[start:end].sum()
                for end in range(i + 1, 26)
            )
            for start in range(i + 1)
        )
        for i in range(25)
    ]
    assert quality_model.isotonic_regression(positives, counts) == pytest.approx(
        expected
    )


def test_learns_calibrated_probabilities_for_noisy_nonlinear_boundary(spark):
    rng = np.random.default_rng(0)
    points = np.zeros((6_000, len(features())))
    points[:, :2] = rng.normal(size=(6_000, 2))
    true_probs = np.where(points[:, 0] * points[:, 1] > 0, 0.9, 0.2)
    labels = enumerate(rng.binomial(1, true_probs[:5_000]).tolist())
    features_df = spark.createDataFrame(
        enumerate(points.tolist()), "doc_id long, point array<double>"
    )
    model = quality_model.fit_quality(features_df, make_labels_df(spark, labels))
    assert (
        np.median(np.abs(model.probability(points[5_000:]) - true_probs[5_000:])) < 0.05
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(0, 1), (0, 1), (1, None), (None, 0), (2, 7)], 1.0),
        ([(0, 0), (0, 1)], 0.5),
    ],
)
def test_edge_case_texts_and_labels_produce_valid_scores(spark, labels, score):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 200_000)]),
        (None, "a"),
        (None, "a"),
    ]
    features_df = quality_model.extract_features(documents(spark, rows))
    model = quality_model.fit_quality(features_df, make_labels_df(spark, labels))
    assert collect_rows(quality_model.score_quality(features_df, model), "score") == [
        (score,)
    ] * len(rows)


def test_empty_input_produces_no_scores(spark):
    features_df = quality_model.extract_features(documents(spark, []))
    model = quality_model.fit_quality(features_df, make_labels_df(spark, [(1, 1)]))
    assert quality_model.score_quality(features_df, model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels_df = queries.read_text_table(spark, data_dir, "labels")
    scores_df = queries.quality_scores(spark, data_dir).where("held_out")
    positive_rates = (
        scores_df.join(labels_df, "doc_id")
        .toPandas()
        .groupby("quality")
        .predicted.mean()
    )
    assert positive_rates[0] < 0.15 and positive_rates[1] > 0.95
