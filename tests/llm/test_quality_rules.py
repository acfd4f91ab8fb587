"""Tests for text statistics (vs. plain Python), the MCD (vs. brute force) and quality verdicts."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    without_broadcasts,
    words,
)
from wattlake.llm import queries
from wattlake.llm.quality_rules import evaluate_quality
from wattlake.llm.robust_covariance import chi_square_quantile, fit_mcd
from wattlake.llm.text_statistics import text_statistics

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str) -> tuple:
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c",
        "a b c",
        "x\n\nx\n \nx\r\n x\n<#>",
    ]
    texts += ["".join(words(n, n, ["a ", "B\n", "é*\t", "\n"])) for n in range(40)]
    texts.append(generate_prose(1, 400_000))
    stats_df = text_statistics(documents(spark, enumerate(texts)).coalesce(2), "doc_id")
    expected = [(n, *reference_counts(text or "")) for n, text in enumerate(texts)]
    assert_same_rows(stats_df.select("doc_id", *COUNT_COLUMNS), expected)


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 9) == pytest.approx(27.877, abs=1e-3)


def test_mcd_selects_min_determinant_subset_and_tolerates_20_percent_outliers(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    small_sample = np.vstack([rng.normal(0, 1, (9, 2)), [[9, 9], [-8, 7], [30, 0]]])
    inliers = rng.multivariate_normal([5, -5], covariance, 4_000)
    groups = {
        "small": small_sample,
        "clean": inliers,
        "dirty": np.vstack([inliers, rng.normal([7, -7], 0.3, (1_000, 2))]),
    }
    rows = [
        (s, n, p) for s, points in groups.items() for n, p in enumerate(points.tolist())
    ]
    points_df = spark.createDataFrame(
        rows, "scope string, point_id long, point array<double>"
    )
    with without_broadcasts(spark):
        models = {row.scope: row for row in fit_mcd(points_df, [0.01, 0.01]).collect()}

    best_subset = min(
        map(np.array, combinations(small_sample, 9)),
        key=lambda s: np.linalg.det(np.cov(s.T)),
    )
    assert models["small"].centre == pytest.approx(best_subset.mean(axis=0))
    assert models["dirty"].centre == pytest.approx([5, -5], abs=0.1)
    clean, dirty = (
        np.reshape(models[scope].whitening, (2, 2)) for scope in ("clean", "dirty")
    )
    assert np.linalg.inv(clean.T @ clean) == pytest.approx(covariance, abs=0.12)
    assert np.linalg.norm(dirty @ [2, -2]) > 6 > 3 > np.linalg.norm(dirty @ [2, 2])


def test_quality_is_evaluated_per_source_with_fallback_to_broader_scope(spark):
    def make_table_text(seed) -> str:
        return generate_prose(seed).replace(" ", " | ")

    rows = [(n, generate_prose(n, 80 + n), "en", "news") for n in range(150)]
    rows += [(n, make_table_text(n), "en", None) for n in range(150, 180)]
    cases = {
        (1_000, make_table_text("a"), "en", "news"): (False, '["en","news"]'),
        (1_001, make_table_text("a"), "en", None): (True, '["en",null]'),
        (1_002, make_table_text("b"), "en", "rare"): (False, '["en"]'),
        (1_003, generate_prose("c"), "en", "rare"): (True, '["en"]'),
        (1_004, generate_prose("d").upper(), None, None): (False, "[]"),
        (1_005, generate_prose("e", 50), "en", "news"): (True, '["en","news"]'),
        (1_006, generate_prose("e", 49), "en", "news"): (False, '["en","news"]'),
        (1_007, None, "en", "news"): (False, '["en","news"]'),
    }
    quality_df = evaluate_quality(documents(spark, [*rows, *cases]), min_group=30)
    verdicts = {
        row[0]: row[1:]
        for row in collect_rows(quality_df, "document.doc_id", "kept", "scope")
    }
    assert all(verdicts[n][0] for n in range(180))
    assert {case: verdicts[case[0]] for case in cases} == cases


def test_only_base_rules_apply_when_too_few_documents_to_fit_model(spark):
    half_repeated = " ".join(
        [f"a{n}" for n in range(25)] * 2 + [f"b{n}" for n in range(50)]
    )
    rows = [
        (None, half_repeated),
        (None, half_repeated),
        (1, half_repeated.removesuffix(" b49")),
    ]
    verdicts_df = evaluate_quality(documents(spark, rows)).select(
        "base_failed", "kept", "distance"
    )
    assert_same_rows(verdicts_df, [(False, True, None)] * 2 + [(True, False, None)])


def test_quality_verdicts_rejects_low_quality_and_keeps_high_quality_documents(
    spark, data_dir
):
    labels_df = queries.read_text_table(spark, data_dir, "labels")
    verdicts_df = queries.quality_verdicts(spark, data_dir).where("NOT base_failed")
    keep_rate = (
        verdicts_df.join(labels_df, "doc_id").toPandas().groupby("quality").kept.mean()
    )
    assert keep_rate[0] < 0.05 and keep_rate[1] > 0.98
