"""Test language identification: feature vectors, centroids, rejection and held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import collect_rows
from tests.llm.corpus import documents, generate_prose
from wattlake.llm import language, queries

LATIN = "ka lo mi su ne".split()
CYRILLIC = "да ло ми су не".split()
GREEK = "κα λο μι".split()
OTHER_SYLLABLES = "wr gh tz qu px".split()


def test_counts_ngrams_after_normalizing_case_and_separators():
    texts = ["Abba,  ABBA!", "", "12 ?", "É é"]
    vectors = language.count_ngrams(pa.array(texts))
    for row_index, normalized in enumerate([" abba abba ", "", "", " é é "]):
        ngrams = Counter(
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        )
        ngrams.pop(" ", None)
        counts = vectors.values[
            vectors.offsets[row_index] : vectors.offsets[row_index + 1]
        ]
        assert sorted(counts) == sorted(ngrams.values())


def test_vectors_have_unit_norm_and_cluster_by_script():
    texts = [generate_prose(n, 50, LATIN) for n in range(14)] + [
        generate_prose(n, 50, CYRILLIC) for n in range(6)
    ]
    vectors = language.tf_idf(pa.array(texts), np.ones(language.FEATURES, np.float32))
    assert vectors.sums(vectors.values**2) == pytest.approx(1, abs=1e-5)
    clusters = vectors.times(language.spherical_k_means(vectors, 2)).argmax(axis=1)
    assert (
        len(set(clusters[:14])) == len(set(clusters[14:])) == 1
        and clusters[0] != clusters[-1]
    )


def test_classifies_unseen_and_edge_case_texts_and_rejects_unknown_languages(spark):
    scripts = [("two", LATIN), ("two", CYRILLIC), ("one", OTHER_SYLLABLES)]
    train_rows = [
        (n, generate_prose(n, 60, scripts[n % 3][1]), scripts[n % 3][0])
        for n in range(150)
    ]
    train_rows += [
        (150, None, "one"),
        (151, "123", "digits"),
        (152, generate_prose(0, 60, GREEK), None),
    ]
    test_cases = {
        generate_prose("a", 60, LATIN): ("two", False),
        generate_prose("b", 60, CYRILLIC): ("two", False),
        generate_prose("c", 300_000, OTHER_SYLLABLES): ("one", False),
        generate_prose("d", 60, GREEK) + " wr": ("one", True),
        **dict.fromkeys([None, "", "12 ! 😀 ́"], ("und", True)),
    }
    # The test rows all have null IDs and incorrect labels that must not leak into training.
    docs_df = documents(
        spark,
        train_rows + [(None, text, "wrong") for text in [*test_cases, *test_cases]],
    )
    classified_df = language.identify_languages(docs_df, col("doc_id").isNotNull())
    predictions = collect_rows(
        classified_df.where("doc_id IS NULL"), "lang_pred", "rejected", "score"
    )
    assert Counter(row[:2] for row in predictions) == Counter(
        [*test_cases.values()] * 2
    )
    assert all(
        0 <= score <= 1 and (score == 0) == (lang == "und")
        for lang, _, score in predictions
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text", None)]])
def test_language_is_undetermined_without_training_examples(spark, rows):
    classified_df = language.identify_languages(documents(spark, rows), lit(True))
    assert collect_rows(classified_df, "lang_pred", "score") == [("und", 0.0)] * len(
        rows
    )


def test_centroids_fitted_on_small_sample_are_accurate(spark, data_dir):
    docs_df = queries.read_text_table(spark, data_dir, "documents")
    model = language.fit_languages(
        docs_df, centroids_per_language=2, sample_per_language=20
    )
    assert Counter(model.languages) == dict.fromkeys(["de", "en", "es", "fr"], 2)
    assert (
        language.nearest_centroids(docs_df, model).where("lang != lang_pred").count()
        < 20
    )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labeled_df = queries.read_text_table(spark, data_dir, "documents")
    predictions = (
        queries.document_languages(spark, data_dir)
        .join(labeled_df, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == labeled_df.count()
        and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert (
        held_out.lang == held_out.lang_pred
    ).mean() > 0.98 and held_out.rejected.mean() < 0.05
