"""Nearest-centroid language identification.

Each text is represented as a unit TF-IDF vector over hashed character n-grams. Spherical k-means
fits several centroids per language to cover different scripts and registers. A text is rejected if
it is much farther from its nearest centroid than that language's training examples are.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    create_map,
    floor,
    lit,
    log2,
    pmod,
    row_number,
    stddev_samp,
    when,
    xxhash64,
)

from wattlake.errors import ArgumentError
from wattlake.llm.arrays import as_lists, as_matrix, sizes_to_offsets
from wattlake.llm.documents import text_or_empty
from wattlake.llm.tasks import map_texts, slice_batch, small_batches, sum_arrays
from wattlake.session import ensure_checkpointed

UNDETERMINED = "und"
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 3
# Caps the broadcast model at 512 MiB (4 bytes per feature per centroid).
MAX_CENTROIDS = 2_048

# A slice has fewer texts than bytes, so a row index and a feature index pack into 32 bits.
_SLICE_BYTES = 1 << (32 - FEATURE_BITS)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_ROUNDING_TOLERANCE = 1e-6


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` has the features and values at ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum the per-entry ``terms`` within each row."""
        non_empty = np.diff(self.offsets) > 0
        sums = np.zeros((len(non_empty), *terms.shape[1:]))
        sums[non_empty] = np.add.reduceat(terms, self.offsets[:-1][non_empty])
        return sums

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per feature."""
        product = np.empty((len(self.offsets) - 1, matrix.shape[1]))
        for row, (start, end) in enumerate(pairwise(self.offsets)):
            product[row] = self.values[start:end] @ matrix.take(
                self.features[start:end], axis=0
            )
        return product


@cache
def _case_folding_table() -> np.ndarray:
    """Build a table mapping letters and marks to lowercase and other code points to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.fromiter(map(ord, folded), np.uint32)


def count_ngrams(texts: pa.StringArray) -> SparseRows:
    """Count hashed n-grams per text, collapsing each run of separators into one space."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = _case_folding_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    row_prefixes = np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS
    char_prefixes = np.repeat(row_prefixes, list(map(len, padded)))
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1] | (char_prefixes[1:] != char_prefixes[:-1])
    keep_mask[0] = True
    code_points = code_points[keep_mask]
    char_prefixes = char_prefixes[keep_mask]
    is_letter = code_points != _SPACE
    keys = []
    hashes = np.zeros_like(code_points)
    is_valid = np.ones_like(is_letter)
    for shift in range(MAX_NGRAM_LENGTH):
        count = max(len(code_points) - shift, 0)
        hashes = (
            hashes[:count] ^ (hashes[:count] >> 15) ^ code_points[shift:]
        ) * _HASH_MULTIPLIER
        if shift:
            # Exclude n-grams with consecutive spaces so that none crosses a text boundary.
            is_valid = is_valid[:count] & (
                is_letter[shift - 1 : -1] | is_letter[shift:]
            )
        ngram_keys = char_prefixes[:count] | (hashes >> (32 - FEATURE_BITS))
        keys.append(ngram_keys[is_valid if shift else is_letter])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.append(np.searchsorted(unique_keys, row_prefixes), len(unique_keys))
    return SparseRows(offsets, (unique_keys % FEATURES).astype(np.int32), counts)


def tf_idf(texts: pa.StringArray, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear term frequency.

    Square-root scaling keeps a vector's direction from drifting with the length of its text.
    """
    counts = count_ngrams(texts)
    weights = np.sqrt(counts.values, dtype=np.float32) * idf.take(counts.features)
    norms = np.sqrt(counts.sums(weights * weights)).astype(np.float32)
    return counts._replace(values=weights / counts.spread(norms))


def spherical_k_means(vectors: SparseRows, k: int, max_iter: int = 10) -> np.ndarray:
    """Fit up to ``k`` unit centroids and return them as columns.

    Clusters are initialised as quantiles of similarity to the mean vector. This needs no seed and
    avoids wasting a centroid on a single outlier.
    """

    def compute_centroids(assignments: np.ndarray) -> np.ndarray:
        flat_indices = vectors.features * k + vectors.spread(assignments)
        sums = np.bincount(flat_indices, vectors.values, FEATURES * k).reshape(
            FEATURES, k
        )
        norms = np.linalg.norm(sums, axis=0)
        return np.ascontiguousarray(sums[:, norms > 0] / norms[norms > 0], np.float32)

    num_rows = len(vectors.offsets) - 1
    similarity = vectors.times(compute_centroids(np.zeros(num_rows, np.int32)))[:, 0]
    assignments = np.argsort(np.argsort(similarity, kind="stable")) * k // num_rows
    for _ in range(max_iter):
        nearest = vectors.times(compute_centroids(assignments)).argmax(axis=1)
        if np.array_equal(nearest, assignments):
            break
        assignments = nearest
    return compute_centroids(assignments)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, centroids (one per column) and the language of each centroid."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _idf(texts: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_frequencies(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(FEATURES, np.int64)
        for part in slice_batch(batch, "text", _SLICE_BYTES):
            np.add.at(counts, count_ngrams(part["text"]).features, 1)
        return counts

    doc_frequencies = sum_arrays(texts, count_doc_frequencies, (FEATURES,))
    return (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)


def _sample_per_language(
    examples: DataFrame, counts: dict[str, int], size: int
) -> DataFrame:
    """Sample at most ``size`` texts per language by hash, downsampling before the shuffle."""
    sample_key = pmod(xxhash64("doc_id", "text"), lit(1 << 53)) / (1 << 53)
    rates = create_map(
        *(lit(x) for lang, n in counts.items() for x in (lang, size / n))
    )
    sampled = examples.withColumn("draw", sample_key).where(
        col("draw") < rates[col("lang")]
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return sampled.select("lang", "text", rank.alias("rank")).where(col("rank") <= size)


def fit_languages(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 2_000,
) -> LanguageModel:
    """Fit a language identification model from ``doc_id``, ``text`` and ``lang``.

    Only rows with a non-null language and at least one letter are used. Document frequencies are
    computed over all of them. Each language's centroids are fitted in a separate task, on at most
    ``sample_per_language`` untruncated texts. The id is used only for sampling.
    """
    examples = labelled.select("doc_id", text_or_empty(), col("lang").cast("string"))
    examples = examples.where(col("lang").isNotNull() & _has_letter())
    max_languages = MAX_CENTROIDS // centroids_per_language
    counts = dict(
        examples.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > max_languages:
        raise ArgumentError(f"a model holds at most {max_languages} languages")
    if not counts:
        return LanguageModel(np.ones(FEATURES), np.zeros((FEATURES, 1)), [UNDETERMINED])
    idf = _idf(examples.select("text"), sum(counts.values()))

    def fit_centroids(sample: pa.Table) -> pa.Table:
        batches = sample.sort_by("rank").to_batches()
        parts = [
            tf_idf(p["text"], idf)
            for b in batches
            for p in slice_batch(b, "text", _SLICE_BYTES)
        ]
        vectors = SparseRows(
            sizes_to_offsets(np.concatenate([np.diff(part.offsets) for part in parts])),
            np.concatenate([part.features for part in parts]),
            np.concatenate([part.values for part in parts]),
        )
        centroids = spherical_k_means(vectors, centroids_per_language).T
        return pa.table(
            {"lang": sample["lang"][: len(centroids)], "centroid": as_lists(centroids)}
        )

    grouped = _sample_per_language(examples, counts, sample_per_language).groupBy(
        "lang"
    )
    fitted = grouped.applyInArrow(
        fit_centroids, "lang string, centroid array<float>"
    ).toArrow()
    fitted = fitted.sort_by("lang")
    centroids = as_matrix(fitted["centroid"].combine_chunks())
    return LanguageModel(
        idf, np.ascontiguousarray(centroids.T), fitted["lang"].to_pylist()
    )


def nearest_centroids(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``lang_pred``, its cosine similarity ``score`` and ``n_features``.

    Texts that are null or contain no letters are ``UNDETERMINED`` with score 0, as are all texts if
    the model had no training data. Ties go to the language that sorts first.
    """
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)

    def classify(batch: pa.StringArray) -> dict:
        vectors = tf_idf(batch, broadcast_model.value.idf)
        similarities = vectors.times(broadcast_model.value.centroids)
        has_letter = pc.match_substring_regex(batch, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        predictions = np.take(
            broadcast_model.value.languages, similarities.argmax(axis=1)
        )
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": np.where(has_letter, similarities.max(axis=1).clip(0, 1), 0),
            "n_features": np.diff(vectors.offsets) * has_letter,
        }

    inputs = texts.drop("lang_pred", "score", "n_features").withColumn(
        "text", text_or_empty()
    )
    schema = "lang_pred string, score double, n_features bigint"
    return map_texts(inputs, classify, schema, _SLICE_BYTES)


def flag_low_confidence(
    scored: DataFrame,
    is_example: Column,
    num_stddevs: float = 4.0,
    min_examples: int = 20,
) -> DataFrame:
    """Add a ``rejected`` flag for texts that are too far from their nearest centroid.

    Short texts are far from every centroid, so thresholds are computed per language and log2 bucket
    of ``n_features``, as the examples' mean cosine distance plus ``num_stddevs`` standard
    deviations. Buckets with fewer than ``min_examples`` fall back to the language-wide threshold.
    Texts with no letters are always rejected.
    """
    distance = 1 - col("score")
    size_bucket = floor(log2(col("n_features") + 1))
    bucketed = scored.withColumn("_band", size_bucket)
    examples = bucketed.where(is_example)
    threshold = avg(distance) + num_stddevs * stddev_samp(distance)
    bucket_thresholds = examples.groupBy("lang_pred", "_band").agg(
        when(F.count("*") >= min_examples, threshold).alias("_near")
    )
    language_thresholds = examples.groupBy("lang_pred").agg(threshold.alias("_far"))
    # Safe to broadcast: both tables have at most one row per centroid and size bucket.
    joined = bucketed.join(
        broadcast(bucket_thresholds), ["lang_pred", "_band"], "left"
    ).join(broadcast(language_thresholds), "lang_pred", "left")
    is_outlier = distance > coalesce("_near", "_far", lit(1.0)) + _ROUNDING_TOLERANCE
    rejected = ((col("n_features") == 0) | is_outlier).alias("rejected")
    return joined.select(*scored.drop("rejected").columns, rejected)


def identify_languages(documents: DataFrame, is_training: Column) -> DataFrame:
    """Train on the documents matching ``is_training``, then classify every row.

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each input row, including rows
    with null or duplicate ids. Columns other than ``doc_id``, ``text`` and ``lang`` are ignored.
    Texts are never truncated; those that are null, empty or have no letters are ``UNDETERMINED``.
    Rows with a null language are excluded from training, ties go to the language that sorts first,
    and empty input returns no rows.
    """
    training_label = when(is_training, col("lang").cast("string")).alias("lang")
    inputs = documents.select("doc_id", "text", training_label)
    with small_batches(documents.sparkSession):
        scored = ensure_checkpointed(nearest_centroids(inputs, fit_languages(inputs)))
    flagged = flag_low_confidence(scored, col("lang") == col("lang_pred"))
    return flagged.select("doc_id", "lang_pred", "score", "rejected")
