"""Filter out documents whose statistics are multivariate outliers for their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    sqrt,
    to_json,
    xxhash64,
)

from wattlake.llm.documents import document_key, exclude_documents
from wattlake.llm.robust_covariance import chi_square_quantile, fit_mcd, with_distances
from wattlake.llm.tasks import small_batches
from wattlake.llm.text_statistics import COUNTS, features, text_statistics
from wattlake.operators.skew import join_materialized_lookup
from wattlake.session import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Minimum standard deviation per feature, applied to every group. Most prose has no symbols, digits
# or repeated lines, so without a floor a single occurrence would give an infinite distance.
FEATURE_FLOORS = {
    "length": 1.0,
    "word_length": 0.08,
    "line_length": 0.5,
    "repetition": 0.18,
    "repeated_lines": 0.18,
    "symbols": 0.06,
    "stops": 0.08,
    "digits": 0.1,
    "capitals": 0.1,
}


def _fails_base_rules() -> Column:
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | too_repetitive


def _scopes() -> list[Column]:
    """Return a document's scope keys, narrowest first: language and source, language, corpus."""
    return [to_json(array("lang", "source")), to_json(array("lang")), lit("[]")]


def _with_scope(df: DataFrame, scope_counts: DataFrame) -> DataFrame:
    """Add the narrowest ``scope`` found in ``scope_counts``, falling back to the corpus scope."""
    level_cols, (*group_scopes, corpus_scope) = [], _scopes()
    for level, scope in enumerate(group_scopes):
        lookup = scope_counts.select("scope", col("scope").alias(f"level_{level}"))
        df = df.withColumn("scope", scope)
        df = join_materialized_lookup(
            df, lookup, ["scope"], "point_id", "left", counts=scope_counts
        )
        level_cols.append(f"level_{level}")
    return df.withColumn("scope", coalesce(*level_cols, corpus_scope)).drop(*level_cols)


def evaluate_quality(
    documents: DataFrame,
    support: float = 0.75,
    confidence: float = 0.9999,
    min_group: int = 50,
) -> DataFrame:
    """Return the key, counts, ``base_failed``, ``distance`` and ``kept`` for each input row.

    Null, too short or too repetitive texts fail the base rules and are excluded from model fitting.
    The rest are kept unless their squared Mahalanobis distance, under the MCD estimate for their
    language and source, exceeds the chi-square quantile at ``confidence``. Groups with fewer than
    ``min_group`` eligible texts fall back to the language-level model, then the corpus-level model.
    If the corpus is also too small, the distance is null and the text is kept.

    A null language or source forms its own group. Duplicate rows are counted and evaluated
    separately, and extra columns are ignored. Long texts are not truncated, and empty input returns
    no rows.
    """
    group_cols = [col(name).cast("string") for name in ("lang", "source")]
    stats = text_statistics(documents, document_key(documents), *group_cols)
    point = array([features()[name] for name in FEATURE_FLOORS])
    derived_cols = {
        "base_failed": _fails_base_rules(),
        "point": point,
        "point_id": xxhash64("document"),
    }
    with small_batches(documents.sparkSession):
        featurized = stored(stats.withColumns(derived_cols))
    points = featurized.where("NOT base_failed").select(
        explode(array(_scopes())).alias("scope"), "point_id", "point"
    )
    scope_counts = stored(
        points.groupBy("scope").count().where(col("count") >= min_group)
    )
    scoped = stored(_with_scope(featurized, scope_counts))
    assigned_scopes = scoped.where("NOT base_failed").select("scope").distinct()
    scopes_to_fit = stored(
        assigned_scopes.join(scope_counts.hint("merge"), "scope", "left_semi")
    )
    training_points = join_materialized_lookup(
        points, scopes_to_fit, ["scope"], "point_id", "left_semi", counts=scope_counts
    )
    models = fit_mcd(stored(training_points), list(FEATURE_FLOORS.values()), support)

    n_features = len(FEATURE_FLOORS)
    is_outlier = col("squared_distance") > chi_square_quantile(confidence, n_features)
    return with_distances(scoped, models, n_features, "left").select(
        "document",
        *COUNTS,
        "base_failed",
        (~col("base_failed") & ~coalesce(is_outlier, lit(False))).alias("kept"),
        sqrt("squared_distance").alias("distance"),
        "scope",
    )


def drop_outliers(documents: DataFrame, **settings) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    return exclude_documents(
        documents, evaluate_quality(documents, **settings).where("NOT kept")
    )
