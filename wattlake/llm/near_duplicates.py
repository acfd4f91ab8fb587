"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

Buckets are never expanded into all pairs. Identical shingle sets are first deduplicated to one
representative. Each bucket member is then verified against the member with the smallest id, which
connects a duplicate group of any size in linear time. Members of buckets that still span several
components go through an exact prefix-filtered join, so every pair that shares a band is resolved.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, first, xxhash64

from wattlake.errors import ArgumentError
from wattlake.llm.arrays import as_lists, sizes_to_offsets
from wattlake.llm.bloom import join_sparse
from wattlake.llm.documents import text_or_empty
from wattlake.llm.set_links import (
    confirmed,
    filter_multi_component_groups,
    merge_components,
    with_component,
)
from wattlake.llm.superminhash import (
    band_keys,
    band_width,
    shingle_sets,
    compute_signatures,
)
from wattlake.llm.tasks import Columns, map_texts, small_batches
from wattlake.llm.union_find import find_roots
from wattlake.operators.skew import join_materialized_lookup, with_group_totals
from wattlake.session import staged, stored


def _compute_signatures(
    texts: DataFrame, shingle_words: int, num_hashes: int, rows_per_band: int
) -> DataFrame:
    def hash_batch(batch: pa.StringArray) -> Columns:
        sets = shingle_sets(batch, shingle_words)
        return {
            "n_shingles": list(map(len, sets)),
            "digest": list(map(xxhash.xxh3_128_digest, sets)),
            "buckets": as_lists(
                band_keys(compute_signatures(sets, num_hashes), rows_per_band)
            ),
        }

    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    with small_batches(texts.sparkSession):
        return staged(map_texts(texts, hash_batch, schema))


def _semi_join_by_doc_id(df: DataFrame, members: DataFrame) -> DataFrame:
    ids = stored(members.select("doc_id").distinct().toDF("member"))
    return join_sparse(df, df["doc_id"], ids, "left_semi").joined


def _deduplicate_rows(texts: DataFrame, signatures: DataFrame) -> DataFrame:
    """Drop duplicate rows, skipping the text shuffle if no id and digest pair is duplicated."""
    duplicates = (
        signatures.groupBy("doc_id", "digest")
        .count()
        .where("count > 1 AND doc_id IS NOT NULL")
    )
    return texts if duplicates.isEmpty() else texts.distinct()


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.StringArray) -> Columns:
        sets = shingle_sets(batch, shingle_words)
        offsets = sizes_to_offsets(list(map(len, sets)))
        values = np.concatenate(sets).view(np.int64)
        return {"shingles": pa.ListArray.from_arrays(offsets, values)}

    variants = texts.withColumn("variant", xxhash64("text"))
    with small_batches(texts.sparkSession):
        return staged(map_texts(variants, shingle_batch, "shingles array<bigint>"))


def _collapse_exact_duplicates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative (the smallest id) per shingle set, and edges from duplicates."""
    eligible = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    aggregates = count("*").alias("count"), F.min("doc_id").alias("least")
    groups = stored(
        eligible.groupBy("digest").agg(*aggregates, first("buckets").alias("buckets"))
    )
    duplicate_groups = groups.where("count > 1").drop("buckets")
    edges = join_materialized_lookup(
        eligible, duplicate_groups, ["digest"], "doc_id", counts=duplicate_groups
    )
    return groups.selectExpr("least AS doc_id", "buckets"), edges.select(
        "doc_id", "least"
    )


def _candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's smallest id as ``least``."""
    members = representatives.select("doc_id", explode("buckets").alias("bucket"))
    min_id = F.min("doc_id").alias("least")
    is_shared = col("count") > 1
    return with_group_totals(
        members, ["bucket"], "doc_id", min_id, having=is_shared
    ).drop("count")


def group_near_duplicates(
    documents: DataFrame,
    threshold_pct: int = 75,
    shingle_words: int = 5,
    num_hashes: int = 128,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold_pct`` percent. Each connected component is identified by its smallest id, which is
    the document kept. Bands are as wide as possible while keeping the false negative rate at the
    threshold within ``miss_rate``. There are no false positives.

    Rows with a null id, null text or no words are never linked and are always kept. Rows that share
    an id form a single node. Extra columns are ignored, texts are never truncated, and empty input
    returns no rows.
    """
    if not 0 < threshold_pct <= 100:
        raise ArgumentError("the similarity must be a percentage above 0")
    texts = documents.select("doc_id", text_or_empty())
    rows_per_band = band_width(num_hashes, threshold_pct / 100, miss_rate)
    signatures = _compute_signatures(texts, shingle_words, num_hashes, rows_per_band)
    representatives, exact_edges = _collapse_exact_duplicates(signatures)
    candidates = stored(_candidate_buckets(representatives))
    sets = _compute_shingle_sets(
        _deduplicate_rows(_semi_join_by_doc_id(texts, candidates), signatures),
        shingle_words,
    )
    candidate_pairs = candidates.where("doc_id != least")
    verified_edges = confirmed(
        candidate_pairs.select("doc_id", "least"), sets, threshold_pct
    )
    roots = find_roots(verified_edges.union(exact_edges))

    assignments = stored(with_component(candidate_pairs.drop("least"), roots))
    unresolved = stored(
        _semi_join_by_doc_id(sets, filter_multi_component_groups(assignments, "bucket"))
    )
    if not unresolved.isEmpty():
        roots = merge_components(unresolved, roots, threshold_pct)
    grouped = with_component(signatures.select("doc_id", "n_shingles"), roots)
    return grouped.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(documents: DataFrame, **kwargs) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Rows that share that id, or have a null id, are deduplicated on id and text.
    """
    status_counts = (
        group_near_duplicates(documents, **kwargs).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = stored(status_counts.where("NOT kept OR count > 1"))
    unmatched, bypassed = join_sparse(
        documents, documents["doc_id"], duplicate_ids, "left_anti"
    )
    if duplicate_ids.where("kept").isEmpty():
        return unmatched.union(bypassed)
    shared_id_rows, _ = join_sparse(
        documents, documents["doc_id"], duplicate_ids.where("kept"), "left_semi"
    )
    return unmatched.union(bypassed).union(
        shared_id_rows.dropDuplicates(["doc_id", "text"])
    )
