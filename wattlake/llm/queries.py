"""Queries that run each text operator with production settings on full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from wattlake.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    secret_scan,
    sharding,
    tokens,
    warc,
)
from wattlake.llm.documents import document_key, assign_fold, text_or_empty
from wattlake.operators.stages import repartition_if_small
from wattlake.session import ensure_checkpointed, new_scratch_path

SHARDS = 16
QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2_048
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_text_table(spark, data_dir, "documents"), "doc_id")


def _in_fold(fold: int, n_folds: int) -> Column:
    return assign_fold("doc_id", n_folds).eqNullSafe(fold)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive, read it back and return each record's metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archive(
        warc.to_records(read_text_table(spark, data_dir, "pages")), archive_dir
    )
    return warc.parse_records(warc.read_archive(spark, archive_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    held_out = _in_fold(2, 4)
    return language.identify_languages(
        _read_documents(spark, data_dir), ~held_out
    ).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shuffled shards balanced by row count, with sizes and checksums."""
    metadata = read_text_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        ensure_checkpointed(metadata), SHARDS, order=("doc_id", "text_crc32")
    )
    return sharded.select(
        *metadata.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    benchmark = read_text_table(spark, data_dir, "benchmark")
    overlaps = decontamination.find_overlaps(
        _read_documents(spark, data_dir), benchmark
    )
    return decontamination.contamination_report(overlaps).select(
        "document.doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and outlier filter."""
    return quality_rules.evaluate_quality(_read_documents(spark, data_dir)).select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 80% of the labels."""
    held_out = _in_fold(0, 5)
    features = quality_model.extract_features(_read_documents(spark, data_dir))
    labels = read_text_table(spark, data_dir, "labels").where(~held_out)
    return quality_model.score_quality(
        features, quality_model.fit_quality(features, labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of base-rule matches, plus the spans for all rules.

    Base-rule spans cover the full match, so an assignment's span starts at its keyword.
    """
    documents = _read_documents(spark, data_dir)
    is_base = col("rule") < len(secret_scan.BASE_RULES)
    span = struct(
        "start", "rule", concat_ws(":", "kind", "start", "end").alias("label")
    )

    def format_spans(condition: Column) -> Column:
        return array_join(sort_array(collect_list(when(condition, span)))["label"], ",")

    counts = {
        f"n_{r.kind}": count_if(col("kind") == r.kind) for r in secret_scan.BASE_RULES
    }
    findings = (
        secret_scan.find_secrets(documents)
        .withColumn("start", when(is_base, col("match_start")).otherwise(col("start")))
        .groupBy("document")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            format_spans(is_base).alias("base"),
            format_spans(lit(True)).alias("spans"),
        )
    )
    all_documents = documents.select(document_key(documents)).join(
        findings, "document", "left"
    )
    return all_documents.fillna(
        {"base": "", "spans": ""} | dict.fromkeys(counts, 0)
    ).select(
        "document.doc_id", *counts, sha2("base", 256).alias("base_sha256"), "spans"
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    path = tokens.tokenizer_file(TOKENIZER)
    pieces = tokens.tokenize_pieces(
        documents, path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    piece_metadata = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(piece_metadata, SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into training sequences."""
    return pack_documents(_read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 over 5-word shingles."""
    return near_duplicates.group_near_duplicates(_read_documents(spark, data_dir))
