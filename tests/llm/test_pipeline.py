"""Test each corpus pipeline stage on injected bad documents, edge cases and empty input."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    without_broadcasts,
)
from wattlake.llm.queries import pack_documents

STAGES = dict(corpus_pipeline.STAGES)
QUESTION = generate_prose("question", 16)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_filters_redacts_and_packs_documents(spark, folder):
    clean_rows = [(n, generate_prose(n, 100 + n), "en", "web") for n in range(80)]
    # The junk text and password are synthetic test data.
    bad_rows = [
        (100, generate_prose("junk").replace(" ", "$$$ ")),
        (101, "too short"),
        (102, clean_rows[5][1]),
        (103, clean_rows[6][1] + " Thus."),
        (104, f"{generate_prose('leak')} {QUESTION}"),
        (105, generate_prose("secret") + " password=madeup"),
    ]
    docs_df = documents(spark, clean_rows + [(*row, "en", "web") for row in bad_rows])
    docs_df.write.parquet(f"{folder}/documents.parquet")
    expected_df = documents(
        spark, [*clean_rows, (105, generate_prose("secret") + " password=[REDACTED]")]
    )
    assert_same_rows(corpus_pipeline.run(spark, folder), pack_documents(expected_df))


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_filter_stage_preserves_schema_and_handles_edge_cases(spark, folder, name):
    clean_rows = [
        (None, generate_prose("a")),
        (None, generate_prose("b")),
        (50, generate_prose("c")),
        (51, generate_prose("d", 100_000)),
    ]
    duplicates = clean_rows[::2]
    edge_cases = list(enumerate(EDGE_CASE_TEXTS))
    expected = {
        "quality_rules": clean_rows + duplicates,
        "near_dedup": clean_rows + edge_cases,
    }
    docs_df = documents(spark, clean_rows + duplicates + edge_cases)
    with without_broadcasts(spark):
        result_df = STAGES[name](spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(
        result_df,
        documents(spark, expected.get(name, clean_rows + duplicates + edge_cases)),
    )


def test_secret_scan_updates_length_of_redacted_text(spark, folder):
    # The password is synthetic test data.
    docs_df = documents(spark, [(1, "passwd=madeup"), (2, "clean")]).withColumn(
        "n_chars", lit(99)
    )
    redacted_df = corpus_pipeline.secret_scan(spark, docs_df, folder)
    assert sorted(collect_rows(redacted_df, "doc_id", "n_chars")) == [(1, 17), (2, 99)]


def test_empty_input_produces_empty_output(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
