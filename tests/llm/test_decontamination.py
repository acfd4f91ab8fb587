"""Test the prefix-filtered join against a brute-force sliding-window search."""

import math
import re

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    with_clashing_columns,
    without_broadcasts,
    words,
)
from wattlake.llm import decontamination, queries, queries_sql


def make_items_df(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def split(text) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlaps(
    text, items, window_words=10, shingle_words=5, containment=1.0
):
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items if split(item_text)
    ):
        window_size = min(len(item_words), window_words or len(item_words))
        shingle_size = min(window_size, shingle_words)
        offsets = range(window_size - shingle_size + 1)
        for item_start in range(len(item_words) - window_size + 1):
            for doc_start in range(len(doc_words) - window_size + 1):
                a, b = (
                    item_words[item_start : item_start + window_size],
                    doc_words[doc_start : doc_start + window_size],
                )
                num_shared = sum(
                    a[i : i + shingle_size] == b[i : i + shingle_size] for i in offsets
                )
                if num_shared >= math.ceil(containment * len(offsets)):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_ids.add(item_id)
    return len(doc_words), len(hit_positions), sorted(map(str, matched_ids - {None}))


def assert_matches_brute_force(spark, rows, items, **settings):
    docs_df = documents(spark, rows)
    benchmark_df = make_items_df(spark, items)
    overlaps = decontamination.find_overlaps(docs_df, benchmark_df, **settings)
    report_df = decontamination.contamination_report(overlaps)
    expected = [
        (doc_id, *brute_force_overlaps(text, items, **settings))
        for doc_id, text in rows
    ]
    assert_same_rows(
        report_df.select("document.doc_id", "n_words", "n_hit", "items"), expected
    )
    return expected


def test_window_boundaries_short_items_and_edge_case_rows(spark):
    item_words = [f"w{n}" for n in range(14)]
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[2:12])),
        (9, "Éé ß İ 😀"),
        (3, "X"),
    ]
    items += [(4, None), (5, "..."), (None, "no id"), (10, " ".join(item_words))]
    texts = [
        " ".join(item_words[:9]),
        " ".join(item_words[:10]),
        "-\n".join(item_words[4:]).upper(),
        "so no, ID",
    ]
    texts += [
        " ".join(item_words * 2),
        " ".join(reversed(item_words)),
        "éé ß İ 😀",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (1, "other"),
        (None, texts[1]),
        (None, "other"),
    ]
    assert_matches_brute_force(spark, rows, items)


@pytest.mark.parametrize(
    "settings", [{}, {"window_words": None, "shingle_words": 2, "containment": 0.75}]
)
def test_two_word_vocabulary_with_many_near_matches(spark, settings):
    def generate_text(seed, num_words):
        return " ".join(word[0] for word in words(seed, num_words, "ab"))

    rows = [(n, generate_text(n, n)) for n in range(60)]
    items = [(n, generate_text(-n, n)) for n in range(8, 16)]
    with without_broadcasts(spark):
        hit_counts = [
            row[2] for row in assert_matches_brute_force(spark, rows, items, **settings)
        ]
    assert 10 < sum(map(bool, hit_counts)) < 55


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


def test_drops_long_document_ending_in_benchmark_passage(spark):
    passage = " ".join(f"w{n}" for n in range(10))
    long_text = " ".join(words(1, 300_000))
    docs_df = documents(
        spark, [(1, f"{long_text} {passage}"), (1, long_text), (None, None)]
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, make_items_df(spark, [(1, passage)])
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), [(1, long_text), (None, None)])


def test_query_matches_reference_sql(spark, data_dir):
    report_df = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(report_df, data_dir, queries_sql.BENCHMARK_OVERLAP)
