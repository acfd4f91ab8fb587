"""Test near-duplicate grouping against an all-pairs comparison, and its underlying algorithms."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    without_broadcasts,
    words,
)
from tests.sessions import MANY_TASKS_CONF, configured, finished_stages
from wattlake.llm import queries, queries_sql, set_links, superminhash
from wattlake.llm.arrays import GOLDEN_GAMMA, mix64
from wattlake.llm.near_duplicates import group_near_duplicates
from wattlake.llm.union_find import find_roots
from wattlake.session import staged


def shingles(text) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_similarity_components(sets: dict) -> dict:
    def is_similar(a: set, b: set) -> bool:
        return bool(a) and 100 * len(a & b) >= 75 * len(a | b)

    return reference_components(
        sets, [(a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b])]
    )


def replace_random_words(
    original: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edit_positions = rng.sample(range(len(original)), num_edits)
    return [
        f"e{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(original)
    ]


def test_early_stopping_signature_matches_full_permutation():
    sets = [
        mix64(np.arange(size, dtype=np.uint64) + np.uint64(size))
        for size in (1, 3, 40, 300)
    ]
    for elements, signature in zip(sets, superminhash.compute_signatures(sets, 16)):
        expected = [2**64] * 16
        for element in elements:
            slots = list(range(16))
            for rank, random_bits in enumerate(
                mix64(element + GOLDEN_GAMMA * np.arange(1, 17, dtype="u8"))
            ):
                swap_index = rank + ((int(random_bits) >> 32) * (16 - rank) >> 32)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                expected[slots[rank]] = min(
                    expected[slots[rank]], rank << 32 | int(random_bits) % 2**32
                )
        assert signature.tolist() == expected


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    # Each pair shares 30 of its 40 shingles.
    word_lists = [[f"{pair}-{n}" for n in range(44)] for pair in range(500)]
    texts = pa.array(
        [
            " ".join(window)
            for tokens in word_lists
            for window in (tokens[:39], tokens[5:])
        ]
    )
    signatures = superminhash.compute_signatures(
        superminhash.shingle_sets(texts, 5), 128
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.var() < 0.7 * (0.75 * 0.25 / 128)
    keys = superminhash.band_keys(signatures, superminhash.band_width(128, 0.75, 1e-5))
    assert keys.shape[1] == 32 and (keys[::2] == keys[1::2]).any(axis=1).all()


def test_union_find_merges_chains_and_stars_across_small_forests(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(300, 400)), (500, 500)]
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(6)
    expected = reference_components({node for edge in edges for node in edge}, edges)
    roots = dict(collect_rows(find_roots(edges_df, forest_nodes=10)))
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_groups_match_all_pairs_comparison(spark):
    rng = random.Random(0)
    tokens = [f"w{n}" for n in range(400)]
    word_lists = [
        replace_random_words(words(n % 4, 90), rng.randint(0, 4), rng)
        for n in range(120)
    ]
    word_lists += [tokens[i : i + 39] for i in range(0, 100, 5)]
    word_lists += [tokens[200:239], tokens[206:245]]
    word_lists += [words("passage", 60) + words(n, n % 25) for n in range(60)]
    word_lists += [words("long", 100_000), words("long", 100_000)[:-9]]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    with without_broadcasts(spark):
        assert_same_rows(
            group_near_duplicates(documents(spark, rows)),
            [
                (n, len(sets[n]), root, n == root)
                for n, root in reference_similarity_components(sets).items()
            ],
        )


def test_sets_with_shared_passage_merge_exactly_with_linear_comparisons(
    spark, monkeypatch
):
    sets = {
        n: {*range(100), *range(1_000 * n, 1_000 * n + 10 + n % 30)}
        for n in range(1, 301)
    }
    rows = [(doc_id, 1, sorted(shingle_set)) for doc_id, shingle_set in sets.items()]
    shingles_df = staged(
        spark.createDataFrame(rows, "doc_id long, variant int, shingles array<long>")
    )
    pair_counts = []
    original_confirmed = set_links.confirmed

    def confirmed_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(set_links, "confirmed", confirmed_spy)
    empty_roots_df = staged(spark.createDataFrame([], "node long, root long"))
    roots = dict(
        collect_rows(set_links.merge_components(shingles_df, empty_roots_df, 75))
    )
    assert roots == {
        n: root
        for n, root in reference_similarity_components(sets).items()
        if n != root
    }
    assert 100 < len(roots) < 200 and sum(pair_counts) < len(sets)


def test_null_ids_are_isolated_and_duplicate_ids_share_a_node(spark):
    rows = [(None, "a"), (None, "a"), (3, "a"), (2, "a"), (2, "a"), (2, "b"), (1, "b")]
    groups_df = group_near_duplicates(documents(spark, rows)).drop("n_shingles")
    expected = (
        [(None, None, True)] * 2 + [(3, 1, False), (1, 1, True)] + [(2, 1, False)] * 3
    )
    assert_same_rows(groups_df, expected)


def test_query_matches_reference_sql(spark, data_dir):
    groups_df = queries.near_duplicate_groups(spark, data_dir)
    assert_matches_sql(groups_df, data_dir, queries_sql.NEAR_DUPLICATE_GROUPS)


def test_small_graph_uses_fewer_tasks_than_one_shuffle(spark):
    edges_df = spark.range(0, 6, numPartitions=6).selectExpr("id + 1", "id")
    with configured(spark, MANY_TASKS_CONF), finished_stages(spark) as stages:
        roots_df = find_roots(edges_df)
    assert dict(collect_rows(roots_df)) == dict.fromkeys(range(1, 7), 0)
    assert 0 < sum(stage.numCompleteTasks() for stage in stages) < 50
