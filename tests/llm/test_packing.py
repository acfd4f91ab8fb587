"""Test the packing solver against bounds and brute force, and that token IDs round-trip exactly."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
    words,
)
from wattlake.errors import ArgumentError
from wattlake.llm import configurations, packing, queries, tokens

TOKENIZER = tokens.tokenizer_file(queries.TOKENIZER)


def reference_pieces(tokenizer, text, capacity: int) -> list[tuple]:
    token_ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )
    pieces = [
        (start, token_ids[start : start + capacity])
        for start in range(0, len(token_ids), capacity)
    ]
    return [
        (index, start, len(piece), piece.tobytes())
        for index, (start, piece) in enumerate(pieces)
    ]


def count_planned_sequences(histogram: dict, capacity: int) -> int:
    plan = configurations.plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for configuration, count in plan.items():
        assert (
            0
            < sum(length * num_pieces for length, num_pieces in configuration)
            <= capacity
        )
        packed_counts.update(
            {length: num_pieces * count for length, num_pieces in configuration}
        )
    assert packed_counts == histogram
    return plan.total()


def assert_gapless(packed_df, capacity: int) -> int:
    next_offsets = Counter()
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == next_offsets[sequence_id] and offset + length <= capacity
        next_offsets[sequence_id] += length
    return len(next_offsets)


def test_pricing_matches_brute_force_enumeration():
    weights = np.array([0, 0.3, 0.5, 0, 0.2, 0.1])
    full_configs = [
        c for n in range(1, 6) for c in product(range(1, 6), repeat=n) if sum(c) == 5
    ]
    config_weights = np.array([weights[list(config)].prod() for config in full_configs])
    usage = config_weights @ [
        np.bincount(config, minlength=6) for config in full_configs
    ]
    assert configurations.solve_pricing(weights).usage == pytest.approx(
        usage / config_weights.sum()
    )


@pytest.mark.parametrize(
    ("histogram", "least"),
    [
        ({}, 0),
        ({1: 1}, 1),
        ({256: 5}, 5),
        ({129: 77}, 77),
        ({1: 1_000}, 4),
        ({200: 9, 56: 9}, 9),
    ],
)
def test_simple_cases_are_packed_optimally(histogram, least):
    assert count_planned_sequences(histogram, 256) == least


@pytest.mark.parametrize("scale", [10, 10**10])
def test_best_fit_worst_case_is_packed_near_optimally(scale):
    histogram = {130: 6 * scale, 68: 6 * scale, 66: 6 * scale, 60: 12 * scale}
    demand = np.array([histogram.get(length, 0) for length in range(257)])
    assert configurations.best_fit_decreasing(demand).total() == 11 * scale
    assert count_planned_sequences(histogram, 256) <= 9.02 * scale + 1


def test_packing_without_short_pieces_approaches_volume_bound():
    lengths = np.random.default_rng(0).integers(60, 115, 20_000)
    assert (
        count_planned_sequences(Counter(lengths.tolist()), 512)
        <= 1.003 * lengths.sum() / 512
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_round_trip_through_packed_sequences(spark, name, by_word):
    fragments = [
        "it's",
        " 'S",
        "́",
        "ΟΔΟΣ ",
        " ",
        "<|endoftext|>",
        "~",
        "42",
        "\n",
        "\x1c",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_prose(0, 30_000),
        "x" * 5_000,
    ]
    texts += ["".join(words(n, n, fragments)) for n in range(30)]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    tokenizer_path = tokens.tokenizer_file(name)
    pieces_df = tokens.tokenize_pieces(
        documents(spark, rows), tokenizer_path, 64, 0, by_word
    )
    packed_df = packing.pack_pieces(with_clashing_columns(pieces_df), 64)
    assert_gapless(packed_df, 64)

    sequences = dict(
        collect_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    actual = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in reference_pieces(tokenizer, text, 64)
    ]
    assert Counter(actual) == Counter(expected)


def test_word_encoding_is_consistent_across_cache_resets(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 150)
    monkeypatch.setattr(tokens, "_MISSES_PER_MEMORY", 500)
    encoder = tokens._Encoder(Tokenizer.from_file(TOKENIZER).to_str())
    for seed in range(20):
        for texts in map(
            pa.array,
            ([generate_prose(seed), "", generate_prose(seed // 2)], [""], ["x" * 60]),
        ):
            assert encoder.by_word(texts) == encoder.whole(texts)


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ArgumentError):
        packing.pack_pieces(spark.createDataFrame([(length,)], "length long"), 8)


def test_query_packs_all_documents_near_optimally(spark, data_dir):
    packed_df = queries.packed_pieces(spark, data_dir)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = [
        (row.doc_id, index, start, length, zlib.crc32(token_bytes))
        for row in queries.read_text_table(spark, data_dir, "documents").collect()
        for index, start, length, token_bytes in reference_pieces(
            tokenizer, row.text, 2_048
        )
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        assert_gapless(packed_df, 2_048)
        <= math.ceil(sum(row[3] for row in expected) / 2_048) + 1
    )
