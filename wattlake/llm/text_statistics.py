"""Per-document text statistics and the derived features used by the quality filters."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p, sqrt

from wattlake.llm.arrays import TokenizedTexts, split_words, utf8_buffers
from wattlake.llm.documents import text_or_empty
from wattlake.llm.tasks import Columns, map_texts

# The ASCII characters counted by each statistic.
CHARACTER_COUNTS = {
    "n_symbols": b"#*$%&|<>",
    "n_digits": b"0123456789",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_stops": b".,!?;:",
}
WORD_COUNTS = ["n_words", "word_chars", "n_repeat_words", "n_echoes"]
COUNTS = [*WORD_COUNTS, "n_lines", "n_dup_lines", *CHARACTER_COUNTS]
REPEAT_WINDOW = 3


def _character_counts(texts: pa.StringArray) -> Columns:
    data, offsets = utf8_buffers(texts)
    byte_to_category = np.zeros(256, np.uint8)
    for category, characters in enumerate(CHARACTER_COUNTS.values(), 1):
        byte_to_category[list(characters)] = category
    categories = np.frombuffer(data.tobytes().translate(byte_to_category), np.uint8)
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(categories == category), offsets))
        for category, name in enumerate(CHARACTER_COUNTS, 1)
    }


def _dense_rank_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 32-bit integers, assigning one dense id per distinct pair."""
    pairs = (high.astype(np.int64) << 32) | low
    return pa.array(pairs).dictionary_encode().indices.to_numpy()


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text.

    N-grams grow one word at a time up to ``REPEAT_WINDOW``; unique ones are pruned at each step.
    """
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.owners[last_offset:] == words.owners[:-last_offset])
    ngram_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids = _dense_rank_pairs(ngram_ids, words.codes[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(words.codes), bool)
    mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def _line_counts(texts: pa.StringArray) -> Columns:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = lines.flatten().dictionary_encode().indices.filter(has_word).to_numpy()
    distinct = np.unique((text_indices << 32) | codes) >> 32
    total = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": total,
        "n_dup_lines": total - np.bincount(distinct, minlength=len(texts)),
    }


def _count(texts: pa.StringArray) -> Columns:
    words, n_texts = split_words(texts), len(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    repeats_previous = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    return {
        "n_words": np.bincount(words.owners, minlength=n_texts),
        "word_chars": np.bincount(words.owners, lengths, n_texts).astype(np.int64),
        "n_repeat_words": np.bincount(
            words.owners[_in_repeated_window(words)], minlength=n_texts
        ),
        "n_echoes": np.bincount(words.owners[1:][repeats_previous], minlength=n_texts),
        **_line_counts(texts),
        **_character_counts(texts),
    }


def text_statistics(documents: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` and the ``COUNTS`` of each full text (all 0 for null text).

    Words are separated by spaces and control characters 9 to 13, and ``word_chars`` counts their
    code points. ``n_repeat_words`` counts words in 3-grams that occur more than once, and
    ``n_echoes`` counts words equal to the previous word. Blank lines are not counted, and
    ``n_dup_lines`` counts lines that duplicate an earlier line.
    """
    schema = ", ".join(f"{name} bigint" for name in COUNTS)
    return map_texts(
        documents.select(*passthrough_cols, text_or_empty()), _count, schema
    )


def features() -> dict[str, Column]:
    """Return features derived from the counts, finite and roughly Gaussian for ordinary prose.

    Sizes are log-transformed. Rates use a square-root transform, which stabilises the variance
    of rare events.
    """

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "length": log1p("n_words"),
        "word_length": log1p(safe_ratio("word_chars", "n_words")),
        "line_length": log1p(safe_ratio("n_words", "n_lines")),
        "repetition": sqrt(safe_ratio("n_repeat_words", "n_words")),
        "echoes": sqrt(safe_ratio("n_echoes", "n_words")),
        "repeated_lines": sqrt(safe_ratio("n_dup_lines", "n_lines")),
        "symbols": sqrt(safe_ratio("n_symbols", "n_words")),
        "stops": sqrt(safe_ratio("n_stops", "n_words")),
        "digits": sqrt(safe_ratio("n_digits", "word_chars")),
        "capitals": sqrt(safe_ratio("n_capitals", "word_chars")),
    }
