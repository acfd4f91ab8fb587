"""Tokenise documents with a ``tokenizers`` file into pieces that fit a training sequence."""

import os
import struct
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from wattlake.llm.arrays import split_words
from wattlake.llm.documents import text_or_empty
from wattlake.llm.tasks import Batches, Columns, map_partitions, slice_batch

# Token ids are serialised as concatenated little-endian uint32 values.
ID_BYTES = 4
# Per-worker word cache capacity (about 12 MB). Frequent words tend to be cached first.
REMEMBERED_WORDS = 300_000
# Reset the cache after this many misses, in case the corpus vocabulary has drifted.
_MISSES_PER_MEMORY = 20 * REMEMBERED_WORDS
_LONGEST_REMEMBERED = 48
# Cache misses are encoded in batches of this size, with a rare word as the delimiter.
_WORDS_PER_CALL, _DIVIDER = 64, b" ~ "
_MEMORY_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Encoder:
    """Encodes texts either whole or word by word with a cache of token ids.

    The encoder is a broadcast variable. A worker retains it across tasks that use it and evicts it
    on the first task that does not, so the cache takes no memory from later jobs.
    """

    def __init__(self, tokenizer_json: str):
        self._definition, self._misses = tokenizer_json, 0
        self._known = _MEMORY_SCHEMA.empty_table()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _divider_ids(self) -> bytes:
        return self._encode(_DIVIDER)

    def whole(self, texts: pa.StringArray) -> list[bytes]:
        return list(map(self._encode, texts.cast(pa.binary()).to_pylist()))

    def by_word(self, texts: pa.StringArray) -> list[bytes]:
        """Encode word by word. Only cache misses go through Python; Arrow reassembles the ids."""
        words = split_words(texts)
        ids = self._looked_up(words.vocabulary.cast(pa.binary())).take(words.codes)
        offsets = np.searchsorted(words.owners, np.arange(len(texts) + 1))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"").to_pylist()

    def _encode(self, text: bytes) -> bytes:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return _pack_ids(encoded.ids)

    def _looked_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        word_batches = batched(
            cache_misses.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        ids = pa.array(chain.from_iterable(map(self._each, word_batches)), pa.binary())
        new_entries = pa.table([cache_misses, ids], schema=_MEMORY_SCHEMA)
        self._remember(new_entries)
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()

    def _each(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode all words in one call, falling back to per-word calls on a delimiter collision."""
        parts = self._encode(_DIVIDER.join(words)).split(self._divider_ids)
        is_aligned = len(parts) == len(words) and not any(
            len(part) % ID_BYTES for part in parts
        )
        return parts if is_aligned else list(map(self._encode, words))

    def _remember(self, new_entries: pa.Table) -> None:
        self._misses += len(new_entries)
        if self._misses > _MISSES_PER_MEMORY:
            self._known, self._misses = _MEMORY_SCHEMA.empty_table(), 0
        if free_slots := REMEMBERED_WORDS - len(self._known):
            is_cacheable = pc.less_equal(
                pc.binary_length(new_entries["word"]), _LONGEST_REMEMBERED
            )
            to_cache = new_entries.filter(is_cacheable)[:free_slots]
            self._known = pa.concat_tables([self._known, to_cache]).combine_chunks()


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Return a row per piece: ``doc_id``, ``piece`` (its index), ``start``, ``length`` and ``ids``.

    Each document's full text is encoded and ``eos_id`` is appended, so null or empty text yields
    one token. Only documents longer than ``max_tokens`` are split. Every row is tokenised
    regardless of its id, and extra columns are ignored. The tokenizer file is read on the driver
    and broadcast.

    Set ``by_word`` if the tokenizer drops whitespace and never merges across it. Each distinct
    word is then encoded once per worker, which gives the same ids several times faster.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(
        _Encoder(tokenizer_json)
    )
    piece_bytes = max_tokens * ID_BYTES
    packed_eos = _pack_ids([eos_id])

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        encode = (
            broadcast_encoder.value.by_word
            if by_word
            else broadcast_encoder.value.whole
        )
        for chunk in (
            chunk for batch in batches for chunk in slice_batch(batch, "text")
        ):
            encoded = (
                ids + packed_eos for ids in encode(chunk["text"].cast(pa.string()))
            )
            row_indices, piece_indices, pieces = zip(
                *(
                    (row_index, piece_index, ids[offset : offset + piece_bytes])
                    for row_index, ids in enumerate(encoded)
                    for piece_index, offset in enumerate(
                        range(0, len(ids), piece_bytes)
                    )
                )
            )
            yield {
                "doc_id": chunk["doc_id"].take(list(row_indices)),
                "piece": piece_indices,
                "start": [piece_index * max_tokens for piece_index in piece_indices],
                "length": [len(piece) // ID_BYTES for piece in pieces],
                "ids": pieces,
            }

    texts = documents.select("doc_id", text_or_empty())
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return map_partitions(texts, tokenize_partition, schema)
