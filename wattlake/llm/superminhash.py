"""Word shingle sets and their SuperMinHash signatures (Ertl, 2017).

In MinHash, each element draws an independent value for every signature slot. In SuperMinHash, it
draws a permutation of the slots, and its value in a slot is the slot's rank plus a fraction. This
gives the same collision probability as MinHash with lower variance. Once all slots of a signature
are filled, higher ranks cannot change it, so about ``size + slots * log(slots)`` draws are enough.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wattlake.llm.arrays import GOLDEN_GAMMA, mix64, split_words

_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)
_UNSET = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.StringArray, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words has one shingle. A text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    # ``ngram_hashes[k][i]`` is the hash of the ``k + 1`` words starting at word ``i``.
    ngram_hashes = [word_hashes]
    for offset in range(1, shingle_size):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[offset:])
    hash_sets = []
    for start, end in pairwise(
        np.searchsorted(words.owners, np.arange(len(texts) + 1)).tolist()
    ):
        offset = min(max(end - start, 1), shingle_size) - 1
        hashes = np.sort(ngram_hashes[offset][start : end - offset])
        hash_sets.append(np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1])))
    return hash_sets


def _draw_swap(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index and hash value for step ``rank``."""
    draws = mix64(elements + np.uint64((rank + 1) * int(GOLDEN_GAMMA) % 2**64))
    offsets = ((draws >> _HALF_BITS) * np.uint64(num_slots - rank)) >> _HALF_BITS
    return rank + offsets.view(np.int64), (draws & _LOW_HALF_MASK) | np.uint64(
        rank << 32
    )


def compute_signatures(hash_sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Return one signature row per set, vectorising each Fisher-Yates step across all elements.

    Rank 0 fills every slot of a large set, so permutations are only stored for small sets.
    """
    elements = np.concatenate(hash_sets)
    set_ids = np.repeat(np.arange(len(hash_sets)), list(map(len, hash_sets)))
    signatures = np.full((len(hash_sets), num_slots), _UNSET)

    def update_slots(
        set_ids: np.ndarray, slots: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Update slot minimums and return the indices of elements whose set has unset slots."""
        np.minimum.at(signatures.ravel(), set_ids * num_slots + slots, values)
        return np.flatnonzero((signatures.max(axis=1) == _UNSET)[set_ids])

    swap_indices, values = _draw_swap(elements, 0, num_slots)
    active = update_slots(set_ids, swap_indices, values)
    elements, set_ids = elements[active], set_ids[active]
    perms = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(active)
    )
    starts = np.arange(len(active)) * num_slots
    perms[starts + swap_indices[active]] = 0
    for rank in range(1, num_slots):
        if not len(elements):
            break
        swap_indices, values = _draw_swap(elements, rank, num_slots)
        active = update_slots(set_ids, perms[starts + swap_indices], values)
        perms[starts + swap_indices] = perms[starts + rank]
        elements, set_ids, starts = elements[active], set_ids[active], starts[active]
    return signatures


def band_width(num_slots: int, similarity: float, miss_rate: float) -> int:
    """Return the widest LSH band that keeps false negatives at ``similarity`` within ``miss_rate``.

    Falls back to 1 if no width qualifies.
    """
    widths = range(1, num_slots + 1)
    return max(
        (w for w in widths if (1 - similarity**w) ** (num_slots // w) <= miss_rate),
        default=1,
    )


def band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per band of ``width`` slots for each signature."""
    num_bands = signatures.shape[1] // width
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for slot in range(width):
        keys = mix64(keys + signatures[:, slot : num_bands * width : width])
    return keys.view(np.int64)
