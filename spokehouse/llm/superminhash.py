"""Compute word shingles and their SuperMinHash signatures (Ertl, 2017) for a batch of texts."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB

# Signature values are fixed-point: the rank is in the high bits, and this many low bits hold the fraction.
_FRACTION_BITS = 40
_UNSET = np.uint64(2**64 - 1)

# Shingles per block. This bounds memory, as each shingle still active after the first rank needs a slot permutation.
_BLOCK_SHINGLES = 1 << 17


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST
    values = (values ^ values >> 27) * _SECOND
    return values ^ values >> 31


def hash_shingles(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size`` words yields
    one shingle, and a text with no words yields an empty set.
    """
    word_counts: list[int] = []

    def hash_words(text: bytes):
        words = text.lower().split()
        if words:
            words += [b""] * (shingle_size - len(words))
        word_counts.append(len(words))
        return map(xxh3_64_intdigest, words)

    word_hashes = np.fromiter(chain.from_iterable(map(hash_words, texts)), np.uint64)
    shingles = word_hashes
    for offset in range(1, shingle_size):
        shingles = _mix64(shingles[:-1]) + word_hashes[offset:]
    shingle_sets, start = [], 0
    for word_count in word_counts:
        hashes = np.sort(
            shingles[start : start + max(word_count - shingle_size + 1, 0)]
        )
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
        start += word_count
    return shingle_sets


def draw_values_and_swaps(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's value at ``rank`` and its Fisher-Yates swap index in ``[rank, num_slots)``."""
    random_bits = _mix64(elements + np.uint64((rank + 1) * _STEP % 2**64))
    swap_offsets = (random_bits >> _FRACTION_BITS) * (num_slots - rank) >> (
        64 - _FRACTION_BITS
    )
    return (
        random_bits & ((1 << _FRACTION_BITS) - 1) | rank << _FRACTION_BITS,
        swap_offsets.astype(np.int64) + rank,
    )


def _compute_block_signatures(
    shingle_sets: Sequence[np.ndarray], num_slots: int
) -> np.ndarray:
    signatures = np.full((len(shingle_sets), num_slots), _UNSET)
    elements = np.concatenate(shingle_sets)
    set_indices = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
    values, first_slots = draw_values_and_swaps(elements, 0, num_slots)
    np.minimum.at(signatures.ravel(), set_indices * num_slots + first_slots, values)

    # A later rank cannot lower a filled slot, so each set can stop early once all its slots are filled.
    is_incomplete = signatures.max(axis=1) == _UNSET
    elements, first_slots, set_indices = (
        column[is_incomplete[set_indices]]
        for column in (elements, first_slots, set_indices)
    )
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(elements)
    )
    offsets = np.arange(len(elements)) * num_slots
    permutations[offsets + first_slots] = 0
    for rank in range(1, num_slots):
        if not len(elements):
            break
        values, swap_indices = draw_values_and_swaps(elements, rank, num_slots)
        np.minimum.at(
            signatures.ravel(),
            set_indices * num_slots + permutations[offsets + swap_indices],
            values,
        )
        permutations[offsets + swap_indices] = permutations[offsets + rank]
        is_incomplete[is_incomplete] = signatures[is_incomplete].max(axis=1) == _UNSET
        is_active = is_incomplete[set_indices]
        elements, offsets, set_indices = (
            elements[is_active],
            offsets[is_active],
            set_indices[is_active],
        )
    return signatures


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], num_slots: int
) -> np.ndarray:
    """Return one signature of ``num_slots`` values per set.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.

    Each element assigns ranks 0, 1, 2, ... to the slots using its own Fisher-Yates shuffle, and each slot keeps the
    minimum rank plus fraction. An element uses each rank only once, so the minima are spread more evenly across
    elements than in MinHash, which reduces the variance by up to half. All elements advance one rank at a time.
    """
    block_ids = (
        np.cumsum([len(shingles) + num_slots for shingles in shingle_sets])
        // _BLOCK_SHINGLES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(shingle_sets)]
    return np.concatenate(
        [
            _compute_block_signatures(shingle_sets[start:end], num_slots)
            for start, end in zip(boundaries, boundaries[1:])
        ]
    )
