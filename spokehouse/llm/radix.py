"""Per-task routines for :mod:`spokehouse.llm.suffixes`: splitting text into runs and radix sorting their suffixes."""

from collections.abc import Sequence

import numpy as np

from spokehouse.llm.tasks import find_run_boundaries

_DIGIT_BYTES = 8
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Long texts are processed in blocks of this many windows.
_BLOCK_WINDOWS = 1 << 17


def _uint64_view(data: bytes) -> np.ndarray:
    """View the eight bytes at each offset as a big-endian uint64, using strides to avoid an eightfold copy."""
    return np.ndarray(len(data), ">u8", data + bytes(_DIGIT_BYTES), strides=1)


def _rolling_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at each offset, doubling the covered length at each step."""
    covered = min(width, _DIGIT_BYTES)
    hashes = _uint64_view(data)[: len(data) - covered + 1] >> 8 * (
        _DIGIT_BYTES - covered
    )
    while True:
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
        if covered == width:
            return hashes.view(np.int64)
        step = min(covered, width - covered)
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
        covered = covered + step


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def split_anchor_runs(
    texts: Sequence[bytes], window_size: int, anchor_width: int
) -> np.ndarray:
    """Split each text's sliding windows into runs that share an anchor (the window's minimizer hash).

    Returns an array with four rows: text indices, starts, stops and anchors.

    In periodic text an anchor recurs before it leaves the window, so a run could contain identical windows and grow
    without bound. Such runs are also split at the recurrences, about once per window length, so they are never the
    only run for their anchor.
    """
    runs = [np.empty((4, 0), np.int64)]
    for index, text in enumerate(texts):
        for offset in range(0, len(text) - window_size + 1, _BLOCK_WINDOWS):
            hashes = _rolling_hashes(
                text[offset : offset + _BLOCK_WINDOWS + window_size - 1], anchor_width
            )
            anchors = _sliding_minima(hashes, window_size - anchor_width + 1)
            bounds = find_run_boundaries(anchors)
            recurrences = np.flatnonzero(anchors[1:] == hashes[: len(anchors) - 1]) + 1
            if len(recurrences):
                is_split = (
                    np.diff(
                        np.searchsorted(bounds, recurrences)
                        + recurrences // window_size,
                        prepend=-1,
                    )
                    > 0
                )
                bounds = np.union1d(bounds, recurrences[is_split])
            starts = bounds[:-1]
            runs.append(
                np.array(
                    [
                        np.full(len(starts), index),
                        offset + starts,
                        offset + bounds[1:],
                        anchors[starts],
                    ]
                )
            )
    return np.concatenate(runs, axis=1)


def find_tied_suffixes(
    data: bytes, suffixes: np.ndarray, is_group_start: np.ndarray, depth: int
) -> np.ndarray:
    """Return the ``suffixes`` that share their first ``depth`` bytes with another in their group, in sorted order.

    ``suffixes`` are offsets into ``data``, and ``is_group_start`` marks the first suffix of each group. This is a
    most-significant-digit radix sort: each pass reads the next eight bytes, reorders only the groups in which those
    bytes differ, and drops the resulting singleton groups.
    """
    digits = _uint64_view(data)
    suffixes = suffixes.copy()
    is_group_start = is_group_start.copy()
    for offset in range(0, depth, _DIGIT_BYTES):
        digit = digits[suffixes + offset] >> 8 * max(offset + _DIGIT_BYTES - depth, 0)
        differs = (digit[1:] != digit[:-1]) & ~is_group_start[1:]
        if differs.any():
            group_ids = np.cumsum(is_group_start)
            needs_split = np.zeros(group_ids[-1] + 1, bool)
            needs_split[group_ids[1:][differs]] = True
            to_sort = np.flatnonzero(needs_split[group_ids])
            order = to_sort[np.lexsort((digit[to_sort], group_ids[to_sort]))]
            suffixes[to_sort], digit[to_sort] = suffixes[order], digit[order]
            is_group_start[1:] |= digit[1:] != digit[:-1]
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[is_tied]
        is_group_start = is_group_start[is_tied]
    return suffixes
