"""Suffix arrays over numpy arrays of codes, sorted to a fixed depth."""

from __future__ import annotations

import numpy as np


def suffix_array(codes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of suffixes in the order of their first ``depth`` codes, and the class of each start.

    Starts in one class have equal first codes, where the array's end sorts
    before any code. Ranks for a length give those for twice the length
    (prefix doubling); the last step takes two overlapping lengths. Only
    suffixes that are still equal to others are sorted again.
    """
    size = len(codes)
    order, ranks = np.zeros(size, np.int64), np.zeros(size, np.int64)
    if not size:
        return order, ranks
    # Small codes are sorted several at a time.
    bits = (int(codes.max()) + 1).bit_length()
    length, keys = max(1, min(depth, 63 // bits)), codes
    if length > 1:
        ended = np.concatenate([codes.astype(np.int64) + 1, np.zeros(length - 1, np.int64)])
        keys = np.zeros(size, np.int64)
        for i in range(length):
            keys = keys << bits | ended[i : i + size]
    starts = places = np.arange(size)
    while True:
        by_key = np.argsort(keys)
        starts, keys = starts[by_key], keys[by_key]
        order[places] = starts
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.diff(np.append(first, len(keys)))
        ranks[starts] = np.repeat(places[first], counts) + 1
        equal = np.repeat(counts > 1, counts)
        starts, places = starts[equal], places[equal]
        if length >= depth or not len(starts):
            return order, ranks
        step = min(length, depth - length)
        following = np.where(starts + step < size, ranks[np.minimum(starts + step, size - 1)], 0)
        keys = ranks[starts] << 32 | following
        length += step


def find(codes: np.ndarray, order: np.ndarray, queries: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``queries``, the range of ``order`` whose suffixes start with it.

    A query counts up to its length. All binary searches advance together.
    ``codes`` must reach beyond each suffix by the width of ``queries``.
    """
    width = np.arange(queries.shape[1])
    beyond = width >= lengths[:, None]
    bounds = []
    for last in (False, True):
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(order))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = codes[order[np.minimum(middle, len(order) - 1)][:, None] + width]
            differs = (at != queries) & ~beyond
            first = differs.argmax(1)[:, None]
            before = np.take_along_axis(at, first, 1)[:, 0] < np.take_along_axis(queries, first, 1)[:, 0]
            right = np.where(differs.any(1), before, last) & open_
            low = np.where(right, middle + 1, low)
            high = np.where(open_ & ~right, middle, high)
        bounds.append(low)
    return bounds[0], bounds[1]
