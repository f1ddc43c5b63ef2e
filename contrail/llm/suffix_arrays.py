"""Suffix arrays of byte strings in numpy."""

from __future__ import annotations

import numpy as np


def order_pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Stable order of pairs of non-negative numbers."""
    n = len(major)
    place, low = n.bit_length(), int(minor.max(initial=0)).bit_length()
    if int(major.max(initial=0)).bit_length() + low + place > 63:
        return np.lexsort((minor, major))
    packed = np.sort((major << (low + place)) | (minor << place) | np.arange(n))  # much faster than argsort
    return packed & ((1 << place) - 1)


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of ``text`` (uint8) and the rank of each, by Larsson-Sadakane
    refinement: suffixes sorted by their first ``depth`` bytes are sorted by the rank
    of what follows those, which doubles the depth; only groups still tied take part."""
    n, depth = len(text), 4
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(depth, np.int64)])
    first = sum(padded[k:k + n] << 9 * (depth - 1 - k) for k in range(depth))
    sa = order_pairs(first, np.zeros(1, np.int64))
    new = np.concatenate([[True], np.diff(first[sa]) != 0])[:n]
    rank = np.empty(n + 1, np.int64)
    rank[n] = 0
    head = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[sa] = head + 1  # a group's rank is where it starts; 0 is the empty suffix
    while True:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            return sa, rank[:n] - 1
        own, group = sa[tied], head[tied]
        following = rank[np.minimum(own + depth, n)]
        order = order_pairs(group, following)
        own, following = own[order], following[order]
        sa[tied] = own
        new[tied] = np.concatenate([[True], (np.diff(group) != 0) | (np.diff(following) != 0)])
        head[tied] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        rank[own] = head[tied] + 1
        depth *= 2


def common_prefixes(text: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Length that each sorted suffix shares with the one before it (Kasai's rule in
    text order): if a suffix and its neighbour follow equal bytes, they share one
    byte less than the two suffixes from there; all others are compared."""
    n = len(text)
    before = np.empty(n, np.int64)  # in text order: the suffix sorted just before
    before[sa[1:]], before[sa[:1]] = sa[:-1], -1
    here = np.arange(n)
    follows = (here > 0) & (before > 0)
    follows[follows] = text[here[follows] - 1] == text[before[follows] - 1]
    start = np.flatnonzero(~follows)
    shared = np.zeros(len(start), np.int64)
    live = np.flatnonzero(before[start] >= 0)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(n + 1, "<u8", padded.tobytes(), strides=(1,))  # eight bytes from each position
    while len(live):
        a, b = start[live] + shared[live], before[start[live]] + shared[live]
        apart = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
        same = np.where(apart == 0, 8, np.bitwise_count((apart & -apart) - np.uint64(1)) // 8).astype(np.int64)
        room = n - np.maximum(a, b)
        shared[live] += np.minimum(same, room)
        live = live[(same == 8) & (room > 8)]
    last = np.maximum.accumulate(np.where(follows, 0, here))
    known = np.zeros(n, np.int64)
    known[start] = shared
    return (known[last] - (here - last))[sa]
