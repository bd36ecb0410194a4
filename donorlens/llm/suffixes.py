"""Suffix arrays of many short byte strings, by induced sorting on NumPy arrays.

Strings lie one after another, each followed by a 0, and every comparison ends there. A
suffix is *small* if it sorts before the one a byte later, else *large*. The leftmost small
suffixes are sorted first: their substrings get names, and sequences of names are ranked by
halves. One pass up and one down the buckets of first bytes then place all other suffixes,
each bucket at once. Its cost grows with the length of the text and of its longest run of
one byte, so strings should be short.
"""

from __future__ import annotations

import numpy as np


def small_suffixes(text: np.ndarray) -> np.ndarray:
    """True where a suffix sorts before the next one; ``text`` ends with a 0."""
    last = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    rises = np.append(text[last[:-1] + 1] > text[last[:-1]], True)
    return np.repeat(rises, np.diff(last, prepend=-1))


def induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes but the 0s, from the order of the leftmost small ones.

    Seeds sorted by their first byte only give the leftmost small substrings in order.
    """
    counts = np.bincount(text)
    end = np.cumsum(counts)
    begin = end - counts
    order = np.zeros(len(text), np.int64)
    firsts = text[seeds]
    seeds = seeds[np.argsort(firsts, kind="stable")]
    seed_end = np.cumsum(np.bincount(firsts, minlength=len(counts)))
    front, back = begin.copy(), end.copy()

    def before(found: np.ndarray, kind: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The suffixes of one kind that start a byte earlier: by first byte, with their ranks."""
        at = found[found > 0] - 1
        at = at[(small[at] == kind) & (text[at] > 0)]
        byte = text[at]
        by_byte = np.argsort(byte, kind="stable")
        byte, added = byte[by_byte], np.bincount(byte, minlength=len(counts))
        return at[by_byte], np.arange(len(at)) - (np.cumsum(added) - added)[byte], byte

    def forward(found: np.ndarray) -> None:
        at, rank, byte = before(found, False)
        order[front[byte] + rank] = at
        front[:] += np.bincount(byte, minlength=len(counts))

    def backward(found: np.ndarray) -> None:
        at, rank, byte = before(found[::-1], True)
        order[back[byte] - 1 - rank] = at
        back[:] -= np.bincount(byte, minlength=len(counts))

    used = np.flatnonzero(counts)
    for c in used:
        done = begin[c]
        while done < front[c]:
            done, start = front[c], done
            forward(order[start:done])
        forward(seeds[seed_end[c - 1] if c else 0 : seed_end[c]])
    for c in used[::-1]:
        done = end[c]
        while done > back[c]:
            done, stop = back[c], done
            backward(order[done:stop])
        backward(order[begin[c] : front[c]])
    return order[counts[0] :]


def _names(text: np.ndarray, sorted_starts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Numbers from 1 for substrings in sorted order, equal ones alike."""
    a, b = sorted_starts[:-1], sorted_starts[1:]
    same = length[:-1] == length[1:]
    open_pairs = np.flatnonzero(same)
    k = 0
    while len(open_pairs):
        equal = text[a[open_pairs] + k] == text[b[open_pairs] + k]
        same[open_pairs[~equal]] = False
        k += 1
        open_pairs = open_pairs[equal & (length[:-1][open_pairs] > k)]
    return np.cumsum(np.append(True, ~same)[: len(sorted_starts)])


def rank_sequences(rank: np.ndarray, left: np.ndarray, step: int = 1) -> np.ndarray:
    """Ranks of the name sequences that start at each place and have ``left`` names.

    ``rank`` orders them by their first ``step`` names. Ties are settled by the rank of
    what follows those, then recursively with twice as many names.
    """
    order = np.argsort(rank, kind="stable")
    fresh = np.append(True, rank[order][1:] != rank[order][:-1])
    group = np.flatnonzero(fresh)
    tied = np.repeat(np.diff(np.append(group, len(order))) > 1, np.diff(np.append(group, len(order))))
    rank = np.empty_like(rank)
    rank[order] = np.repeat(group, np.diff(np.append(group, len(order))))
    tied = order[tied]
    while len(tied) and step < left.max():
        after = np.where(left[tied] > step, rank[np.minimum(tied + step, len(rank) - 1)], -1)
        by_both = np.lexsort((after, rank[tied]))
        tied, after = tied[by_both], after[by_both]
        old = rank[tied]
        changes = np.append(True, old[1:] != old[:-1])
        first = np.flatnonzero(changes)
        inside = np.arange(len(tied)) - np.repeat(first, np.diff(np.append(first, len(tied))))
        fresh = np.flatnonzero(changes | np.append(True, after[1:] != after[:-1]))
        sizes = np.diff(np.append(fresh, len(tied)))
        rank[tied] = np.repeat(old[fresh] + inside[fresh], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        step *= 2
    return rank


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, without the 0s. Equal suffixes keep any order."""
    small = small_suffixes(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    chosen = np.zeros(len(text), bool)
    chosen[leftmost] = True
    order = induce(text, small, leftmost)
    in_order = order[chosen[order]]
    place = np.zeros(len(text), np.int64)
    place[leftmost] = np.arange(len(leftmost))
    ends = np.diff(np.append(leftmost, len(text))) + 1
    names = np.zeros(len(leftmost), np.int64)
    names[place[in_order]] = _names(text, in_order, ends[place[in_order]])
    zeros = np.flatnonzero(text[leftmost] == 0)
    left = zeros[np.searchsorted(zeros, np.arange(len(leftmost)))] - np.arange(len(leftmost)) + 1
    rank = rank_sequences(names, left)
    return induce(text, small, leftmost[np.argsort(rank, kind="stable")])


def same_prefix(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix of ``order`` shares ``length`` bytes (8 or more) with the one before it.

    The comparisons are made in text order, where neighbours read the same memory.
    """
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    previous = np.full(len(data), -1, np.int64)
    previous[order[1:]] = order[:-1]
    start = np.flatnonzero(previous >= 0)
    other = previous[start]
    for k in [*range(0, length - 8, 8), length - 8]:
        equal = words[start + k] == words[other + k]
        start, other = start[equal], other[equal]
    same = np.zeros(len(data), bool)
    same[start] = True
    return same[order]
