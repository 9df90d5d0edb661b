"""Suffix arrays by induced sorting, a whole bucket at a time, and shared starts in text order.

A text is an array of small positive numbers that ends with its only 0.
"""

from __future__ import annotations

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
EMPTY = np.empty(0, np.int64)


def is_larger(text: np.ndarray) -> np.ndarray:
    """Which suffixes are larger than the one that starts one letter later."""
    turns = np.flatnonzero(text[:-1] != text[1:])
    return np.append(np.repeat(text[turns] > text[turns + 1], np.diff(turns, prepend=-1)), False)


class Hashes:
    """Hashes of any part of a text, from running sums."""

    def __init__(self, text: np.ndarray):
        letters = np.random.default_rng(11).integers(0, 2**64, int(text.max()) + 1, dtype=np.uint64)
        powers = np.full(len(text) + 1, FACTOR, np.uint64)
        powers[0] = 1
        self.powers = np.multiply.accumulate(powers)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters[text] * self.powers[:-1])])

    def equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Whether the parts of ``size`` letters from ``a`` and from ``b`` are equal."""
        return (self.sums[a + size] - self.sums[a]) * self.powers[b] == (self.sums[b + size] - self.sums[b]) * self.powers[a]


def _deal(text: np.ndarray, queues: list[list[np.ndarray]], found: np.ndarray) -> None:
    """Append suffixes to the queue of their first letter, keeping their order."""
    if len(found):
        letters = text[found]
        found = found[np.argsort(letters, kind="stable")]
        counts = np.bincount(letters)
        present = np.flatnonzero(counts)
        for letter, part in zip(present, np.split(found, np.cumsum(counts[present])[:-1]), strict=True):
            queues[letter].append(part)


def _bucket(text: np.ndarray, turned: np.ndarray, letter: int, queue: list[np.ndarray]) -> np.ndarray:
    """All suffixes of one kind in a letter's bucket: those queued, then those that lead to them by the same letter."""
    waves = [np.concatenate([EMPTY, *queue])]
    while len(waves[-1]):
        before = waves[-1] - 1
        before = before[before >= 0]
        waves.append(before[(text[before] == letter) & turned[before]])
    return np.concatenate(waves)


def induced(text: np.ndarray, larger: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes, given the leftmost-smaller ones in ascending order.

    Going upwards, each bucket yields the larger suffixes one letter
    before its own; going downwards, the smaller ones.
    """
    letters = int(text.max()) + 1
    leading: list[list[np.ndarray]] = [[] for _ in range(letters)]
    _deal(text, leading, seeds)
    queues: list[list[np.ndarray]] = [[] for _ in range(letters)]
    uppers = []
    for letter in range(letters):
        uppers.append(_bucket(text, larger, letter, queues[letter]))
        before = np.concatenate([uppers[-1], *leading[letter]]) - 1
        before = before[before >= 0]
        _deal(text, queues, before[larger[before] & (text[before] > letter)])
    smaller = ~larger
    queues = [[] for _ in range(letters)]
    queues[0].append(np.array([len(text) - 1]))
    order: list[np.ndarray] = []
    for letter in reversed(range(letters)):
        lowers = _bucket(text, smaller, letter, queues[letter])
        before = np.concatenate([lowers, uppers[letter][::-1]]) - 1
        before = before[before >= 0]
        _deal(text, queues, before[smaller[before] & (text[before] < letter)])
        order.append(np.concatenate([uppers[letter], lowers[::-1]]))
    return np.concatenate(order[::-1])


def suffix_array(text: np.ndarray, depth: int, hashes: Hashes) -> np.ndarray:
    """Start positions of all suffixes in ascending order of their first ``depth`` letters.

    The pieces between leftmost-smaller suffixes are sorted by a first
    induction and numbered, equal ones alike. The order of the suffixes of
    that shorter text of numbers seeds the second induction.
    """
    if len(text) == 1:
        return np.zeros(1, np.int64)
    larger = is_larger(text)
    starts = np.flatnonzero(larger[:-1] & ~larger[1:]) + 1
    leading = np.zeros(len(text), bool)
    leading[starts] = True
    order = induced(text, larger, starts)
    order = order[leading[order]]
    sizes = np.zeros(len(text), np.int64)
    sizes[starts] = np.diff(starts, append=len(text) - 1) + 1
    size = sizes[order]
    same = (size[1:] == size[:-1]) & hashes.equal(order[1:], order[:-1], np.minimum(size[1:], size[:-1]))
    names = np.empty(len(text), np.int64)
    names[order] = np.concatenate([[0], np.cumsum(~same)])
    ranks, reach = names[starts], 1
    while reach < depth and ranks.max() + 1 < len(ranks):
        then = np.zeros(len(ranks), np.int64)
        then[:-reach] = ranks[reach:] + 1
        ranks = np.unique(ranks * (len(ranks) + 1) + then, return_inverse=True)[1]
        reach *= 2
    return induced(text, larger, starts[np.argsort(ranks, kind="stable")])


def repeats_before(order: np.ndarray, hashes: Hashes, size: int) -> np.ndarray:
    """For each position of the text, whether its suffix shares ``size`` letters with the one before it in ``order``."""
    before = np.full(len(order), len(order))
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(np.maximum(before, np.arange(len(order))) + size <= len(order))
    shared = np.zeros(len(order), bool)
    shared[at] = hashes.equal(at, before[at], size)
    return shared
