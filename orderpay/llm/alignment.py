"""Word shingles in text order, and how many words of two texts can be aligned."""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import xxhash

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word of the text, in order and regardless of case."""
    words = WORD.findall(text.lower())
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def labelled_shingles(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words in text order, each labelled with how often it came before.

    The label makes all hashes of a text different. A text with fewer words
    has one shingle of all of them; one without words has none.
    """
    return labelled(word_hashes(text), size)


def labelled(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """:func:`labelled_shingles` of a text given by its words' hashes."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    hashes = np.zeros(n, np.uint64)
    for k in range(size):
        hashes = (hashes + words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if first.all():
        return hashes
    places = np.arange(n)
    before = np.empty(n, np.uint64)
    before[order] = places - np.maximum.accumulate(np.where(first, places, 0))
    return (hashes ^ (before * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(0xBF58476D1CE4E5B9 | 1)


def _common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, worked out for all places of ``a`` at once as bits of one number."""
    places: dict[int, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    free = full = (1 << len(a)) - 1
    for word in b:
        met = free & places.get(word, 0)
        free = (free + met | free - met) & full
    return len(a) - free.bit_count()


def _ascending(steps: list[int]) -> list[int]:
    """Indexes of a longest run of ascending values."""
    ends: list[int] = []
    last: list[int] = []
    before = []
    for k, step in enumerate(steps):
        place = bisect_left(ends, step)
        ends[place : place + 1] = [step]
        last[place : place + 1] = [k]
        before.append(last[place - 1] if place else -1)
    chain = last[-1:]
    while chain and before[chain[-1]] >= 0:
        chain.append(before[chain[-1]])
    return chain[::-1]


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = LEAST_SIMILARITY) -> float:
    """Words that align in order, as a share of all words of both texts; 0 if below ``least``.

    ``a`` and ``b`` are the texts' :func:`word_hashes`. Shingles that both
    texts have in the same order pin the alignment down, and the words between
    them are aligned exactly. Two texts as similar as ``least`` can shift
    their common words only so far, so shingles are matched in a band around
    the diagonal.
    """
    total = len(a) + len(b)
    needed = np.ceil(least / (1 + least) * total)
    if not total or min(len(a), len(b)) < needed:
        return 0.0
    words, counts_a = np.unique(a, return_counts=True)
    others, counts_b = np.unique(b, return_counts=True)
    _, at_a, at_b = np.intersect1d(words, others, assume_unique=True, return_indices=True)
    if np.minimum(counts_a[at_a], counts_b[at_b]).sum() < needed:
        return 0.0
    _, at_a, at_b = np.intersect1d(labelled(a), labelled(b), assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= max(len(a), len(b)) - needed
    order = np.argsort(at_a[near])
    at_a, at_b = at_a[near][order], at_b[near][order]
    if (np.diff(at_b) < 0).any():
        chain = _ascending(at_b.tolist())
        at_a, at_b = at_a[chain], at_b[chain]
    # Between two pinned words that don't follow each other lies a gap; one more lies before the first and behind the last.
    at_a, at_b = np.concatenate([[-1], at_a, [len(a)]]), np.concatenate([[-1], at_b, [len(b)]])
    aligned = len(at_a) - 2
    left = total - 2 * aligned
    for k in np.flatnonzero((np.diff(at_a) > 1) & (np.diff(at_b) > 1)):
        gap_a, gap_b = a[at_a[k] + 1 : at_a[k + 1]].tolist(), b[at_b[k] + 1 : at_b[k + 1]].tolist()
        aligned += _common_subsequence(gap_a, gap_b)
        left -= len(gap_a) + len(gap_b)
        if aligned + left // 2 < needed:
            return 0.0
    return float(aligned / (total - aligned)) if aligned >= needed else 0.0
