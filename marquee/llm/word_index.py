"""A two-way FM-index over word ids, for counting the phrases of a shard of a corpus.

The index holds two Burrows-Wheeler transforms, of the word sequence and of its
reverse.  A phrase is an interval in each, of equal size: its number of occurrences.
Extending a phrase by a word on the left narrows the first interval through its
transform and the second by counting; on the right, the other way round.  All phrases
of one length are extended together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _ranks(ordered: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])


def transform(words: np.ndarray, depth: int) -> np.ndarray:
    """The word before each suffix, suffixes sorted by their first ``depth`` words or more (cyclic)."""
    rank, known = words.astype(np.int64), 1
    while True:
        pair = rank * (int(rank.max()) + 1) + np.roll(rank, -known) if known > 1 or depth > 1 else rank
        order = np.argsort(pair)
        known *= 2
        if known >= depth:
            return words[order - 1]
        rank = np.empty_like(rank)
        rank[order] = _ranks(pair[order])


@dataclass
class Phrases:
    """Phrases of one length: their words, their intervals in both transforms, and which phrase each extends."""

    words: np.ndarray
    starts: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray
    parents: np.ndarray

    def __getitem__(self, which: np.ndarray | slice) -> "Phrases":
        return Phrases(self.words[which], (self.starts[0][which], self.starts[1][which]), self.sizes[which], self.parents[which])


class WordIndex:
    """Made of ``transform(words)`` and ``transform(words[::-1])``; word 0 parts phrases and is never in one."""

    def __init__(self, before: np.ndarray, after: np.ndarray):
        self.columns = (before, after)
        self.steps = tuple(self._steps(column) for column in self.columns)
        self.counts = np.bincount(before, minlength=1)

    @staticmethod
    def _steps(column: np.ndarray) -> np.ndarray:
        """Where the suffix that begins one word earlier stands, for each row."""
        steps = np.empty(len(column), np.int32)
        steps[np.argsort(column, kind="stable")] = np.arange(len(column), dtype=np.int32)
        return steps

    def single_words(self) -> Phrases:
        starts = np.cumsum(self.counts) - self.counts
        words = np.flatnonzero(self.counts[1:]) + 1
        return Phrases(words[:, None], (starts[words], starts[words]), self.counts[words], np.zeros(len(words), np.int64))

    def extend(self, phrases: Phrases, left: bool) -> Phrases:
        """Every phrase that has one more word on the left, or on the right."""
        side = 0 if left else 1
        before = np.cumsum(phrases.sizes) - phrases.sizes
        rows = np.arange(phrases.sizes.sum()) + np.repeat(phrases.starts[side] - before, phrases.sizes)
        added = self.columns[side][rows]
        key = np.repeat(np.arange(len(before)) * len(self.counts), phrases.sizes) + added
        order = np.argsort(key)
        ordered = key[order]
        heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(key) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(heads, len(key)))
        parent, word = np.divmod(ordered[heads], len(self.counts))
        first = np.minimum.reduceat(rows[order], heads) if len(heads) else heads
        own = self.steps[side][first].astype(np.int64)
        other = phrases.starts[1 - side][parent] + heads - before[parent]
        old = phrases.words[parent]
        words = np.hstack([word[:, None], old] if left else [old, word[:, None]])
        return Phrases(words, (own, other) if left else (other, own), sizes, parent)[word > 0]
