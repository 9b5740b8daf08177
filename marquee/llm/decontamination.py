"""Benchmark items inside documents, found through an embedding of edit distance.

A random walk copies a word sequence to a longer one: at each step the current
word and fresh random bits decide whether the walk moves on.  Two sequences that
differ by few edits soon walk in step again, so their copies agree at most places
(edit distance becomes Hamming distance).  Some sampled places make a key; equal
keys of a document window and an item make a candidate, and several walks with
other bits raise the recall.  The exact edit distance then decides.

Short items have too few windows for that.  They are cut into one piece more than
the edits allowed, so that every copy holds at least one piece unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import bare_words, hash_words, mix, word_blocks

WALKS = 4
SIMILARITY = 0.75
#: Words of a window, and the steps of the walk whose word goes into its key.
SPANS = {8: (1, 4, 8), 16: (2, 7, 13, 20), 32: (5, 16, 28, 41)}
#: Items of fewer words are found by their pieces, and those below EDITED only without edits.
SHORT = 32
EDITED = 8
ITEMS_AT_ONCE = 20_000
_FILTER_BITS = 22
_SHIFT = np.uint64(64 - _FILTER_BITS)
_BEGUN_BITS = 20
_BEGUN_SHIFT = np.uint64(64 - _BEGUN_BITS)


def _starts(words: np.ndarray, walk: int) -> np.ndarray:
    """Windows start at a quarter of the words, chosen by the word itself, so copies start at the same ones."""
    return np.flatnonzero((words >> np.uint64(2 * walk)) & np.uint64(3) == 0)


def _walk_keys(words: np.ndarray, at: np.ndarray, walk: int, spans: list[int], begun: np.ndarray, learn: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each span, the windows among those that start at ``at`` whose keys begin like an item's, and their keys.

    ``begun`` marks how items' keys begin; with ``learn`` the windows are an item's, and theirs are marked.
    """
    padded = np.concatenate([words, np.zeros(64, np.uint64)])
    bits = mix(padded + np.uint64(walk + 1))

    def go(here: np.ndarray, steps: range) -> np.ndarray:
        for step in steps:
            here = here + ((bits[here] >> np.uint64(step)) & np.uint64(1)).view(np.int64)
        return here

    everywhere, done = at, 0
    for span in spans:
        first = SPANS[span][0]
        everywhere, done = go(everywhere, range(done, first)), first
        own, here, step, keys = at, everywhere, first, padded[at]
        for following in SPANS[span]:
            here, step = go(here, range(step, following)), following
            keys = mix(keys ^ padded[here]) + np.uint64(span)
            if learn:
                begun[keys >> _BEGUN_SHIFT] = True
            likely = np.flatnonzero(begun[keys >> _BEGUN_SHIFT])
            own, here, keys = own[likely], here[likely], keys[likely]
        yield own, keys


def _most_edits(words: int, similarity: float) -> int:
    return int((1 - similarity) * words) if words >= EDITED else 0


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    n = max(len(words) - size + 1, 0)
    run = np.zeros(n, np.uint64)
    for k in range(size):
        run = run * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    return mix(run)


def edit_distance_within(item: list[int], text: list[int]) -> tuple[int, int]:
    """Fewest word edits between the item and any stretch of the text, and where that stretch ends.

    Works on one bit per item word (Myers' method); Python's integers hold any length.
    """
    n = len(item)
    full, top = (1 << n) - 1, 1 << (n - 1)
    where: dict[int, int] = {}
    for i, w in enumerate(item):
        where[w] = where.get(w, 0) | 1 << i
    up, down, score, best, end = full, 0, n, n, 0
    for j, w in enumerate(text, 1):
        same = where.get(w, 0)
        x = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(x | up) & full, up & x
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = (fall | ~((same | down) | rise)) & full, rise & (same | down)
        if score < best:
            best, end = score, j
    return best, end


class _Items:
    """The items' words, the keys of the longer ones' windows and the pieces of the short ones."""

    def __init__(self, ids: list[int], texts: list[str | None], similarity: float):
        self.ids, self.words = ids, []
        for block in word_blocks(pa.array(texts, pa.large_string())):
            h = hash_words(block.data, *bare_words(block))
            self.words += [h[a:b] for a, b in zip(block.bounds, block.bounds[1:])]
        self.most = np.array([_most_edits(len(w), similarity) for w in self.words], dtype=np.int64)
        self.pieces = self._pieces()
        self.walks = []
        self.begun = np.zeros((WALKS, 1 << _BEGUN_BITS), dtype=bool)
        for walk in range(WALKS):
            found = []
            for i, w in enumerate(self.words):
                if len(w) < SHORT:
                    continue
                at = _starts(w, walk)
                for span in SPANS:
                    # The longest span that fits at each start.
                    fits = at[(len(w) - at >= span) & ((len(w) - at < 2 * span) | (span == max(SPANS)))]
                    if len(fits):
                        ((_, keys),) = _walk_keys(w, fits, walk, [span], self.begun[walk], learn=True)
                        found += [(int(k), i, int(a)) for k, a in zip(keys, fits)]
            self.walks.append(_lookup(found))

    def _pieces(self) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The short items' pieces by their number of words."""
        found: dict[int, list[tuple[int, int, int]]] = {}
        for i, w in enumerate(self.words):
            if 0 < len(w) < SHORT:
                n = min(int(self.most[i]) + 1, len(w))
                cuts = [len(w) * k // n for k in range(n + 1)]
                for a, b in zip(cuts, cuts[1:]):
                    found.setdefault(b - a, []).append((int(_runs(w[a:b], b - a)[0]), i, a))
        return {size: _lookup(pieces) for size, pieces in found.items()}


def _lookup(found: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys, their (item, place) pairs, and which first bits occur among the keys."""
    found.sort()
    keys = np.array([f[0] for f in found], dtype=np.uint64)
    seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
    seen[keys >> _SHIFT] = True
    return keys, np.array([f[1:] for f in found], dtype=np.int64).reshape(-1, 2), seen


def _hits(found: np.ndarray, at: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """(item, place of its first word) for each key in ``found``, taken at the places ``at``, that the table has."""
    keys, places, seen = table
    maybe = np.flatnonzero(seen[found >> _SHIFT])
    low, high = np.searchsorted(keys, found[maybe]), np.searchsorted(keys, found[maybe], side="right")
    n = high - low
    hit = places[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())]
    return np.stack([hit[:, 0], np.repeat(at[maybe], n) - hit[:, 1]], axis=1)


def _with_enough_words(pairs: np.ndarray, words: np.ndarray, items: _Items) -> np.ndarray:
    """Those (item, place) pairs around whose place all but the allowed edits of the item's words occur."""
    kept = [np.zeros((0, 2), np.int64)]
    for i, part in zip(pairs[np.flatnonzero(np.diff(pairs[:, 0], prepend=-1)), 0], np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1)):
        item, most = items.words[i], int(items.most[i])
        near = words[np.clip(part[:, 1:] + np.arange(-most, len(item) + most), 0, len(words) - 1)]
        count = np.zeros(len(part), np.int64)
        for w in item:
            count += (near == w).any(axis=1)
        kept.append(part[count >= len(item) - most])
    return np.concatenate(kept)


def _candidates(words: np.ndarray, items: _Items) -> np.ndarray:
    """Distinct (item, place of its first word in ``words``) pairs that share a piece or whose keys agree in some walk."""
    none = np.zeros((0, 2), np.int64)
    out = [none, *(_hits(_runs(words, size), np.arange(len(words)), table) for size, table in items.pieces.items())]
    for walk, table in enumerate(items.walks):
        at = _starts(words, walk)
        if not len(table[0]) or not len(at):
            continue
        for starts, found in _walk_keys(words, at, walk, list(SPANS), items.begun[walk]):
            out.append(_hits(found, starts, table))
    return _with_enough_words(np.unique(np.concatenate(out), axis=0), words, items)


def find_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: (doc_id, item_id, edits, item_words, start_word).

    An item is held if some stretch of the document differs from it by at most
    ``1 - similarity`` word edits per item word; case (A-Z), white space and marks
    around words don't count.  One row per document row and item, with the fewest
    edits found and the word at which that stretch begins (to within its edits).

    Items of fewer than 8 words must occur without edits.  Every copy of an item of
    fewer than 32 words is found.  Null and empty texts of either table match nothing.  The benchmark is sent to the tasks in blocks of a fixed number of items,
    each with its own pass over the documents, so any benchmark fits.
    """
    blocks = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_find(docs, benchmark.filter(part == b), similarity, text) for b in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result


def _find(docs: DataFrame, benchmark: DataFrame, similarity: float, text: str) -> DataFrame:
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct().collect()
    items = _Items([r[0] for r in rows], [r[1] for r in rows], similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[tuple[int, int], tuple] = {}
            for block in word_blocks(batch.column(1)):
                words = hash_words(block.data, *bare_words(block))
                for i, first in _candidates(words, items).tolist():
                    item = items.words[i]
                    n, most = len(item), int(items.most[i])
                    middle = min(max(first + n // 2, 0), len(words) - 1)
                    row = int(np.searchsorted(block.bounds, middle, side="right")) - 1
                    key = (block.first_row + row, i)
                    if key in out and out[key][0] == 0:
                        continue
                    a, b = max(first - most, int(block.bounds[row])), min(first + n + most, int(block.bounds[row + 1]))
                    edits, end = edit_distance_within(item.tolist(), words[a:b].tolist())
                    if edits <= most and (key not in out or edits < out[key][0]):
                        out[key] = (edits, n, max(a + end - n - int(block.bounds[row]), 0))
            ids = batch.column(0).to_pylist()
            columns = [[ids[r] for r, _ in out], [items.ids[i] for _, i in out], *([v[k] for v in out.values()] for k in range(3))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "edits", "item_words", "start_word"])

    return docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string")).mapInArrow(
        run, "doc_id long, item_id long, edits long, item_words long, start_word long"
    )
