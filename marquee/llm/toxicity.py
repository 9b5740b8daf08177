"""Toxicity by a subsequence string kernel and a support vector machine.

The kernel of two words sums over the letter sequences that both contain, gaps
allowed, each weighted down by the length it spans.  A word with letters put in
or left out therefore stays close to the insult it was made from.  The Nyström
method stands in for the kernel matrix: words are compared with a few landmark
words only, and a text is described by its best match with each and by how
often it matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import stored
from marquee.llm.words import bare_words, hash_words, word_blocks

ORDER = 3
DECAY = 0.6
_PIECE, _STEP, _MARK = 20, 10, 10
_FLOOR, _POWER = 0.5, 4
_SPAN = 100  # words that double the matches it takes to count as often
_START = b"^"
_SLOT_BITS = 21


def _letters(words: list[bytes], width: int) -> np.ndarray:
    return np.array([np.frombuffer(w[:width].ljust(width, b"\0"), np.uint8) for w in words], dtype=np.uint8).reshape(-1, width)


def kernel(words: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Subsequence kernel of zero-padded byte rows: (words, marks).

    Reads all words letter by letter; ``ending[q]`` holds, for each letter of each
    mark, the weight of common sequences of q letters that end before it.
    """
    (n, letters), (m, width) = words.shape, marks.shape
    decay, pair = np.float32(DECAY), np.float32(DECAY**2)
    by_letter, by_mark = np.ascontiguousarray(words.T), np.ascontiguousarray(marks.T)
    ending = [np.ones((width, m, n), np.float32)] + [np.zeros((width, m, n), np.float32) for _ in range(ORDER - 1)]
    total = np.zeros((m, n), np.float32)
    held = np.zeros((256,), dtype=bool)
    held[by_mark[by_mark > 0]] = True
    for i in range(letters):
        same = (by_letter[i] == by_mark[:, :, None]) & held[by_letter[i]]
        same = same.astype(np.float32) * pair
        total += (same * ending[ORDER - 1]).sum(axis=0)
        for q in range(ORDER - 1, 0, -1):
            ending[q] *= decay
            run = np.zeros((m, n), np.float32)
            for j in range(width - 1):
                run = decay * run + same[j] * ending[q - 1][j]
                ending[q][j + 1] += run
    return total.T


@dataclass(frozen=True)
class Model:
    """Landmarks, their kernel's inverse root, and the machine's weights; a few kilobytes."""

    marks: np.ndarray
    scale: np.ndarray
    root: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    @property
    def tells_apart(self) -> bool:
        """False if the labels gave nothing to learn from; every text then has the same score."""
        return bool(self.weights.any())


class _Matcher:
    """Best matches of texts with the landmarks; words met before are looked up in a cache of fixed size."""

    def __init__(self, marks: np.ndarray, scale: np.ndarray):
        self.marks, self.scale = marks, scale
        self.keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self.at = np.zeros(1 << _SLOT_BITS, np.int32)
        self.found = [np.zeros((1, len(marks)), np.float32)]
        self.count = 1

    def _compare(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Kernel values of words with each landmark; a long word is read in overlapping pieces."""
        out = np.zeros((len(starts), len(self.marks)), np.float32)
        pieces = np.maximum(-(-(ends - starts - _PIECE) // _STEP), 0) + 1
        owner = np.repeat(np.arange(len(starts)), pieces)
        begin = starts[owner] + _STEP * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        size = np.minimum(ends[owner] - begin, _PIECE)
        order = np.argsort(size, kind="stable")
        padded = np.concatenate([data, np.zeros(_PIECE, np.uint8)])
        for a in range(0, len(order), 256):
            part = order[a : a + 256]
            width = int(size[part[-1]])
            letters = np.where(np.arange(width) < size[part, None], padded[begin[part, None] + np.arange(width)], 0)
            letters = np.hstack([np.full((len(part), 1), _START[0], np.uint8), letters])
            np.maximum.at(out, owner[part], np.minimum(kernel(letters, self.marks) / self.scale, 1))
        return np.where(out >= _FLOOR, out, 0) ** _POWER

    def match(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for block in word_blocks(texts):
            if self.count > 400_000:
                self.__init__(self.marks, self.scale)
            starts, ends = bare_words(block)
            h = hash_words(block.data, starts, ends)
            slot = h >> np.uint64(64 - _SLOT_BITS)
            at = self.at[slot]
            missing = np.flatnonzero(self.keys[slot] != h)
            if len(missing):
                _, first, back = np.unique(h[missing], return_index=True, return_inverse=True)
                new = missing[first]
                values = self._compare(block.data, starts[new], ends[new])
                close = values.any(axis=1)
                place = np.where(close, self.count + np.cumsum(close) - 1, 0).astype(np.int32)
                self.found.append(values[close])
                self.count += int(close.sum())
                self.keys[h[new] >> np.uint64(64 - _SLOT_BITS)], self.at[h[new] >> np.uint64(64 - _SLOT_BITS)] = h[new], place
                at[missing] = place[back]
                if len(self.found) > 1:
                    self.found = [np.concatenate(self.found)]
            best = np.zeros((block.rows, len(self.marks)), np.float32)
            hits = np.flatnonzero(at)
            rows, values = np.searchsorted(block.bounds, hits, side="right") - 1, self.found[0][at[hits]]
            np.maximum.at(best, rows, values)
            often = np.zeros_like(best)
            np.add.at(often, rows, values)
            yield np.stack([best, often / (np.diff(block.bounds)[:, None] / _SPAN + 1)], axis=1)


def _landmarks(sample: DataFrame, count: int) -> np.ndarray:
    """Words and word beginnings that tell toxic texts from others, each unlike those chosen before it."""
    words = F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), lambda w: F.length(w) >= 4)
    begun = F.transform(words, lambda w: F.transform(F.sequence(F.lit(4), F.least(F.length(w), F.lit(_MARK))), lambda n: F.left(w, n)))
    parts = sample.select("label", F.explode(F.array_distinct(F.flatten(begun))).alias("word"))
    seen = parts.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    gain = F.col("toxic") * F.log((F.col("toxic") + 0.5 * share) / ((F.col("all") + 0.5) * max(share, 1e-9)))
    top = [_START + r.word.encode() for r in seen.filter("toxic > 0").orderBy(F.desc(gain), "word").limit(20 * count).collect()]
    letters = _letters(top or [_START + b"none"], _MARK + 1)
    near = kernel(letters, letters)
    near = near / np.sqrt(np.outer(near.diagonal(), near.diagonal()))
    chosen: list[int] = []
    for k in range(len(letters)):
        if len(chosen) < count and not (near[k, chosen] > 0.5).any():
            chosen.append(k)
    return letters[chosen]


def _fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, rounds: int = 600) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by accelerated gradient steps."""
    signs = 2.0 * y - 1
    z = np.hstack([x, np.ones((len(x), 1))])
    step = 1 / (2 * np.linalg.norm(z, 2) ** 2 / len(z) + penalty)
    w = ahead = np.zeros(z.shape[1])
    for k in range(rounds):
        slack = np.maximum(1 - signs * (z @ ahead), 0)
        new = ahead - step * (penalty * ahead - 2 * z.T @ (signs * slack) / len(z))
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w[:-1], float(w[-1])


def _calibrate(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns margins into probabilities."""
    a, b = 1.0, 0.0
    goal = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -30, 30)))
        r, v = p - goal, np.maximum(p * (1 - p), 1e-6)
        h = np.array([[(v * margin**2).sum() + 1e-3, (v * margin).sum()], [(v * margin).sum(), v.sum() + 1e-3]])
        da, db = np.linalg.solve(h, [(r * margin).sum() + 1e-3 * a, r.sum()])
        a, b = a - da, b - db
    return float(a), float(b)


def train(sample: DataFrame, landmarks: int = 40) -> Model:
    """Fit on (text, label) rows.  Without rows of both labels every score is the same, and ``tells_apart`` is false."""
    sample = stored(sample.select("text", "label"))
    marks = _landmarks(sample, landmarks)
    own = kernel(marks, marks)
    scale = own.diagonal().copy()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(marks, scale)
        for batch in batches:
            rows = np.concatenate([*matcher.match(batch.column(0)), np.zeros((0, 2, len(marks)), np.float32)])
            rows = rows.reshape(len(rows), -1)
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float32())), batch.column(1)], names=["x", "label"])

    rows = sample.select("text", "label").mapInArrow(features, "x array<float>, label int").toPandas()
    x, y = np.array(rows.x.tolist(), dtype=float).reshape(len(rows), 2, len(marks)), rows.label.to_numpy(dtype=float)
    values, vectors = np.linalg.eigh((own / np.sqrt(np.outer(scale, scale))).astype(float) ** _POWER)
    root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 0.05))) @ vectors.T
    if len(np.unique(y)) < 2:
        share = (y.sum() + 0.5) / (len(y) + 1)
        return Model(marks, scale, root, np.zeros(2 * len(marks)), 0.0, 0.0, float(np.log(share / (1 - share))))
    x = (x @ root).reshape(len(x), -1)
    # Texts that match no landmark, empty ones among them, count as clean: a twentieth of the rows say so.
    blank = len(x) // 20 + 1
    x, y = np.vstack([x, np.zeros((blank, x.shape[1]))]), np.append(y, np.zeros(blank))
    weights, bias = _fit_machine(x, y)
    slope, shift = _calibrate(x @ weights + bias, y)
    return Model(marks, scale, root, weights, bias, slope, shift)


def score(
    docs: DataFrame, model: Model, text: str = "text", keep: list[Column | str] = ("doc_id",), below: float | None = None
) -> DataFrame:
    """Add ``score``, the probability that a whole text is toxic, to the columns in ``keep``.

    A null or empty text matches no landmark and gets the score of such texts.  A kept
    column that is called ``score`` gives way to it.  With ``below``, only rows with a
    lower score are returned.
    """
    held = any(isinstance(c, str) and c == text for c in keep)  # then it goes to Python once
    rows = docs.select(*keep, *([] if held else [F.col(text).cast("string").alias("_text")])).drop("score")
    fields = [f for f in rows.schema.fields if f.name != "_text"]
    place = rows.columns.index(text if held else "_text")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(model.marks, model.scale)
        for batch in batches:
            first = 0
            for best in matcher.match(batch.column(place)):
                margin = (best @ model.root).reshape(len(best), -1) @ model.weights + model.bias
                p = 1 / (1 + np.exp(-np.clip(model.slope * margin + model.shift, -30, 30)))
                part = batch.slice(first, len(best))
                first += len(best)
                found = pa.RecordBatch.from_arrays([*part.columns[: len(fields)], pa.array(p)], names=[*(f.name for f in fields), "score"])
                yield found if below is None else found.filter(pa.array(p < below))

    return rows.mapInArrow(run, schema)
