"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded from simple counts;
gated attention, learned from document labels alone, weighs the passages, and
the weighted sum of their encodings gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import WordBlock, word_blocks

PASSAGE_WORDS = 64
_HIDDEN, _GATE = 16, 8
#: Kinds of bytes: lower case, upper case, digit, beyond ASCII, full stop or comma, loud mark, other mark, control.
_KIND = np.full(256, 6, np.uint8)
_KIND[:32] = 7
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:], _KIND[[44, 46]], _KIND[[33, 63]] = 0, 1, 2, 3, 4, 5
FEATURES = 12


def passages(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Features of every run of 64 words, and how many passages each row has (an empty text has one, all zero)."""
    words = np.diff(block.bounds)
    per_row = np.maximum(-(-words // PASSAGE_WORDS), 1)
    owner = np.repeat(np.arange(block.rows), per_row)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    first = block.bounds[owner] + PASSAGE_WORDS * nth
    size = np.minimum(block.bounds[owner + 1] - first, PASSAGE_WORDS)
    of_word = np.repeat(np.arange(len(owner)), size)
    length = block.ends - block.starts
    x = np.zeros((len(owner), FEATURES))
    inside = np.repeat(of_word, length)
    at = np.repeat(block.starts - (np.cumsum(length) - length), length) + np.arange(length.sum())
    kinds = np.bincount(inside * 8 + _KIND[block.data[at]], minlength=8 * len(owner)).reshape(-1, 8)
    bytes_ = np.maximum(kinds.sum(axis=1), 1)
    x[:, :8] = kinds / bytes_[:, None]
    n = np.maximum(size, 1)
    x[:, 8] = bytes_ / n / 10
    if len(length):
        pairs = np.unique(of_word.astype(np.uint64) << np.uint64(40) ^ (block.hashes >> np.uint64(24)))
        x[:, 9] = 1 - np.bincount((pairs >> np.uint64(40)).astype(np.int64), minlength=len(owner))[: len(owner)] / n
        again = np.concatenate([[False], (block.hashes[1:] == block.hashes[:-1]) & (of_word[1:] == of_word[:-1])])
        x[:, 10] = np.bincount(of_word, weights=again, minlength=len(owner)) / n
    x[:, 11] = n / PASSAGE_WORDS
    x[size == 0] = 0
    return x, per_row


class AttentionModel:
    """Encoder, gated attention and output layer over bags of passages."""

    def __init__(self, seed: int = 7):
        r = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES + 1, _HIDDEN), "v": (_HIDDEN, _GATE), "u": (_HIDDEN, _GATE), "w": (_GATE,), "out": (_HIDDEN + 1,)}
        self.p = {k: r.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()}
        self.mean, self.spread = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, x: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        p, cuts = self.p, np.cumsum(sizes) - sizes
        z = np.hstack([(x - self.mean) / self.spread, np.ones((len(x), 1))])
        h = np.tanh(z @ p["encode"])
        t, g = np.tanh(h @ p["v"]), 1 / (1 + np.exp(-h @ p["u"]))
        e = (t * g) @ p["w"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, cuts), sizes))
        a = e / np.repeat(np.add.reduceat(e, cuts), sizes)
        bag = np.add.reduceat(a[:, None] * h, cuts)
        y = 1 / (1 + np.exp(-np.clip(bag @ p["out"][:-1] + p["out"][-1], -30, 30)))
        return {"z": z, "h": h, "t": t, "g": g, "a": a, "bag": bag, "y": y}

    def predict(self, x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each bag."""
        return self._forward(x, sizes)["y"]

    def _gradient(self, x: np.ndarray, sizes: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.p, self._forward(x, sizes)
        cuts, each = np.cumsum(sizes) - sizes, lambda v: np.repeat(v, sizes, axis=0)
        d = (f["y"] - label) / len(label)
        d_bag = each(d[:, None] * p["out"][:-1])
        d_a = (d_bag * f["h"]).sum(axis=1)
        d_e = f["a"] * (d_a - each(np.add.reduceat(f["a"] * d_a, cuts)))
        d_t = d_e[:, None] * p["w"] * f["g"] * (1 - f["t"] ** 2)
        d_g = d_e[:, None] * p["w"] * f["t"] * f["g"] * (1 - f["g"])
        d_h = f["a"][:, None] * d_bag + d_t @ p["v"].T + d_g @ p["u"].T
        return {
            "encode": f["z"].T @ (d_h * (1 - f["h"] ** 2)),
            "v": f["h"].T @ d_t,
            "u": f["h"].T @ d_g,
            "w": (f["t"] * f["g"]).T @ d_e,
            "out": np.append(f["bag"].T @ d, d.sum()),
        }

    def fit(self, x: np.ndarray, sizes: np.ndarray, label: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 0.01) -> AttentionModel:
        """Adam over shuffled batches of bags; ``label`` is 0 or 1 per bag."""
        r = np.random.default_rng(11)
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-3
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        cuts, step = np.cumsum(sizes) - sizes, 0
        for _ in range(epochs):
            order = r.permutation(len(sizes))
            for a in range(0, len(order), batch):
                bags = order[a : a + batch]
                n = sizes[bags]
                at = np.repeat(cuts[bags] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                step += 1
                for k, g in self._gradient(x[at], n, label[bags]).items():
                    g = g + 1e-4 * self.p[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    self.p[k] = self.p[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self


def train(sample: DataFrame) -> AttentionModel:
    """Fit on (text, label) rows; only passage features reach the driver.  Without rows the model stays as drawn."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(0), lower=False):
                x, sizes = passages(block)
                bags = [v.tobytes() for v in np.split(x.astype("<f4"), np.cumsum(sizes)[:-1])]
                yield pa.RecordBatch.from_arrays([pa.array(bags, pa.binary()), batch.column(1).slice(block.first_row, block.rows)], names=["x", "label"])

    rows = sample.select("text", "label").mapInArrow(features, "x binary, label int").toPandas()
    if rows.empty:
        return AttentionModel()
    bags = [np.frombuffer(v, "<f4").reshape(-1, FEATURES) for v in rows.x]
    return AttentionModel().fit(np.concatenate(bags).astype(float), np.array([len(b) for b in bags]), rows.label.to_numpy(dtype=float))


def score(docs: DataFrame, model: AttentionModel, text: str = "text", keep: list[Column | str] = ("doc_id",)) -> DataFrame:
    """Add ``score``, the probability that a whole text is of good quality, to the columns in ``keep``.

    A null or empty text is a bag of one empty passage.
    """
    rows = docs.select(F.col(text).cast("string").alias("_text"), *keep)
    kept = rows.schema.fields[1:]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(0), lower=False):
                part = batch.slice(block.first_row, block.rows)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(model.predict(*passages(block)))], names=[*(f.name for f in kept), "score"])

    return rows.mapInArrow(run, schema)
