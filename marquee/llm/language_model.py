"""Interpolated modified Kneser-Ney bigram model, counted in Spark.

Counts are kept as sorted hash arrays that workers map into memory (see
``hash_arrays``), so scoring needs no join and no model in the driver.

Words seen fewer than ``min_count`` times share one class, both as context and as
next word; within the class a word is drawn by its smoothed frequency, and one
share is left for words never seen.  The probabilities of all words sum to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.hash_arrays import Tally, mapped_folder, open_table, write_table
from marquee.llm.words import WordBlock, word_blocks

END = np.uint64(0x5EED0E4D)
SMOOTHING = 0.1
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BLOCK = 2 << 20
#: Of a context: tokens after it, next words seen once, twice, 3 times, 4 times, more often; of a next word: distinct contexts.
_STATS = ["total", "n1", "n2", "n3", "n4", "n5", "contexts"]


@dataclass(frozen=True)
class Model:
    """Where the count arrays lie, and the corpus-wide numbers; small enough to send with a task."""

    words: str
    pairs: str
    stats: str
    min_count: int
    tokens: int
    distinct: int
    rare_tokens: int
    rare_distinct: int
    events: int
    pair_types: int
    pair_discounts: tuple[float, float, float]
    context_discounts: tuple[float, float, float]
    context_left: float


def _tokens(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Signed token hashes with an end after each row's words, and each row's bounds."""
    ends = block.bounds[1:] + np.arange(block.rows)
    out = np.full(len(block.hashes) + block.rows, END)
    inner = np.ones(len(out), dtype=bool)
    inner[ends] = False
    out[inner] = block.hashes
    return out.view(np.int64), np.concatenate([[0], ends + 1])


def _pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (((before.astype(np.uint64) << np.uint64(32)) | word.astype(np.uint64)) * _ODD).view(np.int64)


def _spread(ids: np.ndarray) -> np.ndarray:
    return (ids.astype(np.uint64) * _ODD).view(np.int64)


def _classes(place: np.ndarray, count: np.ndarray, distinct: int, min_count: int) -> np.ndarray:
    """Word numbers; ``distinct`` stands for all rare and unseen words."""
    return np.where(count >= min_count, place, distinct)


def _before(ids: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """The word before each token; a text starts after an end."""
    out = np.empty_like(ids)
    out[1:] = ids[:-1]
    out[bounds[:-1]] = end
    return out


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many types occur 1 to 4 times; usual values where counts are too few."""
    if min(n) <= 0:
        return 0.5, 1.0, 1.5
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05 * k), 0.95 * k) for k in (1, 2, 3))


def train(texts: DataFrame, text: str = "text", min_count: int = 4) -> Model:
    """Count the words and word pairs of all rows; a null text counts as empty."""
    spark = texts.sparkSession
    texts = texts.select(F.col(text).cast("string"))
    words, pairs, stats = (mapped_folder(spark) for _ in range(3))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally(["n"])
        for batch in batches:
            for block in word_blocks(batch.column(0), block_bytes=_BLOCK):
                keys, n = np.unique(_tokens(block)[0], return_counts=True)
                yield from tally.add(keys, n.reshape(-1, 1))
        yield from tally.drain()

    def word_totals(keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        rare = n[n < min_count]
        yield pa.RecordBatch.from_pydict({"tokens": [int(n.sum())], "words": [len(keys)], "rare_tokens": [int(rare.sum())], "rare": [len(rare)]})

    sums = write_table(texts.mapInArrow(count_words, "key long, n long"), words, word_totals, lambda: iter(()), "tokens long, words long, rare_tokens long, rare long")
    tokens, distinct, rare_tokens, rare = (int(x or 0) for x in sums.agg(*[F.sum(c) for c in sums.columns]).first())
    if distinct >= 1 << 32:
        raise ValueError("a pair of word numbers must fit into 64 bits: more than 2^32 distinct words")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, tally = open_table(words, ["n"]), Tally(["n"])
        end = int(_classes(*_one(table, END), distinct, min_count)[0])
        for batch in batches:
            for block in word_blocks(batch.column(0), block_bytes=_BLOCK):
                hashes, bounds = _tokens(block)
                place, (count,) = table.find(hashes)
                ids = _classes(place, count, distinct, min_count)
                keys, n = np.unique(_pair_key(_before(ids, bounds, end), ids), return_counts=True)
                yield from tally.add(keys, n.reshape(-1, 1))
        yield from tally.drain()

    tally = Tally(_STATS)  # each task works on its own copy

    def pair_stats(keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        both, n = keys.view(np.uint64) * _ODD_INVERSE, n[:, 0]
        of_context = np.stack([n, n == 1, n == 2, n == 3, n == 4, n > 4, np.zeros_like(n)], axis=1).astype(np.int64)
        of_word = np.zeros((len(n), len(_STATS)), dtype=np.int64)
        of_word[:, -1] = 1
        yield from tally.add(_spread(both >> np.uint64(32)), of_context)
        yield from tally.add(_spread(both & np.uint64(0xFFFFFFFF)), of_word)

    columns = ", ".join(f"{c} long" for c in ["key", *_STATS])
    per_word = write_table(texts.mapInArrow(count_pairs, "key long, n long"), pairs, pair_stats, lambda: tally.drain(), columns)

    names = [*_STATS, *(f"c{k}" for k in range(1, 6))]

    def stat_totals(_: np.ndarray, v: np.ndarray) -> Iterator[pa.RecordBatch]:
        c = v[:, -1]
        row = [*v.sum(axis=0).tolist(), *(int((c == k).sum()) for k in range(1, 5)), int((c > 4).sum())]
        yield pa.RecordBatch.from_pydict({k: [x] for k, x in zip(names, row)})

    found = write_table(per_word, stats, stat_totals, lambda: iter(()), ", ".join(f"{c} long" for c in names))
    t = {k: int(x or 0) for k, x in found.agg(*[F.sum(c).alias(c) for c in names]).first().asDict().items()}
    discounts = _discounts([t[f"c{k}"] for k in range(1, 5)])
    held_back = discounts[0] * t["c1"] + discounts[1] * t["c2"] + discounts[2] * (t["c3"] + t["c4"] + t["c5"])
    return Model(
        words, pairs, stats, min_count, tokens, distinct, rare_tokens, rare,
        events=distinct - rare + 1,
        pair_types=t["contexts"],
        pair_discounts=_discounts([t[f"n{k}"] for k in range(1, 5)]),
        context_discounts=discounts,
        context_left=held_back / t["contexts"] if t["contexts"] else 1.0,
    )


def _one(table, token: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    place, (count,) = table.find(np.array([token]).view(np.int64))
    return place, count


def _discounted(n: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(n - np.array([0.0, *discounts])[np.minimum(n, 3)], 0.0)


def score(docs: DataFrame, model: Model, text: str = "text", keep: list[Column | str] = ("doc_id",)) -> DataFrame:
    """Log10 probabilities of whole texts, next to the columns in ``keep``.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``base_score`` (unigrams with additive smoothing) and ``score`` (this model).
    A null or empty text is an end alone.  A model trained on no rows knows no
    word and gives every token the same probability.
    """
    rows = docs.select(F.col(text).cast("string").alias("_text"), *keep)
    kept = rows.schema.fields[1:]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_tokens long", "n_known long", "base_score double", "score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model
        words, pairs, stats = open_table(m.words, ["n"]), open_table(m.pairs, ["n"]), open_table(m.stats, _STATS)
        end = int(_classes(*_one(words, END), m.distinct, m.min_count)[0])
        d1, d2, d3 = m.pair_discounts
        for batch in batches:
            for block in word_blocks(batch.column(0), block_bytes=_BLOCK):
                hashes, bounds = _tokens(block)
                place, (count,) = words.find(hashes)
                base = np.log10((count + SMOOTHING) / (m.tokens + SMOOTHING * (m.distinct + 1)))
                ids = _classes(place, count, m.distinct, m.min_count)
                before = _before(ids, bounds, end)
                contexts = stats.find(_spread(ids))[1][-1]
                total, n1, n2, n3, n4, n5, _ = stats.find(_spread(before))[1]
                lower = _discounted(contexts, m.context_discounts) / max(m.pair_types, 1) + m.context_left / m.events
                seen = pairs.find(_pair_key(before, ids))[1][0]
                some = np.maximum(total, 1)
                left = np.where(total > 0, (d1 * n1 + d2 * n2 + d3 * (n3 + n4 + n5)) / some, 1.0)
                p = _discounted(seen, m.pair_discounts) / some + left * lower
                in_class = (count + SMOOTHING) / (m.rare_tokens + SMOOTHING * (m.rare_distinct + 1))
                p = np.where(ids == m.distinct, p * in_class, p)
                sums = [np.add.reduceat(x, bounds[:-1]) for x in ((count > 0).astype(np.int64), base, np.log10(p))]
                part = batch.slice(block.first_row, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array(np.diff(bounds)), *map(pa.array, sums)],
                    names=[*(f.name for f in kept), "n_tokens", "n_known", "base_score", "score"],
                )

    return rows.mapInArrow(run, schema)
