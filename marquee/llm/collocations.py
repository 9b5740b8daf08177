"""Collocations: phrases that occur far more often than their parts would by chance.

Documents are cut into shards of bounded size, each with a two-way index over its
words (see ``word_index``), which extends phrases word by word, and Spark sums the
counts of all shards.  A phrase can only be frequent if its words are, and its pairs of
neighbours: words are counted first, then pairs, then longer phrases made of frequent
pairs, whose indexes hold no other words.  What is frequent goes to the shards as a bit
map of fixed size; it never hides a frequent phrase, and the summed counts decide.

Words are known by 64-bit hashes, salted with their language, until the end.

Upper-case A-Z count as lower case.  A null text has no words; a null language counts
as ``und``.  Repeated rows count each time.  Other columns play no part.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shared import passing_tables, rows_per_batch, stored
from marquee.llm.word_index import Phrases, WordIndex, transform
from marquee.llm.words import WordBlock, mix, word_blocks

SHARD_WORDS = 1 << 19
FILTER_BITS = 26
_BLOCK_BYTES = 1 << 20
_BATCH_TEXTS = 1000
_BATCH_PHRASES = 1 << 16
_SHIFT = 7
_KEY = ["lang", "phrase"]

# Marks that end a piece of text; no phrase reaches over them.
_MARKS = np.arange(256, dtype=np.uint8)
_MARKS[list(b".,;:!?\n\x0b\x0c\r")] = 10


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[WordBlock, np.ndarray, np.ndarray, list[str]]]:
    """Blocks of (lang, text) rows: words, their keys, each row's language number, and the languages."""
    for batch in batches:
        langs = pa.array(batch.column(0)).fill_null("und").dictionary_encode()
        names = langs.dictionary.to_pylist()
        salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in names], np.uint64)
        texts = batch.column(1).cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        if data is not None:
            marked = pa.py_buffer(_MARKS[np.frombuffer(data, np.uint8)])
            texts = pa.Array.from_buffers(texts.type, len(texts), [None, offsets, marked], offset=texts.offset)
        codes = np.asarray(langs.indices)
        for block in word_blocks(texts, block_bytes=_BLOCK_BYTES):
            lang = codes[block.first_row : block.first_row + block.rows]
            yield block, mix(block.hashes ^ salts[lang[block.row_of_word()]]), lang, names


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each block's distinct words; the empty word stands for all words of its language."""
    for block, keys, lang, names in _blocks(batches):
        distinct, first, counts = np.unique(keys, return_index=True, return_counts=True)
        starts, sizes = block.starts[first], block.ends[first] - block.starts[first]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        text = block.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
        words = pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
        totals = np.bincount(lang, weights=np.diff(block.bounds), minlength=len(names)).astype(np.int64)
        yield pa.record_batch(
            [
                pa.array(names, pa.string()).take(pa.array(np.concatenate([lang[block.row_of_word()[first]], np.arange(len(names))]))),
                pa.concat_arrays([words.cast(pa.string()), pa.array([""] * len(names), pa.string())]),
                np.concatenate([distinct.view(np.int64), np.zeros(len(names), np.int64)]),
                np.concatenate([counts, totals]),
            ],
            ["lang", "phrase", "w0", "f"],
        )


class PhraseFilter:
    """A bit map of hashed phrases: true for every phrase put in, and for few others."""

    def __init__(self, phrases: DataFrame, length: int):
        place = reduce(
            Column.bitwiseXOR, [F.shiftrightunsigned(f"w{k}", _SHIFT * k) for k in range(length)]
        ).bitwiseAND((1 << FILTER_BITS) - 1) + 1
        # Dealt by part of the map first, so that each part is built once.
        parts = phrases.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit")).repartition("part")
        self.bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
        for part, found in parts.groupBy("part").agg(F.bitmap_construct_agg("bit")).collect():
            self.bits[(part - 1) * len(found) : part * len(found)] = np.frombuffer(found, np.uint8)

    def __getstate__(self) -> bytes:
        return zlib.compress(self.bits, 1)  # few bits are set, and every task gets a copy

    def __setstate__(self, state: bytes) -> None:
        self.bits = np.frombuffer(zlib.decompress(state), np.uint8)

    def holds(self, phrases: np.ndarray) -> np.ndarray:
        """Whether each row of word keys may be a phrase put in."""
        place = np.zeros(len(phrases), np.uint64)
        for k in range(phrases.shape[1]):
            place ^= phrases[:, k] >> np.uint64(_SHIFT * k)
        place &= np.uint64((1 << FILTER_BITS) - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _shards(
    batches: Iterator[pa.RecordBatch], frequent: list[PhraseFilter], shard_words: int
) -> Iterator[np.ndarray]:
    """The keys of the words that can be part of a longer frequent phrase, out of about ``shard_words`` frequent words at a time.

    ``frequent`` holds the frequent words and, if known, pairs.  Key 0 parts the runs of words in
    which all of these are frequent; runs too short for a phrase that isn't counted yet are left out.
    """
    waiting, size = [np.zeros(1, np.uint64)], 0
    for block, keys, _, _ in _blocks(batches):
        # Words next to each other in one piece of one row, both frequent.
        piece = np.cumsum(block.data == 10, dtype=np.int32)[block.starts]
        known = frequent[0].holds(keys[:, None])
        joined = np.zeros(len(keys) + 1, bool)
        joined[1:-1] = (piece[1:] == piece[:-1]) & (np.diff(block.row_of_word()) == 0) & known[1:] & known[:-1]
        # Counted with the key 0 before each run.
        size += np.count_nonzero(joined[1:] | joined[:-1]) + np.count_nonzero(joined[1:] > joined[:-1])
        if len(frequent) > 1:
            second = np.flatnonzero(joined)
            joined[second] = frequent[1].holds(np.column_stack([keys[second - 1], keys[second]]))
            # A pair that neither of its neighbours joins is counted already.
            joined[1:-1] &= joined[:-2] | joined[2:]
        used = np.flatnonzero(joined[1:] | joined[:-1])
        waiting.append(np.insert(keys[used], np.flatnonzero(~joined[:-1][used]), np.uint64(0)))
        if size >= shard_words:
            yield np.concatenate(waiting)
            waiting, size = waiting[:1], 0
    if size:
        yield np.concatenate(waiting)


def _phrases(docs: DataFrame, frequent: list[PhraseFilter], longest: int, shard_words: int) -> DataFrame:
    """Counts per shard of all phrases that are longer than those of the last filter, up to ``longest`` words.

    An occurrence counts only for the longest phrase that it grew to.  Words come in the order in
    which they were added, so a phrase's first words are the shorter phrase that it grew from.
    An index takes less time to build than to store and send to Python again, so each call builds its own.
    """
    known = len(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, frequent, shard_words):
            names, ids = np.unique(shard, return_inverse=True)
            ids = ids.astype(np.int32)
            index = WordIndex(transform(ids, longest - 1), transform(ids[::-1], longest - 1))
            found = index.single_words()
            for n in range(2, longest + 1):
                longer = index.extend(found, left=n % 2 == 1)
                if n > known + 1:
                    yield from _batches(names, found, _not_in(found, longer), longest)
                found = longer
            yield from _batches(names, found, found.sizes, longest)

    return docs.mapInArrow(count, ", ".join(f"w{k} long" for k in range(longest)) + ", f long")


def _not_in(found: Phrases, longer: Phrases) -> np.ndarray:
    """How often each phrase occurs outside the longer ones that extend it."""
    return found.sizes - np.bincount(longer.parents, longer.sizes, len(found.sizes)).astype(np.int64)


def _place(nth: int) -> int:
    """Where the word added as the ``nth`` stands, counted from the first: by turns on the right and on the left."""
    return (nth + 1) // 2 if nth % 2 else -(nth // 2)


def _batches(names: np.ndarray, found: Phrases, counts: np.ndarray, width: int) -> Iterator[pa.RecordBatch]:
    """Phrases with a count as ``width`` keys in the order in which they were added, those after the last word 0."""
    length = found.words.shape[1]
    order = [(length - 1) // 2 + _place(k) for k in range(length)]
    some = np.flatnonzero(counts)
    for first in range(0, len(some), _BATCH_PHRASES):
        part = some[first : first + _BATCH_PHRASES]
        words = np.zeros((width, len(part)), np.int64)
        words[:length] = names.view(np.int64)[found.words[part][:, order]].T
        yield pa.record_batch([*words, counts[part].astype(np.int64)], [*(f"w{k}" for k in range(width)), "f"])


def _summed(counted: DataFrame, known: int, length: int, min_count: int, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The frequent phrases of more than ``known`` words, each with the occurrences of those that grew from it."""
    keys = [f"w{k}" for k in range(length)]
    if length == known + 1:
        return counted.groupBy(*keys).agg(F.sum("f").alias("f")).filter(F.col("f") >= min_count)
    # All phrases that grew from the same one meet in one place; if that one is rare, so are they.
    core = keys[: known + 1]
    grown = counted.repartition(*core).groupBy(*keys).agg(F.sum("f").alias("f"))
    grown = keep(grown.withColumn("all", F.sum("f").over(Window.partitionBy(*core))).filter(F.col("all") >= min_count).drop("all"))
    # Each length sums the phrases of at least that many words by their first words.
    levels = []
    for size in range(known + 1, length + 1):
        first = [F.col(k) if i < size else F.lit(0).cast("long").alias(k) for i, k in enumerate(keys)]
        level = grown.filter(F.col(keys[size - 1]) != 0).groupBy(*keys[:size]).agg(F.sum("f").alias("f"))
        levels.append(level.filter(F.col("f") >= min_count).select(*first, "f"))
    return reduce(DataFrame.unionAll, levels)


def _spelt(phrases: DataFrame, words: DataFrame, length: int) -> DataFrame:
    """Phrases, with words in the order in which they were added, as text: (lang, phrase, f)."""
    keys = [f"w{k}" for k in range(length)]
    spread = phrases.select(*keys, "f", F.posexplode(F.array_remove(F.array(*keys), 0)).alias("place", "key"))
    named = spread.join(words.select(F.col("w0").alias("key"), "lang", F.col("phrase").alias("word")), "key")
    place = F.element_at(F.array(*[F.lit(_place(k)) for k in range(length)]), F.col("place") + 1).alias("place")
    placed = F.sort_array(F.collect_list(F.struct(place, "word")))  # one entry per word of the phrase
    return named.groupBy(*keys).agg(
        F.first("lang").alias("lang"), F.array_join(F.transform(placed, lambda x: x["word"]), " ").alias("phrase"), F.first("f").alias("f")
    ).select(*_KEY, "f")


def frequent_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(lang, phrase, f): every phrase of up to ``longest`` words that occurs ``min_count`` times or more.

    The row with the empty phrase counts all words of its language.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    with passing_tables(spark) as keep, rows_per_batch(spark, _BATCH_TEXTS):
        counted = texts.mapInArrow(_count_words, "lang string, phrase string, w0 long, f long")
        words = keep(counted.groupBy("lang", "phrase", "w0").agg(F.sum("f").alias("f")).filter(F.col("f") >= min_count))
        filters = [PhraseFilter(words.filter("phrase <> ''"), 1)]
        levels = [words.select(*_KEY, "f")]
        # Pairs first: few longer phrases consist of frequent pairs only.
        for length in sorted({2, longest}):
            found = keep(_summed(_phrases(texts, filters, length, shard_words), len(filters), length, min_count, keep))
            levels.append(_spelt(found, words, length))
            if length < longest:
                filters.append(PhraseFilter(found, length))
        return stored(reduce(DataFrame.unionByName, levels))


def collocations(
    docs: DataFrame, min_count: int = 100, longest: int = 5, absorbed: int = 100, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Scored phrases of 2 to ``longest`` words: lang, phrase, a, l, r, n, score.

    ``a`` is the phrase's count and ``n`` that of all words of its language.  A cut in
    two parts with counts ``l`` and ``r`` scores floor(1000 * a * n / (l * r)); the
    lowest-scoring cut counts (ties: the shortest first part).  A phrase is left out if
    a longer one that holds it occurs at least ``absorbed`` percent as often.
    """
    found = frequent_phrases(docs, min_count, longest, shard_words)
    words = F.split("phrase", " ")
    size = F.size(words)
    phrases = found.filter("phrase like '% %'").withColumn("words", words)
    totals = found.filter("phrase = ''").select("lang", F.col("f").alias("n"))

    # If a longer phrase is as frequent, so is every phrase between the two: one more word is enough to look at.
    ends = F.array(F.slice("words", 1, size - 1), F.slice("words", F.lit(2), size - 1))
    longer = phrases.select("lang", F.col("f").alias("longer"), F.explode(ends).alias("part"))
    longer = longer.groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("longer").alias("longer"))
    own = phrases.join(longer, _KEY, "left").filter(F.coalesce(100 * F.col("longer") < absorbed * F.col("f"), F.lit(True)))

    cut = F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")
    parts = own.select(*_KEY, F.col("f").alias("a"), "words", cut).select(
        *_KEY,
        "a",
        "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("rest"),
    )
    counts = found.select("lang", F.col("phrase").alias("part"), "f")
    for side, name in (("first", "l"), ("rest", "r")):
        parts = parts.join(counts.withColumnsRenamed({"part": side, "f": name}), ["lang", side])
    # Products pass 64 bits; decimals of 38 digits hold them exactly.
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = parts.join(F.broadcast(totals), "lang").withColumn("score", score)
    lowest = scored.groupBy(*_KEY, "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    return lowest.select(*_KEY, "a", "low.l", "low.r", "n", "low.score")


def best(scored: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` best phrases of each language with their rank; ties by count, then by text."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
