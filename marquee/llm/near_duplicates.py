"""Exact Jaccard join of documents on word shingles, as a join in a metric space.

Jaccard distance is a metric.  A region is the set of documents that share one of
their rare shingles; two documents within the allowed distance always share one,
so they meet in a region.  The first shingle that two documents share, in an order
common to all, bounds how many they can share in all: a region leaves out pairs for
which that is too few.  In each region a pivot is compared with every other member.
Members that link to it form one group at once.  The others recurse: the region is
split by a new pivot, and with ``a`` and ``b`` at distances ``x`` and ``y`` from an
earlier pivot, the triangle inequality rules the pair out if ``|x - y|`` is too
large.  Members of one group needn't be compared, so large groups of copies cost
one comparison a member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.shared import passing_tables, rows_per_batch, stored
from marquee.llm.words import WordBlock, mix, shingle_hashes, word_blocks

SHINGLE = 5
_COMMON_AT_MOST = 100_000
_PIVOTS = 3
_SMALL_TABLE = 4_000_000
_BATCH_TEXTS = 1000
_COUNTED_AT_ONCE = 2_000_000
# At most 64 MB of marks; beyond, more shingles that nobody shares are sent along.
_SLOT_BITS = 29


def _sets(block: WordBlock, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's number within the batch and its distinct shingles in order."""
    hashes, bounds = shingle_hashes(block, size)
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()), block.first_row):
        yield i, np.unique(hashes[a:b])


def _name(shingles: np.ndarray) -> int:
    """A number for a set of shingles; equal sets have the same."""
    return int(mix(mix(shingles + np.uint64(1)).sum(keepdims=True) ^ np.uint64(len(shingles))).view(np.int64)[0])


def _common_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """The shingles that most texts share, as far as batches of texts show it, most frequent last.

    Only the order of shingles depends on them, never the result, so a bounded
    number will do.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *waiting]), return_counts=True)
            often = n > 1
            return pa.RecordBatch.from_arrays([pa.array(keys[often].view(np.int64)), pa.array(n[often])], names=["shingle", "n"])

        held = 0
        for batch in batches:
            for block in word_blocks(batch.column(0)):
                for _, s in _sets(block, size):
                    waiting.append(s)
                    held += len(s)
                if held >= _COUNTED_AT_ONCE:
                    yield counted()
                    waiting.clear()
                    held = 0
        yield counted()

    counts = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(_COMMON_AT_MOST).toPandas()
    return top.shingle.to_numpy(dtype=np.int64).view(np.uint64)[::-1].copy()


def _sketch(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of equal hash ranges, four to eight a range."""
    bits = max(int(len(shingles) // 8).bit_length(), 1)
    while True:
        counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        if counts.max(initial=0) < 256:
            return counts.astype(np.uint8).tobytes()
        bits += 1


def _most_shared(a: bytes, b: bytes) -> int:
    """An upper bound of the common shingles of two sketched sets; the finer sketch is folded to the coarser."""
    x, y = np.frombuffer(a, np.uint8).astype(np.int64), np.frombuffer(b, np.uint8).astype(np.int64)
    size = min(len(x), len(y))
    return int(np.minimum(x.reshape(size, -1).sum(axis=1), y.reshape(size, -1).sum(axis=1)).sum())


def _enough(n: Column, left: Column, other_n: Column, other_left: Column, percent: int) -> Column:
    """Whether two sets can link if a region's shingle is the first they share; ``left`` counts a set's shingles from it on."""
    return F.least(left, other_left) * (100 + percent) >= (n + other_n) * percent


def _short(pairs: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """How to join stored pairs: a short list goes to the larger tables; otherwise both are shuffled."""
    return F.broadcast if pairs.count() <= _SMALL_TABLE else lambda frame: frame


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that their sizes and sketches don't rule out."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for na, nb, x, y in zip(*(c.to_pylist() for c in batch.columns[2:])):
                shared = min(na, nb, _most_shared(x, y)) if min(na, nb) * 100 >= max(na, nb) * percent else 0
                keep.append(shared * 100 >= (na + nb - shared) * percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs)
    short = _short(pairs)
    left, right = (sketches.select(F.col("doc_id").alias(k), F.col("n").alias(f"n{k}"), F.col("sketch").alias(f"s{k}")) for k in "ab")
    right = right.join(short(pairs.select("b").distinct()), "b", "left_semi")
    return left.join(short(pairs), "a").join(right, "b").select("a", "b", "na", "nb", "sa", "sb").mapInArrow(check, "a long, b long")


def _compare(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Adds the exact ``similarity`` of the shingle sets to pairs (a, b), as (shared, total)."""
    short = _short(pairs)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1)):
                rows = [s.tobytes() for _, s in _sets(block, size)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, block.rows), pa.array(rows, pa.binary())], names=["doc_id", "set"])

    # Not stored: making the sets again takes less than the disk that they would fill.
    left, right = (
        texts.join(short(pairs.select(F.col(k).alias("doc_id")).distinct()), "doc_id", "left_semi")
        .mapInArrow(shingles, "doc_id long, set binary")
        .select(F.col("doc_id").alias(k), F.col("set").alias(f"s{k}"))
        for k in "ab"
    )

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, total = [], []
            for two in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in two)
                shared.append(len(np.intersect1d(x, y, assume_unique=True)))
                total.append(len(x) + len(y) - shared[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(shared, pa.int64()), pa.array(total, pa.int64())], names=["a", "b", "shared", "total"])

    both = left.join(short(pairs), "a").join(right, "b").select("a", "b", "sa", "sb")
    return both.mapInArrow(overlap, "a long, b long, shared long, total long")


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys below 2**32 as differences, byte by byte, so that their many zero bytes lie together and compress."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().cumsum(dtype=np.uint64)


def _shared_slots(prefixes: DataFrame, count: int) -> np.ndarray:
    """Marks (one byte for eight slots) where shingles that two documents share lie, a slot being a shingle's first bits.

    Few of the ``count`` rare shingles are shared.  Only the shingles travel, packed, to
    find which.  A shingle that nobody shares may lie in a marked slot; one that is
    shared always does.
    """
    bits = count.bit_length()
    part_bits = max(bits - 20, 0)
    slot_bits = max(min(bits + 1, _SLOT_BITS), part_bits + 3)
    # Within a part, keys have 27 bits or fewer.
    key_bits = min(bits, 20) + 7

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            keys = np.sort(np.concatenate([np.zeros(0, np.uint64), *waiting]))
            # Two of a kind show that a shingle is shared.
            keys = keys[np.concatenate([np.ones(min(len(keys), 2), bool), keys[2:] != keys[:-2]])]
            parts, first = np.unique(keys >> np.uint64(key_bits), return_index=True)
            low = keys & np.uint64((1 << key_bits) - 1)
            rows = [_pack(k) for k in np.split(low, first[1:])] if len(keys) else []
            return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int64)), pa.array(rows, pa.binary())], names=["part", "keys"])

        for batch in batches:
            waiting.append(batch.column(0).flatten().to_numpy().view(np.uint64) >> np.uint64(64 - part_bits - key_bits))
            if sum(map(len, waiting)) >= _COUNTED_AT_ONCE:
                yield packed()
                waiting.clear()
        yield packed()

    def mark(part: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([_unpack(k.as_py()) for k in part.column("keys")]))
        marks = np.zeros(1 << (slot_bits - part_bits), bool)
        marks[(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(key_bits - slot_bits + part_bits)).astype(np.int64)] = True
        return pa.table({"part": part.column("part")[:1], "marks": pa.array([np.packbits(marks).tobytes()], pa.binary())})

    found = prefixes.select("prefix").mapInArrow(send, "part long, keys binary").groupBy("part").applyInArrow(mark, "part long, marks binary")
    slots = np.zeros((1 << part_bits, 1 << (slot_bits - part_bits - 3)), np.uint8)
    for row in found.toLocalIterator():
        slots[row.part] = np.frombuffer(row.marks, np.uint8)
    return slots.ravel()


def _regions(described: DataFrame) -> DataFrame:
    """(shingle, pivot, doc_id, n, left): the documents that share a rare shingle, without regions of one member."""
    prefixes = described.filter("prefix is not null").select("doc_id", "n", "prefix")
    count = prefixes.agg(F.sum(F.size("prefix"))).first()[0] or 0
    slots = _shared_slots(prefixes, count)
    # Regions keep as many bits of a shingle as tell nearly all apart: a shared region costs a comparison, not a result.
    drop = np.uint64(64 - count.bit_length() - 7)
    to_slot = np.uint64(64 - (len(slots) * 8).bit_length() + 1)

    def shared_ones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch.column(2).flatten().to_numpy().view(np.uint64)
            lengths = batch.column(2).value_lengths().to_numpy()
            slot = (shingles >> to_slot).astype(np.int64)
            at = np.flatnonzero(slots[slot >> 3] & (np.uint8(128) >> (slot & 7).astype(np.uint8)))
            row = np.repeat(np.arange(len(lengths)), lengths)[at]
            n, place = batch.column(1).to_numpy()[row], at - (np.cumsum(lengths) - lengths)[row]
            # Both sizes travel in one number to keep the shuffle small.
            columns = [(shingles[at] >> drop).view(np.int64), batch.column(0).to_numpy()[row], (n << 32) + n - place]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shingle", "doc_id", "sizes"])

    members = prefixes.mapInArrow(shared_ones, "shingle long, doc_id long, sizes long")

    # A region with one member has nothing to compare.  Near copies share many rare shingles: of all regions with the
    # same members one is enough, with the most that each member can still share.
    region = Window.partitionBy("shingle")
    shared = members.select(
        "*",
        F.min("doc_id").over(region).alias("pivot"),
        F.max("doc_id").over(region).alias("last"),
        F.bit_xor(F.xxhash64("doc_id")).over(region).alias("all"),
    ).filter("pivot < last")
    same = F.xxhash64("all", "pivot", "last").alias("shingle")
    n, left = F.shiftright("sizes", 32), F.col("sizes").bitwiseAND((1 << 32) - 1)
    return shared.groupBy(same, "pivot", "doc_id").agg(F.max(n).alias("n"), F.max(left).alias("left"))


def _components(docs: DataFrame, percent: int, size: int, text: str) -> DataFrame:
    """The result of ``near_duplicates``; every step that runs Python is done when this returns."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string").alias("text"))
    common = _common_shingles(texts.select("text"), size)
    order = np.argsort(common)
    ordered, ranks = common[order], order.astype(np.int64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A text's rarest shingles: as many as leave too few others for a link.  Copies within a task have them once."""
        sent: set[int] = set()
        for batch in batches:
            rows = []
            for block in word_blocks(batch.column(1)):
                for i, s in _sets(block, size):
                    n = len(s)
                    name = _name(s) if n else None
                    if not n or name in sent or not batch.column(0)[i].is_valid:
                        rows.append((name, n, None, None))
                        continue
                    if len(sent) < 250_000:
                        sent.add(name)
                    sketch = _sketch(s)
                    if len(ordered):
                        at = np.minimum(np.searchsorted(ordered, s), len(ordered) - 1)
                        s = s[np.lexsort((s, np.where(ordered[at] == s, ranks[at], -1)))]
                    rows.append((name, n, s[: n - -(-percent * n // 100) + 1].view(np.int64).copy(), sketch))
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "name", "n", "prefix", "sketch"])

    with passing_tables(docs.sparkSession) as keep:
        described = keep(texts.mapInArrow(describe, "doc_id long, name long, n long, prefix array<long>, sketch binary"))
        regions = stored(_regions(described))
        described = stored(described.drop("prefix"))
    sketches = described.filter("sketch is not null").select("doc_id", "n", "sketch")

    # Equal sets are linked from the start.
    usable = described.filter("name is not null and doc_id is not null").select("name", "doc_id")
    copies = usable.join(usable.groupBy("name").agg(F.min("doc_id").alias("b")), "name").filter("doc_id > b")
    links = stored(copies.select(F.col("doc_id").alias("a"), "b").distinct())
    known = None
    for turn in range(_PIVOTS + 1):
        if turn < _PIVOTS:
            pivots = regions.filter("pivot = doc_id").select("shingle", F.col("doc_id").alias("a"), F.col("n").alias("na"), F.col("left").alias("la"))
            pairs = regions.filter("pivot < doc_id").join(pivots, "shingle").filter(_enough(F.col("n"), F.col("left"), F.col("na"), F.col("la"), percent))
            pairs = pairs.select("a", F.col("doc_id").alias("b"))
        else:
            # The few members left in different groups: all pairs that their distances to the last pivot allow.
            other = regions.select("shingle", F.col("doc_id").alias("b"), F.col("group").alias("gb"), F.col("far").alias("fb"), F.col("n").alias("nb"), F.col("left").alias("lb"))
            near = F.coalesce(F.abs(F.col("far") - F.col("fb")) <= 1 - percent / 100 + 1e-9, F.lit(True))
            near &= _enough(F.col("n"), F.col("left"), F.col("nb"), F.col("lb"), percent)
            pairs = regions.join(other, "shingle").filter((F.col("doc_id") < F.col("b")) & (F.col("group") != F.col("gb")) & near)
            pairs = pairs.select(F.col("doc_id").alias("a"), "b")
        pairs = pairs.distinct()
        if known is not None:
            pairs = pairs.join(known, ["a", "b"], "left_anti")
        compared = stored(_compare(stored(_possible(pairs, sketches, percent)), texts, size))
        links = links.unionAll(compared.filter(F.col("shared") * 100 >= F.col("total") * percent).select("a", "b"))
        groups = stored(connected_components(links))
        if turn == _PIVOTS:
            break
        known = compared.select("a", "b") if known is None else known.unionAll(compared.select("a", "b"))
        # Leave the pivots out, then the regions whose members all belong together.  ``far`` stays null, and rules
        # out nothing, where a pair wasn't compared.
        far = compared.select(F.col("a").alias("pivot"), F.col("b").alias("doc_id"), (1 - F.col("shared") / F.col("total")).alias("far"))
        rest = regions.filter("pivot < doc_id").select("shingle", "doc_id", "n", "left", "pivot").join(far, ["pivot", "doc_id"], "left")
        rest = rest.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        rest = stored(rest.select("shingle", "doc_id", "n", "left", F.coalesce("component", "doc_id").alias("group"), "far"))
        split = rest.groupBy("shingle").agg(F.min("doc_id").alias("pivot"), F.min("group").alias("low"), F.max("group").alias("high"))
        regions = stored(rest.join(split.filter("low < high").select("shingle", "pivot"), "shingle"))
        if regions.isEmpty():
            break
    found = groups.select(F.col("node").alias("doc_id"), "component")
    return described.select("doc_id", "n").join(found, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicates(docs: DataFrame, percent: int = 75, size: int = SHINGLE, text: str = "text") -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id).

    Documents link when their sets of word shingles have a Jaccard similarity of at
    least ``percent``; ``component_id`` is the smallest ``doc_id`` that links reach.
    Words are split at white space, A-Z in lower case.  A text of fewer words than a
    shingle is one shingle; a null, empty or blank text has none and links with
    nothing.  Rows with a null ``doc_id`` are counted but link with nothing; rows with
    the same ``doc_id`` are one document.  Other columns of ``docs`` are ignored.
    """
    with rows_per_batch(docs.sparkSession, _BATCH_TEXTS):
        return _components(docs, percent, size, text)
