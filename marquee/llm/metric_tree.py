"""Exact top-k search by inner product with M-trees.

The vectors are dealt into trees of bounded size.  A tree's pages hold entries with
their distance to the page's routing vector; an inner entry also has the covering
radius of the page below it.  A search takes pages in the order of the best score
they could hold and, by the triangle inequality over the stored distances, skips
most comparisons.  Blocks of queries go down together and meet every tree, each pair as a row of its own,
so no task holds more than a tree and a block.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shared import stored

TREE_ROWS = 8192
QUERY_ROWS = 512
PAGE = 128
FANOUT = 24
_SLACK = 1e-6


class MTree:
    """Pages over integer vectors; distances are between vectors lengthened to one norm.

    With the extra component, the nearest vector to a query is the one with the
    largest inner product.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(float)
        square = (self.vectors**2).sum(axis=1)
        self.norm = float(square.max(initial=0))
        self.points = np.hstack([self.vectors, np.sqrt(self.norm - square)[:, None]])
        #: (entries, distance to the page's routing vector, covering radius, page below); a leaf has no pages below.
        self.pages: list[tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray | None]] = []
        self.root = self._build(np.arange(len(ids)), 0, np.random.default_rng(5))

    def _distance(self, rows: np.ndarray, to: int) -> np.ndarray:
        return np.sqrt(((self.points[rows] - self.points[to]) ** 2).sum(axis=1))

    def _build(self, rows: np.ndarray, parent: int, random: np.random.Generator) -> int:
        away = self._distance(rows, parent) if len(rows) else np.zeros(0)
        if len(rows) <= PAGE:
            self.pages.append((rows, away, None, None))
            return len(self.pages) - 1
        centres = np.sort(random.choice(rows, FANOUT, replace=False))
        near = np.stack([self._distance(rows, c) for c in centres])
        home = near.argmin(axis=0)
        if (home == home[0]).all():  # copies of one vector: any split is as good
            home = np.arange(len(rows)) % FANOUT
        held = [k for k in range(FANOUT) if (home == k).any()]
        below = np.array([self._build(rows[home == k], int(centres[k]), random) for k in held])
        radius = np.array([near[k][home == k].max() for k in held])
        self.pages.append((centres[held], self._distance(centres[held], parent), radius, below))
        return len(self.pages) - 1

    def search(self, queries: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each query's k best ids other than its ``own``, and their scores; ties to the smaller id.

        A block of queries goes down the tree together: a page is read for those that
        it may still help, by one matrix product.  Missing matches have the score -inf.
        """
        best = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        if not len(self.ids) or not len(queries):
            return found, best
        points = np.hstack([queries, np.zeros((len(queries), 1))])
        size = (points**2).sum(axis=1) + self.norm
        slack = _SLACK * (1 + np.sqrt(size))
        reach = np.full(len(queries), np.inf)

        def distance(rows: np.ndarray, who: np.ndarray) -> np.ndarray:
            # All lengthened vectors have one norm.
            return np.sqrt(np.maximum(size[who, None] - 2 * (points[who] @ self.points[rows].T), 0))

        everyone = np.arange(len(queries))
        waiting = [(0.0, self.root, everyone, np.zeros(len(queries)), distance(np.array([0]), everyone)[:, 0])]
        while waiting:
            _, page, who, least, to_parent = heapq.heappop(waiting)
            open_ = least <= reach[who]
            who, to_parent = who[open_], to_parent[open_]
            rows, away, radius, below = self.pages[page]
            maybe = np.abs(to_parent[:, None] - away) - (0 if radius is None else radius) <= reach[who, None]
            some, who, to_parent = maybe.any(axis=0), who[maybe.any(axis=1)], None
            if not len(who):
                continue
            rows = rows[some]
            if radius is None:
                scores = queries[who] @ self.vectors[rows].T
                scores = np.where(self.ids[rows] == own[who, None], -np.inf, scores).astype(float)
                better = (scores >= best[who, -1:]).any(axis=1)
                who, scores = who[better], np.hstack([best[who[better]], scores[better]])
                ids = np.hstack([found[who], np.broadcast_to(self.ids[rows], (len(who), len(rows)))])
                first = np.lexsort((ids, -scores), axis=1)[:, :k]
                best[who], found[who] = np.take_along_axis(scores, first, 1), np.take_along_axis(ids, first, 1)
                reach[who] = np.sqrt(np.maximum(size[who] - 2 * best[who, -1], 0)) + slack[who]
            else:
                to = distance(rows, who)
                for column, r, b in zip(to.T, radius[some].tolist(), below[some].tolist()):
                    near = column - r <= reach[who]
                    if near.any():
                        bound = np.maximum(column[near] - r, 0)
                        heapq.heappush(waiting, (float(bound.min()), b, who[near], bound, column[near]))
        return found, best


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Integer rows; vectors shorter than the longest are filled up with zeros."""
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy()
    return out


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, tree_rows: int = TREE_ROWS, query_rows: int = QUERY_ROWS
) -> DataFrame:
    """For each query row its k best other rows: (query_id, rank, vec_id, score).

    ``vectors`` has ``vec_id`` and an integer array ``vector``; ``is_query`` picks the
    queries among them.  ``score`` is the inner product, ``rank`` counts from 1, and
    ties go to the smaller ``vec_id``.  A query with fewer other rows gets all.

    Rows with a null id, vector or component take no part.  A shorter vector counts
    as if filled up with zeros.  Repeated rows count once; an id has one vector.  An
    empty table gives no rows.  Scores are exact up to 2 ** 53.
    """
    whole = vectors.filter("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    rows = whole.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), F.coalesce(is_query, F.lit(False)).alias("query")).distinct()
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    trees, width = max(1, -(-count // tree_rows)), width or 0
    blocks = max(1, -(-rows.filter("query").count() // query_rows))

    def gather(size: int, tree: bool):
        """One row per key: the pickled ids and vectors, or the tree built from them, in parts of bounded size."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, parts, key = [], [], None

            def packed() -> Iterator[pa.RecordBatch]:
                if ids:
                    data = np.concatenate(ids), np.concatenate(parts)
                    yield pa.RecordBatch.from_pydict({"part": pa.array([key], pa.int64()), "data": [pickle.dumps(MTree(*data) if tree else data)]})

            for batch in batches:
                keys = batch.column(0).to_numpy()
                matrix = _matrix(batch.column(2), width)
                cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
                for a, b in zip(cuts, cuts[1:]):
                    for c in range(a, b, size):
                        d = min(b, c + size)
                        if keys[a] != key or sum(map(len, ids)) + d - c > 2 * size:
                            yield from packed()
                            ids, parts, key = [], [], int(keys[a])
                        ids.append(batch.column(1).to_numpy()[c:d])
                        parts.append(matrix[c:d])
            yield from packed()

        return run

    def dealt(frame: DataFrame, parts: int, size: int, tree: bool) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")
        keyed = frame.select(part, "vec_id", "vector").repartition("part").sortWithinPartitions("part")
        return keyed.mapInArrow(gather(size, tree), "part long, data binary")

    forest = stored(dealt(rows, trees, tree_rows, True).withColumnRenamed("data", "tree"))
    every_tree = F.sequence(F.lit(0).cast("long"), F.lit(trees - 1).cast("long"))
    queries = dealt(rows.filter("query"), blocks, query_rows, False).select(F.col("data").alias("queries"), F.explode(every_tree).alias("part"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tree = pa.py_buffer(b""), None
        for batch in batches:
            for data, block in zip(batch.column(0), batch.column(1)):
                if not data.as_buffer().equals(last):  # a tree's blocks come one after another
                    last = data.as_buffer()
                    tree = pickle.loads(last)
                ids, vectors = pickle.loads(block.as_buffer())
                found, scores = tree.search(vectors, k, ids)
                real = scores > -np.inf
                columns = np.broadcast_to(ids[:, None], found.shape)[real], found[real], scores[real].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    # The queries go to the trees, which stay whole in one task each.  Spark takes the repeated queries for
    # a small table and would broadcast them through the driver; the hint keeps them on the executors.
    met = queries.repartition(2 * trees, "part").join(forest.repartition(2 * trees, "part").hint("merge"), "part").select("tree", "queries")
    found = met.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
