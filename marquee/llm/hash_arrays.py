"""Sorted key arrays with integer columns, written by Spark tasks and memory-mapped by workers.

A table is a folder of raw files, one per column and bucket; a bucket holds the
keys with the same top eight bits.  The folder lies in the shared folder that
``spark.checkpoint.dir`` names, which for this must be a mounted file system
(``file:`` or a plain path), since workers map the files into memory.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.shared import shared_folder

_BUCKETS = 256


def mapped_folder(spark: SparkSession) -> str:
    """A new shared folder as a path that workers can open."""
    url = urlparse(shared_folder(spark))
    if url.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped tables need a mounted shared folder, not {url.scheme}:")
    return url.path


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the column sums of their rows."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(values, first, axis=0)


class Tally:
    """Sums rows by key within a task; hands them on when they exceed a fixed number."""

    def __init__(self, names: list[str], most: int = 1_500_000):
        self.names, self.most = names, most
        self.keys: list[np.ndarray] = []
        self.values: list[np.ndarray] = []
        self.size = 0

    def add(self, keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.keys.append(keys)
        self.values.append(values)
        self.size += len(keys)
        if self.size > self.most:
            keys, values = self._sum()
            self.keys, self.values, self.size = [keys], [values], len(keys)
            if self.size > self.most // 2:
                yield from self.drain()

    def _sum(self) -> tuple[np.ndarray, np.ndarray]:
        return sum_by_key(np.concatenate(self.keys), np.concatenate(self.values))

    def drain(self) -> Iterator[pa.RecordBatch]:
        if self.keys:
            keys, values = self._sum()
            self.keys, self.values, self.size = [], [], 0
            for a in range(0, len(keys), 200_000):
                part = [keys[a : a + 200_000], *values[a : a + 200_000].T]
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in part], names=["key", *self.names])


def write_table(
    rows: DataFrame,
    folder: str,
    derive: Callable[[np.ndarray, np.ndarray], Iterator[pa.RecordBatch]],
    finish: Callable[[], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Sum ``rows`` (key and integer columns) by key and write them as a table.

    ``derive`` gets the written keys and sums bucket by bucket and ``finish`` runs at
    a task's end; what they yield is the result.  Running a task again writes the
    same files, each put in place by a rename.
    """
    names = [c for c in rows.columns if c != "key"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(folder, exist_ok=True)
        attempt = TaskContext.get().taskAttemptId()

        def save(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            keys, values = sum_by_key(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
            bucket = int(keys[0] >> 56)
            for name, column in zip(["key", *names], [keys, *values.T]):
                path = f"{folder}/{bucket}.{name}"
                np.ascontiguousarray(column).tofile(f"{path}.{attempt}")
                os.replace(f"{path}.{attempt}", path)
            yield from derive(keys, values)

        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            values = np.stack([batch.column(i + 1).to_numpy() for i in range(len(names))], axis=1)
            cuts = np.flatnonzero(np.diff(keys >> 56)) + 1
            for k, v in zip(np.split(keys, cuts), np.split(values, cuts)):
                if len(k) and parts and parts[0][0][0] >> 56 != k[0] >> 56:
                    yield from save(parts)
                    parts = []
                if len(k):
                    parts.append((k, v))
        if parts:
            yield from save(parts)
        yield from finish()

    bucketed = rows.select("key", *names).repartition(F.shiftright("key", 56)).sortWithinPartitions("key")
    return bucketed.mapInArrow(write, schema)


class HashTable:
    """A written table, mapped into memory."""

    def __init__(self, folder: str, names: list[str]):
        self.columns: list[list[np.ndarray | None]] = []
        sizes = []
        for bucket in range(-_BUCKETS // 2, _BUCKETS // 2):
            there = os.path.exists(f"{folder}/{bucket}.key")
            self.columns.append([np.asarray(np.memmap(f"{folder}/{bucket}.{n}", np.int64, "r")) if there else None for n in ["key", *names]])
            sizes.append(len(self.columns[-1][0]) if there else 0)
        self.base = np.concatenate([[0], np.cumsum(sizes)])
        self.width = len(names)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's place in the whole table (-1 if absent) and its columns (then 0)."""
        wanted, back = np.unique(keys, return_inverse=True)
        place = np.full(len(wanted), -1, dtype=np.int64)
        values = np.zeros((self.width, len(wanted)), dtype=np.int64)
        cuts = np.searchsorted(wanted >> 56, np.arange(-_BUCKETS // 2, _BUCKETS // 2 + 1))
        for b in np.flatnonzero(np.diff(cuts)).tolist():
            held = self.columns[b][0]
            if held is None:
                continue
            part = wanted[cuts[b] : cuts[b + 1]]
            at = np.minimum(np.searchsorted(held, part), len(held) - 1)
            same = np.flatnonzero(held[at] == part)
            place[cuts[b] + same] = self.base[b] + at[same]
            for i in range(self.width):
                values[i, cuts[b] + same] = self.columns[b][i + 1][at[same]]
        return place[back], values[:, back]


_OPEN: dict[str, HashTable] = {}


def open_table(folder: str, names: list[str]) -> HashTable:
    """This worker's mapping of a table; the last few stay open between tasks."""
    if folder not in _OPEN:
        while len(_OPEN) >= 4:
            _OPEN.pop(next(iter(_OPEN)))
        _OPEN[folder] = HashTable(folder, names)
    return _OPEN[folder]
