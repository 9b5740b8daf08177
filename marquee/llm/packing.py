"""Vector bin packing of tokenised documents into training sequences.

A sequence holds at most a number of tokens, of segments (pieces of documents)
and of tokens that bear loss.  Each task packs the rows of its own partition:
from a bounded pool of waiting pieces it places the one whose demand has the
largest dot product with what the sequence still has room for, and cuts a piece
where none fits whole.  Nothing is shuffled, and a lost task is simply run anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tokens import default_tokenizer, encoder

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, loss_tokens long, sequence_id long, offset long"
END_ID = 1
_POOL = 1024
_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("loss_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class _Packer:
    """Packs a stream of documents; memory holds the waiting pieces of at most ``2 * _POOL`` documents."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits = limits
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.int64)
        self.sequence = first_sequence
        self.waiting: list[tuple] = []  # (doc_id, ids, start of what is left, tokens without loss)
        self.need = np.zeros((4 * _POOL, 3), dtype=np.int64)
        self.rows: list[tuple] = []

    def _prefix(self, item: tuple, room: np.ndarray) -> int:
        """Tokens of the item's next piece that fit into the room."""
        _, ids, start, silent = item
        return int(min(len(ids) - start, room[0], max(0, silent - start) + room[2])) if room[1] > 0 else 0

    def _demand(self, item: tuple) -> tuple[int, int, int]:
        _, ids, start, silent = item
        return len(ids) - start, 1, max(len(ids) - max(start, silent), 0)

    def _emit(self, item: tuple, length: int, offset: int) -> tuple:
        doc_id, ids, start, silent = item
        loss = start + length - min(max(start, silent), start + length)
        self.rows.append((doc_id, start, length, ids[start : start + length].tobytes(), len(ids), loss, self.sequence, offset))
        return doc_id, ids, start + length, silent

    def add(self, doc_id: int | None, ids: np.ndarray, silent: int) -> None:
        """Take a document; whole sequences are cut off it at once."""
        item = (doc_id, ids, 0, silent)
        while len(ids) - item[2] >= self.limits.tokens and self._prefix(item, self.most) == self.limits.tokens:
            item = self._emit(item, self.limits.tokens, 0)
            self.sequence += 1
        if item[2] < len(ids):
            self.need[len(self.waiting)] = self._demand(item)
            self.waiting.append(item)
            if len(self.waiting) == 2 * _POOL:
                self.pack(_POOL)

    def _take(self, k: int) -> tuple:
        """Remove piece k by moving the last one into its place."""
        item, last = self.waiting[k], len(self.waiting) - 1
        self.waiting[k], self.need[k] = self.waiting[last], self.need[last]
        self.waiting.pop()
        return item

    def pack(self, keep: int) -> None:
        """Fill sequences until at most ``keep`` pieces wait."""
        while len(self.waiting) > keep:
            room, offset = self.most.copy(), 0
            first = len(self.rows)
            while room.min() > 0 and self.waiting:
                need = self.need[: len(self.waiting)]
                score = need @ (room / self.most**2)
                fits = (need <= room).all(axis=1)
                if fits.any():
                    k = int(np.argmax(np.where(fits, score, -1.0)))
                    length = int(need[k, 0])
                else:
                    k = int(np.argmax(score))
                    length = self._prefix(self.waiting[k], room)
                used = len(self.rows)
                rest = self._emit(self.waiting[k], length, offset)
                if rest[2] < len(rest[1]):
                    self.waiting[k], self.need[k] = rest, self._demand(rest)
                else:
                    self._take(k)
                offset += length
                room -= (length, 1, self.rows[used][5])
            if not self.waiting and offset < self.limits.tokens:
                self._split_last(first, offset)
            self.sequence += 1

    def _split_last(self, first: int, total: int) -> None:
        """Cut a partition's last sequence into lengths that are powers of two, which need no padding."""
        pieces, self.rows = self.rows[first:], self.rows[:first]
        size, offset = 1 << (total.bit_length() - 1), 0
        for doc_id, start, length, ids, doc_tokens, loss, _, _ in pieces:
            silent = length - loss
            while length:
                take = min(length, size - offset)
                quiet = min(silent, take)
                self.rows.append((doc_id, start, take, ids[: 4 * take], doc_tokens, take - quiet, self.sequence, offset))
                start, length, ids, silent, offset = start + take, length - take, ids[4 * take :], silent - quiet, offset + take
                if offset == size:
                    total -= size
                    size, offset = (1 << (total.bit_length() - 1)) if total else 0, 0
                    self.sequence += 1

    def drain(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[] for _ in _ARROW]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, _ARROW)], schema=_ARROW)


def pack_documents(
    docs: DataFrame,
    limits: Limits = Limits(),
    tokenizer: str | None = None,
    text: str = "text",
    silent_tokens: str | None = None,
) -> DataFrame:
    """Cut and pack whole documents into sequences; one row per piece.

    ``docs`` needs ``doc_id`` and a text column; other columns are ignored.  A
    document's tokens are its text's ids and one end id.  ``silent_tokens`` names
    a column with the number of leading tokens that bear no loss, such as an
    instruction's prompt; without it (or where it is null) every token bears loss.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers;
    ``start`` counts the document's ids before it and ``offset`` those before it in
    its sequence.  Every id lies in exactly one piece.  Sequences are full except
    those at the end of a partition, whose lengths are powers of two.

    A null or empty text is a document of the end id alone.  Repeated rows are
    packed once each.  An empty table gives no rows.
    """
    path = tokenizer or default_tokenizer()
    quiet = F.coalesce(F.col(silent_tokens).cast("long"), F.lit(0)) if silent_tokens else F.lit(0).cast("long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(limits, TaskContext.get().partitionId() << 36)
        encode = encoder(path).encode
        for batch in batches:
            ids_of, silent = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for block in encode(batch.column(1)):
                for i, (a, b) in enumerate(zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()), block.first_row):
                    tokens = np.empty(b - a + 1, dtype="<u4")
                    tokens[:-1], tokens[-1] = block.ids[a:b], END_ID
                    packer.add(ids_of[i], tokens, silent[i])
                yield packer.drain()
        packer.pack(0)
        yield packer.drain()

    return docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string"), quiet.alias("silent")).mapInArrow(run, SCHEMA)
