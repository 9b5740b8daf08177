"""Vectorised word scanning of Arrow text columns.

Words are maximal runs of bytes other than space and 0x09-0x0D, as in
``[^\\x20\\x09-\\x0D]+``.  A word is known by a 64-bit hash of its bytes, so the
operators that compare, count or join words never build Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_MUL = np.uint64(0x9E3779B97F4A7C15)
_MUL2 = np.uint64(0xC2B2AE3D27D4EB4F)
_S29, _S32 = np.uint64(29), np.uint64(32)
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every bit depends on every input bit."""
    h = (h ^ (h >> _S32)) * _MUL
    h = (h ^ (h >> _S29)) * _MUL2
    return h ^ (h >> _S32)


@dataclass
class WordBlock:
    """The words of consecutive rows: ``hashes[bounds[i]:bounds[i + 1]]`` are those of row i.

    ``starts`` and ``ends`` are byte positions in ``data``, the rows' joined UTF-8 text.
    """

    first_row: int
    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word eight bytes at a time; ``data`` has eight spare bytes at its end."""
    eights = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    length = ends - starts
    h = length.astype(np.uint64) * _MUL
    h = mix(h ^ (eights[starts] & _MASKS[np.minimum(length, 8)])) if len(starts) else h
    left = np.flatnonzero(length > 8)
    at = 8
    while len(left):
        rest = length[left] - at
        h[left] = mix(h[left] ^ (eights[starts[left] + at] & _MASKS[np.minimum(rest, 8)]))
        at += 8
        left = left[rest > 8]
    return h


def word_blocks(
    texts: pa.Array,
    lower: bool = True,
    cut_before: Callable[[np.ndarray], np.ndarray] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[WordBlock]:
    """Scan a string column in blocks of whole rows of about ``block_bytes``; a null is an empty text.

    With ``lower``, A-Z are folded to a-z first; other letters keep their case.
    ``cut_before`` marks bytes at which a word is cut in two.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    raw = texts.buffers()[2]
    every = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        last = min(last, n)
        base, size = int(offsets[row]), int(offsets[last] - offsets[row])
        data = np.zeros(size + 8, dtype=np.uint8)
        data[:size] = every[base : base + size]
        if lower:
            data[:size] += ((data[:size] - np.uint8(65)) < 26).view(np.uint8) << np.uint8(5)
        cuts = offsets[row : last + 1] - base
        word = (data[:size] != 0x20) & ((data[:size] - np.uint8(9)) > 4)
        begin = word.copy()
        begin[1:] &= ~word[:-1]
        inner = cuts[:-1][cuts[:-1] < size]
        begin[inner] = word[inner]
        finish = word.copy()
        finish[:-1] &= ~word[1:]
        if cut_before is not None:
            cut = np.flatnonzero(cut_before(data[:size])[1:] & word[1:] & word[:-1]) + 1
            begin[cut] = True
            finish[cut - 1] = True
        tail = cuts[1:][cuts[1:] > 0] - 1
        finish[tail] = word[tail]
        starts, ends = np.flatnonzero(begin), np.flatnonzero(finish) + 1
        yield WordBlock(row, data, hash_words(data, starts, ends), starts, ends, np.searchsorted(starts, cuts))
        row = last


def bare_words(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Words without up to three marks at either end, for comparisons that should not depend on punctuation."""
    starts, ends = block.starts.copy(), block.ends.copy()
    mark = (block.data < 128) & ((block.data - np.uint8(97)) > 25)
    for _ in range(3):
        starts += mark[starts] & (ends - starts > 1)
        ends -= mark[ends - 1] & (ends - starts > 1)
    return starts, ends


def shingle_hashes(block: WordBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and each row's bounds among them.

    A row with fewer words gives its whole sequence as one shingle, and none if it has no word.
    """
    h, bounds = block.hashes, block.bounds
    counts = np.diff(bounds)
    runs = np.maximum(counts - size + 1, (counts > 0).astype(counts.dtype))
    cuts = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(cuts[-1]) + np.repeat(bounds[:-1] - cuts[:-1], runs)
    end = np.repeat(bounds[1:], runs)
    padded = np.concatenate([h, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    short = np.repeat(counts < size, runs)
    for k in range(size):
        part = padded[at + k]
        if short.any():
            part = np.where(at + k < end, part, np.uint64(0))
        out = (out + part) * _MUL
        out ^= out >> _S29
    return mix(out), cuts
