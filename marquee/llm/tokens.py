"""Token ids of whole texts, with a per-worker cache of word encodings.

The tokenizer file must describe a vocabulary that drops white space and never
merges across it (``word_bpe_49k.json`` is one), so a text's ids are its words'
ids in order.  Most words repeat, so encoding each new word once and gathering
the rest from arrays is several times cheaper than encoding whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from marquee.llm.words import word_blocks

TOKENIZER_FILE = "word_bpe_49k.json"
_SLOT_BITS = 21
_POOL_IDS = 12_000_000
_MARKS = np.zeros(256, dtype=bool)
_MARKS[list(b".,!?;:*&$%#")] = True
#: Letters that stay one token sequence and whose lower case depends on nothing around them.
_LETTERS = re.compile("[a-zA-ZÀ-ÖØ-öø-į]+")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _after_letter(data: np.ndarray) -> np.ndarray:
    """Punctuation right after an ASCII letter always starts a new token."""
    cut = _MARKS[data]
    cut[1:] &= ((data[:-1] | np.uint8(32)) - np.uint8(97)) < 26
    return cut


@dataclass
class TokenBlock:
    """``ids[bounds[i]:bounds[i + 1]]`` are the token ids of row ``first_row + i``."""

    first_row: int
    ids: np.ndarray
    bounds: np.ndarray


class WordEncoder:
    """Encodes Arrow text columns; remembers the ids of words in a direct-mapped cache.

    The cache has a fixed number of slots and is emptied when its ids reach a fixed
    total, so memory stays bounded on any corpus.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # The same vocabulary without text clean-up, for words that need none.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(1 << _SLOT_BITS, dtype=np.uint64)
        self.at = np.zeros(1 << _SLOT_BITS, dtype=np.int32)
        self.length = np.zeros(1 << _SLOT_BITS, dtype=np.int32)
        self.pool = np.zeros(1 << 20, dtype=np.int32)
        self.used = 0

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple:
        """Encode words that the cache lacks; returns where their ids lie in the pool."""
        raw = data.tobytes()
        words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        plain = [_LETTERS.fullmatch(w) is not None for w in words]
        lower = iter(self.letters.encode_batch_fast([w.lower() for w, p in zip(words, plain) if p], add_special_tokens=False))
        other = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        found = [next(lower if p else other).ids for p in plain]
        length = np.fromiter(map(len, found), dtype=np.int32, count=len(found))
        total = int(length.sum())
        while self.used + total > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used : self.used + total] = np.fromiter((i for ids in found for i in ids), np.int32, total)
        at = (self.used + np.cumsum(length) - length).astype(np.int32)
        self.used += total
        slot = hashes >> np.uint64(64 - _SLOT_BITS)
        self.keys[slot], self.at[slot], self.length[slot] = hashes, at, length
        # Two words of one slot: the last one stays, with its own place and length.
        return at, length

    def encode(self, texts: pa.Array) -> Iterator[TokenBlock]:
        """Token ids of each text, without special tokens, in blocks of whole rows; a null is empty."""
        for block in word_blocks(texts, lower=False, cut_before=_after_letter):
            if self.used > _POOL_IDS:
                self._clear()
            h = block.hashes
            slot = h >> np.uint64(64 - _SLOT_BITS)
            at, length = self.at[slot], self.length[slot]
            missing = np.flatnonzero(self.keys[slot] != h)
            if len(missing):
                _, first, back = np.unique(h[missing], return_index=True, return_inverse=True)
                new = missing[first]
                new_at, new_length = self._learn(block.data, h[new], block.starts[new], block.ends[new])
                at[missing], length[missing] = new_at[back], new_length[back]
            ends = np.cumsum(length, dtype=np.int64)
            total = int(ends[-1]) if len(ends) else 0
            ids = self.pool[np.repeat(at - (ends - length), length) + np.arange(total)]
            yield TokenBlock(block.first_row, ids, np.concatenate([[0], ends])[block.bounds])


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
