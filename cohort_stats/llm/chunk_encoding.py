"""Encodes texts by encoding each different piece of text between white space once.

Most tokenizers never join characters across the start of a white-space run,
so a text's ids are those of its chunks in a row. Words repeat, and looking a
known chunk up is much cheaper than encoding it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from cohort_stats.llm.text_arrays import hash_spans, text_bytes

#: Chunks remembered at a time, at about 40 bytes each.
REMEMBERED = 1_000_000
#: Chunks encoded at a time. Ids take some hundred bytes a chunk until they are in arrays.
ENCODED = 10_000

#: White space of ASCII.
SPACES = b" \t\n\v\f\r"

_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_PUNCTUATION = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
#: First bytes of characters that may be white space beyond ASCII.
_MAYBE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def chunk_spans(
    data: np.ndarray, offsets: np.ndarray, punctuation: bool = False, spaces: bytes = SPACES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of each chunk, and each row's first chunk (with the total at the end).

    A chunk begins with a row, where white space follows other text, and after
    a single white-space character other than a space. With ``punctuation``
    it also begins where ASCII punctuation follows an ASCII letter or digit.
    """
    n = int(offsets[-1])
    space = np.isin(np.arange(256), list(spaces))[data[:n]]
    maybe = _MAYBE_SPACE[data[:n]]
    # solid: certainly not white space, judged at the last byte of a character.
    solid = ~space
    solid[1:] &= ~maybe[:-1]
    solid[2:] &= ~maybe[:-2]
    begins = np.zeros(n + 1, bool)
    begins[offsets[:-1]] = True
    begins[1:n] |= space[1:] & solid[:-1]
    single = space & (data[:n] != 32) & begins[:-1]
    begins[1:n] |= single[:-1] & ~space[1:] & ~maybe[1:]
    if punctuation and n:
        begins[1:n] |= _PUNCTUATION[data[1:n]] & _ALNUM[data[: n - 1]]
    starts = np.flatnonzero(begins[:n])
    return starts, np.diff(np.append(starts, n)), np.searchsorted(starts, offsets)


class ChunkEncoder:
    """Ids of texts by way of their chunks. ``encode`` gives the ids of each of a list of chunks."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], punctuation: bool = False, spaces: bytes = SPACES):
        # Tasks share the cores already, and each thread of the tokenizers library keeps memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.encode = encode
        self.cuts = punctuation, spaces
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.begins, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, chunks: list[str]) -> None:
        parts = []
        for at in range(0, len(chunks), ENCODED):
            found = self.encode(chunks[at : at + ENCODED])
            sizes = np.fromiter(map(len, found), np.int32, len(found))
            parts.append((sizes, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))))
        sizes, ids = (np.concatenate(part) for part in zip(*parts, strict=True))
        places = np.searchsorted(self.keys, keys)
        self.begins = np.insert(self.begins, places, np.cumsum(sizes) - sizes + len(self.ids))
        self.sizes = np.insert(self.sizes, places, sizes)
        self.keys = np.insert(self.keys, places, keys)
        self.ids = np.concatenate((self.ids, ids))

    def ids_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's first (with the total at the end)."""
        data, offsets = text_bytes(texts)
        starts, lengths, firsts = chunk_spans(data, offsets, *self.cuts)
        keys, where, chunk = np.unique(hash_spans(data, starts, lengths), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            raw, first = data.tobytes(), where[new]
            spans = zip(starts[first].tolist(), (starts[first] + lengths[first]).tolist(), strict=True)
            self._learn(keys[new], [raw[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.keys, keys)
        entries = at[chunk]
        sizes = self.sizes[entries]
        ends = np.zeros(len(sizes) + 1, np.int64)
        np.cumsum(sizes, out=ends[1:])
        places = np.repeat(self.begins[entries] - ends[:-1], sizes)
        places += np.arange(len(places))
        return self.ids[places], ends[firsts]
