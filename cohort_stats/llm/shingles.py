"""Sets of word shingles of documents, as sorted arrays of hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cohort_stats.llm.text_arrays import hash_spans, lower_ascii, text_bytes, word_spans

#: Every byte but white space.
IN_WORD = np.array([b not in b" \t\n\v\f\r" for b in range(256)])

_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its different shingles of ``words`` words.

    A-Z count as a-z. A text of fewer words has its whole sequence as the only
    shingle; a text without words has none.
    """
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, lengths, firsts = word_spans(data, offsets, IN_WORD)
    hashes = hash_spans(data, starts, lengths)
    joined = _joined([hashes[i : len(hashes) - words + 1 + i] for i in range(words)]) if len(hashes) >= words else hashes[:0]
    for first, after in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if after - first >= words:
            yield np.unique(joined[first : after - words + 1])
        elif after > first:
            yield _joined([hashes[i : i + 1] for i in range(first, after)])
        else:
            yield hashes[:0]


def _joined(columns: list[np.ndarray]) -> np.ndarray:
    out = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        out = (out ^ column) * _FACTOR
        out ^= out >> np.uint64(32)
    return out
