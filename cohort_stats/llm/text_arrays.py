"""Text columns as numpy arrays, for operators that run inside Spark tasks.

A text column of an Arrow batch is one run of UTF-8 bytes with offsets. The
helpers here cut such batches into blocks of bounded size, find words in them
and hash spans of bytes, always for many rows at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Text bytes handled at a time. A longer document forms a block of its own.
BLOCK_BYTES = 1_000_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a text array; nulls count as empty.

    Eight zero bytes follow the last row, so that whole machine words can be
    read at every position.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    array = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.zeros(last - first + 8, np.uint8)
    if last > first:
        data[:-8] = np.frombuffer(array.buffers()[2], np.uint8)[first:last]
    return data, offsets - first


def blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into slices whose texts hold at most ``limit`` bytes, or one row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        row, done = 0, 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(row, end - row)
            row, done = end, int(ends[end - 1])


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of each word, and each row's first word (with the total at the end).

    ``in_word`` says of each of the 256 byte values whether it belongs to words.
    Words never cross rows.
    """
    n = int(offsets[-1])
    inside = np.zeros(n + 1, bool)
    inside[:n] = in_word[data[:n]]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = offsets[:-1]
    begins[row_starts] = inside[row_starts]
    starts = np.flatnonzero(begins)
    stops = inside[:-1] & (~inside[1:] | begins[1:])
    lengths = np.flatnonzero(stops) + 1 - starts
    return starts, lengths, np.searchsorted(starts, offsets)


def machine_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one unsigned number each."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of spans of bytes, the same in every process."""
    view = machine_words(data)
    out = (lengths.astype(np.uint64) + np.uint64(seed)) * _MULTIPLIER
    at, left, rows = starts, lengths, None
    while len(at):
        word = view[at]
        if (short := left < 8).any():
            keep = (np.uint64(1) << (np.where(short, left, 0).astype(np.uint64) * np.uint64(8))) - np.uint64(1)
            word &= np.where(short, keep, _ALL_BITS)
        mixed = ((out if rows is None else out[rows]) ^ word) * _MULTIPLIER
        mixed ^= mixed >> np.uint64(31)
        if rows is None:
            out = mixed
        else:
            out[rows] = mixed
        more = np.flatnonzero(left > 8)
        rows = more if rows is None else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return out * _MULTIPLIER


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The same bytes with A-Z as a-z."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def row_sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values``; empty stretches give 0."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), values.dtype if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[firsts[1:]] - total[firsts[:-1]]


def with_columns(
    docs: DataFrame,
    text: str,
    added: str,
    compute: Callable[..., list],
    keep: list[str] | None = None,
    reads: Sequence[str] = (),
    limit: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with columns computed from the texts of a block at a time.

    ``added`` declares the new columns. Columns of ``docs`` with one of those
    names are replaced. ``keep`` names the columns to return besides; all of
    them by default. ``compute`` gets the texts, then the columns in ``reads``.
    """
    new = T.StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    fields = [docs.schema[c] for c in kept]
    # A text that is kept anyway is handed to Python once.
    own = text if text in kept and docs.schema[text].dataType == T.StringType() else "__text"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, own, limit):
            found = compute(block.column(own), *(block.column(f"__{c}") for c in reads))
            columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in found]
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in kept), *columns], [*kept, *new.names])

    texts = [] if own == text else [docs[text].cast("string").alias(own)]
    frame = docs.select(*(docs[c] for c in kept), *texts, *(docs[c].alias(f"__{c}") for c in reads))
    return frame.mapInArrow(run, T.StructType([*fields, *new.fields]))
