"""Finds passages of benchmark items in training documents.

A document word is hit when it lies inside an occurrence of a window: so many
consecutive words of one item, or the whole item if it is shorter. Documents
are indexed a shard at a time, each shard within one task, and all windows are
searched in each index. Only stretches of words that occur in the items can
hold a window, so only these are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_stats.llm.fm_index import FmIndex
from cohort_stats.llm.text_arrays import hash_spans, lower_ascii, text_bytes, with_columns, word_spans

WINDOW_WORDS = 13
#: Text bytes of one index.
SHARD_BYTES = 4_000_000
#: Text bytes of the items that are sent to the tasks at a time. More items take further passes over the documents.
ITEM_BYTES = 4_000_000

#: Letters and digits, and every byte of a character beyond ASCII.
IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])

_FOUND = "n_words bigint, hit_spans array<struct<first: int, after: int>>, hit_items array<string>"


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, lengths, firsts = word_spans(data, offsets, IN_WORD)
    return hash_spans(data, starts, lengths), firsts


@dataclass
class Windows:
    """The different windows of some items, as rows of word numbers with zeros in front, and the items of each."""

    vocabulary: np.ndarray
    rows: np.ndarray
    items_from: np.ndarray
    items: np.ndarray
    names: np.ndarray

    @classmethod
    def of(cls, names: list[str | None], texts: list[str | None], size: int) -> Windows:
        hashes, firsts = _hashed_words(pa.array(texts, pa.string()))
        vocabulary, numbers = np.unique(hashes, return_inverse=True)
        rows, owners = [np.zeros((0, size), np.int64)], [np.zeros(0, np.int64)]
        for item, (first, after) in enumerate(zip(firsts[:-1], firsts[1:], strict=True)):
            if after > first:
                words = numbers[first:after] + 1
                padded = np.concatenate((np.zeros(max(0, size - len(words)), np.int64), words))
                rows.append(np.lib.stride_tricks.sliding_window_view(padded, size))
                owners.append(np.full(len(rows[-1]), item))
        distinct, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        pairs = np.unique(np.stack((which.ravel(), np.concatenate(owners)), axis=1), axis=0)
        return cls(vocabulary, distinct, np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1], np.array(names, object))

    def occurrences(self, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window and first word of every occurrence among the hashed words of some documents."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.rows) or not len(hashes):
            return none
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        numbers = np.where(self.vocabulary[at] == hashes, at + 1, 0)
        known = np.concatenate(([False], numbers > 0, [False]))
        inner = firsts[(firsts > 0) & (firsts < len(hashes))]
        begins = np.union1d(np.flatnonzero(known[1:-1] & ~known[:-2]), inner[known[inner + 1]])
        ends = np.union1d(np.flatnonzero(known[1:-1] & ~known[2:]) + 1, inner[known[inner]])
        long = ends - begins >= (self.rows > 0).sum(axis=1).min()
        begins, lengths = begins[long], (ends - begins)[long]
        if not len(begins):
            return none
        # The stretches one after another, a separator after each.
        places = np.cumsum(lengths + 1) - lengths - 1
        source = np.arange(int((lengths + 1).sum())) + np.repeat(begins - places, lengths + 1)
        sequence = numbers[np.minimum(source, len(numbers) - 1)]
        sequence[places + lengths] = 0
        index = FmIndex(sequence, len(self.vocabulary))
        low, high = index.search(self.rows)
        counts = np.maximum(high - low, 0)
        window = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts) + low[window]
        return window, source[index.locate(rows)]

    def find(self, texts: pa.Array, spans: pa.Array, items: pa.Array) -> list:
        """Words, merged hit spans and items of each document, adding to those of earlier passes."""
        hashes, firsts = _hashed_words(texts)
        window, start = self.occurrences(hashes, firsts)
        edges = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + (self.rows[window] > 0).sum(axis=1), -1)
        for row, earlier in enumerate(spans.to_pylist()):
            for span in earlier:
                edges[firsts[row] + span["first"]] += 1
                edges[firsts[row] + span["after"]] -= 1
        hit = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
        cuts = firsts[(firsts > 0) & (firsts < len(hashes))]
        begins = np.union1d(np.flatnonzero(hit[1:-1] & ~hit[:-2]), cuts[hit[cuts + 1]])
        ends = np.union1d(np.flatnonzero(hit[1:-1] & ~hit[2:]) + 1, cuts[hit[cuts]])
        out_spans: list[list] = [[] for _ in range(len(texts))]
        for first, after, row in zip(begins, ends, np.searchsorted(firsts, begins, "right") - 1, strict=True):
            out_spans[row].append({"first": int(first - firsts[row]), "after": int(after - firsts[row])})
        out_items = items.to_pylist()
        seen = np.unique(np.stack((np.searchsorted(firsts, start, "right") - 1, window), axis=1), axis=0)
        for row, which in seen:
            out_items[row] += self.names[self.items[self.items_from[which] : self.items_from[which + 1]]].tolist()
        kinds = pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())])), pa.list_(pa.string())
        return [np.diff(firsts), pa.array(out_spans, kinds[0]), pa.array([list(dict.fromkeys(x)) for x in out_items], kinds[1])]


def _in_parts(items: DataFrame, limit: int) -> Iterator[tuple[list, list]]:
    """Keys and texts of the items, so many bytes at a time; one empty part if there are no items."""
    names, texts, size = [], [], 0
    for name, text in items.toLocalIterator():
        names.append(name)
        texts.append(text)
        size += len((text or "").encode())
        if size >= limit:
            yield names, texts
            names, texts, size = [], [], 0
    yield names, texts


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` and ``hit_items``.

    ``hit_spans`` are the merged stretches of hit words, as word positions;
    ``hit_items`` the keys, as text, of the items with occurring windows, each
    once. Null and empty texts have no words and no hits, nor have null or
    empty items. An item listed twice counts once. Columns of ``docs`` with
    one of the three names are replaced.
    """
    kept = [c for c in (keep or docs.columns) if c not in ("n_words", "hit_spans", "hit_items")]
    listed = items.select(F.col(item_key).cast("string"), F.col(item_text))
    found = docs.withColumns({
        "n_words": F.lit(0).cast("bigint"),
        "hit_spans": F.array().cast("array<struct<first: int, after: int>>"),
        "hit_items": F.array().cast("array<string>"),
    })
    found = found.select(*kept, F.col(text).alias("__words_of"), "n_words", "hit_spans", "hit_items")
    parts = _in_parts(listed, ITEM_BYTES)
    part = next(parts)
    while part:
        following = next(parts, None)
        windows = docs.sparkSession.sparkContext.broadcast(Windows.of(*part, window_words))
        found = with_columns(
            found,
            "__words_of",
            _FOUND,
            lambda *columns, windows=windows: windows.value.find(*columns),
            keep=[*kept, "__words_of"] if following else kept,
            reads=["hit_spans", "hit_items"],
            limit=SHARD_BYTES,
        )
        part = following
    return found


def n_hit(spans: str = "hit_spans") -> Column:
    """Number of hit words."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, x: total + x["after"] - x["first"])


def is_contaminated() -> Column:
    """Whether hits make up at least a twentieth of a document's words."""
    return (n_hit() > 0) & (20 * n_hit() >= F.col("n_words"))
