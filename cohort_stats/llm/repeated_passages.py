"""Removes long passages that occur more than once in a corpus.

Every byte goes that lies in a string of ``length`` bytes which also starts
somewhere else. Texts are parsed as prefix-free parsing does: a rolling hash
picks trigger positions by content alone, so equal passages have equal triggers
and split into equal phrases. Only phrases whose surroundings occur again are
looked at more closely:

1. The strings that start in a phrase all contain the same core after its
   trigger. A core that occurs once rules all of them out.
2. Phrases that are equal with all their surroundings repeat in full.
3. Where the same core stands in different surroundings, as at the ends of a
   shared passage, the phrase is cut into short parts, at the same distances
   from its trigger everywhere, and the first two steps are taken with those.
   Only the few parts that stay undecided are compared string by string.

Counts are combined before they are dealt out and joined back, so a passage that
very many documents share can be spread over tasks.

Equality of strings is all that removal needs, so their order in the corpus is
never computed: hashes take the place of suffix ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_stats.llm.storage import discard, written
from cohort_stats.llm.text_arrays import blocks, hash_spans, machine_words, text_bytes, with_columns

LENGTH = 400
#: Bytes of text parsed at a time.
PIECE = 2_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ID = ["__id_a", "__id_b"]


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, 2**64 - 1, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts and trigger of each phrase.

    The starts are those of all strings of ``length`` bytes within a row. The
    trigger of a start is the position with the least hash in the half string
    from there on.
    """
    half = length // 2
    n = int(offsets[-1])
    valid = np.zeros(n + 1, np.int8)
    long = np.diff(offsets) >= length
    valid[offsets[:-1][long]] += 1
    np.add.at(valid, offsets[1:][long] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(valid[:-1], dtype=np.int8))
    view, out = machine_words(data), []
    for at in range(0, len(starts), PIECE):
        own = starts[at : at + PIECE]
        low, high = int(own[0]), int(own[-1]) + half
        mixed = view[low:high] * _FACTOR
        mixed ^= mixed >> np.uint64(32)
        mixed *= _FACTOR
        keys = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(high - low, dtype=np.uint64)
        triggers = (_least_within(keys, half)[own - low] & np.uint64(0xFFFFFFFF)).astype(np.int64) + low
        first = np.flatnonzero(np.concatenate(([True], triggers[1:] != triggers[:-1])))
        out.append((own[first], np.diff(np.append(first, len(own))), triggers[first]))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*out, strict=True))


_PART = "__id_a bigint, __id_b int, start int, count int, ahead int, single boolean, core bigint, around bigint"


def _part_rows(block: pa.RecordBatch, row: np.ndarray, first: np.ndarray, count: np.ndarray, ahead: np.ndarray, single: np.ndarray, step: int, length: int) -> pa.RecordBatch:
    """Parts of phrases as rows of ``_PART``.

    ``first`` is the place of a part's first start in the block's bytes, and
    ``ahead`` how far the trigger lies from there. A part's starts lie the same
    number of whole steps before the trigger. ``core`` is a hash of what any
    strings that start there share, ``around`` one of all that these cover.
    """
    data, offsets = text_bytes(block.column("text"))
    core = hash_spans(data, first + ahead % step, np.full(len(first), length - step + 1))
    around = core if step == 1 else hash_spans(data, first, count + length - 1) + ahead.astype(np.uint64) * _FACTOR
    ids = [block.column(c).take(pa.array(row)) for c in _ID]
    numbers = [pa.array(c.astype(np.int32)) for c in (first - offsets[row], count, ahead)]
    columns = [*ids, *numbers, pa.array(single), pa.array(core.view(np.int64)), pa.array(around.view(np.int64))]
    return pa.RecordBatch.from_arrays(columns, [*_ID, "start", "count", "ahead", "single", "core", "around"])


def _phrases(texts: DataFrame, length: int) -> DataFrame:
    """Every phrase of the texts as one part."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            data, offsets = text_bytes(block.column("text"))
            first, count, trigger = phrases(data, offsets, length)
            row = np.searchsorted(offsets, first, "right") - 1
            yield _part_rows(block, row, first, count, trigger - first, np.ones(len(first), bool), length // 2, length)

    return texts.select(*_ID, "text").mapInArrow(parse, _PART)


def _parts(texts: DataFrame, length: int, step: int) -> DataFrame:
    """The parts listed in ``open``, cut into parts of at most ``step`` starts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            offsets = text_bytes(block.column("text"))[1]
            lists = block.column("open")
            found = lists.flatten()
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            start, count, ahead = (found.field(name).to_numpy().astype(np.int64) for name in ("start", "count", "ahead"))
            trigger, nearest = start + offsets[row] + ahead, ahead - count + 1
            pieces = ahead // step - nearest // step + 1
            for some in np.array_split(np.arange(len(start)), int(pieces.sum()) // 500_000 + 1):
                own = np.repeat(some, pieces[some])
                nth = np.arange(len(own)) - np.repeat(np.cumsum(pieces[some]) - pieces[some], pieces[some])
                steps = ahead[own] // step - nth
                far = np.minimum(ahead[own], steps * step + step - 1)
                near = np.maximum(nearest[own], steps * step)
                single = found.field("single").to_numpy(zero_copy_only=False)[own]
                yield _part_rows(block, row[own], trigger[own] - far, far - near + 1, far, single, step, length)

    return texts.mapInArrow(cut, _PART)


def _judged(parts: DataFrame) -> DataFrame:
    """Parts that ``repeats`` in full, and those that are ``open``, one for each kind of surroundings.

    Only ``single`` parts still need an answer; the others stand for phrases
    whose answer is known. ``parts`` is a written table and deleted.
    """
    place = F.struct(*_ID, "start")
    # Counts are written before they are joined: Spark splits a skewed join only between plain inputs.
    cores = written(parts.groupBy("core").agg(F.count("*").alias("all")).where("all > 1"))
    shared = written(parts.join(cores, "core"))
    discard(parts, cores)
    kinds = written(shared.groupBy("core", "around").agg(F.count("*").alias("same"), F.min(place).alias("chosen")))
    again = F.col("same") > 1
    judged = shared.join(kinds, ["core", "around"]).select(
        *_ID,
        "start",
        "count",
        "ahead",
        (F.col("single") & ~again).alias("single"),
        (F.col("single") & again).alias("repeats"),
        ((place == F.col("chosen")) & (F.col("all") > F.col("same"))).alias("open"),
    )
    judged = written(judged.where("repeats OR open"))
    discard(shared, kinds)
    return judged


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes.

    Texts count as UTF-8 bytes, and null texts as empty. All strings are judged
    on the texts as they are given. Matches never cross texts, may overlap, and
    may lie in the same text. A repeated row is another occurrence of its text.
    ``kept`` is binary, since a cut may fall inside a character. Columns of
    ``docs`` with one of the new names are replaced.
    """
    ids = [F.xxhash64(key, text).alias("__id_a"), F.hash(text).alias("__id_b")]
    kept = [c for c in (keep or docs.columns) if c not in ("n_bytes", "n_removed", "n_spans", "kept")]
    texts = docs.select(*ids, F.col(text).alias("text"))
    span = [*_ID, "start", "count"]
    parts, repeated = written(_phrases(texts, length)), []
    # Parts of about the root of a phrase's length make both closer looks equally short.
    for step in (isqrt(length // 2) + 1, 1):
        judged = _judged(parts)
        repeated.append(judged.where("repeats").select(*span))
        opened = judged.where("open").groupBy(*_ID).agg(F.collect_list(F.struct("start", "count", "ahead", "single")).alias("open"))
        parts = written(_parts(texts.join(opened, _ID), length, step))
    strings = written(parts.groupBy("core").agg(F.count("*").alias("n")).where("n > 1"))
    starts = parts.where("single").join(strings, "core").select(*span)
    for spans in repeated:
        starts = starts.union(spans)
    found = starts.groupBy(*_ID).agg(F.collect_list(F.struct("start", "count")).alias("__starts"))

    def cut(column: pa.Array, lists: pa.Array) -> list:
        data, offsets = text_bytes(column)
        inside = np.zeros(int(offsets[-1]) + 1, np.int32)
        flat = lists.flatten()
        row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        begin = flat.field("start").to_numpy(zero_copy_only=False).astype(np.int64) + offsets[row]
        np.add.at(inside, begin, 1)
        np.add.at(inside, begin + flat.field("count").to_numpy(zero_copy_only=False) + length - 1, -1)
        gone = np.cumsum(inside[:-1]) > 0
        sums = np.concatenate(([0], np.cumsum(gone)))
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = offsets[:-1][offsets[:-1] < len(gone)]
        opens[inner] = gone[inner]
        spans = np.concatenate(([0], np.cumsum(opens)))
        left = data[:-8][~gone].tobytes()
        removed = np.diff(sums[offsets])
        ends = np.concatenate(([0], np.cumsum(np.diff(offsets) - removed))).tolist()
        rest = [left[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return [np.diff(offsets), removed, np.diff(spans[offsets]), pa.array(rest, pa.binary())]

    whole = docs.select(*kept, F.col(text).alias("__whole"), *ids).join(found, _ID, "left")
    return with_columns(whole, "__whole", "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", cut, kept, reads=["__starts"])
