"""Token ids of a corpus in compact binary files.

The table of a token file is ordinary Parquet; each row is a block of
documents in ascending key order, with these columns:

* ``shard``, ``before``: the file part the block belongs to, in key order, and
  the number of ids that this part holds before the block;
* ``keys``, ``sizes``: of every document its key and number of ids, as
  little-endian 64-bit and 32-bit integers;
* ``unkeyed``: how many documents at the head of the block have a null key;
* ``vocabulary``: the ids that occur, most frequent first, as 32-bit integers;
* ``control``, ``data``: the place of each id in ``vocabulary``, in one to four
  bytes. ``control`` holds the byte lengths less one, four to a byte, lowest
  bits first; ``data`` holds the bytes, lowest first.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohort_stats.llm.chunk_encoding import ChunkEncoder
from cohort_stats.llm.text_arrays import blocks

#: Text bytes of a block.
BLOCK_BYTES = 2_000_000

_COLUMNS = "shard int, before bigint, n_ids bigint, unkeyed int, keys binary, sizes binary, vocabulary binary, control binary, data binary"
_PLACES = np.arange(4)
#: Byte lengths of the four values that a control byte describes.
_LENGTHS = np.array([[(control >> 2 * i & 3) + 1 for i in range(4)] for control in range(256)], np.uint8)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Vocabulary, control bytes and data bytes of some ids."""
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    vocabulary = used[np.argsort(-counts[used], kind="stable")]
    ranks = np.zeros(len(counts), "<u4")
    ranks[vocabulary] = np.arange(len(vocabulary))
    values = ranks[ids]
    lengths = 1 + (values >= 1 << 8).astype(np.uint8) + (values >= 1 << 16) + (values >= 1 << 24)
    data = values.view(np.uint8).reshape(-1, 4)[_PLACES < lengths[:, None]]
    padded = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    padded[: len(ids)] = lengths - 1
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return vocabulary.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(vocabulary: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ids that ``pack`` was given, ``n`` of them."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    values = np.zeros((n, 4), np.uint8)
    values[_PLACES < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(vocabulary, "<u4")[values.view("<u4").reshape(-1)]


class TextEncoder:
    """Ids of texts by a byte-level tokenizer in its JSON form.

    Chunks of a text are encoded one by one, but special tokens are found in
    whole texts only. With ``special`` false their strings are ordinary text.
    """

    def __init__(self, definition: str, special: bool = True):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = not special
        tokens = [t["content"] for t in json.loads(definition).get("added_tokens") or () if special or not t["special"]]
        self.whole = "|".join(map(re.escape, tokens))
        self.chunks = ChunkEncoder(self._encode, punctuation=True)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's first (with the total at the end)."""
        if not self.whole:
            return self.chunks.ids_of(texts)
        apart = pc.match_substring_regex(texts, self.whole).fill_null(False)
        rows = np.flatnonzero(apart.to_numpy(zero_copy_only=False))
        if not len(rows):
            return self.chunks.ids_of(texts)
        ids, firsts = self.chunks.ids_of(pc.if_else(apart, "", texts))
        found = self._encode(texts.take(pa.array(rows)).to_pylist())
        sizes = np.zeros(len(texts), np.int64)
        sizes[rows] = [len(own) for own in found]
        ids = np.insert(ids, np.repeat(firsts[rows], sizes[rows]), np.concatenate(found))
        return ids, firsts + np.concatenate(([0], np.cumsum(sizes)))


@lru_cache(maxsize=1)
def _encoder(definition: str, special: bool) -> TextEncoder:
    """Kept from task to task, with the chunks it knows."""
    return TextEncoder(definition, special)


def write_token_files(
    docs: DataFrame, tokenizer: str, path: str, end_id: int, key: str = "doc_id", text: str = "text", special_tokens: bool = True
) -> None:
    """Writes the ids of all texts, each followed by ``end_id``, in ascending key order.

    ``tokenizer`` is the path of a byte-level tokenizer in the JSON form of the
    tokenizers library, read on the driver. Null texts count as empty and have
    the end id only. Equal keys follow each other, and null keys come first.
    Strings of special tokens in a text get their ids, as the library does by
    default; without ``special_tokens`` they are ordinary text.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    if '"use_regex":true' not in definition.replace(" ", "").replace("\n", ""):
        raise ValueError("the tokenizer must split texts as byte-level tokenizers do")
    ordered = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before, encoder = TaskContext.get().partitionId(), 0, _encoder(shared.value, special_tokens)
        for block in blocks(batches, "text", BLOCK_BYTES):
            ids, firsts = encoder.ids_of(block.column("text"))
            ids = np.insert(ids, firsts[1:], end_id)
            sizes = (np.diff(firsts) + 1).astype("<u4")
            keys = block.column("key").fill_null(0).to_numpy().astype("<i8")
            row = [shard, before, len(ids), block.column("key").null_count, keys.tobytes(), sizes.tobytes(), *pack(ids)]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True))], types)
            before += len(ids)

    plain = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    types = pa.schema([(name, plain[kind]) for name, kind in (c.split() for c in _COLUMNS.split(", "))])
    names = types.names
    ordered.mapInArrow(encode, _COLUMNS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start``, ``n_tokens`` and ``ids`` of every document in the files.

    ``start`` counts the ids of all documents before; ``ids`` holds the ids as
    little-endian unsigned 32-bit integers.
    """
    table = spark.read.schema(_COLUMNS).parquet(path)
    # One number for each part of the file.
    totals = dict(table.groupBy("shard").agg(F.sum("n_ids")).collect())
    starts, total = {}, 0
    for shard in sorted(totals):
        starts[shard] = total
        total += totals[shard]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["vocabulary"], row["control"], row["data"], row["n_ids"])
                sizes = np.frombuffer(row["sizes"], "<u4").astype(np.int64)
                ends = np.concatenate(([0], np.cumsum(sizes)))
                offsets = pa.py_buffer((ends * 4).astype(np.int32))
                values = pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(ids.astype("<u4"))])
                keys = pa.array(np.frombuffer(row["keys"], "<i8"), mask=np.arange(len(sizes)) < row["unkeyed"])
                columns = [keys, pa.array(ends[:-1] + row["before"] + starts[row["shard"]]), pa.array(sizes), values]
                yield pa.RecordBatch.from_arrays(columns, ["key", "start", "n_tokens", "ids"])

    return table.mapInArrow(decode, "key bigint, start bigint, n_tokens bigint, ids binary")
