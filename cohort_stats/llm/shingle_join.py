"""Joins documents whose sets of word shingles overlap enough, by searching inverted lists.

To be as similar as asked, two sets must have a least number T of shingles in
common. Of a set's lists, the longest T - 1 can be left out of the search for
candidates, as they alone can't reach T: every partner is on one of the
others, the short ones. So documents are dealt out by their rarest shingles,
as counted over the whole corpus. Within a part a search merges its short
lists with a heap, looks the documents found there up in the long lists by
binary search, and keeps those that reach T (DivideSkip).

1. Documents with equal sets form one class and are one document from there on.
2. Among the documents of a rare shingle, the first one searches for all others.
3. Where this has not joined them all into one component, every one searches.
4. Large-star and small-star steps turn the links into components.

Before texts are sent to a search, the parities of the sets are compared: each
bit tells whether an odd number of the set's shingles fall on it, so sets differ
in at least as many shingles as bits. Only documents with a partner that this
does not rule out are searched.

No pair is missed: the order of rarity only decides how large groups get.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_stats.llm.components import connected_components
from cohort_stats.llm.shingles import shingle_sets
from cohort_stats.llm.storage import discard, written
from cohort_stats.llm.text_arrays import blocks, with_columns

SHINGLE_WORDS = 4
#: Least similarity of a link, in hundredths.
SIMILARITY = 85
#: Groups of shingles whose frequencies are counted, and stretches of them that are added up together.
COUNTED, STRETCHES = 1 << 18, 64
#: Text bytes that are indexed and searched at a time, about.
PART_BYTES = 4_000_000
#: Binary searches done at a time.
PROBES = 100_000

_MIX = np.uint64(0xD6E8FEB86659FD93)


def _least_overlap(a: np.ndarray, b: np.ndarray, similarity: int) -> np.ndarray:
    """Common shingles that sets of these sizes need."""
    return -(-similarity * (a + b) // (100 + similarity))


def _parities(own: np.ndarray) -> bytes:
    """At least two bits for each shingle of a set; a bit is 1 if an odd number of them fall on it."""
    size = max(64, 1 << (2 * len(own)).bit_length())
    odd = np.bincount((own & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _identity(texts: pa.Array, words: int) -> list:
    """Size of each text's set, two hashes of the whole set, its parities and the bytes of the text."""
    rows, parities = [], []
    for own in shingle_sets(texts, words):
        rows.append((len(own), own.sum(dtype=np.uint64), np.bitwise_xor.reduce(own * _MIX ^ (own >> np.uint64(29)))))
        parities.append(_parities(own))
    out = np.array(rows, np.uint64).reshape(-1, 3).view(np.int64)
    return [*(column.copy() for column in out.T), pa.array(parities, pa.binary()), pc.binary_length(texts).cast(pa.int64()).fill_null(0)]


def _rarity(texts: DataFrame, words: int) -> np.ndarray:
    """For each group of shingles twice the binary logarithm of its occurrences, as bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTED, np.int32)
        for block in blocks(batches, "text"):
            for own in shingle_sets(block.column("text"), words):
                np.add.at(counts, own % np.uint64(COUNTED), 1)
        parts = [part.tobytes() for part in counts.reshape(STRETCHES, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(STRETCHES), pa.int32()), pa.array(parts, pa.binary())], ["stretch", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, stretch = np.zeros(COUNTED // STRETCHES, np.int64), 0
        for batch in batches:
            for own in batch.column("counts"):
                total += np.frombuffer(own.as_buffer(), np.int32)
            stretch = batch.column("stretch")[0].as_py()
        rarity = (2 * np.log2(total + 1)).astype(np.uint8).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([stretch], pa.int32()), pa.array([rarity], pa.binary())], ["stretch", "rarity"])

    counted = texts.select("text").mapInArrow(count, "stretch int, counts binary")
    rows = counted.groupBy("stretch").applyInArrow(add_up, "stretch int, rarity binary").collect()
    return np.frombuffer(b"".join(bytes(r.rarity) for r in sorted(rows)), np.uint8) if rows else np.zeros(COUNTED, np.uint8)


def _rarest(texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """``shingle``, ``of`` (a hash of the set) and ``short`` for the shingles by which a set is found.

    ``short`` marks those by which sets of its own size or larger find it; the
    others are for finding smaller ones.
    """
    rarity = _rarity(texts, words)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            columns: list[list[np.ndarray]] = [[], [], []]
            for own in shingle_sets(block.column("text"), words):
                size = len(own)
                if 100 * size < similarity * (size + 1):  # one shingle more would already be too many
                    continue
                most = size - _least_overlap(size, -(-similarity * size // 100), similarity) + 1
                common = rarity[own % np.uint64(COUNTED)]
                first = own[np.lexsort((own, common))[:most]]
                columns[0].append(first)
                columns[1].append(np.full(len(first), own.sum(dtype=np.uint64)))
                columns[2].append(np.arange(len(first)) < size - _least_overlap(size, size, similarity) + 1)
            if columns[0]:
                shingles, of, short = (np.concatenate(c) for c in columns)
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(of.view(np.int64)), pa.array(short)], ["shingle", "of", "short"])

    return texts.select("text").mapInArrow(choose, "shingle bigint, of bigint, short boolean")


class _Lists:
    """Inverted lists of sets: for each shingle the numbers of the sets that hold it, in order."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.shingles, self.starts, lengths = np.unique(shingles[order], return_index=True, return_counts=True)
        self.ends = self.starts + lengths
        #: All lists one after another as rising numbers, for binary searches in many of them at once.
        self.entries = np.repeat(np.arange(len(lengths)), lengths) * len(sets) + self.owners

    def partners(self, query: np.ndarray, similarity: int, wanted: np.ndarray) -> np.ndarray:
        """Numbers of the wanted sets that are similar enough to the query."""
        none = np.zeros(0, np.int64)
        lists = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        lists = lists[self.shingles[lists] == query]
        least = int(_least_overlap(len(query), -(-similarity * len(query) // 100), similarity))
        if len(lists) < least:
            return none
        lists = lists[np.argsort(self.ends[lists] - self.starts[lists], kind="stable")]
        short, long = np.split(lists, [len(lists) - least + 1])
        merged = heapq.merge(*(self.owners[s:e].tolist() for s, e in zip(self.starts[short].tolist(), self.ends[short].tolist(), strict=True)))
        found, overlap = np.unique(np.fromiter(merged, np.int64), return_counts=True)
        found, overlap = found[wanted[found]], overlap[wanted[found]]
        needed = _least_overlap(len(query), self.sizes[found], similarity)
        while len(long) and len(found):
            probed, long = np.split(long, [max(1, PROBES // len(found))])
            entries = probed * len(self.sizes) + found[:, None]
            place = np.minimum(np.searchsorted(self.entries, entries), len(self.entries) - 1)
            overlap = overlap + (self.entries[place] == entries).sum(axis=1)
            alive = overlap + len(long) >= needed
            found, overlap, needed = found[alive], overlap[alive], needed[alive]
        return found[overlap >= needed]


def _may_be_similar(group: pa.Table, similarity: int) -> pa.Table:
    """The rows of a part that have a partner of another component which the parities do not rule out."""
    sizes, components, asked = (group.column(c).to_numpy() for c in ("n_shingles", "component", "asked"))
    parities = group.column("parities").to_pylist()
    lengths = np.array([len(p) for p in parities])
    found = np.zeros(len(sizes), bool)
    for length in np.unique(lengths).tolist():
        # Similar sets have equally many bits, or one has twice as many: those are laid on each other.
        own, double = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        bits = np.frombuffer(b"".join(parities[i] for i in own), np.uint64).reshape(len(own), -1)
        longer = np.frombuffer(b"".join(_folded(parities[i]) for i in double), np.uint64).reshape(len(double), bits.shape[1])
        bits, others = np.concatenate((bits, longer)), np.concatenate((own, double))
        for k, i in enumerate(own.tolist()):
            partner = np.flatnonzero((components[others] != components[i]) & (asked[others] | asked[i]))
            both = sizes[others[partner]] + sizes[i]
            differ = np.bitwise_count(bits[partner] ^ bits[k]).sum(axis=1)
            partner = others[partner[differ <= both - 2 * _least_overlap(both, 0, similarity)]]
            found[partner] = True
            found[i] |= len(partner) > 0
    return group.filter(pa.array(found)).select(["part", "id", "component", "asked"])


def _folded(parities: bytes) -> bytes:
    """The parities for half as many bits."""
    # The bit of a shingle is its hash modulo the size, so the upper half falls on the lower one.
    half = len(parities) // 2
    return (np.frombuffer(parities[:half], np.uint8) ^ np.frombuffer(parities[half:], np.uint8)).tobytes()


def _search(rows: DataFrame, classes: DataFrame, texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """Links of all similar sets of different components within each part.

    ``rows`` has ``part, id, component, asked``. Only sets that are asked search.
    """
    rows = rows.groupBy("part", "id").agg(F.min("component").alias("component"), F.bool_or("asked").alias("asked"))
    sized = rows.join(classes.select("id", "n_shingles", "parities"), "id")
    near = written(sized.groupBy("part").applyInArrow(lambda g: _may_be_similar(g, similarity), "part bigint, id bigint, component bigint, asked boolean"))

    def search(group: pa.Table) -> pa.Table:
        ids, components = (group.column(c).to_numpy().copy() for c in ("id", "component"))
        sets = list(shingle_sets(group.column("text"), words))
        lists = _Lists(sets)
        links = []
        for i in np.flatnonzero(group.column("asked").to_numpy()).tolist():
            for k in lists.partners(sets[i], similarity, components != components[i]).tolist():
                if components[i] != components[k]:
                    components[components == components[k]] = components[i]
                    links.append((int(ids[i]), int(ids[k])))
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    wanted = texts.join(near.select("id").distinct(), "id", "left_semi")
    return near.join(wanted, "id").groupBy("part").applyInArrow(search, "a bigint, b bigint")


def _in_blocks(members: DataFrame, group: str, classes: DataFrame) -> tuple[DataFrame, int]:
    """Members with ``blocks`` and ``block`` of their group, so that no block is large, and a number of parts for all."""
    members = members.join(classes.select("id", (F.col("bytes") + 200).alias("bytes")), "id")
    sizes = written(members.groupBy(group).agg(F.sum("bytes").alias("bytes")))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    sizes = sizes.select(group, F.ceil(F.col("bytes") / PART_BYTES).cast("int").alias("blocks"))
    members = members.drop("bytes").join(sizes, group)
    return members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")), int(total // PART_BYTES) + 1


def _found_by_first(members: DataFrame, classes: DataFrame, texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """Links between the first set of each group and the others of the group."""
    others, parts = _in_blocks(members.where("id != first").select("id", "first").distinct(), "first", classes)
    part = F.pmod(F.xxhash64("first", "block"), F.lit(parts)).alias("part")
    firsts = others.select("first", "block").distinct()
    rows = others.select(part, "id", F.col("id").alias("component"), F.lit(False).alias("asked"))
    rows = rows.union(firsts.select(part, F.col("first").alias("id"), F.col("first").alias("component"), F.lit(True).alias("asked")))
    return _search(rows, classes, texts, words, similarity)


def _found_by_all(members: DataFrame, classes: DataFrame, texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """Links between different components among the members of each group. Each two blocks of a group meet in a part."""
    rows, parts = _in_blocks(members, "shingle", classes)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.pmod(F.xxhash64("shingle", F.least("block", "other"), F.greatest("block", "other")), F.lit(parts)).alias("part")
    return _search(rows.select(part, "id", "component", (F.col("block") <= F.col("other")).alias("asked")), classes, texts, words, similarity)


def _different_groups(members: DataFrame) -> DataFrame:
    """Members ``(shingle, id)``, one group for each different set of members."""
    content = members.groupBy("shingle").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("total"), F.bit_xor(F.xxhash64("id", "id")).alias("mixed"), F.min("id").alias("first")
    )
    groups = content.where("n > 1").groupBy("n", "total", "mixed", "first").agg(F.min("shingle").alias("shingle"))
    return members.join(groups.select("shingle", "first"), "shingle")


def joined_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` for every document.

    Two documents are linked when the common part of their shingle sets is at
    least ``similarity`` hundredths of their union. ``component_id`` is the
    smallest key among all documents reachable over links. Null texts and texts
    without words have no shingles and are linked with nothing. Keys must be
    integers; rows that repeat a key are answered one by one, and a null key
    stays without component.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    own = "n_shingles bigint, set_a bigint, set_b bigint, parities binary, bytes bigint"
    sets = written(with_columns(texts, "text", own, lambda column: _identity(column, words), ["id"]))
    classes = sets.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_a", "set_b")
    classes = written(classes.agg(F.min("id").alias("id"), *(F.min(c).alias(c) for c in ("n_shingles", "parities", "bytes"))))

    # Few shingles are shared by different sets. Only their rows are dealt out again.
    found_by = written(_rarest(texts.where("id IS NOT NULL"), words, similarity))
    shared = found_by.groupBy("shingle").agg(F.min("of").alias("low"), F.max("of").alias("high"), F.bool_or("short").alias("short"))
    shared = written(shared.where("short AND low < high").select("shingle"))
    members = written(found_by.join(shared, "shingle").select("shingle", F.col("of").alias("set_a")).distinct())
    discard(found_by, shared)
    members = written(_different_groups(written(members.join(classes, "set_a").select("shingle", "id"))))

    links = written(_found_by_first(members, classes, texts, words, similarity))
    placed = connected_components(links)
    now = members.join(placed.withColumnRenamed("node", "id"), "id", "left").select("shingle", "id", F.coalesce("component", "id").alias("component"))
    now = written(now)
    apart = now.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    more = written(_found_by_all(now.join(apart, "shingle"), classes, texts, words, similarity))
    if not more.isEmpty():
        placed = connected_components(placed.union(more))

    component = classes.join(placed.withColumnRenamed("node", "id"), "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    out = sets.join(component, ["set_a", "set_b"], "left")
    alone = F.col("id").isNull() | (F.col("n_shingles") == 0)
    return out.select("id", "n_shingles", F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
