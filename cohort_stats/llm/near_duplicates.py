"""Groups of near-duplicate documents, found with MinHash and confirmed on full shingle sets.

1. Every document gets minima of many universal hashes over its word shingles.
   Documents with equal sets form one class and are one document from there on.
2. Classes that agree on all minima of some band share a bucket. Each is
   compared with the smallest of its bucket, which already joins most groups.
3. Classes that shared a bucket but ended in different components are compared
   with each other, in blocks of bounded size: those that differ too much in
   signature are skipped, the others are compared on their full sets.
4. Large-star and small-star steps turn the links into components.

Only confirmed links count. A pair at the threshold of 0.8 is overlooked with a
probability of about 3 in 100,000, when no other document connects the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_stats.llm.components import connected_components
from cohort_stats.llm.shingles import shingle_sets
from cohort_stats.llm.storage import written
from cohort_stats.llm.text_arrays import blocks, with_columns

SHINGLE_WORDS = 5
#: Least similarity of a link, in hundredths.
SIMILARITY = 80
BAND_MINIMA, BANDS = 4, 24
#: Buckets of the second comparison: equal single minima.
SINGLES = 8
#: Standard deviations by which a signature may fall short of the similarity.
SIGNATURE_SLACK = 4.2
#: Text bytes on each side of a block of comparisons.
SIDE_BYTES = 4_000_000

_SKETCH = "n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, singles array<bigint>, signature binary"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _factors() -> np.ndarray:
    return np.random.default_rng(20).integers(0, 2**64, BANDS * BAND_MINIMA, dtype=np.uint64) | np.uint64(1)


def _minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of each universal hash over a set."""
    least = np.full(BANDS * BAND_MINIMA, 2**64 - 1, np.uint64)
    for start in range(0, len(hashes), 512):
        np.minimum(least, (hashes[start : start + 512, None] * _factors()).min(axis=0), out=least)
    return least


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _FACTOR
    return (values ^ (values >> np.uint64(29))) * _FACTOR


def _sketch(texts: pa.Array, words: int) -> list:
    sizes, sums, least = [], [], np.zeros((len(texts), BANDS * BAND_MINIMA), np.uint64)
    for row, hashes in enumerate(shingle_sets(texts, words)):
        sizes.append(len(hashes))
        sums.append((hashes.sum(dtype=np.uint64), np.bitwise_xor.reduce(_mixed(hashes))))
        least[row] = _minima(hashes)
    numbers = np.arange(BANDS, dtype=np.uint64)
    bands = np.tile(numbers, (len(least), 1))
    for i in range(BAND_MINIMA):
        bands = _mixed(bands ^ least[:, i::BAND_MINIMA])
    singles = _mixed(least[:, :SINGLES] ^ numbers[:SINGLES])
    rows = lambda a: pa.array(list(a.view(np.int64)), pa.list_(pa.int64()))
    own = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
    signature = (least >> np.uint64(40)).astype(np.uint8)
    return [np.array(sizes, np.int64), own[:, 0].copy(), own[:, 1].copy(), rows(bands), rows(singles), pa.array([s.tobytes() for s in signature], pa.binary())]


def _similar(a: np.ndarray, b: np.ndarray, similarity: int) -> bool:
    if 100 * min(len(a), len(b)) < similarity * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= similarity * (len(a) + len(b) - common)


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    other = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    both = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").join(other, "a")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text_a"):
            sets = zip(shingle_sets(block.column("text_a"), words), shingle_sets(block.column("text_b"), words), strict=True)
            linked = pa.array([_similar(a, b, similarity) for a, b in sets], pa.bool_())
            yield block.select(["a", "b"]).filter(linked)

    return both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a bigint, b bigint")


def _between_components(members: DataFrame, words: int, similarity: int) -> DataFrame:
    """Links between members ``(id, component, singles, signature, text)`` of different components.

    Members with an equal single minimum are compared. A large bucket is cut
    into parts, and each pair of parts is a group of its own.
    """
    rows = members.select("*", F.explode("singles").alias("bucket")).drop("singles")
    sizes = rows.groupBy("bucket").agg(
        F.ceil(F.sum(F.octet_length("text") + 200) / SIDE_BYTES).cast("int").alias("parts"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    rows = rows.join(sizes.where("low < high").select("bucket", "parts"), "bucket")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    rows = rows.withColumn("part", part).withColumn("with_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.select("id", "component", "signature", "text", "bucket", "part", F.least("part", "with_part").alias("x"), F.greatest("part", "with_part").alias("y"))
    hashes = BANDS * BAND_MINIMA
    share = similarity / 100
    enough = hashes * share - SIGNATURE_SLACK * (hashes * share * (1 - share)) ** 0.5

    def compare(group: pa.Table) -> pa.Table:
        ids, components, parts = (group.column(c).to_numpy() for c in ("id", "component", "part"))
        signatures = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
        sets = list(shingle_sets(group.column("text"), words))
        sizes = np.array([len(s) for s in sets])
        crossing = group.column("x")[0] != group.column("y")[0]
        joined = {c: c for c in components.tolist()}

        def root(c: int) -> int:
            while joined[c] != c:
                joined[c] = c = joined[joined[c]]
            return c

        links = []
        for i in range(1, len(ids)):
            fit = (components[:i] != components[i]) & (100 * np.minimum(sizes[:i], sizes[i]) >= similarity * np.maximum(sizes[:i], sizes[i]))
            if crossing:
                fit &= parts[:i] != parts[i]
            near = np.flatnonzero(fit)
            near = near[(signatures[near] == signatures[i]).sum(axis=1) >= enough]
            for k in near.tolist():
                a, b = root(int(components[i])), root(int(components[k]))
                if a != b and _similar(sets[i], sets[k], similarity):
                    joined[max(a, b)] = min(a, b)
                    links.append((int(ids[i]), int(ids[k])))
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows.groupBy("bucket", "x", "y").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, similarity: int = SIMILARITY
) -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Two documents are linked when the common part of their shingle sets is at
    least ``similarity`` hundredths of their union. ``component_id`` is the
    smallest key among all documents reachable over links, and that document
    is ``kept``. Null texts and texts without words have no shingles, are
    linked with nothing and kept. Keys must be integers; rows that repeat a key
    are answered one by one, and a null key stays without component and kept.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    sketches = written(with_columns(texts, "text", _SKETCH, lambda column: _sketch(column, words), ["id"]))
    classes = written(
        sketches.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("set_a", "set_b")
        .agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("bands", "singles", "signature")))
    )
    buckets = classes.select("id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = written(buckets.join(shared, "band"))
    involved = members.select("id").distinct()
    compared = written(texts.join(involved, "id"))
    links = _confirmed(members.where("id != a").select("a", F.col("id").alias("b")).distinct(), compared, words, similarity)
    links = written(links)
    placed = connected_components(links)

    now = members.join(placed.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = now.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_members = now.join(apart, "band").select("id", "component").distinct()
    open_members = open_members.join(classes.select("id", "singles", "signature"), "id").join(compared, "id")
    more = written(_between_components(open_members, words, similarity))
    placed = connected_components(links.union(more))

    component = classes.select("set_a", "set_b", F.col("id").alias("node")).join(placed, "node", "left")
    component = component.select("set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    out = sketches.select("id", "n_shingles", "set_a", "set_b").join(component, ["set_a", "set_b"], "left")
    out = out.withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
    return out.select("id", "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
