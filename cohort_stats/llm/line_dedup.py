"""Removes lines that repeat or nearly repeat an earlier line of the corpus.

An exact set-similarity join over the words of lines. Words are numbered so
that rare ones come first. Two lines as similar as asked share a word among the
first few of each, so only lines that share such a word are compared, and only
if their lengths, the word's places and the parities of their words allow the
similarity. Equal lines count once in all of this. Before that, each line is
compared with the earliest of those from which hashing draws the same words.
Most lines of a group of similar ones go by that, which leaves fewer pairs to
compare. Hashes of words only find
the pairs: every match is confirmed on the words themselves, which are fetched
for the lines of such pairs alone. Words are counted and numbered in arrays;
grouping, joins and the comparison are DataFrame operations.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_stats.llm.shingles import IN_WORD
from cohort_stats.llm.storage import discard, written
from cohort_stats.llm.text_arrays import blocks, hash_spans, lower_ascii, text_bytes, with_columns, word_spans

SIMILARITY = 80
#: Different words that a line needs to be compared. Only lines without any word are kept as they are.
LEAST_WORDS = 1
#: Groups of words whose frequencies are counted.
GROUPS = 1 << 18
#: Draws from a line by which it is first compared with the earliest line alone, and the words of each.
DRAWS, DRAWN_WORDS = 3, 2
#: Shares of all words whose holders are compared one after another, since each takes disk space for its rows.
SHARES = 4
PARITIES = ["parity", "parity_b"]


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, lengths, firsts = word_spans(data, offsets, IN_WORD)
    return hash_spans(data, starts, lengths), lengths, firsts


def _frequency_classes(texts: DataFrame) -> np.ndarray:
    """For each group of words four times the binary logarithm of its count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(GROUPS, np.int64)
        for block in blocks(batches, "text"):
            counts += np.bincount((_hashed_words(block.column("text"))[0] % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
        groups = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(groups), pa.array(counts[groups])], ["group", "n"])

    # At most one row for each group.
    found = texts.select("text").mapInArrow(count, "group bigint, n bigint").groupBy("group").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(GROUPS, np.uint8)
    out[found["group"].to_numpy(np.int64)] = 1 + 2 * np.log2(found["n"].to_numpy(float))
    return out


def _numbered(lines: pa.Array, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different words of each line as numbers, rare words first, and each line's first word.

    Among words of like frequency long ones come first, which are rarer as a
    rule. The lowest 32 bits are a hash of the word alone.
    """
    hashes, lengths, firsts = _hashed_words(lines)
    common = classes[(hashes % np.uint64(GROUPS)).astype(np.int64)].astype(np.int64) << 56
    numbers = common | (63 - np.minimum(lengths, 63)) << 50 | (hashes >> np.uint64(14)).astype(np.int64)
    rows = np.repeat(np.arange(len(lines)), np.diff(firsts))
    order = np.lexsort((numbers, rows))
    numbers, rows = numbers[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (numbers[1:] != numbers[:-1]) | (rows[1:] != rows[:-1])
    return numbers[new], np.searchsorted(rows[new], np.arange(len(lines) + 1))


def _lists(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(values))


def _least_common(a: str, b: str, similarity: int) -> Column:
    """Common words that two lines of ``a`` and ``b`` words need."""
    return F.ceil((F.col(a) + F.col(b)) * similarity / F.lit(100 + similarity) - 1e-9)


def _can_match(similarity: int) -> Column:
    """Whether a later line can be similar to an earlier one (``_a``) whose first common word this is.

    ``reach`` counts the words from that one on. Two lines differ in at least as
    many words as their parities in bits. A later line with negative reach is
    not compared.
    """
    least = _least_common("n", "n_a", similarity)
    longest = F.least(F.col("reach"), F.abs("reach_a"))
    later = F.struct("doc", "no") > F.struct("doc_a", "no_a")
    apart = sum(F.bit_count(F.col(p).bitwiseXOR(F.col(f"{p}_a"))) for p in PARITIES)
    return later & (longest >= least) & (apart <= F.col("n") + F.col("n_a") - 2 * least)


def _parities(numbers: np.ndarray, firsts: np.ndarray) -> list[np.ndarray]:
    """For each line 128 bits in two numbers, each the parity of the number of its words that hash to it."""
    places = (numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(57)
    found = []
    for half in range(2):
        bits = np.where(places >> np.uint64(6) == half, np.uint64(1) << (places & np.uint64(63)), np.uint64(0))
        parity = np.bitwise_xor.reduceat(np.append(bits, np.uint64(0)), firsts[:-1]) if len(firsts) > 1 else bits[:0]
        found.append(np.where(np.diff(firsts) > 0, parity, np.uint64(0)).view(np.int64))
    return found


def _draws(numbers: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """For each line a number for every draw of some of its words.

    Of two lines with the share ``s`` of common words, each word drawn is the
    same with chance ``s``, whether the words that differ are rare or not.
    """
    drawn = np.zeros((len(firsts) - 1, DRAWS), np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    filled = np.diff(firsts) > 0
    for draw in range(DRAWS):
        for nth in range(DRAWN_WORDS):
            own = hash_spans(np.frombuffer(bytes([draw, nth, *[0] * 14]), np.uint8), np.array([0]), np.array([8]))[0] | np.uint64(1)
            if filled.any():
                least = np.minimum.reduceat(numbers.astype(np.uint64) * own, firsts[:-1][filled])
                drawn[filled, draw] = (drawn[filled, draw] ^ least) * factor
    places = np.arange(len(firsts)) * DRAWS
    return _lists((drawn >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel(), places)


def _words(line: str) -> Column:
    """The different words of a line, with A-Z as a-z."""
    lower = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_distinct(F.array_remove(F.split(lower, r"\s+"), ""))


def _similar(pairs: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """``doc`` and ``no`` of the later lines of all pairs that are similar by their words."""
    ends = pairs.select("doc", "no").union(pairs.select("doc_a", "no_a"))
    wanted = ends.groupBy("doc").agg(F.collect_set("no").alias("numbers"))
    split = F.split("text", "\n")
    said = texts.join(wanted, "doc").select("doc", F.explode(F.arrays_zip("numbers", F.transform("numbers", lambda no: F.get(split, no)).alias("line"))).alias("own"))
    said = written(said.select("doc", F.col("own.numbers").alias("no"), "own.line").dropDuplicates(["doc", "no"]))
    both = pairs.join(said, ["doc", "no"]).join(said.toDF("doc_a", "no_a", "line_a"), ["doc_a", "no_a"])
    # Lines travel as text, which is smaller than their words.
    # As the only element of an array, the words of a pair have a name in the lambda and are found once.
    words = F.array(F.struct(_words("line").alias("b"), _words("line_a").alias("a")))

    def enough(pair: Column) -> Column:
        return F.size(F.array_intersect(pair["a"], pair["b"])) * (100 + similarity) >= similarity * (F.size(pair["a"]) + F.size(pair["b"]))

    found = written(both.where(F.exists(words, enough)).select("doc", "no").distinct())
    discard(said)
    return found


def repeated_lines(docs: DataFrame, key: str, text: str, similarity: int = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc`` and ``repeats``, the numbers of all lines to remove, for each document that has any."""
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("text IS NOT NULL AND doc IS NOT NULL")
    classes = docs.sparkSession.sparkContext.broadcast(_frequency_classes(texts))
    lines = texts.select("doc", F.posexplode(F.split("text", "\n")).alias("no", "line")).where(F.col("line").rlike(r"\S"))
    own = [F.xxhash64("line").alias("key"), F.hash("line").alias("check")]

    def numbered(column: pa.Array) -> list:
        numbers, firsts = _numbered(column, classes.value)
        sizes = np.diff(firsts)
        # The rarest words: similar lines share one of so many.
        most = np.minimum(sizes, sizes + (-sizes * similarity) // 100 + 1)
        rank = np.arange(len(numbers)) - np.repeat(firsts[:-1], sizes)
        rare = numbers.astype(np.int32)[rank < np.repeat(most, sizes)]
        return [sizes.astype(np.int32), _lists(rare, np.concatenate(([0], np.cumsum(most)))), _draws(numbers, firsts), *_parities(numbers, firsts)]

    # Equal lines as one row, with the place of the first.
    added = "n int, rare array<int>, draws array<int>, parity bigint, parity_b bigint"
    found = with_columns(lines.select("*", *own), "line", added, numbered, ["key", "check", "doc", "no"]).where(F.col("n") >= least_words)
    told = ["n", "rare", "draws", *PARITIES]
    distinct = found.groupBy("key", "check").agg(F.min(F.struct("doc", "no")).alias("first"), *(F.first(c).alias(c) for c in told))
    distinct = written(distinct.select("key", "check", "first.doc", "first.no", *told))

    # Lines of a group of similar ones mostly share a draw with the earliest of the group.
    seen, ends = ["doc", "no", "n", *PARITIES, "reach"], ["doc", "no", "doc_a", "no_a"]
    drawn = distinct.select("doc", "no", "n", *PARITIES, F.col("n").alias("reach"), F.posexplode("draws").alias("place", "draw"))
    earliest = drawn.groupBy("place", "draw").agg(F.min(F.struct(*seen)).alias("a"), F.count("*").alias("holders")).where("holders > 1")
    near = drawn.join(earliest.select("place", "draw", *(F.col(f"a.{c}").alias(f"{c}_a") for c in seen)), ["place", "draw"])
    near = written(near.where(_can_match(similarity)).select(*ends).distinct())
    matched = _similar(near, texts, similarity)
    discard(near)

    # The others are compared with all earlier lines that share any word of the prefix. Both sides
    # of the join have the same columns, so Spark deals them out once.
    flagged = written(distinct.drop("draws").join(matched.withColumn("matched", F.lit(True)), ["doc", "no"], "left"))
    discard(distinct, matched)
    reach = F.col("n") - F.col("place")
    pairs = []
    for share in range(SHARES):
        held = flagged.select("*", F.posexplode("rare").alias("place", "word")).where(F.pmod("word", F.lit(SHARES)) == share)
        held = held.select("doc", "no", "n", *PARITIES, F.when(F.col("matched"), -reach).otherwise(reach).alias("reach"), "word")
        holders = held.select("word", *(F.col(c).alias(f"{c}_a") for c in seen))
        pairs.append(written(held.join(holders, "word").where(_can_match(similarity)).select(*ends).distinct()))
    more = _similar(reduce(DataFrame.union, pairs).distinct(), texts, similarity)
    discard(*pairs)

    # Every line equal to a removed one goes, and every line equal to an earlier one.
    firsts = flagged.select("key", "check", F.col("doc").alias("first_doc"), F.col("no").alias("first_no"), F.col("matched").alias("near"))
    later = more.select(F.col("doc").alias("first_doc"), F.col("no").alias("first_no"), F.lit(True).alias("far"))
    gone = firsts.join(later, ["first_doc", "first_no"], "left").withColumn("matched", F.coalesce("near", "far"))
    again = lines.select("doc", "no", *own).join(gone, ["key", "check"])
    again = again.where("matched OR doc != first_doc OR no != first_no")
    repeats = written(again.groupBy("doc").agg(F.collect_set("no").alias("repeats")))
    discard(flagged, more)
    return repeats


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: int = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and ``lines_removed``.

    A line goes if the share of common words, among the different words of it
    and an earlier line, is ``similarity`` hundredths or more. Earlier means a
    smaller key, or further up in the same document; it does not matter whether
    that line was itself removed. A-Z compare as a-z. Lines of fewer
    than ``least_words`` different words stay. Null texts stay null. Rows with
    a null key stay as they are; rows that repeat a key lose the same lines. A
    column ``lines_removed`` of ``docs`` is replaced.
    """
    found = repeated_lines(docs, key, text, similarity, least_words)
    split = F.array(F.split(text, "\n"))  # as the only element of an array, a lambda can name it and it is split once

    def others(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__repeats")
        return F.array_join(F.transform(numbers, lambda no: lines[no]), "\n")

    out = docs.drop("lines_removed").join(found.toDF("__doc", "__repeats"), F.col(key) == F.col("__doc"), "left")
    changed = F.when(F.col("__repeats").isNull(), F.col(text)).otherwise(F.transform(split, others)[0])
    removed = F.when(F.col("__repeats").isNull(), 0).otherwise(F.size("__repeats"))
    return out.withColumns({text: changed, "lines_removed": removed}).drop("__doc", "__repeats")
