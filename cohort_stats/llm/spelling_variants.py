"""Groups spelling variants: words one letter apart, each led to its most usual form.

The vocabulary is searched with a bidirectional FM-index. Of two words that
differ by one letter, the first or the last half is the same in both. So a
search matches either half exactly and goes on across the other one, where it
allows one replaced or inserted letter; all searches of a part run at once, as
intervals of suffix ranks. Words are dealt out by their halves, which brings
every pair together in some part, and each part has an index of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_stats.llm.fm_index import suffix_array
from cohort_stats.llm.storage import written
from cohort_stats.llm.text_arrays import blocks, hash_spans, lower_ascii, text_bytes, word_spans

LEAST_LETTERS = 5
LEAST_COUNT = 3
#: How many times as frequent as a word its form must be.
FORM_RATIO = 2
#: Letters in the index of a part, about.
PART_LETTERS = 400_000
#: Text bytes whose words are counted at a time.
COUNT_BYTES = 4_000_000

_LETTER = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length in bytes of every run of the letters A-Z, a-z and U+00C0 to U+00FF, and each row's first run."""
    inside = _LETTER[data]
    # The accented letters are those of two bytes of which the first is C3.
    lead = np.flatnonzero(data == 0xC3)
    inside[lead] = inside[lead + 1] = True
    return word_spans(inside.view(np.uint8), offsets, np.array([False, True]))


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts. A-Z count as a-z; null texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", COUNT_BYTES):
            data, offsets = text_bytes(block.column("text"))
            data = lower_ascii(data)
            starts, lengths, _ = letter_runs(data, offsets)
            _, first, counts = np.unique(hash_spans(data, starts, lengths), return_index=True, return_counts=True)
            raw = data.tobytes()
            words = [raw[s : s + n].decode() for s, n in zip(starts[first].tolist(), lengths[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts, pa.int64())], ["word", "n"])

    partial = docs.select(docs[text].cast("string").alias("text")).mapInArrow(count, "word string, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


class _Index:
    """FM-index of words whose letters are read from one end; see :func:`_search`."""

    def __init__(self, letters: np.ndarray, ends: np.ndarray):
        # Each word backwards, and a separator: a step back in this sequence reads the next letter.
        lengths = np.diff(ends, prepend=0)
        sequence = np.zeros(len(letters) + len(ends), np.int64)
        word = np.repeat(np.arange(len(ends)), lengths)
        sequence[(ends - lengths + ends - 1)[word] - np.arange(len(letters)) + word] = letters
        order = suffix_array(sequence)
        self.rows, self.words = len(sequence), len(ends)
        self.before = sequence[order - 1]
        self.keys = np.sort(self.before * self.rows + np.arange(self.rows))
        self.word = np.cumsum(sequence == 0)[order[self.before == 0] - 1] % self.words

    def step(self, letters: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Rank of the first suffix that begins with the letter and goes on like one from ``rows`` on."""
        return np.searchsorted(self.keys, letters * self.rows + rows)

    def following(self, low: np.ndarray, high: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
        """Every letter that can be read next: the number of the interval, and the letter."""
        size = high - low
        wide, narrow = np.flatnonzero(size > symbols), np.flatnonzero(size <= symbols)
        own = np.repeat(narrow, size[narrow])
        rows = np.arange(len(own)) + np.repeat(low[narrow] - np.cumsum(size[narrow]) + size[narrow], size[narrow])
        seen = np.unique(own * (symbols + 1) + self.before[rows])
        at = np.concatenate((seen // (symbols + 1), np.repeat(wide, symbols)))
        letter = np.concatenate((seen % (symbols + 1), np.tile(np.arange(1, symbols + 1), len(wide))))
        return at[letter > 0], letter[letter > 0]


def _search(index: _Index, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and an indexed word that has one letter replaced or added in the second half.

    Queries are stretches of ``letters`` in reading order.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    #: Searches without and with an error: query, letters of it read, interval.
    exact = (np.arange(len(starts)), np.zeros(len(starts), np.int64), np.full(len(starts), index.words))
    wrong = tuple(np.zeros(0, np.int64) for _ in range(4))
    read = 0
    while len(exact[0]) or len(wrong[0]):
        query, low, high = exact
        # One letter more than the query expects here, or another one in its place.
        open_ = np.flatnonzero(read >= lengths[query] // 2)
        at, letter = index.following(low[open_], high[open_], symbols)
        at = open_[at]
        expected = np.where(read < lengths[query[at]], letters[np.minimum(starts[query[at]] + read, len(letters) - 1)], 0)
        at, letter, expected = (a[letter != expected] for a in (at, letter, expected))
        new_low, new_high = index.step(letter, low[at]), index.step(letter, high[at])
        replaced = expected > 0
        added = (query[at], np.full(len(at), read), new_low, new_high)
        other = (query[at][replaced], np.full(int(replaced.sum()), read + 1), new_low[replaced], new_high[replaced])
        wrong = tuple(np.concatenate(parts) for parts in zip(wrong, added, other, strict=True))

        # Searches with an error read on: all that are at this letter.
        done = wrong[1] == lengths[wrong[0]]
        query_, _, low_, high_ = (a[done] for a in wrong)
        zero = np.zeros(len(query_), np.int64)
        first, after = index.step(zero, low_), index.step(zero, high_)
        found.append((query_[first < after], index.word[first[first < after]]))
        query_, at_, low_, high_ = (a[~done] for a in wrong)
        now = at_ == read
        letter = letters[starts[query_[now]] + read]
        low_[now], high_[now], at_[now] = index.step(letter, low_[now]), index.step(letter, high_[now]), read + 1
        alive = low_ < high_
        wrong = (query_[alive], at_[alive], low_[alive], high_[alive])

        more = read < lengths[query]
        query, low, high = (a[more] for a in (query, low, high))
        letter = letters[starts[query] + read]
        low, high = index.step(letter, low), index.step(letter, high)
        exact = tuple(a[low < high] for a in (query, low, high))
        read += 1
    queries, words = zip(*found, strict=True) if found else ((), ())
    return np.concatenate([*queries, np.zeros(0, np.int64)]).astype(np.int64), np.concatenate([*words, np.zeros(0, np.int64)]).astype(np.int64)


def _pairs(group: pa.Table) -> pa.Table:
    """Pairs of words of a part that are one letter apart, each pair from both sides."""
    results = []
    for from_end in (False, True):
        rows = group.filter(pc.equal(group.column("from_end"), from_end))
        own = rows.filter(rows.column("indexed")).group_by("word").aggregate([("n", "max")]).select(["word", "n_max"])
        asked = rows.filter(rows.column("asked"))
        if not own.num_rows or not asked.num_rows:
            continue
        letters, starts, lengths = _letters(pa.concat_arrays([*own.column("word").chunks, *asked.column("word").chunks]), from_end)
        symbols, letters = np.unique(letters, return_inverse=True)
        letters = letters.astype(np.int64) + 1
        indexed = own.num_rows
        ends = starts[:indexed] + lengths[:indexed]
        query, word = _search(_Index(letters[: ends[-1]], ends), letters, starts[indexed:], lengths[indexed:], len(symbols))
        a, b = asked.select(["word", "n"]).take(pa.array(query)), own.take(pa.array(word))
        for left, right in ((a, b), (b, a)):
            results.append(pa.table([left.column("word"), *(right.column(i) for i in range(2))], ["word", "near", "near_n"]))
    empty = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())]).empty_table()
    return pa.concat_tables([empty, *results]).group_by(["word", "near", "near_n"]).aggregate([]).select(empty.column_names)


def _letters(words: pa.Array, from_end: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words in reading order, and where each word begins and how long it is."""
    own = [w[::-1] for w in words.to_pylist()] if from_end else words.to_pylist()
    lengths = np.array([len(w) for w in own], np.int64)
    return np.frombuffer("".join(own).encode("utf-32-le"), "<u4"), np.cumsum(lengths) - lengths, lengths


def near_words(vocabulary: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words of a vocabulary that are one letter apart.

    ``vocabulary`` has a row for each different ``word``, with its count ``n``.
    Shorter words than ``least_letters`` (2 at least) are left out. Halves that
    very many words share are indexed in blocks, each asked for all of them.
    """
    length = F.char_length("word")
    words = vocabulary.select("word", "n", length.alias("letters")).where(length >= least_letters)
    # The half that two words share is half of the shorter one, so a word is also indexed as a partner of shorter ones.
    rows = words.select("*", F.explode(F.array(F.col("letters"), F.col("letters") - 1)).alias("shorter")).where(F.col("shorter") >= least_letters)
    half = F.floor(F.col("shorter") / 2).cast("int")
    halves = F.array(
        F.struct(F.lit(False).alias("from_end"), F.substring("word", F.lit(1), half).alias("half")),
        F.struct(F.lit(True).alias("from_end"), F.substring("word", -half, half).alias("half")),
    )
    rows = rows.select("word", "n", "letters", "shorter", F.inline(halves))
    key = ["shorter", "from_end", "half"]
    sizes = rows.groupBy(*key).agg(F.sum("letters").alias("letters"))
    sizes = sizes.select(*key, F.ceil(F.col("letters") / PART_LETTERS).cast("int").alias("blocks"), "letters")
    sizes = written(sizes)
    total = sizes.agg(F.sum("letters")).first()[0] or 0
    rows = rows.join(sizes.drop("letters"), key)
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    rows = rows.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    part = F.pmod(F.xxhash64(*key, "block"), F.lit(total // PART_LETTERS + 1))
    rows = rows.select(
        part.alias("part"), "word", "n", "from_end", (F.col("own") == F.col("block")).alias("indexed"), (F.col("letters") == F.col("shorter")).alias("asked")
    ).where("indexed OR asked")
    return rows.groupBy("part").applyInArrow(_pairs, "word string, near string, near_n bigint").distinct()


def spelling_variants(vocabulary: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for the usual words of a vocabulary.

    ``vocabulary`` has columns ``word`` and ``n``; rows that repeat a word are
    added up, null words are left out. Words of at least ``least_letters``
    letters and ``least_count`` occurrences are compared. ``form`` is the most
    frequent of the words one letter away (of equals the first in code-point
    order) if it is at least ``ratio`` times as frequent, else null. Following
    forms leads to ``root``, the word itself if it has no form.
    """
    words = vocabulary.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    words = written(words.where((F.col("n") >= least_count) & (F.char_length("word") >= least_letters)))
    near = near_words(words, least_letters).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near"))).alias("best")
    )
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.near", (-F.col("best.n")).alias("near_n"))
    usual = F.col("near_n") >= ratio * F.col("n")
    found = found.select("word", F.when(usual, F.col("near")).alias("form"), "n", "n_near", F.when(usual, F.col("near_n")).alias("form_n"))
    found = written(found)
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follows forms to the last one, twice as far at each step. Counts grow along the way, so there are no circles."""
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = written(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if forms.where("moved").isEmpty():
            return forms.drop("moved")
        forms = forms.drop("moved")
