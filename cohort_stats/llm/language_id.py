"""Language identification with Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model over four characters,
learned from a bounded sample of labelled documents and kept as sorted arrays
of n-gram hashes. A text gets the language whose model needs the fewest bits
per character. A text that even its best model finds much stranger than the
documents of that language usually are is marked as rejected.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_stats.llm.text_arrays import blocks, row_sums, with_columns

ORDER = 4
UNKNOWN = "und"
#: Labelled documents per language, about: so many to count n-grams in, and as many again to calibrate on.
SAMPLE_ROWS = 400
#: Languages whose probabilities of a block's n-grams are held at a time.
LANGUAGES_AT_A_TIME = 16
#: Languages with fewer labelled documents are learned from all of them and reject nothing.
FEW_ROWS = 10
#: Absolute discount of the Kneser-Ney estimate.
DISCOUNT = 0.75
#: A rejected text lies this many times further from its language's median than nine in ten calibration documents.
REJECT_SLACK = 6.0

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts with each run of other characters as one 0, and each text's first position.

    Every text begins with ``ORDER - 1`` zeros, the context of its first letter.
    """
    strings = texts.fill_null("").to_pylist()
    pad = "\n" * (ORDER - 1)
    joined = np.frombuffer((pad + pad.join(strings)).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + ORDER - 1
    begins = np.zeros(len(strings) + 1, np.int64)
    np.cumsum(sizes, out=begins[1:])
    chars = _letters()[joined]
    keep = np.ones(len(chars), bool)
    keep[1:] = (chars[1:] != 0) | (chars[:-1] != 0)
    for i in range(ORDER - 1):
        keep[begins[:-1] + i] = True
    kept = np.zeros(len(chars) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    return chars[keep], kept[begins]


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every ``ORDER`` consecutive characters that end in a text, and each text's first such row."""
    chars, begins = _characters(texts)
    if len(chars) < ORDER:
        return np.zeros((0, ORDER), np.uint32), np.zeros(len(begins), np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(chars, ORDER)
    inside = np.ones(len(windows), bool)
    for i in range(1, ORDER):  # these end in the padding of the next text
        inside[begins[1:-1] - i] = False
    firsts = np.zeros(len(windows) + 1, np.int64)
    np.cumsum(inside, out=firsts[1:])
    return windows[inside], firsts[np.minimum(begins, len(windows))]


def _hash(grams: np.ndarray) -> np.ndarray:
    """One number for each row of characters; the last character always gets the same factor."""
    codes = grams.astype(np.uint64) + np.uint64(1)
    return (codes * _FACTORS[: grams.shape[1]][::-1]).sum(axis=1, dtype=np.uint64)


@dataclass
class _Level:
    """Counts of one n-gram length: sorted n-gram hashes, and for sorted context hashes their totals."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


class CharacterModel:
    """An interpolated Kneser-Ney model of one language."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels: list[_Level] = []
        for size in range(ORDER, 0, -1):
            hashes = _hash(grams)
            order = np.argsort(hashes)
            contexts, rows = np.unique(_hash(grams[:, :-1]) if size > 1 else np.zeros(len(grams), np.uint64), return_inverse=True)
            self.levels.append(_Level(
                hashes[order], counts[order].astype(float), contexts, np.bincount(rows, counts).astype(float), np.bincount(rows).astype(float)
            ))
            # A shorter n-gram counts once for each character seen before it.
            grams, counts = np.unique(grams[:, 1:], axis=0, return_counts=True) if size > 1 else (grams, counts)
        self.floor = 1.0 / (len(self.levels[-1].grams) + 1)

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Natural logarithm of each n-gram's last character given those before it."""
        p = np.full(len(grams), self.floor)
        for size, level in enumerate(reversed(self.levels), 1):
            part = grams[:, ORDER - size :]
            context = _hash(part[:, :-1]) if size > 1 else np.zeros(len(part), np.uint64)
            total = _find(level.contexts, level.totals, context)
            seen = np.maximum(_find(level.grams, level.counts, _hash(part)) - DISCOUNT, 0.0)
            back = DISCOUNT * _find(level.contexts, level.followers, context)
            p = np.where(total > 0, (seen + back * p) / np.maximum(total, 1.0), p)
        return np.log(p)


@dataclass
class LanguageModels:
    """The models of all learned languages, with each one's usual cross-entropy and the largest accepted excess."""

    languages: list[str]
    models: list[CharacterModel]
    means: np.ndarray
    excess: np.ndarray

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each model, and the characters of each text."""
        windows, firsts = _windows(texts)
        sizes = np.diff(firsts)
        if not len(windows):
            return np.zeros((len(texts), len(self.models))), sizes
        _, where, rows = np.unique(_hash(windows), return_index=True, return_inverse=True)
        grams = windows[where]
        sums = []
        for at in range(0, len(self.models), LANGUAGES_AT_A_TIME):
            table = np.stack([m.log_probabilities(grams) for m in self.models[at : at + LANGUAGES_AT_A_TIME]], axis=1)
            sums.append(row_sums(table[rows], firsts))
        return -np.concatenate(sums, axis=1) / np.maximum(sizes, 1)[:, None], sizes

    def classify(self, texts: pa.Array) -> list:
        """Language, score and rejection of each text."""
        letters = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        if not self.models:
            return [[UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)]
        entropies, sizes = self.cross_entropies(texts)
        best = entropies.argmin(axis=1)
        lowest = entropies.min(axis=1)
        # Characters of a word depend on each other: beyond 40 of them a text gives no more certainty.
        odds = np.exp(-(entropies - lowest[:, None]) * np.minimum(sizes, 40)[:, None])
        rejected = (lowest - self.means[best]) * np.sqrt(np.minimum(sizes, 400)) > self.excess[best]
        names = np.array(self.languages, object)[best]
        return [
            pa.array(np.where(letters, names, UNKNOWN), pa.string()),
            np.where(letters, 1 / odds.sum(axis=1), 0.0),
            rejected | ~letters,
        ]


def _sampled(docs: DataFrame, key: str, label: str, rows: int) -> DataFrame:
    """About ``rows`` documents of each language, chosen by a hash of their key."""
    labelled = docs.where(F.col(label).isNotNull())
    # One number for each language, much less than the models that every task needs anyway.
    shares = F.broadcast(labelled.groupBy(label).agg(F.least(F.lit(1.0), F.lit(float(rows)) / F.count("*")).alias("__share"), F.count("*").alias("__n")))
    chance = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_003)) / 1_000_003.0
    return labelled.withColumn("__chance", chance).join(shares, label).where("__chance < __share")


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModels:
    """Learns a model for every language in ``label``.

    Learns from about twice ``sample_rows`` whole documents of each language:
    one half is counted, the other sets what is still accepted as that
    language. Rows without label are ignored. Without any labelled text there
    are no languages, and every text is unknown.
    """
    chosen = _sampled(docs.select(key, text, label), key, label, 2 * sample_rows).select(
        F.col(label).cast("string").alias("label"), F.col(text).alias("text"), ((F.col("__chance") < F.col("__share") / 2) | (F.col("__n") < FEW_ROWS)).alias("counted")
    )
    names = [f"c{i}" for i in range(ORDER)]

    def count(batches):
        for block in blocks(batches, "text"):
            labels = block.column("label").to_pylist()
            windows, firsts = _windows(block.column("text"))
            rows = np.repeat(np.arange(len(labels)), np.diff(firsts))
            known, ids = np.unique(np.array(labels, object).astype(str), return_inverse=True)
            _, where, counts = np.unique(_hash(windows) * np.uint64(31) + ids[rows].astype(np.uint64), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(known[ids[rows[where]]].tolist(), pa.string()), *(pa.array(windows[where, i].astype(np.int32)) for i in range(ORDER)), pa.array(counts)],
                ["label", *names, "n"],
            )

    counted = chosen.where("counted").mapInArrow(count, "label string, " + ", ".join(f"{c} int" for c in names) + ", n bigint")

    def build(label: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(names)
        model = CharacterModel(part[names].to_numpy(np.uint32), part["n"].to_numpy())
        return pd.DataFrame({"label": [label[0]], "model": [pickle.dumps(model)]})

    counts = counted.groupBy("label", *names).agg(F.sum("n").alias("n"))
    built = dict(map(tuple, counts.groupBy("label").applyInPandas(build, "label string, model binary").collect()))
    languages = sorted(built)
    models = [pickle.loads(built.pop(language)) for language in languages]
    out = LanguageModels(languages, models, np.zeros(len(models)), np.full(len(models), np.inf))
    if languages:
        _calibrate(out, chosen.where("NOT counted"))
    return out


def _calibrate(models: LanguageModels, held: DataFrame) -> None:
    """Sets each language's median cross-entropy and accepted excess from documents that were not counted.

    Some labels are wrong. Documents that another model expects more are left
    out, and the spread of nine in ten stands for all, as a few of the others
    may be in a language that has no model.
    """
    number = {language: i for i, language in enumerate(models.languages)}

    def measure(texts: pa.Array, labels: pa.Array) -> list:
        entropies, sizes = models.cross_entropies(texts)
        # A language whose sample has no countable text has no model.
        own = np.array([number.get(label, -1) for label in labels.to_pylist()], np.int64)
        return [own, entropies.argmin(axis=1), entropies[np.arange(len(own)), own], sizes]

    seen = with_columns(held, "text", "own bigint, best bigint, entropy double, size bigint", measure, [], reads=["label"])
    for i, part in seen.where("size > 0 AND own = best").toPandas().groupby("own"):
        models.means[i] = part["entropy"].median()
        spread = np.quantile(abs(part["entropy"] - models.means[i]) * np.sqrt(np.minimum(part["size"], 400)), 0.9)
        models.excess[i] = REJECT_SLACK * max(spread, 1.0)


def identify_languages(docs: DataFrame, models: LanguageModels, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``lang_rejected``.

    Null texts and texts without a letter are ``und`` with score 0 and count as
    rejected. Repeated rows get equal answers; an empty table stays empty.
    Columns of ``docs`` with one of the three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return with_columns(docs, text, "lang_pred string, score double, lang_rejected boolean", lambda texts: shared.value.classify(texts), keep)


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row's key falls into one fold of ``folds``, by the CRC-32 of its text form."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold
