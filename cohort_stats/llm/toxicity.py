"""Toxicity scores from gradient-boosted trees over dense text features.

Words that are far more frequent in toxic than in other documents form the
lexicon. Trees then learn from how dense these words are, how close they stand
to a second-person pronoun, and from rates of capitals, punctuation and
disguised words. Isotonic regression turns their output into a probability.
The lexicon, the trees and the calibration each learn from documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_stats.llm.text_arrays import blocks, hash_spans, lower_ascii, row_sums, text_bytes, with_columns, word_spans

#: Labelled documents to learn from, about.
SAMPLE_ROWS = 20_000
#: A lexicon word occurs in this share of the toxic documents at least,
LEAST_SHARE = 0.01
#: and so many times as often as in other documents.
LEAST_RATIO = 8.0

#: Second-person pronouns in English, German, French, Spanish, Italian and Portuguese.
SECOND_PERSON = (
    "you your yours yourself u ya du dich dir dein deine euch euer ihr tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros vuestro voi vostro tuo tua você vocês teu seu"
).split()

FEATURES = ["lexicon", "lexicon_rate", "strongest", "to_person", "capitals", "punctuation", "exclamations", "disguised", "length"]

_IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
_DISGUISE = np.isin(np.arange(256), list(b"0123456789*@$!#%&+|"))
_FAR = 50


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    lower = lower_ascii(data)
    starts, lengths, firsts = word_spans(lower, offsets, _IN_WORD)
    return hash_spans(lower, starts, lengths), firsts, data, offsets


@dataclass
class Lexicon:
    """Sorted word hashes and how much more frequent each word is in toxic documents, as a logarithm."""

    words: np.ndarray
    weights: np.ndarray

    def features(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, firsts, data, offsets = _words(texts)
        n_words, n_bytes = np.maximum(np.diff(firsts), 1), np.maximum(np.diff(offsets), 1)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            weight = np.where(self.words[at] == hashes, self.weights[at], 0.0)
        else:
            weight = np.zeros(len(hashes))
        hit = weight > 0
        strongest = np.zeros(len(n_words))
        owner = np.searchsorted(firsts, np.flatnonzero(hit), "right") - 1
        np.maximum.at(strongest, owner, weight[hit])
        person = np.isin(hashes, _second_person())
        distance = np.full(len(n_words), _FAR)
        np.minimum.at(distance, owner, _distance(np.flatnonzero(hit), np.flatnonzero(person), firsts))

        byte = data[: offsets[-1]]
        rate = lambda flags: row_sums(flags, offsets) / n_bytes
        letter = _LETTER[byte]
        disguised = np.zeros(len(byte), bool)
        disguised[1:-1] = letter[:-2] & _DISGUISE[byte[1:-1]] & letter[2:]
        return [
            row_sums(hit, firsts).astype(float),
            row_sums(weight, firsts) / n_words,
            strongest,
            distance.astype(float),
            rate((byte >= 65) & (byte <= 90)),
            rate(~_IN_WORD[byte] & (byte > 32)),
            rate(byte == 33),
            row_sums(disguised, offsets) / n_words,
            np.log1p(n_words),
        ]


def _second_person() -> np.ndarray:
    data, offsets = text_bytes(pa.array(SECOND_PERSON))
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def _distance(from_: np.ndarray, to: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Words from each place to the nearest of others in the same text, at most ``_FAR``."""
    if not len(to) or not len(from_):
        return np.full(len(from_), _FAR)
    row = lambda places: np.searchsorted(firsts, places, "right")
    after = np.searchsorted(to, from_)
    out = np.full(len(from_), _FAR)
    for near in (np.minimum(after, len(to) - 1), np.maximum(after - 1, 0)):
        same = row(to[near]) == row(from_)
        out = np.where(same, np.minimum(out, abs(to[near] - from_)), out)
    return out


@dataclass
class ToxicityModel:
    """Lexicon, trees and calibration; without trees every text gets the ``base`` score."""

    lexicon: Lexicon
    base: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _with_features(docs: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    columns = ", ".join(f"f_{name} double" for name in FEATURES)
    return with_columns(docs, "text", columns, lambda texts: shared.value.features(texts), keep)


def _assembled(frame: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="f_all").transform(frame)


def _learn_lexicon(labelled: DataFrame) -> Lexicon:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            hashes, firsts, _, _ = _words(block.column("text"))
            toxic = block.column("label").to_numpy()
            rows = np.repeat(np.arange(len(toxic)), np.diff(firsts))
            once = np.unique(np.stack((hashes, rows.astype(np.uint64)), axis=1), axis=0)
            words, which = np.unique(once[:, 0], return_inverse=True)
            bad = np.bincount(which, toxic[once[:, 1].astype(np.int64)], len(words)).astype(np.int64)
            every = np.bincount(which, minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(bad), pa.array(every - bad)], ["word", "bad", "good"])

    totals = labelled.agg(F.sum("label"), F.count("*")).first()
    n_bad = totals[0] or 0
    n_good = totals[1] - n_bad
    found = labelled.mapInArrow(count, "word bigint, bad bigint, good bigint").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    ratio = (F.col("bad") + 0.5) / (n_bad + 1) / ((F.col("good") + 0.5) / (n_good + 1))
    chosen = found.where((F.col("bad") >= max(3, LEAST_SHARE * n_bad)) & (ratio >= LEAST_RATIO)).select("word", F.log(ratio).alias("weight")).toPandas()
    words = chosen["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return Lexicon(words[order], chosen["weight"].to_numpy(float)[order])


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learns from about ``sample_rows`` labelled documents, chosen by a hash of their key.

    ``labels`` holds a key and a label of 0 or 1; null labels and labels without
    document are ignored. Without labels of both kinds there are no trees, and
    the score is the share of toxic labels, or 0 without any.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    n, mean = known.agg(F.count("*"), F.avg("label")).first()
    chance = F.pmod(F.xxhash64(F.col("key").cast("string")), F.lit(1_000_003)) / 1_000_003.0 * max(n, 1) / min(sample_rows, max(n, 1))
    # The sample has a fixed size, whatever the number of labels.
    chosen = F.broadcast(known.withColumn("chance", chance).where("chance < 1"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key")
    lexicon = _learn_lexicon(rows.where("chance < 0.45"))
    measured = _with_features(rows.where("chance >= 0.45"), lexicon, ["label", "chance"]).toPandas()
    model = ToxicityModel(lexicon, float(mean or 0.0))
    parts = [measured[measured["chance"] < 0.8], measured[measured["chance"] >= 0.8]]
    if any(part["label"].nunique() < 2 for part in parts):
        return model
    to_learn, to_calibrate = (_assembled(docs.sparkSession.createDataFrame(part).coalesce(2)) for part in parts)
    trees = GBTClassifier(featuresCol="f_all", labelCol="label", maxIter=20, maxDepth=4, stepSize=0.2, seed=1)
    model.trees = trees.fit(to_learn)
    scored = _raw_score(model.trees, to_calibrate).select("raw", F.col("label").cast("double").alias("label"))
    model.calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(scored)
    return model


def _raw_score(trees: GBTClassificationModel, frame: DataFrame) -> DataFrame:
    out = trees.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("f_probability").transform(frame)
    return out.withColumn("raw", vector_to_array("f_probability")[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every document. Null texts count as empty, and empty texts are scored too."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    if model.trees is None:
        return rows.select("key", F.lit(model.base).alias("score"))
    found = _raw_score(model.trees, _assembled(_with_features(rows, model.lexicon, ["key"])))
    return model.calibration.transform(found.select("key", "raw")).select("key", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
