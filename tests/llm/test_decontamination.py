import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohort_stats.llm import decontamination as dc
from cohort_stats.llm.fm_index import FmIndex


def expected(docs, items, size):
    """Windows looked up one by one in every document."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = {}
    for key, text in docs:
        own, hit, found = words(text), set(), set()
        for name, item in items:
            item = words(item)
            for i in range(max(1, len(item) - size + 1) if item else 0):
                window = item[i : i + size]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(name))
        out[key] = (len(own), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("bytes_at_a_time", [dc.ITEM_BYTES, 40])
def test_equals_brute_force(spark, monkeypatch, bytes_at_a_time):
    monkeypatch.setattr(dc, "ITEM_BYTES", bytes_at_a_time)
    rng = random.Random(7)
    some = lambda n: " ".join(rng.choice(["a", "B", "é", "d1", "e", "f"]) for _ in range(n))
    items = [(i, some(rng.randint(0, 9))) for i in range(12)] + [(3, None), (4, "x-y  Z!"), (4, "x-y  Z!"), (99, "")]
    docs = [(i, some(rng.randint(0, 60))) for i in range(40)] + [(100, None), (101, ""), (102, "w X y z"), (103, items[0][1]), (104, "a " * 3000)]
    d = spark.createDataFrame(docs, "doc_id int, text string").withColumn("n_words", F.lit("an older count"))
    found = dc.find_benchmark_passages(d, spark.createDataFrame(items, "item_id int, text string"), window_words=4)
    got = {r.doc_id: (r.n_words, r.hit, sorted(r.hit_items)) for r in found.select("doc_id", "n_words", dc.n_hit().alias("hit"), "hit_items").collect()}
    assert got == expected(docs, items, 4)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id int, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert [(r.n_words, r.hit_spans, r.hit_items) for r in dc.find_benchmark_passages(docs, none).collect()] == [(3, [], [])]
    assert dc.find_benchmark_passages(docs.limit(0), none).count() == 0


def test_index_finds_every_position():
    rng = np.random.default_rng(3)
    sequence = np.concatenate([np.append(rng.integers(1, 4, 50), 0) for _ in range(20)])
    patterns = np.array([[0, 0, 1], [0, 2, 3], [1, 1, 1], [3, 2, 1]])
    low, high = FmIndex(sequence, 3).search(patterns)
    index = FmIndex(sequence, 3)
    for pattern, a, b in zip(patterns, low, high, strict=True):
        wanted = pattern[pattern > 0]
        places = [i for i in range(len(sequence) - len(wanted) + 1) if (sequence[i : i + len(wanted)] == wanted).all()]
        assert sorted(index.locate(np.arange(a, b))) == places
