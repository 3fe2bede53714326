import random

import numpy as np
import pyarrow as pa
import pytest

from cohort_stats.llm import shingle_join as sj
from cohort_stats.llm.shingles import shingle_sets


def expected(docs, words=4, similarity=85):
    """Components from all pairs of full sets."""
    sets = {}
    for key, text in docs:
        own = (text or "").lower().split()
        sets[key] = {tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()
    component = {key: key for key in sets}

    def root(key):
        while component[key] != key:
            key = component[key]
        return key

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                component[max(x, y)] = min(x, y)
    return {key: (len(sets[key]), root(key)) for key in keys}


def near_texts(seed):
    """Made-up texts: edited copies of a few bases around the threshold, texts that share a passage, and others."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randint(0, 4000)}"
    bases = [[word() for _ in range(rng.choice([9, 30, 120]))] for _ in range(5)]
    passage = [word() for _ in range(60)]
    docs = []
    for i in range(220):
        words = list(rng.choice(bases))
        if i % 5 == 0:
            words = [word() for _ in range(rng.randint(1, 60))]
        elif i % 5 == 1:
            words = passage + [word() for _ in range(rng.randint(1, 20))]
        for _ in range(rng.randint(0, 5)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = [word()]
        docs.append((3000 - 7 * i, " ".join(words)))
    return docs


@pytest.mark.parametrize("part_bytes", [4_000_000, 5_000])
def test_equals_all_pairs(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(sj, "PART_BYTES", part_bytes)
    docs = near_texts(part_bytes)
    docs += [(5000, docs[1][1].upper()), (5001, docs[0][1]), (5002, None), (5003, ""), (5004, " \n"), (5005, "one two"), (5006, "One  two"), (5007, "two one")]
    frame = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id int, text string, shingle string, n int").repartition(4)
    found = sj.joined_documents(frame).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == expected(docs)
    assert len(found) == len(docs)


def test_repeated_rows_null_keys_and_no_documents(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text), (1, text), (2, text + " more"), (None, text), (None, None)]
    found = sj.joined_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(tuple(r) for r in found.where("id IS NOT NULL").collect()) == [(1, 47, 1), (1, 47, 1), (2, 48, 1)]
    assert sorted((r.n_shingles, r.component_id) for r in found.where("id IS NULL").collect()) == [(0, None), (47, None)]
    assert sj.joined_documents(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_search_of_lists_equals_all_pairs():
    sets = list(shingle_sets(pa.array([t for _, t in near_texts(3)]), 4))
    lists = sj._Lists(sets)
    everything = np.ones(len(sets), bool)
    for own in sets:
        near = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(own, s)) >= 85 * len(np.union1d(own, s))]
        assert lists.partners(own, 85, everything).tolist() == near
