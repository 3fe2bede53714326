import random

from cohort_stats.llm import near_duplicates as nd
from cohort_stats.llm.components import connected_components


def expected(docs, words, similarity):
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
    return {key: (len(sets[key]), root(key), root(key) == key) for key in keys}


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nd, "SIDE_BYTES", 20_000)  # so that large buckets are cut into parts
    rng = random.Random(12)
    word = lambda: f"w{rng.randint(0, 5000)}"
    base = [word() for _ in range(120)]
    docs = []
    for i in range(150):
        words = list(base) if i % 3 else [word() for _ in range(rng.randint(1, 80))]
        for _ in range(rng.randint(0, 7)):
            words[rng.randrange(len(words))] = word()
        docs.append((500 - 3 * i, " ".join(words)))
    docs += [(1000, docs[1][1].upper()), (1001, docs[0][1]), (1002, None), (1003, ""), (1004, " \n"), (1005, "one two"), (1006, "One  two")]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id int, text string, id string").repartition(4)
    found = nd.near_duplicate_groups(frame).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected(docs, 5, 80)
    assert len(found) == len(docs)


def test_no_documents(spark):
    assert nd.near_duplicate_groups(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7), (200, None)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.node: r.component for r in found.collect()} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
