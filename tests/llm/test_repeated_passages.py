import random
from collections import Counter

import pytest

from cohort_stats.llm.repeated_passages import without_repeated_passages


def expected(text, strings, length):
    """Remaining bytes and number of removed stretches, from a count of all strings."""
    gone = [False] * len(text)
    for i in range(len(text) - length + 1):
        if strings[text[i : i + length]] > 1:
            gone[i : i + length] = [True] * length
    spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
    return bytes(b for b, g in zip(text, gone, strict=True) if not g), spans


@pytest.mark.parametrize("length", [400, 24])
def test_equals_brute_force(spark, length):
    rng = random.Random(length)
    some = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [some(rng.randint(length // 2, 3 * length)) for _ in range(8)]
    texts = ["".join(rng.choice([some(rng.randint(0, length)), rng.choice(shared)]) for _ in range(rng.randint(0, 6))) for _ in range(120)]
    texts += [None, "", "a" * (length - 1), "b" * length, "c" * (length + 1), "ab" * length, texts[5], shared[0], shared[1][: length - 1]]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], "clash")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, kept string").selectExpr("*", "kept AS id_a", "kept AS starts", "kept AS open")
    found = without_repeated_passages(docs, length=length).collect()
    data = [(t or "").encode() for _, t, _ in rows]
    strings = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    assert len(found) == len(rows)
    for row in found:
        assert row.id_a == row.starts == row.open == "clash"
        text = (texts[row.doc_id] or "").encode()
        kept, spans = expected(text, strings, length)
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(text), len(text) - len(kept), spans, kept)


def test_no_documents(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id int, text string")).count() == 0
