import random

from cohort_stats.llm.toxicity import learn_toxicity, score_toxicity

#: Made-up words; the last three stand for insults.
WORDS = [f"word{i}" for i in range(200)]
INSULTS = ["grobbel", "snarkel", "flumox"]


def test_tells_toxic_texts_apart(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        words = [rng.choice(WORDS) for _ in range(rng.randint(10, 60))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(5000, None), (5001, "")], "doc_id int, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 700] + [(9999, 1), (3, None)], "doc_id int, toxic int")
    scores = {r.key: r.score for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    assert len(scores) == 902 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[key] >= 0.5) == bool(toxic) for key, _, toxic in rows if key >= 700]
    assert sum(right) / len(right) > 0.95


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id int, text string")
    none = spark.createDataFrame([], "doc_id int, toxic int")
    assert [r.score for r in score_toxicity(docs, learn_toxicity(docs, none)).collect()] == [0.0, 0.0]
