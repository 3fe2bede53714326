import random

import corpus_pipeline
from cohort_stats.llm import line_dedup
from cohort_stats.llm.line_dedup import without_repeated_lines


def expected(docs):
    """Every line compared with all earlier ones."""
    seen, out = [], {}
    for key, text in sorted((d for d in docs if d[0] is not None), key=lambda d: d[0]):
        kept = []
        for line in (text or "").split("\n"):
            words = set(line.lower().split())
            near = any(100 * len(words & s) >= 80 * len(words | s) for s in seen) and bool(words)
            kept += [] if near else [line]
            if words:
                seen.append(words)
        out[key] = text and "\n".join(kept)
    return out


def test_equals_brute_force(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(60)] + ["the", "of"] * 20
    bases = [[rng.choice(vocabulary) for _ in range(rng.randint(1, 30))] for _ in range(40)]
    lines = []
    for _ in range(500):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        lines.append(rng.choice([" ".join, "  ".join])(words).capitalize())
    docs = [(i * 3, "\n".join(lines[i * 5 : i * 5 + 5])) for i in range(100)]
    docs += [(1000, None), (1001, ""), (1002, "\n\n"), (1003, "a b c d e " * 2000), (None, lines[0]), (-5, lines[7])]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id int, text string, lines_removed string")
    found = without_repeated_lines(frame).collect()
    assert len(found) == len(docs)
    assert {r.doc_id: r.text for r in found if r.doc_id is not None} == expected(docs)
    assert [r.text for r in found if r.doc_id is None] == [lines[0]]
    assert sum(r.lines_removed for r in found) > 100


def test_short_lines_and_lines_without_spaces(spark):
    unspaced = "これは空白のない長い行です。" * 5
    docs = [(1, f"All rights reserved.\n{unspaced}\n\nMenu"), (2, f"New here\nAll rights reserved.\n\n{unspaced}\nMenu\nMenus")]
    found = without_repeated_lines(spark.createDataFrame(docs, "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(r.text, r.lines_removed) for r in found] == [(docs[0][1], 0), ("New here\n\nMenus", 3)]


def test_words_with_equal_hashes_are_different(spark):
    # The hashes of these words agree in the bits by which lines are found.
    docs = [(1, "375009870854"), (2, "838012548210"), (3, "375009870854")]
    frame = spark.createDataFrame([(*d, [1], "x") for d in docs], "doc_id int, text string, repeats array<int>, line string")
    found = without_repeated_lines(frame).orderBy("doc_id").collect()
    assert [r.text for r in found] == ["375009870854", "838012548210", ""]
    assert all(r.repeats == [1] and r.line == "x" for r in found)


def test_copied_documents_go(spark):
    text = "Contents\n\nA line of more than five different words\n\t\nThe end"
    docs = spark.createDataFrame([(1, text, 0), (2, text, 0), (3, "\n", 0)], "doc_id int, text string, n_chars int")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()) == [1, 3]


def test_pairs_do_not_grow_with_the_square_of_a_group(spark, monkeypatch):
    # Near copies of one line, each with rare words of its own.
    base = [f"word{i}" for i in range(60)]
    lines = [" ".join([*base[:i], f"rare{i}a", f"rare{i}b", f"rare{i}c", *base[i + 3 :]]) for i in range(57)]
    compared = []
    real = line_dedup._similar
    monkeypatch.setattr(line_dedup, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or real(pairs, *rest))
    found = without_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")).collect()
    assert sum(r.lines_removed for r in found) == len(lines) - 1
    assert sum(compared) < 5 * len(lines)


def test_no_documents(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id int, text string")).count() == 0
