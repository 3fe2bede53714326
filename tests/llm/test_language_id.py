import random

from cohort_stats.llm import language_id as li

#: Made-up words of two invented languages.
WORDS = {"aa": ["kato", "rimo", "tako", "mirok"], "bb": ["schelz", "wurgt", "zelch", "grutz"]}


def sentence(language, n, rng):
    return " ".join(rng.choice(WORDS[language]) for _ in range(n)).capitalize() + "."


def test_learns_and_predicts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(lang, rng.randint(1, 60), rng), lang) for i in range(200) for lang in WORDS]
    rows += [(900, None, "aa"), (901, "", "bb"), (902, "12 ?! 7", "aa"), (903, "Kato rimo", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    models = li.learn_languages(docs)
    assert models.languages == ["aa", "bb"]
    found = li.identify_languages(docs, models).collect()
    assert all(r.lang_pred == r.lang and not r.lang_rejected for r in found if r.doc_id < 900)
    assert all(0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: (r.lang_pred, r.score, r.lang_rejected) for r in found if r.doc_id >= 900}
    assert odd[900] == odd[901] == odd[902] == ("und", 0.0, True)
    assert odd[903][0] == "aa"


def test_learns_every_label(spark):
    # Made-up languages, each with letters of its own.
    text = lambda i, n: " ".join(chr(0x4E00 + 5 * i + (n + k) % 5) + chr(0x4E00 + 5 * i + k % 5) for k in range(12))
    docs = spark.createDataFrame([(4 * i + n, text(i, n), f"l{i:03}") for i in range(530) for n in range(4)], "doc_id int, text string, lang string")
    models = li.learn_languages(docs)
    assert len(models.languages) == 530
    assert li.identify_languages(docs, models).where("lang_pred <> lang OR lang_rejected").count() == 0


def test_rejects_what_no_model_expects(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, sentence(lang, 40, rng), lang) for i in range(100) for lang in WORDS], "doc_id int, text string, lang string")
    models = li.learn_languages(docs)
    strange = spark.createDataFrame([(1, "пример текста на другом языке " * 20, "old")], "doc_id int, text string, score string")
    assert li.identify_languages(strange, models).collect()[0].lang_rejected


def test_rejects_despite_wrong_labels(spark):
    rng = random.Random(3)
    rows = [(i, sentence(lang, 40, rng), lang) for i in range(400) for lang in WORDS]
    # Made-up wrong labels, one in a hundred: texts of the other language and of one without a label of its own.
    syllables = [a + b for a in "bdflnpsv" for b in "aeiou"]
    unlearned = lambda: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(40))
    for i in range(50, len(rows), 200):
        rows[i] = (rows[i][0], sentence("bb" if rows[i][2] == "aa" else "aa", 40, rng), rows[i][2])
        rows[i + 101] = (rows[i + 101][0], unlearned(), rows[i + 101][2])
    docs = spark.createDataFrame([(i, *row[1:]) for i, row in enumerate(rows)], "doc_id int, text string, lang string")
    models = li.learn_languages(docs)
    others = spark.createDataFrame([(i, unlearned()) for i in range(50)], "doc_id int, text string")
    assert all(r.lang_rejected for r in li.identify_languages(others, models).collect())
    known = spark.createDataFrame([(i, sentence(lang, 40, rng)) for i in range(50) for lang in WORDS], "doc_id int, text string")
    assert not any(r.lang_rejected for r in li.identify_languages(known, models).collect())


def test_probabilities_add_up():
    import numpy as np

    grams = np.array([[0, 0, 0, 1], [0, 0, 1, 2], [0, 1, 2, 1], [1, 2, 1, 2], [0, 0, 0, 2]], np.uint32)
    model = li.CharacterModel(grams, np.array([5, 4, 3, 2, 1]))
    every = np.array([[1, 2, 1, c] for c in (1, 2)] + [[0, 0, 0, c] for c in (1, 2)], np.uint32)
    p = np.exp(model.log_probabilities(every))
    assert 0.6 < p[:2].sum() <= 1.0001 and 0.6 < p[2:].sum() <= 1.0001 and p[1] > p[0]


def test_no_labelled_rows(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id int, text string, lang string")
    models = li.learn_languages(docs)
    assert li.identify_languages(docs, models).collect()[0].lang_pred == "und"
    assert li.identify_languages(docs.limit(0), models).count() == 0
