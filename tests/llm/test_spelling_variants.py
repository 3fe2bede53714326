import random
from collections import Counter

from cohort_stats.llm import spelling_variants as sv


def one_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, least_letters=5, least_count=3, ratio=2):
    """Forms and roots from all pairs of words."""
    words = {w: n for w, n in counts.items() if w is not None and len(w) >= least_letters and n >= least_count}
    near = {w: [x for x in words if one_apart(w, x)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        if best is not None and words[best] >= ratio * words[w]:
            form[w] = best
    out = {}
    for w in words:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, words[w], len(near[w]), words.get(form.get(w)))
    return out


def found(spark, rows, **kwargs):
    frame = spark.createDataFrame(rows, "word string, n bigint, form string")
    result = sv.spelling_variants(frame, **kwargs).collect()
    assert len({r.word for r in result}) == len(result)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in result}


def random_words(seed, letters, count):
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(count)}
    for w in sorted(words)[: count // 2]:
        at = rng.randrange(len(w))
        words.add(w[:at] + rng.choice(["", rng.choice(letters), rng.choice(letters) + w[at]]) + w[at + 1 :])
    return {w: rng.choice([1, 3, 3, 4, 6, 8, 12, 40, 200]) for w in words}


def test_equals_all_pairs(spark):
    counts = random_words(1, "abé", 700) | {"x" * 300: 9, "x" * 301: 18, "x" * 302: 36, "word😀s": 5, "word😁s": 50}
    assert found(spark, [(w, n, "clash") for w, n in counts.items()]) == expected(counts)


def test_halves_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(sv, "PART_LETTERS", 300)
    counts = random_words(2, "ab", 400)
    assert found(spark, [(w, n, None) for w, n in counts.items()]) == expected(counts)


def test_repeated_null_and_no_words(spark):
    rows = [("colour", 2, None), ("colour", 1, None), ("color", 6, None), (None, 50, None), ("", 50, None), ("colours", None, None)]
    assert found(spark, rows) == {"colour": ("color", "color", 3, 1, 6), "color": (None, "color", 6, 1, None)}
    assert found(spark, []) == {}


def test_counts_words_of_whole_texts(spark):
    texts = ["Été ÉTÉ été, don't", None, "", "ete1ete łódź ×÷", "word " * 500, "𝒳ete"]
    counts = {r.word: r.n for r in sv.count_words(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert counts == Counter({"Été": 1, "ÉtÉ": 1, "été": 1, "don": 1, "t": 1, "ete": 3, "ód": 1, "×÷": 1, "word": 500})
