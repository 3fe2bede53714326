"""Order statistics, groups with ties, version histories and deliveries compared, on small tables."""

import random

import pytest
from pyspark.sql import functions as F

from cohort_stats.operators.changes import changed_records, version_history
from cohort_stats.operators.order_statistics import values_at_shares
from cohort_stats.operators.people import differing_people
from cohort_stats.plans.distribution import band_quartiles, means_by_group
from helpers import rows_of
from test_plans import plan_text

FACTS = "id bigint, passport_number int, month int, amount int"
PERCENTS = [1, 25, 50, 75, 100]


@pytest.mark.parametrize("bins", [2, 4096])
def test_order_statistics_equal_sorting(spark, bins):
    draw = random.Random(5)
    groups = {
        "one": [3.5],
        "ties": [2.0] * 50 + [1.0] * 49 + [None],
        "wide": [draw.choice([-1, 1]) * 10.0 ** draw.randint(-5, 9) * draw.random() for _ in range(400)],
        "close": [1.0 + draw.randint(0, 60) * 2.0**-52 for _ in range(101)],
        None: [0.0, -7.0, 2147483647.0],
        "nothing": [None],
    }
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    found = {r.g: (r.n, r["at"]) for r in values_at_shares(rows, ["g"], "v", PERCENTS, bins).collect()}
    assert set(found) == set(groups) - {"nothing"}
    for g, (n, at) in found.items():
        ordered = sorted(v for v in groups[g] if v is not None)
        assert n == len(ordered)
        assert at == [next(v for v in ordered if 100 * sum(w <= v for w in ordered) >= p * n) for p in PERCENTS]


def test_quartiles_of_four_people(spark):
    people = spark.createDataFrame([(i, "1980-1-1") for i in range(1, 5)] + [(9, "2000-1-1")], "passport bigint, birth_date string")
    # Person i has a mean of 10 * i.
    facts = spark.createDataFrame([(2 * i + k, i, 1, 10 * i + (5 if k else -5)) for i in range(1, 5) for k in (0, 1)], FACTS)
    found = rows_of(band_quartiles(people, {"salary": facts}, 2017))
    assert found == [
        ("salary", 1, "under_twenty", 0, 0.0, 0.0, 0.0),
        ("salary", 2, "twenty_2_fifty", 4, 10.0, 20.0, 30.0),
        ("salary", 3, "over_fifty", 0, 0.0, 0.0, 0.0),
    ]


def test_equal_means_share_a_group(spark):
    salaries = {1: 10, 2: 20, 3: 20, 4: 20, 5: 30, 6: 40, 7: 50}
    people = spark.createDataFrame([(p, "1980-1-1") for p in salaries] + [(1, "1950-1-1")], "passport bigint, birth_date string")
    salary = spark.createDataFrame([(p, p, 1, s) for p, s in salaries.items()], FACTS)
    trips = spark.createDataFrame([(p, p, 1, p) for p in salaries if p != 7], FACTS)
    # Of the six people with both, k = 0, 1, 1, 1, 4 and 5 are below; 1 + floor(5k / 6) is 1, 1, 1, 1, 4 and 5.
    assert rows_of(means_by_group(people, salary, trips, 2017)) == [
        (2, "twenty_2_fifty", 1, 4, 17.5, 2.5),
        (2, "twenty_2_fifty", 4, 1, 30.0, 5.0),
        (2, "twenty_2_fifty", 5, 1, 40.0, 6.0),
        (3, "over_fifty", 1, 1, 10.0, 1.0),
    ]


def test_no_window_or_sort_over_a_whole_band(spark, data_root):
    from cohort_stats.jobs import distributions

    for job in (distributions.age_band_quartiles, distributions.trips_by_salary_group):
        assert "Window" not in plan_text(job(spark, f"{data_root}/sf0.001", 2017))


@pytest.mark.parametrize("stretch", [1, 3, 10**6])
def test_versions_across_stretches(spark, stretch):
    base = spark.createDataFrame([("salary", 1, 1, 1, 100), ("salary", 2, 2, 2, 200)], "metric string, id bigint, passport_number int, month int, amount int")
    seqs = [9, -4, 2, 3, 5, 5, 14]
    changes = spark.createDataFrame(
        [("salary", 1, 1, 1, s, s) for s in seqs] + [("trips", 1, 1, 1, 7, 8)],
        "metric string, id bigint, passport_number int, month int, amount int, seq bigint",
    )
    touched = changed_records(base, changes.groupBy("metric", "id").agg(F.min("seq").alias("first_seq")))
    found = version_history(base, changes, touched, stretch)
    hot = sorted((r.version, r.amount, r.from_seq, r.to_seq) for r in found.where("metric = 'salary' AND id = 1").collect())
    order = sorted(set(seqs))
    assert hot[0] == (1, 100, None, -4)
    assert hot[1:] == [(i + 2, s, s, (order + [None])[i + 1]) for i, s in enumerate(order)]
    rest = found.where("metric = 'trips' OR id = 2").orderBy("metric").collect()
    assert [tuple(r) for r in rest] == [("salary", 2, 1, 2, 2, 200, None, None), ("trips", 1, 1, 1, 1, 7, 8, None)]


def test_deliveries_compared_with_one_exchange_each(spark):
    # Made-up people; 5 is described alike.
    a = [(1, "1980-1-1"), (2, "1990-2-31"), (2, "bad"), (3, "2001-1-1"), (3, "1999-1-1"), (5, "1970-1-1"), (None, "1970-1-1")]
    b = [("02 ", "1991-1-1"), ("4", None), ("3", "1999-1-1"), ("5", "1970-12-1"), ("\t+5", "bad"), ("5.0", "1971-1-1"), (None, None)]
    people = spark.createDataFrame(a, "passport bigint, birth_date string")
    text = spark.createDataFrame(b, "passport string, birth_date string")
    found = differing_people(people, text)
    assert plan_text(found).count("Arguments: hashpartitioning") == 2
    assert rows_of(found) == [
        (1, "only_json", [1980], []),
        (2, "birth_year", [1990], [1991]),
        (3, "birth_year", [1999, 2001], [1999]),
        (4, "only_csv", [], []),
    ]
