"""What moved the report, which facts decide it and which it left out, on small tables with known answers."""

import pytest

from cohort_stats.operators import changes
from cohort_stats.plans.explanation import band_differences, decisive_facts, fact_accounting, report_change
from helpers import close, rows_of

FACTS = "id bigint, passport_number int, month int, amount int"
PEOPLE = "passport bigint, birth_date string"


def people_of(spark, *dates):
    """People numbered from 1 with the given birth dates."""
    return spark.createDataFrame(list(enumerate(dates, 1)), PEOPLE)


def test_differences_need_two_people(spark):
    people = people_of(spark, "2000-1-1", "2000-1-1", "1980-1-1", "1980-1-1", "1950-1-1")
    salary = spark.createDataFrame([(i, i, 1, a) for i, a in enumerate([10, 14, 30, 38, 99], 1)], FACTS)
    rows = {(r.younger_band, r.older_band): r for r in band_differences(people, {"salary": salary}, 2017).collect()}
    # Means 12 and 34; variances 8 and 32 over two people each.
    first = rows.pop(("under_twenty", "twenty_2_fifty"))
    error = 20**0.5
    assert first.difference == 22.0 and close(first.standard_error, error)
    assert close(first.low, 22 - 1.96 * error) and close(first.high, 22 + 1.96 * error)
    assert len(rows) == 2 and all(tuple(r)[3:] == (None,) * 4 for r in rows.values())


def test_change_of_people_and_of_amounts(spark):
    people = people_of(spark, "1980-1-1", "1980-1-1", "1980-1-1", "1980-1-1")
    salary = spark.createDataFrame([(1, 1, 1, 10), (2, 1, 2, 30), (3, 2, 1, 50), (4, 3, 1, 70)], FACTS)
    # Record 2 has a new amount, record 3 moves from person 2 to person 4, record 9 is new.
    latest = spark.createDataFrame(
        [("salary", 2, 1, 2, 50), ("salary", 3, 4, 1, 50), ("salary", 9, 3, 2, 90), ("unknown", 1, 1, 1, 1)],
        "metric string, id bigint, passport_number int, month int, amount int",
    )
    found = rows_of(report_change(people, {"salary": salary}, latest, 2017))
    assert found[1] == ("salary", 2, "twenty_2_fifty", 140 / 3, 160 / 3, 2, 1, 1, 45.0, 55.0)
    assert found[0] == ("salary", 1, "under_twenty", 0.0, 0.0, 0, 0, 0, 0.0, 0.0)


def test_change_over_many_changes(spark, monkeypatch):
    people = people_of(spark, *["1980-1-1"] * 12)
    salary = spark.createDataFrame([(i, i, 1, 10 * i) for i in range(1, 13)], FACTS)
    latest = spark.createDataFrame([("salary", i, i, 1, 5) for i in range(1, 7)], f"metric string, {FACTS}")
    few = rows_of(report_change(people, {"salary": salary}, latest, 2017))
    monkeypatch.setattr(changes, "MOST_BROADCAST_KEYS", 0)
    monkeypatch.setattr(changes, "TASK_ROWS", 4)
    many = report_change(people, {"salary": salary}, latest, 2017)
    # Records meet their changes in a hash join, dealt out over 18 // 4 + 1 tasks.
    plan = many._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and ", 5), REPARTITION_BY_NUM" in plan
    assert rows_of(many) == few and few[1][3:8] == (65.0, 50.0, 12, 0, 0)


def test_every_fact_is_accounted_for_once(spark):
    rows = [(1, "1980-1-1"), (1, "1980-1-1"), (2, "1980-1-1"), (2, "1950-1-1"), (3, "1997-1-1"), (3, None), (4, "soon"), (None, "1980-1-1")]
    salary = spark.createDataFrame([(i, p, 1, 2**31 - 1) for i, p in enumerate([1, 1, 2, 3, 4, 5, 5, 5])], FACTS)
    found = rows_of(fact_accounting(spark.createDataFrame(rows, PEOPLE), {"salary": salary, "trips": salary.limit(0)}, 2017))
    counts = {"one_band": (1, 2), "several_bands": (1, 1), "gap_age": (1, 1), "no_birth_year": (1, 1), "no_person": (1, 3)}
    want = [("salary", o, n, f, f * (2**31 - 1)) for o, (n, f) in counts.items()] + [("trips", o, 0, 0, 0) for o in counts]
    assert found == sorted(want)


def test_decisive_facts_equal_leaving_each_out(spark):
    amounts = {1: [10, 10, 40], 2: [20, 20], 3: [25], 4: [0, 60], 5: [7]}
    people = people_of(spark, *["1980-1-1"] * 4, "1950-1-1")
    facts = [(10 * p + i, p, i, a) for p, values in amounts.items() for i, a in enumerate(values)]

    def value(without):
        kept = {p: [a for i, q, _, a in facts if q == p and i != without] for p in range(1, 5)}
        means = [sum(v) / len(v) for v in kept.values() if v]
        return sum(means) / len(means)

    found = {r.id: r for r in decisive_facts(people, {"salary": spark.createDataFrame(facts, FACTS)}, 2017, 0.05).collect()}
    # The only person of the oldest band has one fact: nobody is left without it.
    alone = found.pop(50)
    assert (alone.band, alone.avg_value, alone.value_without) == ("over_fifty", 7.0, 0.0)
    whole = value(None)
    moved = {i: value(i) for i, p, _, _ in facts if p < 5}
    assert set(found) == {i for i, v in moved.items() if abs(v - whole) > 0.05 * whole}
    assert 0 < len(found) < len(moved)
    assert all(close(r.value_without, moved[i]) and close(r.avg_value, whole) for i, r in found.items())


def test_share_must_be_positive(spark):
    with pytest.raises(ValueError):
        decisive_facts(people_of(spark, "1980-1-1"), {"salary": spark.createDataFrame([], FACTS)}, 2017, 0)
