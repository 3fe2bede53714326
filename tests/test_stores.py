"""Keyed tables: bulk write, lookups, predicates, refresh and upsert."""

import pytest

from cohort_stats.operators import changes as changes_module
from cohort_stats.operators.changes import latest_changes, upsert


def test_upsert_applies_latest_change_and_is_repeatable(spark):
    base = spark.createDataFrame(
        [("salary", 1, 10, 1, 100), ("salary", 2, 20, 2, 200), ("trips", 2, 20, 2, 1)],
        "metric string, id bigint, passport_number int, month int, amount int",
    )
    changes = spark.createDataFrame(
        [
            ("salary", 2, 20, 3, 300, 5),
            ("salary", 2, 20, 4, 400, 9),
            ("salary", 2, 20, 4, 400, 9),
            ("salary", 2, 20, 5, 500, 7),
            ("salary", 3, 30, 1, 50, 6),
        ],
        "metric string, id bigint, passport_number int, month int, amount int, seq bigint",
    )
    merged = upsert(base, changes)
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [
        ("salary", 1, 10, 1, 100),
        ("salary", 2, 20, 4, 400),
        ("salary", 3, 30, 1, 50),
        ("trips", 2, 20, 2, 1),
    ]
    again = sorted(tuple(r) for r in upsert(merged, changes).collect())
    assert again == got
    latest = {(r.metric, r.id): (r.seq, r.changes) for r in latest_changes(changes).collect()}
    assert latest == {("salary", 2): (9, 3), ("salary", 3): (6, 1)}


@pytest.mark.parametrize("most", [0, 100])
def test_upsert_never_sorts_the_base(spark, monkeypatch, most):
    monkeypatch.setattr(changes_module, "MOST_BROADCAST_KEYS", most)
    monkeypatch.setattr(changes_module, "TASK_ROWS", 4)
    schema = "metric string, id bigint, passport_number int, month int, amount int"
    base = spark.createDataFrame([("salary", i, i, 1, 100) for i in [*range(20), 3, 5]], schema)
    latest = spark.createDataFrame([("salary", i, i, 2, 200) for i in (3, 19, 40)] + [("trips", 5, 5, 2, 1)], schema)
    merged = upsert(base, latest=latest)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and ("ShuffledHashJoin" in plan) == (most == 0)
    wanted = [("salary", i, i, 1, 100) for i in [*range(20), 5] if i not in (3, 19)] + [tuple(r) for r in latest.collect()]
    assert sorted(map(tuple, merged.collect())) == sorted(wanted)
