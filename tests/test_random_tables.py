"""Change-log merges and lookups against brute-force computations on random tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohort_stats.operators.changes import latest_changes, upsert

BASE = "metric string, id bigint, passport_number int, month int, amount int"
CHANGES = "metric string, id bigint, passport_number int, month int, amount int, seq bigint"

base_rows = st.dictionaries(
    st.tuples(st.sampled_from(["salary", "trips"]), st.integers(1, 8)),
    st.tuples(st.integers(1, 5), st.integers(1, 12), st.integers(-10, 10_000)),
    max_size=10,
)
# Each change gets a distinct seq; deliveries may repeat it and arrive in any order.
change_rows = st.lists(
    st.tuples(
        st.sampled_from(["salary", "trips"]),
        st.integers(1, 10),
        st.tuples(st.integers(1, 5), st.integers(0, 13), st.integers(-10, 10_000)),
    ),
    max_size=14,
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(base=base_rows, changes=change_rows, repeats=st.lists(st.integers(0, 13), max_size=5), data=st.data())
def test_upsert_equals_brute_force(spark, base, changes, repeats, data):
    delivered = [(m, i, *rec, seq) for seq, (m, i, rec) in enumerate(changes)]
    delivered += [delivered[r] for r in repeats if r < len(delivered)]
    delivered = data.draw(st.permutations(delivered))
    expected = {k: v for k, v in base.items()}
    best = {}
    for m, i, p, mo, a, seq in delivered:
        if (m, i) not in best or seq > best[(m, i)][0]:
            best[(m, i)] = (seq, (p, mo, a))
    for key, (_, rec) in best.items():
        expected[key] = rec
    base_df = spark.createDataFrame([(m, i, *v) for (m, i), v in base.items()], BASE)
    changes_df = spark.createDataFrame(delivered, CHANGES)
    merged = upsert(base_df, changes_df).collect()
    assert sorted(tuple(r) for r in merged) == sorted((m, i, *v) for (m, i), v in expected.items())
    latest = {(r.metric, r.id): (r.seq, r.changes) for r in latest_changes(changes_df).collect()}
    counts = {}
    for m, i, *_rest, seq in delivered:
        counts.setdefault((m, i), set()).add(seq)
    assert latest == {k: (best[k][0], len(counts[k])) for k in best}
