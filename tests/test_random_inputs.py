"""The report against a brute-force computation on random small tables."""

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohort_stats import COMPAT, CONTIGUOUS, LENIENT, STRICT, band_report
from cohort_stats.plans.report import band_report_yearly
from helpers import close

# Made-up birth-date texts, valid and not, with the year each policy reads from them.
DATES = {
    "1998-12-31": (1998, 1998),
    "1997-6-1": (1997, 1997),
    "1996-01-01": (1996, 1996),
    "1967-1-1": (1967, 1967),
    "1966-1-1": (1966, 1966),
    "1965-12-31": (1965, 1965),
    "1990-2-31": (1990, None),
    "2020-2-29": (2020, 2020),
    "2019-2-29": (2019, None),
    "1980-1-1": (1980, 1980),
    "2030-5-5": (2030, 2030),
    "1980-13-1": (None, None),
    " 1980-1-1": (None, None),
    "unknown": (None, None),
    None: (None, None),
}

people_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 8)), st.sampled_from(list(DATES))),
    max_size=14,
)
fact_rows = st.lists(
    st.tuples(
        st.sampled_from(["salary", "trips"]),
        st.integers(1, 10),
        st.integers(-5, 2_147_483_647),
    ),
    max_size=30,
)


def brute_force(people, facts, year, bands, policy):
    pick = 0 if policy == LENIENT else 1
    members = defaultdict(set)
    for passport, text in people:
        birth = DATES[text][pick]
        if passport is None or birth is None:
            continue
        age = year - birth
        for b in bands:
            if (b.min_age is None or age >= b.min_age) and (b.max_age is None or age <= b.max_age):
                members[b.order].add(passport)
    amounts = defaultdict(list)
    for metric, passport, amount in facts:
        amounts[(metric, passport)].append(amount)
    out = {}
    for metric in ("salary", "trips"):
        for b in bands:
            means = [
                sum(amounts[(metric, p)]) / len(amounts[(metric, p)])
                for p in members[b.order]
                if amounts[(metric, p)]
            ]
            out[(metric, b.order)] = sum(means) / len(means) if means else 0.0
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    people=people_rows,
    facts=fact_rows,
    year=st.integers(2010, 2090),
    bands=st.sampled_from([COMPAT, CONTIGUOUS]),
    policy=st.sampled_from([LENIENT, STRICT]),
)
def test_report_equals_brute_force(spark, people, facts, year, bands, policy):
    people_df = spark.createDataFrame(people, "passport bigint, birth_date string")
    frames = {
        metric: spark.createDataFrame(
            [(i, p, 1, a) for i, (m, p, a) in enumerate(facts) if m == metric],
            "id bigint, passport_number int, month int, amount int",
        )
        for metric in ("salary", "trips")
    }
    got = {(r.metric, r.band_order): r.avg_value for r in band_report(people_df, frames, year, bands, policy).collect()}
    want = brute_force(people, facts, year, bands, policy)
    assert set(got) == set(want)
    for key, value in want.items():
        assert close(got[key], value), key


@pytest.mark.parametrize("first,last", [(2000, 2000), (2015, 2040)])
def test_yearly_equals_brute_force(spark, first, last):
    people = [(1, "1998-12-31"), (2, "1967-1-1"), (2, "1990-2-31"), (3, "2030-5-5"), (4, "1966-1-1")]
    facts = [("salary", 1, 10), ("salary", 2, 20), ("salary", 2, 40), ("trips", 3, 3), ("salary", 4, 7)]
    people_df = spark.createDataFrame(people, "passport bigint, birth_date string")
    frames = {
        m: spark.createDataFrame(
            [(i, p, 1, a) for i, (mm, p, a) in enumerate(facts) if mm == m],
            "id bigint, passport_number int, month int, amount int",
        )
        for m in ("salary", "trips")
    }
    rows = band_report_yearly(people_df, frames, first, last).collect()
    assert len(rows) == (last - first + 1) * 6
    for r in rows:
        want = brute_force(people, facts, r.as_of_year, COMPAT, LENIENT)[(r.metric, r.band_order)]
        assert close(r.avg_value, want)
