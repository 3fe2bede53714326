"""The report on small hand-built tables with known answers."""

import pytest
from pyspark.sql import functions as F

from cohort_stats import COMPAT, CONTIGUOUS, LENIENT, STRICT, band_report
from cohort_stats.plans.report import (
    band_person_means,
    band_population,
    band_report_by_month,
    band_report_yearly,
)
from cohort_stats.plans.shapes import report_as_lines
from helpers import close

# Birth years of 36 made-up people, passports 1 to 36.
GOLDEN_YEARS = [
    1970, 1998, 1985, 1992, 1994, 1951, 1996, 1954, 1996, 1985, 1961, 1971,
    1998, 1991, 1953, 1994, 1959, 1986, 1982, 1957, 1978, 1959, 1993, 1980,
    1953, 1963, 1994, 1959, 1986, 1982, 1957, 1978, 1959, 1993, 1980, 1953,
]


def _values(report):
    return {(r.metric, r.band_order): r.avg_value for r in report.collect()}


# Made-up people, one row each; the listed amounts are that passport's facts.
EDGE_PEOPLE = [
    (1, "1998-12-31"),
    (2, "2020-1-1"),
    (3, "1997-6-1"),
    (4, "1996-1-1"),
    (4, "1995-1-1"),
    (5, "1967-1-1"),
    (6, "1966-1-1"),
    (7, "1965-12-31"),
    (8, "1990-2-31"),
    (9, "1980-1-1"),
    (9, "1950-1-1"),
    (10, "1980-1-1"),
    (11, None),
    (12, "1980-13-1"),
    (None, "1980-1-1"),
]
EDGE_AMOUNTS = {
    1: [100, 100, 100],
    2: [500],
    3: [1000],
    4: [10],
    5: [20],
    6: [2000],
    7: [40],
    8: [60],
    9: [70],
    11: [9000],
    12: [9000],
    99: [9000],
}


@pytest.fixture(scope="module")
def edge(spark):
    people = spark.createDataFrame(EDGE_PEOPLE, "passport bigint, birth_date string")
    rows, next_id = [], 0
    for passport, amounts in EDGE_AMOUNTS.items():
        for amount in amounts:
            rows.append((next_id, passport, 1 + next_id % 12, amount))
            next_id += 1
    facts = spark.createDataFrame(
        rows, "id bigint, passport_number int, month int, amount int"
    )
    empty = facts.where(F.lit(False))
    return people, {"salary": facts, "trips": empty}


@pytest.mark.parametrize(
    "bands,policy,expected",
    [
        (COMPAT, LENIENT, (300.0, 40.0, 55.0)),
        (COMPAT, STRICT, (300.0, 100 / 3, 55.0)),
        (CONTIGUOUS, LENIENT, (300.0, 232.0, 2110 / 3)),
    ],
)
def test_edge_rules(edge, bands, policy, expected):
    people, facts = edge
    values = _values(band_report(people, facts, 2017, bands, policy))
    for order, want in enumerate(expected, start=1):
        assert close(values[("salary", order)], want)
        # A metric without facts reports every band, as zero.
        assert values[("trips", order)] == 0.0


def test_edge_drilldown_means_equal_report(edge):
    people, facts = edge
    drill = band_person_means(people, facts, 2017)
    means = {
        (r.metric, r.band_order): r.v
        for r in drill.groupBy("metric", "band_order").agg(F.avg("mean_amount").alias("v")).collect()
    }
    report = _values(band_report(people, facts, 2017))
    for key, value in means.items():
        assert close(value, report[key])
    by_person = {(r.band_order, r.passport): (r.facts, r.mean_amount) for r in drill.collect()}
    assert by_person[(1, 1)] == (3, 100.0)
    assert (2, 9) in by_person and (3, 9) in by_person
    assert not any(p == 10 for _, p in by_person)


def test_lines_never_use_exponents(spark):
    report = spark.createDataFrame(
        [("salary", 1, "under_twenty", 12345678.5), ("salary", 2, "x", 1.0e-5)],
        "metric string, band_order int, band string, avg_value double",
    )
    lines = [r.line for r in report_as_lines(report, ["salary"], [1, 2]).orderBy("line_no").collect()]
    assert lines[0] == "under_twenty,12345678.5"
    assert "E" not in lines[1] and close(float(lines[1].split(",")[1]), 1.0e-5)


def test_report_by_month(spark):
    people = spark.createDataFrame(
        [(1, "2000-1-1"), (2, "2000-1-1"), (2, "2000-1-1"), (3, None)], "passport long, birth_date string"
    )
    schema = "id long, passport_number int, month int, amount int"
    salary = spark.createDataFrame(
        [(1, 1, 1, 100), (2, 1, 1, 300), (3, 2, 1, 400), (4, 2, 12, 50), (5, 3, 1, 9), (6, 1, 13, 10), (7, 1, -1, 30)],
        schema,
    )
    rows = band_report_by_month(people, {"salary": salary, "trips": spark.createDataFrame([], schema)}, 2030).collect()
    assert len(rows) == 78
    values = {(r.metric, r.month, r.band): r.avg_value for r in rows if r.avg_value}
    middle = "twenty_2_fifty"
    assert values == {("salary", 1, middle): 300.0, ("salary", 12, middle): 50.0, ("salary", 0, middle): 20.0}
