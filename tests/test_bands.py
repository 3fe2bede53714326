"""Band presets read from a table, and bands that overlap."""

import pytest

from cohort_stats import AgeBand, band_report
from cohort_stats.functions.bands import bands_from_table, resolve_bands


def test_presets_from_table(spark):
    table = spark.createDataFrame(
        [
            ("p", 2, "middle", 21, 50),
            ("p", 1, "young", None, 19),
            ("p", 1, "young", None, 19),
            ("q", 1, "all", None, None),
        ],
        "preset string, band_order int, band string, min_age int, max_age int",
    )
    assert bands_from_table(table, "p") == (AgeBand(1, "young", None, 19), AgeBand(2, "middle", 21, 50))
    with pytest.raises(ValueError):
        bands_from_table(table, "missing")


def test_overlapping_bands_count_a_person_in_each(spark):
    # Made-up people and facts.
    people = spark.createDataFrame([(1, "1980-1-1"), (2, "1990-1-1")], "passport bigint, birth_date string")
    facts = spark.createDataFrame(
        [(1, 1, 1, 10), (2, 2, 1, 30)], "id bigint, passport_number int, month int, amount int"
    )
    bands = (AgeBand(1, "adults", 18, None), AgeBand(2, "thirties", 30, 39), AgeBand(3, "none", 90, 80))
    got = {r.band_order: r.avg_value for r in band_report(people, {"m": facts}, 2017, bands).collect()}
    assert got == {1: 20.0, 2: 10.0, 3: 0.0}


def test_band_lists_are_checked():
    with pytest.raises(ValueError):
        resolve_bands([])
    with pytest.raises(ValueError):
        resolve_bands([AgeBand(1, "a"), AgeBand(1, "b")])
    with pytest.raises(ValueError):
        resolve_bands("unknown")
