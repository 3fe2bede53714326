import pytest
from pyspark.sql import functions as F

from cohort_stats.functions.dates import (
    LENIENT,
    STRICT,
    age_in_years,
    birth_date_status,
    birth_year,
)
from cohort_stats.functions.passports import passport_from_text

# Made-up birth-date texts with the year each policy reads from them and the status.
CASES = [
    ("1980-1-1", 1980, 1980, "valid"),
    ("1980-01-01", 1980, 1980, "valid"),
    ("1991-9-31", 1991, None, "rolled_over"),
    ("2019-2-29", 2019, None, "rolled_over"),
    ("2020-2-29", 2020, 2020, "valid"),
    ("1900-2-29", 1900, None, "rolled_over"),
    ("2000-2-29", 2000, 2000, "valid"),
    ("1980-2-30", 1980, None, "rolled_over"),
    ("1980-12-31", 1980, 1980, "valid"),
    ("1980-13-1", None, None, "unreadable"),
    ("1980-0-1", None, None, "unreadable"),
    ("1980-1-0", None, None, "unreadable"),
    ("1980-1-32", None, None, "unreadable"),
    ("1980-001-1", None, None, "unreadable"),
    ("19801-1-1", None, None, "unreadable"),
    ("01980-1-1", None, None, "unreadable"),
    (" 1980-1-1", None, None, "unreadable"),
    ("1980-1-1 ", None, None, "unreadable"),
    ("1980-1-1\n", None, None, "unreadable"),
    ("\t1980-1-1", None, None, "unreadable"),
    ("1980-1-1 00:00:00", None, None, "unreadable"),
    ("1980/1/1", None, None, "unreadable"),
    ("31.12.1980", None, None, "unreadable"),
    ("19801231", None, None, "unreadable"),
    ("１９８０-1-1", None, None, "unreadable"),
    ("1980--1-1", None, None, "unreadable"),
    ("unknown", None, None, "unreadable"),
    ("", None, None, "unreadable"),
    ("2031-5-5", 2031, 2031, "valid"),
    (None, None, None, "missing"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "birth_date string")
    out = df.select(
        "birth_date",
        birth_year("birth_date", LENIENT).alias("lenient"),
        birth_year("birth_date", STRICT).alias("strict"),
        birth_date_status("birth_date").alias("status"),
    ).collect()
    return {r.birth_date: r for r in out}


@pytest.mark.parametrize("text,lenient,strict,status", CASES)
def test_birth_year_policies(parsed, text, lenient, strict, status):
    row = parsed[text]
    assert row.lenient == lenient
    assert row.strict == strict
    assert row.status == status


def test_long_text_has_no_year(spark):
    df = spark.createDataFrame([("1980-1-1" + "x" * 500,)], "birth_date string")
    assert df.select(birth_year("birth_date")).first()[0] is None


def test_unknown_policy_is_rejected():
    with pytest.raises(ValueError):
        birth_year("birth_date", "rollover-ish")


def test_age_ignores_birthdays_and_goes_negative(spark):
    df = spark.createDataFrame([(1998,), (2020,), (None,)], "y int")
    ages = [r[0] for r in df.select(age_in_years(F.col("y"), 2017)).collect()]
    assert ages == [19, -3, None]


# Made-up passport texts and the number each denotes, or None when unreadable.
PASSPORTS = [
    ("123", 123),
    (" 123", 123),
    ("123\t", 123),
    ("\t 0123 \t", 123),
    ("+42", 42),
    ("-7", -7),
    ("000000000000000000000009", 9),
    ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None),
    ("12345678901234567890", None),
    ("123.0", None),
    ("P123", None),
    ("123a", None),
    ("1 2", None),
    ("-", None),
    ("", None),
    ("unknown", None),
    ("１２３", None),
    ("123\n", None),
    (None, None),
]


def test_passport_from_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in PASSPORTS], "passport string")
    got = [r[0] for r in df.select(passport_from_text("passport")).collect()]
    assert got == [v for _, v in PASSPORTS]
