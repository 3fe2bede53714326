"""Operations on the people table ``(passport, birth_date)``.

People rows are not unique: a passport may repeat, with the same or another
birth date. Operations here keep that shape unless they say otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_stats.functions.bands import AgeBand
from cohort_stats.functions.dates import (
    LENIENT,
    MISSING,
    UNREADABLE,
    age_in_years,
    birth_date_status,
    birth_year,
)
from cohort_stats.functions.passports import passport_from_text


def with_birth_year(people: DataFrame, policy: str = LENIENT) -> DataFrame:
    """Add ``birth_year`` read from ``birth_date`` under a date policy."""
    return people.withColumn("birth_year", birth_year("birth_date", policy))


def with_age(people: DataFrame, as_of_year: int, policy: str = LENIENT) -> DataFrame:
    """Add ``age``: the as-of year minus the birth year, birthdays ignored."""
    return people.withColumn(
        "age", age_in_years(birth_year("birth_date", policy), as_of_year)
    )


def people_in_band(
    people: DataFrame, band: AgeBand, as_of_year: int, policy: str = LENIENT
) -> DataFrame:
    """People rows whose age as of the year lies in one band, with ``birth_year``.

    Rows are kept as they are, repeats and null passports included.
    """
    year = birth_year("birth_date", policy)
    return (
        people.withColumn("birth_year", year)
        .where(band.contains(age_in_years(F.col("birth_year"), as_of_year)))
    )


def band_memberships(
    people: DataFrame,
    bands: Sequence[AgeBand],
    as_of_year: int,
    policy: str = LENIENT,
) -> DataFrame:
    """One row per distinct ``(passport, band_order)`` reached by any people row."""
    age = age_in_years(birth_year("birth_date", policy), as_of_year)
    entries = F.array(
        *[
            F.when(b.contains(age), F.struct(F.lit(b.order).alias("band_order"), F.lit(b.label).alias("band")))
            for b in bands
        ]
    )
    return (
        people.where(F.col("passport").isNotNull())
        .select("passport", F.explode(entries).alias("entry"))
        .where(F.col("entry").isNotNull())
        .select("passport", "entry.band_order", "entry.band")
        .dropDuplicates()
    )


def distinct_people(people: DataFrame) -> DataFrame:
    """Exact repeated rows removed; nulls equal nulls and text compares exactly."""
    return people.dropDuplicates()


def validate_birth_dates(people: DataFrame) -> DataFrame:
    """Classify each row's birth date and add the year it yields.

    ``status`` is ``missing``, ``valid``, ``rolled_over`` (the form is right
    but the day does not exist) or ``unreadable``; ``birth_year`` is set for
    valid and rolled-over dates.
    """
    return people.select(
        "passport",
        "birth_date",
        birth_date_status("birth_date").alias("status"),
        birth_year("birth_date", LENIENT).alias("birth_year"),
    )


def is_quarantined(status: Column) -> Column:
    """Rows whose birth date cannot be used at all."""
    return status.isin(MISSING, UNREADABLE)


def conflicting_birth_years(people: DataFrame, policy: str = LENIENT) -> DataFrame:
    """Passports whose rows carry two or more distinct birth years.

    ``citizen_rows`` counts every row of the passport, including rows whose
    date is null or unreadable; ``birth_years`` lists the distinct years in
    ascending order. The list is bounded: a year has four digits.
    """
    return (
        people.where(F.col("passport").isNotNull())
        .groupBy("passport")
        .agg(
            F.count(F.lit(1)).alias("citizen_rows"),
            F.array_sort(F.collect_set(birth_year("birth_date", policy))).alias(
                "birth_years"
            ),
        )
        .where(F.size("birth_years") >= 2)
    )


def people_from_text(people_text: DataFrame) -> DataFrame:
    """Typed people from text: passports read as numbers, flagged when unreadable.

    Keeps the original text as ``passport_text``; ``passport_ok`` is true
    exactly when the passport could be read.
    """
    passport = passport_from_text("passport")
    return people_text.select(
        F.col("passport").alias("passport_text"),
        passport.alias("passport"),
        F.col("birth_date"),
        passport.isNotNull().alias("passport_ok"),
    )


def typed_people(people_text: DataFrame) -> DataFrame:
    """People from text with unreadable passports dropped, ready for the report."""
    return (
        people_from_text(people_text)
        .where(F.col("passport_ok"))
        .select("passport", "birth_date")
    )


def differing_people(people: DataFrame, text_people: DataFrame, policy: str = LENIENT) -> DataFrame:
    """Passports that two deliveries of people do not describe alike, with the birth years of both.

    ``people`` has passports as numbers, ``text_people`` as text; rows without
    a passport number are ignored. ``difference`` is ``only_json`` for people
    that the text delivery lacks, ``only_csv`` for those that the other one
    lacks, and ``birth_year`` if the distinct birth years differ. A passport
    has at most one year for every four digits, so its list stays short.
    """

    def years(rows: DataFrame, passport: Column, name: str) -> DataFrame:
        read = rows.select(passport.alias("passport"), birth_year("birth_date", policy).alias("_year"))
        found = F.sort_array(F.collect_set("_year")).alias(name)
        return read.where(F.col("passport").isNotNull()).groupBy("passport").agg(found)

    # Both sides are grouped by passport already, so the join moves nothing.
    both = years(people, F.col("passport"), "json_years").join(
        years(text_people, passport_from_text("passport"), "csv_years"), "passport", "full"
    )
    difference = (
        F.when(F.col("csv_years").isNull(), F.lit("only_json"))
        .when(F.col("json_years").isNull(), F.lit("only_csv"))
        .when(F.col("json_years") != F.col("csv_years"), F.lit("birth_year"))
    )
    none = F.array().cast("array<int>")
    return both.select(
        "passport", difference.alias("difference"), *[F.coalesce(c, none).alias(c) for c in ("json_years", "csv_years")]
    ).where(F.col("difference").isNotNull())
