"""The age-band report and the tables behind it.

For every metric and age band the report gives the mean, over the distinct
people in the band, of each person's mean amount in that metric. Empty bands
report 0.0 and every (metric, band) pair has a row.

The plan is built for skewed, very large fact tables:

1. Facts of all metrics are scanned once and reduced to one row per person
   (count and sums per metric). Partial aggregation runs before the shuffle,
   so a person owning a third of all facts costs one row per map task.
2. People are reduced to one row per passport with one flag per band.
3. Both sides are hash-partitioned on the passport as BIGINT, so their join
   needs no further exchange; each side holds one row per passport, so the
   join itself cannot skew.
4. A single global aggregation with one average per (metric, band) pair
   finishes the job; its partial results are a handful of doubles per task.

No band row depends on a second pass over the data, so the report is one
action over one scan of each input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_stats.functions.bands import COMPAT, AgeBand, resolve_bands
from cohort_stats.functions.dates import LENIENT, age_in_years, birth_year
from cohort_stats.operators.facts import exact_mean, tag_metrics


def _flag(band: AgeBand) -> str:
    return f"in_band_{band.order}"


def person_band_flags(
    people: DataFrame,
    bands: Sequence[AgeBand],
    as_of_year: int,
    policy: str = LENIENT,
) -> DataFrame:
    """One row per non-null passport in at least one band, with a flag per band.

    A passport whose rows reach two bands has both flags set; repeated rows
    within one band count once.
    """
    years = people.where(F.col("passport").isNotNull()).select(
        "passport", birth_year("birth_date", policy).alias("_birth_year")
    )
    # The birth year is parsed once per row; every band flag reuses it.
    age = age_in_years(F.col("_birth_year"), as_of_year)
    any_band = F.lit(False)
    for b in bands:
        any_band = any_band | F.col(_flag(b))
    return (
        years.select("passport", *[b.contains(age).alias(_flag(b)) for b in bands])
        .groupBy("passport")
        .agg(*[F.bool_or(_flag(b)).alias(_flag(b)) for b in bands])
        .where(any_band)
    )


def band_people(
    people: DataFrame, bands: Sequence[AgeBand], as_of_year: int, policy: str = LENIENT
) -> DataFrame:
    """``passport, band_order, band`` for each band a passport reaches, partitioned by passport."""
    reached = [
        F.when(F.col(_flag(b)), F.struct(F.lit(b.order).cast("int").alias("band_order"), F.lit(b.label).alias("band")))
        for b in bands
    ]
    flags = person_band_flags(people, bands, as_of_year, policy)
    return flags.select("passport", F.inline(F.array_compact(F.array(*reached))))


def person_fact_totals(
    tagged: DataFrame, metrics: Sequence[str], by: Mapping[str, Column] | None = None
) -> DataFrame:
    """One row per passport (BIGINT) with fact count and sums for each metric.

    ``tagged`` holds ``metric, passport_number, amount``; metrics are matched
    by name and numbered in the given order. ``by`` names further columns to
    total apart, such as the month.
    """
    by = by or {}
    aggs: list[Column] = []
    for i, m in enumerate(metrics):
        is_m = F.col("metric") == F.lit(m)
        aggs += [
            F.count(F.when(is_m, F.lit(1))).alias(f"n_{i}"),
            F.try_sum(F.when(is_m, F.col("amount").cast("long"))).alias(f"s_{i}"),
            F.sum(F.when(is_m, F.col("amount").cast("double"))).alias(f"d_{i}"),
        ]
    return (
        tagged.select(
            "metric",
            F.col("passport_number").cast("long").alias("passport"),
            "amount",
            *[value.alias(name) for name, value in by.items()],
        )
        .groupBy("passport", *by)
        .agg(*aggs)
    )


def _mean(i: int) -> Column:
    return exact_mean(F.col(f"s_{i}"), F.col(f"d_{i}"), F.col(f"n_{i}"))


def report_from_totals(
    flags: DataFrame,
    totals: DataFrame,
    metrics: Sequence[str],
    bands: Sequence[AgeBand],
) -> DataFrame:
    """The report from per-person band flags and per-person fact totals."""
    values = flags.join(totals, "passport", "inner").groupBy().agg(*_band_means(metrics, bands))
    return values.select(F.inline(_report_rows(metrics, bands)))


def _band_means(metrics: Sequence[str], bands: Sequence[AgeBand]) -> list[Column]:
    """For every metric and band the mean of its people's means."""
    aggs = []
    for i, _ in enumerate(metrics):
        mean = _mean(i)
        for b in bands:
            member = F.col(_flag(b)) & (F.col(f"n_{i}") > 0)
            aggs.append(F.avg(F.when(member, mean)).alias(f"v_{i}_{b.order}"))
    return aggs


def _report_rows(metrics: Sequence[str], bands: Sequence[AgeBand]) -> Column:
    """The values of :func:`_band_means` as an array of report rows."""
    return F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.lit(b.order).cast("int").alias("band_order"),
                F.lit(b.label).alias("band"),
                F.coalesce(F.col(f"v_{i}_{b.order}"), F.lit(0.0)).alias("avg_value"),
            )
            for i, m in enumerate(metrics)
            for b in bands
        ]
    )


def band_report_by_month(
    people: DataFrame,
    facts: Mapping[str, DataFrame],
    as_of_year: int,
    bands: str | Sequence[AgeBand] = COMPAT,
    policy: str = LENIENT,
) -> DataFrame:
    """The report for each month: ``metric, month, band_order, band, avg_value``.

    Facts of months outside 1 to 12, or of none, are reported together as month
    0. A person counts in the months they have facts in. Facts are reduced to at
    most 13 rows per person before they meet the people.
    """
    bands, metrics = resolve_bands(bands), list(facts)
    month = F.when(F.col("month").between(1, 12), F.col("month")).otherwise(0).cast("int")
    totals = person_fact_totals(tag_metrics(facts), metrics, {"month": month})
    flags = person_band_flags(people, bands, as_of_year, policy)
    values = flags.join(totals, "passport").groupBy("month").agg(*_band_means(metrics, bands))
    months = people.sparkSession.range(13).select(F.col("id").cast("int").alias("month"))
    rows = months.join(values, "month", "left").select("month", F.inline(_report_rows(metrics, bands)))
    return rows.select("metric", "month", "band_order", "band", "avg_value")


def band_report(
    people: DataFrame,
    facts: Mapping[str, DataFrame],
    as_of_year: int,
    bands: str | Sequence[AgeBand] = COMPAT,
    policy: str = LENIENT,
) -> DataFrame:
    """``metric, band_order, band, avg_value`` for every metric and band.

    ``people`` has ``passport BIGINT, birth_date STRING``; ``facts`` maps a
    metric name to its fact collection. A band's people are the distinct
    non-null passports with any row whose age falls in the band; for each of
    them with facts in a metric, the mean of all those facts counts once.
    """
    return band_report_tagged(people, tag_metrics(facts), list(facts), as_of_year, bands, policy)


def band_report_tagged(
    people: DataFrame,
    tagged: DataFrame,
    metrics: Sequence[str],
    as_of_year: int,
    bands: str | Sequence[AgeBand] = COMPAT,
    policy: str = LENIENT,
) -> DataFrame:
    """:func:`band_report` over facts of several metrics in one frame.

    ``tagged`` has a ``metric`` column naming each fact's collection; a
    listed metric without facts reports 0.0 in every band.
    """
    bands = resolve_bands(bands)
    flags = person_band_flags(people, bands, as_of_year, policy)
    totals = person_fact_totals(tagged, list(metrics))
    return report_from_totals(flags, totals, list(metrics), bands)


def band_population(
    people: DataFrame,
    facts: Mapping[str, DataFrame],
    as_of_year: int,
    bands: str | Sequence[AgeBand] = COMPAT,
    policy: str = LENIENT,
) -> DataFrame:
    """How many people and facts stand behind each value of the report.

    ``people_in_band`` counts the band's distinct passports, with or without
    facts; ``people_with_facts`` those with facts in the metric; ``facts``
    their fact rows, each person's facts counted once.
    """
    bands = resolve_bands(bands)
    metrics = list(facts)
    flags = person_band_flags(people, bands, as_of_year, policy)
    totals = person_fact_totals(tag_metrics(facts), metrics)
    joined = flags.join(totals, "passport", "left")
    aggs = [F.count(F.when(F.col(_flag(b)), F.lit(1))).alias(f"p_{b.order}") for b in bands]
    for i, _ in enumerate(metrics):
        for b in bands:
            member = F.col(_flag(b)) & (F.coalesce(F.col(f"n_{i}"), F.lit(0)) > 0)
            aggs += [
                F.count(F.when(member, F.lit(1))).alias(f"w_{i}_{b.order}"),
                F.sum(F.when(member, F.col(f"n_{i}"))).alias(f"f_{i}_{b.order}"),
            ]
    values = joined.groupBy().agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.lit(b.order).cast("int").alias("band_order"),
                F.lit(b.label).alias("band"),
                F.col(f"p_{b.order}").alias("people_in_band"),
                F.col(f"w_{i}_{b.order}").alias("people_with_facts"),
                F.coalesce(F.col(f"f_{i}_{b.order}"), F.lit(0)).cast("long").alias("facts"),
            )
            for i, m in enumerate(metrics)
            for b in bands
        ]
    )
    return values.select(F.inline(rows))


def band_person_means(
    people: DataFrame,
    facts: Mapping[str, DataFrame],
    as_of_year: int,
    bands: str | Sequence[AgeBand] = COMPAT,
    policy: str = LENIENT,
) -> DataFrame:
    """The drill-down behind each report value: one row per metric, band and person.

    Only people with at least one fact in the metric appear; the mean of
    ``mean_amount`` over a (metric, band) equals that band's report value.
    """
    bands = resolve_bands(bands)
    metrics = list(facts)
    flags = person_band_flags(people, bands, as_of_year, policy)
    totals = person_fact_totals(tag_metrics(facts), metrics)
    joined = flags.join(totals, "passport", "inner")
    entries = F.array(
        *[
            F.when(
                F.col(_flag(b)) & (F.col(f"n_{i}") > 0),
                F.struct(
                    F.lit(m).alias("metric"),
                    F.lit(b.order).cast("int").alias("band_order"),
                    F.lit(b.label).alias("band"),
                    F.col("passport").alias("passport"),
                    F.col(f"n_{i}").alias("facts"),
                    _mean(i).alias("mean_amount"),
                ),
            )
            for i, m in enumerate(metrics)
            for b in bands
        ]
    )
    return (
        joined.select(F.explode(entries).alias("e"))
        .where(F.col("e").isNotNull())
        .select("e.*")
    )


def _reaches(band: AgeBand):
    """Predicate on a birth year: its age as of the row's year lies in the band."""

    def reaches(year: Column) -> Column:
        return band.contains(age_in_years(year, F.col("as_of_year")))

    return reaches


def band_report_yearly(
    people: DataFrame,
    facts: Mapping[str, DataFrame],
    first_year: int,
    last_year: int,
    bands: str | Sequence[AgeBand] = COMPAT,
    policy: str = LENIENT,
) -> DataFrame:
    """The report for every as-of year from ``first_year`` to ``last_year``.

    Each person is reduced to the set of birth years their rows carry (at
    most one per four-digit year, usually one), joined once to the fact
    totals, and only then fanned out over the years inside the tasks, so the
    shuffle volume does not grow with the length of the range.
    """
    if first_year > last_year:
        raise ValueError("first_year must not exceed last_year")
    bands = resolve_bands(bands)
    metrics = list(facts)
    spark = people.sparkSession
    years_of_people = (
        people.where(F.col("passport").isNotNull())
        .select("passport", birth_year("birth_date", policy).alias("birth_year"))
        .where(F.col("birth_year").isNotNull())
        .groupBy("passport")
        .agg(F.collect_set("birth_year").alias("birth_years"))
    )
    totals = person_fact_totals(tag_metrics(facts), metrics)
    joined = years_of_people.join(totals, "passport", "inner")
    per_year = joined.select(
        "*", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("as_of_year")
    ).select(
        "as_of_year",
        *[f"{p}_{i}" for i in range(len(metrics)) for p in ("n", "s", "d")],
        *[F.exists("birth_years", _reaches(b)).alias(_flag(b)) for b in bands],
    )
    aggs = []
    for i, _ in enumerate(metrics):
        for b in bands:
            member = F.col(_flag(b)) & (F.col(f"n_{i}") > 0)
            aggs.append(F.avg(F.when(member, _mean(i))).alias(f"v_{i}_{b.order}"))
    values = per_year.groupBy("as_of_year").agg(*aggs)
    years = spark.range(first_year, last_year + 1).select(
        F.col("id").cast("int").alias("as_of_year")
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.lit(b.order).cast("int").alias("band_order"),
                F.lit(b.label).alias("band"),
                F.coalesce(F.col(f"v_{i}_{b.order}"), F.lit(0.0)).alias("avg_value"),
            )
            for i, m in enumerate(metrics)
            for b in bands
        ]
    )
    return years.join(F.broadcast(values), "as_of_year", "left").select(
        "as_of_year", F.inline(rows)
    )
