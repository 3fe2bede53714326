"""What stands behind the report: whether its bands differ, what moved it and which facts it used.

Facts are reduced to one row per person before they meet the people, with a
map-side combine, so a person holding a third of all facts costs one row per
task. Every table but the list of decisive facts has a few rows at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_stats.functions.bands import COMPAT, AgeBand, resolve_bands
from cohort_stats.functions.dates import LENIENT, age_in_years, birth_year
from cohort_stats.operators.changes import KEY, match_changes
from cohort_stats.operators.facts import exact_mean, tag_metrics
from cohort_stats.plans.report import band_people, band_person_means
from cohort_stats.session import written

#: Standard errors on either side of a difference that hold its true value 95 times in 100.
MARGIN = 1.96

#: What can become of a fact in the report.
OUTCOMES = ("one_band", "several_bands", "gap_age", "no_birth_year", "no_person")


def band_differences(
    people: DataFrame,
    facts: Mapping[str, DataFrame],
    as_of_year: int,
    bands: str | Sequence[AgeBand] = COMPAT,
    policy: str = LENIENT,
) -> DataFrame:
    """Each pair of bands with the difference of their values and its margin of error.

    ``difference`` is the value of the band with the higher order minus that
    of the other. If ``low`` and ``high`` lie on the same side of zero, chance
    alone hardly explains it. Bands of fewer than two people have no spread,
    so their pairs hold nulls.
    """
    bands = sorted(resolve_bands(bands), key=lambda b: b.order)
    means = band_person_means(people, facts, as_of_year, bands, policy)
    spread = means.groupBy("metric", "band_order").agg(
        F.avg("mean_amount").alias("value"),
        (F.var_samp("mean_amount") / F.count(F.lit(1))).alias("error"),
        F.count(F.lit(1)).alias("people"),
    ).where("people > 1")
    pairs = people.sparkSession.createDataFrame(
        [(m, a.order, a.label, b.order, b.label) for m in facts for a, b in combinations(bands, 2)],
        "metric string, younger int, younger_band string, older int, older_band string",
    )
    for side in ("younger", "older"):
        found = spread.select(
            "metric", F.col("band_order").alias(side), F.col("value").alias(f"{side}_value"), F.col("error").alias(f"{side}_error")
        )
        pairs = pairs.join(F.broadcast(found), ["metric", side], "left")
    difference = F.col("older_value") - F.col("younger_value")
    error = F.sqrt(F.col("younger_error") + F.col("older_error"))
    return pairs.select(
        "metric",
        "younger_band",
        "older_band",
        difference.alias("difference"),
        F.when(difference.isNotNull(), error).alias("standard_error"),
        (difference - MARGIN * error).alias("low"),
        (difference + MARGIN * error).alias("high"),
    )


def _person_rows(tagged: DataFrame, metrics: Sequence[str], values: Callable[[Column], list[Column]]) -> DataFrame:
    """One row per passport and metric with aggregates over the facts that a condition selects."""
    rows = [F.struct(F.lit(m).alias("metric"), *values(F.col("metric") == m)) for m in metrics]
    key = F.col("passport_number").cast("long").alias("passport")
    return tagged.groupBy(key).agg(F.array(*rows).alias("_rows")).select("passport", F.inline("_rows"))


def _mean_of(selected: Column) -> Column:
    """Mean amount of the selected facts; null when there are none."""
    amount = F.when(selected, F.col("amount"))
    return exact_mean(F.try_sum(amount.cast("long")), F.sum(amount.cast("double")), F.count(amount))


def _cells(people: DataFrame, metrics: Sequence[str], bands: Sequence[AgeBand]) -> DataFrame:
    return people.sparkSession.createDataFrame(
        [(m, b.order, b.label) for m in metrics for b in bands], "metric string, band_order int, band string"
    )


def report_change(
    people: DataFrame,
    facts: Mapping[str, DataFrame],
    latest: DataFrame,
    as_of_year: int,
    bands: str | Sequence[AgeBand] = COMPAT,
    policy: str = LENIENT,
) -> DataFrame:
    """Every value of the report before and after a change log, and the people behind the move.

    ``latest`` holds the latest change of each ``(metric, id)``. People have
    joined or gone if they have facts only after or only before the changes;
    ``stayed_old`` and ``stayed_new`` are the values over those who have both.
    Old and new totals come from one pass over the facts.
    """
    bands, metrics = resolve_bands(bands), list(facts)
    columns = ["metric", "passport_number", "amount"]
    replaced = latest.select(*KEY, F.lit(True).alias("_replaced"))
    before = match_changes(tag_metrics(facts), replaced, KEY, "left").select(
        *columns, F.lit(True).alias("_old"), F.col("_replaced").isNull().alias("_new")
    )
    after = latest.select(*columns, F.lit(False).alias("_old"), F.lit(True).alias("_new"))
    persons = _person_rows(
        before.unionByName(after),
        metrics,
        lambda of: [_mean_of(of & F.col("_old")).alias("old"), _mean_of(of & F.col("_new")).alias("new")],
    )
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    means = {
        "old_value": F.avg("old"),
        "new_value": F.avg("new"),
        "stayed_old": F.avg(F.when(has, F.col("old"))),
        "stayed_new": F.avg(F.when(had, F.col("new"))),
    }
    counts = {"people_stayed": had & has, "people_joined": ~had & has, "people_gone": had & ~has}
    found = band_people(people, bands, as_of_year, policy).join(persons, "passport").groupBy("metric", "band_order").agg(
        *[value.alias(name) for name, value in means.items()],
        *[F.count_if(which).alias(name) for name, which in counts.items()],
    )
    rows = _cells(people, metrics, bands).join(F.broadcast(found), ["metric", "band_order"], "left")
    rows = rows.fillna(0.0, list(means)).fillna(0, list(counts))
    return rows.select("metric", "band_order", "band", "old_value", "new_value", *counts, "stayed_old", "stayed_new")


def fact_accounting(
    people: DataFrame,
    facts: Mapping[str, DataFrame],
    as_of_year: int,
    bands: str | Sequence[AgeBand] = COMPAT,
    policy: str = LENIENT,
) -> DataFrame:
    """How many people and facts the report uses or leaves out, and their amounts, for each of ``OUTCOMES``.

    ``gap_age`` are facts of people with a birth year whose ages lie in no
    band. Each fact counts once, so the rows of a metric add up to its table.
    """
    bands, metrics = resolve_bands(bands), list(facts)
    years = people.where(F.col("passport").isNotNull()).select("passport", birth_year("birth_date", policy).alias("_year"))
    reached = F.lit(0)
    for b in bands:
        reached = reached + F.bool_or(b.contains(age_in_years("_year", as_of_year))).cast("int")
    known = years.groupBy("passport").agg(reached.alias("_bands"), F.count("_year").alias("_dated"))
    outcome = (
        F.when(F.col("_bands").isNull(), "no_person")
        .when(F.col("_bands") > 1, "several_bands")
        .when(F.col("_bands") == 1, "one_band")
        .when(F.col("_dated") > 0, "gap_age")
        .otherwise("no_birth_year")
    )
    persons = _person_rows(
        tag_metrics(facts),
        metrics,
        lambda of: [F.count_if(of).alias("n"), F.sum(F.when(of, F.col("amount").cast("long"))).alias("total")],
    ).where("n > 0")
    found = persons.join(known, "passport", "left").groupBy("metric", outcome.alias("outcome")).agg(
        F.count("passport").alias("people"), F.sum("n").alias("facts"), F.sum("total").alias("total_amount")
    )
    cells = people.sparkSession.createDataFrame([(m, o) for m in metrics for o in OUTCOMES], "metric string, outcome string")
    return cells.join(F.broadcast(found), ["metric", "outcome"], "left").fillna(0)


def decisive_facts(
    people: DataFrame,
    facts: Mapping[str, DataFrame],
    as_of_year: int,
    share: float = 0.001,
    bands: str | Sequence[AgeBand] = COMPAT,
    policy: str = LENIENT,
) -> DataFrame:
    """Single facts without which a value of the report would move by more than ``share`` of itself.

    ``value_without`` is the band's value if the fact did not exist: its
    person keeps the mean of their other facts or drops out. A person's least
    or greatest amount moves the value most, so these two tell whose facts
    need a look. When amounts are not negative, a band of many people has
    fewer than about ``1 / share`` such people; they are written first, so
    that Spark broadcasts them if they are few and the facts stay where they
    are read.
    """
    if not share > 0:
        raise ValueError("share must be above 0")
    bands, tagged = resolve_bands(bands), tag_metrics(facts)
    persons = _person_rows(
        tagged,
        list(facts),
        lambda of: [
            F.count_if(of).alias("_facts"),
            _mean_of(of).alias("_mean"),
            F.min(F.when(of, F.col("amount"))).alias("_least"),
            F.max(F.when(of, F.col("amount"))).alias("_most"),
        ],
    ).where("_facts > 0")
    members = written(band_people(people, bands, as_of_year, policy).join(persons, "passport"), "band-members")
    values = members.groupBy("metric", "band_order").agg(F.avg("_mean").alias("avg_value"), F.count(F.lit(1)).alias("_people"))
    value, mean = F.col("avg_value"), F.col("_mean")

    def move(amount: str) -> Column:
        """How far the value moves without one fact of this amount."""
        kept = F.try_divide(mean - F.col(amount), F.col("_facts") - 1) / F.col("_people")
        dropped = F.coalesce(F.try_divide(value - mean, F.col("_people") - 1), -value)
        return F.when(F.col("_facts") > 1, kept).otherwise(dropped)

    def decides(amount: str) -> Column:
        return F.abs(move(amount)) > share * F.abs(value)

    watched = members.join(F.broadcast(values), ["metric", "band_order"]).where(decides("_least") | decides("_most"))
    watched = written(watched.drop("_least", "_most"), "decisive-people")
    found = tagged.withColumn("passport", F.col("passport_number").cast("long")).join(watched, ["metric", "passport"])
    return found.where(decides("amount")).select(
        "metric", "band_order", "band", "id", "passport_number", "month", "amount", "avg_value", (value + move("amount")).alias("value_without")
    )
