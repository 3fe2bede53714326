"""Operations on fact collections ``(id, passport_number, month, amount)``.

Several collections travel together as one frame tagged with a ``metric``
column, so one scan and one aggregation serve every metric.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_stats.operators.joins import heavy_keys, join_with_heavy_keys
from cohort_stats.schemas import FACT_COLUMNS


def tag_metrics(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Fact collections stacked into one frame with a leading ``metric`` column."""
    if not facts:
        raise ValueError("at least one fact collection is required")
    frames = [
        df.select(F.lit(name).alias("metric"), *FACT_COLUMNS) for name, df in facts.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def exact_mean(total_long: Column, total_double: Column, count: Column) -> Column:
    """Mean of integer amounts from their sums; null when there are none.

    The integer sum is exact; if it ever overflows BIGINT (``try_sum`` gives
    null) the double sum, which cannot overflow, takes over.
    """
    total = F.coalesce(total_long.cast("double"), total_double)
    return F.when(count > 0, total / count.cast("double"))


def person_mean_amounts(tagged: DataFrame) -> DataFrame:
    """Per metric and person: the number of facts and their mean amount.

    Every fact row counts once, whatever its month. The aggregation combines
    partial sums on the map side, so a person holding a large share of all
    facts never sends more than one row per task across the shuffle.
    """
    return (
        tagged.groupBy("metric", "passport_number")
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.try_sum(F.col("amount").cast("long")).alias("_sum"),
            F.sum(F.col("amount").cast("double")).alias("_dsum"),
        )
        .select(
            "metric",
            "passport_number",
            "facts",
            exact_mean(F.col("_sum"), F.col("_dsum"), F.col("facts")).alias("mean_amount"),
        )
    )


def mean_of_person_means(tagged: DataFrame, metrics: list[str]) -> DataFrame:
    """Per metric: the unweighted mean over people of each person's mean amount.

    Every listed metric has a row, with ``persons`` 0 and ``avg_value`` 0.0
    when it has no facts.
    """
    per_person = person_mean_amounts(tagged)
    stats = per_person.groupBy().agg(
        *[
            F.count(F.when(F.col("metric") == m, F.lit(1))).alias(f"_n{i}")
            for i, m in enumerate(metrics)
        ],
        *[
            F.avg(F.when(F.col("metric") == m, F.col("mean_amount"))).alias(f"_a{i}")
            for i, m in enumerate(metrics)
        ],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"_n{i}").alias("persons"),
                F.coalesce(F.col(f"_a{i}"), F.lit(0.0)).alias("avg_value"),
            )
            for i, m in enumerate(metrics)
        ]
    )
    return stats.select(F.inline(rows))


def orphan_passports(tagged: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct fact passport numbers (as BIGINT ``_key``) that match no person.

    Facts are reduced to their distinct passport numbers on the map side,
    so a passport owning a third of the facts costs one row per task.
    """
    fact_passports = tagged.select(F.col("passport_number").cast("long").alias("_key")).distinct()
    known = people.where(F.col("passport").isNotNull()).select(
        F.col("passport").alias("_key")
    ).distinct()
    return fact_passports.join(known, "_key", "left_anti")


def facts_of_passports(tagged: DataFrame, passports: DataFrame) -> DataFrame:
    """Facts whose passport number is among ``passports`` (column ``_key``)."""
    return tagged.join(
        passports, tagged["passport_number"].cast("long") == passports["_key"], "left_semi"
    )


def facts_without_person(tagged: DataFrame, people: DataFrame) -> DataFrame:
    """Facts whose passport number matches no non-null people passport."""
    return facts_of_passports(tagged, orphan_passports(tagged, people))


def invalid_months(tagged: DataFrame) -> DataFrame:
    """Facts whose month lies outside 1 to 12."""
    return tagged.where((F.col("month") < 1) | (F.col("month") > 12))


def join_people_facts(
    people: DataFrame,
    facts: DataFrame,
    hot_passports: DataFrame | None = None,
    hot_people: DataFrame | None = None,
) -> DataFrame:
    """Inner equi-join of people rows to their fact rows on passport number.

    One output row per matching pair: repeated people rows repeat their
    facts. The key is widened to BIGINT on the fact side so both sides hash
    the same type.

    ``hot_passports`` and ``hot_people`` name the passports with so many
    facts, or people rows, that one task could not join them (see
    :mod:`cohort_stats.operators.joins`). Without them the join is one
    sort-merge join.
    """
    f = facts.select(
        F.col("passport_number").cast("long").alias("_key"), "id", "month", "amount"
    )
    p = people.where(F.col("passport").isNotNull())
    joined = join_with_heavy_keys(f, p, "_key", "passport", "inner", hot_passports, hot_people)
    return joined.select("passport", "birth_date", "id", "month", "amount")


def hot_passports(facts: DataFrame, min_facts: int) -> DataFrame:
    """Passport numbers (``_key`` BIGINT) with at least ``min_facts`` facts, and the tasks to deal them over."""
    return heavy_keys(facts, F.col("passport_number").cast("long"), min_facts)
