"""How people's means are distributed within each age band.

Both tables rest on exact order statistics, which are found without sorting
or ranking a band in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_stats.functions.bands import COMPAT, AgeBand, resolve_bands
from cohort_stats.functions.dates import LENIENT
from cohort_stats.operators.facts import person_mean_amounts, tag_metrics
from cohort_stats.operators.order_statistics import values_at_shares
from cohort_stats.operators.people import band_memberships
from cohort_stats.plans.report import band_person_means
from cohort_stats.session import written


def band_quartiles(
    people: DataFrame,
    facts: Mapping[str, DataFrame],
    as_of_year: int,
    bands: str | Sequence[AgeBand] = COMPAT,
    policy: str = LENIENT,
) -> DataFrame:
    """Number of people and quartiles of their means for every metric and band.

    Each quartile is the mean of some person: the smallest that a quarter,
    half or three quarters of the people do not exceed. Empty bands have 0
    people and quartiles of 0.0.
    """
    bands = resolve_bands(bands)
    means = written(band_person_means(people, facts, as_of_year, bands, policy), "person-means")
    found = values_at_shares(means, ["metric", "band_order"], "mean_amount", [25, 50, 75])
    cells = people.sparkSession.createDataFrame(
        [(m, b.order, b.label) for m in facts for b in bands], "metric string, band_order int, band string"
    )
    names = ["lower_quartile", "median", "upper_quartile"]
    return cells.join(F.broadcast(found), ["metric", "band_order"], "left").select(
        "metric",
        "band_order",
        "band",
        F.coalesce("n", F.lit(0)).cast("long").alias("people"),
        *[F.coalesce(F.col("at")[i], F.lit(0.0)).alias(name) for i, name in enumerate(names)],
    )


def means_by_group(
    people: DataFrame,
    grouped: DataFrame,
    other: DataFrame,
    as_of_year: int,
    groups: int = 5,
    bands: str | Sequence[AgeBand] = COMPAT,
    policy: str = LENIENT,
) -> DataFrame:
    """Each band's people in equal groups by their mean in one metric, with the means of both.

    ``grouped`` and ``other`` are fact collections; people with facts in both
    count. A person with k people of the band strictly below them is in group
    ``1 + floor(groups * k / n)``, so equal means share a group. Columns:
    ``band_order, band, group, people, avg_grouped, avg_other``. ``groups``
    must divide 100.
    """
    if groups < 1 or 100 % groups:
        raise ValueError("groups must divide 100")
    means = person_mean_amounts(tag_metrics({"grouped": grouped, "other": other}))
    both = means.groupBy(F.col("passport_number").cast("long").alias("passport")).agg(
        *[F.max(F.when(F.col("metric") == m, F.col("mean_amount"))).alias(m) for m in ("grouped", "other")]
    )
    both = both.where("grouped IS NOT NULL AND other IS NOT NULL")
    members = band_memberships(people, resolve_bands(bands), as_of_year, policy).join(both, "passport")
    members = written(members, "band-members")
    # A person is beyond the first g groups exactly if their mean exceeds the value at that share of the band.
    limits = values_at_shares(members, ["band_order"], "grouped", [100 // groups * g for g in range(1, groups)] or [100])
    placed = members.join(F.broadcast(limits), "band_order")
    beyond = F.size(F.filter("at", lambda limit: limit < F.col("grouped")))
    return placed.groupBy("band_order", "band", (beyond + 1).cast("int").alias("group")).agg(
        F.count(F.lit(1)).alias("people"), F.avg("grouped").alias("avg_grouped"), F.avg("other").alias("avg_other")
    )
