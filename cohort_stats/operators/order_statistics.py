"""Exact order statistics of groups that are too large to sort in one task.

The value at a given rank is found by narrowing a range of values. Each pass
counts the values of every open range in equally wide bins, and the bin that
holds the rank becomes the next range, tightened to the values found in it.
A pass combines its counts where the data lies, so it moves a few thousand
numbers per task, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bins of a range in each pass.
BINS = 4096


def values_at_shares(
    values: DataFrame, groups: Sequence[str], value: str, percents: Sequence[int], bins: int = BINS
) -> DataFrame:
    """One row per group: ``groups``, ``n`` values and ``at``, an array of values.

    For each of ``percents`` (1 to 100) ``at`` holds the smallest value of the
    group that at least so many percent of its values do not exceed. Null
    values are left out, and so are groups without others. ``values`` is read
    once a pass, about five times for amounts with extreme outliers, so it is
    best a written table. The groups themselves must be few.
    """
    groups = list(groups)
    rows = values.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_value"))
    extremes = rows.groupBy(*groups).agg(F.count(F.lit(1)), F.min("_value"), F.max("_value")).collect()
    counts = {tuple(row[: len(groups)]): row[len(groups)] for row in extremes}
    found: dict[tuple, float] = {}
    #: Open ranges: group, percent, rank within the range, lowest and highest value.
    ranges = [
        (*row[: len(groups)], percent, -(-row[len(groups)] * percent // 100), *row[len(groups) + 1 :])
        for row in extremes
        for percent in percents
    ]
    fields = [rows.schema[g] for g in groups]
    state = [("_percent", T.IntegerType()), ("_rank", T.LongType()), ("_low", T.DoubleType()), ("_high", T.DoubleType())]
    schema = T.StructType([*fields, *(T.StructField(*f) for f in state)])
    while True:
        found |= {tuple(r[:-3]): r[-1] for r in ranges if r[-2] == r[-1]}
        ranges = [r for r in ranges if r[-2] < r[-1]]
        if not ranges:
            break
        ranges = [tuple(r) for r in _narrowed(rows, groups, values.sparkSession.createDataFrame(ranges, schema), bins).collect()]
    out = [(*group, n, [found[(*group, percent)] for percent in percents]) for group, n in counts.items()]
    results = [T.StructField("n", T.LongType()), T.StructField("at", T.ArrayType(T.DoubleType()))]
    return values.sparkSession.createDataFrame(out, T.StructType([*fields, *results]))


def _narrowed(rows: DataFrame, groups: list[str], ranges: DataFrame, bins: int) -> DataFrame:
    """For every range the part of it, one bin, that holds the rank."""
    same = [rows[g].eqNullSafe(ranges[g]) for g in groups]
    inside = rows.join(F.broadcast(ranges), [*same, rows["_value"].between(ranges["_low"], ranges["_high"])])
    # Rounding never puts a larger value in a lower bin.
    share = (F.col("_value") - F.col("_low")) / (F.col("_high") - F.col("_low"))
    bin_ = F.least(F.floor(share * bins), F.lit(bins - 1)).alias("_bin")
    inside = inside.select(*(ranges[g] for g in groups), "_percent", "_rank", bin_, "_value")
    counted = inside.groupBy(*groups, "_percent", "_rank", "_bin").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_value").alias("_low"), F.max("_value").alias("_high")
    )
    # A window over at most ``bins`` rows.
    upto = F.sum("_n").over(Window.partitionBy(*groups, "_percent").orderBy("_bin"))
    before = counted.withColumn("_before", upto - F.col("_n"))
    holds = (F.col("_before") < F.col("_rank")) & (F.col("_rank") <= F.col("_before") + F.col("_n"))
    return before.where(holds).select(*groups, "_percent", (F.col("_rank") - F.col("_before")).alias("_rank"), "_low", "_high")
