"""The age-band report kept current while facts arrive as a stream.

Per-batch work grows with the batch, not with the number of people:

1. People are static. Their band flags are computed once, by a batch job
   over the people table, and written to a folder that the query reads as
   a stream, so each person's flags enter the state store once, with the
   first batch. People in no band keep no state at all.
2. Each micro-batch of facts is combined per partition and person first
   (a stateless ``mapInPandas``), so a person owning a third of all facts
   arrives as at most one row per partition.
3. ``applyInPandasWithState``, keyed by passport, keeps each person's band
   flags and running fact counts and sums, and emits only the change the
   batch makes to each band's sum of person means and count of people.
4. ``foreachBatch`` adds those changes to a table of band totals versioned
   by batch id and publishes the six report rows of the batch.

The state store and the source offsets live in the checkpoint, and every
batch writes its totals and report under its own batch id. A batch replayed
after a failure finds what it has written before and leaves it, so nothing is
lost, counted or logged twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from cohort_stats.functions.bands import COMPAT, AgeBand, resolve_bands
from cohort_stats.functions.dates import LENIENT
from cohort_stats.operators.facts import tag_metrics
from cohort_stats.plans.report import person_band_flags, person_fact_totals, report_from_totals
from cohort_stats.streaming.sources import parquet_stream

_UNION = T.StructType(
    [
        T.StructField("passport", T.LongType()),
        T.StructField("metric_ix", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("s", T.DoubleType()),
        T.StructField("flags", T.ArrayType(T.BooleanType())),
    ]
)
_DELTAS = T.StructType(
    [
        T.StructField("metric_ix", T.IntegerType()),
        T.StructField("band_ix", T.IntegerType()),
        T.StructField("d_sum", T.DoubleType()),
        T.StructField("d_cnt", T.LongType()),
    ]
)
_STATE = T.StructType(
    [
        T.StructField("flags", T.ArrayType(T.BooleanType())),
        T.StructField("n", T.ArrayType(T.LongType())),
        T.StructField("s", T.ArrayType(T.DoubleType())),
    ]
)


def _worker_functions(num_metrics: int, num_bands: int):
    """The functions that run in the Python workers.

    They are closures over pandas only, so they travel to the executors by
    value and the executors need nothing of this package installed.
    """
    columns = ["passport", "metric_ix", "n", "s", "flags"]
    delta_columns = ["metric_ix", "band_ix", "d_sum", "d_cnt"]

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Combine one partition's rows per person: facts summed per metric, flags kept."""
        for pdf in batches:
            if pdf.empty:
                continue
            facts = pdf[pdf["metric_ix"].notna()]
            if not facts.empty:
                summed = facts.groupby(["passport", "metric_ix"], as_index=False).agg(
                    n=("n", "sum"), s=("s", "sum")
                )
                summed["flags"] = None
                yield summed[columns]
            people = pdf[pdf["metric_ix"].isna()]
            if not people.empty:
                yield people[columns]

    def contributions(flags, n, s):
        out = {}
        for i, count in enumerate(n):
            if count > 0:
                mean = s[i] / count
                for b, member in enumerate(flags):
                    if member:
                        out[(i, b)] = (mean, 1)
        return out

    def update(key, pdfs, state):
        if state.exists:
            flags, n, s = (list(part) for part in state.get)
        else:
            flags, n, s = [False] * num_bands, [0] * num_metrics, [0.0] * num_metrics
        before = contributions(flags, n, s)
        for pdf in pdfs:
            # Plain column arrays: nulls arrive as NaN in these numeric columns.
            metric_ix = pdf["metric_ix"].values.astype("float64")
            is_person = np.isnan(metric_ix)
            if is_person.any():
                for row_flags in pdf["flags"].values[is_person]:
                    flags = [a or bool(b) for a, b in zip(flags, row_flags)]
            is_fact = ~is_person
            if is_fact.any():
                counts = pdf["n"].values[is_fact]
                totals = pdf["s"].values[is_fact]
                for ix, count, total in zip(metric_ix[is_fact], counts, totals):
                    n[int(ix)] += int(count)
                    s[int(ix)] += float(total)
        if not any(flags):
            # Band flags all arrive with the first batch, so a person in no
            # band then never contributes: keep no state for them.
            if state.exists:
                state.remove()
            return
        after = contributions(flags, n, s)
        state.update((flags, n, s))
        rows = []
        for cell in set(before) | set(after):
            old_sum, old_cnt = before.get(cell, (0.0, 0))
            new_sum, new_cnt = after.get(cell, (0.0, 0))
            if old_sum != new_sum or old_cnt != new_cnt:
                rows.append((cell[0], cell[1], new_sum - old_sum, new_cnt - old_cnt))
        if rows:
            # One float block is the cheapest frame to build; the integral
            # columns convert back to their declared integer types.
            yield pd.DataFrame(np.array(rows, dtype="float64"), columns=delta_columns)

    return combine, update


def start_report_stream(
    people: DataFrame,
    fact_streams: Mapping[str, DataFrame],
    as_of_year: int,
    output_path: str,
    checkpoint_path: str,
    bands: str | Sequence[AgeBand] = COMPAT,
    policy: str = LENIENT,
    available_now: bool = True,
    processing_time: str | None = None,
    method: str = "incremental",
) -> StreamingQuery:
    """Start the streaming report; six rows are published per micro-batch.

    ``people`` is the static people table; ``fact_streams`` maps metric
    names to streaming fact frames. The report of batch ``k`` lands in
    ``<output_path>/reports/batch_id=k``; read the newest with
    :func:`latest_report` and all of them with :func:`report_log`. Restarting
    with the same paths resumes; a checkpoint belongs to one method. People are
    read again only when the year, the bands or the date policy change. With
    ``recompute`` that is fine at any restart; with ``incremental`` it is an
    error, as people outside all bands have left no state.

    ``method="incremental"`` (the default) costs each batch work in
    proportion to the people it touches, through per-person state in
    Python workers. ``method="recompute"`` keeps per-person totals in Spark's
    own streaming aggregation and recomputes the six rows from all of them
    after every batch: all on the JVM, so cheaper per person, but each batch
    costs work in proportion to everyone ever seen. Prefer it for a first
    load of a large history or for few, very large batches.
    """
    if method not in ("incremental", "recompute"):
        raise ValueError("method must be 'incremental' or 'recompute'")
    spark = people.sparkSession
    bands = resolve_bands(bands)
    metrics = list(fact_streams)
    flags_path = _written_flags(people, bands, as_of_year, policy, output_path, keep=method == "incremental")
    if method == "recompute":
        return _start_recompute(
            spark, flags_path, fact_streams, bands, output_path, checkpoint_path,
            available_now, processing_time,
        )
    people_stream = parquet_stream(spark, flags_path, _UNION)

    facts = None
    for i, (metric, stream) in enumerate(fact_streams.items()):
        tagged = stream.select(
            F.col("passport_number").cast("long").alias("passport"),
            F.lit(i).alias("metric_ix"),
            F.lit(1).cast("long").alias("n"),
            F.col("amount").cast("double").alias("s"),
            F.lit(None).cast("array<boolean>").alias("flags"),
        )
        facts = tagged if facts is None else facts.unionByName(tagged)
    combine, update = _worker_functions(len(metrics), len(bands))
    combined = facts.unionByName(people_stream).mapInPandas(combine, _UNION)
    deltas = combined.groupBy("passport").applyInPandasWithState(
        update,
        _DELTAS,
        _STATE,
        "append",
        GroupStateTimeout.NoTimeout,
    )

    grid = [(i, b_ix, m, b.order, b.label) for i, m in enumerate(metrics) for b_ix, b in enumerate(bands)]

    def publish(batch: DataFrame, batch_id: int) -> None:
        cells = spark.createDataFrame(
            grid, "metric_ix int, band_ix int, metric string, band_order int, band string"
        )
        changes = batch.groupBy("metric_ix", "band_ix").agg(
            F.sum("d_sum").alias("d_sum"), F.sum("d_cnt").alias("d_cnt")
        )
        before = _totals_before(spark, output_path, batch_id)
        if before is not None:
            before = before.select("metric_ix", "band_ix", "total", "people")
        else:
            before = cells.select(
                "metric_ix", "band_ix", F.lit(0.0).alias("total"), F.lit(0).cast("long").alias("people")
            )
        totals = (
            cells.join(before, ["metric_ix", "band_ix"], "left")
            .join(changes, ["metric_ix", "band_ix"], "left")
            .select(
                "metric_ix",
                "band_ix",
                "metric",
                "band_order",
                "band",
                (F.coalesce("total", F.lit(0.0)) + F.coalesce("d_sum", F.lit(0.0))).alias("total"),
                (F.coalesce("people", F.lit(0)) + F.coalesce("d_cnt", F.lit(0))).alias("people"),
            )
        )
        stored = _written_once(totals, f"{output_path}/totals/batch_id={batch_id}")
        report = stored.select(
            "metric",
            "band_order",
            "band",
            F.when(F.col("people") > 0, F.col("total") / F.col("people"))
            .otherwise(F.lit(0.0))
            .alias("avg_value"),
        )
        _written_once(report, f"{output_path}/reports/batch_id={batch_id}")

    writer = deltas.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_path)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _start_recompute(
    spark: SparkSession,
    flags_path: str,
    fact_streams: Mapping[str, DataFrame],
    bands: Sequence[AgeBand],
    output_path: str,
    checkpoint_path: str,
    available_now: bool,
    processing_time: str | None,
) -> StreamingQuery:
    metrics = list(fact_streams)
    totals = person_fact_totals(tag_metrics(fact_streams), metrics)

    def publish(batch: DataFrame, batch_id: int) -> None:
        flags = spark.read.parquet(flags_path).select(
            "passport",
            *[F.col("flags")[i].alias(f"in_band_{b.order}") for i, b in enumerate(bands)],
        )
        report = report_from_totals(flags, batch, metrics, bands)
        _written_once(report, f"{output_path}/reports/batch_id={batch_id}")

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _written_flags(
    people: DataFrame, bands: Sequence[AgeBand], as_of_year: int, policy: str, output_path: str, keep: bool
) -> str:
    """Folder of the people's band flags for these settings, written unless a run before has done so.

    Every attempt has a folder of its own, which counts once the list of
    settings names it, so one that was cut off does no harm. With ``keep``
    the settings of the first run must stay.
    """
    spark = people.sparkSession
    settings = f"year {as_of_year}, {policy} dates, {[(b.order, b.min_age, b.max_age) for b in bands]}"
    known = _read_if_present(spark, f"{output_path}/settings")
    runs = {} if known is None else {row.settings: row.run for row in known.collect()}
    if settings not in runs:
        if keep and runs:
            raise ValueError(f"this checkpoint was begun with {', '.join(runs)}; start a new one for {settings}")
        runs[settings] = uuid.uuid4().hex
        flags = person_band_flags(people, bands, as_of_year, policy)
        flags.select(
            "passport",
            F.lit(None).cast("int").alias("metric_ix"),
            F.lit(None).cast("long").alias("n"),
            F.lit(None).cast("double").alias("s"),
            F.array(*[F.col(f"in_band_{b.order}") for b in bands]).alias("flags"),
        ).write.parquet(f"{output_path}/people_flags/run={runs[settings]}")
        named = spark.createDataFrame([(settings, runs[settings])], "settings string, run string")
        named.coalesce(1).write.mode("append").parquet(f"{output_path}/settings")
    return f"{output_path}/people_flags/run={runs[settings]}"


def _written_once(rows: DataFrame, path: str) -> DataFrame:
    """Rows stored at ``path`` as one file, which appears whole or not at all; an earlier one stays."""
    stored = _read_if_present(rows.sparkSession, path)
    if stored is not None:
        # A replayed batch must run all the same: that is what restores its state.
        rows.write.format("noop").mode("overwrite").save()
    else:
        rows.coalesce(1).write.mode("append").parquet(path)
        stored = rows.sparkSession.read.parquet(path)
    return stored


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _totals_before(spark: SparkSession, output_path: str, batch_id: int) -> DataFrame | None:
    """Band totals of the newest batch before ``batch_id``, if any.

    Normally that is the batch just before; only when it left no totals
    (it never ran in this folder) are the stored versions searched.
    """
    if batch_id <= 0:
        return None
    direct = _read_if_present(spark, f"{output_path}/totals/batch_id={batch_id - 1}")
    if direct is not None:
        return direct
    stored = _read_if_present(spark, f"{output_path}/totals")
    if stored is None:
        return None
    earlier = stored.where(F.col("batch_id") < batch_id)
    newest = earlier.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    return earlier.where(F.col("batch_id") == newest)


def latest_report(spark: SparkSession, output_path: str) -> DataFrame:
    """The six rows published by the newest micro-batch."""
    reports = spark.read.parquet(f"{output_path}/reports")
    newest = reports.agg(F.max("batch_id").alias("batch_id"))
    return reports.join(F.broadcast(newest), "batch_id").select(
        "metric", "band_order", "band", "avg_value"
    )


def report_log(spark: SparkSession, output_path: str) -> DataFrame:
    """The six rows of every micro-batch, with its ``batch_id``: how the report came about."""
    reports = spark.read.parquet(f"{output_path}/reports")
    return reports.select(F.col("batch_id").cast("long").alias("batch_id"), "metric", "band_order", "band", "avg_value")
