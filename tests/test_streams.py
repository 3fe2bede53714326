"""Streaming jobs: results equal the batch jobs, also across stops and restarts."""

import datetime

import pytest
from pyspark.sql import functions as F

from cohort_stats import band_report
from cohort_stats.operators.changes import upsert
from cohort_stats.schemas import FACT_CHANGES, FACTS
from cohort_stats.session import fresh_path
from cohort_stats.streaming import change_stream, report_stream
from cohort_stats.streaming.sources import parquet_stream
from helpers import as_multiset, same_rows


def _split_into_files(df, folder, parts):
    """Write a frame as several Parquet files, one per arrival."""
    numbered = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        numbered.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _people(spark):
    # Made-up people: a repeated passport in two bands, a bad date and a null passport.
    return spark.createDataFrame(
        [(1, "1998-1-1"), (2, "1980-5-5"), (2, "1950-5-5"), (3, "1960-2-2"), (4, "bad"), (None, "1990-1-1")],
        "passport bigint, birth_date string",
    )


def _facts(spark, n, salt):
    return spark.range(n).select(
        (F.col("id") * 10 + salt).alias("id"),
        (F.col("id") % 5 + 1).cast("int").alias("passport_number"),
        (F.col("id") % 12 + 1).cast("int").alias("month"),
        ((F.col("id") * 37 + salt) % 1000).cast("int").alias("amount"),
    )


@pytest.mark.parametrize("method", ["incremental", "recompute"])
def test_report_stream_survives_restart(spark, method):
    work = fresh_path(spark, f"test-report-stream-{method}")
    salary, trips = _facts(spark, 200, 1), _facts(spark, 120, 2)
    first_salary, later_salary = salary.where("id < 1000"), salary.where("id >= 1000")
    _split_into_files(first_salary, f"{work}/in/salary", 3)
    _split_into_files(trips, f"{work}/in/trips", 2)

    def run():
        streams = {
            "salary": parquet_stream(spark, f"{work}/in/salary", FACTS, max_files_per_trigger=1),
            "trips": parquet_stream(spark, f"{work}/in/trips", FACTS, max_files_per_trigger=1),
        }
        q = report_stream.start_report_stream(
            _people(spark), streams, 2017, f"{work}/out", f"{work}/checkpoint", method=method
        )
        q.awaitTermination()

    run()
    partial = report_stream.latest_report(spark, f"{work}/out").collect()
    expected_partial = band_report(_people(spark), {"salary": first_salary, "trips": trips}, 2017)
    assert same_rows(partial, expected_partial.collect())

    _split_into_files(later_salary, f"{work}/in/salary", 2)
    run()
    final = report_stream.latest_report(spark, f"{work}/out").collect()
    expected = band_report(_people(spark), {"salary": salary, "trips": trips}, 2017)
    assert same_rows(final, expected.collect())
    assert len(final) == 6


def _changes(spark, items):
    stamp = datetime.datetime(2026, 3, 1, 12, 0, 0)
    return spark.createDataFrame([(*r, stamp) for r in items], FACT_CHANGES)


def _base(spark):
    return spark.createDataFrame(
        [("salary", i, i, 1, 100 * i) for i in range(1, 6)],
        "metric string, id bigint, passport_number int, month int, amount int",
    )


def test_change_stream_survives_restart_and_late_changes(spark):
    work = fresh_path(spark, "test-change-stream")
    store = change_stream.fact_store(spark, f"{work}/stores")
    store.fill(_base(spark), parts=4)
    rows = [
        ("salary", 2, 2, 2, 222, 10),
        ("salary", 2, 2, 3, 233, 12),
        ("salary", 2, 2, 3, 233, 12),
        ("trips", 9, 9, 9, 9, 11),
    ]
    late = [("salary", 2, 2, 1, 111, 8), ("salary", 6, 6, 6, 600, 13)]

    def run():
        stream = parquet_stream(spark, f"{work}/in", FACT_CHANGES, max_files_per_trigger=1)
        change_stream.start_change_stream(stream, store, f"{work}/checkpoint").awaitTermination()

    _split_into_files(_changes(spark, rows), f"{work}/in", 2)
    run()
    assert as_multiset(store.read().collect()) == as_multiset(upsert(_base(spark), _changes(spark, rows)).collect())
    _split_into_files(_changes(spark, late), f"{work}/in", 2)
    run()
    run()
    stored = store.read()
    got = as_multiset(stored.collect())
    assert got == as_multiset(upsert(_base(spark), _changes(spark, rows + late)).collect())
    as_dict = {(r[0], r[1]): r for r in got}
    assert as_dict[("salary", 2)][4] == 233
    assert ("salary", 6) in as_dict and ("trips", 9) in as_dict
    compacted = change_stream.compact(stored, f"{work}/compacted")
    assert as_multiset(compacted.select(*stored.columns).collect()) == got


def test_stores_are_current_after_every_batch(spark):
    work = fresh_path(spark, "test-change-batches")
    store = change_stream.fact_store(spark, f"{work}/stores")
    store.fill(_base(spark), parts=3)
    batches = [
        [("salary", 1, 1, 1, 11, 5), ("salary", 1, 1, 1, 12, 6)],
        [("salary", 1, 1, 1, 10, 4)],  # late
        [],
        [("trips", 1, 1, 2, 7, 7), ("salary", 5, 5, 5, 55, 8)],
    ]
    seen = []
    for i, batch in enumerate(batches):
        _changes(spark, batch).coalesce(1).write.parquet(f"{work}/in/{i}")
        stream = parquet_stream(spark, f"{work}/in/*", FACT_CHANGES)
        change_stream.start_change_stream(stream, store, f"{work}/checkpoint").awaitTermination()
        seen += batch
        wanted = as_multiset(upsert(_base(spark), _changes(spark, seen)).collect())
        assert as_multiset(change_stream.fact_store(spark, f"{work}/stores").read().collect()) == wanted
    # Versions before a change can still be read.
    assert as_multiset(store.read(version=0).collect()) == as_multiset(_base(spark).collect())


def test_batch_rewrites_only_touched_parts_and_can_be_replayed(spark, tmp_path):
    store = change_stream.fact_store(spark, f"{tmp_path}/stores")
    with pytest.raises(ValueError):
        store.upsert(_changes(spark, []))
    store.fill(_base(spark), parts=16)
    batch = _changes(spark, [("salary", 3, 3, 3, 333, 1)])
    store.upsert(batch)
    once = as_multiset(store.read().collect())
    log = spark.read.parquet(f"{tmp_path}/stores/log")
    assert log.where("version = 1 AND part IS NOT NULL").count() == 1
    store.upsert(batch)
    assert as_multiset(store.read().collect()) == once
    # An attempt that was cut off before its entry in the log does not count.
    batch.withColumn("part", F.lit(0)).write.partitionBy("part").parquet(f"{tmp_path}/stores/rows/3-cut-off")
    assert as_multiset(store.read().collect()) == once
    with pytest.raises(ValueError):
        store.fill(_base(spark))


def test_empty_store_takes_changes(spark, tmp_path):
    store = change_stream.fact_store(spark, f"{tmp_path}/stores")
    store.fill(_base(spark).where("false"))
    assert store.read().count() == 0
    store.upsert(_changes(spark, [("trips", 1, 1, 1, 1, -5)]))
    assert [tuple(r) for r in store.read().collect()] == [("trips", 1, 1, 1, 1)]


def test_people_flags_are_written_once(spark):
    work = fresh_path(spark, "test-flags")
    _split_into_files(_facts(spark, 30, 3), f"{work}/in", 1)
    for _ in range(2):
        q = report_stream.start_report_stream(
            _people(spark),
            {"salary": parquet_stream(spark, f"{work}/in", FACTS)},
            2017,
            f"{work}/out",
            f"{work}/checkpoint",
        )
        q.awaitTermination()
    assert spark.read.parquet(f"{work}/out/people_flags").count() == 3
    final = report_stream.latest_report(spark, f"{work}/out").collect()
    expected = band_report(_people(spark), {"salary": _facts(spark, 30, 3)}, 2017).collect()
    assert same_rows(final, expected)


def _report_run(spark, work, year, method="recompute", people=None):
    report_stream.start_report_stream(
        people or _people(spark),
        {"salary": parquet_stream(spark, f"{work}/in", FACTS)},
        year,
        f"{work}/out",
        f"{work}/checkpoint",
        method=method,
    ).awaitTermination()
    return report_stream.latest_report(spark, f"{work}/out").collect()


def test_report_follows_a_changed_year(spark, tmp_path):
    facts = _facts(spark, 40, 3)
    facts.where("id < 200").coalesce(1).write.parquet(f"{tmp_path}/in")
    _report_run(spark, tmp_path, 2017)
    facts.where("id >= 200").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    later = _report_run(spark, tmp_path, 2019)
    assert same_rows(later, band_report(_people(spark), {"salary": facts}, 2019).collect())
    assert not same_rows(later, band_report(_people(spark), {"salary": facts}, 2017).collect())


def test_incremental_report_refuses_a_changed_year(spark, tmp_path):
    _facts(spark, 10, 3).coalesce(1).write.parquet(f"{tmp_path}/in")
    _report_run(spark, tmp_path, 2017, "incremental")
    with pytest.raises(ValueError, match="2017"):
        _report_run(spark, tmp_path, 2018, "incremental")


def test_report_starts_after_an_interrupted_start(spark, tmp_path):
    facts = _facts(spark, 40, 3)
    facts.coalesce(1).write.parquet(f"{tmp_path}/in")
    broken = _people(spark).withColumn("birth_date", F.when(F.col("passport") == 3, F.raise_error(F.lit("lost"))).otherwise(F.col("birth_date")))
    with pytest.raises(Exception, match="lost"):
        _report_run(spark, tmp_path, 2017, people=broken)
    assert same_rows(_report_run(spark, tmp_path, 2017), band_report(_people(spark), {"salary": facts}, 2017).collect())


@pytest.mark.parametrize("method", ["incremental", "recompute"])
def test_replayed_batch_is_logged_once(spark, tmp_path, method):
    facts = _facts(spark, 40, 3)
    for part in ("id < 200", "false", "id >= 200"):
        facts.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        _report_run(spark, tmp_path, 2017, method)
    log = report_stream.report_log(spark, f"{tmp_path}/out").collect()
    assert sorted(r.batch_id for r in log) == [0] * 3 + [1] * 3 + [2] * 3
    # As if the last run had stopped after publishing, before the checkpoint knew.
    for name in ("2", ".2.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink()
    final = _report_run(spark, tmp_path, 2017, method)
    assert same_rows(report_stream.report_log(spark, f"{tmp_path}/out").collect(), log)
    assert same_rows(final, band_report(_people(spark), {"salary": facts}, 2017).collect())
