"""Joins that must emit every pair stay correct when one key is hot."""

from pyspark.sql import functions as F

from cohort_stats.operators.facts import hot_passports, join_people_facts
from test_plans import plan_text


def _tables(spark):
    # Made-up people and facts: passport 7 owns most facts and has two people rows.
    people = spark.createDataFrame(
        [(7, "1980-1-1"), (7, "1950-1-1"), (8, "1990-2-2"), (9, None), (None, "1970-1-1")],
        "passport bigint, birth_date string",
    )
    facts = spark.range(0, 5000).select(
        F.col("id"),
        F.when(F.col("id") % 10 < 8, F.lit(7)).otherwise((F.col("id") % 5 + 6)).cast("int").alias("passport_number"),
        (F.col("id") % 12 + 1).cast("int").alias("month"),
        (F.col("id") % 97).cast("int").alias("amount"),
    )
    return people, facts


def test_hot_split_equals_plain_join(spark):
    people, facts = _tables(spark)
    hot = hot_passports(facts, 1000)
    assert [r._key for r in hot.collect()] == [7]
    split = join_people_facts(people, facts, hot)
    plain = join_people_facts(people, facts)
    assert sorted(split.collect()) == sorted(plain.collect())
    assert split.where(F.col("passport") == 7).count() == 2 * 4000


def test_hot_facts_are_dealt_over_tasks(spark):
    people, facts = _tables(spark)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    old = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        split = join_people_facts(people, facts, hot_passports(facts, 250)).where("passport = 7")
        largest = split.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert "BroadcastHashJoin" in plan_text(split) and "SortMergeJoin" in plan_text(split)
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert largest < 8000 / 3


def test_job_splits_hot_passports(spark, data_root):
    from cohort_stats.jobs import facts as fact_jobs

    folder = f"{data_root}/sf0.01"
    split = fact_jobs.people_fact_join(spark, folder, hot_rows=500)
    plain = fact_jobs.people_fact_join(spark, folder, hot_rows=10**12)
    assert split.count() == plain.count()
    assert sorted(split.collect(), key=repr) == sorted(plain.collect(), key=repr)
