"""Fact jobs: scans, per-person statistics, checks and keyed selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_stats.jobs import skew, tables
from cohort_stats.operators import facts as ops
from cohort_stats.operators import keyed
from cohort_stats.session import fresh_path
from cohort_stats.sources import generators

# Inner join of people rows to salary facts on passport number.
PEOPLE_FACT_JOIN_SQL = """
SELECT c.passport, c.birth_date, s.id, s.month, s.amount
FROM citizens c JOIN salary s ON s.passport_number = c.passport
"""

# Each person's fact count and mean amount per metric.
PERSON_MEAN_AMOUNT_SQL = """
SELECT metric, passport_number, count(*) AS facts, avg(amount) AS mean_amount FROM (
  SELECT 'salary' AS metric, * FROM salary UNION ALL SELECT 'trips' AS metric, * FROM trips
) GROUP BY metric, passport_number ORDER BY 1, 2
"""

# Per metric: the mean over people of each person's mean amount.
MEAN_OF_PERSON_MEANS_SQL = """
WITH per_person AS (
  SELECT metric, passport_number, avg(amount) AS m FROM (
    SELECT 'salary' AS metric, * FROM salary UNION ALL SELECT 'trips' AS metric, * FROM trips
  ) GROUP BY metric, passport_number
)
SELECT t.metric, count(p.m) AS persons, CAST(coalesce(avg(p.m), 0.0) AS DOUBLE) AS avg_value
FROM (VALUES ('salary'), ('trips')) AS t(metric) LEFT JOIN per_person p ON p.metric = t.metric
GROUP BY t.metric ORDER BY 1
"""

# Facts whose passport number matches no people passport.
FACTS_WITHOUT_PERSON_SQL = """
SELECT * FROM (
  SELECT 'salary' AS metric, * FROM salary UNION ALL SELECT 'trips' AS metric, * FROM trips
) f WHERE NOT EXISTS (SELECT 1 FROM citizens c WHERE c.passport = f.passport_number)
"""

# Facts whose month lies outside 1 to 12.
INVALID_FACT_MONTHS_SQL = """
SELECT * FROM (
  SELECT 'salary' AS metric, * FROM salary UNION ALL SELECT 'trips' AS metric, * FROM trips
) WHERE month < 1 OR month > 12
"""

# A fact collection read whole.
FACT_TABLE_SCAN_SQL = "SELECT id, passport_number, month, amount FROM salary"

# Every record of a collection under upper-case column names.
FACT_SQL_SELECT_SQL = (
    "SELECT id AS ID, passport_number AS PASSPORT_NUMBER, month AS MONTH, amount AS AMOUNT FROM salary"
)

# Records whose key lies above a bound.
FACT_ID_RANGE_SQL = "SELECT * FROM salary WHERE id > {lo}"

# How many records lie above a bound.
FACT_ID_RANGE_COUNT_SQL = "SELECT count(*) AS matching FROM salary WHERE id > {lo}"

# Records matching a passport number and a month.
FACT_PARAM_FILTER_SQL = "SELECT * FROM salary WHERE passport_number = {p} AND month = {m}"

# Facts keyed by their id as text.
FACTS_TO_PAIRS_SQL = """
SELECT CAST(id AS VARCHAR) AS key,
  {'id': id, 'passport_number': passport_number, 'month': month, 'amount': amount} AS value
FROM salary
"""

# Stored records turned back into flat rows.
FACT_PAIRS_TO_ROWS_SQL = (
    "SELECT value.id AS id, value.passport_number AS passport_number, "
    "value.month AS month, value.amount AS amount FROM fact_pairs"
)

# Monthly facts generated for ids 0..n-1, as many as the salary table holds.
GENERATE_FACTS_SQL = """
SELECT CAST(i AS BIGINT) AS id, CAST(i + 1 AS INTEGER) AS passport_number,
  CAST(i // 3 + 1 AS INTEGER) AS month, CAST((i % 3 + 1) * 100 AS INTEGER) AS amount
FROM range((SELECT count(*) FROM salary)) AS t(i)
"""

# Range records for i in 0..n-1, as many as the salary table holds up to ten million.
GENERATE_RANGE_FACTS_SQL = """
SELECT CAST(i AS VARCHAR) AS key, CAST(i AS BIGINT) AS id, CAST(100000 + i AS INTEGER) AS passport_number,
  CAST(100 * i AS INTEGER) AS month, CAST(200 * i AS INTEGER) AS amount
FROM range((SELECT least(count(*), 10000000) FROM salary)) AS t(i)
"""

# Defaults of the keyed selections: a bound shortly above the first fact keys, which start at 2^40,
# and one month of one person.
DEFAULT_LO = (1 << 40) + 5_000
DEFAULT_PASSPORT = 100_000_000
DEFAULT_MONTH = 1


def people_fact_join(
    spark: SparkSession, data_dir: str, hot_rows: int = skew.HEAVY_KEY_ROWS
) -> DataFrame:
    """People rows joined to their salary facts: one row per matching pair.

    Passports with at least ``hot_rows`` facts or people rows are found
    first, and their rows are dealt over several tasks.
    """
    people = tables.people(spark, data_dir)
    salary = tables.facts(spark, data_dir, "salary")
    hot_facts = skew.written_heavy_keys(salary, F.col("passport_number").cast("long"), hot_rows)
    hot_people = skew.written_heavy_keys(people, F.col("passport"), hot_rows)
    return ops.join_people_facts(people, salary, hot_facts, hot_people)


def person_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric and person: fact count and mean amount over all their facts."""
    return ops.person_mean_amounts(ops.tag_metrics(tables.metric_facts(spark, data_dir)))


def mean_of_person_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric: the unweighted mean of per-person mean amounts, no bands."""
    facts = tables.metric_facts(spark, data_dir)
    return ops.mean_of_person_means(ops.tag_metrics(facts), list(facts))


def facts_without_person(
    spark: SparkSession, data_dir: str, work_path: str | None = None
) -> DataFrame:
    """Facts of either collection whose passport number matches no person.

    The unmatched passport numbers are found from pre-aggregated sides and
    written to the shared folder first. Read back, their files give Spark
    an exact size, so the final semi join broadcasts them when they are
    small and the fact tables are then filtered without any shuffle; when
    they are not, the join falls back to a sort-merge join.
    """
    tagged = ops.tag_metrics(tables.metric_facts(spark, data_dir))
    path = work_path or fresh_path(spark, "orphan-passports")
    ops.orphan_passports(tagged, tables.people(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return ops.facts_of_passports(tagged, spark.read.parquet(path))


def invalid_fact_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of either collection whose month lies outside 1 to 12."""
    return ops.invalid_months(ops.tag_metrics(tables.metric_facts(spark, data_dir)))


def fact_table_scan(spark: SparkSession, data_dir: str, name: str = "salary") -> DataFrame:
    """A fact collection chosen by name, read with the declared schema."""
    return tables.facts(spark, data_dir, name)


def fact_sql_select(
    spark: SparkSession, data_dir: str, name: str = "salary", text: str | None = None
) -> DataFrame:
    """Run SQL text over a collection registered under its name.

    The default text selects every record; columns come back in upper case.
    """
    keyed.register(tables.facts(spark, data_dir, name), name)
    return keyed.select_sql(spark, text or f"SELECT * FROM `{name}`")


def fact_id_range(spark: SparkSession, data_dir: str, lo: int = DEFAULT_LO) -> DataFrame:
    """Salary records with ``id > lo``."""
    return keyed.id_above(tables.facts(spark, data_dir, "salary"), lo)


def fact_id_range_count(spark: SparkSession, data_dir: str, lo: int = DEFAULT_LO) -> DataFrame:
    """How many salary records have ``id > lo``."""
    return keyed.count_id_above(tables.facts(spark, data_dir, "salary"), lo)


def fact_param_filter(
    spark: SparkSession, data_dir: str, p: int = DEFAULT_PASSPORT, m: int = DEFAULT_MONTH
) -> DataFrame:
    """Salary records with ``passport_number = ? AND month = ?``, bound as values."""
    return keyed.filter_by_parameters(
        spark,
        tables.facts(spark, data_dir, "salary"),
        "salary",
        "passport_number = ? AND month = ?",
        [int(p), int(m)],
    )


def facts_to_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary rows as ``key, value`` pairs keyed by the id as text."""
    return keyed.facts_to_pairs(tables.facts(spark, data_dir, "salary"))


def fact_pairs_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record store's pairs as flat fact rows."""
    return keyed.pairs_to_facts(tables.record_pairs(spark, data_dir))


def _row_count(df: DataFrame) -> int:
    """Rows of a table; Parquet answers this from file footers."""
    return df.count()


def generate_facts(
    spark: SparkSession,
    data_dir: str,
    n: int | None = None,
    unit: int = 100,
    num_partitions: int | None = None,
) -> DataFrame:
    """Generated monthly facts standing in for the salary collection.

    By default as many rows as the salary table holds, so the load grows
    with it; the columns and types are the collection's.
    """
    salary = tables.facts(spark, data_dir, "salary")
    rows = generators.generate_facts(spark, n or _row_count(salary), unit, num_partitions)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in salary.schema.fields])


def generate_range_facts(
    spark: SparkSession, data_dir: str, n: int | None = None, num_partitions: int | None = 2
) -> DataFrame:
    """Generated range records standing in for salary, keyed by i as text.

    By default as many rows as the salary table holds, up to the ten
    million for which the derived fields fit in INT.
    """
    salary = tables.facts(spark, data_dir, "salary")
    count = n or min(_row_count(salary), generators.MAX_RANGE_FACTS)
    rows = generators.generate_range_facts(spark, count, num_partitions)
    return rows.select("key", *[F.col(f.name).cast(f.dataType) for f in salary.schema.fields])
