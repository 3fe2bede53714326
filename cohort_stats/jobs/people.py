"""People jobs: reading, validating and banding the people table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_stats.functions.bands import COMPAT
from cohort_stats.functions.dates import LENIENT, STRICT
from cohort_stats.jobs import sql_parts, tables
from cohort_stats.operators import people as ops
from cohort_stats.session import fresh_path, resolve_year
from cohort_stats.sources import readers, writers

_log = logging.getLogger(__name__)

_LENIENT = sql_parts.LENIENT_YEAR

# Birth year of every people row; impossible days keep their year.
PERSON_BIRTH_YEARS_SQL = f"SELECT passport, birth_date, {_LENIENT} AS birth_year FROM citizens"

# Birth year of every people row; only real calendar dates count.
PERSON_BIRTH_YEARS_STRICT_SQL = (
    f"SELECT passport, birth_date, {sql_parts.STRICT_YEAR} AS birth_year FROM citizens"
)

# Age in calendar years as of a year for every people row.
PERSON_AGES_SQL = (
    f"SELECT passport, birth_date, CAST({{as_of_year}} - ({_LENIENT}) AS INTEGER) AS age FROM citizens"
)

# Rows of people aged 19 or less, future birth years included.
PEOPLE_UNDER_TWENTY_SQL = (
    f"SELECT * FROM (SELECT passport, birth_date, {_LENIENT} AS birth_year FROM citizens) "
    "WHERE birth_year > {as_of_year} - 20"
)

# Rows of people aged 21 to 50.
PEOPLE_TWENTY_TO_FIFTY_SQL = (
    f"SELECT * FROM (SELECT passport, birth_date, {_LENIENT} AS birth_year FROM citizens) "
    "WHERE birth_year BETWEEN {as_of_year} - 50 AND {as_of_year} - 21"
)

# Rows of people aged 52 or more.
PEOPLE_OVER_FIFTY_SQL = (
    f"SELECT * FROM (SELECT passport, birth_date, {_LENIENT} AS birth_year FROM citizens) "
    "WHERE birth_year < {as_of_year} - 51"
)

# Each person's distinct compat band memberships.
PEOPLE_IN_BANDS_SQL = f"""
WITH bands AS ({sql_parts.COMPAT_BANDS})
SELECT DISTINCT y.passport, CAST(b.band_order AS INTEGER) AS band_order, b.band
FROM (SELECT passport, {{as_of_year}} - ({_LENIENT}) AS age FROM citizens WHERE passport IS NOT NULL) y
JOIN bands b ON y.age IS NOT NULL AND {sql_parts.IN_BAND}
ORDER BY 1, 2
"""

# Birth-date validation status of every people row.
PEOPLE_DATE_VALIDATION_SQL = f"""
SELECT passport, birth_date,
  CASE WHEN birth_date IS NULL THEN 'missing'
       WHEN NOT regexp_matches(birth_date, '{sql_parts.DATE_PATTERN}') THEN 'unreadable'
       WHEN {sql_parts.DAY_EXISTS} THEN 'valid'
       ELSE 'rolled_over' END AS status,
  {_LENIENT} AS birth_year
FROM citizens
"""

# Passports recorded with two or more distinct birth years.
CONFLICTING_BIRTH_DATES_SQL = f"""
SELECT passport, count(*) AS citizen_rows,
  list_sort(list_distinct(list({_LENIENT}))) AS birth_years
FROM citizens WHERE passport IS NOT NULL
GROUP BY passport HAVING count(DISTINCT {_LENIENT}) >= 2
ORDER BY passport
"""

# People text turned into typed rows.
PEOPLE_TEXT_NORMALIZE_SQL = """
SELECT passport AS passport_text,
  TRY_CAST(regexp_extract(passport, '^[ \\t]*([+-]?[0-9]+)[ \\t]*$', 1) AS BIGINT) AS passport,
  birth_date,
  TRY_CAST(regexp_extract(passport, '^[ \\t]*([+-]?[0-9]+)[ \\t]*$', 1) AS BIGINT) IS NOT NULL
    AS passport_ok
FROM citizens_text
"""

# How many people-text rows have a passport that cannot be read.
PEOPLE_TEXT_UNREADABLE_COUNT_SQL = """
SELECT count(*) FILTER (
  WHERE TRY_CAST(regexp_extract(passport, '^[ \\t]*([+-]?[0-9]+)[ \\t]*$', 1) AS BIGINT) IS NULL
) AS unreadable
FROM citizens_text
"""

# Exact repeated people rows removed.
PEOPLE_DISTINCT_SQL = "SELECT DISTINCT passport, birth_date FROM citizens"

# People with no facts in either collection.
PEOPLE_WITHOUT_FACTS_SQL = """
SELECT passport, count(*) AS citizen_rows FROM citizens
WHERE passport IS NOT NULL
  AND passport NOT IN (SELECT passport_number FROM salary)
  AND passport NOT IN (SELECT passport_number FROM trips)
GROUP BY passport ORDER BY passport
"""

# People read back from their JSON-lines form: the rows as they were.
PEOPLE_JSON_READ_SQL = "SELECT passport, birth_date FROM citizens"

# People read back from their CSV form: the text rows as they were.
PEOPLE_CSV_READ_SQL = "SELECT passport, birth_date FROM citizens_text"


# Passports whose birth years differ between the two deliveries, or that one of them lacks.
PEOPLE_SOURCES_RECONCILE_SQL = f"""
WITH a AS (
  SELECT passport, coalesce(list_sort(list(DISTINCT y) FILTER (WHERE y IS NOT NULL)), []) AS years
  FROM (SELECT passport, {sql_parts.LENIENT_YEAR} AS y FROM citizens) WHERE passport IS NOT NULL GROUP BY passport
),
b AS (
  SELECT passport, coalesce(list_sort(list(DISTINCT y) FILTER (WHERE y IS NOT NULL)), []) AS years
  FROM (
    SELECT TRY_CAST(regexp_extract(passport, '^[ \\t]*([+-]?[0-9]+)[ \\t]*$', 1) AS BIGINT) AS passport,
      {sql_parts.LENIENT_YEAR} AS y
    FROM citizens_text
  ) WHERE passport IS NOT NULL GROUP BY passport
)
SELECT coalesce(a.passport, b.passport) AS passport,
  CASE WHEN b.passport IS NULL THEN 'only_json' WHEN a.passport IS NULL THEN 'only_csv' ELSE 'birth_year' END AS difference,
  coalesce(a.years, []) AS json_years, coalesce(b.years, []) AS csv_years
FROM a FULL JOIN b ON a.passport = b.passport
WHERE a.years IS DISTINCT FROM b.years
"""


def person_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every people row with its birth year under the lenient date policy."""
    return ops.with_birth_year(tables.people(spark, data_dir), LENIENT)


def person_birth_years_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every people row with its birth year under the strict date policy."""
    return ops.with_birth_year(tables.people(spark, data_dir), STRICT)


def person_ages(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Every people row with its age in calendar years as of the year."""
    return ops.with_age(tables.people(spark, data_dir), resolve_year(as_of_year), LENIENT)


def _band_rows(spark: SparkSession, data_dir: str, order: int, as_of_year: int | None) -> DataFrame:
    band = next(b for b in COMPAT if b.order == order)
    return ops.people_in_band(tables.people(spark, data_dir), band, resolve_year(as_of_year), LENIENT)


def people_under_twenty(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """People rows aged 19 or less as of the year, future birth years included."""
    return _band_rows(spark, data_dir, 1, as_of_year)


def people_twenty_to_fifty(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """People rows aged 21 to 50 as of the year."""
    return _band_rows(spark, data_dir, 2, as_of_year)


def people_over_fifty(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """People rows aged 52 or more as of the year."""
    return _band_rows(spark, data_dir, 3, as_of_year)


def people_in_bands(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Distinct ``(passport, band_order, band)`` memberships as of the year."""
    return ops.band_memberships(tables.people(spark, data_dir), COMPAT, resolve_year(as_of_year), LENIENT)


def people_date_validation(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Classify every people row's birth date and split the table on it.

    One pass writes both outputs as partitions of one folder: rows whose
    date is missing or unreadable land in ``<output>/output=quarantine``,
    the others form the clean people table in ``<output>/output=clean``.
    The returned frame reads both back with their classification.
    """
    out = output_path or fresh_path(spark, "people-validation")
    classified = ops.validate_birth_dates(tables.people(spark, data_dir)).withColumn(
        "output",
        F.when(ops.is_quarantined(F.col("status")), F.lit("quarantine")).otherwise(F.lit("clean")),
    )
    classified.write.mode("errorifexists").partitionBy("output").parquet(out)
    return spark.read.schema(classified.schema).parquet(out).select("passport", "birth_date", "status", "birth_year")


def quarantined_people(spark: SparkSession, validation_path: str) -> DataFrame:
    """Rows set aside by :func:`people_date_validation`."""
    return spark.read.parquet(validation_path).where(F.col("output") == "quarantine").drop("output")


def clean_people(spark: SparkSession, validation_path: str) -> DataFrame:
    """The clean people table written by :func:`people_date_validation`."""
    return (
        spark.read.parquet(validation_path)
        .where(F.col("output") == "clean")
        .select("passport", "birth_date")
    )


def conflicting_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passports recorded with more than one birth year."""
    return ops.conflicting_birth_years(tables.people(spark, data_dir), LENIENT)


def people_text_normalize(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """People text with passports read as numbers and a flag for unreadable ones.

    The typed rows are written to ``<output>/people`` and the number of rows
    whose passport cannot be read to ``<output>/unreadable`` (one row,
    computed from the written table, so the people text is read once); the
    count is also logged. Returns the written typed rows.
    """
    out = output_path or fresh_path(spark, "people-normalized")
    ops.people_from_text(tables.people_text(spark, data_dir)).write.mode("errorifexists").parquet(
        f"{out}/people"
    )
    typed = spark.read.parquet(f"{out}/people")
    summary = unreadable_passports(typed)
    summary.write.mode("errorifexists").parquet(f"{out}/unreadable")
    count = spark.read.parquet(f"{out}/unreadable").first()[0]
    _log.info("people text: %d rows with a passport that cannot be read", count)
    return typed


def unreadable_passports(normalized: DataFrame) -> DataFrame:
    """One row, ``unreadable``: how many rows have a passport that cannot be read."""
    return normalized.agg(F.count(F.when(~F.col("passport_ok"), F.lit(1))).alias("unreadable"))


def people_text_unreadable_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: how many people-text rows have a passport that cannot be read."""
    return unreadable_passports(ops.people_from_text(tables.people_text(spark, data_dir)))


def people_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """People with exact repeated rows removed."""
    return ops.distinct_people(tables.people(spark, data_dir))


def people_without_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct passports with no salary and no trips facts, with their row counts.

    Facts are reduced to their distinct passport numbers before the anti
    join, on the map side, so the fact tables are never shuffled whole.
    """
    counted = (
        tables.people(spark, data_dir)
        .where(F.col("passport").isNotNull())
        .groupBy("passport")
        .agg(F.count(F.lit(1)).alias("citizen_rows"))
    )
    with_facts = (
        tables.facts(spark, data_dir, "salary")
        .select(F.col("passport_number").cast("long").alias("passport"))
        .unionByName(
            tables.facts(spark, data_dir, "trips").select(
                F.col("passport_number").cast("long").alias("passport")
            )
        )
        .distinct()
    )
    return counted.join(with_facts, "passport", "left_anti")


def people_json_read(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write people as JSON lines to a folder and read them back with the declared schema."""
    out = output_path or fresh_path(spark, "people-json")
    writers.write_people_json(tables.people(spark, data_dir), out)
    return readers.read_people(spark, out, "json")


def people_csv_read(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write people text as CSV with a header and read it back, every column text."""
    out = output_path or fresh_path(spark, "people-csv")
    writers.write_people_csv(tables.people_text(spark, data_dir), out)
    return readers.read_people_text(spark, out)


def people_sources_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone whom the JSON and the CSV delivery of people do not describe alike for the report."""
    return ops.differing_people(tables.people(spark, data_dir), tables.people_text(spark, data_dir))
