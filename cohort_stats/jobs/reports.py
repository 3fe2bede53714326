"""Report jobs: the age-band report and its variants over stored tables.

Each job takes the Spark session and the folder of input tables, plus its
parameters, and returns the result as a DataFrame; nothing runs until the
caller acts on it, except where a job must write an output first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_stats.functions.bands import COMPAT, CONTIGUOUS, bands_from_table
from cohort_stats.functions.dates import LENIENT, STRICT
from cohort_stats.jobs import sql_parts, tables
from cohort_stats.jobs.stores import written_latest_changes
from cohort_stats.operators.changes import upsert
from cohort_stats.operators.facts import tag_metrics
from cohort_stats.operators.people import typed_people
from cohort_stats.plans import report as plans
from cohort_stats.plans.shapes import report_as_lines, report_as_map
from cohort_stats.session import fresh_path, resolve_year
from cohort_stats.sources import readers, writers

METRICS = ("salary", "trips")

# The report: mean over a band's people of each person's mean amount, compat bands.
AGE_BAND_REPORT_SQL = sql_parts.report_sql()

# The same report with the bands the documentation describes: no gaps.
AGE_BAND_REPORT_CONTIGUOUS_SQL = sql_parts.report_sql(bands=sql_parts.CONTIGUOUS_BANDS)

# The report when impossible calendar days make a birth date unknown.
AGE_BAND_REPORT_NULL_DATES_SQL = sql_parts.report_sql(year_expr=sql_parts.STRICT_YEAR)

# The report for each month of the facts; month 0 takes all facts of months outside 1 to 12.
AGE_BAND_REPORT_BY_MONTH_SQL = f"""
WITH facts AS (
  SELECT metric, passport_number, amount, CASE WHEN month BETWEEN 1 AND 12 THEN month ELSE 0 END AS month
  FROM ({sql_parts.BOTH_FACTS})
),
bands AS ({sql_parts.COMPAT_BANDS}),
members AS (
  SELECT DISTINCT y.passport, b.band_order
  FROM (SELECT passport, {{as_of_year}} - {sql_parts.LENIENT_YEAR} AS age FROM citizens) y
  JOIN bands b ON {sql_parts.IN_BAND}
),
means AS (SELECT metric, month, passport_number, avg(amount) AS m FROM facts GROUP BY ALL),
vals AS (
  SELECT metric, month, band_order, avg(m) AS v
  FROM members JOIN means ON passport = passport_number GROUP BY ALL
)
SELECT t.metric, CAST(r.month AS INTEGER) AS month, CAST(b.band_order AS INTEGER) AS band_order, b.band,
       CAST(coalesce(v.v, 0.0) AS DOUBLE) AS avg_value
FROM (VALUES ('salary'), ('trips')) AS t(metric) CROSS JOIN range(13) AS r(month) CROSS JOIN bands b
LEFT JOIN vals v ON v.metric = t.metric AND v.month = r.month AND v.band_order = b.band_order
"""

# The salary half of the report.
SALARY_BY_AGE_BAND_SQL = sql_parts.report_sql(
    facts="SELECT 'salary' AS metric, * FROM salary", metrics="('salary')"
)

# The trips half of the report.
TRIPS_BY_AGE_BAND_SQL = sql_parts.report_sql(
    facts="SELECT 'trips' AS metric, * FROM trips", metrics="('trips')"
)

# The report over people delivered as text: passports are read as numbers first.
AGE_BAND_REPORT_CSV_PEOPLE_SQL = sql_parts.report_sql(
    people=(
        "SELECT TRY_CAST(regexp_extract(passport, '^[ \\t]*([+-]?[0-9]+)[ \\t]*$', 1) AS BIGINT) "
        "AS passport, birth_date FROM citizens_text"
    )
)

# The report over the fact collections after the change log has been applied.
AGE_BAND_REPORT_AFTER_CHANGES_SQL = sql_parts.report_sql(facts=sql_parts.CHANGED_FACTS)

# The report with its bands read from the stored compat preset.
AGE_BAND_REPORT_TABLE_BANDS_SQL = sql_parts.report_sql(
    bands="SELECT DISTINCT band_order, band, min_age, max_age FROM age_bands WHERE preset = 'compat'"
)

# How many people and facts stand behind each report value.
AGE_BAND_POPULATION_SQL = """
WITH years AS (
  SELECT passport, {year} AS birth_year FROM citizens WHERE passport IS NOT NULL
),
bands AS ({bands}),
members AS (
  SELECT DISTINCT y.passport, b.band_order
  FROM (SELECT passport, {{as_of_year}} - birth_year AS age FROM years WHERE birth_year IS NOT NULL) y
  JOIN bands b ON {in_band}
),
facts AS ({facts}),
per_person AS (SELECT metric, passport_number, count(*) AS n FROM facts GROUP BY ALL),
metrics AS (SELECT * FROM (VALUES ('salary'), ('trips')) AS t(metric))
SELECT mt.metric, CAST(b.band_order AS INTEGER) AS band_order, b.band,
  (SELECT count(*) FROM members m WHERE m.band_order = b.band_order) AS people_in_band,
  (SELECT count(*) FROM members m JOIN per_person p ON p.passport_number = m.passport
    AND p.metric = mt.metric WHERE m.band_order = b.band_order) AS people_with_facts,
  (SELECT CAST(coalesce(sum(p.n), 0) AS BIGINT) FROM members m JOIN per_person p
    ON p.passport_number = m.passport AND p.metric = mt.metric
    WHERE m.band_order = b.band_order) AS facts
FROM metrics mt CROSS JOIN bands b ORDER BY 1, 2
""".format(
    year=sql_parts.LENIENT_YEAR,
    bands=sql_parts.COMPAT_BANDS,
    in_band=sql_parts.IN_BAND,
    facts=sql_parts.BOTH_FACTS,
)

# Each person's mean per metric within each band: the drill-down of the report.
BAND_PERSON_MEANS_SQL = """
WITH years AS (
  SELECT passport, {year} AS birth_year FROM citizens WHERE passport IS NOT NULL
),
bands AS ({bands}),
members AS (
  SELECT DISTINCT y.passport, b.band_order, b.band
  FROM (SELECT passport, {{as_of_year}} - birth_year AS age FROM years WHERE birth_year IS NOT NULL) y
  JOIN bands b ON {in_band}
),
facts AS ({facts})
SELECT f.metric, CAST(m.band_order AS INTEGER) AS band_order, m.band, m.passport,
  count(*) AS facts, avg(f.amount) AS mean_amount
FROM members m JOIN facts f ON f.passport_number = m.passport
GROUP BY f.metric, m.band_order, m.band, m.passport
ORDER BY 1, 2, 4
""".format(
    year=sql_parts.LENIENT_YEAR,
    bands=sql_parts.COMPAT_BANDS,
    in_band=sql_parts.IN_BAND,
    facts=sql_parts.BOTH_FACTS,
)

# The report for each as-of year of a range.
AGE_BAND_REPORT_YEARLY_SQL = """
WITH years AS (
  SELECT passport, {year} AS birth_year FROM citizens WHERE passport IS NOT NULL
),
bands AS ({bands}),
as_of_years AS (SELECT CAST(range AS INTEGER) AS as_of_year FROM range({{first_year}}, {{last_year}} + 1)),
members AS (
  SELECT DISTINCT y.as_of_year, y.passport, b.band_order
  FROM (SELECT a.as_of_year, p.passport, a.as_of_year - p.birth_year AS age
        FROM as_of_years a CROSS JOIN years p WHERE p.birth_year IS NOT NULL) y
  JOIN bands b ON {in_band}
),
facts AS ({facts}),
person_means AS (
  SELECT metric, passport_number, avg(amount) AS mean_amount FROM facts GROUP BY metric, passport_number
),
vals AS (
  SELECT m.as_of_year, f.metric, m.band_order, avg(f.mean_amount) AS v
  FROM members m JOIN person_means f ON f.passport_number = m.passport
  GROUP BY m.as_of_year, f.metric, m.band_order
),
metrics AS (SELECT * FROM (VALUES ('salary'), ('trips')) AS t(metric))
SELECT a.as_of_year, mt.metric, CAST(b.band_order AS INTEGER) AS band_order, b.band,
  CAST(coalesce(v.v, 0.0) AS DOUBLE) AS avg_value
FROM as_of_years a CROSS JOIN metrics mt CROSS JOIN bands b
LEFT JOIN vals v ON v.as_of_year = a.as_of_year AND v.metric = mt.metric AND v.band_order = b.band_order
ORDER BY 1, 2, 3
""".format(
    year=sql_parts.LENIENT_YEAR,
    bands=sql_parts.COMPAT_BANDS,
    in_band=sql_parts.IN_BAND,
    facts=sql_parts.BOTH_FACTS,
)

# The report as one map from metric to its band values, youngest band first.
AGE_BAND_REPORT_MAP_SQL = f"""
WITH r AS ({AGE_BAND_REPORT_SQL}),
per_metric AS (SELECT metric, list(avg_value ORDER BY band_order) AS vals FROM r GROUP BY metric)
SELECT map_from_entries(list(struct_pack(k := metric, v := vals))) AS report FROM per_metric
"""

# The report as console lines: band, comma, value; salary lines first.
AGE_BAND_REPORT_LINES_SQL = f"""
WITH r AS ({AGE_BAND_REPORT_SQL})
SELECT CAST(row_number() OVER (ORDER BY CASE metric WHEN 'salary' THEN 0 ELSE 1 END, band_order)
  AS INTEGER) AS line_no, metric, band, band || ',' || CAST(avg_value AS VARCHAR) AS line
FROM r
"""


def _people(spark: SparkSession, data_dir: str, people_path: str | None, people_format: str) -> DataFrame:
    path = people_path or readers.table_path(data_dir, "citizens")
    return readers.read_people(spark, path, people_format)


def age_band_report(
    spark: SparkSession,
    data_dir: str,
    as_of_year: int | None = None,
    people_path: str | None = None,
    people_format: str = "parquet",
    salary: str = "salary",
    trips: str = "trips",
) -> DataFrame:
    """Main job: per metric and compat age band, the mean of per-person means.

    People come from ``people_path`` (default: the ``citizens`` table of the
    data folder) as Parquet or JSON lines with the declared schema; the fact
    collections are chosen by name. The as-of year defaults to the clock's.
    Six rows; an empty band reports 0.0.
    """
    people = _people(spark, data_dir, people_path, people_format)
    facts = tables.metric_facts(spark, data_dir, salary, trips)
    return plans.band_report(people, facts, resolve_year(as_of_year), COMPAT, LENIENT)


def age_band_report_by_month(
    spark: SparkSession, data_dir: str, as_of_year: int | None = None
) -> DataFrame:
    """The report for each month of the facts, to show how the means move through the year."""
    facts = tables.metric_facts(spark, data_dir, "salary", "trips")
    return plans.band_report_by_month(tables.people(spark, data_dir), facts, resolve_year(as_of_year))


def salary_by_age_band(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """The salary half of the report: three rows, one per compat band."""
    people = tables.people(spark, data_dir)
    facts = {"salary": tables.facts(spark, data_dir, "salary")}
    return plans.band_report(people, facts, resolve_year(as_of_year), COMPAT, LENIENT)


def trips_by_age_band(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """The trips half of the report: three rows, one per compat band."""
    people = tables.people(spark, data_dir)
    facts = {"trips": tables.facts(spark, data_dir, "trips")}
    return plans.band_report(people, facts, resolve_year(as_of_year), COMPAT, LENIENT)


def age_band_report_contiguous(
    spark: SparkSession, data_dir: str, as_of_year: int | None = None
) -> DataFrame:
    """The report with contiguous bands: under 20, 20 to 50, 51 and over."""
    people = tables.people(spark, data_dir)
    facts = tables.metric_facts(spark, data_dir)
    return plans.band_report(people, facts, resolve_year(as_of_year), CONTIGUOUS, LENIENT)


def age_band_report_null_dates(
    spark: SparkSession, data_dir: str, as_of_year: int | None = None
) -> DataFrame:
    """The report under the strict date policy: impossible days count as unknown."""
    people = tables.people(spark, data_dir)
    facts = tables.metric_facts(spark, data_dir)
    return plans.band_report(people, facts, resolve_year(as_of_year), COMPAT, STRICT)


def age_band_report_table_bands(
    spark: SparkSession, data_dir: str, as_of_year: int | None = None, preset: str = "compat"
) -> DataFrame:
    """The report with its bands read from the stored ``age_bands`` presets."""
    bands = bands_from_table(tables.age_bands(spark, data_dir), preset)
    people = tables.people(spark, data_dir)
    facts = tables.metric_facts(spark, data_dir)
    return plans.band_report(people, facts, resolve_year(as_of_year), bands, LENIENT)


def age_band_report_csv_people(
    spark: SparkSession, data_dir: str, as_of_year: int | None = None, people_path: str | None = None
) -> DataFrame:
    """The report with people from their text form; unreadable passports drop out.

    ``people_path`` may name a CSV folder with a header line; by default the
    ``citizens_text`` table of the data folder is used.
    """
    if people_path:
        text = readers.read_people_text(spark, people_path)
    else:
        text = tables.people_text(spark, data_dir)
    facts = tables.metric_facts(spark, data_dir)
    return plans.band_report(typed_people(text), facts, resolve_year(as_of_year), COMPAT, LENIENT)


def age_band_report_after_changes(
    spark: SparkSession, data_dir: str, as_of_year: int | None = None
) -> DataFrame:
    """The report over the fact collections as they stand after the change log.

    The latest change per key is written first; when it is small the facts
    are merged where they are read, and only per-person totals are shuffled.
    """
    latest = written_latest_changes(spark, tables.fact_changes(spark, data_dir))
    merged = upsert(tag_metrics(tables.metric_facts(spark, data_dir)), latest=latest)
    people = tables.people(spark, data_dir)
    return plans.band_report_tagged(
        people, merged, list(METRICS), resolve_year(as_of_year), COMPAT, LENIENT
    )


def age_band_report_yearly(
    spark: SparkSession,
    data_dir: str,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """The report for each as-of year of a range; by default the last ten years."""
    last = resolve_year(last_year)
    first = last - 10 if first_year is None else int(first_year)
    people = tables.people(spark, data_dir)
    facts = tables.metric_facts(spark, data_dir)
    return plans.band_report_yearly(people, facts, first, last, COMPAT, LENIENT)


def age_band_population(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """People and facts behind each report value."""
    people = tables.people(spark, data_dir)
    facts = tables.metric_facts(spark, data_dir)
    return plans.band_population(people, facts, resolve_year(as_of_year), COMPAT, LENIENT)


def band_person_means(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Per metric, band and person: the person's fact count and mean amount."""
    people = tables.people(spark, data_dir)
    facts = tables.metric_facts(spark, data_dir)
    return plans.band_person_means(people, facts, resolve_year(as_of_year), COMPAT, LENIENT)


def age_band_report_map(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """The report as one map from metric to its band values, youngest band first."""
    return report_as_map(age_band_report(spark, data_dir, as_of_year))


def age_band_report_lines(
    spark: SparkSession,
    data_dir: str,
    as_of_year: int | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """The job's console output: six ``band,value`` lines, salary first.

    The lines are written as text with no header to ``output_path`` (a new
    folder under the shared checkpoint folder by default); the returned frame
    reads back the numbered lines stored beside them.
    """
    lines = report_as_lines(
        age_band_report(spark, data_dir, as_of_year), METRICS, [b.order for b in COMPAT]
    )
    out = output_path or fresh_path(spark, "report-lines")
    lines.write.mode("errorifexists").parquet(f"{out}/numbered")
    stored = spark.read.parquet(f"{out}/numbered")
    writers.write_lines(stored.orderBy("line_no"), f"{out}/text")
    return stored


