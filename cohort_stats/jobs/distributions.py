"""Jobs on how salary and trips are distributed within the age bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_stats.jobs import sql_parts, tables
from cohort_stats.plans import distribution as plans
from cohort_stats.session import resolve_year

_MEMBERS = f"""{sql_parts.BAND_MEMBERS},
means AS (SELECT metric, passport_number, avg(amount) AS m FROM ({sql_parts.BOTH_FACTS}) GROUP BY ALL)"""

# The quartiles of people's means; each is the smallest mean that enough people do not exceed.
AGE_BAND_QUARTILES_SQL = f"""
WITH {_MEMBERS},
placed AS (
  SELECT metric, band_order, m, count(*) OVER (PARTITION BY metric, band_order ORDER BY m) AS upto,
    count(*) OVER (PARTITION BY metric, band_order) AS n
  FROM members JOIN means ON passport_number = passport
)
SELECT t.metric, CAST(b.band_order AS INTEGER) AS band_order, b.band, count(p.m) AS people,
  coalesce(min(p.m) FILTER (WHERE 4 * upto >= n), 0.0) AS lower_quartile,
  coalesce(min(p.m) FILTER (WHERE 2 * upto >= n), 0.0) AS median,
  coalesce(min(p.m) FILTER (WHERE 4 * upto >= 3 * n), 0.0) AS upper_quartile
FROM (VALUES ('salary'), ('trips')) AS t(metric) CROSS JOIN bands b
LEFT JOIN placed p ON p.metric = t.metric AND p.band_order = b.band_order
GROUP BY t.metric, b.band_order, b.band
"""

# Mean salary and trips in each fifth of a band's people by salary; equal salaries share a fifth.
TRIPS_BY_SALARY_GROUP_SQL = f"""
WITH {_MEMBERS},
placed AS (
  SELECT band_order, s.m AS salary, t.m AS trips, count(*) OVER (PARTITION BY band_order) AS n,
    rank() OVER (PARTITION BY band_order ORDER BY s.m) - 1 AS below
  FROM members
  JOIN means s ON s.passport_number = passport AND s.metric = 'salary'
  JOIN means t ON t.passport_number = passport AND t.metric = 'trips'
)
SELECT CAST(b.band_order AS INTEGER) AS band_order, b.band, CAST(1 + 5 * below // n AS INTEGER) AS salary_group,
  count(*) AS people, avg(salary) AS avg_salary, avg(trips) AS avg_trips
FROM placed JOIN bands b USING (band_order) GROUP BY ALL
"""


def age_band_quartiles(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """How people's mean salary and trips are spread within each band, whatever a few extreme amounts do."""
    people, facts = tables.people(spark, data_dir), tables.metric_facts(spark, data_dir)
    return plans.band_quartiles(people, facts, resolve_year(as_of_year))


def trips_by_salary_group(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Whether better-paid people travel more: mean trips in each fifth of a band's people by salary."""
    people, facts = tables.people(spark, data_dir), tables.metric_facts(spark, data_dir)
    found = plans.means_by_group(people, facts["salary"], facts["trips"], resolve_year(as_of_year))
    return found.toDF("band_order", "band", "salary_group", "people", "avg_salary", "avg_trips")
