"""Jobs that explain the report: are its differences real, what moved it, which facts decide it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_stats.jobs import sql_parts, tables
from cohort_stats.jobs.stores import written_latest_changes
from cohort_stats.plans import explanation as plans
from cohort_stats.session import resolve_year

_METRICS = "(VALUES ('salary'), ('trips')) AS t(metric)"

# The difference of each pair of bands, with 1.96 standard errors on either side.
AGE_BAND_DIFFERENCES_SQL = f"""
WITH {sql_parts.BAND_MEMBERS},
means AS (SELECT metric, passport_number, avg(amount) AS m FROM ({sql_parts.BOTH_FACTS}) GROUP BY ALL),
stats AS (
  SELECT metric, band_order, avg(m) AS value, var_samp(m) / count(*) AS e
  FROM members JOIN means ON passport_number = passport GROUP BY ALL HAVING count(*) > 1
)
SELECT t.metric, y.band AS younger_band, o.band AS older_band, b.value - a.value AS difference,
  sqrt(a.e + b.e) AS standard_error, difference - 1.96 * standard_error AS low, difference + 1.96 * standard_error AS high
FROM {_METRICS} CROSS JOIN bands y JOIN bands o ON o.band_order > y.band_order
LEFT JOIN stats a ON a.metric = t.metric AND a.band_order = y.band_order
LEFT JOIN stats b ON b.metric = t.metric AND b.band_order = o.band_order
"""

# Each value of the report before and after the change log, and who joined, left or stayed.
REPORT_CHANGE_EXPLAINED_SQL = f"""
WITH {sql_parts.BAND_MEMBERS},
old_means AS (SELECT metric, passport_number, avg(amount) AS o FROM ({sql_parts.BOTH_FACTS}) GROUP BY ALL),
new_means AS (SELECT metric, passport_number, avg(amount) AS n FROM ({sql_parts.CHANGED_FACTS}) GROUP BY ALL),
persons AS (
  SELECT metric, band_order, o, n FROM old_means FULL JOIN new_means USING (metric, passport_number)
  JOIN members ON passport = passport_number
)
SELECT t.metric, CAST(b.band_order AS INTEGER) AS band_order, b.band,
  coalesce(avg(o), 0.0) AS old_value, coalesce(avg(n), 0.0) AS new_value,
  count(*) FILTER (WHERE o IS NOT NULL AND n IS NOT NULL) AS people_stayed,
  count(*) FILTER (WHERE o IS NULL AND n IS NOT NULL) AS people_joined,
  count(*) FILTER (WHERE o IS NOT NULL AND n IS NULL) AS people_gone,
  coalesce(avg(o) FILTER (WHERE n IS NOT NULL), 0.0) AS stayed_old,
  coalesce(avg(n) FILTER (WHERE o IS NOT NULL), 0.0) AS stayed_new
FROM {_METRICS} CROSS JOIN bands b LEFT JOIN persons p ON p.metric = t.metric AND p.band_order = b.band_order
GROUP BY ALL
"""

# People, facts and amounts that the report uses or leaves out, by reason.
REPORT_FACT_ACCOUNTING_SQL = f"""
WITH {sql_parts.BAND_MEMBERS},
placed AS (
  SELECT f.metric, f.passport_number, f.amount, CASE
    WHEN NOT EXISTS (SELECT 1 FROM citizens c WHERE c.passport = f.passport_number) THEN 'no_person'
    WHEN (SELECT count(*) FROM members m WHERE m.passport = f.passport_number) > 1 THEN 'several_bands'
    WHEN EXISTS (SELECT 1 FROM members m WHERE m.passport = f.passport_number) THEN 'one_band'
    WHEN EXISTS (
      SELECT 1 FROM citizens c WHERE c.passport = f.passport_number AND {sql_parts.LENIENT_YEAR} IS NOT NULL
    ) THEN 'gap_age'
    ELSE 'no_birth_year' END AS outcome
  FROM ({sql_parts.BOTH_FACTS}) f
)
SELECT t.metric, o.outcome, count(DISTINCT p.passport_number) AS people, count(p.amount) AS facts,
  CAST(coalesce(sum(p.amount), 0) AS BIGINT) AS total_amount
FROM {_METRICS}
CROSS JOIN (VALUES ('one_band'), ('several_bands'), ('gap_age'), ('no_birth_year'), ('no_person')) AS o(outcome)
LEFT JOIN placed p ON p.metric = t.metric AND p.outcome = o.outcome
GROUP BY ALL
"""

# Facts without which a band's value would move by more than a thousandth.
FACTS_MOVING_REPORT_SQL = f"""
WITH {sql_parts.BAND_MEMBERS},
facts AS ({sql_parts.BOTH_FACTS}),
persons AS (SELECT metric, passport_number, sum(amount) AS total, count(*) AS n FROM facts GROUP BY ALL),
vals AS (
  SELECT metric, band_order, sum(total / n) AS s, count(*) AS people, avg(total / n) AS avg_value
  FROM persons JOIN members ON passport = passport_number GROUP BY ALL
)
SELECT metric, CAST(band_order AS INTEGER) AS band_order, band, id, passport_number, month, amount, avg_value,
  CASE WHEN n > 1 THEN (s - total / n + (total - amount) / (n - 1)) / people
    WHEN people > 1 THEN (s - total / n) / (people - 1) ELSE 0.0 END AS value_without
FROM facts JOIN persons USING (metric, passport_number) JOIN members ON passport = passport_number
JOIN vals USING (metric, band_order) JOIN bands USING (band_order)
WHERE abs(value_without - avg_value) > 0.001 * abs(avg_value)
"""


def age_band_differences(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Whether the bands really differ in salary and trips, or only by chance."""
    people, facts = tables.people(spark, data_dir), tables.metric_facts(spark, data_dir)
    return plans.band_differences(people, facts, resolve_year(as_of_year))


def report_change_explained(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Why the report moved after the change log: other people, or other amounts of the same people."""
    latest = written_latest_changes(spark, tables.fact_changes(spark, data_dir))
    people, facts = tables.people(spark, data_dir), tables.metric_facts(spark, data_dir)
    return plans.report_change(people, facts, latest, resolve_year(as_of_year))


def report_fact_accounting(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """How many facts the report uses, counts in several bands or leaves out, and why."""
    people, facts = tables.people(spark, data_dir), tables.metric_facts(spark, data_dir)
    return plans.fact_accounting(people, facts, resolve_year(as_of_year))


def facts_moving_report(
    spark: SparkSession, data_dir: str, as_of_year: int | None = None, share: float = 0.001
) -> DataFrame:
    """Single facts that decide a value of the report, to be checked before it is published."""
    people, facts = tables.people(spark, data_dir), tables.metric_facts(spark, data_dir)
    return plans.decisive_facts(people, facts, resolve_year(as_of_year), share)
