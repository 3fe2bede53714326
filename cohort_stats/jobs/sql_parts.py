"""Building blocks of the SQL that states what each job returns.

The SQL runs on a plain SQL engine (it is written for DuckDB) over the same
tables registered as views under their names; tests compare each job with
it. It is deliberately naive - one query per statement of the rules - and
shares nothing with the Spark plans.
"""

from __future__ import annotations

# Exact birth-date text: year, month 1-12 and day 1-31, optional leading zeros.
DATE_PATTERN = "^[0-9]{4}-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$"

LENIENT_YEAR = (
    f"CASE WHEN regexp_matches(birth_date, '{DATE_PATTERN}') "
    "THEN TRY_CAST(substr(birth_date, 1, 4) AS INTEGER) END"
)

_Y = "TRY_CAST(split_part(birth_date, '-', 1) AS INTEGER)"
_M = "TRY_CAST(split_part(birth_date, '-', 2) AS INTEGER)"
_D = "TRY_CAST(split_part(birth_date, '-', 3) AS INTEGER)"
DAY_EXISTS = (
    f"{_D} <= CASE WHEN {_M} = 2 THEN CASE WHEN ({_Y} % 4 = 0 AND {_Y} % 100 <> 0) "
    f"OR {_Y} % 400 = 0 THEN 29 ELSE 28 END WHEN {_M} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
)
STRICT_YEAR = (
    f"CASE WHEN regexp_matches(birth_date, '{DATE_PATTERN}') AND {DAY_EXISTS} "
    "THEN TRY_CAST(substr(birth_date, 1, 4) AS INTEGER) END"
)

# Band presets as rows: the compat bands leave ages 20 and 51 out.
COMPAT_BANDS = (
    "SELECT * FROM (VALUES (1, 'under_twenty', NULL, 19), (2, 'twenty_2_fifty', 21, 50), "
    "(3, 'over_fifty', 52, NULL)) AS t(band_order, band, min_age, max_age)"
)
CONTIGUOUS_BANDS = (
    "SELECT * FROM (VALUES (1, 'under_twenty', NULL, 19), (2, 'twenty_2_fifty', 20, 50), "
    "(3, 'over_fifty', 51, NULL)) AS t(band_order, band, min_age, max_age)"
)

IN_BAND = "(y.age >= coalesce(b.min_age, y.age) AND y.age <= coalesce(b.max_age, y.age))"

BOTH_FACTS = (
    "SELECT 'salary' AS metric, * FROM salary UNION ALL SELECT 'trips' AS metric, * FROM trips"
)

# Both fact tables after the change log: the latest change of a key stands for its record.
CHANGED_FACTS = """
SELECT metric, id, passport_number, month, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY metric, id ORDER BY prio DESC, seq DESC) AS rn FROM (
    SELECT metric, id, passport_number, month, amount, seq, 1 AS prio FROM fact_changes
    UNION ALL SELECT 'salary', id, passport_number, month, amount, NULL, 0 FROM salary
    UNION ALL SELECT 'trips', id, passport_number, month, amount, NULL, 0 FROM trips
  )
) WHERE rn = 1"""

# The people of each band, as the first parts of a WITH clause.
BAND_MEMBERS = f"""
bands AS ({COMPAT_BANDS}),
members AS (
  SELECT DISTINCT y.passport, b.band_order
  FROM (SELECT passport, {{as_of_year}} - {LENIENT_YEAR} AS age FROM citizens WHERE passport IS NOT NULL) y
  JOIN bands b ON {IN_BAND}
)"""


def bind(sql: str, **params: object) -> str:
    """Fill ``{name}`` placeholders with literal values (numbers only)."""
    for name, value in params.items():
        if not isinstance(value, int):
            raise TypeError(f"{name} must be an integer")
        sql = sql.replace("{" + name + "}", str(value))
    return sql


def report_sql(
    people: str = "SELECT passport, birth_date FROM citizens",
    year_expr: str = LENIENT_YEAR,
    bands: str = COMPAT_BANDS,
    facts: str = BOTH_FACTS,
    metrics: str = "('salary'), ('trips')",
) -> str:
    """The report as SQL with an ``{as_of_year}`` placeholder left in."""
    return f"""
WITH people AS ({people}),
years AS (
  SELECT passport, {year_expr} AS birth_year FROM people WHERE passport IS NOT NULL
),
bands AS ({bands}),
members AS (
  SELECT DISTINCT y.passport, b.band_order
  FROM (SELECT passport, {{as_of_year}} - birth_year AS age FROM years WHERE birth_year IS NOT NULL) y
  JOIN bands b ON {IN_BAND}
),
facts AS ({facts}),
person_means AS (
  SELECT metric, passport_number, avg(amount) AS mean_amount FROM facts GROUP BY metric, passport_number
),
vals AS (
  SELECT f.metric, m.band_order, avg(f.mean_amount) AS v
  FROM members m JOIN person_means f ON f.passport_number = m.passport
  GROUP BY f.metric, m.band_order
),
metrics AS (SELECT * FROM (VALUES {metrics}) AS t(metric))
SELECT mt.metric, CAST(b.band_order AS INTEGER) AS band_order, b.band,
       CAST(coalesce(v.v, 0.0) AS DOUBLE) AS avg_value
FROM metrics mt CROSS JOIN bands b
LEFT JOIN vals v ON v.metric = mt.metric AND v.band_order = b.band_order
ORDER BY mt.metric, b.band_order
"""
