"""Cohort statistics on Spark.

Joins a table of people (passport, birth date as text) to collections of
monthly facts such as salary or trips abroad, and reports, per age band, the
mean over people of each person's mean monthly amount. Around that report
sit the table operations a data team needs to feed it: reading people from
JSON, CSV or Parquet, validating birth dates, loading and refreshing fact
stores, applying a change log, key lookups and parameterized SQL.

Every batch operation is a DataFrame-to-DataFrame function planned by
Catalyst; ``cohort_stats.jobs`` wires them to tables stored as Parquet files.
"""

from cohort_stats.functions.bands import COMPAT, CONTIGUOUS, PRESETS, AgeBand
from cohort_stats.functions.dates import LENIENT, STRICT
from cohort_stats.plans.report import band_report

__all__ = [
    "AgeBand",
    "COMPAT",
    "CONTIGUOUS",
    "LENIENT",
    "PRESETS",
    "STRICT",
    "band_report",
]
