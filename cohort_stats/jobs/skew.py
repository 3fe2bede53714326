"""Finding the keys whose rows a join must deal over several tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from cohort_stats.operators.joins import heavy_keys
from cohort_stats.session import written

# A key with this many rows is more than one shuffle partition of a few
# hundred megabytes should hold.
HEAVY_KEY_ROWS = 2_000_000


def written_heavy_keys(rows: DataFrame, key: Column, min_rows: int = HEAVY_KEY_ROWS) -> DataFrame | None:
    """The heavy keys of a table, counted once and written; None if there are none."""
    heavy = written(heavy_keys(rows, key, min_rows), "heavy-keys")
    return None if heavy.isEmpty() else heavy
