"""Change logs applied to keyed collections.

A change log holds full new records with a source sequence number ``seq``
that is unique per key change; a higher ``seq`` is later. Deliveries may
repeat and arrive late, so the result depends only on the highest ``seq``
per key, never on arrival order or on ``changed_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD = ["passport_number", "month", "amount"]
KEY = ["metric", "id"]

#: Sequence numbers that are put in order together. A key has at most so many changes among them.
STRETCH = 1_000_000

#: Most changed keys that are sent whole to every executor.
MOST_BROADCAST_KEYS = 1_000_000

#: Records and changes that a task matches when the changes are too many for that.
TASK_ROWS = 500_000


def latest_changes(changes: DataFrame, keys: Sequence[str] = KEY, counted: bool = True) -> DataFrame:
    """One row per key: the change with the highest ``seq``, and ``changes``.

    ``changes`` counts distinct ``seq`` values, so repeated deliveries count
    once; that takes another shuffle, which ``counted=False`` saves. Each field is taken with its own ``max_by`` over ``seq``: rows
    sharing a key's highest ``seq`` are identical copies, so the fields
    always come from one change, and primitive buffers keep the aggregation
    hash-based with a map-side combine, so a key changed very often still
    ships one partial row per task.
    """
    keys = list(keys)
    payload = [c for c in changes.columns if c not in keys and c != "seq"]
    return changes.groupBy(*keys).agg(
        *[F.max_by(c, "seq").alias(c) for c in payload],
        F.max("seq").alias("seq"),
        *([F.count_distinct("seq").alias("changes")] if counted else []),
    )


def match_changes(base: DataFrame, latest: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """``base`` joined to the latest changes (``left`` or ``left_anti``) without sorting either.

    Few changes are broadcast, and the base stays where it is read. Otherwise
    both are dealt out by key into tasks of about ``TASK_ROWS`` rows, so a
    task's memory stays the same when the tables grow. Rows are counted first:
    both sides should be read from storage.
    """
    keys, changed = list(keys), latest.count()
    if changed <= MOST_BROADCAST_KEYS:
        return base.join(F.broadcast(latest), keys, how)
    tasks = (base.count() + changed) // TASK_ROWS + 1
    return base.repartition(tasks, *keys).join(latest.repartition(tasks, *keys).hint("shuffle_hash"), keys, how)


def upsert(
    base: DataFrame,
    changes: DataFrame | None = None,
    keys: Sequence[str] = KEY,
    record: Sequence[str] = RECORD,
    latest: DataFrame | None = None,
) -> DataFrame:
    """Apply a change log to a keyed collection; nothing is deleted.

    For each key with changes the latest change replaces the base record or
    inserts a new one; other keys keep their base record. Base rows whose
    key changed are removed with an anti join and the latest changes are
    added, so when the latest changes are small enough to broadcast the base
    is filtered where it is read and never shuffled. ``latest`` may pass
    :func:`latest_changes` precomputed and written to storage; the base is
    then never sorted either (:func:`match_changes`). Re-applying the same
    changes gives the same rows.
    """
    keys, record = list(keys), list(record)
    base = base.select(*keys, *record)
    if latest is None:
        if changes is None:
            raise ValueError("pass the changes or their latest_changes")
        latest = latest_changes(changes.select(*keys, *record, "seq"), keys, counted=False)
        unchanged = base.join(latest.select(*keys), keys, "left_anti")
    else:
        unchanged = match_changes(base, latest.select(*keys), keys, "left_anti")
    return unchanged.unionByName(latest.select(*keys, *record))


def version_history(base: DataFrame, changes: DataFrame, touched: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Every version of every record, and the changes between which it held.

    ``base`` holds the first versions, ``changes`` the later ones, and
    ``touched`` the base records that have changes (:func:`changed_records`).
    ``version`` counts from 1, ``from_seq`` is null for base records and
    ``to_seq`` for current ones. Repeated deliveries count once.

    A key that changes all the time is not put in order by one task: its
    changes are numbered within stretches of the sequence, and the stretches
    are then strung together.
    """
    distinct = changes.select(*KEY, *RECORD, "seq").dropDuplicates([*KEY, "seq"])
    distinct = distinct.withColumn("_stretch", F.floor(F.col("seq") / F.lit(int(stretch))))
    within = Window.partitionBy(*KEY, "_stretch").orderBy("seq")
    numbered = distinct.select("*", F.row_number().over(within).alias("_number"), F.lead("seq").over(within).alias("_next"))
    stretches = distinct.groupBy(*KEY, "_stretch").agg(F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_first"))
    along = Window.partitionBy(*KEY).orderBy("_stretch")
    stretches = stretches.select(
        *KEY, "_stretch", (F.sum("_n").over(along) - F.col("_n")).alias("_before"), F.lead("_first").over(along).alias("_then")
    )
    stretches = stretches.join(touched.select(*KEY, F.lit(1).alias("_base")), KEY, "left")
    later = numbered.join(stretches, [*KEY, "_stretch"]).select(
        *KEY,
        (F.col("_number") + F.col("_before") + F.coalesce("_base", F.lit(0))).cast("int").alias("version"),
        *RECORD,
        F.col("seq").alias("from_seq"),
        F.coalesce("_next", "_then").alias("to_seq"),
    )
    first = base.join(touched, KEY, "left").select(
        *KEY, F.lit(1).alias("version"), *RECORD, F.lit(None).cast("long").alias("from_seq"), F.col("first_seq").alias("to_seq")
    )
    return first.unionByName(later)


def changed_records(base: DataFrame, first_changes: DataFrame) -> DataFrame:
    """Keys of base records that have changes, with ``first_seq`` of the first one."""
    return base.select(*KEY).join(first_changes, KEY)
