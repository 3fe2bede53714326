"""A keyed store on disk that takes changes without being written anew.

Rows lie in parts by a hash of their key. Applying changes rewrites only the
parts that hold a changed key, each time into a new folder, and then adds one
file to the store's log that names the new folders. That file makes the
change visible: until it is there, readers see the store as it was before,
and an interrupted attempt leaves only a folder that nothing names. Folders
of older versions stay, so a query that has begun is never disturbed and
every earlier version can be read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_stats.operators.changes import latest_changes

#: Rows of a new store that share a part, about.
PART_ROWS = 2_000_000
#: Sequence number of rows that no change has touched.
BEFORE_CHANGES = -(2**63)

_LOG = "version bigint, parts int, part int, folder string"


class PartedStore:
    """Rows ``keys`` and ``record``, one for each key, and ``seq`` of the change each comes from.

    One writer at a time may change a store; any number of readers may read it
    meanwhile.
    """

    def __init__(self, spark: SparkSession, path: str, rows: T.StructType, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = T.StructType([f for f in rows.fields if f.name != "seq"]).add("seq", T.LongType())

    def _log(self, version: int | None = None) -> list:
        """For every part with rows, and for None, the newest version; at most one row a part."""
        try:
            log = self.spark.read.schema(_LOG).parquet(f"{self.path}/log")
        except AnalysisException:
            return []
        if version is not None:
            log = log.where(F.col("version") <= version)
        newest = log.groupBy("part").agg(F.max("version").alias("version"), F.max("parts").alias("parts"), F.max_by("folder", "version").alias("folder"))
        return newest.collect()

    def version(self) -> int | None:
        """The number of times the store has changed since it was filled; None if it has not been filled."""
        return max((row.version for row in self._log()), default=None)

    def fill(self, rows: DataFrame, parts: int | None = None) -> None:
        """Writes the first version of the store. Keys must be unique.

        ``parts`` is best chosen so that a part takes a task some seconds; by
        default it follows from the number of rows.
        """
        if self.version() is not None:
            raise ValueError(f"the store at {self.path} has been filled before")
        parts = parts or rows.count() // PART_ROWS + 1
        first = rows.withColumn("seq", F.lit(BEFORE_CHANGES)).withColumn("part", self._part(parts))
        self._add(first.repartition("part"), 0, parts)

    def upsert(self, changes: DataFrame) -> None:
        """Applies changes: each key gets the record of its highest ``seq`` so far.

        Late changes, repeated ones and a batch that is applied again alter no
        record, whatever the order in which they come.
        """
        log = self._log()
        if not log:
            raise ValueError(f"the store at {self.path} has not been filled")
        parts = log[0].parts
        latest = latest_changes(changes.select(*self.schema.names), self.keys, counted=False)
        latest = latest.withColumn("part", self._part(parts)).persist()
        try:
            touched = {row.part for row in latest.select("part").distinct().collect()}
            stored = self._read([row for row in log if row.part in touched]).withColumn("part", self._part(parts))
            # The rows of a part meet in one task, which picks the latest record of each key and writes the part.
            both = stored.unionByName(latest).repartition("part")
            merged = latest_changes(both, ["part", *self.keys], counted=False)
            self._add(merged, max(row.version for row in log) + 1, parts)
        finally:
            latest.unpersist()

    def read(self, version: int | None = None) -> DataFrame:
        """The stored rows: the newest version, or the one asked for."""
        return self._read(self._log(version)).drop("seq")

    def _part(self, parts: int):
        return F.pmod(F.xxhash64(*self.keys), F.lit(parts)).cast("int")

    def _read(self, log: list) -> DataFrame:
        paths = [f"{self.path}/rows/{row.folder}/part={row.part}" for row in log if row.folder]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _add(self, rows: DataFrame, version: int, parts: int) -> None:
        folder = f"{version}-{uuid.uuid4().hex}"
        path = f"{self.path}/rows/{folder}"
        rows.select(*self.schema.names, "part").write.partitionBy("part").parquet(path)
        written = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("part", T.IntegerType())])).parquet(path)
        found = [(version, parts, row.part, folder) for row in written.select("part").distinct().collect()]
        log = self.spark.createDataFrame([(version, parts, None, None), *found], _LOG)
        log.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
