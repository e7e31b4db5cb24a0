"""Running a stream to completion and keeping its result.

Append-mode streams use Spark's file sink, whose commit log makes every micro-batch land exactly
once across restarts. Streams that change earlier rows keep one *current table*: every micro-batch
merges its rows into the table and writes a new version beside the old one. Readers take the newest
complete version, so they always find one row per key and never half a change. A replayed
micro-batch finds its version complete and changes nothing.

A version holds the whole table, so each micro-batch costs one write of it: let a micro-batch take
in many files where the table is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import new_folder_name

#: Versions that a running stream keeps for readers who opened them; it removes older ones of its own.
KEPT_VERSIONS = 2


def run_until_caught_up(stream: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
                        options: dict | None = None) -> None:
    """Append everything available now to ``sink``, then stop. Re-running resumes from ``checkpoint``."""
    (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .format(fmt).options(**(options or {})).option("path", sink).start().awaitTermination())


class CurrentTable:
    """One table with one row per ``keys``, kept in versions below ``folder``.

    Without ``keys`` each change replaces the whole table.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: list[str]):
        self.spark, self.folder, self.keys, self._written = spark, folder, keys, []
        self._root = spark._jvm.org.apache.hadoop.fs.Path(folder)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, *parts: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.folder, *parts]))

    def newest(self) -> tuple[int, str] | None:
        """Number and name of the newest complete version."""
        if not self._files.exists(self._root):
            return None
        names = [status.getPath().getName() for status in self._files.listStatus(self._root)]
        done = [name for name in names if name.startswith("version-") and self._files.exists(self._path(name, "_SUCCESS"))]
        return max(((int(name.split("-")[1]), name) for name in done), default=None)

    def read(self, schema: str | None = None) -> DataFrame | None:
        """The current rows; before the first version an empty table of ``schema``, or None without one."""
        newest = self.newest()
        if newest is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        rows = self.spark.read.parquet(f"{self.folder}/{newest[1]}")
        return rows if schema is None else rows.to(self.spark.createDataFrame([], schema).schema)

    def merge(self, changes: DataFrame, number: int) -> None:
        """Write version ``number``: the current rows with ``changes`` in place of the rows of their keys."""
        newest = self.newest()
        if newest is not None and newest[0] >= number:
            return
        if newest is not None and self.keys:
            values = F.struct(*[c for c in changes.columns if c not in self.keys])
            both = (self.read().select(*self.keys, values.alias("_row"), F.lit(0).alias("_newer"))
                    .unionByName(changes.select(*self.keys, values.alias("_row"), F.lit(1).alias("_newer"))))
            merged = both.groupBy(*self.keys).agg(F.max_by("_row", "_newer").alias("_row"))
            changes = merged.select(*self.keys, "_row.*")
        name = new_folder_name(f"version-{number:012d}")
        changes.write.parquet(f"{self.folder}/{name}")
        self._written.append(name)
        while len(self._written) > KEPT_VERSIONS:
            self._files.delete(self._path(self._written.pop(0)), True)


def keep_current(stream: DataFrame, folder: str, checkpoint: str, keys: list[str]) -> CurrentTable:
    """Merge everything available now into the current table below ``folder``, then stop.

    ``stream`` is an aggregation by ``keys`` that gives each changed key's whole row (an aggregation
    without keys gives its only row). A stateful query keeps the session's
    ``spark.sql.shuffle.partitions`` of its first start.
    """
    table = CurrentTable(stream.sparkSession, folder, keys)
    (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .foreachBatch(table.merge).start().awaitTermination())
    return table
