"""A table whose every state stays readable: each one is a folder of its own.

Spark writes a new state beside the earlier ones and marks it as complete, so a
write that stops part way changes nothing and nothing is ever replaced. Rows need
no key, and repeated rows are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.tables import completed_folders, folders_in, make_folder, path_exists, remove_own_folder, write_table

#: A folder of this name and a version says that earlier ones can't be read any more.
EXPIRED = "expired-before-"


class UnknownVersionError(LookupError):
    """No such version was recorded."""


class VersionedTable:
    """States of a table under ``path``, numbered from 0, optionally partitioned by a column of whole numbers.

    A partition that loses all its rows is not in the new state, so no stale
    folder stays in the current table.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark, self.path, self.partition_by = spark, path.rstrip("/"), partition_by
        self.written: dict[int, str] = {}

    def log(self) -> list[tuple[int, str, dt.datetime]]:
        """Version, operation and time of completion of every state that can be read, oldest first."""
        if not path_exists(self.spark, self.path):
            return []
        first = max((int(name.removeprefix(EXPIRED)) for name in folders_in(self.spark, self.path) if name.startswith(EXPIRED)), default=0)
        states = [(*name.split("-", 1), when) for name, when in completed_folders(self.spark, self.path)]
        return sorted((int(version), operation, when) for version, operation, when in states if int(version) >= first)

    def commit(self, state: DataFrame, operation: str) -> int:
        """Record the next state and return its number. ``state`` may read earlier ones."""
        taken = folders_in(self.spark, self.path) if path_exists(self.spark, self.path) else []
        version = max((int(name.split("-")[0]) for name in taken if not name.startswith(EXPIRED)), default=-1) + 1
        folder = f"{self.path}/{version:06d}-{operation.lower()}"
        write_table(state, folder, self.partition_by, "error")
        self.written[version] = folder
        return version

    def expire(self, retain_hours: float, now: dt.datetime | None = None, allow_short_retention: bool = False) -> int:
        """Give up the states replaced more than ``retain_hours`` ago; return the first that can still be read.

        Files go only if this object wrote them; those of earlier runs stay for
        the owner of the folder to clear. Retention under 168 hours needs
        ``allow_short_retention``.
        """
        if retain_hours < 168 and not allow_short_retention:
            raise ValueError("retention under 168 hours needs allow_short_retention=True")
        horizon = (now or dt.datetime.now()) - dt.timedelta(hours=retain_hours)
        first = max((version for version, _, done in self.log() if done <= horizon), default=0)
        make_folder(self.spark, f"{self.path}/{EXPIRED}{first:06d}")
        for version in [v for v in self.written if v < first]:
            remove_own_folder(self.spark, self.written.pop(version))
        return first

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of a version, the newest by default."""
        log = self.log()
        found = [entry for entry in log if version is None or entry[0] == version]
        if not found:
            raise UnknownVersionError(f"{self.path} has no version {'yet' if version is None else version}")
        table = self.spark.read.parquet(f"{self.path}/{found[-1][0]:06d}-{found[-1][1]}")
        # Folder names don't say how wide a number is.
        return table.withColumn(self.partition_by, F.col(self.partition_by).cast("long")) if self.partition_by else table

    def read_at(self, when: dt.datetime) -> DataFrame:
        """The table as it stood at a point in time."""
        before = [version for version, _, done in self.log() if done <= when]
        if not before:
            raise UnknownVersionError(f"{self.path} had no version by {when}")
        return self.read(before[-1])

    def changes(self, before: int, after: int) -> DataFrame:
        """Rows that occur more or less often in one version than in another, with ``copies`` below 0 for removed ones."""
        return counted_changes(self.read(before), self.read(after))


def counted_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How many copies of each row come (``copies`` above 0) or go (below 0) between two tables of the same columns."""
    signed = after.withColumn("copies", F.lit(1)).unionByName(before.withColumn("copies", F.lit(-1)))
    return signed.groupBy(*before.columns).agg(F.sum("copies").alias("copies")).where("copies <> 0")
