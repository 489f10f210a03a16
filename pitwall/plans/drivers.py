"""History of the drivers dimension: versions, as-of reads, change log, retention, merges.

A driver's content is everything delivered about them except the id and the
delivery date. Each delivery is one version of the dimension, named by its
``file_date``; a driver gets a new version only when a delivery changes its
content. All of it is computed set-based from the drivers deliveries, with
windows partitioned by driver id (a handful of deliveries each).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.changes import (
    ConflictingRowsError,
    conflicting_keys,
    latest_per_key,
    upsert_columns,
)
from pitwall.operators.history import ExpiredVersionError, expire, spans, valid_at
from pitwall.operators.versions import VersionedTable
from pitwall.session import new_run_folder
from pitwall.sources.readers import read_feed
from pitwall.sources.tables import store

CONTENT = ["driver_ref", "number", "code", "forename", "surname", "dob", "nationality", "url"]
HISTORY_COLUMNS = ["driver_id", "driver_ref", "number", "code", "forename", "surname", "dob",
                   "nationality", "valid_from", "valid_to"]


def flattened(raw: DataFrame) -> DataFrame:
    """Drivers deliveries with the name struct lifted into two columns."""
    return raw.select(
        F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"), "number",
        "code", F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"),
        "dob", "nationality", "url", "file_date",
    )


def per_delivery(raw: DataFrame) -> DataFrame:
    """One content row per driver and delivery; identical repeats count once.

    If a delivery holds differing rows for a driver, the greatest row is kept
    so that the result does not depend on file order.
    """
    return latest_per_key(flattened(raw), ["driver_id", "file_date"], [])


def driver_history(raw: DataFrame) -> DataFrame:
    """One row per version of each driver, valid from one delivery until the next change.

    ``seen`` lists the deliveries that carried the version (used by as-of reads).
    """
    return spans(per_delivery(raw), ["driver_id"], "file_date", CONTENT, seen="seen")


@dataclass
class DriverHistory:
    """Driver versions plus the delivery log that says which versions are readable."""

    rows: DataFrame
    loads: DataFrame  # version int, file_date string, added, changed, unchanged, expired, kept_from

    @classmethod
    def build(cls, raw: DataFrame) -> DriverHistory:
        return cls(driver_history(raw), change_log(raw).withColumns(
            {"expired": F.lit(False), "kept_from": F.lit(None).cast("string")}))

    def as_of(self, at: str) -> DataFrame:
        """Every driver as it stood after the last delivery on or before ``at``.

        Fails if no delivery precedes ``at``, or ``at`` lies before the date from
        which history was kept, rather than returning a partial table.
        """
        known = self.loads.agg(F.min("file_date").alias("first"), F.max("kept_from").alias("kept_from")).first()
        if known["first"] is None or at < known["first"]:
            raise ExpiredVersionError(f"no drivers delivery on or before {at}")
        if known["kept_from"] is not None and at < known["kept_from"]:
            raise ExpiredVersionError(f"drivers history before {at} was purged")
        current = valid_at(self.rows, F.lit(at))
        seen = F.filter("seen", lambda d: d <= F.lit(at))
        return current.select(*HISTORY_COLUMNS[:-2], F.array_max(seen).alias("file_date"))

    def expire(self, cutoff: str) -> DriverHistory:
        """Purge versions superseded on or before ``cutoff``; dates before it become unreadable."""
        loads = self.loads.withColumns({
            "expired": F.col("expired") | (F.col("file_date") < cutoff),
            "kept_from": F.greatest("kept_from", F.lit(cutoff)),
        })
        return DriverHistory(expire(self.rows, F.lit(cutoff)), loads)


def change_log(raw: DataFrame) -> DataFrame:
    """Per delivery: drivers added, changed or merely repeated, and the version number."""
    rows = per_delivery(raw)
    w = Window.partitionBy("driver_id").orderBy("file_date")
    row = F.struct(*CONTENT)
    prev = F.lag(row).over(w)
    status = (
        F.when(prev.isNull(), F.lit("added"))
        .when(prev.eqNullSafe(row), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    counted = rows.withColumn("_status", status).groupBy("file_date").agg(
        F.count(F.when(F.col("_status") == "added", True)).alias("added"),
        F.count(F.when(F.col("_status") == "changed", True)).alias("changed"),
        F.count(F.when(F.col("_status") == "unchanged", True)).alias("unchanged"),
    )
    # One row per delivery: a global order over a few hundred dates at most.
    version = F.row_number().over(Window.orderBy("file_date")).cast("int")
    return counted.select(version.alias("version"), "file_date", "added", "changed", "unchanged")


def merge_deliveries(raw: DataFrame) -> DataFrame:
    """Merge each delivery into a typed driver table, oldest first.

    A match takes the delivery's dob and names and ``updated_date`` = the load
    date; a new driver gets ``created_date`` = the load date and no
    ``updated_date``. Merging deliveries one by one has this closed form per
    driver: content from the latest delivery, created at the first, updated at
    the latest when there is more than one. A delivery holding two different
    rows for one driver fails the merge.
    """
    rows = flattened(raw).select("driver_id", "dob", "forename", "surname", "file_date")
    bad = conflicting_keys(rows, ["driver_id"], ["file_date"]).agg(F.min("file_date")).first()[0]
    if bad is not None:
        raise ConflictingRowsError(f"drivers delivery {bad} holds different rows for one driver")
    per = rows.dropDuplicates()
    merged = per.groupBy("driver_id").agg(
        F.max(F.struct("file_date", "dob", "forename", "surname")).alias("_last"),
        F.min("file_date").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
    )
    return merged.select(
        "driver_id",
        F.col("_last.dob").alias("dob"),
        F.col("_last.forename").alias("forename"),
        F.col("_last.surname").alias("surname"),
        F.to_date("_first").alias("created_date"),
        F.when(F.col("_n") > 1, F.to_date("_last.file_date")).alias("updated_date"),
    )


MERGE_TARGET_SCHEMA = ("driver_id bigint, dob date, forename string, surname string, "
                       "created_date date, updated_date date")


def merge_into(table: VersionedTable, raw: DataFrame, dates: list[str]) -> None:
    """Merge the given drivers deliveries, oldest first, each as one table version.

    The typed target is created (version 0, empty) if missing. A delivery with
    two different rows for one driver stops the run before it is merged.
    """
    spark = raw.sparkSession
    if not table.log():
        table.commit(spark.createDataFrame([], MERGE_TARGET_SCHEMA), "create")
    rows = flattened(raw).select("driver_id", "dob", "forename", "surname", "file_date") \
        .where(F.col("file_date").isin(dates))
    bad = conflicting_keys(rows, ["driver_id"], ["file_date"]).agg(F.min("file_date")).first()[0]
    for d in sorted(dates):
        if bad is not None and d >= bad:
            raise ConflictingRowsError(f"drivers delivery {bad} holds different rows for one driver")
        source = rows.where(F.col("file_date") == d).drop("file_date").dropDuplicates()
        merged = upsert_columns(table.read(), source, ["driver_id"],
                                ["dob", "forename", "surname"], F.to_date(F.lit(d)))
        table.commit(merged, f"merge-{d}")


# Entry points over a folder of feed tables --------------------------------

AS_OF_DATE = "2022-06-30"
RETENTION_CUTOFF = "2023-01-01"


def driver_history_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Driver versions and the per-delivery log, both written as tables."""
    return _stored(DriverHistory.build(read_feed(spark, feeds_dir, "drivers"))).rows.select(*HISTORY_COLUMNS)


def _stored(history: DriverHistory) -> DriverHistory:
    """The history written to a new folder and read from there."""
    spark = history.rows.sparkSession
    folder = new_run_folder(spark, "driver-history")
    return DriverHistory(store(spark, history.rows, f"{folder}/rows"), store(spark, history.loads, f"{folder}/loads"))


def drivers_as_of_report(spark: SparkSession, feeds_dir: str, at: str = AS_OF_DATE) -> DataFrame:
    return DriverHistory.build(read_feed(spark, feeds_dir, "drivers")).as_of(at)


def driver_change_log_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return change_log(read_feed(spark, feeds_dir, "drivers"))


def expire_driver_history_report(spark: SparkSession, feeds_dir: str,
                                 cutoff: str = RETENTION_CUTOFF) -> DataFrame:
    """Driver versions left after a purge, stored with the log of which dates can still be read."""
    history = DriverHistory.build(read_feed(spark, feeds_dir, "drivers")).expire(cutoff)
    return _stored(history).rows.select(*HISTORY_COLUMNS)


def merge_driver_deliveries(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Merge every drivers delivery into a fresh typed table, one version per delivery."""
    raw = read_feed(spark, feeds_dir, "drivers")
    dates = sorted(r[0] for r in raw.select("file_date").distinct().collect())
    table = VersionedTable(spark, new_run_folder(spark, "driver-merges"))
    merge_into(table, raw, dates)
    return table.read()
