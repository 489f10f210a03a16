"""In-place changes to stored results, with versions, time travel and restore.

The stored results keep every state (``VersionedTable``): an update or delete
records the next one, so deleted rows can be brought back from an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import RACE_GROUP, position_points, with_race_group
from pitwall.operators.changes import delete_where, insert_missing, update_where
from pitwall.operators.history import spans, valid_at
from pitwall.operators.versions import VersionedTable
from pitwall.plans.processed import Processed, rename, results_deduplicated
from pitwall.session import new_run_folder
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import read_feed

KEYS = ["result_id", "race_id"]
OUTPUT = ["result_id", "race_id", "driver_id", "position", "points"]


def rescore_top_ten(table: VersionedTable) -> int:
    """Points become 11 minus position for top-ten finishes; other rows keep theirs."""
    rescored = update_where(table.read(), F.col("position") <= 10, {"points": position_points("position")})
    return table.commit(rescored, "update")


def delete_low_finishes(table: VersionedTable) -> int:
    """Remove rows placed below tenth; unclassified rows (null position) stay."""
    return table.commit(delete_where(table.read(), F.col("position") > 10), "delete")


def restore_deleted(table: VersionedTable, version: int) -> int:
    """Insert the rows of ``version`` whose key is gone now; present rows keep their values."""
    return table.commit(insert_missing(table.read(), table.read(version), KEYS), "restore")


def _stored_results(spark: SparkSession, feeds_dir: str) -> VersionedTable:
    table = VersionedTable(spark, new_run_folder(spark, "results-versions"), RACE_GROUP)
    table.commit(with_race_group(Processed(spark, feeds_dir).results()), "create")
    return table


def rescore_top_ten_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    table = _stored_results(spark, feeds_dir)
    rescore_top_ten(table)
    return table.read().select(*OUTPUT)


def delete_low_finishes_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    table = _stored_results(spark, feeds_dir)
    delete_low_finishes(table)
    return table.read().select(*OUTPUT)


def restore_deleted_results_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    table = _stored_results(spark, feeds_dir)
    delete_low_finishes(table)
    rescore_top_ten(table)
    restore_deleted(table, 0)
    return table.read().select(*OUTPUT)


def results_history(raw: DataFrame) -> DataFrame:
    """Spans of stored result values across deliveries (a repeat with equal values starts none)."""
    feed = FEEDS["results"]
    delivered = rename(results_deduplicated(raw.repartition("raceId")), feed)
    content = [c for c in feed.processed_names if c not in KEYS]
    return spans(delivered, KEYS, "file_date", content)


def results_history_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return results_history(read_feed(spark, feeds_dir, "results")).select(
        *OUTPUT, "valid_from", "valid_to")


def results_as_of_report(spark: SparkSession, feeds_dir: str, at: str = "2021-03-21") -> DataFrame:
    """Stored results as they stood after the last delivery on or before ``at``."""
    history = results_history(read_feed(spark, feeds_dir, "results"))
    return valid_at(history, F.lit(at)).select(*OUTPUT)
