"""The processed layer as DataFrames: each feed's state after its deliveries.

Loading deliveries one by one in date order and upserting each into a keyed
table ends in a state that has a closed form: for every key, the row of the
latest delivery that carried it. These functions compute that state in one
set-based job (a map-side-combined aggregate per key), so replaying thousands
of deliveries costs one shuffle, not thousands of writes. The stored-table
jobs in ``pitwall.plans.warehouse`` use the same functions on the deliveries
they apply, so both paths give the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import full_name, load_time_literal, start_timestamp, with_lineage
from pitwall.operators.changes import latest_per_key
from pitwall.sources.feeds import FEEDS, Feed
from pitwall.sources.readers import read_feed

DEFAULT_SOURCE = "Ergast API"

#: A task sorts about so many rows of a feed at most, however large the feed is.
ROWS_PER_TASK = 1_000_000


def rename(df: DataFrame, feed: Feed, keep: tuple[str, ...] = ("file_date",)) -> DataFrame:
    """Delivery columns to processed columns, in processed order (plus ``keep``)."""
    extra = [c for c in keep if c in df.columns]
    return df.select(*[F.col(src).alias(dst) for src, dst in feed.columns], *extra)


def circuits_table(raw: DataFrame, file_date: str, data_source: str = DEFAULT_SOURCE,
                   load_time: dt.datetime | None = None) -> DataFrame:
    """Circuits replaced whole: renamed, ``url`` dropped, lineage stamped."""
    feed = FEEDS["circuits"]
    return with_lineage(rename(raw, feed, ()), data_source, file_date, load_time, feed.lineage_order)


def constructors_table(raw: DataFrame, file_date: str, data_source: str = DEFAULT_SOURCE,
                       load_time: dt.datetime | None = None) -> DataFrame:
    """Constructors replaced whole: renamed, ``url`` dropped, lineage stamped."""
    feed = FEEDS["constructors"]
    return with_lineage(rename(raw, feed, ()), data_source, file_date, load_time, feed.lineage_order)


def races_table(raw: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Races with a UTC start timestamp; no lineage columns are kept."""
    feed = FEEDS["races"]
    return raw.select(
        *[F.col(src).alias(dst) for src, dst in feed.columns],
        load_time_literal(load_time).alias("ingestion_date"),
        start_timestamp("date", "time").alias("race_timestamp"),
    )


def _up_to(raw: DataFrame, up_to: str | None) -> DataFrame:
    return raw if up_to is None else raw.where(F.col("file_date") <= F.lit(up_to))


def drivers_table(raw: DataFrame, data_source: str = DEFAULT_SOURCE,
                  load_time: dt.datetime | None = None, up_to: str | None = None) -> DataFrame:
    """Current drivers: each driver's row from its latest delivery, with one name string."""
    latest = latest_per_key(_up_to(raw, up_to).drop("url"), ["driverId"], ["file_date"])
    return with_lineage(named_drivers(latest), data_source, None, load_time, FEEDS["drivers"].lineage_order)


def named_drivers(raw: DataFrame) -> DataFrame:
    """Delivered drivers under their processed column names, with one name string."""
    return raw.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number",
        "code",
        full_name(F.col("name.forename"), F.col("name.surname")).alias("name"),
        "dob",
        "nationality",
        "file_date",
    )


def results_deduplicated(raw: DataFrame, *also: str) -> DataFrame:
    """Within each delivery, one row per race and driver: the highest ``resultId``.

    The status code is left out unless ``also`` names it.
    """
    unused = [c for c in ("statusId",) if c not in also]
    return latest_per_key(raw.drop(*unused), ["file_date", "raceId", "driverId"], ["resultId"])


def results_with_status(raw: DataFrame) -> DataFrame:
    """The rows that ``results_table`` keeps, each with its own ``status_id``."""
    kept = results_deduplicated(raw.repartition("raceId"), "statusId")
    latest = latest_per_key(kept, ["resultId", "raceId"], ["file_date"])
    return rename(latest.withColumnRenamed("statusId", "status_id"), FEEDS["results"], ("status_id",))


def results_table(raw: DataFrame, data_source: str = DEFAULT_SOURCE,
                  load_time: dt.datetime | None = None, up_to: str | None = None) -> DataFrame:
    """Results after upserting every delivery in date order on (result id, race id).

    Both steps group on keys that contain ``raceId``; one hash exchange on
    ``raceId`` feeds both aggregates. A race is bounded in size (one row per
    car), so the exchange cannot concentrate a hot key in one task.
    """
    feed = FEEDS["results"]
    staged = _up_to(raw, up_to).repartition("raceId")
    kept = results_deduplicated(staged)
    latest = latest_per_key(kept, ["resultId", "raceId"], ["file_date"])
    return with_lineage(rename(latest, feed), data_source, None, load_time, feed.lineage_order)


def dealt_by_race(raw: DataFrame) -> DataFrame:
    """Delivered rows with each race in one task.

    Large feeds get more tasks than the session's setting, since a task's memory
    would otherwise grow with the feed.
    """
    tasks = -(-raw.count() // ROWS_PER_TASK)
    if tasks > int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return raw.repartition(tasks, "raceId")
    return raw.repartition("raceId")


def fact_table(feed_name: str, raw: DataFrame, data_source: str = DEFAULT_SOURCE,
               load_time: dt.datetime | None = None, up_to: str | None = None) -> DataFrame:
    """Pit stops, lap times or qualifying after upserting every delivery on the feed key.

    Deliveries are assumed free of conflicting duplicate keys; the stored-table
    loader checks that before it writes (see ``pitwall.plans.warehouse``).
    """
    feed = FEEDS[feed_name]
    renamed = rename(dealt_by_race(_up_to(raw, up_to)), feed)
    latest = latest_per_key(renamed, list(feed.keys), ["file_date"])
    return with_lineage(latest, data_source, None, load_time, feed.lineage_order)


@dataclass
class Processed:
    """Lazily built processed tables over a folder of feed tables."""

    spark: SparkSession
    feeds_dir: str
    data_source: str = DEFAULT_SOURCE
    load_time: dt.datetime | None = None
    up_to: str | None = None

    def raw(self, feed: str) -> DataFrame:
        return read_feed(self.spark, self.feeds_dir, feed)

    def latest_delivery(self) -> str:
        """The newest results delivery date (a one-row aggregate)."""
        row = self.raw("results").agg(F.max("file_date")).first()
        return row[0]

    def circuits(self, file_date: str | None = None) -> DataFrame:
        return circuits_table(self.raw("circuits"), file_date or self.latest_delivery(),
                              self.data_source, self.load_time)

    def constructors(self, file_date: str | None = None) -> DataFrame:
        return constructors_table(self.raw("constructors"), file_date or self.latest_delivery(),
                                  self.data_source, self.load_time)

    def races(self) -> DataFrame:
        return races_table(self.raw("races"), self.load_time)

    def drivers(self) -> DataFrame:
        return drivers_table(self.raw("drivers"), self.data_source, self.load_time, self.up_to)

    def results(self) -> DataFrame:
        return results_table(self.raw("results"), self.data_source, self.load_time, self.up_to)

    def fact(self, feed: str) -> DataFrame:
        return fact_table(feed, self.raw(feed), self.data_source, self.load_time, self.up_to)

    def pit_stops(self) -> DataFrame:
        return self.fact("pit_stops")

    def lap_times(self) -> DataFrame:
        return self.fact("lap_times")

    def qualifying(self) -> DataFrame:
        return self.fact("qualifying")
