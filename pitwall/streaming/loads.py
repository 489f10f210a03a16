"""Structured Streaming loads: delivered files in, stored tables kept current.

Deliveries land as Parquet files under a landing folder, one sub-folder per
delivery (``file_date=YYYY-MM-DD``). A file stream picks up new files; every
micro-batch is upserted into the stored table with ``foreachBatch``. The
upsert lets a row replace a stored one only if it comes from the same or a
later delivery, so the result does not depend on the order files are picked
up in, and a micro-batch that is replayed after a crash (Spark replays the
last uncommitted batch from the checkpoint) writes the same rows again.

Progress lives in the checkpoint folder; restarting a query with the same
checkpoint continues where it stopped, without losing or doubling rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions import RACE_GROUP, with_race_group
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.feeds import FEEDS
from pitwall.sources.tables import replace_stored, table_exists, write_table

LEADERS_TABLE = "lap_leaders"


def delivery_stream(spark: SparkSession, landing_dir: str, feed: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one feed's deliveries with the declared schema.

    ``file_date`` comes from the delivery folder name.
    """
    reader = spark.readStream.schema(FEEDS[feed].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
         timeout_s: float | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
    return query


def stream_lap_times_into(warehouse: Warehouse, landing_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Upsert streamed lap-time deliveries into the stored lap times table."""
    spark = warehouse.spark

    def upsert(batch: DataFrame, batch_id: int) -> None:
        warehouse.upsert_fact("lap_times", batch, newer_only=True)

    stream = delivery_stream(spark, landing_dir, "lap_times", max_files_per_trigger)
    return _run(stream, upsert, checkpoint, available_now)


def lap_leaders(laps: DataFrame) -> DataFrame:
    """Every car at position 1 on each lap of each race."""
    return laps.where(F.col("position") == 1).select("race_id", "lap", "driver_id")


def stream_lap_leaders_into(warehouse: Warehouse, landing_dir: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the lap leaders table current from streamed lap times.

    Each micro-batch upserts its laps, then recomputes the leaders of the groups
    of races it touched from the stored laps, so a late or corrected lap from any
    later delivery is counted. Leaders are stored by the same groups.
    """
    spark = warehouse.spark
    path = f"{warehouse.root}/presentation/{LEADERS_TABLE}"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        warehouse.upsert_fact("lap_times", batch, newer_only=True)
        touched = with_race_group(batch.select(F.col("raceId").alias("race_id"))).select(RACE_GROUP).distinct()
        laps = warehouse.read_files("lap_times").join(touched, RACE_GROUP, "left_semi")
        leaders = with_race_group(lap_leaders(laps))
        if table_exists(spark, path):
            replace_stored(spark, leaders, path, warehouse.staging_root, RACE_GROUP)
        else:
            write_table(leaders, path, RACE_GROUP)

    stream = delivery_stream(spark, landing_dir, "lap_times", max_files_per_trigger)
    return _run(stream, upsert, checkpoint, available_now)


def stream_driver_standings_into(warehouse: Warehouse, feeds_dir: str, landing_dir: str,
                                 checkpoint: str, max_files_per_trigger: int | None = None,
                                 available_now: bool = True) -> StreamingQuery:
    """Keep season driver standings current as results deliveries stream in.

    The dimensions are loaded whole first. Each micro-batch upserts its results,
    rebuilds the wide results of the seasons it touched and replaces those
    seasons' standings.
    """
    spark = warehouse.spark
    last = spark.read.schema(FEEDS["drivers"].schema).parquet(
        f"{feeds_dir.rstrip('/')}/drivers.parquet").agg(F.max("file_date")).first()[0]
    for dim in ("circuits", "races", "constructors"):
        warehouse.load_dimension(feeds_dir, dim, last)
    warehouse.load_dimension(feeds_dir, "drivers", last)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        warehouse.upsert_fact("results", batch, newer_only=True)
        races = warehouse.read("races")
        seasons = batch.select(F.col("raceId").alias("race_id")).distinct().join(
            races.select("race_id", "race_year"), "race_id").select("race_year").distinct()
        warehouse.refresh_race_results(seasons)
        warehouse.refresh_standings(seasons)

    stream = delivery_stream(spark, landing_dir, "results", max_files_per_trigger)
    return _run(stream, refresh, checkpoint, available_now)

