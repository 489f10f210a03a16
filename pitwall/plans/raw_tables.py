"""The raw layer: catalog tables over delivered files, and an append-only lap history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import new_run_folder, shared_root
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import feed_path, read_feed
from pitwall.sources.tables import register_location

RAW_DATABASE = "f1_raw"


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog database with its own location (nothing lands in the working directory)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def register_raw_tables(spark: SparkSession, feeds_dir: str,
                        database: str = RAW_DATABASE) -> DataFrame:
    """Drop and declare one raw table per feed over its delivered files.

    Each table takes the feed's declared schema, so nothing is inferred, and
    reads the files where they are (an external table). Returns the row count
    of every raw table, repeats included.
    """
    ensure_database(spark, database, f"{shared_root(spark)}/catalog/{database}")
    counts = []
    for name, feed in FEEDS.items():
        table = f"{database}.{name}"
        register_location(spark, table, feed_path(feeds_dir, name), feed.schema)
        counts.append(spark.table(table).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


LAP_HISTORY_SCHEMA = ("race_id bigint, driver_id bigint, lap int, position int, time string, "
                      "milliseconds int, file_date string")


def append_lap_deliveries(spark: SparkSession, feeds_dir: str, table: str | None = None,
                          location: str | None = None) -> DataFrame:
    """Append every lap-time delivery, oldest first, to a raw history table.

    Rows go in by column position (``insertInto``) and exact repeats are kept,
    so the table's row count equals the feed's. Each append is one Spark job
    over that delivery's rows, pruned to it at the Parquet scan.
    """
    database = RAW_DATABASE
    ensure_database(spark, database, f"{shared_root(spark)}/catalog/{database}")
    table = table or f"{database}.lap_times_appended"
    location = location or new_run_folder(spark, "lap-history")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({LAP_HISTORY_SCHEMA}) USING parquet LOCATION '{location}'")
    raw = read_feed(spark, feeds_dir, "lap_times")
    dates = sorted(r[0] for r in raw.select("file_date").distinct().collect())
    for d in dates:
        delivery = raw.where(F.col("file_date") == d)
        delivery.select("raceId", "driverId", "lap", "position", "time", "milliseconds",
                        "file_date").write.insertInto(table)
    return spark.table(table)
