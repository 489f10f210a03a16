"""Readers for delivered feeds and stored tables, always with a declared schema.

``read_feed`` takes deliveries in either of two layouts:

* a feed table: one Parquet dataset per feed holding every delivery, with a
  ``file_date`` column naming the delivery;
* delivery folders: ``root/<file_date>/<file>`` holding CSV or JSON files as
  they were dropped (see ``DROPS``).

Declared schemas mean no inference pass over the data, and a malformed field
reads as null (PERMISSIVE mode) instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.feeds import FEEDS
from pitwall.sources.tables import path_exists


def feed_path(feeds_dir: str, feed: str) -> str:
    return f"{feeds_dir.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, feeds_dir: str, feed: str) -> DataFrame:
    """Every delivery of a feed, typed by its declared schema: from its table, or else from delivery folders."""
    path = feed_path(feeds_dir, feed)
    if path_exists(spark, path):
        return spark.read.schema(FEEDS[feed].schema).parquet(path)
    return read_dropped(spark, feeds_dir, feed)


#: CSV as spreadsheets write it: quotes are doubled, and quoted text may span lines. An unquoted empty field is null
#: but a quoted one is empty text; for that, no text may stand for null, so the option names a character that no text has.
CSV = {"escape": '"', "multiLine": "true", "nullValue": "\ufffe"}


def read_csv_header(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Typed CSV with a header line; columns bind by position."""
    return spark.read.schema(schema).options(header=True, **CSV).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A folder of headerless CSV files read as one table; scales by file count."""
    return spark.read.schema(schema).options(header=False, **CSV).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """One JSON object per line, bound by name (nested structs included)."""
    return spark.read.schema(schema).json(path)


def read_json_multiline(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Whole-file JSON documents; a top-level array gives one row per element.

    A multi-line document cannot be split, so this scales by file count.
    """
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON with an inferred schema: alphabetical columns, bigint integers."""
    return spark.read.json(path)


#: The file or folder that holds a feed in each delivery folder, and how it is read.
DROPS = {
    "circuits": ("circuits.csv", read_csv_header),
    "races": ("races.csv", read_csv_header),
    "constructors": ("constructors.json", read_json_lines),
    "drivers": ("drivers.json", read_json_lines),
    "results": ("results.json", read_json_lines),
    "pit_stops": ("pit_stops.json", read_json_multiline),
    "lap_times": ("lap_times", read_csv_folder),
    "qualifying": ("qualifying", read_json_multiline),
}

#: The same formats for catalog tables: source and options by reader.
TABLE_FORMATS = {
    read_csv_header: ("csv", {"header": "true", **CSV}),
    read_csv_folder: ("csv", {"header": "false", **CSV}),
    read_json_lines: ("json", {}),
    read_json_multiline: ("json", {"multiLine": "true"}),
}


def read_dropped(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Every delivery of a feed from ``root/<file_date>/``; the folder's name gives ``file_date``.

    Feeds without that column are dropped whole each time, so only the newest
    drop counts.
    """
    file, read = DROPS[feed]
    in_file = FEEDS[feed].schema.removesuffix(", file_date string")
    # The drop is a file, or a folder of part files. Plain cuts, since a pattern on each row takes longer than reading it.
    up = lambda levels: F.substring_index(F.substring_index("_metadata.file_path", "/", -levels), "/", 1)
    folder = F.when(F.col("_metadata.file_name") == file, up(2)).otherwise(up(3))
    rows = read(spark, f"{root.rstrip('/')}/*/{file}", in_file).withColumn("file_date", folder)
    if FEEDS[feed].dated:
        return rows
    newest = rows.agg(F.max("file_date")).first()[0]
    return rows.where(F.col("file_date") == F.lit(newest)).drop("file_date")
