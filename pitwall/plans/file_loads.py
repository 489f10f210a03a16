"""Load deliveries that come as dated folders of CSV and JSON files, and account for every value read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pitwall.operators.changes import ConflictingRowsError
from pitwall.plans.raw_tables import ensure_database
from pitwall.plans.warehouse import Warehouse
from pitwall.session import new_run_folder, shared_root
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import DROPS, TABLE_FORMATS
from pitwall.sources.tables import folders_in, path_exists

FILES_DATABASE = "f1_files"
#: Deliveries that one statement adds to a table.
ADDED_TOGETHER = 200


def register_file_tables(spark: SparkSession, root: str, database: str = FILES_DATABASE) -> None:
    """Declare one table for each feed over the files in ``root/<file_date>/``, with the feed's declared columns.

    Each delivery is a partition, so a query on ``file_date`` opens its files
    only. Feeds without that column come whole each time; their table covers the
    newest delivery that has them. A feed that never came has an empty table.
    """
    ensure_database(spark, database, f"{shared_root(spark)}/catalog/{database}")
    dates = folders_in(spark, root)
    for name, (file, read) in DROPS.items():
        feed, (source, options) = FEEDS[name], TABLE_FORMATS[read]
        came = [(d, f"{root.rstrip('/')}/{d}/{file}") for d in dates if path_exists(spark, f"{root.rstrip('/')}/{d}/{file}")]
        table, given = f"{database}.{name}", ", ".join(f"'{k}' '{v}'" for k, v in options.items())
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        place = came[-1][1] if came and not feed.dated else new_run_folder(spark, f"no-{name}")
        by = " PARTITIONED BY (file_date)" if feed.dated else ""
        spark.sql(f"CREATE TABLE {table} ({feed.schema}) USING {source}{f' OPTIONS ({given})' if given else ''}{by} LOCATION '{place}'")
        for first in range(0, len(came) if feed.dated else 0, ADDED_TOGETHER):
            parts = " ".join(f"PARTITION (file_date = '{d}') LOCATION '{path}'" for d, path in came[first : first + ADDED_TOGETHER])
            spark.sql(f"ALTER TABLE {table} ADD {parts}")


def control_totals(rows: DataFrame) -> DataFrame:
    """One row: rows_read, null_values and text_length (characters) over all columns but the delivery date.

    A nested column counts as its fields.
    """
    values = []
    for field in rows.drop("file_date").schema.fields:
        inner = field.dataType.fields if isinstance(field.dataType, StructType) else [None]
        values += [(F.col(field.name)[i.name], i.dataType) if i else (F.col(field.name), field.dataType) for i in inner]
    nulls = sum((value.isNull().cast("long") for value, _ in values), F.lit(0))
    length = sum((F.coalesce(F.char_length(value), F.lit(0)) for value, kind in values if isinstance(kind, StringType)), F.lit(0))
    total = lambda each: F.coalesce(F.sum(each), F.lit(0)).cast("long")
    return rows.agg(F.count("*").alias("rows_read"), total(nulls).alias("null_values"), total(length).alias("text_length"))


def load_files(spark: SparkSession, root: str, database: str = FILES_DATABASE, warehouse: Warehouse | None = None) -> DataFrame:
    """Load every delivery under ``root`` into processed tables; one row of control totals for each feed.

    ``rows_stored`` counts the processed table's rows afterwards. It is null if
    the feed was rejected because a delivery holds different rows for one key;
    the other feeds still load.
    """
    register_file_tables(spark, root, database)
    warehouse = warehouse or Warehouse(spark, new_run_folder(spark, "warehouse"))
    last = folders_in(spark, root)[-1]
    newest = spark.table(f"{database}.results").agg(F.max("file_date")).first()[0]
    out = []
    for name, feed in FEEDS.items():
        rows = spark.table(f"{database}.{name}")
        read = control_totals(rows).first()
        try:
            if feed.mode == "upsert":
                # These rows have their delivery date from the partition; cutting it out of the path of each row takes longer than reading it.
                stored = warehouse.upsert_fact(name, rows, count=True).rows_stored
            else:
                stored = warehouse.load_dimension(root, name, last if feed.dated else newest, count=True).rows_stored
        except ConflictingRowsError:
            stored = None
        out.append((name, *read, stored))
    return spark.createDataFrame(out, "feed string, rows_read bigint, null_values bigint, text_length bigint, rows_stored bigint")
