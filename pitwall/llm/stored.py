"""Keep an intermediate table in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitwall.session import new_run_folder


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table under spark.checkpoint.dir and read it again: cuts its lineage and tells Spark its size.

    The files stay until that folder is cleared, since results may still read them.
    """
    path = new_run_folder(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
