"""Sinks: stored Parquet tables, partition-level replacement and catalog entries.

Paths may be on any file system Spark can write (HDFS, object stores, local);
existence checks and clean-up of our own staging folders go through Hadoop's
FileSystem API on the JVM, never through the local disk of the driver.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under a path, sorted; hidden ones (leading dot or underscore) are left out."""
    fs, p = _fs_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
    return sorted(name for name in names if name[0] not in "._")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def completed_folders(spark: SparkSession, path: str) -> list[tuple[str, dt.datetime]]:
    """Folders under a path that hold a complete table, with the time it was completed."""
    fs, root = _fs_path(spark, path)
    done = []
    for name in folders_in(spark, path):
        mark = _fs_path(spark, f"{path.rstrip('/')}/{name}/_SUCCESS")[1]
        if fs.exists(mark):
            done.append((name, dt.datetime.fromtimestamp(fs.getFileStatus(mark).getModificationTime() / 1000)))
    return done


def table_exists(spark: SparkSession, path: str) -> bool:
    """A stored table exists once a write has committed (its success marker is there)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created earlier in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_table(df: DataFrame, path: str, partition_by: str | None = None,
                mode: str = "overwrite") -> None:
    """Replace (or with ``mode='error'`` create) a stored table.

    A partitioned write first gathers rows by the partition column, so that a
    folder gets few files; Spark splits partitions that are large.
    """
    writer_df = df.hint("rebalance", partition_by) if partition_by else df
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def place_table(spark: SparkSession, staging: str, path: str, by: str) -> None:
    """Make a complete staged table the stored one at ``path``, where none is yet.

    The folder moves there, which writes no rows again. What a write that never
    finished left at ``path`` is overwritten.
    """
    fs, target = _fs_path(spark, path)
    if fs.exists(target):
        write_table(spark.read.parquet(staging), path, by)
        return
    fs.mkdirs(target.getParent())
    if not fs.rename(_fs_path(spark, staging)[1], target):
        raise OSError(f"{staging} could not be moved to {path}")


def partition_column_last(df: DataFrame, by: str) -> DataFrame:
    """Move the partition column to the end, as positional inserts expect."""
    return df.select(*[c for c in df.columns if c != by], by)


def replace_stored(spark: SparkSession, next_state: DataFrame, path: str, staging_root: str,
                   by: str | None = None) -> None:
    """Replace a stored table, or with ``by`` only the partitions that ``next_state`` holds.

    The next state usually reads the table it replaces, so it is written to a
    staging folder first. A note beside that copy says where it belongs, so a
    replacement that stops part way loses nothing: ``finish_replacements``
    repeats it, and until then no other one may start. One writer at a time.
    """
    if _unfinished(spark, staging_root):
        raise RuntimeError(f"{staging_root} holds an unfinished replacement; finish it first")
    staging = f"{staging_root.rstrip('/')}/stage-{uuid.uuid4().hex[:12]}"
    next_state.write.parquet(staging)
    _write_note(spark, f"{staging}.pending", json.dumps({"path": path, "by": by}))
    _copy_over(spark, staging, path, by)
    remove_own_folder(spark, f"{staging}.pending")
    remove_own_folder(spark, staging)


def finish_replacements(spark: SparkSession, staging_root: str) -> bool:
    """Repeat replacements that an earlier run left half done; true if there were any.

    Their staged copies stay, marked as done.
    """
    unfinished = _unfinished(spark, staging_root)
    for staging in unfinished:
        fs, note = _fs_path(spark, f"{staging}.pending")
        stream = fs.open(note)
        target = json.loads(stream.readUTF())
        stream.close()
        _copy_over(spark, staging, target["path"], target["by"])
        _write_note(spark, f"{staging}.done")
    return bool(unfinished)


def _unfinished(spark: SparkSession, staging_root: str) -> list[str]:
    fs, root = _fs_path(spark, staging_root)
    if not fs.exists(root):
        return []
    names = {status.getPath().getName() for status in fs.listStatus(root)}
    return [f"{staging_root.rstrip('/')}/{stage}" for stage, _, kind in (n.rpartition(".") for n in names)
            if kind == "pending" and f"{stage}.done" not in names]


def _write_note(spark: SparkSession, path: str, text: str = "") -> None:
    fs, p = _fs_path(spark, path)
    stream = fs.create(p, True)
    stream.writeUTF(text)
    stream.close()


def _copy_over(spark: SparkSession, staging: str, path: str, by: str | None) -> None:
    staged = spark.read.parquet(staging)
    if by is None:
        staged.write.mode("overwrite").parquet(path)
    else:
        partition_column_last(staged, by).hint("rebalance", by).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def list_partitions(df: DataFrame, by: str) -> DataFrame:
    """One row per partition value with its row count (typed, not folder text)."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"))


def register_location(spark: SparkSession, name: str, path: str, schema: str,
                      partition_by: str | None = None, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> None:
    """Declare (or redeclare) an external catalog table over existing files.

    A partitioned table's folders are registered with ``recoverPartitions``;
    without it the table would read as empty.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    part = f" PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({schema}) USING {fmt}{opts}{part} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)


def store(spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a result as a new stored table (failing if one exists) and read it back."""
    if path_exists(spark, path):
        raise FileExistsError(f"a table already exists at {path}")
    write_table(df, path, partition_by, "error")
    return spark.read.parquet(path).select(*df.columns)
