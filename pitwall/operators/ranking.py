"""Competition ranks over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import new_run_folder


def with_rank(rows: DataFrame, order: Iterable[str], by: Iterable[str] = (), name: str = "rank") -> DataFrame:
    """Add each row's rank within its group, highest ``order`` values first and nulls last; ties share a rank.

    Rows are dealt to tasks by ranges of group and order values, so a large group
    spans many tasks and ties stay together. Each task ranks its own rows; the
    group's rows in the ranges before are added to that. The ranges are written
    once, since Spark may draw other ones when it repeats a step.
    """
    by, best = list(by), [F.col(c).desc_nulls_last() for c in order]
    path = new_run_folder(rows.sparkSession, "ranges")
    rows.repartitionByRange(*by, *best).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    dealt = rows.sparkSession.read.parquet(path)
    group = F.struct(F.lit(0).alias("_all"), *by)
    sizes = dealt.groupBy(group.alias("_group"), "_range").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_group", "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    own = F.rank().over(Window.partitionBy("_group", "_range").orderBy(*best))
    ranked = dealt.withColumn("_group", group).withColumn("_own", own).join(before, ["_group", "_range"])
    return ranked.select(*rows.columns, (F.col("_own") + F.col("_before")).cast("int").alias(name))
