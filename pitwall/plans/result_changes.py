"""What each delivery changes in the wide race results, as counted rows.

The wide results have no key: a result stored twice, or namesakes in one race,
give equal rows. A change therefore says how many copies of a row come or go.
Changes of all deliveries in date order rebuild any earlier state, repeated rows
included, so a copy of the table elsewhere can follow along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.changes import latest_per_key
from pitwall.plans import derived
from pitwall.plans.processed import Processed, named_drivers, rename, results_deduplicated
from pitwall.session import new_run_folder
from pitwall.sources.feeds import FEEDS
from pitwall.sources.tables import table_exists

CONTENT = [c for c in derived.RACE_RESULTS_COLUMNS if c not in ("file_date", "created_date")]


def until_next(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``replaced``: the delivery that brings the key's next version, null for its last."""
    return versions.withColumn("replaced", F.lead("file_date").over(Window.partitionBy(*keys).orderBy("file_date")))


def result_changes(p: Processed) -> DataFrame:
    """One row for each delivery and row content that occurs more or less often after it than before.

    Columns: delivery_date, change (``added`` or ``removed``), copies, and the
    content of the wide results; equal content compares nulls as equal.

    Each delivered version of a result meets the versions of its driver that
    were in force at the same time. A meeting adds its row when the later of the
    two arrives and removes it when the first of them is replaced, so one join
    covers any number of deliveries. What cancels out on one date is no change.
    """
    feed = FEEDS["results"]
    delivered = rename(results_deduplicated(p.raw("results").repartition("raceId")), feed)
    results = until_next(latest_per_key(delivered, [*feed.keys, "file_date"], []), list(feed.keys))
    drivers = named_drivers(latest_per_key(p.raw("drivers").drop("url"), ["driverId", "file_date"], []))
    known = until_next(drivers, ["driver_id"])
    names = derived.driver_names(known, F.col("file_date").alias("named"), F.col("replaced").alias("renamed"))
    meetings = derived.result_facts(results, "replaced").join(names, "driver_id").where(
        "(renamed is null or file_date < renamed) and (replaced is null or named < replaced)")
    wide = derived.with_places_and_teams(meetings, p.races(), p.circuits(""), p.constructors(""))
    steps = F.array(
        F.struct(F.greatest("file_date", "named").alias("delivery_date"), F.lit(1).alias("step")),
        F.struct(F.least("replaced", "renamed").alias("delivery_date"), F.lit(-1).alias("step")),
    )
    counted = wide.select(F.explode(steps).alias("at"), *CONTENT).where("at.delivery_date is not null") \
        .groupBy("at.delivery_date", *CONTENT).agg(F.sum("at.step").alias("copies")).where("copies <> 0")
    return counted.select("delivery_date", F.when(F.col("copies") > 0, "added").otherwise("removed").alias("change"),
                          F.abs("copies").alias("copies"), *CONTENT)


def record_changes(p: Processed, path: str) -> DataFrame:
    """Store the changes of every delivery that the table at ``path`` doesn't have yet, and return the whole table.

    Deliveries are recorded in date order; one dated before the last recorded
    one would alter recorded changes and is refused.
    """
    changes = result_changes(p)
    if table_exists(p.spark, path):
        recorded = _read(p.spark, path, changes)
        last = recorded.agg(F.max("delivery_date")).first()[0]
        if last is not None:
            before = lambda df: df.where(F.col("delivery_date") <= last).agg(
                F.count("*"), F.sum(F.xxhash64(*changes.columns).cast("decimal(38,0)"))).first()
            if before(changes) != before(recorded):
                raise ValueError(f"a delivery up to {last} came or changed after it was recorded in {path}")
            changes = changes.where(F.col("delivery_date") > last)
    changes.hint("rebalance", "delivery_date").write.mode("append").partitionBy("delivery_date").parquet(path)
    return _read(p.spark, path, changes)


def _read(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A declared schema keeps delivery dates text, as the feeds have them."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def state_after(changes: DataFrame, delivery_date: str) -> DataFrame:
    """The wide results as they stood after a delivery, every repeated row as often as it occurred."""
    signed = F.when(F.col("change") == "added", F.col("copies")).otherwise(-F.col("copies"))
    counted = changes.where(F.col("delivery_date") <= delivery_date).groupBy(*CONTENT).agg(F.sum(signed).alias("copies"))
    return counted.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*CONTENT)


def race_results_changes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Changes of all deliveries, recorded in a new table partitioned by delivery."""
    return record_changes(Processed(spark, feeds_dir), new_run_folder(spark, "race-results-changes"))
