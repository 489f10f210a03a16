"""Stored layers: load deliveries into processed tables and refresh presentation tables.

A ``Warehouse`` is a folder with two layers of Parquet tables:

* ``processed``: the eight feeds, dimensions replaced whole, facts upserted by
  key and partitioned by groups of races;
* ``presentation``: wide race results and both standings (partitioned by
  season) and the calculated scores table.

``apply_deliveries`` applies any number of pending deliveries in one set-based
pass whose result equals applying them one at a time in date order: per key,
the row of the latest delivery wins. Only partitions the deliveries touch are
rewritten (staged, then swapped in with dynamic partition overwrite; the next
load finishes a swap that stopped part way). A
delivery that holds two different rows for one key stops the load there: the
deliveries before it are applied, the bad one is reported.

Every finished step is recorded in a control table, so ``load_delivery`` can be
rerun after a stop and resumes with the first unfinished step.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import position_points, with_lineage, with_race_group
from pitwall.operators.changes import ConflictingRowsError, latest_per_key, upsert_all
from pitwall.plans import derived
from pitwall.plans.processed import (
    DEFAULT_SOURCE,
    circuits_table,
    constructors_table,
    drivers_table,
    races_table,
    rename,
    results_deduplicated,
)
from pitwall.session import new_run_folder
from pitwall.sources.feeds import DATED_FEEDS, FEEDS
from pitwall.sources.readers import read_feed
from pitwall.sources.tables import (
    finish_replacements,
    folders_in,
    path_exists,
    place_table,
    register_location,
    remove_own_folder,
    replace_stored,
    table_exists,
    write_table,
)

PROCESSED_TABLES = list(FEEDS)
PRESENTATION_TABLES = ["race_results", "driver_standings", "constructor_standings",
                       "calculated_race_results"]
PRESENTATION_PARTITIONS = {"race_results": "race_year", "driver_standings": "race_year",
                           "constructor_standings": "race_year"}

PARTITION_TYPES = {"race_year": "int"}

CALCULATED_COLUMNS = ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
                      "points", "calculated_points", "created_date", "updated_date"]
CALCULATED_SCHEMA = (
    "race_year int, team_name string, driver_id bigint, driver_name string, race_id bigint, "
    "position int, points int, calculated_points int, created_date timestamp, "
    "updated_date timestamp"
)

FEED_STEPS = list(FEEDS)
DIMENSION_STEPS = ["circuits", "races", "constructors", "drivers"]
STANDINGS_STEPS = [*DIMENSION_STEPS, "results", "race_results", "standings"]
CALCULATED_STEPS = [*DIMENSION_STEPS, "results", "calculated_race_results"]


def delivery_dates(spark: SparkSession, feeds_dir: str) -> list[str]:
    """Distinct delivery dates across the dated feeds, oldest first (one small list)."""
    dates = None
    for name in DATED_FEEDS:
        d = read_feed(spark, feeds_dir, name).select("file_date").distinct()
        dates = d if dates is None else dates.union(d)
    return sorted(r[0] for r in dates.distinct().collect() if r[0] is not None)


@dataclass
class StepResult:
    feed: str
    rows_loaded: int | None
    rows_stored: int | None


class Warehouse:
    """Processed and presentation tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, data_source: str = DEFAULT_SOURCE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data_source = data_source
        self._listed: dict[str, DataFrame] = {}

    # Layout --------------------------------------------------------------

    def path(self, table: str) -> str:
        layer = "presentation" if table in PRESENTATION_TABLES else "processed"
        return f"{self.root}/{layer}/{table}"

    @property
    def staging_root(self) -> str:
        return f"{self.root}/_staging"

    @property
    def control_path(self) -> str:
        return f"{self.root}/_control/steps"

    def exists(self, table: str) -> bool:
        return table_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """A stored table with its columns in their published order."""
        df = self.read_files(table)
        # Partition values come back from folder names with an inferred
        # type; give them their declared type again.
        return df.select(*[F.col(c).cast(PARTITION_TYPES[c]).alias(c) if c in PARTITION_TYPES else c
                           for c in self.columns(table, df)])

    def read_files(self, table: str) -> DataFrame:
        """A stored table as its files hold it, partition column included.

        The file listing of a table is kept until the table is written again,
        so repeated reads in one load do not list its partition folders again.
        """
        if table not in self._listed:
            self._listed[table] = self.spark.read.parquet(self.path(table))
        return self._listed[table]

    def written(self, table: str) -> None:
        """Forget a table's file listing after it was rewritten."""
        self._listed.pop(table, None)

    def recover(self) -> None:
        """Finish replacements that an earlier load left half done."""
        if finish_replacements(self.spark, self.staging_root):
            self._listed.clear()

    def columns(self, table: str, df: DataFrame) -> list[str]:
        if table in FEEDS:
            feed = FEEDS[table]
            if table == "races":
                return [*feed.processed_names, "ingestion_date", "race_timestamp"]
            return [*feed.processed_names, *feed.lineage_order]
        if table == "race_results":
            return derived.RACE_RESULTS_COLUMNS
        if table == "driver_standings":
            return ["race_year", "driver_name", "driver_nationality", "team", "total_points",
                    "wins", "rank"]
        if table == "constructor_standings":
            return ["race_year", "team", "total_points", "wins", "rank"]
        if table == "calculated_race_results":
            return CALCULATED_COLUMNS
        return df.columns

    def row_counts(self) -> DataFrame:
        """One row per stored table with its row count."""
        rows = [(t, self.read(t).count() if self.exists(t) else 0)
                for t in PROCESSED_TABLES + PRESENTATION_TABLES]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    def reset_catalog(self, processed_db: str = "f1_processed",
                      presentation_db: str = "f1_presentation") -> None:
        """Drop both catalog databases and create them again over this warehouse.

        Every table in them is external (it names its location). Some catalogs
        delete a dropped database's own folder, so that one holds no tables.
        """
        folder = new_run_folder(self.spark, "catalog")
        for db, layer in ((processed_db, "processed"), (presentation_db, "presentation")):
            self.spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
            self.spark.sql(f"CREATE DATABASE {db} LOCATION '{folder}/{layer}'")

    def register_catalog(self, processed_db: str = "f1_processed",
                         presentation_db: str = "f1_presentation") -> None:
        """Declare every stored table in its layer's database, partitions included."""
        for table in PROCESSED_TABLES + PRESENTATION_TABLES:
            if not self.exists(table):
                continue
            db = presentation_db if table in PRESENTATION_TABLES else processed_db
            df = self.spark.read.parquet(self.path(table))
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
            by = PRESENTATION_PARTITIONS.get(table) or (
                FEEDS[table].partition_by if table in FEEDS else None)
            register_location(self.spark, f"{db}.{table}", self.path(table), ddl, by)

    # Control table -----------------------------------------------------------

    def finished_steps(self) -> set[tuple[str, str]]:
        if not table_exists(self.spark, self.control_path):
            return set()
        return {(r["file_date"], r["step"])
                for r in self.spark.read.parquet(self.control_path).collect()}

    def record_steps(self, dates: list[str], step: str) -> None:
        rows = [(d, step, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) for d in dates]
        self.spark.createDataFrame(rows, "file_date string, step string, finished_at timestamp") \
            .coalesce(1).write.mode("append").parquet(self.control_path)

    # Feed loads ----------------------------------------------------------------

    def load_dimension(self, feeds_dir: str, name: str, file_date: str,
                       load_time: dt.datetime | None = None, count: bool = False) -> StepResult:
        """Replace a dimension whole with its state as of ``file_date``."""
        raw = read_feed(self.spark, feeds_dir, name)
        if name == "circuits":
            df = circuits_table(raw, file_date, self.data_source, load_time)
        elif name == "constructors":
            df = constructors_table(raw, file_date, self.data_source, load_time)
        elif name == "races":
            df = races_table(raw, load_time)
        else:
            df = drivers_table(raw, self.data_source, load_time, up_to=file_date)
        write_table(df, self.path(name), FEEDS[name].partition_by, "overwrite")
        self.written(name)
        stored = self.read(name).count() if count else None
        return StepResult(name, stored, stored)

    def _stage(self, name: str, raw: DataFrame, load_time: dt.datetime | None) -> tuple[str, str | None, int]:
        """Write each key's row of its latest delivery to a staging folder, partitioned as the stored table.

        Returns the folder, the first delivery that holds different rows for one
        key (if any) and the number of rows that the deliveries had after their
        repeats were merged. One exchange, on the partition column, serves all
        steps and the write.
        """
        feed = FEEDS[name]
        keys = [feed.partition_by, *feed.keys]
        rows = with_race_group(rename(raw, feed)).repartition(feed.partition_by)
        if name == "results":
            rows = latest_per_key(rows, [feed.partition_by, "file_date", "race_id", "driver_id"], ["result_id"])
        rest = [c for c in rows.columns if c not in keys and c != "file_date"]
        # A window for each race, since one for each key would hold a single row and cost more than it does.
        key = F.struct(*feed.keys)
        newest_first = Window.partitionBy(feed.partition_by, "race_id").orderBy(
            *[k for k in feed.keys if k != "race_id"], *[F.desc(c) for c in ("file_date", *rest)])
        rows = rows.withColumn("_above", F.lag(F.struct(key.alias("key"), "file_date", *rest)).over(newest_first))
        newest = ~F.col("_above.key").eqNullSafe(key)
        first = newest | ~F.col("_above.file_date").eqNullSafe(F.col("file_date"))
        conflict = ~first & ~F.col("_above").eqNullSafe(F.struct(key.alias("key"), "file_date", *rest))
        seen = Observation()
        latest = rows.observe(seen, F.count_if(first).alias("rows"), F.min(F.when(conflict, F.col("file_date"))).alias("bad")).where(newest)
        source = with_lineage(latest.select(*feed.processed_names, "file_date", feed.partition_by),
                              self.data_source, None, load_time, feed.lineage_order)
        folder = f"{self.staging_root}/load-{name}-{uuid.uuid4().hex[:12]}"
        source.write.partitionBy(feed.partition_by).parquet(folder)
        found = seen.get
        return folder, found.get("bad") if name != "results" else None, found.get("rows", 0)

    def load_fact(self, feeds_dir: str, name: str, dates: list[str],
                  load_time: dt.datetime | None = None, count: bool = False,
                  newer_only: bool = False) -> StepResult:
        """Upsert the given deliveries of a fact feed, oldest first, into its stored table."""
        raw = read_feed(self.spark, feeds_dir, name).where(F.col("file_date").isin(dates))
        return self.upsert_fact(name, raw, load_time, count, newer_only)

    def upsert_fact(self, name: str, raw: DataFrame, load_time: dt.datetime | None = None,
                    count: bool = False, newer_only: bool = False) -> StepResult:
        """Upsert raw delivery rows (any number of deliveries) into a fact table.

        With ``newer_only`` a stored row is replaced only by a row from the same
        or a later delivery, which makes the upsert independent of the order in
        which deliveries arrive and safe to repeat (used by the streaming loads).
        A delivery of results may then come in several parts: of the rows that
        it has for one car, the highest result id stays, whatever the part.
        """
        self.recover()
        feed = FEEDS[name]
        keys, by = list(feed.keys), feed.partition_by
        folder, bad, rows = self._stage(name, raw, load_time)
        loaded = rows if bad is None else None
        if bad is not None:
            remove_own_folder(self.spark, folder)
            folder, _, rows = self._stage(name, raw.where(F.col("file_date") < F.lit(bad)), load_time)
        if rows == 0:
            pass
        elif not self.exists(name):
            place_table(self.spark, folder, self.path(name), by)
        else:
            source = self.spark.read.parquet(folder)
            touched = dict(source.groupBy(by).agg(F.min("file_date")).collect())
            affected = self.read_files(name).where(F.col(by).isin(list(touched)))
            oldest = min((d for d in touched.values() if d is not None), default=None)
            # Deliveries mostly come in order, and then no stored row is newer.
            if newer_only and not affected.where(F.col("file_date") > F.lit(oldest)).isEmpty():
                stale = source.alias("s").join(
                    affected.select(*keys, F.col("file_date").alias("_stored")), keys
                ).where(F.col("file_date") < F.col("_stored")).select(*keys)
                source = source.join(stale, keys, "left_anti")
            state = upsert_all(affected, source, keys)
            if newer_only and name == "results":
                car = Window.partitionBy("race_id", "driver_id", "file_date")
                state = state.withColumn("_top", F.max("result_id").over(car)).where(
                    "result_id <=> _top").drop("_top")
            replace_stored(self.spark, state, self.path(name), self.staging_root, by)
        self.written(name)
        remove_own_folder(self.spark, folder)
        if bad is not None:
            raise ConflictingRowsError(
                f"{name}: delivery {bad} holds different rows for one key; "
                f"deliveries before it were loaded, {bad} and later were not"
            )
        return StepResult(name, loaded, self.read(name).count() if count else None)

    # Presentation ---------------------------------------------------------------

    def touched_seasons(self, feeds_dir: str, dates: list[str]) -> DataFrame:
        """Seasons whose rows the deliveries can change.

        A season is touched when one of its results came in these deliveries, or
        when a driver re-delivered in them (new name, number or nationality)
        raced in it. Small: one row per season.
        """
        results = read_feed(self.spark, feeds_dir, "results").select(
            F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "file_date")
        races = self.read("races").select("race_id", "race_year")
        by_results = results.where(F.col("file_date").isin(dates)).select("race_id")
        changed = read_feed(self.spark, feeds_dir, "drivers").where(
            F.col("file_date").isin(dates)).select(F.col("driverId").alias("driver_id")).distinct()
        by_drivers = results.join(changed, "driver_id", "left_semi").select("race_id")
        return by_results.union(by_drivers).join(races, "race_id").select("race_year").distinct()

    def _replace_seasons(self, table: str, rows: DataFrame) -> None:
        if not self.exists(table):
            write_table(rows, self.path(table), "race_year", "overwrite")
            self.written(table)
            return
        # A touched season always keeps at least the rows that touched it, so
        # every touched partition is rewritten by the dynamic overwrite.
        replace_stored(self.spark, rows, self.path(table), self.staging_root, "race_year")
        self.written(table)

    def refresh_race_results(self, seasons: DataFrame, created: dt.datetime | None = None) -> None:
        """Rebuild the wide results of the touched seasons from the processed tables."""
        races = self.read("races").join(seasons, "race_year", "left_semi")
        wide = derived.race_results(self.read("results"), races, self.read("circuits"),
                                    self.read("drivers"), self.read("constructors"), created)
        self._replace_seasons("race_results", wide)

    def refresh_standings(self, seasons: DataFrame) -> None:
        """Recompute both standings for the touched seasons from all their wide rows."""
        wide = self.read("race_results").join(seasons, "race_year", "left_semi")
        self._replace_seasons("driver_standings", derived.driver_standings(wide))
        self._replace_seasons("constructor_standings", derived.constructor_standings(wide))

    def merge_calculated(self, feeds_dir: str, dates: list[str]) -> None:
        """Merge each delivery's top-ten finishes into the calculated scores table.

        Equivalent to merging delivery by delivery: per (driver, race) the values
        come from the latest delivery, names and creation stamp from the first,
        and the update stamp from the latest delivery that matched an existing
        row. Names are those of the drivers dimension as of each delivery (an
        equi-join on driver id bounded by the version's validity).
        """
        self.recover()
        delivered = read_feed(self.spark, feeds_dir, "results").where(F.col("file_date").isin(dates))
        results = rename(results_deduplicated(delivered.repartition("raceId")), FEEDS["results"])
        top = results.where(F.col("position").between(1, 10)).select(
            "race_id", "driver_id", "constructor_id", "position", "points", "file_date")
        versions = drivers_versions(read_feed(self.spark, feeds_dir, "drivers"))
        named = top.join(versions, "driver_id").where(
            (F.col("file_date") >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col("file_date") < F.col("valid_to")))
        ).select("race_id", "driver_id", "constructor_id", "position", "points", "file_date",
                 "driver_name")
        teams = self.read("constructors").select("constructor_id", F.col("name").alias("team_name"))
        races = self.read("races").select("race_id", "race_year")
        source = named.join(teams, "constructor_id").join(races, "race_id")
        per_key = source.groupBy("driver_id", "race_id").agg(
            F.min(F.struct("file_date", "race_year", "team_name", "driver_name")).alias("_first"),
            F.max(F.struct("file_date", "position", "points")).alias("_last"),
            F.count(F.lit(1)).alias("_n"),
        )
        incoming = per_key.select(
            "driver_id", "race_id",
            F.col("_first.race_year").alias("race_year"),
            F.col("_first.team_name").alias("team_name"),
            F.col("_first.driver_name").alias("driver_name"),
            F.col("_last.position").alias("position"),
            F.col("_last.points").cast("int").alias("points"),
            position_points(F.col("_last.position")).alias("calculated_points"),
            F.to_timestamp(F.col("_first.file_date"), "yyyy-MM-dd").alias("_created"),
            F.to_timestamp(F.col("_last.file_date"), "yyyy-MM-dd").alias("_last_stamp"),
            "_n",
        )
        path = self.path("calculated_race_results")
        if table_exists(self.spark, path):
            target = self.read("calculated_race_results")
        elif any(step == "calculated_race_results" for _, step in self.finished_steps()):
            raise RuntimeError(f"{path} was loaded before but is gone")
        else:
            target = self.spark.createDataFrame([], CALCULATED_SCHEMA)
        t = target.withColumn("_in_t", F.lit(True)).alias("t")
        s = incoming.withColumn("_in_s", F.lit(True)).alias("s")
        j = t.join(s, ["driver_id", "race_id"], "full_outer")
        in_t, in_s = F.col("t._in_t").isNotNull(), F.col("s._in_s").isNotNull()

        def pick(c: str, from_source_when_matched: bool):
            if from_source_when_matched:
                return F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
            return F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c)

        merged = j.select(
            pick("race_year", False), pick("team_name", False), "driver_id",
            pick("driver_name", False), "race_id", pick("position", True), pick("points", True),
            pick("calculated_points", True),
            F.when(in_t, F.col("t.created_date")).otherwise(F.col("s._created")).alias("created_date"),
            F.when(in_s & (in_t | (F.col("s._n") > 1)), F.col("s._last_stamp"))
            .otherwise(F.col("t.updated_date")).alias("updated_date"),
        )
        replace_stored(self.spark, merged, path, self.staging_root)
        self.written("calculated_race_results")

    # Whole deliveries -------------------------------------------------------------

    STEPS = ["circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times",
             "qualifying", "race_results", "standings", "calculated_race_results"]

    def apply_deliveries(self, feeds_dir: str, dates: list[str],
                         load_time: dt.datetime | None = None,
                         steps: list[str] | None = None, count: bool = False) -> list[StepResult]:
        """Apply pending deliveries (oldest first) through every step not yet recorded.

        ``steps`` limits the run to some steps (in their fixed order), e.g. the
        eight feed loads only.
        """
        dates = sorted(dates)
        if not dates:
            return []
        self.recover()
        last = dates[-1]
        done = self.finished_steps()
        out: list[StepResult] = []
        for step in [s for s in self.STEPS if steps is None or s in steps]:
            pending = [d for d in dates if (d, step) not in done]
            if not pending:
                continue
            if step in ("circuits", "races", "constructors", "drivers"):
                # A dimension is never rolled back to an older state than one
                # already loaded.
                newest = max([last, *(d for d, s in done if s == step)])
                out.append(self.load_dimension(feeds_dir, step, newest, load_time, count))
            elif step in FEEDS:
                late = any(s == step and d > pending[0] for d, s in done)
                out.append(self.load_fact(feeds_dir, step, pending, load_time, count, late))
            elif step == "race_results":
                self.refresh_race_results(self.touched_seasons(feeds_dir, pending), load_time)
            elif step == "standings":
                self.refresh_standings(self.touched_seasons(feeds_dir, pending))
            elif step == "calculated_race_results":
                self.merge_calculated(feeds_dir, pending)
            self.record_steps(pending, step)
        return out

    def load_delivery(self, feeds_dir: str, file_date: str, all_dates: list[str],
                      load_time: dt.datetime | None = None) -> DataFrame:
        """Load one delivery and refresh everything derived from it; safe to rerun.

        Every earlier delivery must be finished; otherwise this fails naming the
        first one that is not.
        """
        done = self.finished_steps()
        for d in sorted(all_dates):
            if d >= file_date:
                break
            if any((d, s) not in done for s in self.STEPS):
                raise RuntimeError(f"delivery {d} is not loaded yet; load it before {file_date}")
        self.apply_deliveries(feeds_dir, [file_date], load_time)
        return self.row_counts()


def drivers_versions(raw_drivers: DataFrame) -> DataFrame:
    """Each driver's name as delivered, valid from one delivery until the next one."""
    per_delivery = latest_per_key(
        raw_drivers.select("driverId", "file_date", "name"), ["driverId", "file_date"], []
    ).select(
        F.col("driverId").alias("driver_id"), F.col("file_date").alias("valid_from"),
        F.concat(F.col("name.forename"), F.lit(" "), F.col("name.surname")).alias("driver_name"),
    )
    nxt = F.lead("valid_from").over(Window.partitionBy("driver_id").orderBy("valid_from"))
    return per_delivery.withColumn("valid_to", nxt)


# Entry points over a folder of feed tables ------------------------------------


def _fresh(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, "warehouse"))


def ingest_feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """Load every delivery of one feed into a fresh processed table and read it back."""
    wh = _fresh(spark)
    dates = delivery_dates(spark, feeds_dir)
    if FEEDS[name].mode == "upsert":
        wh.load_fact(feeds_dir, name, dates)
    else:
        latest = read_feed(spark, feeds_dir, "results").agg(F.max("file_date")).first()[0]
        wh.load_dimension(feeds_dir, name, latest if name != "drivers" else dates[-1])
    return wh.read(name)


def ingest_circuits(spark, feeds_dir):
    return ingest_feed(spark, feeds_dir, "circuits")


def ingest_races(spark, feeds_dir):
    return ingest_feed(spark, feeds_dir, "races")


def ingest_constructors(spark, feeds_dir):
    return ingest_feed(spark, feeds_dir, "constructors")


def ingest_drivers(spark, feeds_dir):
    return ingest_feed(spark, feeds_dir, "drivers")


def ingest_results(spark, feeds_dir):
    return ingest_feed(spark, feeds_dir, "results")


def ingest_pit_stops(spark, feeds_dir):
    return ingest_feed(spark, feeds_dir, "pit_stops")


def ingest_lap_times(spark, feeds_dir):
    return ingest_feed(spark, feeds_dir, "lap_times")


def ingest_qualifying(spark, feeds_dir):
    return ingest_feed(spark, feeds_dir, "qualifying")


def ingest_batch(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load the eight feeds of the newest results delivery D and report row counts.

    Earlier deliveries are loaded first. A feed's deliveries dated after D (late
    lap times arrive one delivery after their race) are left for their own load.
    """
    wh = _fresh(spark)
    newest = read_feed(spark, feeds_dir, "results").agg(F.max("file_date")).first()[0]
    wh.apply_deliveries(feeds_dir, [d for d in delivery_dates(spark, feeds_dir) if d < newest], steps=FEED_STEPS)
    steps = wh.apply_deliveries(feeds_dir, [newest], steps=FEED_STEPS, count=True)
    return spark.createDataFrame(
        [(s.feed, s.rows_loaded, s.rows_stored) for s in steps],
        "feed string, rows_loaded bigint, rows_stored bigint",
    )


def ingest_all(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load every delivery of the eight feeds into empty tables and report row counts."""
    steps = _fresh(spark).apply_deliveries(feeds_dir, delivery_dates(spark, feeds_dir), steps=FEED_STEPS, count=True)
    return spark.createDataFrame([(s.feed, s.rows_stored) for s in steps], "feed string, rows_stored bigint")


def results_partitions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Partitions of the stored results table with their row counts."""
    wh = _fresh(spark)
    wh.load_fact(feeds_dir, "results", delivery_dates(spark, feeds_dir))
    return wh.read("results").groupBy("race_id").agg(F.count(F.lit(1)).alias("rows"))


def rebuild_layers(spark: SparkSession, feeds_dir: str, root: str | None = None) -> DataFrame:
    """Start empty layers and replay every delivery in date order; report row counts.

    Each rebuild has a numbered folder under ``root``. If the newest one stopped
    part way, this call goes on with its first unfinished step; otherwise it
    starts the next. Earlier layers stay in place, so a rebuild never deletes
    data that it did not write itself.
    """
    root = (root or new_run_folder(spark, "rebuilds")).rstrip("/")
    earlier = [f for f in folders_in(spark, root) if f.startswith("rebuild-")] if path_exists(spark, root) else []
    wh = Warehouse(spark, f"{root}/{earlier[-1]}") if earlier else None
    if wh is None or any(step == "rebuild" for _, step in wh.finished_steps()):
        wh = Warehouse(spark, f"{root}/rebuild-{len(earlier):06d}")
    wh.reset_catalog()
    dates = delivery_dates(spark, feeds_dir)
    wh.apply_deliveries(feeds_dir, dates)
    wh.register_catalog()
    wh.record_steps(dates[-1:], "rebuild")
    return wh.row_counts()


def load_delivery(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bring a fresh warehouse up to the newest delivery, then load that delivery."""
    wh = _fresh(spark)
    dates = delivery_dates(spark, feeds_dir)
    wh.apply_deliveries(feeds_dir, dates[:-1])
    return wh.load_delivery(feeds_dir, dates[-1], dates)



def _presentation(spark: SparkSession, feeds_dir: str, table: str) -> DataFrame:
    """A stored table after catching up with all deliveries but the newest, and then that one, which replaces only what it touches."""
    steps = STANDINGS_STEPS if table != "calculated_race_results" else CALCULATED_STEPS
    wh = _fresh(spark)
    dates = delivery_dates(spark, feeds_dir)
    wh.apply_deliveries(feeds_dir, dates[:-1], steps=steps)
    wh.apply_deliveries(feeds_dir, dates[-1:], steps=steps)
    return wh.read(table)


def refresh_driver_standings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stored driver standings after refreshing the touched seasons delivery by delivery."""
    return _presentation(spark, feeds_dir, "driver_standings")


def refresh_constructor_standings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stored constructor standings after refreshing the touched seasons per delivery."""
    return _presentation(spark, feeds_dir, "constructor_standings")


def calculated_results_incremental(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The calculated scores table after merging every delivery's top-ten finishes."""
    return _presentation(spark, feeds_dir, "calculated_race_results")
