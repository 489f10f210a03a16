"""Data-quality jobs: faults in deliveries, orphaned results, unusable lap rows, and results that disagree with timing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import lap_time_ms
from pitwall.plans.processed import Processed
from pitwall.session import new_run_folder
from pitwall.sources.readers import read_feed
from pitwall.sources.tables import store


def orphan_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                   drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Results the wide table drops, with the failing references in check order.

    Left joins with presence flags; a missing race skips the circuit check.
    """
    race_ok = races.select("race_id", "circuit_id", F.lit(True).alias("_race"))
    circuit_ok = circuits.select("circuit_id", F.lit(True).alias("_circuit"))
    driver_ok = drivers.select("driver_id", F.lit(True).alias("_driver")).distinct()
    team_ok = constructors.select("constructor_id", F.lit(True).alias("_team")).distinct()
    checked = (
        results.select("result_id", "race_id", "driver_id", "constructor_id")
        .join(race_ok, "race_id", "left")
        .join(circuit_ok, "circuit_id", "left")
        .join(driver_ok, "driver_id", "left")
        .join(team_ok, "constructor_id", "left")
    )
    reason = F.concat_ws(
        ",",
        F.when(F.col("_race").isNull(), F.lit("race")),
        F.when(F.col("_race").isNotNull() & F.col("_circuit").isNull(), F.lit("circuit")),
        F.when(F.col("_driver").isNull(), F.lit("driver")),
        F.when(F.col("_team").isNull(), F.lit("constructor")),
    )
    return checked.select(
        "result_id", "race_id", "driver_id", "constructor_id", reason.alias("reason")
    ).where(F.col("reason") != "")


def lap_row_problem() -> F.Column:
    """The first failing timing check of a raw lap row, or null for a usable row."""
    return (
        F.when(F.col("milliseconds").isNull() | (F.col("milliseconds") <= 0), F.lit("milliseconds"))
        .when(F.col("position").isNull() | (F.col("position") < 1), F.lit("position"))
        .when(F.col("lap") < 1, F.lit("lap"))
        .when(F.col("time").isNull(), F.lit("time"))
    )


def quarantine_lap_rows(raw_laps: DataFrame) -> DataFrame:
    """Raw lap rows unusable for timing analysis, repeats kept, with the first failing check."""
    return raw_laps.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
        "file_date", lap_row_problem().alias("reason"),
    ).where(F.col("reason").isNotNull())


def usable_lap_rows(raw_laps: DataFrame) -> DataFrame:
    """The complement of ``quarantine_lap_rows``: rows fit for timing analysis."""
    return raw_laps.where(lap_row_problem().isNull())


def delivery_row_counts(spark, feeds_dir: str) -> DataFrame:
    """Rows and distinct rows per dated feed and delivery."""
    parts = []
    for name in ("drivers", "results", "pit_stops", "lap_times", "qualifying"):
        raw = read_feed(spark, feeds_dir, name)
        per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_row.groupBy("file_date").agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(F.lit(name).alias("feed"), "file_date", "rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: The columns that name a row of each dated feed within one delivery.
DELIVERY_KEYS = {
    "drivers": ["driverId"],
    "results": ["raceId", "driverId"],
    "qualifying": ["qualifyId", "raceId"],
    "pit_stops": ["raceId", "driverId", "stop"],
    "lap_times": ["raceId", "driverId", "lap"],
}


def delivery_faults(raw: DataFrame, keys: list[str], races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Per delivery of a feed: its rows, exact repeats, keys given with differing rows, and rows that refer to nothing known.

    A driver is known from the first delivery that names them. Equal rows are
    counted as one before anything else, so repeats cost one exchange. The feed
    of drivers itself refers to nothing.
    """
    rows = raw.groupBy(*raw.columns).agg(F.count("*").alias("_copies"))
    orphan = F.lit(False)
    if "raceId" in raw.columns:
        known_since = drivers.groupBy("driverId").agg(F.min("file_date").alias("_since"))
        rows = rows.join(races.select("raceId", F.lit(True).alias("_race")).distinct(), "raceId", "left").join(known_since, "driverId", "left")
        orphan = F.col("_race").isNull() | F.coalesce(F.col("_since") > F.col("file_date"), F.lit(True))
    if "constructorId" in raw.columns:
        rows = rows.join(constructors.select("constructorId", F.lit(True).alias("_team")).distinct(), "constructorId", "left")
        orphan = orphan | F.col("_team").isNull()
    per_key = rows.groupBy("file_date", *keys).agg(
        F.sum("_copies").alias("rows"), F.count("*").alias("different"), F.sum(F.when(orphan, F.col("_copies")).otherwise(0)).alias("orphans"))
    return per_key.groupBy("file_date").agg(
        F.sum("rows").alias("rows_delivered"), F.sum(F.col("rows") - F.col("different")).alias("repeated_rows"),
        F.count(F.when(F.col("different") > 1, True)).alias("conflicting_keys"), F.sum("orphans").alias("orphan_rows"))


def check_deliveries(spark, feeds_dir: str) -> DataFrame:
    """The faults of every delivery of the dated feeds, to look at before it is loaded."""
    races, drivers, constructors = (read_feed(spark, feeds_dir, name) for name in ("races", "drivers", "constructors"))
    checked = [
        delivery_faults(read_feed(spark, feeds_dir, feed), keys, races, drivers, constructors).select(F.lit(feed).alias("feed"), "*")
        for feed, keys in DELIVERY_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, checked)


def result_timing_check(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Whether each result's lap count and fastest lap agree with the recorded laps, for races that have any.

    A missing lap count agrees with nothing; a fastest lap that either side
    lacks can't be compared and gives null.
    """
    recorded = laps.groupBy("race_id", "driver_id").agg(F.count("*").alias("laps_recorded"), F.min("milliseconds").cast("bigint").alias("best_recorded_ms"))
    timed = results.join(recorded.select("race_id").distinct(), "race_id", "left_semi").join(recorded, ["race_id", "driver_id"], "left")
    count, fastest = F.coalesce("laps_recorded", F.lit(0)), lap_time_ms("fastest_lap_time").cast("bigint")
    return timed.select(
        "result_id", "race_id", "driver_id", "laps", count.alias("laps_recorded"),
        F.coalesce(F.col("laps") == count, F.lit(False)).alias("laps_agree"),
        fastest.alias("fastest_lap_ms"), "best_recorded_ms", (fastest == F.col("best_recorded_ms")).alias("fastest_lap_agrees"),
    )


def result_timing_check_report(spark, feeds_dir: str) -> DataFrame:
    p = Processed(spark, feeds_dir)
    return result_timing_check(p.results(), p.lap_times())


def orphan_results_report(spark, feeds_dir: str) -> DataFrame:
    """Orphaned results, written to a quarantine table."""
    p = Processed(spark, feeds_dir)
    orphans = orphan_results(p.results(), p.races(), p.circuits(), p.drivers(), p.constructors())
    return store(spark, orphans, new_run_folder(spark, "quarantine-results"))


def quarantine_lap_rows_report(spark, feeds_dir: str) -> DataFrame:
    """Bad raw lap rows go to a quarantine table; only good rows go on to loading.

    The good rows are written as a clean raw table (repeats kept, no key rules
    yet), which is what the lap times load then reads.
    """
    raw = read_feed(spark, feeds_dir, "lap_times")
    folder = new_run_folder(spark, "lap-validation")
    bad = store(spark, quarantine_lap_rows(raw), f"{folder}/quarantine")
    store(spark, usable_lap_rows(raw), f"{folder}/usable")
    return bad


# The same results as DuckDB SQL, for cross-checking.

UNKNOWN_ENTRY = """raceId NOT IN (SELECT raceId FROM races)
      OR NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = f.driverId AND d.file_date <= f.file_date)"""
UNKNOWN_TEAM = "constructorId IS NULL OR constructorId NOT IN (SELECT constructorId FROM constructors)"
ORPHANS = {
    "drivers": "false",
    "results": f"{UNKNOWN_ENTRY} OR {UNKNOWN_TEAM}",
    "qualifying": f"{UNKNOWN_ENTRY} OR {UNKNOWN_TEAM}",
    "pit_stops": UNKNOWN_ENTRY,
    "lap_times": UNKNOWN_ENTRY,
}
CHECK_DELIVERIES_SQL = "UNION ALL".join(
    f"""
SELECT '{feed}' AS feed, file_date, CAST(sum(n) AS BIGINT) AS rows_delivered, CAST(sum(n - kinds) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE kinds > 1) AS conflicting_keys, CAST(sum(orphans) AS BIGINT) AS orphan_rows
FROM (SELECT file_date, count(*) AS n, count(DISTINCT f) AS kinds, count(*) FILTER (WHERE {orphan}) AS orphans
      FROM {feed} f GROUP BY file_date, {", ".join(DELIVERY_KEYS[feed])}) k
GROUP BY file_date
"""
    for feed, orphan in ORPHANS.items()
)

RESULT_TIMING_CHECK_SQL = """
SELECT result_id, race_id, driver_id, laps, laps_recorded, coalesce(laps = laps_recorded, false) AS laps_agree,
       fastest_lap_ms, best_recorded_ms, fastest_lap_ms = best_recorded_ms AS fastest_lap_agrees
FROM (
  SELECT r.result_id, r.race_id, r.driver_id, r.laps,
         (SELECT count(*) FROM p_laps l WHERE l.race_id = r.race_id AND l.driver_id = r.driver_id) AS laps_recorded,
         CASE WHEN regexp_full_match(r.fastest_lap_time, '[0-9]+:[0-9]{2}[.][0-9]{3}')
              THEN CAST(split_part(r.fastest_lap_time, ':', 1) AS BIGINT) * 60000
                   + CAST(replace(split_part(r.fastest_lap_time, ':', 2), '.', '') AS BIGINT) END AS fastest_lap_ms,
         (SELECT min(milliseconds) FROM p_laps l WHERE l.race_id = r.race_id AND l.driver_id = r.driver_id) AS best_recorded_ms
  FROM p_results r WHERE r.race_id IN (SELECT race_id FROM p_laps)) c
"""
