"""Timing analytics over processed lap times, pit stops, qualifying and results.

The processed lap times are hash-partitioned on ``race_id`` (see
``pitwall.plans.processed``). Every per-race or per-car question below groups
on keys that contain ``race_id``, so it reuses that exchange instead of adding
one. Races are bounded in size, so race-keyed work cannot hit a hot key; the
busy driver who holds a tenth of all laps is only ever aggregated with
map-side combining. Circuit- and season-level figures are aggregates too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import lap_time_ms
from pitwall.operators.ranking import with_rank
from pitwall.plans.processed import Processed, results_with_status
from pitwall.session import shared_root
from pitwall.sources.readers import feed_path


def lap_time_stats(laps: DataFrame) -> DataFrame:
    """Per race and car: laps recorded, best, mean and total lap time in ms."""
    return laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.min("milliseconds").alias("best_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
    )


def fastest_lap_per_race(laps: DataFrame) -> DataFrame:
    """Each race's quickest lap and every car that set it (ties give several rows)."""
    timed = laps.where(F.col("milliseconds").isNotNull()).select(
        "race_id", "driver_id", "lap", "milliseconds"
    )
    best = F.min("milliseconds").over(Window.partitionBy("race_id"))
    return timed.withColumn("_best", best).where(F.col("milliseconds") == F.col("_best")).drop("_best")


def laps_led(laps: DataFrame) -> DataFrame:
    """Laps at the front per race and car."""
    return (
        laps.where(F.col("position") == 1)
        .groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("laps_led"))
    )


def position_changes(laps: DataFrame) -> DataFrame:
    """Running position on a car's first and last recorded lap, and places gained."""
    agg = laps.groupBy("race_id", "driver_id").agg(
        F.min(F.struct("lap", "position")).alias("_first"),
        F.max(F.struct("lap", "position")).alias("_last"),
    )
    return agg.select(
        "race_id", "driver_id",
        F.col("_first.lap").alias("first_lap"), F.col("_last.lap").alias("last_lap"),
        F.col("_first.position").alias("start_position"),
        F.col("_last.position").alias("end_position"),
        (F.col("_first.position") - F.col("_last.position")).alias("gained"),
    )


def pit_stop_summary(stops: DataFrame) -> DataFrame:
    """Per race and car: number of stops, total and shortest stop time."""
    return stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.min("milliseconds").alias("shortest_ms"),
    )


def pit_stop_median_by_season(stops: DataFrame, races: DataFrame) -> DataFrame:
    """Exact median stop time per season (mean of the middle two for even counts).

    ``percentile`` keeps a count per distinct value and merges partial buffers,
    so its state is bounded by the number of distinct stop times.
    """
    timed = stops.where(F.col("milliseconds").isNotNull()).join(
        races.select("race_id", "race_year"), "race_id"
    )
    return timed.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("stops"),
        F.percentile("milliseconds", 0.5).cast("double").alias("median_ms"),
    )


def circuit_lap_records(laps: DataFrame, races: DataFrame) -> DataFrame:
    """The fastest lap ever at each circuit, with every car that matched it.

    A circuit record is also the fastest lap of its race, so the laps are first
    cut down to each race's fastest (a window inside the race partitioning,
    no exchange); only those few rows per race meet the races table and the
    per-circuit minimum. The full lap table is never shuffled by circuit, so
    the busiest circuit does not load one task.
    """
    shared_root(laps.sparkSession)
    # About one row per race: materialised once in the shared checkpoint folder
    # so both uses below read it instead of recomputing the lap table.
    candidates = fastest_lap_per_race(laps).join(
        races.select("race_id", "circuit_id"), "race_id").checkpoint(eager=True)
    records = candidates.groupBy("circuit_id").agg(F.min("milliseconds").alias("milliseconds"))
    return candidates.join(records, ["circuit_id", "milliseconds"]).select(
        "circuit_id", "race_id", "driver_id", "lap", "milliseconds"
    )


def grid_to_finish(results: DataFrame, races: DataFrame) -> DataFrame:
    """Mean places gained from grid to finish per season and driver (pit-lane starts excluded)."""
    usable = results.where(F.col("position").isNotNull() & (F.col("grid") > 0))
    return usable.join(races.select("race_id", "race_year"), "race_id").groupBy(
        "race_year", "driver_id"
    ).agg(
        F.count(F.lit(1)).alias("races"),
        F.avg(F.col("grid") - F.col("position")).alias("mean_gain"),
    )


def driver_career_stats(results: DataFrame, races: DataFrame) -> DataFrame:
    """Career starts, wins, podiums, poles, points and active years per driver.

    Distinct race counts are taken in two combinable aggregates (per driver and
    race first, then per driver) instead of several COUNT DISTINCTs, which
    would expand every row once per distinct aggregate.
    """
    per_race = results.join(races.select("race_id", "race_year"), "race_id").groupBy(
        "driver_id", "race_id"
    ).agg(
        F.max(F.col("position") == 1).alias("won"),
        F.max(F.col("position").between(1, 3)).alias("podium"),
        F.max(F.col("grid") == 1).alias("pole"),
        F.sum(F.col("points").cast("double")).alias("points"),
        F.first("race_year").alias("race_year"),
    )
    return per_race.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(F.col("won"), True)).alias("wins"),
        F.count(F.when(F.col("podium"), True)).alias("podiums"),
        F.count(F.when(F.col("pole"), True)).alias("poles"),
        F.sum("points").alias("points"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
    )


def standings_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Championship table after every race date of every season.

    For each (season, date) every driver who has a result by then gets a row,
    so the output is drivers x dates per season by definition. It is built by
    joining each driver's season to that season's race dates from their first
    result on, then a running sum per driver and season (a window over at most
    one season's dates) and a rank per (season, date) over many tasks.
    """
    dated = results.join(races.select("race_id", "race_year", F.col("date").alias("race_date")),
                         "race_id")
    shared_root(results.sparkSession)
    # Read three times below; materialised once in the shared checkpoint folder.
    per_date = dated.groupBy("race_year", "race_date", "driver_id").agg(
        F.sum(F.col("points").cast("double")).alias("scored")
    ).checkpoint(eager=True)
    first_seen = per_date.groupBy("race_year", "driver_id").agg(F.min("race_date").alias("_from"))
    # At most one row per calendar day of each season (about 27,000 for 75
    # seasons, whatever the data size), so broadcasting it is safe and keeps the
    # 75-key season join from funnelling each season through one task.
    season_dates = F.broadcast(per_date.select("race_year", "race_date").distinct())
    grid = first_seen.join(season_dates, "race_year").where(F.col("race_date") >= F.col("_from"))
    filled = grid.select("race_year", "race_date", "driver_id").join(
        per_date, ["race_year", "race_date", "driver_id"], "left"
    )
    running = Window.partitionBy("race_year", "driver_id").orderBy("race_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = filled.withColumn("points", F.sum("scored").over(running)).drop("scored")
    return with_rank(totals, ["points"], ["race_year", "race_date"])


def teammate_qualifying_duels(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Season head-to-heads between teammates in qualifying.

    Cars are first reduced to one row per (race, team, driver) with the best
    position; the self-join then pairs teammates within one (race, team),
    a group bounded by how many cars a team enters in one race.
    """
    best = qualifying.where(F.col("position").isNotNull()).groupBy(
        "race_id", "constructor_id", "driver_id"
    ).agg(F.min("position").alias("position"))
    a = best.select("race_id", "constructor_id", F.col("driver_id").alias("driver_a"),
                    F.col("position").alias("pos_a"))
    b = best.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"),
                    F.col("position").alias("pos_b"))
    pairs = a.join(b, ["race_id", "constructor_id"]).where(F.col("driver_a") < F.col("driver_b"))
    return pairs.join(races.select("race_id", "race_year"), "race_id").groupBy(
        "race_year", "constructor_id", "driver_a", "driver_b"
    ).agg(
        F.count(F.lit(1)).alias("races"),
        F.count(F.when(F.col("pos_a") < F.col("pos_b"), True)).alias("a_ahead"),
    )


def lap_time_consistency(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Per race and car: mean and spread of representative lap times.

    The opening lap, every lap on which the car pitted and the lap after it
    (in-lap and out-lap) are left out, as are laps without a time. ``stddev_ms``
    is the sample standard deviation (null with fewer than two laps). The pit
    laps meet the lap table in an anti-join on (race, car, lap); both sides are
    keyed by race, so neither hot drivers nor busy circuits concentrate work.
    """
    pit_laps = stops.select("race_id", "driver_id", "lap").union(
        stops.select("race_id", "driver_id", (F.col("lap") + 1).alias("lap"))
    ).distinct()
    clean = laps.where(F.col("milliseconds").isNotNull() & (F.col("lap") > 1)).join(
        pit_laps, ["race_id", "driver_id", "lap"], "left_anti")
    return clean.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
    )


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Each car's best qualifying lap and its gap to the pole lap of that race, in ms.

    The best lap is the quickest of q1, q2 and q3 (text 'm:ss.mmm'; empty text
    or a missing session is ignored), over all rows of a car. Cars with no timed lap are left out. The
    pole lap is a per-race minimum, so the window stays within one race.
    """
    best = F.least(lap_time_ms("q1"), lap_time_ms("q2"), lap_time_ms("q3"))
    timed = qualifying.withColumn("best_ms", best).where(F.col("best_ms").isNotNull())
    timed = timed.groupBy("race_id", "driver_id").agg(
        F.min(F.struct("best_ms", "constructor_id")).alias("best"),
    ).select("race_id", "driver_id", "best.constructor_id", "best.best_ms")
    pole = F.min("best_ms").over(Window.partitionBy("race_id"))
    return timed.withColumn("pole_ms", pole).withColumn(
        "gap_ms", F.col("best_ms") - F.col("pole_ms"))


def unclassified_rate_by_team(results: DataFrame, races: DataFrame) -> DataFrame:
    """Share of a team's entries per season that were not classified."""
    return results.join(races.select("race_id", "race_year"), "race_id").groupBy(
        "race_year", "constructor_id"
    ).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("position").isNull(), True)).alias("unclassified"),
    ).withColumn("rate", F.col("unclassified") / F.col("entries"))


#: What the status of a car says when its machinery gave up.
MECHANICAL_FAILURES = [
    "engine", "gearbox", "transmission", "clutch", "hydraulics", "electrics", "cooling", "suspension", "brakes", "steering", "exhaust", "fuel pump",
]


def constructor_reliability(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """Share of a team's entries per season that ended in a mechanical failure.

    An entry whose status is missing or unknown counts as no failure. Entries
    are counted by status code first, so codes are looked up for few rows.
    """
    failed = status.select(F.col("statusId").cast("string").alias("status_id"), F.lower(F.btrim("status")).isin(MECHANICAL_FAILURES).alias("failed"))
    by_code = results.join(races.select("race_id", "race_year"), "race_id").groupBy("race_year", "constructor_id", "status_id").agg(F.count("*").alias("cars"))
    return by_code.join(failed, "status_id", "left").groupBy("race_year", "constructor_id").agg(
        F.sum("cars").alias("entries"), F.sum(F.when(F.col("failed"), F.col("cars")).otherwise(0)).alias("mechanical_failures"),
    ).withColumn("failure_share", F.col("mechanical_failures") / F.col("entries"))


def approx_lap_time_quantiles(laps: DataFrame, races: DataFrame,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit.

    ``percentile_approx`` keeps a mergeable sketch per circuit; an accuracy of
    10,000 bounds the rank error to 0.01% of the circuit's laps.
    """
    timed = laps.where(F.col("milliseconds").isNotNull()).join(
        races.select("race_id", "circuit_id"), "race_id"
    )
    return timed.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", [0.5, 0.9], accuracy).alias("_q"),
    ).select("circuit_id", "laps", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"))


def approx_distinct_drivers_by_season(laps: DataFrame, races: DataFrame,
                                      rsd: float = 0.01) -> DataFrame:
    """Approximate distinct drivers with laps per season (HyperLogLog++ sketch)."""
    return laps.join(races.select("race_id", "race_year"), "race_id").groupBy("race_year").agg(
        F.approx_count_distinct("driver_id", rsd).alias("drivers")
    )


# Entry points over a folder of feed tables --------------------------------


def lap_time_stats_report(spark, feeds_dir: str) -> DataFrame:
    return lap_time_stats(Processed(spark, feeds_dir).lap_times())


def fastest_lap_per_race_report(spark, feeds_dir: str) -> DataFrame:
    return fastest_lap_per_race(Processed(spark, feeds_dir).lap_times())


def laps_led_report(spark, feeds_dir: str) -> DataFrame:
    return laps_led(Processed(spark, feeds_dir).lap_times())


def position_changes_report(spark, feeds_dir: str) -> DataFrame:
    return position_changes(Processed(spark, feeds_dir).lap_times())


def pit_stop_summary_report(spark, feeds_dir: str) -> DataFrame:
    return pit_stop_summary(Processed(spark, feeds_dir).pit_stops())


def pit_stop_median_by_season_report(spark, feeds_dir: str) -> DataFrame:
    p = Processed(spark, feeds_dir)
    return pit_stop_median_by_season(p.pit_stops(), p.races())


def grid_to_finish_report(spark, feeds_dir: str) -> DataFrame:
    p = Processed(spark, feeds_dir)
    return grid_to_finish(p.results(), p.races())


def driver_career_stats_report(spark, feeds_dir: str) -> DataFrame:
    p = Processed(spark, feeds_dir)
    return driver_career_stats(p.results(), p.races())


def circuit_lap_records_report(spark, feeds_dir: str) -> DataFrame:
    p = Processed(spark, feeds_dir)
    return circuit_lap_records(p.lap_times(), p.races())


def standings_progression_report(spark, feeds_dir: str) -> DataFrame:
    p = Processed(spark, feeds_dir)
    return standings_progression(p.results(), p.raw("races").select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "date"))


def teammate_qualifying_duels_report(spark, feeds_dir: str) -> DataFrame:
    p = Processed(spark, feeds_dir)
    return teammate_qualifying_duels(p.qualifying(), p.races())


def lap_time_consistency_report(spark, feeds_dir: str) -> DataFrame:
    p = Processed(spark, feeds_dir)
    return lap_time_consistency(p.lap_times(), p.pit_stops())


def qualifying_gap_to_pole_report(spark, feeds_dir: str) -> DataFrame:
    return qualifying_gap_to_pole(Processed(spark, feeds_dir).qualifying())


def unclassified_rate_by_team_report(spark, feeds_dir: str) -> DataFrame:
    p = Processed(spark, feeds_dir)
    return unclassified_rate_by_team(p.results(), p.races())


def approx_lap_time_quantiles_report(spark, feeds_dir: str) -> DataFrame:
    p = Processed(spark, feeds_dir)
    return approx_lap_time_quantiles(p.lap_times(), p.races())


def approx_distinct_drivers_by_season_report(spark, feeds_dir: str) -> DataFrame:
    p = Processed(spark, feeds_dir)
    return approx_distinct_drivers_by_season(p.lap_times(), p.races())


def constructor_reliability_report(spark, feeds_dir: str) -> DataFrame:
    p = Processed(spark, feeds_dir)
    return constructor_reliability(results_with_status(p.raw("results")), p.races(), spark.read.parquet(feed_path(feeds_dir, "status")))


# The same result as DuckDB SQL over the processed tables, for cross-checking.
CONSTRUCTOR_RELIABILITY_SQL = """
SELECT a.race_year, r.constructor_id, count(*) AS entries, count(*) FILTER (WHERE failed) AS mechanical_failures,
       count(*) FILTER (WHERE failed) / count(*) AS failure_share
FROM p_results r JOIN p_races a ON a.race_id = r.race_id
LEFT JOIN (
  SELECT DISTINCT f.resultId, f.raceId, f.driverId, f.file_date, true AS failed
  FROM results f JOIN status s ON f.statusId = CAST(s.statusId AS VARCHAR)
  WHERE lower(trim(s.status)) IN ('engine', 'gearbox', 'transmission', 'clutch', 'hydraulics', 'electrics', 'cooling',
                                  'suspension', 'brakes', 'steering', 'exhaust', 'fuel pump')) x
  ON x.resultId = r.result_id AND x.raceId = r.race_id AND x.driverId = r.driver_id AND x.file_date = r.file_date
GROUP BY a.race_year, r.constructor_id
"""
