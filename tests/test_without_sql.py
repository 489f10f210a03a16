"""Queries without an exact SQL statement, checked against brute force."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from pitwall.functions import position_points
from pitwall.operators.changes import upsert_columns
from pitwall.plans import laps, warehouse
from pitwall.plans.drivers import merge_deliveries
from pitwall.plans.processed import (
    Processed,
    constructors_table,
    drivers_table,
    races_table,
    rename,
    results_deduplicated,
)
from pitwall.plans.warehouse import CALCULATED_SCHEMA, delivery_dates
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import read_feed
from tests.conftest import data_dir


def _laps_by(folder: str, key: str) -> dict:
    con = duckdb.connect()
    sql = f"""
    SELECT r.{key} AS k, list(l.milliseconds ORDER BY l.milliseconds) AS ms, count(DISTINCT l.driverId) AS drivers
    FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap
                                                      ORDER BY file_date DESC) rn
                         FROM read_parquet('{folder}/lap_times.parquet')) WHERE rn = 1) l
    JOIN read_parquet('{folder}/races.parquet') r ON r.raceId = l.raceId
    GROUP BY r.{key}"""
    return {k: (ms, d) for k, ms, d in con.sql(sql).fetchall()}


def test_quantiles_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    exact = _laps_by(folder, "circuitId")
    got = laps.approx_lap_time_quantiles_report(spark, folder).collect()
    assert len(got) == len([k for k, (ms, _) in exact.items() if any(m is not None for m in ms)])
    for r in got:
        values = [m for m in exact[r["circuit_id"]][0] if m is not None]
        n = len(values)
        assert r["laps"] == n
        for q, v in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"])):
            below = sum(1 for m in values if m < v)
            upto = sum(1 for m in values if m <= v)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= upto + 0.01 * n + 1


def test_distinct_drivers_close_to_exact(spark):
    folder = data_dir("sf0.01")
    exact = {k: d for k, (_, d) in _laps_by(folder, "year").items()}
    got = {r["race_year"]: r["drivers"]
           for r in laps.approx_distinct_drivers_by_season_report(spark, folder).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        allowed = 5 if n < 100 else 0.05 * n
        assert abs(got[year] - n) <= allowed


def test_incremental_scores_equal_a_merge_per_delivery(spark):
    folder = data_dir("sf0.001")
    dates = delivery_dates(spark, folder)
    raw_results = read_feed(spark, folder, "results")
    raw_drivers = read_feed(spark, folder, "drivers")
    teams = constructors_table(read_feed(spark, folder, "constructors"), dates[-1]).select(
        "constructor_id", F.col("name").alias("team_name"))
    races = races_table(read_feed(spark, folder, "races")).select("race_id", "race_year")
    target = spark.createDataFrame([], CALCULATED_SCHEMA)
    for d in dates:
        delivered = rename(results_deduplicated(raw_results.where(F.col("file_date") == d)),
                           FEEDS["results"])
        people = drivers_table(raw_drivers, up_to=d).select(
            "driver_id", F.col("name").alias("driver_name"))
        source = (
            delivered.where(F.col("position").between(1, 10))
            .join(people, "driver_id").join(teams, "constructor_id").join(races, "race_id")
            .select("race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
                    F.col("points").cast("int").alias("points"),
                    position_points("position").alias("calculated_points"))
        )
        target = upsert_columns(target, source, ["driver_id", "race_id"],
                                ["position", "points", "calculated_points"],
                                F.to_timestamp(F.lit(d)))
        target = spark.createDataFrame(target.collect(), CALCULATED_SCHEMA)
    got = warehouse.calculated_results_incremental(spark, folder)
    cols = target.columns
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, target.collect()), key=repr)


def test_versioned_driver_merge_equals_closed_form(spark):
    folder = data_dir("sf0.01")
    from pitwall.plans.drivers import merge_driver_deliveries

    got = merge_driver_deliveries(spark, folder)
    expected = merge_deliveries(read_feed(spark, folder, "drivers"))
    cols = expected.columns
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, expected.collect()), key=repr)


def test_processed_lap_times_have_one_row_per_key(spark):
    laps_df = Processed(spark, data_dir("odd")).lap_times()
    assert laps_df.count() == laps_df.select("race_id", "driver_id", "lap").distinct().count()
