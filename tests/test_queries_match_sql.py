"""Every read-only query matches its DuckDB statement on the sf0.01 tables."""

from __future__ import annotations

import pytest

from pitwall.plans import championship, derived, drivers, laps, quality, reports, result_versions, warehouse
from pitwall.plans.duckdb_sql import FULL_RESULT_SQL, PARTIAL_RESULT_SQL, with_prelude
from tests.compare import assert_same_rows
from tests.conftest import data_dir

JOBS = {
    "driver_standings": derived.driver_standings_report,
    "constructor_standings": derived.constructor_standings_report,
    "calculated_results": derived.calculated_results_report,
    "dominant_drivers": reports.dominant_drivers,
    "dominant_drivers_2011_2020": reports.dominant_drivers_2011_2020,
    "dominant_drivers_2001_2010": reports.dominant_drivers_2001_2010,
    "dominant_teams": reports.dominant_teams,
    "dominant_teams_2011_2020": reports.dominant_teams_2011_2020,
    "dominant_teams_2001_2011": reports.dominant_teams_2001_2011,
    "ranked_drivers": reports.ranked_drivers,
    "ranked_teams": reports.ranked_teams,
    "top_drivers_by_year": reports.top_drivers_by_year,
    "top_teams_by_year": reports.top_teams_by_year,
    "lap_time_stats": laps.lap_time_stats_report,
    "fastest_lap_per_race": laps.fastest_lap_per_race_report,
    "laps_led": laps.laps_led_report,
    "position_changes": laps.position_changes_report,
    "pit_stop_summary": laps.pit_stop_summary_report,
    "pit_stop_median_by_season": laps.pit_stop_median_by_season_report,
    "grid_to_finish": laps.grid_to_finish_report,
    "driver_career_stats": laps.driver_career_stats_report,
    "circuit_lap_records": laps.circuit_lap_records_report,
    "standings_progression": laps.standings_progression_report,
    "championship_margin": derived.championship_margin_report,
    "teammate_qualifying_duels": laps.teammate_qualifying_duels_report,
    "unclassified_rate_by_team": laps.unclassified_rate_by_team_report,
    "orphan_results": quality.orphan_results_report,
    "quarantine_lap_rows": quality.quarantine_lap_rows_report,
    "delivery_row_counts": quality.delivery_row_counts,
    "results_partitions": warehouse.results_partitions,
    "results_as_of": result_versions.results_as_of_report,
    "results_history": result_versions.results_history_report,
    "qualifying_gap_to_pole": laps.qualifying_gap_to_pole_report,
    "lap_time_consistency": laps.lap_time_consistency_report,
    "rescore_top_ten": result_versions.rescore_top_ten_report,
    "delete_low_finishes": result_versions.delete_low_finishes_report,
    "restore_deleted_results": result_versions.restore_deleted_results_report,
    "merge_driver_deliveries": drivers.merge_driver_deliveries,
    "driver_change_log": drivers.driver_change_log_report,
    "driver_history": drivers.driver_history_report,
    "expire_driver_history": drivers.expire_driver_history_report,
    "drivers_as_of": drivers.drivers_as_of_report,
    "refresh_driver_standings": warehouse.refresh_driver_standings,
    "refresh_constructor_standings": warehouse.refresh_constructor_standings,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_duckdb(spark, name):
    folder = data_dir("sf0.01")
    assert_same_rows(JOBS[name](spark, folder), folder, with_prelude(FULL_RESULT_SQL[name]))


BESIDE_THEIR_SQL = [
    (championship.title_deciders_report, championship.TITLE_DECIDERS_SQL),
    (championship.winning_streaks_report, championship.WINNING_STREAKS_SQL),
    (laps.constructor_reliability_report, laps.CONSTRUCTOR_RELIABILITY_SQL),
    (quality.result_timing_check_report, quality.RESULT_TIMING_CHECK_SQL),
    (quality.check_deliveries, quality.CHECK_DELIVERIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), BESIDE_THEIR_SQL, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_the_sql_beside_it(spark, job, sql, scale):
    columns = None
    if scale == "odd" and job is quality.result_timing_check_report:
        # A delivery there has two times for one lap, and the SQL may keep the other one.
        columns = ["result_id", "race_id", "driver_id", "laps", "laps_recorded", "laps_agree", "fastest_lap_ms"]
    assert_same_rows(job(spark, data_dir(scale)), data_dir(scale), with_prelude(sql), columns)


STAMPED = {
    "race_results": derived.race_results_report,
    "race_classification": derived.race_classification_report,
    "ingest_circuits": warehouse.ingest_circuits,
    "ingest_races": warehouse.ingest_races,
    "ingest_constructors": warehouse.ingest_constructors,
    "ingest_drivers": warehouse.ingest_drivers,
    "ingest_results": warehouse.ingest_results,
    "ingest_pit_stops": warehouse.ingest_pit_stops,
    "ingest_lap_times": warehouse.ingest_lap_times,
    "ingest_qualifying": warehouse.ingest_qualifying,
}


@pytest.mark.parametrize("name", sorted(STAMPED))
def test_matches_duckdb_apart_from_stamps(spark, name):
    folder = data_dir("sf0.01")
    df = STAMPED[name](spark, folder)
    assert "ingestion_date" in df.columns or "created_date" in df.columns
    assert_same_rows(df, folder, with_prelude(PARTIAL_RESULT_SQL[name]))


def test_classification_is_sorted_by_points(spark):
    rows = derived.race_classification_report(spark, data_dir("sf0.01")).collect()
    points = [r["points"] for r in rows]
    assert rows and points == sorted(points, key=lambda p: (p is None, -(p or 0)))
