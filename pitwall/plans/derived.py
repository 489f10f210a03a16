"""Presentation tables: wide race results, season standings and calculated scores.

All are pure DataFrame functions over processed tables. Joins carry no hints:
Spark broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (circuits and constructors are fixed,
small tables), and adaptive execution re-plans with runtime sizes. The tables
that grow with the data (results, races, drivers) join by shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import flag_when, load_time_literal, position_points
from pitwall.operators.ranking import with_rank
from pitwall.plans.processed import Processed
from pitwall.session import new_run_folder
from pitwall.sources.tables import store

RACE_RESULTS_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points",
    "position", "file_date", "created_date",
]


def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                 constructors: DataFrame, created: dt.datetime | None = None) -> DataFrame:
    """One row per result whose race, circuit, driver and team all exist (inner joins)."""
    wide = with_places_and_teams(result_facts(results).join(driver_names(drivers), "driver_id"),
                                 races, circuits, constructors)
    return wide.select(*RACE_RESULTS_COLUMNS[:-1], load_time_literal(created).alias("created_date"))


def result_facts(results: DataFrame, *also: str) -> DataFrame:
    """The columns of results that the wide results take over, and `also`."""
    return results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                          F.col("time").alias("race_time"), "points", "position", "file_date", *also)


def driver_names(drivers: DataFrame, *also: Column) -> DataFrame:
    """Drivers as the wide results name them, and `also`."""
    return drivers.select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"), *also,
    )


def with_places_and_teams(entries: DataFrame, races: DataFrame, circuits: DataFrame,
                          constructors: DataFrame) -> DataFrame:
    """Add race, circuit and team names to entries; those without any of the three are left out."""
    places = races.select(
        "race_id", "race_year", F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"), "circuit_id",
    ).join(circuits.select("circuit_id", F.col("location").alias("circuit_location")), "circuit_id")
    teams = constructors.select("constructor_id", F.col("name").alias("team"))
    return entries.join(places, "race_id").join(teams, "constructor_id")


def season_standings(race_results_df: DataFrame, keys: list[str]) -> DataFrame:
    """Points, wins and competition rank per season for the given grouping.

    The aggregate combines map-side, and a season's drivers may be ranked by many
    tasks, so no task has to hold a whole season.
    """
    totals = race_results_df.groupBy("race_year", *keys).agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count(flag_when(F.col("position") == 1)).alias("wins"),
    )
    return with_rank(totals, ["total_points", "wins"], ["race_year"])


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    """Season standings per driver name, nationality and team (a team change splits a driver)."""
    return season_standings(race_results_df, ["driver_name", "driver_nationality", "team"])


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    """Season standings per team; both cars count."""
    return season_standings(race_results_df, ["team"])


def top_ten_finishes(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                     races: DataFrame) -> DataFrame:
    """Results placed 1 to 10 with race, driver and team attached (no circuit needed)."""
    return (
        results.where(F.col("position").between(1, 10))
        .select("race_id", "driver_id", "constructor_id", "position", "points", "file_date")
        .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team_name")),
              "constructor_id")
        .join(races.select("race_id", "race_year"), "race_id")
    )


def calculated_results(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                       races: DataFrame) -> DataFrame:
    """Top-ten finishes with a uniform score of 11 minus position."""
    return top_ten_finishes(results, drivers, constructors, races).select(
        "race_year", "team_name", "driver_name", "position", "points",
        position_points("position").alias("calculated_points"),
    )


# Entry points over a folder of feed tables --------------------------------


def _race_results(p: Processed) -> DataFrame:
    return race_results(p.results(), p.races(), p.circuits(), p.drivers(), p.constructors(),
                        p.load_time)


def race_results_report(spark, feeds_dir: str) -> DataFrame:
    """Wide race results over every delivery, stored partitioned by season."""
    wide = _race_results(Processed(spark, feeds_dir))
    return store(spark, wide, new_run_folder(spark, "race_results"), "race_year")


def driver_standings_report(spark, feeds_dir: str) -> DataFrame:
    """Season driver standings, stored partitioned by season."""
    table = driver_standings(_race_results(Processed(spark, feeds_dir)))
    return store(spark, table, new_run_folder(spark, "driver_standings"), "race_year")


def constructor_standings_report(spark, feeds_dir: str) -> DataFrame:
    """Season constructor standings, stored partitioned by season."""
    table = constructor_standings(_race_results(Processed(spark, feeds_dir)))
    return store(spark, table, new_run_folder(spark, "constructor_standings"), "race_year")


def calculated_results_frame(spark, feeds_dir: str) -> DataFrame:
    """Top-ten finishes with the uniform score, as a DataFrame (nothing written)."""
    p = Processed(spark, feeds_dir)
    return calculated_results(p.results(), p.drivers(), p.constructors(), p.races())


def calculated_results_report(spark, feeds_dir: str) -> DataFrame:
    """Top-ten scores materialised as a new table; fails if the table exists."""
    return store(spark, calculated_results_frame(spark, feeds_dir),
                 new_run_folder(spark, "calculated_race_results"))


def race_classification(race_results_df: DataFrame, race_year: int, race_name: str) -> DataFrame:
    """One race's rows (every race of that year with that name), highest points first."""
    return race_results_df.where(
        (F.col("race_year") == race_year) & (F.col("race_name") == race_name)
    ).orderBy(F.col("points").desc_nulls_last())


def race_classification_report(spark, feeds_dir: str, race_year: int = 2021) -> DataFrame:
    """Classification of the season's first race (lowest race id) of ``race_year``."""
    p = Processed(spark, feeds_dir)
    first = (
        p.raw("races").where(F.col("year") == race_year)
        .agg(F.min_by("name", "raceId").alias("name")).first()
    )
    return race_classification(_race_results(p), race_year, first["name"])


def championship_margin(standings: DataFrame) -> DataFrame:
    """Per season, the champion's points, the runner-up's and the gap between them."""
    order = Window.partitionBy("race_year").orderBy(F.col("total_points").desc_nulls_last())
    top_two = standings.select("race_year", "total_points").withColumn(
        "place", F.row_number().over(order)
    ).where(F.col("place") <= 2)
    margins = top_two.groupBy("race_year").agg(
        F.max(F.when(F.col("place") == 1, F.col("total_points"))).alias("leader_points"),
        F.max(F.when(F.col("place") == 2, F.col("total_points"))).alias("runner_up_points"),
    )
    return margins.withColumn("margin", F.col("leader_points") - F.col("runner_up_points"))


def championship_margin_report(spark, feeds_dir: str) -> DataFrame:
    return championship_margin(driver_standings(_race_results(Processed(spark, feeds_dir))))
