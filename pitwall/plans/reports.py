"""Dominance reports over calculated results.

Each report groups top-ten finishes by driver or team name and returns
``total_races`` (top-ten finishes, each car counted), ``total_points`` and
``avg_points`` of the uniform 11-minus-position score. The aggregates combine
map-side; the only global step, the overall rank, runs on the aggregated
groups that passed the minimum, never on raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.ranking import with_rank
from pitwall.plans.derived import calculated_results_frame

MIN_DRIVER_FINISHES = 50
MIN_TEAM_FINISHES = 100


def _stats(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )


def dominant(calc: DataFrame, by: str, min_races: int, first_year: int | None = None,
             last_year: int | None = None) -> DataFrame:
    """Groups with at least ``min_races`` finishes in the period, best mean first."""
    if first_year is not None:
        calc = calc.where(F.col("race_year").between(first_year, last_year))
    return (
        _stats(calc, [by]).where(F.col("total_races") >= min_races)
        .orderBy(F.col("avg_points").desc_nulls_last())
    )


def ranked(calc: DataFrame, by: str, min_races: int, rank_name: str) -> DataFrame:
    """``dominant`` with a competition rank by mean, among the kept groups only."""
    kept = _stats(calc, [by]).where(F.col("total_races") >= min_races)
    return with_rank(kept, ["avg_points"], name=rank_name).orderBy(F.col("avg_points").desc_nulls_last())


def top_by_year(calc: DataFrame, by: str, min_races: int, k: int) -> DataFrame:
    """Yearly figures for the groups ranked k or better overall (ties may add more).

    Finishes are aggregated once per (year, group); the all-time figures are
    sums of those yearly rows, so the finishes are read in one pass. The rank
    filter becomes a window group limit over the groups that passed the
    minimum, and the small top set semi-joins the yearly rows.
    """
    yearly = calc.groupBy("race_year", by).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
    )
    overall = yearly.groupBy(by).agg(
        F.sum("total_races").alias("n"), F.sum("total_points").alias("pts")
    ).where(F.col("n") >= min_races).withColumn("avg_points", F.col("pts") / F.col("n"))
    rank = F.rank().over(Window.orderBy(F.col("avg_points").desc_nulls_last()))
    top = overall.withColumn("_rank", rank).where(F.col("_rank") <= k).where(F.col(by).isNotNull())
    chosen = yearly.join(top.select(by), by, "left_semi")
    return (
        chosen.select("race_year", by, "total_races", "total_points",
                      (F.col("total_points") / F.col("total_races")).alias("avg_points"))
        .orderBy(F.col("race_year").asc(), F.col("avg_points").desc_nulls_last())
    )


def dominant_drivers(spark, feeds_dir: str) -> DataFrame:
    return dominant(calculated_results_frame(spark, feeds_dir), "driver_name", MIN_DRIVER_FINISHES)


def dominant_drivers_2011_2020(spark, feeds_dir: str) -> DataFrame:
    return dominant(calculated_results_frame(spark, feeds_dir), "driver_name",
                    MIN_DRIVER_FINISHES, 2011, 2020)


def dominant_drivers_2001_2010(spark, feeds_dir: str) -> DataFrame:
    return dominant(calculated_results_frame(spark, feeds_dir), "driver_name",
                    MIN_DRIVER_FINISHES, 2001, 2010)


def dominant_teams(spark, feeds_dir: str) -> DataFrame:
    return dominant(calculated_results_frame(spark, feeds_dir), "team_name", MIN_TEAM_FINISHES)


def dominant_teams_2011_2020(spark, feeds_dir: str) -> DataFrame:
    return dominant(calculated_results_frame(spark, feeds_dir), "team_name",
                    MIN_TEAM_FINISHES, 2011, 2020)


def dominant_teams_2001_2011(spark, feeds_dir: str) -> DataFrame:
    # The earlier team era ends in 2011, so it overlaps the next one by a season.
    return dominant(calculated_results_frame(spark, feeds_dir), "team_name",
                    MIN_TEAM_FINISHES, 2001, 2011)


def ranked_drivers(spark, feeds_dir: str) -> DataFrame:
    return ranked(calculated_results_frame(spark, feeds_dir), "driver_name",
                  MIN_DRIVER_FINISHES, "driver_rank")


def ranked_teams(spark, feeds_dir: str) -> DataFrame:
    return ranked(calculated_results_frame(spark, feeds_dir), "team_name",
                  MIN_TEAM_FINISHES, "team_rank")


def top_drivers_by_year(spark, feeds_dir: str) -> DataFrame:
    return top_by_year(calculated_results_frame(spark, feeds_dir), "driver_name",
                       MIN_DRIVER_FINISHES, 10)


def top_teams_by_year(spark, feeds_dir: str) -> DataFrame:
    return top_by_year(calculated_results_frame(spark, feeds_dir), "team_name",
                       MIN_TEAM_FINISHES, 5)
