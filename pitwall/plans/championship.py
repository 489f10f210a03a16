"""How titles and winning streaks came about: when a season was settled, and who won race after race."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.ranking import with_rank
from pitwall.plans.processed import Processed
from pitwall.session import shared_root


def scores_by_race(results: DataFrame, races: DataFrame) -> DataFrame:
    """Points and wins of each driver in each race that they entered, with the race's date and season."""
    return results.join(races.select("race_id", "race_year", "race_date"), "race_id").groupBy(
        "race_year", "race_date", "race_id", "driver_id"
    ).agg(
        F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("points"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"),
    )


def title_deciders(scores: DataFrame) -> DataFrame:
    """The race date after which nobody could catch a season's champion any more, and the races left then.

    The champion has the most points, then the most wins; a season in which
    drivers share both has none, and nulls instead. Before the last date the
    lead must exceed what a driver could still win, taking from each later race
    the most points that anyone took there.

    A driver's total only changes on the dates they score, so each total is kept
    with the dates it spans. Totals that span the same dates are reduced to the
    highest at once, which leaves a number of spans that the calendar bounds,
    however many drivers a season has.
    """
    shared_root(scores.sparkSession)
    scores = scores.checkpoint()
    totals = scores.groupBy("race_year", "driver_id").agg(F.sum("points").alias("points"), F.sum("wins").alias("wins"))
    level = totals.groupBy("race_year", "points", "wins").agg(F.count("*").alias("drivers"), F.min("driver_id").alias("driver_id"))
    top = level.groupBy("race_year").agg(F.max(F.struct("points", "wins", "drivers", "driver_id")).alias("top"))
    champions = top.select("race_year", F.when(F.col("top.drivers") == 1, F.col("top.driver_id")).alias("champion_id"))

    later = Window.partitionBy("race_year").orderBy("race_date").rowsBetween(1, Window.unboundedFollowing)
    prizes = scores.groupBy("race_year", "race_date", "race_id").agg(F.greatest(F.max("points"), F.lit(0.0)).alias("most"))
    dates = prizes.groupBy("race_year", "race_date").agg(F.sum("most").alias("most"), F.count("*").alias("races")).select(
        "race_year", "race_date",
        F.coalesce(F.sum("most").over(later), F.lit(0.0)).alias("to_win"),
        F.coalesce(F.sum("races").over(later), F.lit(0)).alias("races_left"),
    )

    season = Window.partitionBy("race_year", "driver_id").orderBy("since")
    scored = scores.groupBy("race_year", "driver_id", F.col("race_date").alias("since")).agg(F.sum("points").alias("points"))
    spans = scored.select("race_year", "driver_id", "since", F.lead("since").over(season).alias("until"), F.sum("points").over(season).alias("total"))
    unseen = scored.groupBy("race_year", "driver_id").agg(F.min("since").alias("until")).select(
        "race_year", "driver_id", F.lit(None).cast("date").alias("since"), "until", F.lit(0.0).alias("total"))
    own = F.col("driver_id") == F.col("champion_id")
    spans = spans.unionByName(unseen).join(champions, "race_year").where("champion_id IS NOT NULL").groupBy(
        "race_year", "since", "until"
    ).agg(F.max(F.when(own, F.col("total"))).alias("own"), F.max(F.when(~own, F.col("total"))).alias("rival"))

    during = (F.col("d.race_year") == F.col("s.race_year")) & F.coalesce(F.col("race_date") >= F.col("since"), F.lit(True)) \
        & F.coalesce(F.col("race_date") < F.col("until"), F.lit(True))
    standing = dates.alias("d").join(spans.alias("s"), during).groupBy("d.race_year", "race_date", "to_win", "races_left").agg(
        F.max("own").alias("own"), F.max("rival").alias("rival"))
    settled = F.coalesce(F.col("own") - F.col("rival") > F.col("to_win"), F.lit(True))
    date = F.struct("race_date", "races_left")
    decided = standing.groupBy("race_year").agg(F.coalesce(F.min(F.when(settled, date)), F.max(date)).alias("on"))
    return champions.join(decided, "race_year", "left").select(
        "race_year", "champion_id", F.col("on.race_date").alias("decided_on"), F.col("on.races_left").alias("races_left"))


def winning_streaks(scores: DataFrame) -> DataFrame:
    """Every unbroken run of wins over the races that a driver entered, and whether it still lasts.

    Races are numbered from a driver's latest back, once among all and once
    among those won. Both numbers grow together within a streak, so their
    difference names it. The numbers come from ranks over many tasks, so a
    driver with very many races doesn't have to fit into one.
    """
    entered = scores.select("driver_id", "race_date", "race_id", (F.col("wins") > 0).alias("won"))
    order = ["race_date", "race_id"]
    won = with_rank(entered, order, ["driver_id"], "back").where("won")
    race = F.struct(*order)
    return with_rank(won, order, ["driver_id"], "won_back").groupBy("driver_id", F.col("back") - F.col("won_back")).agg(
        F.min(race)["race_id"].alias("first_race_id"), F.max(race)["race_id"].alias("last_race_id"),
        F.count("*").alias("wins"), (F.min("back") == 1).alias("ongoing"),
    ).select("driver_id", "first_race_id", "last_race_id", "wins", "ongoing")


def _scores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    p = Processed(spark, feeds_dir)
    races = p.raw("races").select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("date").alias("race_date"))
    return scores_by_race(p.results(), races)


def title_deciders_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return title_deciders(_scores(spark, feeds_dir))


def winning_streaks_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return winning_streaks(_scores(spark, feeds_dir))


# The same results as DuckDB SQL over the processed tables, for cross-checking.

TITLE_DECIDERS_SQL = """
SELECT race_year, champion_id,
       CASE WHEN champion_id IS NOT NULL THEN decided_on END AS decided_on,
       CASE WHEN champion_id IS NOT NULL THEN
         (SELECT count(DISTINCT r.race_id) FROM p_results r JOIN p_races a ON a.race_id = r.race_id
          WHERE a.race_year = o.race_year AND a.race_day > decided_on) END AS races_left
FROM (
  SELECT c.race_year, c.champion_id,
         coalesce(min(d.race_day) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM (SELECT DISTINCT a.race_year, r.driver_id FROM p_results r JOIN p_races a ON a.race_id = r.race_id) v
           WHERE v.race_year = c.race_year AND v.driver_id <> c.champion_id
             AND (SELECT coalesce(sum(CASE WHEN r.driver_id = c.champion_id THEN r.points ELSE -r.points END), 0)
                  FROM p_results r JOIN p_races a ON a.race_id = r.race_id
                  WHERE a.race_year = c.race_year AND a.race_day <= d.race_day AND r.driver_id IN (c.champion_id, v.driver_id))
                 <= (SELECT coalesce(sum(greatest(most, 0)), 0) FROM (
                       SELECT max(points) AS most FROM (
                         SELECT r.race_id, r.driver_id, coalesce(sum(r.points), 0) AS points
                         FROM p_results r JOIN p_races a ON a.race_id = r.race_id
                         WHERE a.race_year = c.race_year AND a.race_day > d.race_day GROUP BY ALL) t
                       GROUP BY race_id) m))), max(d.race_day)) AS decided_on
  FROM (SELECT race_year, CASE WHEN count(*) = 1 THEN min(driver_id) END AS champion_id FROM (
          SELECT a.race_year, r.driver_id,
                 rank() OVER (PARTITION BY a.race_year ORDER BY coalesce(sum(r.points), 0) DESC, count(*) FILTER (WHERE r.position = 1) DESC) AS place
          FROM p_results r JOIN p_races a ON a.race_id = r.race_id GROUP BY a.race_year, r.driver_id) s
        WHERE place = 1 GROUP BY race_year) c
  JOIN (SELECT DISTINCT a.race_year, a.race_day FROM p_results r JOIN p_races a ON a.race_id = r.race_id) d ON d.race_year = c.race_year
  GROUP BY c.race_year, c.champion_id) o
"""

WINNING_STREAKS_SQL = """
SELECT driver_id, arg_min(race_id, n) AS first_race_id, arg_max(race_id, n) AS last_race_id,
       count(*) AS wins, max(n) = max(last) AS ongoing
FROM (SELECT *, max(n) OVER (PARTITION BY driver_id) AS last,
             count(*) FILTER (WHERE NOT won) OVER (PARTITION BY driver_id ORDER BY n) AS lost
      FROM (SELECT r.driver_id, r.race_id, coalesce(bool_or(r.position = 1), false) AS won,
                   row_number() OVER (PARTITION BY r.driver_id ORDER BY a.race_day, r.race_id) AS n
            FROM p_results r JOIN p_races a ON a.race_id = r.race_id GROUP BY r.driver_id, r.race_id, a.race_day) e) f
WHERE won GROUP BY driver_id, lost
"""
