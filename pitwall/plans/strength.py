"""How strong each driver is apart from the car.

Every top-ten score is taken as a common level plus an effect of the driver plus
an effect of the team in that season. The effects minimise the squared errors
plus the effects' own squares, so drivers and teams with few finishes stay near
0 and the solution is unique.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import position_points
from pitwall.plans.processed import Processed
from pitwall.session import new_run_folder
from pitwall.sources.tables import store

#: Solving stops once no effect is off by more, as far as the remaining error tells.
TOLERANCE = 1e-7
STEPS = 500


def driver_strength(scores: DataFrame) -> DataFrame:
    """From scores (driver_id, team, score) to driver_id, finishes, mean_score and strength.

    Finishes are first summed for each driver and team, so a busy driver is a
    few rows. Given the teams' effects, those of the drivers follow directly;
    what is left to solve has one unknown for each team and season. Conjugate
    gradients solve it: each step is one pass over the sums, and only the
    teams' effects, a few thousand numbers whatever the number of results, pass
    through the driver program.
    """
    spark = scores.sparkSession
    cells = scores.groupBy("driver_id", "team").agg(F.count("*").alias("n"), F.sum("score").cast("double").alias("total"))
    cells = store(spark, cells, new_run_folder(spark, "driver-teams"))
    driver = Window.partitionBy("driver_id")
    cells = cells.repartition("driver_id").withColumn("finishes", F.sum("n").over(driver)).cache()
    teams = sorted(r[0] for r in cells.select("team").distinct().collect())
    if not teams:
        return cells.select("driver_id", "finishes", F.lit(0.0).alias("mean_score"), F.lit(0.0).alias("strength"))

    def residuals(table: DataFrame, value: Column) -> np.ndarray:
        """What of a value per finish the drivers' effects leave over, summed for each team."""
        rest = F.col("n") * value - F.col("n") * F.sum(F.col("n") * value).over(driver) / (F.col("finishes") + 1)
        found = dict(table.withColumn("rest", rest).groupBy("team").agg(F.sum("rest")).collect())
        return np.array([found[team] for team in teams])

    def with_effects(effects: np.ndarray) -> DataFrame:
        """The sums with level plus team effect as ``effect``; the level comes first in ``effects``."""
        known = spark.createDataFrame([(t, float(e)) for t, e in zip(teams, effects[1:] + effects[0])], f"team {dict(cells.dtypes)['team']}, effect double")
        return cells.join(F.broadcast(known), "team")

    def apply(effects: np.ndarray) -> np.ndarray:
        left = residuals(with_effects(effects), F.col("effect"))
        return np.append(left.sum(), left + effects[1:])

    own = dict(cells.groupBy("team").agg(F.sum(F.col("n") - F.col("n") ** 2 / (F.col("finishes") + 1))).collect())
    level = cells.select("driver_id", "finishes").distinct().agg(F.sum(F.col("finishes") / (F.col("finishes") + 1))).first()[0]
    wanted = residuals(cells, F.col("total") / F.col("n"))
    effects = _solve(apply, np.append(wanted.sum(), wanted), np.array([level, *(own[t] + 1 for t in teams)]))

    left = F.sum(F.col("total") - F.col("n") * F.col("effect")) / (F.first("finishes") + 1)
    return with_effects(effects).groupBy("driver_id").agg(
        F.first("finishes").alias("finishes"), (F.sum("total") / F.first("finishes")).alias("mean_score"), left.alias("strength"))


def _solve(apply: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """Conjugate gradients with the diagonal as preconditioner."""
    found, rest = np.zeros(len(wanted)), wanted
    step = near = rest / diagonal
    for _ in range(STEPS):
        if np.abs(near).max() < TOLERANCE:
            return found
        moved = apply(step)
        size = rest @ near / (step @ moved)
        found, after = found + size * step, rest - size * moved
        following = after / diagonal
        step, rest, near = following + step * (after @ following) / (rest @ near), after, following
    raise ArithmeticError(f"no solution within {STEPS} steps")


def driver_strength_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Strengths from all stored top-ten finishes whose race, driver and team exist; a team counts anew each season."""
    p = Processed(spark, feeds_dir)
    finishes = p.results().where(F.col("position").between(1, 10)).select("race_id", "driver_id", "constructor_id", "position")
    known = finishes.join(p.drivers().select("driver_id"), "driver_id").join(p.constructors("").select("constructor_id"), "constructor_id")
    seasons = known.join(p.races().select("race_id", "race_year"), "race_id")
    team = F.concat_ws("/", "race_year", "constructor_id")
    return driver_strength(seasons.select("driver_id", team.alias("team"), position_points("position").alias("score")))
