"""Gaps, stints, strengths and forecasts against plain restatements."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.plans.forecast import entries_before_start, podium_forecast
from pitwall.plans.processed import Processed
from pitwall.plans.strength import driver_strength
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def laps(spark):
    """Two short races with lost laps, missing times, a lap 0 and cars level on time."""
    r = random.Random(1)
    rows = [(race, car, lap, r.choice([90_000, 90_500, 91_000, None] if r.random() < 0.1 else [90_000, 90_500]))
            for race in (1, 2) for car in range(8) for lap in range(r.choice([0, 1, 1, 2]), 16) if r.random() > 0.03]
    return spark.createDataFrame(rows, "race_id long, driver_id long, lap int, milliseconds int").cache()


def test_strengths_equal_a_direct_solution(spark):
    r = random.Random(2)
    scores = [(car, f"{r.randint(2000, 2004)}/{r.randint(1, 4)}", r.randint(1, 10)) for car in range(30) for _ in range(r.randint(1, 40))]
    scores += [(0, "2000/1", 10)] * 500 + [(77, "1999/9", 1)]
    drivers, teams = sorted({s[0] for s in scores}), sorted({s[1] for s in scores})
    rows = np.zeros((len(scores), 1 + len(drivers) + len(teams)))
    for row, (car, team, _) in zip(rows, scores):
        row[[0, 1 + drivers.index(car), 1 + len(drivers) + teams.index(team)]] = 1
    penalty = np.diag([0] + [1] * (rows.shape[1] - 1))
    exact = np.linalg.solve(rows.T @ rows + penalty, rows.T @ [s[2] for s in scores])[1 : 1 + len(drivers)]
    got = {r.driver_id: r for r in driver_strength(spark.createDataFrame(scores, "driver_id long, team string, score int")).collect()}
    assert [got[car].strength for car in drivers] == pytest.approx(exact, abs=1e-5)
    assert got[77].finishes == 1 and got[77].mean_score == 1 and len(got) == len(drivers)


def test_no_scores_have_no_strengths(spark):
    assert driver_strength(spark.createDataFrame([], "driver_id long, team string, score int")).collect() == []


def test_forecasts_beat_the_average_and_ignore_outcomes(spark):
    p = Processed(spark, data_dir("sf0.1"))
    results, races, qualifying = p.results().cache(), p.races(), p.qualifying()
    forecast = lambda results: {r.result_id: r for r in podium_forecast(entries_before_start(results, races, qualifying)).collect()}
    got = forecast(results)
    newest = races.join(results, "race_id").agg(F.max("race_year")).first()[0]
    seasons = results.join(races.select("race_id", "race_year"), "race_id")
    share = seasons.where(F.col("race_year") < newest).agg(F.avg(F.coalesce(F.col("position").between(1, 3), F.lit(False)).cast("int"))).first()[0]
    assert len(got) == seasons.where(F.col("race_year") == newest).count() >= 100
    error = lambda chance: np.mean([(chance(r) - r.podium) ** 2 for r in got.values()])
    assert error(lambda r: r.podium_probability) < 0.9 * error(lambda r: share)

    current = races.where(F.col("race_year") == newest).select("race_id", F.lit(True).alias("current"))
    swapped = results.join(current, "race_id", "left").withColumn("position", F.when(F.col("current"), 20 - F.col("position")).otherwise(F.col("position")))
    assert {id: r.podium_probability for id, r in forecast(swapped).items()} == pytest.approx({id: r.podium_probability for id, r in got.items()}, abs=1e-9)


def test_a_first_season_gets_forecasts_too(spark):
    p = Processed(spark, data_dir("sf0.001"))
    races = p.races().withColumn("race_year", F.lit(2000))
    assert all(0 < r.podium_probability < 1 for r in podium_forecast(entries_before_start(p.results(), races, p.qualifying())).collect())
