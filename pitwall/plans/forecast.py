"""Forecast podiums of the newest season from what earlier seasons taught."""

from __future__ import annotations

from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.processed import Processed

#: The podium share of a driver or team counts as if it had had so many more entries of average luck.
PRIOR_ENTRIES = 20
PRIOR_SHARE = 0.3
#: Stands in for a missing place on the grid: behind the whole field.
LAST_PLACE = 20
FEATURES = ["place", "log_place", "qualified", "log_qualified", "no_grid", "driver_form", "team_form"]


def entries_before_start(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Each entry with what was known before its season's races: places and the earlier success of driver and team.

    Form is the podium share over all earlier seasons, as log odds. It comes
    from one row per driver (or team) and season, so no task has to hold all
    races of a busy driver. Nothing here depends on a race's own outcome.
    """
    podium = F.coalesce(F.col("position").between(1, 3), F.lit(False))
    quickest = qualifying.groupBy("race_id", "driver_id").agg(F.min("position").alias("qualifying_place"))
    entries = results.join(races.select("race_id", "race_year"), "race_id").join(quickest, ["race_id", "driver_id"], "left").select(
        "result_id", "race_id", "driver_id", "constructor_id", "race_year", podium.alias("podium"),
        F.when(F.col("grid") > 0, F.col("grid")).alias("grid"), "qualifying_place")
    for key, name in (("driver_id", "driver_form"), ("constructor_id", "team_form")):
        entries = entries.join(_form(entries, key, name), [key, "race_year"], "left").fillna(log(PRIOR_SHARE / (1 - PRIOR_SHARE)), [name])
    place = F.coalesce("grid", "qualifying_place", F.lit(LAST_PLACE)).cast("double")
    qualified = F.coalesce("qualifying_place", "grid", F.lit(LAST_PLACE)).cast("double")
    return entries.withColumns({
        "place": place, "log_place": F.log(place), "qualified": qualified, "log_qualified": F.log(qualified),
        "no_grid": F.col("grid").isNull().cast("double"),
    })


def _form(entries: DataFrame, key: str, name: str) -> DataFrame:
    seasons = entries.groupBy(key, "race_year").agg(F.count("*").alias("n"), F.count_if("podium").alias("podiums"))
    earlier = Window.partitionBy(key).orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    share = (so_far("podiums") + PRIOR_ENTRIES * PRIOR_SHARE) / (so_far("n") + PRIOR_ENTRIES)
    return seasons.select(key, "race_year", F.log(share / (1 - share)).alias(name))


def podium_forecast(entries: DataFrame) -> DataFrame:
    """The chance of a podium for every entry of the newest season, learned from all earlier seasons.

    Without earlier seasons every entry gets the average share.
    """
    newest = entries.agg(F.max("race_year")).first()[0]
    past, coming = entries.where(F.col("race_year") < F.lit(newest)), entries.where(F.col("race_year") == F.lit(newest))
    chance: Column = F.lit(PRIOR_SHARE)
    if not past.isEmpty():
        features = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = LogisticRegression(labelCol="label", regParam=0.001, maxIter=50).fit(
            features.transform(past.withColumn("label", F.col("podium").cast("double"))))
        coming, chance = model.transform(features.transform(coming)), vector_to_array("probability")[1]
    return coming.select("result_id", "race_id", "driver_id", "podium", chance.alias("podium_probability"))


def podium_forecast_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    p = Processed(spark, feeds_dir)
    return podium_forecast(entries_before_start(p.results(), p.races(), p.qualifying()))
