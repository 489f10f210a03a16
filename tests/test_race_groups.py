"""Tables of race data have few folders however many races they hold, and loads leave the races beside theirs alone."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.functions import with_race_group
from pitwall.operators.changes import upsert_all
from pitwall.plans import processed, result_versions, warehouse
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.feeds import FEEDS
from pitwall.sources.tables import folders_in
from pitwall.streaming.loads import stream_lap_leaders_into
from tests.conftest import data_dir


def laps(spark, races, delivery: str, driver: int = 1):
    """Made-up laps: one for each race, led by one driver."""
    rows = [(race, driver, 1, 1, "1:30.000", 90_000, delivery) for race in races]
    return spark.createDataFrame(rows, FEEDS["lap_times"].schema)


def test_a_load_of_many_races_writes_few_folders(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.upsert_fact("lap_times", laps(spark, range(1, 1000), "2021-03-21"))
    assert len(folders_in(spark, wh.path("lap_times"))) == 10
    wh.upsert_fact("lap_times", laps(spark, [250, 1000], "2021-03-28").withColumn("milliseconds", F.lit(80_000)))
    stored = {r.race_id: r.milliseconds for r in wh.read("lap_times").collect()}
    assert stored == {race: 80_000 if race in (250, 1000) else 90_000 for race in range(1, 1001)}
    assert wh.read("lap_times").count() == 1000


def test_a_first_load_writes_its_rows_once(spark, tmp_path, monkeypatch):
    def write_again(*args, **kwargs):
        raise AssertionError("the staged rows are written again")

    monkeypatch.setattr(warehouse, "write_table", write_again)
    monkeypatch.setattr(warehouse, "replace_stored", write_again)
    wh = Warehouse(spark, str(tmp_path))
    assert wh.upsert_fact("lap_times", laps(spark, range(1, 300), "2021-03-21"), count=True).rows_stored == 299


def test_a_load_compares_all_rows_of_a_race_in_one_window(spark, tmp_path, monkeypatch):
    windows = []

    class Recorded:
        @staticmethod
        def partitionBy(*columns):
            windows.append(columns)
            return Window.partitionBy(*columns)

    monkeypatch.setattr(warehouse, "Window", Recorded)
    old, new = laps(spark, range(1, 300), "2021-03-21"), laps(spark, [7, 7, 8], "2021-03-28").withColumn("milliseconds", F.lit(80_000))
    wh = Warehouse(spark, str(tmp_path))
    loaded = wh.upsert_fact("lap_times", old.union(new).union(laps(spark, [7], "2021-03-21", driver=2)), count=True)
    assert windows == [("race_id_group", "race_id")]
    assert (loaded.rows_loaded, loaded.rows_stored) == (302, 300)
    changed = wh.read("lap_times").where("milliseconds = 80000").select("race_id", "driver_id").collect()
    assert sorted(map(tuple, changed)) == [(7, 1), (8, 1)]


def test_only_a_late_delivery_is_compared_with_stored_rows(spark, tmp_path, monkeypatch):
    compared = []

    def upsert(target, source, keys):
        compared.append("LeftAnti" in source._jdf.queryExecution().optimizedPlan().toString())
        return upsert_all(target, source, keys)

    monkeypatch.setattr(warehouse, "upsert_all", upsert)
    wh = Warehouse(spark, str(tmp_path))
    for delivery, milliseconds in (("2021-03-21", 90_000), ("2021-04-04", 80_000), ("2021-03-28", 70_000)):
        wh.upsert_fact("lap_times", laps(spark, [7], delivery).withColumn("milliseconds", F.lit(milliseconds)), newer_only=True)
    assert compared == [False, True]
    assert [r.milliseconds for r in wh.read("lap_times").collect()] == [80_000]


def test_a_first_load_replaces_what_an_unfinished_one_left(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    (tmp_path / "processed" / "lap_times" / "_temporary").mkdir(parents=True)
    wh.upsert_fact("lap_times", laps(spark, range(1, 300), "2021-03-21"))
    assert wh.exists("lap_times") and wh.read("lap_times").count() == 299


def test_ids_far_apart_share_folders_too(spark):
    far = spark.range(20_000).select((F.col("id") * 1_000_003 - 5_000_000).alias("race_id"))
    assert with_race_group(far).select("race_id_group").distinct().count() <= 512


def test_every_version_of_stored_results_has_few_folders(spark):
    table = result_versions._stored_results(spark, data_dir("sf0.01"))
    result_versions.delete_low_finishes(table)
    races = table.read().select("race_id").distinct().count()
    assert all(len(folders_in(spark, path)) <= races // 50 for path in table.written.values())


def test_streamed_leaders_keep_the_races_beside_a_late_lap(spark, tmp_path):
    wh, landing = Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "landing")
    for races, delivery, driver in ((range(1, 300), "2021-03-21", 1), ([7], "2021-03-28", 2)):
        laps(spark, races, delivery, driver).write.mode("append").partitionBy("file_date").parquet(landing)
        stream_lap_leaders_into(wh, landing, str(tmp_path / "checkpoint"))
    leaders = f"{wh.root}/presentation/lap_leaders"
    found = sorted((r.race_id, r.driver_id) for r in spark.read.parquet(leaders).collect())
    assert found == sorted([*((race, 1) for race in range(1, 300)), (7, 2)])
    assert len(folders_in(spark, leaders)) == 3


@pytest.mark.parametrize(("rows_per_task", "tasks"), [(10, 30), (1000, None)])
def test_large_feeds_get_more_tasks(spark, monkeypatch, rows_per_task, tasks):
    monkeypatch.setattr(processed, "ROWS_PER_TASK", rows_per_task)
    table = processed.fact_table("lap_times", laps(spark, range(300), "2021-03-21"))
    assert table.count() == 300
    assert table.rdd.getNumPartitions() == tasks if tasks else table.rdd.getNumPartitions() <= 8
