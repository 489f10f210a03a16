"""Readers and sinks: delivery folders in CSV and JSON, catalog tables and partition writes."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitwall.plans.raw_tables import append_lap_deliveries, register_raw_tables
from pitwall.sources import tables
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import (
    read_feed,
    read_json_inferred,
    read_json_lines,
    read_json_multiline,
)
from pitwall.sources.tables import finish_replacements, list_partitions, replace_stored, store, write_table
from tests.conftest import data_dir


def test_csv_with_header_binds_by_position_and_nulls_bad_fields(spark, tmp_path):
    day = tmp_path / "2021-03-21"
    day.mkdir()
    # Made-up circuits for the test; the second row has a bad altitude.
    (day / "circuits.csv").write_text(
        "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
        "1,alpha,Alpha Park,Town,Land,1.5,2.5,10,http://x\n"
        "2,beta,Beta Ring,City,Land,3.0,4.0,high,http://y\n"
    )
    older = tmp_path / "2021-03-14"
    older.mkdir()
    (older / "circuits.csv").write_text("circuitId,circuitRef,name,location,country,lat,lng,alt,url\n9,old,,,,,,,\n")
    df = read_feed(spark, str(tmp_path), "circuits")
    got = sorted((r["circuitId"], r["alt"]) for r in df.collect())
    assert got == [(1, 10), (2, None)]


def test_headerless_csv_folder(spark, tmp_path):
    # Made-up laps for the test.
    for day, file, row in (("2021-03-21", "a.csv", "1,7,1,2,1:31.000,91000"), ("2021-03-21", "b.csv", "1,7,2,1,1:30.500,90500"),
                           ("2021-03-28", "a.csv", "2,7,1,1,1:29.000,89000")):
        (tmp_path / day / "lap_times").mkdir(parents=True, exist_ok=True)
        (tmp_path / day / "lap_times" / file).write_text(f"{row}\n")
    df = read_feed(spark, str(tmp_path), "lap_times")
    assert sorted((r["milliseconds"], r["file_date"]) for r in df.collect()) == [
        (89000, "2021-03-28"), (90500, "2021-03-21"), (91000, "2021-03-21")]


def test_json_lines_nested_and_multiline(spark, tmp_path):
    # Made-up drivers for the test.
    lines = [
        {"driverId": 1, "driverRef": "ann", "number": 5, "code": "ANN",
         "name": {"forename": "Ann", "surname": "Lee"}, "dob": "1990-02-03",
         "nationality": "X", "url": "u", "file_date": "2021-03-21"},
        {"driverId": 2, "driverRef": "bo", "number": None, "code": None,
         "name": {"forename": None, "surname": "Bo"}, "dob": None,
         "nationality": "Y", "url": "v", "file_date": "2021-03-21"},
    ]
    (tmp_path / "drivers.json").write_text("\n".join(json.dumps(x) for x in lines))
    df = read_json_lines(spark, str(tmp_path / "drivers.json"), FEEDS["drivers"].schema)
    assert sorted((r["driverId"], r["name"]["surname"]) for r in df.collect()) == [
        (1, "Lee"), (2, "Bo")]
    stops = [{"raceId": 9, "driverId": 1, "stop": "1", "lap": 12, "time": "14:10:00",
              "duration": "22.100", "milliseconds": 22100, "file_date": "2021-03-21"},
             {"raceId": 9, "driverId": 1, "stop": "2", "lap": 30, "time": "14:40:00",
              "duration": "1:02.000", "milliseconds": 62000, "file_date": "2021-03-21"}]
    (tmp_path / "pit_stops.json").write_text(json.dumps(stops, indent=2))
    multi = read_json_multiline(spark, str(tmp_path / "pit_stops.json"), FEEDS["pit_stops"].schema)
    assert sorted(r["stop"] for r in multi.collect()) == ["1", "2"]
    inferred = read_json_inferred(spark, str(tmp_path / "drivers.json"))
    assert inferred.schema["driverId"].dataType.simpleString() == "bigint"


def test_dynamic_overwrite_leaves_other_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([(1, "a"), (2, "b")], "p int, v string"), path, "p")
    before = {f.name for f in (tmp_path / "t" / "p=2").iterdir()}
    replace_stored(spark, spark.createDataFrame([(1, "z")], "p int, v string"), path,
                   str(tmp_path / "staging"), "p")
    df = spark.read.parquet(path)
    assert sorted((r["p"], r["v"]) for r in df.collect()) == [(1, "z"), (2, "b")]
    assert {f.name for f in (tmp_path / "t" / "p=2").iterdir()} == before
    assert sorted(tuple(r) for r in list_partitions(df, "p").collect()) == [(1, 1), (2, 1)]


@pytest.mark.parametrize("by", [None, "p"])
def test_a_stopped_replacement_is_finished(spark, tmp_path, monkeypatch, by):
    path, staging = str(tmp_path / "t"), str(tmp_path / "staging")
    write_table(spark.createDataFrame([(1, "a"), (2, "b")], "p int, v string"), path, by)
    nxt = spark.read.parquet(path).select("p", F.upper("v").alias("v"))

    def stop(spark, staging, path, by):  # as if the job died once the old files were gone
        for file in Path(path).rglob("*.parquet"):
            file.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(tables, "_copy_over", stop)
        replace_stored(spark, nxt, path, staging, by)
    with pytest.raises(RuntimeError, match="unfinished"):
        replace_stored(spark, nxt, path, staging, by)
    assert finish_replacements(spark, staging) and not finish_replacements(spark, staging)
    assert sorted((r["p"], r["v"]) for r in spark.read.parquet(path).collect()) == [(1, "A"), (2, "B")]


def test_a_large_partition_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "256k")
    try:
        write_table(spark.range(400_000).select(F.rand(1).alias("v"), F.lit(1).alias("p")), str(tmp_path / "t"), "p")
    finally:
        spark.conf.unset(size)
    assert len(list((tmp_path / "t" / "p=1").glob("*.parquet"))) > 1


def test_a_new_table_replaces_none(spark, tmp_path):
    store(spark, spark.range(2), str(tmp_path / "t"))
    with pytest.raises(FileExistsError):
        store(spark, spark.range(3), str(tmp_path / "t"))
    assert spark.read.parquet(str(tmp_path / "t")).count() == 2


def test_raw_tables_count_every_delivered_row(spark):
    folder = data_dir("sf0.001")
    counts = {r["table_name"]: r["rows"] for r in register_raw_tables(spark, folder).collect()}
    for name in FEEDS:
        assert counts[name] == spark.read.parquet(f"{folder}/{name}.parquet").count()
    assert spark.table("f1_raw.drivers").schema["name"].dataType.simpleString() == \
        "struct<forename:string,surname:string>"


def test_append_keeps_repeats(spark):
    folder = data_dir("sf0.001")
    appended = append_lap_deliveries(spark, folder)
    raw = spark.read.parquet(f"{folder}/lap_times.parquet")
    assert appended.count() == raw.count()
    assert appended.where(F.col("race_id").isNull()).count() == 0
