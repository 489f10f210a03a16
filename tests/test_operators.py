"""Hand-worked cases for the row-change operators, history and column functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.functions import full_name, position_points, start_timestamp
from pitwall.operators.changes import (
    conflicting_keys,
    delete_where,
    insert_missing,
    latest_per_key,
    update_where,
    upsert_all,
    upsert_columns,
)
from pitwall.operators.history import ExpiredVersionError, expire, spans, valid_at
from pitwall.operators.versions import UnknownVersionError, VersionedTable
from pitwall.plans.drivers import DriverHistory
from pitwall.sources.feeds import FEEDS


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_update_then_delete_keeps_unknown_conditions(spark):
    df = spark.createDataFrame([(1, 25.0), (10, 1.0), (11, 0.0), (None, 0.0)],
                               "position int, points double")
    first = update_where(df, F.col("position") <= 10, {"points": position_points("position")})
    assert rows(first, "position", "points") == sorted(
        [(1, 10.0), (10, 1.0), (11, 0.0), (None, 0.0)], key=repr)
    second = update_where(first, F.col("position") <= 10,
                          {"points": position_points("position", 21)})
    assert sorted(r["points"] for r in second.collect()) == [0.0, 0.0, 11.0, 20.0]
    after = delete_where(second, F.col("position") > 10)
    assert rows(after, "position") == sorted([(1,), (10,), (None,)], key=repr)
    last = delete_where(after, F.col("points") == 0)
    assert rows(last, "position") == [(1,), (10,)]


def test_upsert_replaces_matches_and_reinserts_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C"), (None, "m")], "k int, v string")
    out = upsert_all(target, source, ["k"])
    assert rows(out, "k", "v") == sorted(
        [(1, "a"), (2, "B"), (3, "C"), (None, "n"), (None, "m")], key=repr)
    assert rows(upsert_all(None, source, ["k"]), "k") == rows(source, "k")


def test_insert_missing_keeps_present_rows(spark):
    current = spark.createDataFrame([(1, "new")], "k int, v string")
    old = spark.createDataFrame([(1, "old"), (2, "gone")], "k int, v string")
    assert rows(insert_missing(current, old, ["k"]), "k", "v") == [(1, "new"), (2, "gone")]


def test_three_day_merge_of_drivers(spark):
    """Merging ids 1-10, then 6-15 upper-cased, then 1-5 and 16-20 upper-cased."""
    schema = ("driver_id int, dob date, forename string, surname string, "
              "created_date date, updated_date date")
    target = spark.createDataFrame([], schema)
    src_schema = "driver_id int, dob date, forename string, surname string"

    def batch(ids, upper):
        # Made-up names for the test.
        return spark.createDataFrame(
            [(i, dt.date(1980, 1, 1), f"first{i}".upper() if upper else f"first{i}",
              f"last{i}") for i in ids], src_schema)

    days = [dt.date(2021, 3, 21), dt.date(2021, 3, 28), dt.date(2021, 4, 18)]
    batches = [batch(range(1, 11), False), batch(range(6, 16), True),
               batch([*range(1, 6), *range(16, 21)], True)]
    for day, src in zip(days, batches):
        target = upsert_columns(target, src, ["driver_id"], ["dob", "forename", "surname"],
                                F.lit(day))
    got = {r["driver_id"]: r for r in target.collect()}
    assert len(got) == 20
    assert all(r["forename"] == r["forename"].upper() for r in got.values())
    assert {i for i, r in got.items() if r["updated_date"] is not None} == set(range(1, 11))
    assert got[16]["created_date"] == days[2] and got[16]["updated_date"] is None
    assert got[1]["created_date"] == days[0] and got[1]["updated_date"] == days[2]


def test_latest_per_key_and_conflicts(spark):
    df = spark.createDataFrame(
        [(1, "2021-01-01", "a"), (1, "2021-02-01", "b"), (1, "2021-02-01", "b"),
         (2, "2021-01-01", "x"), (2, "2021-01-01", "y")],
        "k int, file_date string, v string")
    latest = latest_per_key(df, ["k"], ["file_date"])
    assert rows(latest, "k", "v") == [(1, "b"), (2, "y")]
    bad = conflicting_keys(df, ["k"], ["file_date"])
    assert rows(bad, "k", "file_date") == [(2, "2021-01-01")]


def test_spans_collapse_repeats(spark):
    df = spark.createDataFrame(
        [(1, "d1", "a"), (1, "d2", "a"), (1, "d3", "b"), (1, "d4", "a"), (2, "d2", None),
         (2, "d3", None)],
        "k int, version string, v string")
    out = spans(df, ["k"], "version", ["v"], seen="seen")
    assert rows(out, "k", "v", "valid_from", "valid_to") == sorted(
        [(1, "a", "d1", "d3"), (1, "b", "d3", "d4"), (1, "a", "d4", None),
         (2, None, "d2", None)], key=repr)
    assert rows(valid_at(out, "d2"), "k", "v") == sorted([(1, "a"), (2, None)], key=repr)
    assert rows(expire(out, "d3"), "valid_from") == [("d2",), ("d3",), ("d4",)]


def test_versions_restore_and_changes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "k")
    table.commit(spark.createDataFrame([(1, 5), (1, 5), (2, 15), (3, None)], "k long, position int"), "create")
    table.commit(delete_where(table.read(), F.col("position") > 10), "delete")
    assert rows(table.read(), "k") == [(1,), (1,), (3,)]
    assert not list(tmp_path.glob("t/000001-delete/k=2"))
    assert rows(table.read(0), "k") == [(1,), (1,), (2,), (3,)]
    table.commit(insert_missing(table.read(), table.read(0), ["k"]), "restore")
    assert rows(table.read(), "k", "position") == rows(table.read(0), "k", "position")
    table.commit(table.read().dropDuplicates(), "dedupe")
    assert rows(table.changes(2, 3), "k", "position", "copies") == [(1, 5, -1)]
    assert [entry[:2] for entry in table.log()] == [(0, "create"), (1, "delete"), (2, "restore"), (3, "dedupe")]
    with pytest.raises(UnknownVersionError):
        table.read(7)


def test_a_stopped_commit_changes_nothing(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.commit(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), "create")
    table.commit(delete_where(table.read(), F.col("k") == 2), "delete")
    (tmp_path / "t/000001-delete/_SUCCESS").unlink()  # as if the job died before its end
    again = VersionedTable(spark, str(tmp_path / "t"))
    assert rows(again.read(), "k") == [(1,), (2,)]
    assert again.commit(delete_where(again.read(), F.col("k") == 2), "delete") == 2
    assert rows(again.read(), "k") == [(1,)] and rows(again.read(0), "k") == [(1,), (2,)]


def test_drivers_can_be_read_from_the_cutoff_on(spark):
    # Made-up deliveries; the first driver changes number between them.
    name = ("A", "B")
    raw = spark.createDataFrame(
        [(1, "a", 5, None, name, None, "x", "u", "2022-01-01"), (2, "b", 6, None, name, None, "x", "u", "2022-01-01"),
         (1, "a", 7, None, name, None, "x", "u", "2024-01-01")], FEEDS["drivers"].schema)
    kept = DriverHistory.build(raw).expire("2023-01-01")
    for day, number in (("2023-01-01", 5), ("2023-06-01", 5), ("2024-02-01", 7)):
        assert rows(kept.as_of(day), "driver_id", "number") == [(1, number), (2, 6)]
    with pytest.raises(ExpiredVersionError):
        kept.as_of("2022-12-31")


def test_column_functions(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 3, 28), "15:00:00", "Ann", "Lee"), (dt.date(1990, 1, 1), "\\N", None, "X"),
         (dt.date(2022, 5, 1), "TBC", "Bo", None), (dt.date(2022, 5, 1), None, "C", "D")],
        "d date, t string, f string, s string")
    out = df.select(start_timestamp("d", "t").alias("ts"), full_name("f", "s").alias("n")).collect()
    assert out[0]["ts"] == dt.datetime(2021, 3, 28, 15, 0, 0)
    assert [r["ts"] for r in out[1:]] == [None, None, None]
    assert [r["n"] for r in out] == ["Ann Lee", None, None, "C D"]


def test_time_travel_and_retention(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.commit(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), "create")
    table.commit(update_where(table.read(), F.col("k") == 1, {"v": F.lit("z")}), "update")
    table.commit(delete_where(table.read(), F.col("k") == 2), "delete")
    assert rows(table.read_at(dt.datetime.now()), "k", "v") == [(1, "z")]
    with pytest.raises(UnknownVersionError):
        table.read_at(dt.datetime(2000, 1, 1))
    with pytest.raises(ValueError):
        table.expire(0)
    assert table.expire(0, allow_short_retention=True) == 2
    with pytest.raises(UnknownVersionError):
        table.read(0)
    assert rows(table.read(), "k", "v") == [(1, "z")]
    assert table.commit(table.read(), "copy") == 3
