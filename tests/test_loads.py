"""Stored-table loads: replay equivalence, idempotent reruns, conflicts and resumable deliveries."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitwall.operators.changes import ConflictingRowsError, upsert_all
from pitwall.plans import derived, warehouse
from pitwall.plans.processed import Processed
from pitwall.plans.warehouse import CALCULATED_STEPS, Warehouse, delivery_dates
from pitwall.sources import tables
from pitwall.sources.readers import read_feed
from tests.conftest import data_dir

AUDIT = ("ingestion_date", "created_date", "updated_date")


def data_rows(df):
    cols = [c for c in df.columns if c not in AUDIT]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("feed", ["results", "pit_stops", "lap_times", "qualifying"])
def test_one_by_one_equals_catch_up(spark, tmp_path, feed):
    folder = data_dir("sf0.001")
    dates = delivery_dates(spark, folder)
    step = Warehouse(spark, str(tmp_path / "step"))
    for d in dates:
        step.load_fact(folder, feed, [d])
    bulk = Warehouse(spark, str(tmp_path / "bulk"))
    bulk.load_fact(folder, feed, dates)
    assert data_rows(step.read(feed)) == data_rows(bulk.read(feed))
    processed = Processed(spark, folder)
    expected = processed.results() if feed == "results" else processed.fact(feed)
    assert data_rows(bulk.read(feed)) == data_rows(expected)


def test_rerunning_a_delivery_changes_no_data_column(spark, tmp_path):
    folder = data_dir("sf0.001")
    dates = delivery_dates(spark, folder)
    wh = Warehouse(spark, str(tmp_path / "w"))
    wh.load_fact(folder, "results", dates)
    before = data_rows(wh.read("results"))
    wh.load_fact(folder, "results", [dates[-1]])
    assert before != [] and data_rows(wh.read("results")) == before


def test_a_delivery_of_results_may_come_in_parts(spark, tmp_path):
    folder = data_dir("sf0.001")
    raw = read_feed(spark, folder, "results")
    parts, whole = Warehouse(spark, str(tmp_path / "parts")), Warehouse(spark, str(tmp_path / "whole"))
    for part in (1, 0):
        parts.upsert_fact("results", raw.where(F.col("resultId") % 2 == part), newer_only=True)
    whole.upsert_fact("results", raw)
    assert data_rows(parts.read("results")) == data_rows(whole.read("results"))


def test_scores_survive_a_stopped_merge(spark, tmp_path, monkeypatch):
    folder = data_dir("sf0.001")
    dates = delivery_dates(spark, folder)
    clean, stopped = Warehouse(spark, str(tmp_path / "clean")), Warehouse(spark, str(tmp_path / "stopped"))
    for wh in (clean, stopped):
        wh.apply_deliveries(folder, dates[:-1], steps=CALCULATED_STEPS)
    clean.apply_deliveries(folder, dates[-1:], steps=CALCULATED_STEPS)

    def stop(spark, staging, path, by):  # as if the job died once the old files were gone
        for file in Path(path).iterdir():
            file.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(tables, "_copy_over", stop)
        stopped.merge_calculated(folder, dates[-1:])
    again = Warehouse(spark, str(tmp_path / "stopped"))
    again.apply_deliveries(folder, dates[-1:], steps=CALCULATED_STEPS)
    assert data_rows(again.read("calculated_race_results")) == data_rows(clean.read("calculated_race_results")) != []


def test_a_delivery_reads_only_the_races_it_touches(spark, tmp_path, monkeypatch):
    folder = data_dir("sf0.001")
    dates = delivery_dates(spark, folder)
    wh = Warehouse(spark, str(tmp_path / "w"))
    wh.load_fact(folder, "results", dates[:-1])
    plans = []
    monkeypatch.setattr(warehouse, "upsert_all", lambda target, source, keys: (
        plans.append(target._jdf.queryExecution().executedPlan().toString()), upsert_all(target, source, keys))[1])
    newest = read_feed(spark, folder, "results").agg(F.max("file_date")).first()[0]
    wh.load_fact(folder, "results", [newest])
    assert re.search(r"PartitionFilters: \[[^\]]*race_id[^\]]*( IN |= )", plans[0]), plans[0]


def test_conflicting_delivery_fails_and_keeps_earlier_state(spark, tmp_path):
    folder = data_dir("odd")
    wh = Warehouse(spark, str(tmp_path / "w"))
    with pytest.raises(ConflictingRowsError, match="2021-03-21"):
        wh.load_fact(folder, "pit_stops", delivery_dates(spark, folder))
    assert not wh.exists("pit_stops")


def test_load_delivery_requires_earlier_deliveries_and_resumes(spark, tmp_path):
    folder = data_dir("sf0.001")
    dates = delivery_dates(spark, folder)
    wh = Warehouse(spark, str(tmp_path / "w"))
    with pytest.raises(RuntimeError, match=dates[0]):
        wh.load_delivery(folder, dates[1], dates)
    wh.apply_deliveries(folder, dates[:-1])
    counts = {r["table_name"]: r["row_count"]
              for r in wh.load_delivery(folder, dates[-1], dates).collect()}
    again = {r["table_name"]: r["row_count"]
             for r in wh.load_delivery(folder, dates[-1], dates).collect()}
    assert counts == again
    assert counts["race_results"] == derived.race_results_report(spark, folder).count()
    standings = data_rows(wh.read("driver_standings"))
    assert standings == data_rows(derived.driver_standings_report(spark, folder))


def test_rebuild_declares_both_layers_in_the_catalog(spark, tmp_path):
    from pitwall.plans.warehouse import rebuild_layers

    folder = data_dir("sf0.001")
    counts = {r["table_name"]: r["row_count"]
              for r in rebuild_layers(spark, folder, str(tmp_path)).collect()}
    assert spark.table("f1_processed.results").count() == counts["results"]
    assert spark.table("f1_presentation.driver_standings").count() == counts["driver_standings"]
    assert counts["driver_standings"] == derived.driver_standings_report(spark, folder).count()


def test_a_stopped_rebuild_goes_on_where_it_stopped(spark, tmp_path, monkeypatch):
    folder, steps = data_dir("sf0.001"), []
    load = Warehouse.load_fact

    def until_laps(self, feeds_dir, name, *more, **options):
        steps.append(name)
        if name == "lap_times" and steps.count(name) == 1:
            raise KeyboardInterrupt
        return load(self, feeds_dir, name, *more, **options)

    monkeypatch.setattr(Warehouse, "load_fact", until_laps)
    with pytest.raises(KeyboardInterrupt):
        warehouse.rebuild_layers(spark, folder, str(tmp_path))
    counts = {r["table_name"]: r["row_count"] for r in warehouse.rebuild_layers(spark, folder, str(tmp_path)).collect()}
    assert steps == ["results", "pit_stops", "lap_times", "lap_times", "qualifying"]
    assert counts["driver_standings"] == derived.driver_standings_report(spark, folder).count()
    assert [path.name for path in tmp_path.iterdir()] == ["rebuild-000000"]


def test_a_delivery_keeps_the_files_of_other_seasons(spark, tmp_path):
    folder = data_dir("sf0.001")
    dates = delivery_dates(spark, folder)
    wh = Warehouse(spark, str(tmp_path / "w"))
    wh.apply_deliveries(folder, dates[:-1], steps=warehouse.STANDINGS_STEPS)
    files = lambda: {path.name: path.parent.name for path in Path(wh.path("driver_standings")).glob("race_year=*/*.parquet")}
    before = files()
    touched = {f"race_year={r[0]}" for r in wh.touched_seasons(folder, dates[-1:]).collect()}
    wh.apply_deliveries(folder, dates[-1:], steps=warehouse.STANDINGS_STEPS)
    after = files()
    assert {season for name, season in before.items() if name not in after} == touched & set(before.values())
    assert set(before.values()) - touched and data_rows(wh.read("driver_standings")) == data_rows(derived.driver_standings_report(spark, folder))


def test_a_batch_leaves_later_deliveries_alone(spark):
    folder = data_dir("sf0.01")
    newest = read_feed(spark, folder, "results").agg(F.max("file_date")).first()[0]
    stored = {r.feed: r.rows_stored for r in warehouse.ingest_batch(spark, folder).collect()}
    p = Processed(spark, folder, up_to=newest)
    assert stored["lap_times"] == p.lap_times().count() < Processed(spark, folder).lap_times().count()
