"""Counted changes of the wide results rebuild every state between deliveries."""

from __future__ import annotations

from collections import Counter

import pytest

from pitwall.plans.derived import race_results
from pitwall.plans.processed import Processed
from pitwall.plans.result_changes import CONTENT, record_changes, result_changes, state_after
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import read_feed
from tests.conftest import data_dir


def rows(df):
    return Counter(map(repr, df.select(*CONTENT).collect()))


def state(spark, folder, date):
    p = Processed(spark, folder, up_to=date)
    return rows(race_results(p.results(), p.races(), p.circuits(), p.drivers(), p.constructors()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_are_the_differences_between_states(spark, scale):
    folder = data_dir(scale)
    changes = result_changes(Processed(spark, folder)).cache()
    dates = sorted({r[0] for feed in ("results", "drivers") for r in read_feed(spark, folder, feed).select("file_date").distinct().collect()})
    chosen = [0, 1, len(dates) // 2, len(dates) - 1]
    for i in chosen:
        now = state(spark, folder, dates[i])
        assert rows(state_after(changes, dates[i])) == now
        before = state(spark, folder, dates[i - 1]) if i else Counter()
        got = {change: Counter() for change in ("added", "removed")}
        for r in changes.where(changes.delivery_date == dates[i]).collect():
            assert r.copies >= 1
            got[r.change][repr(r).split("copies=", 1)[1].split(", ", 1)[1]] += r.copies
        trimmed = lambda counts: Counter({key.removeprefix("Row("): n for key, n in counts.items()})
        assert got == {"added": trimmed(now - before), "removed": trimmed(before - now)}


def test_repeated_rows_and_renamed_drivers(spark, tmp_path):
    """Made-up deliveries: one result stored twice, then a driver renamed, then one of the two results corrected."""
    write = lambda name, rows: spark.createDataFrame(rows, FEEDS[name].schema).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    result = lambda id, position, date: (id, 1, 7, 1, None, None, position, *[None] * 11, date)
    write("circuits", [(1, "ring", "Ring", "Town", "Land", None, None, None, None)])
    write("constructors", [(1, "team", "Team", "Land", None)])
    write("races", [(1, 2020, 1, 1, "Race", None, None, None)])
    write("drivers", [(7, "x", None, None, ("Al", "Bo"), None, None, None, "2020-01-01")])
    # Two results of one driver in different deliveries are both stored.
    write("results", [result(1, 3, "2020-01-01"), result(2, 3, "2020-01-02")])
    p, path = Processed(spark, str(tmp_path)), f"{tmp_path}/changes"
    told = lambda df: sorted((r.delivery_date, r.change, r.copies, r.driver_name, r.position) for r in df.collect())
    first = [("2020-01-01", "added", 1, "Al Bo", 3), ("2020-01-02", "added", 1, "Al Bo", 3)]
    assert told(record_changes(p, path)) == first
    write("drivers", [(7, "x", None, None, ("AL", "BO"), None, None, None, "2020-01-03")])
    write("results", [result(2, 4, "2020-01-04")])
    later = [("2020-01-03", "added", 2, "AL BO", 3), ("2020-01-03", "removed", 2, "Al Bo", 3),
             ("2020-01-04", "added", 1, "AL BO", 4), ("2020-01-04", "removed", 1, "AL BO", 3)]
    stored = record_changes(p, path)
    assert told(stored) == first + later == told(record_changes(p, path))
    assert [r.position for r in state_after(stored, "2020-01-03").collect()] == [3, 3]
    write("results", [result(3, 5, "2020-01-02")])
    with pytest.raises(ValueError, match="after it was recorded"):
        record_changes(p, path)
