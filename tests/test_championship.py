"""Titles and streaks on seasons made up for the test."""

import datetime as dt

from pitwall.plans.championship import title_deciders, winning_streaks


def scores(spark, *races):
    """Races as (season, day, {driver: (points, wins)}), numbered from 1."""
    rows = [(year, dt.date(year, 1, day), id, driver, float(points), wins)
            for id, (year, day, result) in enumerate(races, 1) for driver, (points, wins) in result.items()]
    return spark.createDataFrame(rows, "race_year int, race_date date, race_id long, driver_id long, points double, wins long")


def test_titles(spark):
    day = dt.date
    got = title_deciders(scores(
        spark,
        (2000, 1, {1: (10, 1), 2: (6, 0)}), (2000, 2, {1: (10, 1), 2: (0, 0)}), (2000, 3, {2: (10, 1)}), (2000, 3, {3: (3, 0)}),
        (2001, 1, {1: (5, 1), 2: (5, 1)}),  # level on points and wins
        (2002, 1, {1: (5, 0), 2: (5, 1)}),  # more wins decide
        (2003, 1, {7: (0, 0)}), (2003, 2, {7: (0, 0)}),  # nobody else
        (2004, 1, {1: (9, 1), 2: (9, 0)}), (2004, 2, {1: (0, 0), 2: (-6, 0)}), (2004, 3, {1: (0, 0), 2: (5, 1)}),  # points taken away
    )).collect()
    assert {r.race_year: tuple(r)[1:] for r in got} == {
        2000: (1, day(2000, 1, 2), 2), 2001: (None, None, None), 2002: (2, day(2002, 1, 1), 0),
        2003: (7, day(2003, 1, 1), 1), 2004: (1, day(2004, 1, 2), 1),
    }


def test_streaks(spark):
    won, lost = (25, 1), (0, 0)
    got = winning_streaks(scores(
        spark, (2000, 1, {1: won, 2: lost}), (2000, 2, {2: won}), (2000, 3, {1: won, 2: lost}), (2001, 1, {1: lost, 2: won}), (2001, 1, {1: won, 2: won}),
    )).collect()
    assert {tuple(r) for r in got} == {(1, 1, 3, 2, False), (1, 5, 5, 1, True), (2, 2, 2, 1, False), (2, 4, 5, 2, True)}


def test_nothing_raced(spark):
    assert title_deciders(scores(spark)).count() == winning_streaks(scores(spark)).count() == 0
