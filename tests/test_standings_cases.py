"""A hand-worked season: ties, a mid-season team change and half points."""

from __future__ import annotations

from pitwall.plans import derived, reports

# Made-up season for the test: driver, team, race, position, points.
SEASON = [
    ("A", "X", 1, 1, 25.0), ("A", "X", 2, 2, 18.0),
    ("B", "Y", 1, 2, 18.0), ("B", "Y", 2, 1, 25.0),
    ("C", "Y", 1, 3, 15.0), ("C", "X", 2, 3, 7.5),
    ("D", "X", 1, None, 0.0), ("D", "X", 2, 11, 0.0),
]


def wide(spark):
    rows = [(2020, d, "N", t, r, pos, pts) for d, t, r, pos, pts in SEASON]
    return spark.createDataFrame(
        rows, "race_year int, driver_name string, driver_nationality string, team string, "
              "race_id bigint, position int, points float")


def test_driver_and_constructor_standings(spark):
    drivers = {(r["driver_name"], r["team"]): (r["total_points"], r["wins"], r["rank"])
               for r in derived.driver_standings(wide(spark)).collect()}
    assert drivers == {("A", "X"): (43.0, 1, 1), ("B", "Y"): (43.0, 1, 1),
                       ("C", "Y"): (15.0, 0, 3), ("C", "X"): (7.5, 0, 4),
                       ("D", "X"): (0.0, 0, 5)}
    teams = {r["team"]: (r["total_points"], r["wins"], r["rank"])
             for r in derived.constructor_standings(wide(spark)).collect()}
    assert teams == {"Y": (58.0, 1, 1), "X": (50.5, 1, 2)}


def test_dominance_with_a_tie_at_the_top(spark):
    calc = wide(spark).where("position between 1 and 10").selectExpr(
        "race_year", "team as team_name", "driver_name", "position", "points",
        "11 - position as calculated_points")
    got = {r["driver_name"]: (r["total_races"], r["total_points"], r["avg_points"])
           for r in reports.dominant(calc, "driver_name", 2).collect()}
    assert got == {"A": (2, 19, 9.5), "B": (2, 19, 9.5), "C": (2, 16, 8.0)}
    top = {r["driver_name"] for r in reports.top_by_year(calc, "driver_name", 2, 1).collect()}
    assert top == {"A", "B"}
    ranks = {r["driver_name"]: r["driver_rank"]
             for r in reports.ranked(calc, "driver_name", 2, "driver_rank").collect()}
    assert ranks == {"A": 1, "B": 1, "C": 3}
