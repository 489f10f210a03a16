"""The same results written as DuckDB SQL, for cross-checking the Spark jobs.

Each constant is one query over the delivered feeds registered as views under
their feed names. They share a prelude of common table expressions that
rebuilds the processed tables (latest delivery per key) the slow, obvious way
with row_number, so a Spark bug and an SQL bug are unlikely to agree.
Output types are cast to the Spark job's types.
"""

from __future__ import annotations

PROCESSED_PRELUDE = """
WITH
p_results AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, grid, position, positionText AS position_text,
         positionOrder AS position_order, points, laps, "time", milliseconds,
         fastestLap AS fastest_lap, "rank", fastestLapTime AS fastest_lap_time,
         fastestLapSpeed AS fastest_lap_speed, file_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS rn2
    FROM (
      SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId
                                   ORDER BY resultId DESC) AS rn1
      FROM results) d
    WHERE rn1 = 1) l
  WHERE rn2 = 1),
p_races AS (
  SELECT raceId AS race_id, "year" AS race_year, "round", circuitId AS circuit_id, name,
         "date" AS race_day,
         CASE WHEN regexp_full_match("time", '[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(strftime("date", '%Y-%m-%d') || ' ' || "time", '%Y-%m-%d %H:%M:%S')
         END AS race_timestamp
  FROM races),
p_circuits AS (SELECT circuitId AS circuit_id, location FROM circuits),
p_constructors AS (SELECT constructorId AS constructor_id, name FROM constructors),
p_drivers AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
         struct_extract(name, 'forename') || ' ' || struct_extract(name, 'surname') AS name,
         dob, nationality, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) AS rn
        FROM drivers) d
  WHERE rn = 1),
p_laps AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, "time", milliseconds, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap
                                     ORDER BY file_date DESC) AS rn FROM lap_times) d
  WHERE rn = 1),
p_pits AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, "time", duration, milliseconds,
         file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop
                                     ORDER BY file_date DESC) AS rn FROM pit_stops) d
  WHERE rn = 1),
p_quali AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, position, q1, q2, q3, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY qualifyId, raceId
                                     ORDER BY file_date DESC) AS rn FROM qualifying) d
  WHERE rn = 1),
wide AS (
  SELECT r.race_id, ra.race_year, ra.name AS race_name, ra.race_timestamp AS race_date,
         c.location AS circuit_location, d.name AS driver_name, d.number AS driver_number,
         d.nationality AS driver_nationality, k.name AS team, r.grid, r.fastest_lap,
         r."time" AS race_time, r.points, r.position, r.file_date
  FROM p_results r
  JOIN p_races ra ON ra.race_id = r.race_id
  JOIN p_circuits c ON c.circuit_id = ra.circuit_id
  JOIN p_drivers d ON d.driver_id = r.driver_id
  JOIN p_constructors k ON k.constructor_id = r.constructor_id),
calc AS (
  SELECT ra.race_year, k.name AS team_name, d.name AS driver_name, r.position, r.points,
         CAST(11 - r.position AS INTEGER) AS calculated_points
  FROM p_results r
  JOIN p_drivers d ON d.driver_id = r.driver_id
  JOIN p_constructors k ON k.constructor_id = r.constructor_id
  JOIN p_races ra ON ra.race_id = r.race_id
  WHERE r.position BETWEEN 1 AND 10),
driver_table AS (
  SELECT race_year, driver_name, driver_nationality, team,
         CAST(sum(points) AS DOUBLE) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM wide GROUP BY race_year, driver_name, driver_nationality, team),
team_table AS (
  SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM wide GROUP BY race_year, team)
"""

RACE_RESULTS_SQL = "SELECT * FROM wide"

DRIVER_STANDINGS_SQL = """
SELECT race_year, driver_name, driver_nationality, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST,
                         wins DESC) AS INTEGER) AS "rank"
FROM driver_table
"""

CONSTRUCTOR_STANDINGS_SQL = """
SELECT race_year, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST,
                         wins DESC) AS INTEGER) AS "rank"
FROM team_table
"""

CALCULATED_RESULTS_SQL = "SELECT * FROM calc"


def _dominance(by: str, minimum: int, lo: int | None = None, hi: int | None = None) -> str:
    where = f"WHERE race_year BETWEEN {lo} AND {hi}" if lo is not None else ""
    return f"""
SELECT {by}, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc {where}
GROUP BY {by} HAVING count(*) >= {minimum}
ORDER BY avg_points DESC
"""


DOMINANT_DRIVERS_SQL = _dominance("driver_name", 50)
DOMINANT_DRIVERS_2011_2020_SQL = _dominance("driver_name", 50, 2011, 2020)
DOMINANT_DRIVERS_2001_2010_SQL = _dominance("driver_name", 50, 2001, 2010)
DOMINANT_TEAMS_SQL = _dominance("team_name", 100)
DOMINANT_TEAMS_2011_2020_SQL = _dominance("team_name", 100, 2011, 2020)
DOMINANT_TEAMS_2001_2011_SQL = _dominance("team_name", 100, 2001, 2011)


def _ranked(by: str, minimum: int, rank_name: str) -> str:
    return f"""
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS {rank_name}
FROM ({_dominance(by, minimum)}) g
ORDER BY avg_points DESC
"""


RANKED_DRIVERS_SQL = _ranked("driver_name", 50, "driver_rank")
RANKED_TEAMS_SQL = _ranked("team_name", 100, "team_rank")


def _top_by_year(by: str, minimum: int, k: int) -> str:
    return f"""
SELECT race_year, {by}, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc
WHERE {by} IN (SELECT {by} FROM ({_ranked(by, minimum, "r")}) t WHERE r <= {k})
GROUP BY race_year, {by}
ORDER BY race_year, avg_points DESC
"""


TOP_DRIVERS_BY_YEAR_SQL = _top_by_year("driver_name", 50, 10)
TOP_TEAMS_BY_YEAR_SQL = _top_by_year("team_name", 100, 5)

LAP_TIME_STATS_SQL = """
SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS laps, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms, CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM p_laps GROUP BY race_id, driver_id
"""

FASTEST_LAP_PER_RACE_SQL = """
SELECT race_id, driver_id, lap, milliseconds FROM p_laps l
WHERE milliseconds = (SELECT min(milliseconds) FROM p_laps m WHERE m.race_id = l.race_id)
"""

LAPS_LED_SQL = """
SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS laps_led
FROM p_laps WHERE position = 1 GROUP BY race_id, driver_id
"""

POSITION_CHANGES_SQL = """
SELECT g.race_id, g.driver_id, g.first_lap, g.last_lap, f.position AS start_position,
       l.position AS end_position, CAST(f.position - l.position AS INTEGER) AS gained
FROM (SELECT race_id, driver_id, min(lap) AS first_lap, max(lap) AS last_lap
      FROM p_laps GROUP BY race_id, driver_id) g
JOIN p_laps f ON f.race_id = g.race_id AND f.driver_id = g.driver_id AND f.lap = g.first_lap
JOIN p_laps l ON l.race_id = g.race_id AND l.driver_id = g.driver_id AND l.lap = g.last_lap
"""

PIT_STOP_SUMMARY_SQL = """
SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, min(milliseconds) AS shortest_ms
FROM p_pits GROUP BY race_id, driver_id
"""

PIT_STOP_MEDIAN_BY_SEASON_SQL = """
SELECT ra.race_year, CAST(count(*) AS BIGINT) AS stops,
       CAST(quantile_cont(p.milliseconds, 0.5) AS DOUBLE) AS median_ms
FROM p_pits p JOIN p_races ra ON ra.race_id = p.race_id
WHERE p.milliseconds IS NOT NULL
GROUP BY ra.race_year
"""

GRID_TO_FINISH_SQL = """
SELECT ra.race_year, r.driver_id, CAST(count(*) AS BIGINT) AS races,
       avg(r.grid - r.position) AS mean_gain
FROM p_results r JOIN p_races ra ON ra.race_id = r.race_id
WHERE r.position IS NOT NULL AND r.grid > 0
GROUP BY ra.race_year, r.driver_id
"""

DRIVER_CAREER_STATS_SQL = """
SELECT r.driver_id,
       CAST(count(DISTINCT r.race_id) AS BIGINT) AS starts,
       CAST(count(DISTINCT r.race_id) FILTER (WHERE r.position = 1) AS BIGINT) AS wins,
       CAST(count(DISTINCT r.race_id) FILTER (WHERE r.position BETWEEN 1 AND 3) AS BIGINT)
         AS podiums,
       CAST(count(DISTINCT r.race_id) FILTER (WHERE r.grid = 1) AS BIGINT) AS poles,
       CAST(sum(r.points) AS DOUBLE) AS points,
       min(ra.race_year) AS first_year, max(ra.race_year) AS last_year
FROM p_results r JOIN p_races ra ON ra.race_id = r.race_id
GROUP BY r.driver_id
"""

CIRCUIT_LAP_RECORDS_SQL = """
SELECT ra.circuit_id, l.race_id, l.driver_id, l.lap, l.milliseconds
FROM p_laps l JOIN p_races ra ON ra.race_id = l.race_id
WHERE l.milliseconds = (SELECT min(m.milliseconds) FROM p_laps m
                        JOIN p_races rb ON rb.race_id = m.race_id
                        WHERE rb.circuit_id = ra.circuit_id)
"""

STANDINGS_PROGRESSION_SQL = """
SELECT race_year, race_date, driver_id, points,
       CAST(rank() OVER (PARTITION BY race_year, race_date ORDER BY points DESC NULLS LAST)
            AS INTEGER) AS "rank"
FROM (
  SELECT s.race_year, s.race_date, d.driver_id,
         CAST(sum(x.points) AS DOUBLE) AS points
  FROM (SELECT DISTINCT ra.race_year, ra.race_day AS race_date
        FROM p_results r JOIN p_races ra ON ra.race_id = r.race_id) s
  JOIN (SELECT DISTINCT ra.race_year, r.driver_id
        FROM p_results r JOIN p_races ra ON ra.race_id = r.race_id) d
    ON d.race_year = s.race_year
  JOIN (SELECT ra.race_year, ra.race_day, r.driver_id, r.points
        FROM p_results r JOIN p_races ra ON ra.race_id = r.race_id) x
    ON x.race_year = s.race_year AND x.driver_id = d.driver_id AND x.race_day <= s.race_date
  GROUP BY s.race_year, s.race_date, d.driver_id) t
"""

CHAMPIONSHIP_MARGIN_SQL = """
SELECT race_year, max(total_points) FILTER (WHERE place = 1) AS leader_points,
       max(total_points) FILTER (WHERE place = 2) AS runner_up_points,
       max(total_points) FILTER (WHERE place = 1) - max(total_points) FILTER (WHERE place = 2)
         AS margin
FROM (SELECT race_year, total_points,
             row_number() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST)
               AS place
      FROM driver_table) t
GROUP BY race_year
"""

TEAMMATE_QUALIFYING_DUELS_SQL = """
SELECT ra.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       CAST(count(*) AS BIGINT) AS races,
       CAST(count(*) FILTER (WHERE a.position < b.position) AS BIGINT) AS a_ahead
FROM (SELECT race_id, constructor_id, driver_id, min(position) AS position FROM p_quali
      WHERE position IS NOT NULL GROUP BY ALL) a
JOIN (SELECT race_id, constructor_id, driver_id, min(position) AS position FROM p_quali
      WHERE position IS NOT NULL GROUP BY ALL) b
  ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
JOIN p_races ra ON ra.race_id = a.race_id
GROUP BY ra.race_year, a.constructor_id, a.driver_id, b.driver_id
"""

UNCLASSIFIED_RATE_BY_TEAM_SQL = """
SELECT ra.race_year, r.constructor_id, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE r.position IS NULL) AS BIGINT) AS unclassified,
       count(*) FILTER (WHERE r.position IS NULL) / count(*) AS rate
FROM p_results r JOIN p_races ra ON ra.race_id = r.race_id
GROUP BY ra.race_year, r.constructor_id
"""

ORPHAN_RESULTS_SQL = """
SELECT result_id, race_id, driver_id, constructor_id, reason FROM (
  SELECT r.result_id, r.race_id, r.driver_id, r.constructor_id,
         concat_ws(',',
           CASE WHEN ra.race_id IS NULL THEN 'race' END,
           CASE WHEN ra.race_id IS NOT NULL AND c.circuit_id IS NULL THEN 'circuit' END,
           CASE WHEN d.driver_id IS NULL THEN 'driver' END,
           CASE WHEN k.constructor_id IS NULL THEN 'constructor' END) AS reason
  FROM p_results r
  LEFT JOIN p_races ra ON ra.race_id = r.race_id
  LEFT JOIN p_circuits c ON c.circuit_id = ra.circuit_id
  LEFT JOIN p_drivers d ON d.driver_id = r.driver_id
  LEFT JOIN p_constructors k ON k.constructor_id = r.constructor_id) t
WHERE reason <> ''
"""

QUARANTINE_LAP_ROWS_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, lap, file_date,
       CASE WHEN milliseconds IS NULL OR milliseconds <= 0 THEN 'milliseconds'
            WHEN position IS NULL OR position < 1 THEN 'position'
            WHEN lap < 1 THEN 'lap'
            WHEN "time" IS NULL THEN 'time' END AS reason
FROM lap_times
WHERE milliseconds IS NULL OR milliseconds <= 0 OR position IS NULL OR position < 1
   OR lap < 1 OR "time" IS NULL
"""


def _feed_counts(feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, file_date, CAST(count(*) AS BIGINT) AS "rows",
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {feed} y
             WHERE y.file_date = x.file_date) z) AS BIGINT) AS distinct_rows
FROM {feed} x GROUP BY file_date"""


DELIVERY_ROW_COUNTS_SQL = " UNION ALL ".join(
    _feed_counts(f) for f in ("drivers", "results", "pit_stops", "lap_times", "qualifying")
)

RESULTS_PARTITIONS_SQL = """
SELECT race_id, CAST(count(*) AS BIGINT) AS "rows" FROM p_results GROUP BY race_id
"""

RESULTS_AS_OF_SQL = """
SELECT result_id, race_id, driver_id, position, points FROM (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, points,
         row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS rn2
  FROM (SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId
                                     ORDER BY resultId DESC) AS rn1
        FROM results WHERE file_date <= '2021-03-21') d
  WHERE rn1 = 1) l
WHERE rn2 = 1
"""

RESCORE_TOP_TEN_SQL = """
SELECT result_id, race_id, driver_id, position,
       CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points
FROM p_results
"""

DELETE_LOW_FINISHES_SQL = """
SELECT result_id, race_id, driver_id, position, points FROM p_results
WHERE position IS NULL OR position <= 10
"""

RESTORE_DELETED_RESULTS_SQL = """
SELECT result_id, race_id, driver_id, position,
       CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points
FROM p_results
"""

MERGE_DRIVER_DELIVERIES_SQL = """
SELECT driverId AS driver_id, last.dob AS dob, last.forename AS forename,
       last.surname AS surname, CAST(first_date AS DATE) AS created_date,
       CASE WHEN n > 1 THEN CAST(last.file_date AS DATE) END AS updated_date
FROM (SELECT driverId, min(file_date) AS first_date, count(DISTINCT file_date) AS n,
             max({'file_date': file_date, 'dob': dob,
                  'forename': struct_extract(name, 'forename'),
                  'surname': struct_extract(name, 'surname')}) AS last
      FROM drivers GROUP BY driverId) g
"""

DRIVER_CHANGE_LOG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY file_date) AS INTEGER) AS version, file_date,
       CAST(count(*) FILTER (WHERE status = 'added') AS BIGINT) AS added,
       CAST(count(*) FILTER (WHERE status = 'changed') AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE status = 'unchanged') AS BIGINT) AS unchanged
FROM (
  SELECT file_date,
         CASE WHEN prev IS NULL THEN 'added'
              WHEN prev IS NOT DISTINCT FROM cur THEN 'unchanged' ELSE 'changed' END AS status
  FROM (SELECT file_date, cur,
               lag(cur) OVER (PARTITION BY driverId ORDER BY file_date) AS prev
        FROM (SELECT DISTINCT driverId, file_date,
                     {'r': driverRef, 'n': number, 'c': code, 'f': name, 'd': dob,
                      'x': nationality, 'u': url} AS cur
              FROM drivers) a) b) c
GROUP BY file_date
"""

_DRIVER_VERSIONS = """
(SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
        struct_extract(name, 'forename') AS forename, struct_extract(name, 'surname') AS surname,
        dob, nationality, file_date AS valid_from,
        lead(file_date) OVER (PARTITION BY driverId ORDER BY file_date) AS valid_to
 FROM (SELECT *, lag({'r': driverRef, 'n': number, 'c': code, 'f': name, 'd': dob,
                      'x': nationality, 'u': url})
                 OVER (PARTITION BY driverId ORDER BY file_date) AS prev
       FROM (SELECT DISTINCT * FROM drivers) a) b
 WHERE prev IS NULL OR prev IS DISTINCT FROM {'r': driverRef, 'n': number, 'c': code,
       'f': name, 'd': dob, 'x': nationality, 'u': url})
"""

DRIVER_HISTORY_SQL = f"SELECT * FROM {_DRIVER_VERSIONS} v"

EXPIRE_DRIVER_HISTORY_SQL = (
    f"SELECT * FROM {_DRIVER_VERSIONS} v WHERE valid_to IS NULL OR valid_to > '2023-01-01'"
)

DRIVERS_AS_OF_SQL = """
SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
       struct_extract(name, 'forename') AS forename, struct_extract(name, 'surname') AS surname,
       dob, nationality, file_date
FROM (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) AS rn
      FROM drivers WHERE file_date <= '2022-06-30') d
WHERE rn = 1
"""

RESULTS_HISTORY_SQL = """
SELECT result_id, race_id, driver_id, position, points, valid_from,
       lead(valid_from) OVER (PARTITION BY result_id, race_id ORDER BY valid_from) AS valid_to
FROM (
  SELECT *, lag(content) OVER (PARTITION BY result_id, race_id ORDER BY file_date) AS prev
  FROM (
    SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, points,
           file_date AS valid_from, file_date,
           {'d': driverId, 'c': constructorId, 'n': number, 'g': grid, 'p': position,
            't': positionText, 'o': positionOrder, 'pt': points, 'l': laps, 'tm': "time",
            'ms': milliseconds, 'fl': fastestLap, 'r': "rank", 'ft': fastestLapTime,
            'fs': fastestLapSpeed} AS content
    FROM (SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId
                                       ORDER BY resultId DESC) AS rn1 FROM results) d
    WHERE rn1 = 1) a) b
WHERE prev IS NULL OR prev IS DISTINCT FROM content
"""

INGEST_CIRCUITS_SQL = """
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
       lat AS latitude, lng AS longitude, alt AS altitude
FROM circuits
"""

INGEST_RACES_SQL = """
SELECT race_id, race_year, "round", circuit_id, name, race_timestamp FROM p_races
"""

INGEST_CONSTRUCTORS_SQL = """
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality
FROM constructors
"""

INGEST_DRIVERS_SQL = """
SELECT driver_id, driver_ref, number, code, name, dob, nationality, file_date FROM p_drivers
"""

INGEST_RESULTS_SQL = "SELECT * FROM p_results"
INGEST_PIT_STOPS_SQL = "SELECT * FROM p_pits"
INGEST_LAP_TIMES_SQL = "SELECT * FROM p_laps"
INGEST_QUALIFYING_SQL = "SELECT * FROM p_quali"

RACE_CLASSIFICATION_SQL = """
SELECT * FROM wide
WHERE race_year = 2021
  AND race_name = (SELECT arg_min(name, raceId) FROM races WHERE "year" = 2021)
ORDER BY points DESC NULLS LAST
"""

LAP_TIME_CONSISTENCY_SQL = """
SELECT l.race_id, l.driver_id, CAST(count(*) AS BIGINT) AS laps, avg(l.milliseconds) AS mean_ms,
       stddev_samp(l.milliseconds) AS stddev_ms
FROM p_laps l
WHERE l.milliseconds IS NOT NULL AND l.lap > 1
  AND NOT EXISTS (SELECT 1 FROM p_pits p
                  WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id
                    AND (p.lap = l.lap OR p.lap + 1 = l.lap))
GROUP BY l.race_id, l.driver_id
"""

QUALIFYING_GAP_TO_POLE_SQL = """
SELECT race_id, driver_id, constructor_id, best_ms,
       min(best_ms) OVER (PARTITION BY race_id) AS pole_ms,
       best_ms - min(best_ms) OVER (PARTITION BY race_id) AS gap_ms
FROM (SELECT * FROM (
  SELECT race_id, driver_id, constructor_id,
         CAST(least(
           CASE WHEN regexp_full_match(q1, '[0-9]+:[0-9]{2}[.][0-9]{3}')
                THEN CAST(split_part(q1, ':', 1) AS INTEGER) * 60000
                     + CAST(replace(split_part(q1, ':', 2), '.', '') AS INTEGER) END,
           CASE WHEN regexp_full_match(q2, '[0-9]+:[0-9]{2}[.][0-9]{3}')
                THEN CAST(split_part(q2, ':', 1) AS INTEGER) * 60000
                     + CAST(replace(split_part(q2, ':', 2), '.', '') AS INTEGER) END,
           CASE WHEN regexp_full_match(q3, '[0-9]+:[0-9]{2}[.][0-9]{3}')
                THEN CAST(split_part(q3, ':', 1) AS INTEGER) * 60000
                     + CAST(replace(split_part(q3, ':', 2), '.', '') AS INTEGER) END)
           AS INTEGER) AS best_ms
  FROM p_quali) laps
WHERE best_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY best_ms, constructor_id NULLS FIRST) = 1) t
"""

# Queries whose SQL states their full result (no load-time stamps).
FULL_RESULT_SQL = {
    "driver_standings": DRIVER_STANDINGS_SQL,
    "constructor_standings": CONSTRUCTOR_STANDINGS_SQL,
    "calculated_results": CALCULATED_RESULTS_SQL,
    "dominant_drivers": DOMINANT_DRIVERS_SQL,
    "dominant_drivers_2011_2020": DOMINANT_DRIVERS_2011_2020_SQL,
    "dominant_drivers_2001_2010": DOMINANT_DRIVERS_2001_2010_SQL,
    "dominant_teams": DOMINANT_TEAMS_SQL,
    "dominant_teams_2011_2020": DOMINANT_TEAMS_2011_2020_SQL,
    "dominant_teams_2001_2011": DOMINANT_TEAMS_2001_2011_SQL,
    "ranked_drivers": RANKED_DRIVERS_SQL,
    "ranked_teams": RANKED_TEAMS_SQL,
    "top_drivers_by_year": TOP_DRIVERS_BY_YEAR_SQL,
    "top_teams_by_year": TOP_TEAMS_BY_YEAR_SQL,
    "lap_time_stats": LAP_TIME_STATS_SQL,
    "fastest_lap_per_race": FASTEST_LAP_PER_RACE_SQL,
    "laps_led": LAPS_LED_SQL,
    "position_changes": POSITION_CHANGES_SQL,
    "pit_stop_summary": PIT_STOP_SUMMARY_SQL,
    "pit_stop_median_by_season": PIT_STOP_MEDIAN_BY_SEASON_SQL,
    "grid_to_finish": GRID_TO_FINISH_SQL,
    "driver_career_stats": DRIVER_CAREER_STATS_SQL,
    "circuit_lap_records": CIRCUIT_LAP_RECORDS_SQL,
    "standings_progression": STANDINGS_PROGRESSION_SQL,
    "championship_margin": CHAMPIONSHIP_MARGIN_SQL,
    "teammate_qualifying_duels": TEAMMATE_QUALIFYING_DUELS_SQL,
    "unclassified_rate_by_team": UNCLASSIFIED_RATE_BY_TEAM_SQL,
    "orphan_results": ORPHAN_RESULTS_SQL,
    "quarantine_lap_rows": QUARANTINE_LAP_ROWS_SQL,
    "delivery_row_counts": DELIVERY_ROW_COUNTS_SQL,
    "results_partitions": RESULTS_PARTITIONS_SQL,
    "results_as_of": RESULTS_AS_OF_SQL,
    "results_history": RESULTS_HISTORY_SQL,
    "qualifying_gap_to_pole": QUALIFYING_GAP_TO_POLE_SQL,
    "lap_time_consistency": LAP_TIME_CONSISTENCY_SQL,
    "rescore_top_ten": RESCORE_TOP_TEN_SQL,
    "delete_low_finishes": DELETE_LOW_FINISHES_SQL,
    "restore_deleted_results": RESTORE_DELETED_RESULTS_SQL,
    "merge_driver_deliveries": MERGE_DRIVER_DELIVERIES_SQL,
    "driver_change_log": DRIVER_CHANGE_LOG_SQL,
    "driver_history": DRIVER_HISTORY_SQL,
    "expire_driver_history": EXPIRE_DRIVER_HISTORY_SQL,
    "drivers_as_of": DRIVERS_AS_OF_SQL,
    "refresh_driver_standings": DRIVER_STANDINGS_SQL,
    "refresh_constructor_standings": CONSTRUCTOR_STANDINGS_SQL,
}

# Queries whose SQL states every column but load-time stamps and the caller's
# data-source text.
PARTIAL_RESULT_SQL = {
    "race_results": RACE_RESULTS_SQL,
    "race_classification": RACE_CLASSIFICATION_SQL,
    "ingest_circuits": INGEST_CIRCUITS_SQL,
    "ingest_races": INGEST_RACES_SQL,
    "ingest_constructors": INGEST_CONSTRUCTORS_SQL,
    "ingest_drivers": INGEST_DRIVERS_SQL,
    "ingest_results": INGEST_RESULTS_SQL,
    "ingest_pit_stops": INGEST_PIT_STOPS_SQL,
    "ingest_lap_times": INGEST_LAP_TIMES_SQL,
    "ingest_qualifying": INGEST_QUALIFYING_SQL,
}


def with_prelude(body: str) -> str:
    """A complete DuckDB statement: the processed-table prelude, then the query."""
    return PROCESSED_PRELUDE + body


def duckdb_queries(include_partial: bool = False) -> dict[str, str]:
    """Query name to complete DuckDB SQL."""
    chosen = dict(FULL_RESULT_SQL)
    if include_partial:
        chosen.update(PARTIAL_RESULT_SQL)
    return {name: with_prelude(body) for name, body in chosen.items()}
