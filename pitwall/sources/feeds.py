"""The eight delivered feeds, described as data.

Each feed has a declared schema (never inferred), the renames that turn its
camelCase delivery columns into the processed table's snake_case columns, the
processed table's key and partition column, and how a delivery is applied:
dimensions are replaced whole, facts are upserted by key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pitwall.functions import RACE_GROUP


@dataclass(frozen=True)
class Feed:
    name: str
    # Declared schema as a DDL string, accepted by every Spark reader.
    schema: str
    # (source column, processed column) in processed order; lineage columns follow.
    columns: tuple[tuple[str, str], ...]
    keys: tuple[str, ...] = ()
    partition_by: str | None = None
    mode: str = "replace"  # "replace" or "upsert"
    dated: bool = True
    # Where the lineage columns sit: three feeds stamp the load time first.
    # (Races keep no lineage columns at all; see ``races_table``.)
    lineage_order: tuple[str, ...] = ("data_source", "file_date", "ingestion_date")

    @property
    def processed_names(self) -> list[str]:
        return [dst for _, dst in self.columns]


CIRCUITS = Feed(
    name="circuits",
    schema=(
        "circuitId bigint, circuitRef string, name string, location string, country string, "
        "lat double, lng double, alt int, url string"
    ),
    columns=(
        ("circuitId", "circuit_id"),
        ("circuitRef", "circuit_ref"),
        ("name", "name"),
        ("location", "location"),
        ("country", "country"),
        ("lat", "latitude"),
        ("lng", "longitude"),
        ("alt", "altitude"),
    ),
    keys=("circuit_id",),
    dated=False,
)

RACES = Feed(
    name="races",
    schema=(
        "raceId bigint, year int, round int, circuitId bigint, name string, date date, "
        "time string, url string"
    ),
    columns=(
        ("raceId", "race_id"),
        ("year", "race_year"),
        ("round", "round"),
        ("circuitId", "circuit_id"),
        ("name", "name"),
    ),
    keys=("race_id",),
    partition_by="race_year",
    dated=False,
)

CONSTRUCTORS = Feed(
    name="constructors",
    schema=(
        "constructorId bigint, constructorRef string, name string, nationality string, url string"
    ),
    columns=(
        ("constructorId", "constructor_id"),
        ("constructorRef", "constructor_ref"),
        ("name", "name"),
        ("nationality", "nationality"),
    ),
    keys=("constructor_id",),
    dated=False,
)

DRIVERS = Feed(
    name="drivers",
    schema=(
        "driverId bigint, driverRef string, number int, code string, "
        "name struct<forename: string, surname: string>, dob date, nationality string, "
        "url string, file_date string"
    ),
    columns=(
        ("driverId", "driver_id"),
        ("driverRef", "driver_ref"),
        ("number", "number"),
        ("code", "code"),
        ("name", "name"),
        ("dob", "dob"),
        ("nationality", "nationality"),
    ),
    keys=("driver_id",),
)

RESULTS = Feed(
    name="results",
    schema=(
        "resultId bigint, raceId bigint, driverId bigint, constructorId bigint, number int, "
        "grid int, position int, positionText string, positionOrder int, points float, laps int, "
        "time string, milliseconds int, fastestLap int, rank int, fastestLapTime string, "
        "fastestLapSpeed float, statusId string, file_date string"
    ),
    columns=(
        ("resultId", "result_id"),
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("constructorId", "constructor_id"),
        ("number", "number"),
        ("grid", "grid"),
        ("position", "position"),
        ("positionText", "position_text"),
        ("positionOrder", "position_order"),
        ("points", "points"),
        ("laps", "laps"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
        ("fastestLap", "fastest_lap"),
        ("rank", "rank"),
        ("fastestLapTime", "fastest_lap_time"),
        ("fastestLapSpeed", "fastest_lap_speed"),
    ),
    keys=("result_id", "race_id"),
    partition_by=RACE_GROUP,
    mode="upsert",
)

PIT_STOPS = Feed(
    name="pit_stops",
    schema=(
        "raceId bigint, driverId bigint, stop string, lap int, time string, duration string, "
        "milliseconds int, file_date string"
    ),
    columns=(
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("stop", "stop"),
        ("lap", "lap"),
        ("time", "time"),
        ("duration", "duration"),
        ("milliseconds", "milliseconds"),
    ),
    keys=("race_id", "driver_id", "stop"),
    partition_by=RACE_GROUP,
    mode="upsert",
    lineage_order=("ingestion_date", "data_source", "file_date"),
)

LAP_TIMES = Feed(
    name="lap_times",
    schema=(
        "raceId bigint, driverId bigint, lap int, position int, time string, milliseconds int, "
        "file_date string"
    ),
    columns=(
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("lap", "lap"),
        ("position", "position"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
    ),
    keys=("race_id", "driver_id", "lap"),
    partition_by=RACE_GROUP,
    mode="upsert",
    lineage_order=("ingestion_date", "data_source", "file_date"),
)

QUALIFYING = Feed(
    name="qualifying",
    schema=(
        "qualifyId bigint, raceId bigint, driverId bigint, constructorId bigint, number int, "
        "position int, q1 string, q2 string, q3 string, file_date string"
    ),
    columns=(
        ("qualifyId", "qualify_id"),
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("constructorId", "constructor_id"),
        ("number", "number"),
        ("position", "position"),
        ("q1", "q1"),
        ("q2", "q2"),
        ("q3", "q3"),
    ),
    keys=("qualify_id", "race_id"),
    partition_by=RACE_GROUP,
    mode="upsert",
    lineage_order=("ingestion_date", "data_source", "file_date"),
)

# Load order of one delivery: dimensions first, then the facts that refer to them.
FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}

DATED_FEEDS = [f.name for f in FEEDS.values() if f.dated]
