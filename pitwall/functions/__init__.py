"""Column-level building blocks (built-in Spark expressions only)."""

from pitwall.functions.columns import (
    RACE_GROUP,
    cast_to_schema,
    flag_when,
    full_name,
    lap_time_ms,
    load_time_literal,
    position_points,
    start_timestamp,
    with_lineage,
    with_race_group,
)

__all__ = [
    "RACE_GROUP",
    "cast_to_schema",
    "flag_when",
    "full_name",
    "lap_time_ms",
    "load_time_literal",
    "position_points",
    "start_timestamp",
    "with_lineage",
    "with_race_group",
]
