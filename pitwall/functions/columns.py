"""Scalar column expressions shared by the loading jobs and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Forename, one space, surname; null if either part is null (unlike concat_ws)."""
    return F.concat(F.col(forename) if isinstance(forename, str) else forename, F.lit(" "),
                    F.col(surname) if isinstance(surname, str) else surname)


def start_timestamp(date: Column | str, clock: Column | str) -> Column:
    """A race date plus an 'HH:mm:ss' start clock, read in UTC.

    Anything that is not a valid clock (the text '\\N', 'TBC', null) gives null
    instead of failing the job, whatever the session's ANSI setting. The UTC
    offset is written into the parsed text, so the session time zone does not
    shift the result.
    """
    date = F.col(date) if isinstance(date, str) else date
    clock = F.col(clock) if isinstance(clock, str) else clock
    text = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), clock, F.lit("+00:00"))
    valid = clock.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(valid, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def position_points(position: Column | str, base: int = 11) -> Column:
    """Uniform score for a finishing place: base minus position (11 for a top ten)."""
    position = F.col(position) if isinstance(position, str) else position
    return (F.lit(base) - position).cast("int")


def lap_time_ms(text: Column | str) -> Column:
    """A 'm:ss.mmm' lap time as milliseconds; empty text, null or other shapes give null."""
    text = F.col(text) if isinstance(text, str) else text
    pattern = r"^([0-9]+):([0-9]{2})\.([0-9]{3})$"
    ok = text.rlike(pattern)
    parts = [F.regexp_extract(text, pattern, i).cast("int") for i in (1, 2, 3)]
    return F.when(ok, parts[0] * 60_000 + parts[1] * 1_000 + parts[2])


def flag_when(condition: Column) -> Column:
    """True where the condition holds, otherwise null (so count() counts only hits)."""
    return F.when(condition, F.lit(True))


def load_time_literal(load_time: dt.datetime | None) -> Column:
    """One load timestamp for every row of a load; the current time if none is given."""
    if load_time is None:
        return F.current_timestamp()
    return F.lit(load_time).cast("timestamp")


#: The column that stored tables of race data are partitioned by (see ``with_race_group``).
RACE_GROUP = "race_id_group"
RACES_PER_GROUP = 100
RACE_GROUPS = 512


def with_race_group(df: DataFrame) -> DataFrame:
    """Add the partition of a stored table that holds a row's race.

    A folder for each race would hold a few rows and cost more time than they
    do. So neighbouring race ids share one, and a delivery, whose races mostly
    are neighbours, touches few. Whatever the ids, there are no more than
    ``RACE_GROUPS`` partitions.
    """
    group = F.expr(f"pmod(race_id div {RACES_PER_GROUP}, {RACE_GROUPS})")
    return df.withColumn(RACE_GROUP, F.coalesce(group, F.lit(0)).cast("int"))


def with_lineage(df: DataFrame, data_source: str, file_date: Column | str | None,
                 load_time: dt.datetime | None, order: tuple[str, ...]) -> DataFrame:
    """Stamp rows with their origin, delivery and load time, in the feed's column order.

    ``file_date`` may be a column (each row keeps its own delivery) or a literal date.
    """
    if file_date is None:
        fd = F.col("file_date")
    elif isinstance(file_date, Column):
        fd = file_date
    else:
        fd = F.lit(file_date)
    stamps = {
        "data_source": F.lit(data_source).cast("string"),
        "file_date": fd.cast("string"),
        "ingestion_date": load_time_literal(load_time),
    }
    base = [c for c in df.columns if c not in stamps]
    return df.select(*base, *[stamps[c].alias(c) for c in order])


def cast_to_schema(df: DataFrame, ddl: dict[str, str]) -> DataFrame:
    """Explicit casts a typed table implies (float to int truncates, timestamp to date)."""
    return df.select(*[
        (F.col(c).cast(ddl[c]) if c in ddl else F.col(c)).alias(c) for c in df.columns
    ])
