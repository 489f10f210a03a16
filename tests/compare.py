"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

FEEDS = ["circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times",
         "qualifying", "status"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, folder: str, sql: str, columns: list[str] | None = None) -> None:
    cols, expected = duckdb_rows(folder, sql)
    shared = [c for c in spark_df.columns if c in cols]
    assert shared == cols, f"columns {spark_df.columns} do not follow {cols}"
    columns = columns or cols
    got = spark_df.select(*columns).collect()
    if columns != cols:
        idx = [cols.index(c) for c in columns]
        expected = [tuple(r[i] for i in idx) for r in expected]
    g, e = normalise(got), normalise(expected)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    diff = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
