"""Row history of a table, in the style of a type 2 slowly changing dimension.

A history holds each distinct state of a keyed row once, with ``valid_from``
and ``valid_to`` (``valid_to`` is null for the current row), and a log with one
row per version. Reading a past version is a filter; nothing is copied per
version. Windows here are partitioned by the row key, so each holds only one
key's few versions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class ExpiredVersionError(LookupError):
    """The requested version was purged or precedes the first recorded one."""


def spans(changes: DataFrame, keys: Iterable[str], version: str, content: Iterable[str],
          seen: str | None = None) -> DataFrame:
    """Collapse per-version rows into validity spans.

    ``changes`` has one row per key and version. A span starts at a key's first
    version and at every version whose content differs (nulls equal) from the
    previous version's; ``valid_to`` is the next span's start. With ``seen``,
    each span also lists the versions in it (bounded by one key's versions).
    """
    keys, content = list(keys), list(content)
    w = Window.partitionBy(*keys).orderBy(version)
    row = F.struct(*content)
    marked = changes.withColumn("_prev", F.lag(row).over(w)).withColumn(
        "_start", F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(row)
    )
    # Number the spans of a key with a running count of starts.
    numbered = marked.withColumn(
        "_span", F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    # The span content is that of its first version (equal throughout the span).
    grouped = numbered.groupBy(*keys, "_span").agg(
        F.min(version).alias("valid_from"),
        F.min_by(F.struct(*content), F.col(version)).alias("_c"),
        *([F.sort_array(F.collect_list(version)).alias(seen)] if seen else []),
    )
    out = grouped.select(*keys, *[F.col(f"_c.{c}").alias(c) for c in content], "valid_from",
                         *([seen] if seen else []))
    nxt = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return out.withColumn("valid_to", nxt)


def valid_at(history: DataFrame, at: Column | str | int) -> DataFrame:
    """Rows valid at a version: ``valid_from <= at < valid_to`` (open end for current rows)."""
    at = F.lit(at) if not isinstance(at, Column) else at
    return history.where(
        (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    )


def expire(history: DataFrame, horizon: Column | str | int) -> DataFrame:
    """Drop versions superseded on or before the horizon; current rows always stay."""
    horizon = F.lit(horizon) if not isinstance(horizon, Column) else horizon
    return history.where(F.col("valid_to").isNull() | (F.col("valid_to") > horizon))
