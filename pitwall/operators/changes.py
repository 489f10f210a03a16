"""Row-change operators: upsert, column merge, insert-missing, update and delete.

Each returns the table's next state as a DataFrame; a sink stores it. Keys
compare with ``=``, so a null key never matches and is inserted again. All of
them are joins and projections that Catalyst plans as shuffles on the key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConflictingRowsError(ValueError):
    """A delivery holds two different rows for one key."""


def latest_per_key(df: DataFrame, keys: Iterable[str], order: Iterable[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` values.

    Implemented as a hash aggregate of ``max(struct(order..., rest...))``, which
    combines map-side, so a hot key never lands whole in one task. Ties on
    ``order`` resolve to the greatest remaining columns, which is deterministic;
    identical repeats collapse to one row.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def conflicting_keys(df: DataFrame, keys: Iterable[str], group: Iterable[str] = ()) -> DataFrame:
    """Keys that carry more than one distinct row (exact repeats are not conflicts).

    ``group`` adds columns that scope the check, e.g. the delivery date.
    """
    scope = [*group, *keys]
    distinct_rows = df.dropDuplicates()
    return distinct_rows.groupBy(*scope).count().where(F.col("count") > 1).drop("count")


def _and_all(conditions: Iterable[Column]) -> Column:
    result = None
    for c in conditions:
        result = c if result is None else (result & c)
    return result if result is not None else F.lit(True)


def upsert_all(target: DataFrame | None, source: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Replace matched rows, insert new ones, keep the rest.

    With no target yet the source becomes the table. The source must not hold
    two rows for one non-null key; callers check that with ``conflicting_keys``.
    """
    if target is None:
        return source
    keys = list(keys)
    kept = target.join(source.select(*keys).where(_not_null(keys)), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def _not_null(keys: list[str]) -> Column:
    return _and_all(F.col(k).isNotNull() for k in keys)


def insert_missing(target: DataFrame, source: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Insert only the source rows whose key is absent from the target."""
    keys = list(keys)
    fresh = source.join(target.select(*keys).where(_not_null(keys)), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def upsert_columns(target: DataFrame, source: DataFrame, keys: Iterable[str],
                   update: Iterable[str], stamp: Column,
                   created: str = "created_date", updated: str = "updated_date") -> DataFrame:
    """Merge where a match updates only some columns and stamps ``updated``.

    An unmatched source row is inserted with ``created`` = stamp and ``updated``
    null. Unmatched target rows stay as they are. This is a full outer join on
    the key with presence flags and one ``when`` per column.
    """
    keys = list(keys)
    update = set(update)
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    joined = t.join(s, keys, "full_outer")
    in_t, in_s = F.col("t._in_t").isNotNull(), F.col("s._in_s").isNotNull()
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c == created:
            cols.append(F.when(in_t, F.col(f"t.{c}")).otherwise(stamp.cast(target.schema[c].dataType)).alias(c))
        elif c == updated:
            cols.append(
                F.when(in_t & in_s, stamp.cast(target.schema[c].dataType))
                .when(in_t, F.col(f"t.{c}"))
                .otherwise(F.lit(None).cast(target.schema[c].dataType)).alias(c)
            )
        elif c in update:
            cols.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return joined.select(*cols)


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where the condition is true; every expression sees the old row.

    A null condition leaves the row unchanged.
    """
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({
        c: F.when(hit, expr.cast(df.schema[c].dataType)).otherwise(F.col(c))
        for c, expr in assignments.items()
    })


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where the condition is true; a null condition keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))
