"""Keep a table's own columns apart from those that an operator works with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a missing id.
NO_ID = -(1 << 63)


def wrap(docs: DataFrame, id: str, text: str, **more: Column) -> DataFrame:
    """Columns id (long, NO_ID if null), text, `more`, and the other columns as struct `rest`."""
    rest = [docs[c] for c in docs.columns if c not in (id, text)]
    return docs.select(
        F.coalesce(docs[id].cast("long"), F.lit(NO_ID)).alias("id"),
        docs[text].cast("string").alias("text"),
        (F.struct(*rest) if rest else F.struct(F.lit(0).alias("none"))).alias("rest"),
        *(column.alias(name) for name, column in more.items()),
    )


def unwrap(wrapped: DataFrame, docs: DataFrame, id: str, text: str, *more: str) -> DataFrame:
    """The columns of `docs` again, and the `more` ones; one of the same name replaces a column."""
    own = {
        id: F.when(F.col("id") != NO_ID, F.col("id")).cast(docs.schema[id].dataType),
        text: F.col("text"),
    }
    return wrapped.select(
        *(own.get(c, F.col("rest").getField(c)).alias(c) for c in docs.columns if c not in more),
        *(F.col(c) for c in more),
    )
