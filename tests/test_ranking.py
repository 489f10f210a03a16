"""Ranks from many tasks equal those of one window."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.operators.ranking import with_rank


@pytest.mark.parametrize("by", [[], ["season"], ["season", "day"]])
def test_ranks_equal_a_plain_window(spark, by):
    r = random.Random(6)
    rows = [(r.choice([2000, 2000, 2000, 2001, None]), r.choice("ab"), r.choice([None, 0.0, -0.0, *range(30)]), r.randint(0, 3)) for _ in range(3000)]
    table = spark.createDataFrame([(s, d, None if p is None else float(p), w) for s, d, p, w in rows], "season int, day string, points double, wins int")
    order = [F.col(c).desc_nulls_last() for c in ("points", "wins")]
    expected = table.withColumn("rank", F.rank().over(Window.partitionBy(*by).orderBy(*order)))
    got = with_rank(table, ["points", "wins"], by)
    assert got.columns == expected.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))


def test_no_rows_have_no_ranks(spark):
    assert with_rank(spark.createDataFrame([], "points double"), ["points"]).collect() == []
