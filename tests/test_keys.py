"""Surrogate keys match a global row_number, whatever the partitioning."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickstar.operators.keys import with_surrogate_key


PATHS = [False, True]


@pytest.mark.parametrize("single_task", PATHS)
@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_keys_equal_row_number(spark, partitions, single_task):
    rng = random.Random(partitions)
    rows = [
        (rng.choice([None, *range(50)]), rng.choice([None, "a", "B", "b", "", "é"]), Decimal(rng.randint(0, 500)) / 100)
        for _ in range(3000)
    ]
    df = spark.createDataFrame(rows, "k bigint, s string, p decimal(10,2)").distinct().repartition(partitions)
    keyed = with_surrogate_key(df, ["k", "s", "p"], "key", single_task=single_task)
    w = Window.orderBy(F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first(), F.col("p").asc_nulls_first())
    expected = df.withColumn("key", F.row_number().over(w))
    got = {(r.k, r.s, r.p): r.key for r in keyed.collect()}
    want = {(r.k, r.s, r.p): r.key for r in expected.collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, len(want) + 1))


@pytest.mark.parametrize("single_task", PATHS)
def test_identical_rows_take_consecutive_keys(spark, single_task):
    df = spark.createDataFrame([(2,), (1,), (2,), (2,), (0,)], "v int").repartition(4)
    keyed = with_surrogate_key(df, ["v"], "key", single_task=single_task)
    keyed = sorted((r.key, r.v) for r in keyed.collect())
    assert keyed == [(1, 0), (2, 1), (3, 2), (4, 2), (5, 2)]


@pytest.mark.parametrize("single_task", PATHS)
def test_empty_input(spark, single_task):
    df = spark.createDataFrame([], "v int")
    assert with_surrogate_key(df, ["v"], "key", single_task=single_task).count() == 0
