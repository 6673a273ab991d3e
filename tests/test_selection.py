"""Tiles by selection against Spark's single-task NTILE, on small rows with ties and NULLs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators import selection
from ledgerlens.operators.selection import By, with_tiles


def _rows(spark, n, seed=1):
    rnd = random.Random(seed)
    # Half the values are one number or NULL.
    value = lambda: rnd.choice([None, 7, 7, rnd.randint(-10**6, 10**6), rnd.randint(0, 3)])
    rows = [(k, value(), rnd.choice([None, 0.5, rnd.random()])) for k in rnd.sample(range(10 * n + 1), n)]
    return spark.createDataFrame(rows, "id long, value int, score double").withColumn(
        "money", F.col("value").cast("decimal(18,2)") / 4).repartition(5)


def _check(df, k, like=None):
    money = F.col("money").cast("decimal(18,2)")
    df = df.withColumn("money", money)
    got = with_tiles(df, k, {"up": [By("money"), By("id")], "down": [By("score", descending=True), By("id")]}, like)
    want = df.withColumn("up", F.ntile(k).over(Window.orderBy(F.col("money").asc_nulls_first(), "id"))).withColumn(
        "down", F.ntile(k).over(Window.orderBy(F.col("score").desc_nulls_last(), "id")))
    assert sorted(got.select("id", "up", "down").collect()) == sorted(want.select("id", "up", "down").collect())


@pytest.mark.parametrize("n", (0, 1, 2, 10, 3001))
def test_equals_ntile(spark, n):
    _check(_rows(spark, n), 3)


def test_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(selection, "SAMPLED", 256)
    monkeypatch.setattr(selection, "READ", 100)
    _check(_rows(spark, 20_000), 5)


def test_missed_brackets_are_corrected(spark, monkeypatch):
    monkeypatch.setattr(selection, "SAMPLED", 256)
    monkeypatch.setattr(selection, "READ", 300)
    monkeypatch.setattr(selection, "DEVIATIONS", 0.2)
    _check(_rows(spark, 10_000, seed=3), 3)


def test_sample_from_other_rows(spark):
    # Half of the rows, and then none at all.
    df = _rows(spark, 3000)
    like = df.withColumn("money", F.col("money").cast("decimal(18,2)"))
    _check(df, 3, like.where("id % 2 = 0"))
    _check(df, 3, like.limit(0))


@pytest.mark.parametrize("read", (3, 1000))
def test_rows_that_no_order_tells_apart(spark, monkeypatch, read):
    monkeypatch.setattr(selection, "READ", read)
    df = spark.createDataFrame([(1,)] * 7 + [(2,), (0,)], "id long")
    assert sorted((r.id, r.tile) for r in with_tiles(df, 3, {"tile": [By("id")]}).collect()) == [
        (0, 1), (1, 1), (1, 1), (1, 2), (1, 2), (1, 2), (1, 3), (1, 3), (2, 3)]
