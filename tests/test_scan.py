"""Chunked scans equal a plain per-key window, whatever the chunking."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators.scan import neighbours, running_max


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(7)
    data = []
    for seq in range(600):
        key = 0 if rng.random() < 0.4 else rng.choice([1, 2, 3, None])  # key 0 is hot; null is its own key
        value = None if rng.random() < 0.05 else rng.randint(-50, 50)
        data.append((seq, key, rng.randint(0, 200), value))
    return spark.createDataFrame(data, "seq long, k long, t long, v long").repartition(5)


@pytest.mark.parametrize("width", [1, 7, 50, 1000])
def test_neighbours_equal_lag_and_lead(spark, rows, width):
    got = neighbours(rows, ["k"], ["t", "seq"], F.floor(F.col("t") / width), ["seq", "v"])
    w = Window.partitionBy("k").orderBy("t", "seq")
    want = rows.select(
        "seq",
        F.lag("seq").over(w).alias("prev_seq"), F.lag("v").over(w).alias("prev_v"),
        F.lead("seq").over(w).alias("next_seq"), F.lead("v").over(w).alias("next_v"),
        F.lag("seq").over(w).isNotNull().alias("has_prev"), F.lead("seq").over(w).isNotNull().alias("has_next"),
    )
    cols = ["seq", "prev_seq", "prev_v", "next_seq", "next_v", "has_prev", "has_next"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("width", [3, 64])
def test_running_max_equals_window_max(spark, rows, width, inclusive):
    got = running_max(rows, ["k"], ["seq"], F.floor(F.col("seq") / width), F.col("v"), "m", inclusive)
    frame = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    want = rows.select("seq", F.max("v").over(frame).alias("m"))
    assert sorted(got.select("seq", "m").collect()) == sorted(want.collect())


def test_running_max_without_keys(spark, rows):
    got = running_max(rows, [], ["seq"], F.floor(F.col("seq") / 37), F.col("t"), "m", inclusive=False)
    frame = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = rows.select("seq", F.max("t").over(frame).alias("m"))
    assert sorted(got.select("seq", "m").collect()) == sorted(want.collect())
