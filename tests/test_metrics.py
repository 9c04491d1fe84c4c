"""Rounding, blending and error metrics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ratecraft.functions.metrics import rmse, round_half_even


def test_round_half_even_matches_numeric_rounding(spark):
    df = spark.createDataFrame([(3.125,), (2.675,), (1.005,), (0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"))).collect()]
    assert got == [3.12, 2.68, 1.0, 0.12]


def test_rmse(spark):
    df = spark.createDataFrame([(3.0, 3), (4.0, 2)], "p double, y int")
    assert df.select(rmse(F.col("p"), F.col("y"))).first()[0] == pytest.approx(math.sqrt(2))
