"""Latent factors beat the mean, fall back as documented and can be loaded again."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from ratecraft.models.factors import FactorModel, fit_factors
from ratecraft.plans.factors import latent_factor_scores, score_with_factors
from ratecraft.sources.ratings import train_lines, val_lines
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_factors_beat_the_training_mean(spark, scratch, folder):
    path = os.path.join(scratch, "model")
    scores = latent_factor_scores(spark, data_dir(folder), path).cache()
    requests, train = val_lines(spark, data_dir(folder)), train_lines(spark, data_dir(folder))
    assert scores.count() == requests.count()
    assert scores.where("prediction is null or isnan(prediction)").count() == 0
    mean = train.agg(F.avg("rating")).first()[0]
    errors = [F.sqrt(F.avg((p - F.col("rating")) ** 2)) for p in (F.col("prediction"), F.lit(mean))]
    by_factors, by_mean = scores.where("source = 'factors'").agg(*errors).first()
    assert by_factors < by_mean
    per_key = scores.groupBy("user_id", "business_id").agg(F.count_distinct("prediction").alias("n"))
    assert per_key.where("n > 1").count() == 0
    again = score_with_factors(requests, train, FactorModel.load(spark, path))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, scores.collect()))


def test_fallbacks_by_hand(spark, scratch):
    train = spark.createDataFrame([("u", "a", 4), ("u", "a", 4), ("u", "b", 1), ("v", "b", 2)], "user_id string, business_id string, rating int")
    requests = [("u", "new", 5), ("new", "b", 5), ("new", "new", 5), ("v", "a", 5)]
    model = fit_factors(train, os.path.join(scratch, "m"))
    found = score_with_factors(spark.createDataFrame(requests, train.schema), train, model)
    found = {(r.user_id, r.business_id): (r.source, r.prediction) for r in found.collect()}
    assert found["u", "new"] == ("user_mean", 3.0)
    assert found["new", "b"] == ("item_mean", 1.5)
    assert found["new", "new"] == ("global_mean", 2.75)
    assert found["v", "a"][0] == "factors" and math.isfinite(found["v", "a"][1])


def test_no_training_lines_leave_no_prediction(spark, scratch):
    nothing = spark.createDataFrame([], "user_id string, business_id string, rating int")
    requests = spark.createDataFrame([("u", "a", 3)], nothing.schema)
    row = score_with_factors(requests, nothing, fit_factors(nothing, os.path.join(scratch, "m"))).first()
    assert row.source == "global_mean" and row.prediction is None
