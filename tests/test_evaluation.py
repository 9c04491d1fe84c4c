"""The settings search and the yearly backtest equal separate runs of collaborative filtering."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from ratecraft.operators import neighbours, settings, similarity
from ratecraft.operators.numbering import numbered
from ratecraft.plans.cf import training_cells
from ratecraft.sources.ratings import rating_lines, valid_lines
from tests.conftest import data_dir


def _rmse(scores):
    return scores.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0]


def test_a_search_over_one_setting(spark):
    train = training_cells(spark, data_dir("sf0.001"))
    snapshot = neighbours.cf_snapshot(train, similarity.similarity_edges(train, 5, 0.0))
    requests = valid_lines(rating_lines(spark, data_dir("sf0.001"))).where("split = 'val'")
    row = settings.settings_errors(requests, snapshot, (5,), (0.0,), (3,)).first()
    assert row.rmse == pytest.approx(_rmse(neighbours.score_requests(requests, train, snapshot.edges, 3)), abs=1e-9)


@pytest.mark.parametrize("values", [[], [5], [3, 1, 2] * 40])
def test_numbers_are_consecutive_and_ordered(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v int").repartition(7)
    found = sorted((r.place, r.v) for r in numbered(rows, ["v"], "place").collect())
    assert found == list(enumerate(sorted(values), start=1))
