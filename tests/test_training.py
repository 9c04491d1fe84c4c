"""Collaborative filtering on id numbers: same scores, and no text ids in the tables that are dealt out."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratecraft.operators import neighbours, training
from ratecraft.plans import cf
from tests.conftest import data_dir

LINES = "user_id string, business_id string, rating int"


def test_numbers_follow_business_ids_and_name_rows_again(spark):
    lines = [("u2", "b", 4), ("u2", "a", 1), ("u1", "c", 5), ("u1", "c", 5), ("u1", "a", 2)]
    train = training.numbered_training(spark.createDataFrame(lines, LINES))
    assert [r.business_id for r in train.businesses.orderBy("number").collect()] == ["a", "b", "c"]
    assert train.users.select("number").distinct().count() == 2
    named = train.named(train.cells).collect()
    assert sorted(tuple(r) for r in named) == [("u1", "a", 2, 1), ("u1", "c", 5, 2), ("u2", "a", 1, 1), ("u2", "b", 4, 1)]


def test_numbered_scores_equal_those_by_id(spark):
    """Requests of every kind: with neighbours, repeated, and with a user or business that has no training line."""
    lines = [(f"u{u}", b, (u * k) % 5 + 1) for u in range(6) for k, b in enumerate("abcd", 1) if (u + k) % 4]
    lines = spark.createDataFrame(lines, LINES)
    asked = [("u0", "d", 3), ("u1", "c", 2), ("u1", "c", 2), ("u1", "new", 1), ("nobody", "a", 4), ("nobody", "new", 5), ("noone", "new", 5)]
    asked = spark.createDataFrame(asked, LINES)
    want = neighbours.score_requests(asked, lines, cf.kept_edges(lines, 2, -1.0))
    train = training.numbered_training(lines)
    snapshot = neighbours.cf_snapshot(train.cells, cf.kept_edges(train.cells, 2, -1.0))
    columns = ["user_id", "business_id", "rating"]
    got = training.score_lines(asked, train, snapshot, columns)
    rows = [sorted(tuple(r) for r in s.select(*columns, F.round("prediction", 9), "source").collect()) for s in (got, want)]
    assert rows[0] == rows[1] and len(rows[0]) == 7
    assert {r[-1] for r in rows[0]} == set(neighbours.SOURCES) - {neighbours.USER_ITEM_MEAN}


def test_scoring_deals_out_numbers(spark):
    """No exchange of the scores carries an id text."""
    folder = data_dir("sf0.001")
    train = cf.numbered_training(spark, folder)
    scores = cf.line_scores(spark, folder, train, ("rating",))
    assert {kind for _, kind in train.cells.dtypes} == {"bigint", "int"}
    assert [name for name, kind in scores.dtypes if kind == "string"] == ["source"]
