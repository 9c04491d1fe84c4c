"""Collaborative filtering on a small hand-worked rating matrix.

Businesses T, A, B, C, D, E; users u1-u5.  With three co-ratings required,
the similarities to T are A 1.0, B 0.866025, D 0.654654, C -1.0 (dropped)
and E 0 (constant over the co-raters; dropped).
"""

from __future__ import annotations

import pytest

from ratecraft.operators import neighbours, similarity

MATRIX = {
    "u1": {"T": 5, "A": 5, "B": 4, "C": 1, "D": 5, "E": 3},
    "u2": {"T": 3, "A": 3, "B": 4, "C": 3, "D": 2, "E": 3},
    "u3": {"T": 1, "A": 1, "B": 1, "C": 5, "D": 3, "E": 3},
    "u4": {"A": 4, "B": 2, "D": 1},
    "u5": {"C": 2, "E": 5},
}


def lines_of(spark, rows):
    return spark.createDataFrame(rows, "user_id string, business_id string, rating int")


def train_rows(extra=()):
    rows = [(u, b, r) for u, items in MATRIX.items() for b, r in items.items()]
    return rows + list(extra)


def score(spark, requests, min_co=3, top_k=2, extra=()):
    train = lines_of(spark, train_rows(extra))
    edges = similarity.similarity_edges(train, min_co_ratings=min_co)
    req = lines_of(spark, [(u, b, 0) for u, b in requests])
    return neighbours.score_requests(req, train, edges, top_k=top_k).collect()


def test_similarities_to_t(spark):
    train = lines_of(spark, train_rows())
    sims = {
        (r.business_a, r.business_b): r.sim for r in similarity.item_pair_pearson(train, min_co_ratings=3).collect()
    }
    assert sims[("A", "T")] == pytest.approx(1.0)
    assert sims[("B", "T")] == pytest.approx(0.866025, abs=1e-6)
    assert sims[("D", "T")] == pytest.approx(0.654654, abs=1e-6)
    assert sims[("C", "T")] == pytest.approx(-1.0)
    assert sims[("E", "T")] == 0.0
    kept = {(r.business_a, r.business_b) for r in similarity.similarity_edges(train, min_co_ratings=3).collect()}
    assert ("C", "T") not in kept and ("E", "T") not in kept and ("A", "T") in kept


def test_fallback_chain(spark):
    rows = {(r.user_id, r.business_id): r for r in score(spark, [("u4", "T"), ("u5", "T"), ("u5", "Z"), ("u9", "T"), ("u9", "Z")])}
    assert rows[("u4", "T")].prediction == pytest.approx((4 + 2 * 0.866025) / 1.866025, abs=1e-6)
    assert rows[("u4", "T")].source == "neighbours"
    assert rows[("u5", "T")].prediction == pytest.approx(3.25)
    assert rows[("u5", "T")].source == "user_item_mean"
    assert rows[("u5", "Z")].prediction == pytest.approx(3.5)
    assert rows[("u5", "Z")].source == "user_mean"
    assert rows[("u9", "T")].prediction == pytest.approx(3.0)
    assert rows[("u9", "T")].source == "item_mean"
    assert rows[("u9", "Z")].prediction == pytest.approx(69 / 23)
    assert rows[("u9", "Z")].source == "global_mean"


def test_support_threshold(spark):
    (row,) = score(spark, [("u4", "T")], min_co=4)
    assert row.prediction == pytest.approx((7 / 3 + 3) / 2, abs=1e-6)
    assert row.source == "user_item_mean"


def test_tie_at_the_cut_prefers_higher_rating(spark):
    a2 = [("u1", "A2", 5), ("u2", "A2", 3), ("u3", "A2", 1), ("u4", "A2", 2)]
    (row,) = score(spark, [("u4", "T")], top_k=1, extra=a2)
    assert row.prediction == pytest.approx(4.0)


def test_copied_training_line_fills_two_slots(spark):
    (row,) = score(spark, [("u4", "T")], extra=[("u4", "A", 2)])
    assert row.prediction == pytest.approx(3.0)


def test_repeated_request_gives_one_row_per_line(spark):
    rows = score(spark, [("u4", "T"), ("u4", "T")])
    assert len(rows) == 2 and rows[0].prediction == rows[1].prediction


def test_top_k_ranks_expand_copies(spark):
    train = lines_of(spark, train_rows([("u4", "A", 4)]))
    edges = similarity.similarity_edges(train, min_co_ratings=3)
    keys = lines_of(spark, [("u4", "T", 0)]).select("user_id", "business_id")
    cells = neighbours.top_k_cells(neighbours.candidate_cells(keys, neighbours.neighbour_cells(train), edges), 3)
    ranked = sorted((r["rank"], r.neighbour_id, r.neighbour_rating) for r in neighbours.expand_ranks(cells).collect())
    assert ranked == [(1, "A", 4), (2, "A", 4), (3, "B", 2)]
