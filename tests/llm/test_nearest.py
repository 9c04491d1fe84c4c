"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ratecraft.llm.nearest import nearest_embeddings, nearest_vectors
from tests.conftest import data_dir


def brute_force(ids, matrix, queries, k=20):
    scores = matrix @ matrix.T
    found = {}
    for q in queries:
        order = sorted((-scores[q, j], ids[j]) for j in range(len(ids)) if j != q)
        found[ids[q]] = [i for _, i in order[:k]]
    return found


def test_recall_on_all_embeddings(spark):
    folder = data_dir("sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
    ids, matrix = [r.vec_id for r in rows], np.array([r.embedding for r in rows], dtype=np.float64)
    want = brute_force(ids, matrix, [i for i, v in enumerate(ids) if v % 20 == 0])
    got = nearest_embeddings(spark, folder).orderBy("query_id", "rank").collect()
    assert len(got) == 20 * len(want)
    place = {v: i for i, v in enumerate(ids)}
    assert all(abs(r.score - matrix[place[r.query_id]] @ matrix[place[r.vec_id]]) < 1e-12 for r in got)
    assert sum(r.vec_id in want[r.query_id] for r in got) / len(got) >= 0.9


def test_copies_odd_vectors_and_few_rows(spark):
    rows = [(i, [1.0, 0.0]) for i in range(30)] + [(40, [0.5, 0.1]), (41, [3.0, 4.0]), (42, None), (43, [0.0, 0.0])]
    rows += [(44, [float("nan"), 1.0]), (45, [None, 1.0]), (46, [float("inf"), 1.0]), (47, [1.0]), (60, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    found = nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=20).orderBy("query_id", "rank").collect()
    answers = {q: [r.vec_id for r in found if r.query_id == q] for q in {r.query_id for r in found}}
    assert answers == {
        0: [41, *range(1, 20)],
        20: [41, *range(19)],
        40: [41, *range(19)],
        60: [41, *range(19)],
    }
    assert nearest_vectors(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_ties_between_different_vectors_go_to_smaller_ids(spark):
    matrix = np.random.default_rng(2).integers(0, 2, (400, 9)).astype(float)
    matrix[matrix.sum(axis=1) == 0, 0] = 1
    ids = [int(i) for i in np.random.default_rng(3).permutation(400)]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, matrix)], "vec_id long, embedding array<float>")
    found = nearest_vectors(vectors, F.col("vec_id") % 20 == 0, searched_share=1.0, part_rows=50).orderBy("query_id", "rank").collect()
    want = brute_force(ids, matrix, [at for at, i in enumerate(ids) if i % 20 == 0])
    assert {q: [r.vec_id for r in found if r.query_id == q] for q in want} == want
