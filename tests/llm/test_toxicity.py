"""Toxicity scores on held-out rows, and on odd tables."""

from __future__ import annotations

import math

import pytest

from ratecraft.llm.toxicity import (
    DISCOUNT,
    drop_toxic,
    expression_likelihoods,
    fit_toxicity,
    text_scores,
    toxicity_column,
    toxicity_scores,
)
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity_scores(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    right = [sum(r.toxic == t and r.predicted == t for r in rows) / sum(r.toxic == t for r in rows) for t in (0, 1)]
    assert right[0] > 0.99 and right[1] > 0.8


def test_odd_rows(spark):
    # The insults are made up for the test.
    rows = [(i, "calm words about rivers and hills " * 3 + ("you grumblefink" if i % 4 == 0 else "")) for i in range(400)]
    documents = spark.createDataFrame(rows + [(900, None), (901, ""), (None, "calm"), (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(900, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    model = fit_toxicity(documents, labels)
    assert fit_toxicity(documents, labels) == model
    scores = documents.select("doc_id", toxicity_column(model)("text").alias("s")).collect()
    assert len(scores) == 404 and all(0 <= r.s <= 1 for r in scores)
    kept = drop_toxic(documents.selectExpr("*", "'x' ratio"), model)
    assert kept.columns == ["doc_id", "text", "ratio"] and kept.count() == 304
    empty = fit_toxicity(documents, labels.limit(0))
    assert {r.s for r in documents.select(toxicity_column(empty)("text").alias("s")).collect()} == {0.5}
    assert drop_toxic(documents.limit(0), model).count() == 0


def test_likelihoods_equal_plain_counts(spark):
    # The insults are made up for the test.
    toxic = [f"calm river {i} Grumblefink{'ish' * (i % 2)}" for i in range(30)]
    ordinary = [f"calm river {i} mountains" for i in range(60)]
    unlabelled = ["grumblefinks everywhere", "\tungrumblefink\n", None, ""]
    labelled = spark.createDataFrame([(t, 1) for t in toxic] + [(t, 0) for t in ordinary], "text string, toxic long")
    corpus = spark.createDataFrame([(t,) for t in toxic + ordinary + unlabelled], "text string")
    got = {r.part: (r.in_toxic, r.in_ordinary) for r in expression_likelihoods(labelled, corpus).collect()}

    words = lambda text: {f" {word} " for word in (text or "").lower().split()}
    parts = lambda text: {word[i : i + 5] for word in words(text) for i in range(len(word) - 4)}
    vocabulary = set().union(*map(words, toxic + ordinary + unlabelled))
    counts = {part: [sum(part in parts(t) for t in texts) for texts in (toxic, ordinary)] for part in set().union(*map(parts, toxic + ordinary))}
    told = [part for part in counts if part in "  grumblefink  grumblefinkish " or part in " mountains "]
    assert set(got) == set(told) and " calm" not in got
    holding = {part: sum(part in word for word in vocabulary) for part in told}
    weight = DISCOUNT * len(counts) / sum(map(sum, counts.values()))
    mass = sum(sum(counts[part]) / 90 for part in told) / sum(holding.values())
    for part in told:
        want = [math.log(max(n - DISCOUNT, 0) / size + weight * mass * holding[part]) for n, size in zip(counts[part], (30, 60))]
        assert got[part] == pytest.approx(want)


def test_very_long_texts(spark):
    # The insult is made up for the test.
    rows = [(i, "calm words about rivers " * 3 + "grumblefink" * (i % 4 == 0)) for i in range(200)]
    documents = spark.createDataFrame(rows + [(1000, "x" * 2_000_000), (1001, "calm words " * 200_000)], "doc_id long, text string")
    model = fit_toxicity(documents, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int"))
    assert max(text_scores(model, ["x" * 2_000_000, "calm words " * 200_000])) < 0.7
