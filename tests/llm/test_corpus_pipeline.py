"""The corpus pipeline on the smallest tables: every stage takes effect on what the one before kept."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_follow_each_other(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        kept.append(docs.count())
        assert docs.columns == columns or stage is corpus_pipeline.STAGES[-1][1]
    assert kept[0] > kept[2] > 0 and sorted(kept, reverse=True) == kept and kept[3] == kept[4] == kept[5]
    assert corpus_pipeline.run(spark, folder).count() == kept[-1]
