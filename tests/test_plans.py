"""Physical plan checks: pushdown, pruning, no Python in the hot path, bounded top-k."""

from __future__ import annotations

from ratecraft.plans import cf, features
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cf_scoring_stays_in_the_jvm(spark):
    text = plan_text(cf.item_cf_validation_scores(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text


def test_scans_read_only_needed_columns(spark):
    text = plan_text(cf.item_mean_rating(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<user_id:string,business_id:string,stars:string>" in text
    assert "IsNotNull(business_id)" in text


def test_top_k_uses_a_group_limit(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(cf.top_k_neighbours(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


def test_feature_defaults_are_broadcast_one_row(spark):
    text = plan_text(features.feature_vectors(spark, data_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" in text or "BroadcastExchange" in text
    assert "BatchEvalPython" not in text
