"""Predictions from latent factors of users and businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.models.factors import FactorModel, FactorSettings, factor_estimates, fit_factors
from ratecraft.operators.aggregates import item_mean_rating, user_mean_rating
from ratecraft.operators.neighbours import GLOBAL_MEAN, ITEM_MEAN, USER_MEAN, request_keys
from ratecraft.session import run_dir
from ratecraft.sources.ratings import train_lines, val_lines

FACTORS = "factors"


def score_with_factors(requests: DataFrame, train: DataFrame, model: FactorModel) -> DataFrame:
    """Prediction and source of every request line; a missing user or business falls back to means of ``train``."""
    users = user_mean_rating(train).select("user_id", F.col("mean_rating").alias("_user_mean"))
    businesses = item_mean_rating(train).select("business_id", F.col("mean_rating").alias("_item_mean"))
    keys = request_keys(requests)
    scored = (
        keys.join(factor_estimates(keys, model), ["user_id", "business_id"], "left")
        .join(users, "user_id", "left")
        .join(businesses, "business_id", "left")
        .crossJoin(F.broadcast(model.mean.select("global_mean")))
    )
    choices = [(FACTORS, "estimate"), (USER_MEAN, "_user_mean"), (ITEM_MEAN, "_item_mean")]
    source = F.coalesce(*(F.when(F.col(column).isNotNull(), F.lit(name)) for name, column in choices), F.lit(GLOBAL_MEAN))
    prediction = F.coalesce(*(F.col(column) for _, column in choices), F.col("global_mean"))
    scored = scored.select("user_id", "business_id", prediction.alias("prediction"), source.alias("source"))
    return requests.select("user_id", "business_id", "rating").join(scored, ["user_id", "business_id"])


def latent_factor_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    rank: int = FactorSettings.rank,
    iterations: int = FactorSettings.iterations,
    reg: float = FactorSettings.reg,
    seed: int = FactorSettings.seed,
) -> DataFrame:
    """Learn factors from the training lines, save them, and predict every validation line.

    The factors go to ``model_dir`` (default: a new run folder), from where
    :class:`FactorModel` loads them for later requests.
    """
    train = train_lines(spark, data_dir)
    settings = FactorSettings(rank, iterations, reg, seed)
    model = fit_factors(train, model_dir or run_dir(spark, "factor-model"), settings)
    return score_with_factors(val_lines(spark, data_dir), train, model)
