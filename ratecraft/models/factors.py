"""Latent factors of users and businesses, learned from rating lines by alternating least squares.

The factors explain what is left of a rating after the mean of all lines.  A
saved model is a folder of tables: ``users`` and ``businesses`` (id, factors)
and, written last, ``mean`` with the settings.  Scoring joins them by id, so it
needs no id numbers and works on any requests.
"""

from __future__ import annotations

import os
from dataclasses import asdict, dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.aggregates import global_mean_rating
from ratecraft.operators.numbering import numbered
from ratecraft.session import work_dir


@dataclass(frozen=True)
class FactorSettings:
    """``rank`` factors per user and business; ``reg`` weighs against large ones, per rating line."""

    rank: int = 8
    iterations: int = 10
    reg: float = 0.15
    seed: int = 42


@dataclass
class FactorModel:
    users: DataFrame
    businesses: DataFrame
    mean: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        return cls(*(spark.read.parquet(os.path.join(path, part)) for part in ("users", "businesses", "mean")))


def fit_factors(lines: DataFrame, path: str, settings: FactorSettings = FactorSettings()) -> FactorModel:
    """Learns factors from all ``lines`` (user_id, business_id, rating) and saves them to ``path``.

    Ids are numbered by a sort over all tasks, since the learner takes integers
    only; copies of a line count as often as they occur.  Without lines, the
    model has no factors and a null mean.
    """
    spark = lines.sparkSession
    work_dir(spark)  # long runs cut their lineage in its checkpoint folder
    users = numbered(lines.select("user_id").distinct(), ["user_id"], "user_number")
    businesses = numbered(lines.select("business_id").distinct(), ["business_id"], "business_number")
    mean = global_mean_rating(lines)
    rated = lines.join(users, "user_id").join(businesses, "business_id").crossJoin(F.broadcast(mean))
    rated = rated.select(
        F.col("user_number").cast("int").alias("user"),
        F.col("business_number").cast("int").alias("item"),
        (F.col("rating") - F.col("global_mean")).cast("float").alias("rating"),
    )
    if lines.isEmpty():
        nothing = spark.createDataFrame([], "id int, features array<float>")
        of_users = of_businesses = nothing
    else:
        learner = ALS(rank=settings.rank, maxIter=settings.iterations, regParam=settings.reg, seed=settings.seed, checkpointInterval=5)
        learned = learner.fit(rated)
        of_users, of_businesses = learned.userFactors, learned.itemFactors
    for name, ids, number, factors in (
        ("users", users, "user_number", of_users),
        ("businesses", businesses, "business_number", of_businesses),
    ):
        named = ids.join(factors, F.col(number) == F.col("id")).select(ids.columns[0], F.col("features").alias("factors"))
        named.write.parquet(os.path.join(path, name))
    facts = [F.lit(value).alias(name) for name, value in asdict(settings).items()]
    mean.select("global_mean", *facts).write.parquet(os.path.join(path, "mean"))
    return FactorModel.load(spark, path)


def factor_estimates(keys: DataFrame, model: FactorModel) -> DataFrame:
    """``keys`` (user_id, business_id) whose user and business both have factors, with their ``estimate``."""
    users = model.users.withColumnRenamed("factors", "_user")
    businesses = model.businesses.withColumnRenamed("factors", "_business")
    products = F.zip_with("_user", "_business", lambda u, b: u.cast("double") * b.cast("double"))
    affinity = F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
    both = keys.join(users, "user_id").join(businesses, "business_id").crossJoin(F.broadcast(model.mean.select("global_mean")))
    return both.select("user_id", "business_id", (F.col("global_mean") + affinity).alias("estimate"))
