"""Per-user, per-business and global summaries of rating lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.similarity import line_weight


def mean_rating_by(lines: DataFrame, key: str) -> DataFrame:
    """``key, n_ratings, mean_rating`` over every line, copies counting."""
    w = line_weight(lines)
    return lines.groupBy(key).agg(
        F.sum(w).alias("n_ratings"),
        (F.sum(F.col("rating").cast("long") * w) / F.sum(w)).alias("mean_rating"),
    )


def item_mean_rating(lines: DataFrame) -> DataFrame:
    return mean_rating_by(lines, "business_id")


def user_mean_rating(lines: DataFrame) -> DataFrame:
    return mean_rating_by(lines, "user_id")


def global_mean_rating(lines: DataFrame) -> DataFrame:
    """One row: ``global_mean`` over every line (null when there is none)."""
    w = line_weight(lines)
    return lines.agg((F.sum(F.col("rating").cast("long") * w) / F.sum(w)).alias("global_mean"))


def user_rating_history(lines: DataFrame) -> DataFrame:
    """One row per user: ``n_ratings`` and ``history``, ordered by business then rating.

    The list form is the output format of this report; scoring works on the
    long table and never gathers a user's lines into one row.
    """
    if "cnt" in lines.columns:
        lines = lines.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("cnt").cast("int")))).drop("cnt")
    return lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sort_array(F.collect_list(F.struct("business_id", "rating"))).alias("history"),
    )
