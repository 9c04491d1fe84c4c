"""Running per-key summaries kept current as training lines stream in.

Means are running counts and sums per key (see :mod:`ratecraft.streaming.sums`):
each micro-batch adds its own, and at the end of a run the table is compacted to
one row per key.  Daily counts are kept per batch and add up to the table
however late a line arrives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.ratings import utc_day
from ratecraft.plans.cf import ITEM_MEAN_RATING_SQL, USER_MEAN_RATING_SQL
from ratecraft.plans.sql_common import RATING_CTES
from ratecraft.session import run_dir
from ratecraft.sources.ratings import TRAIN, valid_lines
from ratecraft.streaming.common import batch_sink, run_to_end, write_batch
from ratecraft.streaming.ingest import rating_stream
from ratecraft.streaming.sums import RunningSums, SumTable

_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("n", T.LongType()),
        T.StructField("stars", T.LongType()),
    ]
)


def _train_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_lines(rating_stream(spark, data_dir, exports=(TRAIN,)))


def running_means(spark: SparkSession, data_dir: str, key: str, output_dir: str | None = None) -> DataFrame:
    """Keep count and mean rating per ``key`` current; return the current table."""
    output_dir = output_dir or run_dir(spark, f"running_means_{key}")
    means = RunningSums(spark, os.path.join(output_dir, "means"), {key: SumTable((key,), ("n", "stars"))})

    def add(batch: DataFrame, batch_id: int) -> None:
        means.add(batch_id, lambda _: {key: batch.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))})

    run_to_end(batch_sink(_train_stream(spark, data_dir), os.path.join(output_dir, "_checkpoint"), add))
    means.compact()
    return means.current(key).select(key, F.col("n").alias("n_ratings"), (F.col("stars") / F.col("n")).alias("mean_rating"))


def stream_item_means(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Running line count and mean rating per business."""
    return running_means(spark, data_dir, "business_id", output_dir)


def stream_user_means(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Running line count and mean rating per user."""
    return running_means(spark, data_dir, "user_id", output_dir)


def stream_daily_business_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lines and mean rating per business and UTC review day, late lines included."""
    output_dir = output_dir or run_dir(spark, "daily_business_counts")
    root = os.path.join(output_dir, "batch_counts")

    def count(batch: DataFrame, batch_id: int) -> None:
        days = batch.groupBy("business_id", utc_day(F.col("date")).alias("day"))
        write_batch(days.agg(F.count(F.lit(1)).alias("n"), F.sum("rating").cast("long").alias("stars")), root, batch_id)

    lines = _train_stream(spark, data_dir).where(F.col("date").isNotNull())
    run_to_end(batch_sink(lines, os.path.join(output_dir, "_checkpoint"), count))
    totals = spark.read.schema(_DAILY_SCHEMA).parquet(root).groupBy("business_id", "day")
    return totals.agg(F.sum("n").alias("n"), (F.sum("stars") / F.sum("n")).alias("mean_rating"))


# Reference results: each stream ends where its batch summary is.
STREAM_ITEM_MEANS_SQL = ITEM_MEAN_RATING_SQL
STREAM_USER_MEANS_SQL = USER_MEAN_RATING_SQL
STREAM_DAILY_BUSINESS_COUNTS_SQL = f"""WITH {RATING_CTES}
SELECT business_id, CAST(timezone('UTC', date) AS DATE) AS day, count(*) AS n, avg(rating) AS mean_rating
FROM train WHERE date IS NOT NULL GROUP BY business_id, day"""
