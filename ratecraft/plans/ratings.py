"""Jobs over the rating exports: typed load, quarantine, copies and summaries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.functions.ratings import utc_month
from ratecraft.operators.features import active_ids
from ratecraft.plans.sql_common import RATING_CTES
from ratecraft.session import run_dir
from ratecraft.sources.ratings import invalid_lines, rating_lines, train_lines, valid_lines, with_rating

_RAW_CTES = """
raw AS (
  SELECT 'train' AS split, * FROM train_ratings UNION ALL SELECT 'val' AS split, * FROM val_ratings
),
parsed AS (
  SELECT *, CAST(NULLIF(regexp_extract(stars, '^\\s*([1-5])', 1), '') AS INTEGER) AS rating FROM raw
)
"""


def write_rating_tables(spark: SparkSession, data_dir: str, output_dir: str) -> tuple[str, str]:
    """Write the typed ratings (by split) and the quarantine; return both paths."""
    lines = rating_lines(spark, data_dir)
    ratings_path = os.path.join(output_dir, "ratings")
    quarantine_path = os.path.join(output_dir, "quarantine")
    valid_lines(lines).select("split", "user_id", "business_id", "rating", "date").write.mode(
        "errorifexists"
    ).partitionBy("split").parquet(ratings_path)
    invalid_lines(lines).select("split", "user_id", "business_id", "stars", "date", "reason").write.mode(
        "errorifexists"
    ).partitionBy("split").parquet(quarantine_path)
    return ratings_path, quarantine_path


def load_ratings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate both exports, write typed ratings and the quarantine, return the ratings."""
    ratings_path, _ = write_rating_tables(spark, data_dir, output_dir or run_dir(spark, "load_ratings"))
    return spark.read.parquet(ratings_path).select("split", "user_id", "business_id", "rating", "date")


LOAD_RATINGS_SQL = f"""WITH {RATING_CTES}
SELECT split, user_id, business_id, rating, date FROM lines"""


def rating_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its parsed integer rating or null."""
    return with_rating(rating_lines(spark, data_dir)).select("split", "user_id", "business_id", "stars", "rating")


RATING_TEXT_PARSE_SQL = f"""WITH {_RAW_CTES}
SELECT split, user_id, business_id, stars, rating FROM parsed"""


def rating_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unusable line with the first reason it fails."""
    return invalid_lines(rating_lines(spark, data_dir)).select(
        "split", "user_id", "business_id", "stars", "date", "reason"
    )


RATING_QUARANTINE_SQL = f"""WITH {_RAW_CTES},
r AS (
  SELECT *, CASE WHEN user_id = 'user_id' AND business_id = 'business_id' THEN 'header'
                 WHEN business_id IS NULL OR user_id IS NULL THEN 'missing_id'
                 WHEN rating IS NULL THEN 'bad_stars' END AS reason
  FROM parsed
)
SELECT split, user_id, business_id, stars, date, reason FROM r WHERE reason IS NOT NULL"""


def ratings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct valid line with its number of copies."""
    valid = valid_lines(rating_lines(spark, data_dir))
    return valid.groupBy("split", "user_id", "business_id", "stars", "date").agg(
        F.first("rating").alias("rating"), F.count(F.lit(1)).alias("copies")
    )


RATINGS_DEDUP_SQL = f"""WITH {RATING_CTES}
SELECT split, user_id, business_id, stars, date, any_value(rating) AS rating, count(*) AS copies
FROM lines GROUP BY split, user_id, business_id, stars, date"""


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_lines(rating_lines(spark, data_dir))


def active_business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses on any valid line, with the exports they appear in."""
    return active_ids(_valid(spark, data_dir), "business_id")


ACTIVE_BUSINESS_IDS_SQL = f"""WITH {RATING_CTES}
SELECT business_id, bool_or(split = 'train') AS in_train, bool_or(split = 'val') AS in_val
FROM lines GROUP BY business_id"""


def active_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users on any valid line, with the exports they appear in."""
    return active_ids(_valid(spark, data_dir), "user_id")


ACTIVE_USER_IDS_SQL = f"""WITH {RATING_CTES}
SELECT user_id, bool_or(split = 'train') AS in_train, bool_or(split = 'val') AS in_val
FROM lines GROUP BY user_id"""


def train_val_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating keys with valid lines in both exports: a leak between the splits."""
    per_key = _valid(spark, data_dir).groupBy("user_id", "business_id").agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("long").alias("train_lines"),
        F.sum(F.when(F.col("split") == "val", 1).otherwise(0)).cast("long").alias("val_lines"),
        F.avg(F.when(F.col("split") == "train", F.col("rating").cast("double"))).alias("train_mean"),
        F.avg(F.when(F.col("split") == "val", F.col("rating").cast("double"))).alias("val_mean"),
    )
    return per_key.where((F.col("train_lines") > 0) & (F.col("val_lines") > 0))


TRAIN_VAL_OVERLAP_SQL = f"""WITH {RATING_CTES}
SELECT user_id, business_id,
       count(*) FILTER (WHERE split = 'train') AS train_lines, count(*) FILTER (WHERE split = 'val') AS val_lines,
       avg(rating) FILTER (WHERE split = 'train') AS train_mean, avg(rating) FILTER (WHERE split = 'val') AS val_mean
FROM lines GROUP BY user_id, business_id
HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'val') > 0"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per split and star value, with the share of the split."""
    counts = _valid(spark, data_dir).groupBy("split", "rating").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("split")))


RATING_DISTRIBUTION_SQL = f"""WITH {RATING_CTES}
SELECT split, rating, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM lines GROUP BY split, rating"""


def duplicate_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating keys on two or more valid lines of one export, and how the lines differ."""
    valid = _valid(spark, data_dir)
    per_line = valid.groupBy("split", "user_id", "business_id", "stars", "date").agg(
        F.count(F.lit(1)).alias("_n"), F.first("rating").alias("rating")
    )
    return (
        per_line.groupBy("split", "user_id", "business_id")
        .agg(
            F.sum("_n").alias("lines"),
            F.count(F.lit(1)).alias("distinct_lines"),
            F.count_distinct("rating").alias("distinct_ratings"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .where(F.col("lines") >= 2)
    )


DUPLICATE_RATING_REPORT_SQL = f"""WITH {RATING_CTES},
d AS (SELECT DISTINCT split, user_id, business_id, stars, date FROM lines)
SELECT l.split, l.user_id, l.business_id, count(*) AS lines,
       (SELECT count(*) FROM d WHERE d.split = l.split AND d.user_id = l.user_id AND d.business_id = l.business_id)
         AS distinct_lines,
       count(DISTINCT rating) AS distinct_ratings, min(date) AS first_date, max(date) AS last_date
FROM lines l GROUP BY l.split, l.user_id, l.business_id HAVING count(*) >= 2"""


def monthly_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, mean rating and distinct users per UTC month of review, per split."""
    valid = _valid(spark, data_dir).withColumn("month", utc_month(F.col("date")))
    return valid.groupBy("split", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.count_distinct("user_id").alias("n_users"),
    )


MONTHLY_RATING_TRENDS_SQL = f"""WITH {RATING_CTES}
SELECT split, CAST(date_trunc('month', timezone('UTC', date)) AS DATE) AS month, count(*) AS n,
       avg(rating) AS mean_rating, count(DISTINCT user_id) AS n_users
FROM lines GROUP BY split, month"""


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation lines whose user, business or both never occur in training."""
    train = train_lines(spark, data_dir)
    val = _valid(spark, data_dir).where(F.col("split") == "val")
    users = train.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    items = train.select("business_id").distinct().withColumn("_known_item", F.lit(True))
    flagged = val.join(users, "user_id", "left").join(items, "business_id", "left")
    new_user = F.col("_known_user").isNull()
    new_item = F.col("_known_item").isNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("val_lines"),
        F.count(F.when(new_user, 1)).alias("new_user"),
        F.count(F.when(new_item, 1)).alias("new_business"),
        F.count(F.when(new_user & new_item, 1)).alias("new_both"),
    )


COLD_START_COVERAGE_SQL = f"""WITH {RATING_CTES},
f AS (
  SELECT v.*, v.user_id NOT IN (SELECT user_id FROM train) AS nu,
         v.business_id NOT IN (SELECT business_id FROM train) AS nb
  FROM val v
)
SELECT count(*) AS val_lines, count(*) FILTER (WHERE nu) AS new_user, count(*) FILTER (WHERE nb) AS new_business,
       count(*) FILTER (WHERE nu AND nb) AS new_both FROM f"""


def business_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: lines, distinct raters, mean and sample spread, date range."""
    r = F.col("rating").cast("double")
    return train_lines(spark, data_dir).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg(r).alias("mean_rating"),
        F.when(F.count(F.lit(1)) > 1, F.stddev_samp(r)).alias("std_rating"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


BUSINESS_RATING_STATS_SQL = f"""WITH {RATING_CTES}
SELECT business_id, count(*) AS n_lines, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       CASE WHEN count(*) > 1 THEN stddev_samp(rating) END AS std_rating,
       min(date) AS first_date, max(date) AS last_date
FROM train GROUP BY business_id"""


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: lines, distinct businesses, mean rating, date range."""
    return train_lines(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("business_id").alias("n_businesses"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


USER_ACTIVITY_STATS_SQL = f"""WITH {RATING_CTES}
SELECT user_id, count(*) AS n_lines, count(DISTINCT business_id) AS n_businesses, avg(rating) AS mean_rating,
       min(date) AS first_date, max(date) AS last_date
FROM train GROUP BY user_id"""


BUSIEST_LIMIT = 20


def busiest_businesses(spark: SparkSession, data_dir: str, limit: int = BUSIEST_LIMIT) -> DataFrame:
    """The ``limit`` businesses with the most training lines and their share of all lines."""
    per_item = train_lines(spark, data_dir).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.avg(F.col("rating").cast("double")).alias("mean_rating")
    )
    total = per_item.agg(F.sum("n_lines").alias("_total"))
    top = per_item.orderBy(F.col("n_lines").desc(), F.col("business_id").asc()).limit(limit)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_lines").desc(), F.col("business_id").asc()))
    )
    return ranked.crossJoin(F.broadcast(total)).select(
        F.col("rank").cast("int").alias("rank"),
        "business_id",
        "n_lines",
        (F.col("n_lines") / F.col("_total")).alias("share"),
        "mean_rating",
    )


BUSIEST_BUSINESSES_SQL = f"""WITH {RATING_CTES},
p AS (SELECT business_id, count(*) AS n_lines, avg(rating) AS mean_rating FROM train GROUP BY business_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY n_lines DESC, business_id ASC) AS INTEGER) AS rank FROM p)
SELECT rank, business_id, n_lines, n_lines / (SELECT sum(n_lines) FROM p) AS share, mean_rating
FROM r WHERE rank <= 20"""
