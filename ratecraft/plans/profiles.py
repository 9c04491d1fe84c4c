"""Jobs over the business and user profile exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.business import RESTAURANT, category_flag
from ratecraft.operators import features
from ratecraft.plans.sql_common import RATING_CTES
from ratecraft.session import run_dir
from ratecraft.sources import profiles
from ratecraft.sources.ratings import rating_lines, train_lines, valid_lines

_BUSINESS_COLUMNS = ("business_id", "name", "city", "stars", "review_count", "is_open", "categories", "attributes")
_USER_COLUMNS = (
    "user_id",
    "member_since",
    "review_count",
    "average_stars",
    "useful",
    "funny",
    "cool",
    "fans",
    "elite",
    "n_friends",
)


def load_business_profiles(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One typed row per business with attributes as a map; written, then returned."""
    path = os.path.join(output_dir or run_dir(spark, "business_profiles"), "business_profiles")
    rows = profiles.one_row_per_id(profiles.read_business_lines(spark, data_dir), "business_id")
    rows = rows.withColumn("attributes", profiles.exact_attributes(F.col("attributes")))
    rows.select(*_BUSINESS_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def load_user_profiles(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One typed row per user with its friend count; written, then returned."""
    path = os.path.join(output_dir or run_dir(spark, "user_profiles"), "user_profiles")
    rows = profiles.user_profiles(spark, data_dir).withColumn("n_friends", profiles.friend_count(F.col("friends")))
    rows.select(*_USER_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


LOAD_USER_PROFILES_SQL = """
SELECT DISTINCT user_id, member_since, review_count, average_stars, useful, funny, cool, fans, elite,
       CAST(coalesce(len(friends), 0) AS INTEGER) AS n_friends
FROM user_profiles"""


def profile_id_uniqueness_check(spark: SparkSession, data_dir: str, fail: bool = True) -> DataFrame:
    """Profile ids on two or more lines, with the number of different rows among them.

    With ``fail`` the plan raises when an id carries two different rows.
    """
    business = profiles.id_multiplicity(profiles.read_business_lines(spark, data_dir), "business_id")
    user = profiles.id_multiplicity(profiles.read_user_lines(spark, data_dir), "user_id")
    report = business.select(F.lit("business").alias("profile"), "*").unionByName(
        user.select(F.lit("user").alias("profile"), "*")
    )
    if fail:
        message = F.concat(F.col("profile"), F.lit(" id carries two different rows: "), F.col("id"))
        report = report.where(
            F.when(F.col("distinct_rows") <= 1, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
        )
    return report


PROFILE_ID_UNIQUENESS_CHECK_SQL = """
WITH bd AS (SELECT business_id AS id, count(*) AS lines, count(DISTINCT business_profiles) AS d
            FROM business_profiles GROUP BY business_id),
     ud AS (SELECT user_id AS id, count(*) AS lines, count(DISTINCT user_profiles) AS d
            FROM user_profiles GROUP BY user_id)
SELECT 'business' AS profile, id, lines, d AS distinct_rows FROM bd WHERE lines >= 2
UNION ALL SELECT 'user', id, lines, d FROM ud WHERE lines >= 2"""


def business_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-side model inputs of every business profile."""
    return features.business_profile_features(profiles.business_profiles(spark, data_dir))


BUSINESS_FEATURES_SQL_BODY = """
bp AS (SELECT DISTINCT * FROM business_profiles),
bf AS (
  SELECT business_id, stars, review_count, is_open = 1 AS is_open_flag,
         coalesce(contains(lower(categories), 'restaurant'), false) AS is_restaurant,
         coalesce(contains(lower(categories), 'shop'), false) AS is_shop,
         CASE WHEN coalesce(contains(lower(categories), 'restaurant'), false) THEN
           CASE json_extract_string(attributes, '$.RestaurantsAttire')
             WHEN 'casual' THEN 1 WHEN 'formal' THEN 2 WHEN 'dressy' THEN 3 ELSE 0 END
         ELSE 0 END AS attire,
         CASE WHEN coalesce(contains(lower(categories), 'restaurant'), false)
                   AND regexp_full_match(json_extract_string(attributes, '$.RestaurantsPriceRange2'), '[0-9]+')
              THEN coalesce(TRY_CAST(json_extract_string(attributes, '$.RestaurantsPriceRange2') AS INTEGER), 0)
         ELSE 0 END AS price
  FROM bp
)
"""

BUSINESS_PROFILE_FEATURES_SQL = f"WITH {BUSINESS_FEATURES_SQL_BODY} SELECT * FROM bf"


def user_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six user-side model inputs of every user profile."""
    return features.user_profile_features(profiles.user_profiles(spark, data_dir))


USER_PROFILE_FEATURES_SQL = """
SELECT DISTINCT user_id, average_stars, review_count, useful, fans, cool, funny FROM user_profiles"""


def restaurant_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business profiles whose categories mark them as restaurants."""
    rows = profiles.business_profiles(spark, data_dir)
    return rows.where(category_flag(F.col("categories"), RESTAURANT)).select("business_id", "name", "city", "categories")


RESTAURANT_BUSINESSES_SQL = """
SELECT DISTINCT business_id, name, city, categories FROM business_profiles
WHERE contains(lower(categories), 'restaurant')"""


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_lines(rating_lines(spark, data_dir))


def active_business_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of businesses on a valid line of either export."""
    rows = profiles.business_profiles(spark, data_dir)
    return features.active_profiles(rows, _valid(spark, data_dir), "business_id").select(
        "business_id", "stars", "review_count", "is_open", "categories"
    )


ACTIVE_BUSINESS_PROFILES_SQL = f"""WITH {RATING_CTES}
SELECT DISTINCT business_id, stars, review_count, is_open, categories FROM business_profiles
WHERE business_id IN (SELECT business_id FROM lines)"""


def active_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of users on a valid line of either export."""
    rows = profiles.user_profiles(spark, data_dir)
    return features.active_profiles(rows, _valid(spark, data_dir), "user_id").select(
        "user_id", "average_stars", "review_count", "useful", "funny", "cool", "fans"
    )


ACTIVE_USER_PROFILES_SQL = f"""WITH {RATING_CTES}
SELECT DISTINCT user_id, average_stars, review_count, useful, funny, cool, fans FROM user_profiles
WHERE user_id IN (SELECT user_id FROM lines)"""


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: lines without a user or business profile; inactive profile counts."""
    valid = _valid(spark, data_dir)
    user_ids = profiles.read_user_lines(spark, data_dir).select("user_id").distinct()
    business_ids = profiles.read_business_lines(spark, data_dir).select("business_id").distinct()
    flagged = valid.join(user_ids.withColumn("_u", F.lit(True)), "user_id", "left").join(
        business_ids.withColumn("_b", F.lit(True)), "business_id", "left"
    )
    per_split = flagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_u").isNull(), 1)).alias("no_user_profile"),
        F.count(F.when(F.col("_b").isNull(), 1)).alias("no_business_profile"),
    )
    inactive_users = user_ids.join(valid.select("user_id"), "user_id", "left_anti").agg(
        F.count(F.lit(1)).alias("inactive_user_profiles")
    )
    inactive_businesses = business_ids.join(valid.select("business_id"), "business_id", "left_anti").agg(
        F.count(F.lit(1)).alias("inactive_business_profiles")
    )
    return per_split.crossJoin(F.broadcast(inactive_users)).crossJoin(F.broadcast(inactive_businesses))


PROFILE_COVERAGE_SQL = f"""WITH {RATING_CTES},
iu AS (SELECT count(DISTINCT user_id) AS n FROM user_profiles WHERE user_id NOT IN (SELECT user_id FROM lines)),
ib AS (SELECT count(DISTINCT business_id) AS n FROM business_profiles
       WHERE business_id NOT IN (SELECT business_id FROM lines))
SELECT split, count(*) AS lines,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM user_profiles)) AS no_user_profile,
       count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM business_profiles)) AS no_business_profile,
       (SELECT n FROM iu) AS inactive_user_profiles, (SELECT n FROM ib) AS inactive_business_profiles
FROM lines GROUP BY split"""


def profile_stars_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published star average against the mean of the business's training lines."""
    per_item = train_lines(spark, data_dir).groupBy("business_id").agg(
        F.avg(F.col("rating").cast("double")).alias("train_mean"), F.count(F.lit(1)).alias("n_lines")
    )
    stars = profiles.business_profiles(spark, data_dir).where(F.col("stars").isNotNull()).select(
        "business_id", F.col("stars").alias("profile_stars")
    )
    return stars.join(per_item, "business_id").select(
        "business_id", "profile_stars", "train_mean", "n_lines", (F.col("train_mean") - F.col("profile_stars")).alias("drift")
    )


PROFILE_STARS_DRIFT_SQL = f"""WITH {RATING_CTES},
p AS (SELECT DISTINCT business_id, stars FROM business_profiles WHERE stars IS NOT NULL),
t AS (SELECT business_id, avg(rating) AS train_mean, count(*) AS n_lines FROM train GROUP BY business_id)
SELECT p.business_id, p.stars AS profile_stars, t.train_mean, t.n_lines, t.train_mean - p.stars AS drift
FROM p JOIN t ON t.business_id = p.business_id"""
