"""Jobs that build the model's feature table and the category summaries."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.business import RESTAURANT, SHOP, category_flag
from ratecraft.operators import features
from ratecraft.plans.profiles import BUSINESS_FEATURES_SQL_BODY
from ratecraft.plans.sql_common import RATING_CTES
from ratecraft.session import run_dir
from ratecraft.sources import profiles
from ratecraft.sources.ratings import rating_lines, train_lines, valid_lines


@dataclass
class FeatureInputs:
    """Valid lines of both exports and the profile sides of the feature joins."""

    lines: DataFrame
    users: DataFrame
    businesses: DataFrame
    defaults: DataFrame


def feature_inputs(spark: SparkSession, data_dir: str, defaults: DataFrame | None = None) -> FeatureInputs:
    """Read and type everything the feature table needs.

    ``defaults`` replaces the profile means computed here, as when scoring
    with the means saved beside a model.
    """
    lines = valid_lines(rating_lines(spark, data_dir)).select("split", "user_id", "business_id", "rating")
    users = profiles.user_profiles(spark, data_dir, columns=features.USER_INPUTS)
    businesses = profiles.business_profiles(spark, data_dir, columns=features.BUSINESS_INPUTS)
    businesses = features.business_profile_features(businesses)
    if defaults is None:
        defaults = features.default_means(
            features.active_profiles(users, lines, "user_id"),
            features.active_profiles(businesses, lines, "business_id"),
        )
    return FeatureInputs(lines, users, businesses, defaults)


def profile_default_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row profile means used for missing profiles and null fields."""
    return feature_inputs(spark, data_dir).defaults.select(*features.DEFAULT_COLUMNS)


_ACTIVE_CTES = f"""{RATING_CTES},
au AS (SELECT DISTINCT * EXCLUDE (friends), friends FROM user_profiles WHERE user_id IN (SELECT user_id FROM lines)),
ab AS (SELECT DISTINCT * FROM business_profiles WHERE business_id IN (SELECT business_id FROM lines)),
dm AS (
  SELECT (SELECT avg(average_stars) FROM au) AS avg_average_stars, (SELECT avg(funny) FROM au) AS avg_funny,
         (SELECT avg(cool) FROM au) AS avg_cool, (SELECT avg(fans) FROM au) AS avg_fans,
         (SELECT avg(useful) FROM au) AS avg_useful, (SELECT avg(stars) FROM ab) AS avg_stars
),
up AS (SELECT DISTINCT user_id, average_stars, review_count, funny, cool, fans, useful FROM user_profiles),
uf AS (
  SELECT l.split, l.user_id, l.business_id, l.rating,
         coalesce(up.average_stars, dm.avg_average_stars) AS avg_user_rating,
         coalesce(up.review_count, 0) AS tot_user_reviews,
         coalesce(CAST(up.funny AS DOUBLE), dm.avg_funny) AS user_funny,
         coalesce(CAST(up.cool AS DOUBLE), dm.avg_cool) AS user_cool,
         coalesce(CAST(up.fans AS DOUBLE), dm.avg_fans) AS user_fans,
         coalesce(CAST(up.useful AS DOUBLE), dm.avg_useful) AS user_useful
  FROM lines l LEFT JOIN up ON up.user_id = l.user_id CROSS JOIN dm
),
{BUSINESS_FEATURES_SQL_BODY},
bj AS (
  SELECT l.split, l.user_id, l.business_id, l.rating,
         coalesce(bf.stars, dm.avg_stars) AS avg_bus_rating,
         coalesce(bf.review_count, 0) AS tot_bus_reviews,
         coalesce(bf.is_restaurant, false) AS bus_is_restaurant,
         coalesce(bf.attire, 0) AS restaurant_attire,
         coalesce(bf.price, 0) AS restaurant_price,
         coalesce(bf.is_open_flag, true) AS bus_is_open,
         coalesce(bf.review_count, 0) AS review_count,
         coalesce(bf.is_shop, false) AS bus_is_shop
  FROM lines l LEFT JOIN bf ON bf.business_id = l.business_id CROSS JOIN dm
)
"""

PROFILE_DEFAULT_MEANS_SQL = f"WITH {_ACTIVE_CTES} SELECT * FROM dm"


def user_feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid line with the six user features and their defaults."""
    inputs = feature_inputs(spark, data_dir)
    return features.attach_user_features(inputs.lines, inputs.users, inputs.defaults)


USER_FEATURE_JOIN_SQL = f"WITH {_ACTIVE_CTES} SELECT * FROM uf"


def business_feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid line with the eight business features and their defaults."""
    inputs = feature_inputs(spark, data_dir)
    return features.attach_business_features(inputs.lines, inputs.businesses, inputs.defaults)


BUSINESS_FEATURE_JOIN_SQL = f"WITH {_ACTIVE_CTES} SELECT * FROM bj"


def feature_table(spark: SparkSession, data_dir: str, defaults: DataFrame | None = None) -> DataFrame:
    """The 14-feature rows of both exports, unwritten."""
    inputs = feature_inputs(spark, data_dir, defaults)
    return features.feature_rows(inputs.lines, inputs.users, inputs.businesses, inputs.defaults)


def write_feature_tables(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Write the feature table (by split) and its default means; return the paths."""
    inputs = feature_inputs(spark, data_dir)
    paths = {"features": os.path.join(output_dir, "features"), "defaults": os.path.join(output_dir, "defaults")}
    inputs.defaults.select(*features.DEFAULT_COLUMNS).coalesce(1).write.mode("errorifexists").parquet(paths["defaults"])
    saved_defaults = spark.read.parquet(paths["defaults"])
    rows = features.feature_rows(inputs.lines, inputs.users, inputs.businesses, saved_defaults)
    rows.write.mode("errorifexists").partitionBy("split").parquet(paths["features"])
    return paths


def build_feature_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build, write and return the train and validation feature tables."""
    paths = write_feature_tables(spark, data_dir, output_dir or run_dir(spark, "feature_tables"))
    written = spark.read.parquet(paths["features"])
    return written.select("split", "user_id", "business_id", *features.FEATURES, features.LABEL)


BUILD_FEATURE_TABLES_SQL = f"""WITH {_ACTIVE_CTES}
SELECT uf.split, uf.user_id, uf.business_id, avg_user_rating, tot_user_reviews, user_funny, user_cool, user_fans,
       user_useful, avg_bus_rating, tot_bus_reviews, bus_is_restaurant, restaurant_attire, restaurant_price,
       bus_is_open, review_count, bus_is_shop, uf.rating AS true_rating
FROM (SELECT *, row_number() OVER (PARTITION BY split, user_id, business_id, rating) AS k FROM uf) uf
JOIN (SELECT *, row_number() OVER (PARTITION BY split, user_id, business_id, rating) AS k FROM bj) bj
  ON bj.split = uf.split AND bj.user_id = uf.user_id AND bj.business_id = uf.business_id
 AND bj.rating = uf.rating AND bj.k = uf.k"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows as an ordered array of 14 doubles plus the label."""
    return features.feature_array(feature_table(spark, data_dir))


def category_ratings(spark: SparkSession, data_dir: str, keyword: str = RESTAURANT) -> DataFrame:
    """Training lines of businesses whose categories contain ``keyword``."""
    flagged = profiles.business_profiles(spark, data_dir).where(category_flag(F.col("categories"), keyword))
    lines = train_lines(spark, data_dir).join(flagged.select("business_id"), "business_id", "left_semi")
    return lines.select(F.lit(keyword).alias("keyword"), "user_id", "business_id", "rating")


CATEGORY_RATINGS_SQL = f"""WITH {RATING_CTES}
SELECT 'restaurant' AS keyword, user_id, business_id, rating FROM train
WHERE business_id IN (SELECT business_id FROM business_profiles WHERE contains(lower(categories), 'restaurant'))"""


def _flagged_train(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = profiles.business_profiles(spark, data_dir).select(
        "business_id",
        category_flag(F.col("categories"), RESTAURANT).alias("_restaurant"),
        category_flag(F.col("categories"), SHOP).alias("_shop"),
    )
    return train_lines(spark, data_dir).join(flags, "business_id", "left")


def user_category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's mean training rating over restaurants and over shops."""
    rows = _flagged_train(spark, data_dir).where(F.col("_restaurant") | F.col("_shop"))
    r = F.col("rating").cast("double")
    return rows.groupBy("user_id").agg(
        F.avg(F.when(F.col("_restaurant"), r)).alias("restaurant_mean"),
        F.count(F.when(F.col("_restaurant"), 1)).alias("n_restaurant"),
        F.avg(F.when(F.col("_shop"), r)).alias("shop_mean"),
        F.count(F.when(F.col("_shop"), 1)).alias("n_shop"),
    )


USER_CATEGORY_MEANS_SQL = f"""WITH {RATING_CTES},
f AS (SELECT DISTINCT business_id, coalesce(contains(lower(categories), 'restaurant'), false) AS r,
             coalesce(contains(lower(categories), 'shop'), false) AS s FROM business_profiles),
t AS (SELECT train.*, f.r, f.s FROM train JOIN f ON f.business_id = train.business_id WHERE f.r OR f.s)
SELECT user_id, avg(rating) FILTER (WHERE r) AS restaurant_mean, count(*) FILTER (WHERE r) AS n_restaurant,
       avg(rating) FILTER (WHERE s) AS shop_mean, count(*) FILTER (WHERE s) AS n_shop
FROM t GROUP BY user_id"""


def category_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid line with its user's mean restaurant and shop rating in training.

    A user without such ratings gets the star average of their profile, or the
    mean of all active profiles where there is none.
    """
    inputs = feature_inputs(spark, data_dir)
    means = user_category_means(spark, data_dir).select("user_id", "restaurant_mean", "shop_mean")
    stars = inputs.users.select("user_id", "average_stars")
    rows = inputs.lines.join(means, "user_id", "left").join(stars, "user_id", "left").crossJoin(F.broadcast(inputs.defaults))
    filled = lambda mean: F.coalesce(mean, "average_stars", "avg_average_stars").alias(f"user_{mean}")
    return rows.select("split", "user_id", "business_id", "rating", filled("restaurant_mean"), filled("shop_mean"))


CATEGORY_MEAN_FEATURES_SQL = f"""WITH means AS ({USER_CATEGORY_MEANS_SQL}), {_ACTIVE_CTES}
SELECT l.split, l.user_id, l.business_id, l.rating,
       coalesce(m.restaurant_mean, up.average_stars, dm.avg_average_stars) AS user_restaurant_mean,
       coalesce(m.shop_mean, up.average_stars, dm.avg_average_stars) AS user_shop_mean
FROM lines l LEFT JOIN means m ON m.user_id = l.user_id LEFT JOIN up ON up.user_id = l.user_id CROSS JOIN dm"""


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, businesses and mean rating for restaurants, shops and all others."""
    rows = _flagged_train(spark, data_dir)
    restaurant = F.coalesce(F.col("_restaurant"), F.lit(False))
    shop = F.coalesce(F.col("_shop"), F.lit(False))
    groups = F.filter(
        F.array(
            F.when(restaurant, F.lit("restaurant")),
            F.when(shop, F.lit("shop")),
            F.when(~restaurant & ~shop, F.lit("other")),
        ),
        lambda g: g.isNotNull(),
    )
    exploded = rows.select(F.explode(groups).alias("category_group"), "business_id", "rating")
    return exploded.groupBy("category_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("business_id").alias("n_businesses"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
    )


CATEGORY_RATING_SUMMARY_SQL = f"""WITH {RATING_CTES},
f AS (SELECT DISTINCT business_id, coalesce(contains(lower(categories), 'restaurant'), false) AS r,
             coalesce(contains(lower(categories), 'shop'), false) AS s FROM business_profiles),
t AS (SELECT train.*, coalesce(f.r, false) AS r, coalesce(f.s, false) AS s
      FROM train LEFT JOIN f ON f.business_id = train.business_id),
g AS (SELECT 'restaurant' AS category_group, * FROM t WHERE r
      UNION ALL SELECT 'shop', * FROM t WHERE s
      UNION ALL SELECT 'other', * FROM t WHERE NOT r AND NOT s)
SELECT category_group, count(*) AS n, count(DISTINCT business_id) AS n_businesses, avg(rating) AS mean_rating
FROM g GROUP BY category_group"""
