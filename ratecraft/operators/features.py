"""The 14-feature table of the rating model.

One row per valid rating line, user features first, then business
features, then the label, in the model's fixed input order.  A line whose
user or business has no profile, or whose profile field is null, takes a
default: the field's mean over *active* profiles (profiles whose id is on a
valid line of either export, each counted once), or a constant.

Scale notes: the defaults are one row and are broadcast; the two profile
joins are plain left joins that Spark plans by size (adaptive execution turns
them into broadcast joins when a profile side is small at run time and
splits a hot business or user key when it is not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.business import RESTAURANT, SHOP, attire_code, category_flag, price_code

# Model input order; the label ``true_rating`` follows.
USER_FEATURES = (
    "avg_user_rating",
    "tot_user_reviews",
    "user_funny",
    "user_cool",
    "user_fans",
    "user_useful",
)
BUSINESS_FEATURES = (
    "avg_bus_rating",
    "tot_bus_reviews",
    "bus_is_restaurant",
    "restaurant_attire",
    "restaurant_price",
    "bus_is_open",
    "review_count",
    "bus_is_shop",
)
FEATURES = USER_FEATURES + BUSINESS_FEATURES
LABEL = "true_rating"

# Profile columns that the features are made of; long lists such as friends are not among them.
USER_INPUTS = ("average_stars", "review_count", "useful", "fans", "cool", "funny")
BUSINESS_INPUTS = ("stars", "review_count", "is_open", "attributes", "categories")

# Profile means used as defaults, and the field each one averages.
USER_DEFAULTS = {
    "avg_average_stars": "average_stars",
    "avg_funny": "funny",
    "avg_cool": "cool",
    "avg_fans": "fans",
    "avg_useful": "useful",
}
BUSINESS_DEFAULTS = {"avg_stars": "stars"}
DEFAULT_COLUMNS = tuple(USER_DEFAULTS) + tuple(BUSINESS_DEFAULTS)


def business_profile_features(profiles: DataFrame) -> DataFrame:
    """Business-side inputs derived from one profile row per business."""
    restaurant = category_flag(F.col("categories"), RESTAURANT)
    return profiles.select(
        "business_id",
        "stars",
        "review_count",
        (F.col("is_open") == 1).alias("is_open_flag"),
        restaurant.alias("is_restaurant"),
        category_flag(F.col("categories"), SHOP).alias("is_shop"),
        attire_code(F.col("attributes"), restaurant).alias("attire"),
        price_code(F.col("attributes"), restaurant).alias("price"),
    )


def user_profile_features(profiles: DataFrame) -> DataFrame:
    """User-side inputs projected from one profile row per user."""
    return profiles.select("user_id", "average_stars", "review_count", "useful", "fans", "cool", "funny")


def active_ids(lines: DataFrame, key: str) -> DataFrame:
    """Distinct ``key`` over valid lines, with ``in_train`` and ``in_val`` flags."""
    return lines.groupBy(key).agg(
        F.max(F.col("split") == "train").alias("in_train"),
        F.max(F.col("split") == "val").alias("in_val"),
    )


def active_profiles(profiles: DataFrame, lines: DataFrame, key: str) -> DataFrame:
    """Profiles whose id is on a valid line of either export."""
    return profiles.join(lines.select(key).distinct(), key, "left_semi")


def default_means(active_users: DataFrame, active_businesses: DataFrame) -> DataFrame:
    """One row of profile means; each active profile counts once, nulls skipped."""
    users = active_users.agg(*[F.avg(F.col(src).cast("double")).alias(name) for name, src in USER_DEFAULTS.items()])
    businesses = active_businesses.agg(
        *[F.avg(F.col(src).cast("double")).alias(name) for name, src in BUSINESS_DEFAULTS.items()]
    )
    return users.crossJoin(businesses)


def attach_user_features(lines: DataFrame, users: DataFrame, defaults: DataFrame) -> DataFrame:
    """Add the six user features with their defaults."""
    joined = lines.join(users.select("user_id", "average_stars", "review_count", "funny", "cool", "fans", "useful"), "user_id", "left")
    joined = joined.crossJoin(F.broadcast(defaults.select(*USER_DEFAULTS)))
    return joined.select(
        *lines.columns,
        F.coalesce(F.col("average_stars"), F.col("avg_average_stars")).alias("avg_user_rating"),
        F.coalesce(F.col("review_count"), F.lit(0).cast("long")).alias("tot_user_reviews"),
        F.coalesce(F.col("funny").cast("double"), F.col("avg_funny")).alias("user_funny"),
        F.coalesce(F.col("cool").cast("double"), F.col("avg_cool")).alias("user_cool"),
        F.coalesce(F.col("fans").cast("double"), F.col("avg_fans")).alias("user_fans"),
        F.coalesce(F.col("useful").cast("double"), F.col("avg_useful")).alias("user_useful"),
    )


def attach_business_features(lines: DataFrame, businesses: DataFrame, defaults: DataFrame) -> DataFrame:
    """Add the eight business features with their defaults."""
    b = businesses.select(
        "business_id",
        F.col("stars").alias("_stars"),
        F.col("review_count").alias("_reviews"),
        F.col("is_open_flag").alias("_open"),
        F.col("is_restaurant").alias("_restaurant"),
        F.col("is_shop").alias("_shop"),
        F.col("attire").alias("_attire"),
        F.col("price").alias("_price"),
    )
    joined = lines.join(b, "business_id", "left").crossJoin(F.broadcast(defaults.select(*BUSINESS_DEFAULTS)))
    reviews = F.coalesce(F.col("_reviews"), F.lit(0).cast("long"))
    return joined.select(
        *lines.columns,
        F.coalesce(F.col("_stars"), F.col("avg_stars")).alias("avg_bus_rating"),
        reviews.alias("tot_bus_reviews"),
        F.coalesce(F.col("_restaurant"), F.lit(False)).alias("bus_is_restaurant"),
        F.coalesce(F.col("_attire"), F.lit(0)).alias("restaurant_attire"),
        F.coalesce(F.col("_price"), F.lit(0)).alias("restaurant_price"),
        F.coalesce(F.col("_open"), F.lit(True)).alias("bus_is_open"),
        reviews.alias("review_count"),
        F.coalesce(F.col("_shop"), F.lit(False)).alias("bus_is_shop"),
    )


def feature_rows(lines: DataFrame, users: DataFrame, businesses: DataFrame, defaults: DataFrame) -> DataFrame:
    """``split, user_id, business_id``, the 14 features in order, and ``true_rating``."""
    base = lines.select("split", "user_id", "business_id", F.col("rating").alias(LABEL))
    with_users = attach_user_features(base, users, defaults)
    with_both = attach_business_features(with_users, businesses, defaults)
    return with_both.select("split", "user_id", "business_id", *FEATURES, LABEL)


def feature_array(rows: DataFrame) -> DataFrame:
    """``split, user_id, business_id, features`` (14 doubles) and ``label``."""
    return rows.select(
        "split",
        "user_id",
        "business_id",
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        F.col(LABEL).cast("double").alias("label"),
    )
