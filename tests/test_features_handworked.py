"""The 14-feature table on hand-made profiles, including every default."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratecraft.operators import features
from ratecraft.sources.profiles import parse_attributes

USERS = [
    ("u1", 4.0, 10, 2, 4, 1, 6),
    ("u2", 3.0, 20, 0, 2, 3, 2),
    ("u7", 1.0, 5, 100, 100, 100, 100),  # has no ratings, so not active
]

BUSINESSES = [
    ("A", 4.5, 30, 1, "Restaurants, Pizza", '{"RestaurantsAttire": "dressy", "RestaurantsPriceRange2": "2"}'),
    ("B", 3.5, 12, 0, "Coffee Shop, RESTAURANTS", None),
    ("C", 2.0, 7, 1, "Shopping", '{"RestaurantsAttire": "formal", "RestaurantsPriceRange2": "3"}'),
    ("D", 4.0, 3, 1, None, "{}"),
    ("E", 3.5, 9, 1, "Restaurants", '{"RestaurantsAttire": "smart", "RestaurantsPriceRange2": "None"}'),
]

LINES = [
    ("train", "u1", "A", 5),
    ("train", "u1", "B", 4),
    ("train", "u1", "C", 1),
    ("train", "u1", "E", 3),
    ("train", "u2", "D", 2),
    ("val", "u3", "T", 4),
]


def frames(spark):
    users = spark.createDataFrame(
        USERS, "user_id string, average_stars double, review_count long, funny long, cool long, fans long, useful long"
    )
    raw = spark.createDataFrame(
        BUSINESSES,
        "business_id string, stars double, review_count long, is_open int, categories string, attributes string",
    )
    businesses = features.business_profile_features(raw.withColumn("attributes", parse_attributes(F.col("attributes"))))
    lines = spark.createDataFrame(LINES, "split string, user_id string, business_id string, rating int")
    defaults = features.default_means(
        features.active_profiles(users, lines, "user_id"), features.active_profiles(businesses, lines, "business_id")
    )
    return lines, users, businesses, defaults


def test_business_flags_and_codes(spark):
    _, _, businesses, _ = frames(spark)
    got = {r.business_id: (r.is_restaurant, r.is_shop, r.attire, r.price, r.is_open_flag) for r in businesses.collect()}
    assert got == {
        "A": (True, False, 3, 2, True),
        "B": (True, True, 0, 0, False),
        "C": (False, True, 0, 0, True),
        "D": (False, False, 0, 0, True),
        "E": (True, False, 0, 0, True),
    }


def test_defaults_for_missing_profiles(spark):
    lines, users, businesses, defaults = frames(spark)
    rows = {(r.user_id, r.business_id): r for r in features.feature_rows(lines, users, businesses, defaults).collect()}
    u3 = rows[("u3", "T")]
    assert (u3.avg_user_rating, u3.tot_user_reviews, u3.user_funny, u3.user_cool, u3.user_fans, u3.user_useful) == (
        3.5,
        0,
        1.0,
        3.0,
        2.0,
        4.0,
    )
    assert (u3.bus_is_restaurant, u3.bus_is_shop, u3.restaurant_attire, u3.restaurant_price, u3.bus_is_open) == (
        False,
        False,
        0,
        0,
        True,
    )
    assert u3.avg_bus_rating == pytest.approx(3.5)
    assert u3.true_rating == 4
    a = rows[("u1", "A")]
    assert (a.avg_user_rating, a.tot_bus_reviews, a.review_count, a.restaurant_attire) == (4.0, 30, 30, 3)


def test_feature_order_is_fixed(spark):
    lines, users, businesses, defaults = frames(spark)
    rows = features.feature_rows(lines, users, businesses, defaults)
    assert rows.columns == ["split", "user_id", "business_id", *features.FEATURES, "true_rating"]
    arr = features.feature_array(rows).where("user_id = 'u1' AND business_id = 'B'").first()
    assert len(arr.features) == 14 and arr.features[8] == 1.0 and arr.features[11] == 0.0 and arr.features[13] == 1.0


def test_user_category_means(spark):
    lines, _, businesses, _ = frames(spark)
    flagged = lines.where("split = 'train'").join(businesses, "business_id")
    row = (
        flagged.where("user_id = 'u1'")
        .agg(
            F.avg(F.when(F.col("is_restaurant"), F.col("rating"))).alias("r"),
            F.avg(F.when(F.col("is_shop"), F.col("rating"))).alias("s"),
        )
        .first()
    )
    assert (row.r, row.s) == (4.0, 2.5)


def test_malformed_attributes_fail(spark):
    df = spark.createDataFrame([("[1, 2]",)], "attributes string")
    with pytest.raises(Exception, match="not a JSON object"):
        df.select(parse_attributes(F.col("attributes"))).collect()
