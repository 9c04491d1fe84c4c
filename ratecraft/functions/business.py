"""Expressions over business profiles: category flags and attribute codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category keywords; a case-insensitive substring match, so longer words
# count ("Restaurant Supplies" is a restaurant, "Workshops" is a shop).
RESTAURANT = "restaurant"
SHOP = "shop"

# Attribute keys read by the model features.
ATTIRE_KEY = "RestaurantsAttire"
PRICE_KEY = "RestaurantsPriceRange2"

# Ordinal codes of the RestaurantsAttire values, compared exactly; any other
# value codes as 0.
ATTIRE_CODES = {"casual": 1, "formal": 2, "dressy": 3}


def category_flag(categories: Column, keyword: str) -> Column:
    """True when the lower-cased category text contains ``keyword``; null is false."""
    return F.coalesce(F.lower(categories).contains(keyword.lower()), F.lit(False))


def attribute(attributes: Column, key: str) -> Column:
    """Text value of one attribute, or null when the map or key is absent."""
    return F.try_element_at(attributes, F.lit(key))


def attire_code(attributes: Column, is_restaurant: Column) -> Column:
    """Attire ordinal for restaurants; 0 otherwise or for unknown values."""
    value = attribute(attributes, ATTIRE_KEY)
    code = F.lit(0)
    for text, number in reversed(list(ATTIRE_CODES.items())):
        code = F.when(value == text, F.lit(number)).otherwise(code)
    return F.when(is_restaurant, code).otherwise(F.lit(0))


def price_code(attributes: Column, is_restaurant: Column) -> Column:
    """Price range for restaurants when the value is all digits; 0 otherwise."""
    value = attribute(attributes, PRICE_KEY)
    number = F.when(value.rlike(r"^[0-9]+$"), value.try_cast("int"))
    return F.when(is_restaurant, F.coalesce(number, F.lit(0))).otherwise(F.lit(0))
