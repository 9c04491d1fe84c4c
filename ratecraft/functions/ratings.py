"""Expressions over rating lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed before the first star character: space, tab, line feed,
# vertical tab, form feed, carriage return.
_BLANKS = " \t\n\u000b\f\r"
_DIGITS = ("1", "2", "3", "4", "5")

# Quarantine reasons, in the order they are tested.
HEADER = "header"
MISSING_ID = "missing_id"
BAD_STARS = "bad_stars"


def star_rating(stars: Column) -> Column:
    """Integer rating from exported star text, or null when unusable.

    Only the first non-blank character counts: ``4.0``, ``4.5`` and
    ``4 stars`` give 4; ``0``, ``five``, ``n/a``, empty and null give null.
    """
    first = F.substring(F.ltrim(stars, F.lit(_BLANKS)), 1, 1)
    return F.when(first.isin(*_DIGITS), first.cast("int"))


def quarantine_reason(user_id: Column, business_id: Column, stars: Column) -> Column:
    """First reason a line is unusable, or null for a valid line."""
    return (
        F.when((user_id == "user_id") & (business_id == "business_id"), F.lit(HEADER))
        .when(business_id.isNull() | user_id.isNull(), F.lit(MISSING_ID))
        .when(star_rating(stars).isNull(), F.lit(BAD_STARS))
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")
