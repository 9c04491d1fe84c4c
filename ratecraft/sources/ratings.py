"""Rating exports: declared schema, star parsing, validation and quarantine.

A rating export has one row per exported line: ``user_id``, ``business_id``,
the star text as exported and the review time.  Lines are dirty: export
chunks repeat the header, star text can be junk, ids can be missing.  A line
is *valid* when both ids are present and the first non-blank character of the
star text is a digit 1 to 5; that digit is the rating, so ``4.5`` and
``4 stars`` both read as 4.  Invalid lines are set aside with the first reason
that applies instead of being silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.ratings import quarantine_reason, star_rating
from ratecraft.sources.tables import TRAIN_RATINGS, VAL_RATINGS, table_path

RATING_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("business_id", T.StringType(), True),
        T.StructField("stars", T.StringType(), True),
        T.StructField("date", T.TimestampType(), True),
    ]
)

# Split labels of the two exports.
TRAIN = "train"
VAL = "val"


def read_rating_export(spark: SparkSession, path: str) -> DataFrame:
    """Read one rating export (Parquet) with the declared schema."""
    return spark.read.schema(RATING_EXPORT_SCHEMA).parquet(path)


def read_rating_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a comma-separated rating export: ``user_id,business_id,stars``.

    Fields are taken by position; extra fields are ignored and there is no
    ``date`` column in this layout, so it is null.  Header lines, including
    ones repeated where export chunks were concatenated, become invalid lines
    that :func:`with_rating` quarantines with reason ``header``.
    """
    schema = T.StructType(
        [
            T.StructField("user_id", T.StringType(), True),
            T.StructField("business_id", T.StringType(), True),
            T.StructField("stars", T.StringType(), True),
        ]
    )
    raw = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.withColumn("date", F.lit(None).cast(T.TimestampType()))


def read_dated_rating_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``user_id,business_id,stars,date`` text whose files start with a header line.

    Quotes inside a quoted field are doubled.  An empty field is null and a
    quoted empty one is the empty text; a missing or unreadable date is null.
    A line break always ends a line, so large files stay splittable.
    """
    reader = spark.read.schema(RATING_EXPORT_SCHEMA).option("header", "true").option("mode", "PERMISSIVE")
    # The reader turns any text equal to nullValue into null, so it must differ from the empty text.
    return reader.option("escape", '"').option("nullValue", "\0").csv(path)


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines of both exports with their ``split``; nothing dropped."""
    train = read_rating_export(spark, table_path(data_dir, TRAIN_RATINGS))
    val = read_rating_export(spark, table_path(data_dir, VAL_RATINGS))
    return train.withColumn("split", F.lit(TRAIN)).unionByName(
        val.withColumn("split", F.lit(VAL))
    )


def with_rating(lines: DataFrame) -> DataFrame:
    """Add ``rating`` (int or null) and ``reason`` (null when valid)."""
    return lines.withColumn("rating", star_rating(F.col("stars"))).withColumn(
        "reason", quarantine_reason(F.col("user_id"), F.col("business_id"), F.col("stars"))
    )


def is_valid() -> Column:
    """Predicate of a usable rating line.

    Written as a plain conjunction (not as "no quarantine reason") so that
    the null checks reach the Parquet scan as pushed filters.
    """
    user, business = F.col("user_id"), F.col("business_id")
    return (
        user.isNotNull()
        & business.isNotNull()
        & ~((user == "user_id") & (business == "business_id"))
        & star_rating(F.col("stars")).isNotNull()
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with their integer rating; copies and repeats are kept."""
    return lines.where(is_valid()).withColumn("rating", star_rating(F.col("stars")))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines with the first reason each one fails."""
    return with_rating(lines).where(F.col("reason").isNotNull()).drop("rating")


def valid_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Valid lines of one export: ``user_id, business_id, stars, rating, date``."""
    name = TRAIN_RATINGS if split == TRAIN else VAL_RATINGS
    return valid_lines(read_rating_export(spark, table_path(data_dir, name)))


def train_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid training lines, the only input of similarities and means."""
    return valid_split(spark, data_dir, TRAIN).select("user_id", "business_id", "rating", "date")


def val_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid validation lines: the requests to score, copies included."""
    return valid_split(spark, data_dir, VAL).select("user_id", "business_id", "rating", "date")
