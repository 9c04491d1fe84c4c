"""Business and user profile exports.

Profiles arrive as lines; a re-delivered line is an exact copy, and one id
must never carry two different rows.  The readers declare the schema, keep
one row per id, and check uniqueness inside the plan (a run fails rather
than pick one of two conflicting rows).  Business ``attributes`` arrive as
JSON text and are parsed into a map of attribute name to value text; nested
objects stay as their JSON text.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.sources.tables import BUSINESS_PROFILES, USER_PROFILES, table_path

BUSINESS_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("address", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("postal_code", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("stars", T.DoubleType(), True),
        T.StructField("review_count", T.LongType(), True),
        T.StructField("is_open", T.IntegerType(), True),
        T.StructField("attributes", T.StringType(), True),
        T.StructField("categories", T.StringType(), True),
    ]
)

USER_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("member_since", T.TimestampType(), True),
        T.StructField("review_count", T.LongType(), True),
        T.StructField("average_stars", T.DoubleType(), True),
        T.StructField("useful", T.LongType(), True),
        T.StructField("funny", T.LongType(), True),
        T.StructField("cool", T.LongType(), True),
        T.StructField("fans", T.LongType(), True),
        T.StructField("elite", T.StringType(), True),
        T.StructField("friends", T.ArrayType(T.StringType()), True),
    ]
)

ATTRIBUTES_TYPE = "map<string,string>"


def read_business_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(BUSINESS_PROFILE_SCHEMA).parquet(table_path(data_dir, BUSINESS_PROFILES))


def read_user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(USER_PROFILE_SCHEMA).parquet(table_path(data_dir, USER_PROFILES))


def read_business_json(spark: SparkSession, path: str) -> DataFrame:
    """Business profiles as JSON Lines; a malformed line fails the read.

    ``attributes`` may be a JSON object in the file; it is kept as JSON text
    so that :func:`parse_attributes` treats both layouts alike.
    """
    schema = T.StructType(
        [f if f.name != "attributes" else T.StructField("attributes", T.StringType(), True) for f in BUSINESS_PROFILE_SCHEMA]
    )
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_user_json(spark: SparkSession, path: str) -> DataFrame:
    """User profiles as JSON Lines; a malformed line fails the read."""
    return spark.read.schema(USER_PROFILE_SCHEMA).option("mode", "FAILFAST").json(path)


def parse_attributes(attributes: Column) -> Column:
    """JSON object text to a map; fails on text that is not a JSON object."""
    parsed = F.from_json(attributes, ATTRIBUTES_TYPE)
    return F.when(
        attributes.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("attributes is not a JSON object: "), attributes)),
    ).otherwise(parsed)


def attribute_items(text: str) -> dict[str, str]:
    """Keys and values of a JSON object: texts without quotes, other values exactly as written."""
    if not isinstance(json.loads(text), dict):
        raise ValueError(f"attributes is not a JSON object: {text}")
    decoder, between = json.JSONDecoder(), re.compile(r"[\s,:]*")
    items, at = {}, between.match(text, text.index("{") + 1).end()
    while text[at] != "}":
        key, at = decoder.raw_decode(text, at)
        start = between.match(text, at).end()
        value, at = decoder.raw_decode(text, start)
        items[key] = value if isinstance(value, str) else text[start:at]
        at = between.match(text, at).end()
    return items


def exact_attributes(attributes: Column) -> Column:
    """Like :func:`parse_attributes`, but keeps the source text of nested values and allows nothing after the object.

    Spark's own JSON functions write nested values anew, so this one parses
    Arrow batches in Python; use it where the text itself is the result.
    """

    @F.arrow_udf(ATTRIBUTES_TYPE)
    def parse(texts: pa.Array) -> pa.Array:
        rows = [None if text is None else list(attribute_items(text).items()) for text in texts.to_pylist()]
        return pa.array(rows, pa.map_(pa.string(), pa.string()))

    return parse(attributes)


def one_row_per_id(lines: DataFrame, key: str, check: bool = True, count_as: str | None = None) -> DataFrame:
    """Collapse copies to one row per ``key``; fail if an id has two different rows.

    ``count_as`` names a further column for the number of lines of each id.

    One aggregation: the least and greatest full row per id are equal
    exactly when every line of that id is a copy of the others.
    """
    others = [c for c in lines.columns if c != key]
    row = F.struct(*others)
    grouped = lines.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"), F.count(F.lit(1)).alias("_lines"))
    if check:
        same = F.col("_lo").eqNullSafe(F.col("_hi"))
        message = F.concat(F.lit(f"{key} carries two different rows: "), F.col(key))
        grouped = grouped.where(F.when(same, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    counted = [F.col("_lines").alias(count_as)] if count_as else []
    return grouped.select(key, *[F.col(f"_lo.{c}").alias(c) for c in others], *counted)


def business_profiles(
    spark: SparkSession, data_dir: str, check: bool = True, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """One typed row per business with ``attributes`` parsed into a map.

    ``columns`` names the columns to read, ``attributes`` among them; others are neither read nor compared.
    """
    lines = read_business_lines(spark, data_dir)
    rows = one_row_per_id(lines.select("business_id", *columns) if columns else lines, "business_id", check)
    return rows.withColumn("attributes", parse_attributes(F.col("attributes")))


def user_profiles(
    spark: SparkSession, data_dir: str, check: bool = True, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """One typed row per user; ``columns`` names those to read, others are neither read nor compared."""
    lines = read_user_lines(spark, data_dir)
    return one_row_per_id(lines.select("user_id", *columns) if columns else lines, "user_id", check)


def friend_count(friends: Column) -> Column:
    """Number of friend ids; 0 for a null or empty list."""
    return F.when(friends.isNull(), F.lit(0)).otherwise(F.size(friends))


def id_multiplicity(lines: DataFrame, key: str) -> DataFrame:
    """Ids on two or more lines: ``id, lines, distinct_rows`` (null equals null)."""
    others = [c for c in lines.columns if c != key]
    per_row = lines.groupBy(key, *others).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("lines") >= 2)
        .select(F.col(key).alias("id"), "lines", "distinct_rows")
    )
