"""Profile readers: JSON Lines layout, attribute maps, one row per id."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from ratecraft.plans.profiles import load_business_profiles
from ratecraft.sources import profiles


def write_lines(path, lines):
    with open(path, "w") as f:
        for line in lines:
            f.write(line + "\n")


def test_business_json_keeps_nested_attributes_as_text(spark, scratch):
    path = os.path.join(scratch, "business.json")
    # Made-up business profiles for the test.
    write_lines(
        path,
        [
            json.dumps(
                {
                    "business_id": "b1",
                    "name": "Test Grill",
                    "stars": 4.5,
                    "review_count": 10,
                    "is_open": 1,
                    "categories": "Restaurants, Pizza",
                    "attributes": {"RestaurantsAttire": "casual", "Ambience": {"romantic": False}},
                }
            ),
            json.dumps({"business_id": "b2", "stars": 3.0, "review_count": 2, "is_open": 0, "attributes": None}),
        ],
    )
    rows = profiles.read_business_json(spark, path).withColumn(
        "attributes", profiles.parse_attributes(F.col("attributes"))
    )
    got = {r.business_id: r.attributes for r in rows.collect()}
    assert got["b1"]["RestaurantsAttire"] == "casual"
    assert json.loads(got["b1"]["Ambience"]) == {"romantic": False}
    assert got["b2"] is None


def test_malformed_json_line_fails_the_read(spark, scratch):
    path = os.path.join(scratch, "user.json")
    # A made-up user profile followed by a deliberately broken line.
    write_lines(path, [json.dumps({"user_id": "u1", "review_count": 3, "average_stars": 4.0}), '{"user_id": "u2", '])
    with pytest.raises(Exception):
        profiles.read_user_json(spark, path).collect()


def test_two_different_rows_for_one_id_fail(spark):
    lines = spark.createDataFrame([("u1", 4.0), ("u1", 4.0), ("u2", 3.0), ("u2", 2.5)], "user_id string, average_stars double")
    with pytest.raises(Exception, match="two different rows"):
        profiles.one_row_per_id(lines, "user_id").collect()
    copies = spark.createDataFrame([("u1", 4.0), ("u1", 4.0), ("u3", None), ("u3", None)], "user_id string, average_stars double")
    assert sorted((r.user_id, r.average_stars) for r in profiles.one_row_per_id(copies, "user_id").collect()) == [
        ("u1", 4.0),
        ("u3", None),
    ]


def test_loaded_profiles_keep_the_text_of_nested_attributes(spark, scratch):
    # Made-up attribute texts for the test.
    texts = {"b1": '{ "A b": " x ", "N": {"x": 1,  "y": [2, "}"]}, "n": null, "q": "\\"é" }', "b2": "{}", "b3": None}
    schema = profiles.BUSINESS_PROFILE_SCHEMA
    rows = [tuple({"business_id": b, "attributes": text}.get(name) for name in schema.names) for b, text in texts.items()]
    spark.createDataFrame(rows * 2, schema).write.parquet(f"{scratch}/business_profiles.parquet")
    found = {r.business_id: r.attributes for r in load_business_profiles(spark, scratch).collect()}
    assert found == {"b1": {"A b": " x ", "N": '{"x": 1,  "y": [2, "}"]}', "n": "null", "q": '"é'}, "b2": {}, "b3": None}


@pytest.mark.parametrize("text", ['{"a": "b"} junk', "[1]", "", "{"])
def test_attributes_must_be_one_json_object(text):
    with pytest.raises(ValueError):
        profiles.attribute_items(text)
