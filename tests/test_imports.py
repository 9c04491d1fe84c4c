"""Text exports become a data folder that other jobs read."""

from __future__ import annotations

import json
import os

import pytest

from ratecraft.plans import cf, imports, ratings

# Made-up exports for the test.
TRAIN = 'user_id,business_id,stars,date\nu1,b1,4,2020-01-31T23:30:00.000001Z\nu1,b1,4,\nuser_id,business_id,stars,date\n"",b2,"5 ""stars""",\n,b2,5,\nu2,b1,junk,\n'
BUSINESS = {"business_id": "b1", "stars": 4.5, "attributes": {"Ambience": {"casual": True}, "Alcohol": "none"}}


def write_exports(folder, user_lines):
    files = {
        "train_ratings.csv": TRAIN,
        "val_ratings.csv": "user_id,business_id,stars,date\n",
        "business_profiles.json": f"{json.dumps(BUSINESS)}\n" * 2,
        "user_profiles.json": "".join(f"{line}\n" for line in user_lines),
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as file:
            file.write(text)


def test_import_reports_and_feeds_other_jobs(spark, scratch):
    write_exports(scratch, ['{"user_id": "u1", "average_stars": 3.5}', '{"user_id": "u2"}'])
    out = os.path.join(scratch, "data")
    report = {r.file: tuple(r)[1:] for r in imports.import_data_folder(spark, scratch, out).collect()}
    assert report == {
        "train_ratings": (6, 3, 0, 3, pytest.approx(13 / 3)),
        "val_ratings": (0, 0, 0, 0, None),
        "business_profiles": (2, 0, 1, 1, 4.5),
        "user_profiles": (2, 0, 0, 2, 3.5),
    }
    rejected = spark.read.parquet(f"{out}/train_ratings_rejected.parquet")
    assert sorted(r.reason for r in rejected.collect()) == ["bad_stars", "header", "missing_id"]
    assert {(r.business_id, r.n_ratings) for r in cf.item_mean_rating(spark, out).collect()} == {("b1", 2), ("b2", 1)}
    assert {r.user_id for r in ratings.load_ratings(spark, out).collect()} == {"u1", ""}
    assert spark.read.parquet(f"{out}/business_profiles.parquet").first().attributes == json.dumps(BUSINESS["attributes"])


@pytest.mark.parametrize("bad", ['{"user_id": "u2", ', '{"user_id": "u1", "average_stars": 2.0}'])
def test_broken_or_conflicting_profiles_fail(spark, scratch, bad):
    write_exports(scratch, ['{"user_id": "u1", "average_stars": 3.5}', bad])
    with pytest.raises(Exception, match="Malformed|MALFORMED|two different rows"):
        imports.import_data_folder(spark, scratch, os.path.join(scratch, "data"))
