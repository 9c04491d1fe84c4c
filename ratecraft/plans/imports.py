"""Import of text exports into a data folder that every other job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.session import run_dir
from ratecraft.sources import profiles
from ratecraft.sources.ratings import invalid_lines, read_dated_rating_csv, valid_lines
from ratecraft.sources.tables import BUSINESS_PROFILES, TRAIN_RATINGS, USER_PROFILES, VAL_RATINGS, table_path


def _import_ratings(spark: SparkSession, source: str, output_dir: str, name: str) -> DataFrame:
    """Writes the valid lines and, with their reason, the rejected ones; returns what was kept."""
    lines = read_dated_rating_csv(spark, source)
    kept, rejected = table_path(output_dir, name), table_path(output_dir, f"{name}_rejected")
    valid_lines(lines).write.mode("errorifexists").parquet(kept)
    invalid_lines(lines).write.mode("errorifexists").parquet(rejected)
    loaded = spark.read.parquet(kept).select(F.lit(0).alias("rejected"), "rating")
    both = loaded.unionByName(spark.read.parquet(rejected).select(F.lit(1).alias("rejected")), allowMissingColumns=True)
    return both.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("rejected") == 1).alias("n_rejected"),
        F.lit(0).cast("long").alias("n_copies"),
        F.count_if(F.col("rejected") == 0).alias("n_loaded"),
        F.avg("rating").alias("mean_stars"),
    )


def _import_profiles(lines: DataFrame, key: str, stars: str, path: str) -> DataFrame:
    """Writes one row per id with its number of ``lines``; returns what was kept."""
    profiles.one_row_per_id(lines, key, count_as="lines").write.mode("errorifexists").parquet(path)
    n_lines = F.coalesce(F.sum("lines"), F.lit(0))
    return lines.sparkSession.read.parquet(path).agg(
        n_lines.alias("n_lines"),
        F.lit(0).cast("long").alias("n_rejected"),
        (n_lines - F.count(F.lit(1))).alias("n_copies"),
        F.count(F.lit(1)).alias("n_loaded"),
        F.avg(stars).alias("mean_stars"),
    )


def import_data_folder(spark: SparkSession, exports_dir: str, output_dir: str | None = None) -> DataFrame:
    """Turn CSV rating exports and JSON Lines profile exports into a data folder; report what was kept.

    ``exports_dir`` holds ``train_ratings.csv``, ``val_ratings.csv``,
    ``business_profiles.json`` and ``user_profiles.json``, each a file or a
    folder of files.  Rejected rating lines go to tables of their own with the
    reason.  A profile line that is not JSON, or an id with two different
    rows, fails the import.  ``output_dir`` is then the data folder of other
    jobs.
    """
    output_dir = output_dir or run_dir(spark, "import_data_folder")
    business = profiles.read_business_json(spark, f"{exports_dir}/{BUSINESS_PROFILES}.json")
    user = profiles.read_user_json(spark, f"{exports_dir}/{USER_PROFILES}.json")
    reports = {name: _import_ratings(spark, f"{exports_dir}/{name}.csv", output_dir, name) for name in (TRAIN_RATINGS, VAL_RATINGS)}
    reports[BUSINESS_PROFILES] = _import_profiles(business, "business_id", "stars", table_path(output_dir, BUSINESS_PROFILES))
    reports[USER_PROFILES] = _import_profiles(user, "user_id", "average_stars", table_path(output_dir, USER_PROFILES))
    first, *others = [report.select(F.lit(name).alias("file"), "*") for name, report in reports.items()]
    for report in others:
        first = first.unionByName(report)
    return first
