"""Training lines whose ids are numbers, and requests coded and scored with them.

Ids are random texts that compression doesn't shorten.  A job that deals out
lines, requests or candidates many times numbers both kinds of ids once, works
on the numbers, and names only the rows that it returns.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.operators.neighbours import TOP_K, CFSnapshot, request_keys, score_keys_with
from ratecraft.operators.numbering import numbered
from ratecraft.operators.similarity import rated_value_cells
from ratecraft.session import written


def _absent(key: str) -> Column:
    """A negative number for an id without training lines: such ids have fallbacks only, so two may share one."""
    return -1 - F.shiftrightunsigned(F.xxhash64(key), 2)


@dataclass
class IdNumbers:
    """``users`` and ``businesses`` of the training lines with their ``number``, from 1; those of businesses ascend with the ids."""

    users: DataFrame
    businesses: DataFrame

    _TABLES = ("users", "businesses")

    def save(self, path: str) -> None:
        for table in self._TABLES:
            getattr(self, table).write.mode("errorifexists").parquet(os.path.join(path, table))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IdNumbers:
        return IdNumbers(*[spark.read.parquet(os.path.join(path, table)) for table in cls._TABLES])

    def coded(self, requests: DataFrame, columns: Sequence[str]) -> DataFrame:
        """``columns`` of every request line with its ``user_number`` and ``business_number``, written once."""
        users = self.users.select("user_id", F.col("number").alias("user_number"))
        businesses = self.businesses.select("business_id", F.col("number").alias("business_number"))
        found = requests.join(users, "user_id", "left").join(businesses, "business_id", "left")
        numbers = [F.coalesce(f"{kind}_number", _absent(f"{kind}_id")).alias(f"{kind}_number") for kind in ("user", "business")]
        return written(found.select(*columns, *numbers), "coded_requests")

    def named(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the ids themselves in ``user_id``, ``business_id`` and, if there is one, ``neighbour_id``."""
        columns = rows.columns
        for column, ids in (("user_id", self.users), ("business_id", self.businesses), ("neighbour_id", self.businesses)):
            if column in columns:
                names = ids.select(F.col("number").alias(column), F.col(ids.columns[0]).alias("_name"))
                rows = rows.join(names, column).drop(column).withColumnRenamed("_name", column)
        return rows.select(*columns)


@dataclass
class NumberedTraining(IdNumbers):
    """Id numbers with the training ``cells`` (user_id, business_id, rating, cnt) that hold them."""

    cells: DataFrame


def numbered_training(lines: DataFrame) -> NumberedTraining:
    """Collapse ``lines`` to cells and number their ids.

    Businesses come first, so lines are dealt out by user with one text each.
    That serves the cells and the users' numbers alike: a user's number comes
    from the smallest row id of their cells.
    """
    businesses = numbered(lines.select("business_id").distinct(), ["business_id"], "number")
    coded = lines.join(businesses, "business_id").drop("business_id").withColumnRenamed("number", "business_id")
    cells = rated_value_cells(coded.repartition("user_id")).withColumn("_row", F.monotonically_increasing_id())
    number = F.min("_row").over(Window.partitionBy("user_id")) + 1
    cells = written(cells.withColumn("_user", number).drop("_row"), "numbered_cells")
    users = cells.groupBy("user_id").agg(F.min("_user").alias("number"))
    return NumberedTraining(users, businesses, cells.select(F.col("_user").alias("user_id"), "business_id", "rating", "cnt"))


def by_number(coded: DataFrame, *columns: str) -> DataFrame:
    """Coded requests as ``user_id, business_id`` numbers and ``columns``."""
    return coded.select(F.col("user_number").alias("user_id"), F.col("business_number").alias("business_id"), *columns)


def score_lines(
    requests: DataFrame, ids: IdNumbers, snapshot: CFSnapshot, columns: Sequence[str], top_k: int = TOP_K
) -> DataFrame:
    """CF ``prediction`` and ``source`` of every request line, with ``columns`` of it and its id numbers.

    ``snapshot`` holds numbers, as :func:`numbered_training` gives them.
    """
    coded = ids.coded(requests, columns)
    scores = score_keys_with(request_keys(by_number(coded)), snapshot, top_k)
    scores = scores.withColumnsRenamed({"user_id": "user_number", "business_id": "business_number"})
    return coded.join(scores, ["user_number", "business_number"])
