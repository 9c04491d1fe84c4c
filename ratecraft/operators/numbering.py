"""Consecutive numbers for the rows of a table, in a given order, without a single sorting task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.session import written

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def numbered(rows: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """``rows`` with a long column ``name``: 1, 2, 3, ... in ``order``.

    The rows are sorted by range over all tasks and written once; each range
    then adds the sizes of the ranges before it, a table of one row per task.
    Rows that tie in ``order`` are numbered in an arbitrary order.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = written(placed, f"numbered-{name}").withColumn("_range", F.shiftright("_at", _ROW_BITS))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    sizes = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1)
    found = placed.join(F.broadcast(sizes), "_range").withColumn(name, F.col("_before") + within + 1)
    return found.select(*rows.columns, name)
