"""Item-based collaborative filtering: neighbours, top-k and the fallback chain.

For a request (user ``u``, business ``i``) the candidates are ``u``'s
training lines on businesses with a kept similarity edge to ``i``.  The ten
best by (sim desc, rating desc, business id asc) are the neighbours and the
prediction is their similarity-weighted mean rating.  Without neighbours the
prediction falls back to the mean of the user's and the business's mean
rating, then to either mean alone, then to the global mean.

Scale notes
-----------
* Requests are scored once per distinct (user, business) and joined back,
  so repeated request lines do not multiply work.
* Each request finds its candidates from the cheaper side: the edges of its
  business (work = degree) or the user's cells (work = history), chosen per
  request from two small counts, then a key lookup on the other side.  A
  user or a business holding a large share of all lines therefore never
  multiplies with the other's size.
* Training lines enter as (user, business, rating) cells with a copy count;
  top-k takes copies from a cell until ``k`` lines are used, which is the
  same as ranking the copies one by one.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.operators.aggregates import global_mean_rating, item_mean_rating, user_mean_rating
from ratecraft.operators.similarity import directed_edges, rated_value_cells
from ratecraft.session import written

TOP_K = 10

# Prediction sources, in fallback order.
NEIGHBOURS = "neighbours"
USER_ITEM_MEAN = "user_item_mean"
USER_MEAN = "user_mean"
ITEM_MEAN = "item_mean"
GLOBAL_MEAN = "global_mean"
SOURCES = (NEIGHBOURS, USER_ITEM_MEAN, USER_MEAN, ITEM_MEAN, GLOBAL_MEAN)


def request_keys(requests: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id) of the request lines."""
    return requests.select("user_id", "business_id").distinct()


def neighbour_cells(train: DataFrame) -> DataFrame:
    """Training lines as ``user_id, neighbour_id, neighbour_rating, cnt`` cells."""
    return rated_value_cells(train).select(
        "user_id",
        F.col("business_id").alias("neighbour_id"),
        F.col("rating").alias("neighbour_rating"),
        "cnt",
    )


def candidate_cells(
    keys: DataFrame, cells: DataFrame, edges: DataFrame, edge_columns: tuple[str, ...] = ("sim",)
) -> DataFrame:
    """Candidates per request, one row per (neighbour, rating) cell with ``cnt`` lines.

    ``cells`` come from :func:`neighbour_cells`.  Each request takes the
    cheaper of two exact routes, chosen from two small per-key counts:

    * *by business*: the edges of the requested business, then a key lookup
      of the user's cell on each neighbour; work is the business's degree;
    * *by user*: the user's cells, then a key lookup of the edge between the
      requested business and each of them; work is the user's history.

    A hot business and a heavy user are then each reached from their cheap
    side, and no request costs more than the smaller of the two.
    Columns: ``user_id, business_id, neighbour_id, neighbour_rating, cnt`` and ``edge_columns``.
    """
    directed = directed_edges(edges).select("business_id", "neighbour_id", *edge_columns)
    degree = written(directed.groupBy("business_id").agg(F.count(F.lit(1)).alias("_degree")), "degrees")
    # Lines on businesses without an edge are never candidates; most are gone before any is dealt out.
    cells = cells.join(degree.select(F.col("business_id").alias("neighbour_id")), "neighbour_id", "left_semi")
    history = cells.groupBy("user_id").agg(F.count(F.lit(1)).alias("_history"))
    sized = keys.join(degree, "business_id").join(history, "user_id")
    by_business = sized.where(F.col("_degree") <= F.col("_history")).select("user_id", "business_id")
    by_user = sized.where(F.col("_degree") > F.col("_history")).select("user_id", "business_id")

    from_business = by_business.join(directed, "business_id").join(cells, ["user_id", "neighbour_id"])

    pair = edges.select("business_a", "business_b", *edge_columns)
    from_user = (
        by_user.join(cells, "user_id")
        .where(F.col("neighbour_id") != F.col("business_id"))
        .withColumn("business_a", F.least("business_id", "neighbour_id"))
        .withColumn("business_b", F.greatest("business_id", "neighbour_id"))
        .join(pair, ["business_a", "business_b"])
    )
    columns = ["user_id", "business_id", "neighbour_id", "neighbour_rating", "cnt", *edge_columns]
    return from_business.select(*columns).unionByName(from_user.select(*columns))


def _request_order() -> Window:
    return Window.partitionBy("user_id", "business_id").orderBy(
        F.col("sim").desc(), F.col("neighbour_rating").desc(), F.col("neighbour_id").asc()
    )


def top_k_cells(candidates: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Cells that hold the ``top_k`` best lines per request, with ``take`` lines each.

    Adds ``first_rank``: the rank of the first line taken from the cell.
    Cells are distinct in the order fields, so the row-number filter keeps a
    superset of what is needed and lets Spark cut each group early.
    """
    order = _request_order()
    head = candidates.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= top_k)
    before = F.coalesce(F.sum("cnt").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        head.withColumn("_before", before)
        .where(F.col("_before") < F.lit(top_k))
        .withColumn("take", F.least(F.col("cnt"), F.lit(top_k) - F.col("_before")))
        .withColumn("first_rank", (F.col("_before") + 1).cast("int"))
        .drop("_rn", "_before")
    )


def expand_ranks(cells: DataFrame) -> DataFrame:
    """One row per kept line with its ``rank``."""
    return cells.select(
        "user_id",
        "business_id",
        F.explode(F.sequence(F.col("first_rank"), F.col("first_rank") + F.col("take").cast("int") - 1)).alias(
            "rank"
        ),
        "neighbour_id",
        "neighbour_rating",
        "sim",
    )


def weighted_estimates(candidates: DataFrame, top_k: int = TOP_K, cut_early: bool = True) -> DataFrame:
    """``user_id, business_id, n_neighbours, num, estimate`` per request with candidates.

    One sort-based window pass per request: lines are taken from cells in
    rank order until ``top_k`` are used, running sums accumulate in that
    order, and the last cell that contributes carries the totals.  No hash
    aggregation over (request, cell) keys is needed, and the summation order
    is fixed by the ranking.  ``cut_early`` ranks cells before the shuffle as
    well; leave it out where most requests have fewer than ``top_k`` cells.
    """
    order = _request_order()
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.coalesce(F.sum("cnt").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Cells hold a line at least, so no cell after the first top_k is used; the filter cuts groups before the shuffle.
    head = candidates
    if cut_early:
        head = candidates.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= top_k)
    taken = head.withColumn("_before", before).withColumn(
        "_take", F.greatest(F.lit(0), F.least(F.col("cnt"), F.lit(top_k) - F.col("_before")))
    )
    take = F.col("_take").cast("double")
    sums = (
        taken.withColumn("num", F.sum(F.col("sim") * F.col("neighbour_rating") * take).over(running))
        .withColumn("_den", F.sum(F.abs(F.col("sim")) * take).over(running))
        .withColumn("n_neighbours", F.sum("_take").over(running).cast("int"))
        .withColumn("_next_take", F.lead("_take").over(order))
    )
    last = sums.where((F.col("_take") > 0) & (F.col("_next_take").isNull() | (F.col("_next_take") == 0)))
    return last.select(
        "user_id", "business_id", "n_neighbours", "num", (F.col("num") / F.col("_den")).alias("estimate")
    )


@dataclass
class CFSnapshot:
    """Everything CF scoring reads from the training lines, as tables."""

    cells: DataFrame
    user_means: DataFrame
    item_means: DataFrame
    global_mean: DataFrame
    edges: DataFrame

    _PARTS = ("cells", "user_means", "item_means", "global_mean", "edges")

    def save(self, path: str) -> None:
        for part in self._PARTS:
            getattr(self, part).write.mode("errorifexists").parquet(os.path.join(path, part))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CFSnapshot:
        return cls(*[spark.read.parquet(os.path.join(path, part)) for part in cls._PARTS])


def cf_snapshot(train: DataFrame, edges: DataFrame) -> CFSnapshot:
    """Cells, user, business and global means of ``train`` with the kept ``edges``."""
    return CFSnapshot(
        cells=neighbour_cells(train),
        user_means=user_mean_rating(train).select("user_id", F.col("mean_rating").alias("_user_mean")),
        item_means=item_mean_rating(train).select("business_id", F.col("mean_rating").alias("_item_mean")),
        global_mean=global_mean_rating(train),
        edges=edges,
    )


def score_keys_with(keys: DataFrame, snapshot: CFSnapshot, top_k: int = TOP_K) -> DataFrame:
    """CF prediction and source for each distinct request key, from a snapshot."""
    estimates = weighted_estimates(candidate_cells(keys, snapshot.cells, snapshot.edges), top_k)
    scored = (
        keys.join(estimates.select("user_id", "business_id", "num", "estimate"), ["user_id", "business_id"], "left")
        .join(snapshot.user_means, "user_id", "left")
        .join(snapshot.item_means, "business_id", "left")
        .crossJoin(F.broadcast(snapshot.global_mean))
    )
    has_neighbours = F.col("num").isNotNull() & (F.col("num") != 0)
    u, i = F.col("_user_mean"), F.col("_item_mean")
    prediction = (
        F.when(has_neighbours, F.col("estimate"))
        .when(u.isNotNull() & i.isNotNull(), (i + u) / 2)
        .when(u.isNotNull(), u)
        .when(i.isNotNull(), i)
        .otherwise(F.col("global_mean"))
    )
    source = (
        F.when(has_neighbours, F.lit(NEIGHBOURS))
        .when(u.isNotNull() & i.isNotNull(), F.lit(USER_ITEM_MEAN))
        .when(u.isNotNull(), F.lit(USER_MEAN))
        .when(i.isNotNull(), F.lit(ITEM_MEAN))
        .otherwise(F.lit(GLOBAL_MEAN))
    )
    return scored.select("user_id", "business_id", prediction.alias("prediction"), source.alias("source"))


def score_keys(keys: DataFrame, train: DataFrame, edges: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """CF prediction and source for each distinct request key."""
    return score_keys_with(keys, cf_snapshot(train, edges), top_k)


def score_requests_with(requests: DataFrame, snapshot: CFSnapshot, top_k: int = TOP_K) -> DataFrame:
    """One CF score per request line from a snapshot."""
    scores = score_keys_with(request_keys(requests), snapshot, top_k)
    return requests.select("user_id", "business_id", "rating").join(scores, ["user_id", "business_id"])


def score_requests(requests: DataFrame, train: DataFrame, edges: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """One CF score per request line: ``user_id, business_id, rating, prediction, source``."""
    return score_requests_with(requests, cf_snapshot(train, edges), top_k)
