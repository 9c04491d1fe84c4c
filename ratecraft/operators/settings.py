"""Error of collaborative filtering under many settings, from one ranked table of candidates.

Candidates are ranked once per request.  A higher least similarity or a smaller
``top_k`` only shortens a request's list, and a higher least support only skips
rows of it, so every setting's neighbours are picked out of the same ranking by
running counts.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.operators.neighbours import CFSnapshot, candidate_cells, request_keys, score_keys_with

CO_RATINGS = (20, 40, 80)
SIMS = (0.0, 0.1, 0.3)
TOP_KS = (5, 10, 20)


def settings_errors(
    requests: DataFrame,
    snapshot: CFSnapshot,
    co_ratings: tuple[int, ...] = CO_RATINGS,
    sims: tuple[float, ...] = SIMS,
    top_ks: tuple[int, ...] = TOP_KS,
) -> DataFrame:
    """One row per setting: ``min_co_ratings, min_sim, top_k, n_neighbours, rmse``.

    ``snapshot`` holds every edge that the mildest setting keeps, with ``n_co``
    and ``sim``.
    """
    grid = list(product(co_ratings, sims, top_ks))
    keys = request_keys(requests)
    candidates = candidate_cells(keys, snapshot.cells, snapshot.edges, ("n_co", "sim"))
    order = Window.partitionBy("user_id", "business_id").orderBy(F.col("sim").desc(), F.col("neighbour_rating").desc(), "neighbour_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    before = {n: F.coalesce(F.sum(F.when(F.col("n_co") >= n, F.col("cnt"))).over(earlier), F.lit(0)).alias(f"before_{n}") for n in co_ratings}
    ranked = candidates.select("*", *before.values())
    ranked = ranked.where(F.least(*(F.col(f"before_{n}") for n in co_ratings)) < max(top_ks)) if len(co_ratings) > 1 else ranked

    sums = []
    for i, (n, sim, k) in enumerate(grid):
        used = F.least(F.col("cnt"), k - F.col(f"before_{n}")).cast("double")
        used = F.when((F.col("n_co") >= n) & (F.col("sim") > sim) & (F.col(f"before_{n}") < k), used)
        sums += [F.sum(F.col("sim") * F.col("neighbour_rating") * used).alias(f"num_{i}"), F.sum(F.abs("sim") * used).alias(f"den_{i}")]
    estimates = ranked.groupBy("user_id", "business_id").agg(*sums)

    nowhere = snapshot.edges.where(F.lit(False))
    fallback = score_keys_with(keys, CFSnapshot(snapshot.cells, snapshot.user_means, snapshot.item_means, snapshot.global_mean, nowhere))
    lines = requests.groupBy("user_id", "business_id", "rating").agg(F.count(F.lit(1)).alias("_lines"))
    scored = lines.join(fallback, ["user_id", "business_id"]).join(estimates, ["user_id", "business_id"], "left")
    errors = []
    for i in range(len(grid)):
        found = F.coalesce(F.col(f"num_{i}") != 0, F.lit(False))
        miss = F.when(found, F.col(f"num_{i}") / F.col(f"den_{i}")).otherwise(F.col("prediction")) - F.col("rating")
        errors += [F.sum(F.when(found, F.col("_lines")).otherwise(0)).alias(f"n_{i}"), F.sum(miss * miss * F.col("_lines")).alias(f"sse_{i}")]
    wide = scored.agg(F.sum("_lines").alias("_total"), *errors)
    rows = [
        F.struct(
            F.lit(n).alias("min_co_ratings"), F.lit(float(sim)).alias("min_sim"), F.lit(k).alias("top_k"),
            F.coalesce(f"n_{i}", F.lit(0)).alias("n_neighbours"), F.sqrt(F.col(f"sse_{i}") / F.col("_total")).alias("rmse"),
        )
        for i, (n, sim, k) in enumerate(grid)
    ]
    return wide.select(F.inline(F.array(*rows)))


def with_best(errors: DataFrame) -> DataFrame:
    """Marks the setting with the lowest error to 6 decimals, ties to the lower settings."""
    order = Window.orderBy(F.round("rmse", 6), "min_co_ratings", "min_sim", "top_k")  # one row per setting
    return errors.withColumn("is_best", F.row_number().over(order) == 1)
