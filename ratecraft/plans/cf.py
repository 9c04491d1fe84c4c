"""Collaborative-filtering jobs over the training and validation exports.

All similarities and means use valid training lines only; validation lines
are the requests.  Parameters default to the standard thresholds: pairs
need 40 co-ratings, kept edges need a similarity above 0.1, and a request
uses its 10 best neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.metrics import rmse, squared_error
from ratecraft.operators import aggregates, neighbours, similarity, training
from ratecraft.operators.neighbours import TOP_K
from ratecraft.operators.similarity import MIN_CO_RATINGS, MIN_SIM
from ratecraft.plans.sql_common import CF_CTES, PAIR_CTES, RATING_CTES
from ratecraft.session import written
from ratecraft.sources.ratings import train_lines, val_lines


def _edges(train: DataFrame, min_co_ratings: int, min_sim: float) -> DataFrame:
    return kept_edges(train, min_co_ratings, min_sim)


def kept_edges(train: DataFrame, min_co_ratings: int = MIN_CO_RATINGS, min_sim: float = MIN_SIM) -> DataFrame:
    """The kept similarity graph, written once so that scoring reads it as a table."""
    return written(similarity.similarity_edges(train, min_co_ratings, min_sim), "similarity_edges")


def training_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid training lines collapsed once to (user, business, rating) cells."""
    return similarity.training_cells(train_lines(spark, data_dir))


def numbered_training(spark: SparkSession, data_dir: str) -> training.NumberedTraining:
    """Valid training lines as cells whose ids are numbers."""
    return training.numbered_training(train_lines(spark, data_dir))


def line_scores(
    spark: SparkSession,
    data_dir: str,
    train: training.NumberedTraining,
    columns: tuple[str, ...],
    min_co_ratings: int = MIN_CO_RATINGS,
    min_sim: float = MIN_SIM,
    top_k: int = TOP_K,
) -> DataFrame:
    """CF prediction for every valid validation line, copies included, with ``columns`` of the line and its id numbers."""
    snapshot = neighbours.cf_snapshot(train.cells, _edges(train.cells, min_co_ratings, min_sim))
    return training.score_lines(val_lines(spark, data_dir), train, snapshot, columns, top_k)


def cf_scores(spark: SparkSession, data_dir: str, *args, **params) -> DataFrame:
    """CF prediction for every valid validation line, copies included; parameters as in :func:`line_scores`."""
    columns = ("user_id", "business_id", "rating")
    scores = line_scores(spark, data_dir, numbered_training(spark, data_dir), columns, *args, **params)
    return scores.select(*columns, "prediction", "source")


def item_cf_validation_scores(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Predict each validation rating by item-based CF with the fallback chain."""
    return cf_scores(spark, data_dir, **params)


ITEM_CF_VALIDATION_SCORES_SQL = f"WITH {RATING_CTES}, {PAIR_CTES}, {CF_CTES} SELECT * FROM cf"


def item_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating and line count per business."""
    return aggregates.item_mean_rating(train_lines(spark, data_dir))


ITEM_MEAN_RATING_SQL = f"""WITH {RATING_CTES}
SELECT business_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM train GROUP BY business_id"""


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating and line count per user."""
    return aggregates.user_mean_rating(train_lines(spark, data_dir))


USER_MEAN_RATING_SQL = f"""WITH {RATING_CTES}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM train GROUP BY user_id"""


def user_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's training lines as one list ordered by business id, then rating."""
    return aggregates.user_rating_history(train_lines(spark, data_dir))


USER_RATING_HISTORY_SQL = f"""WITH {RATING_CTES}
SELECT user_id, count(*) AS n_ratings,
       list({{'business_id': business_id, 'rating': rating}} ORDER BY business_id, rating) AS history
FROM train GROUP BY user_id"""


def co_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of one user's training lines on two businesses, lower id first."""
    return similarity.co_rating_pairs(training_cells(spark, data_dir))


CO_RATING_PAIRS_SQL = f"WITH {RATING_CTES}, {PAIR_CTES} SELECT * FROM pairs"


def co_rating_support(spark: SparkSession, data_dir: str, min_co_ratings: int = MIN_CO_RATINGS) -> DataFrame:
    """Co-rating count and distinct raters per pair with enough support."""
    stats = similarity.pair_statistics(training_cells(spark, data_dir), min_co_ratings)
    return stats.select("business_a", "business_b", "n_co", "n_raters")


CO_RATING_SUPPORT_SQL = f"""WITH {RATING_CTES}, {PAIR_CTES}
SELECT business_a, business_b, n_co, n_raters FROM stats WHERE n_co >= 40"""


def item_pair_pearson(spark: SparkSession, data_dir: str, min_co_ratings: int = MIN_CO_RATINGS) -> DataFrame:
    """Pearson similarity of every pair with at least ``min_co_ratings`` co-ratings."""
    return similarity.item_pair_pearson(training_cells(spark, data_dir), min_co_ratings)


ITEM_PAIR_PEARSON_SQL = f"""WITH {RATING_CTES}, {PAIR_CTES}
SELECT business_a, business_b, n_co, sim FROM pearson"""


def item_similarity_edges(
    spark: SparkSession, data_dir: str, min_co_ratings: int = MIN_CO_RATINGS, min_sim: float = MIN_SIM
) -> DataFrame:
    """The kept similarity graph."""
    return _edges(training_cells(spark, data_dir), min_co_ratings, min_sim)


ITEM_SIMILARITY_EDGES_SQL = f"WITH {RATING_CTES}, {PAIR_CTES} SELECT * FROM edges"


def _numbered_candidates(spark: SparkSession, data_dir: str) -> tuple[training.NumberedTraining, DataFrame]:
    """Candidates per distinct request, by number, and the training lines that name them."""
    train = numbered_training(spark, data_dir)
    keys = neighbours.request_keys(training.by_number(train.coded(val_lines(spark, data_dir), ())))
    edges = _edges(train.cells, MIN_CO_RATINGS, MIN_SIM)
    return train, neighbours.candidate_cells(keys, neighbours.neighbour_cells(train.cells), edges)


def neighbour_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct request, the user's training lines linked to the requested business."""
    train, cells = _numbered_candidates(spark, data_dir)
    return train.named(cells).select(
        "user_id",
        "business_id",
        "neighbour_id",
        "neighbour_rating",
        "sim",
        F.explode(F.sequence(F.lit(1), F.col("cnt"))).alias("_copy"),
    ).drop("_copy")


NEIGHBOUR_CANDIDATES_SQL = f"""WITH {RATING_CTES}, {PAIR_CTES}, {CF_CTES}
SELECT user_id, business_id, neighbour_id, neighbour_rating, sim FROM cand"""


def top_k_neighbours(spark: SparkSession, data_dir: str, top_k: int = TOP_K) -> DataFrame:
    """The ``top_k`` best candidates per request, ranked 1, 2, ..."""
    train, cells = _numbered_candidates(spark, data_dir)
    return neighbours.expand_ranks(train.named(neighbours.top_k_cells(cells, top_k)))


TOP_K_NEIGHBOURS_SQL = f"""WITH {RATING_CTES}, {PAIR_CTES}, {CF_CTES}
SELECT user_id, business_id, rank, neighbour_id, neighbour_rating, sim FROM top"""


def neighbour_weighted_rating(spark: SparkSession, data_dir: str, top_k: int = TOP_K) -> DataFrame:
    """Similarity-weighted mean neighbour rating per request with neighbours."""
    train, cells = _numbered_candidates(spark, data_dir)
    est = neighbours.weighted_estimates(cells, top_k)
    return train.named(est.select("user_id", "business_id", "n_neighbours", "estimate"))


NEIGHBOUR_WEIGHTED_RATING_SQL = f"""WITH {RATING_CTES}, {PAIR_CTES}, {CF_CTES}
SELECT user_id, business_id, n_neighbours, estimate FROM est"""


def cf_validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and mean of the CF predictions over all validation lines."""
    scores = line_scores(spark, data_dir, numbered_training(spark, data_dir), ("rating",))
    return scores.agg(
        F.count(F.lit(1)).alias("n"),
        rmse(F.col("prediction"), F.col("rating")).alias("rmse"),
        F.avg("prediction").alias("mean_prediction"),
    )


CF_VALIDATION_RMSE_SQL = f"""WITH {RATING_CTES}, {PAIR_CTES}, {CF_CTES}
SELECT count(*) AS n, sqrt(avg((prediction - rating) * (prediction - rating))) AS rmse,
       avg(prediction) AS mean_prediction FROM cf"""


def cf_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count, share and RMSE of each prediction source."""
    scores = line_scores(spark, data_dir, numbered_training(spark, data_dir), ("rating",))
    per_source = scores.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(squared_error(F.col("prediction"), F.col("rating"))).alias("_sse"),
    )
    total = per_source.agg(F.sum("n").alias("_total"))
    return per_source.crossJoin(F.broadcast(total)).select(
        "source",
        "n",
        (F.col("n") / F.col("_total")).alias("share"),
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
    )


CF_SOURCE_BREAKDOWN_SQL = f"""WITH {RATING_CTES}, {PAIR_CTES}, {CF_CTES}
SELECT source, count(*) AS n, count(*) / (SELECT count(*) FROM cf) AS share,
       sqrt(avg((prediction - rating) * (prediction - rating))) AS rmse
FROM cf GROUP BY source"""


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the global, user and business mean baselines."""
    train = train_lines(spark, data_dir)
    val = val_lines(spark, data_dir).select("user_id", "business_id", "rating")
    users = aggregates.user_mean_rating(train).select("user_id", F.col("mean_rating").alias("_u"))
    items = aggregates.item_mean_rating(train).select("business_id", F.col("mean_rating").alias("_i"))
    g = F.col("global_mean")
    scored = (
        val.join(users, "user_id", "left")
        .join(items, "business_id", "left")
        .crossJoin(F.broadcast(aggregates.global_mean_rating(train)))
    )
    y = F.col("rating")
    wide = scored.agg(
        F.count(F.lit(1)).alias("n"),
        rmse(g, y).alias("global_mean"),
        rmse(F.coalesce(F.col("_u"), g), y).alias("user_mean"),
        rmse(F.coalesce(F.col("_i"), g), y).alias("business_mean"),
    )
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("baseline"), F.col("n").alias("n"), F.col(name).alias("rmse"))
                    for name in ("global_mean", "user_mean", "business_mean")
                ]
            )
        ).alias("b")
    ).select("b.*")


BASELINE_RMSE_SQL = f"""WITH {RATING_CTES},
um AS (SELECT user_id, avg(rating) AS m FROM train GROUP BY user_id),
im AS (SELECT business_id, avg(rating) AS m FROM train GROUP BY business_id),
gm AS (SELECT avg(rating) AS m FROM train),
p AS (
  SELECT v.rating, gm.m AS g, coalesce(um.m, gm.m) AS u, coalesce(im.m, gm.m) AS i
  FROM val v LEFT JOIN um ON um.user_id = v.user_id LEFT JOIN im ON im.business_id = v.business_id CROSS JOIN gm
)
SELECT 'global_mean' AS baseline, count(*) AS n, sqrt(avg((g - rating) * (g - rating))) AS rmse FROM p
UNION ALL SELECT 'user_mean', count(*), sqrt(avg((u - rating) * (u - rating))) FROM p
UNION ALL SELECT 'business_mean', count(*), sqrt(avg((i - rating) * (i - rating))) FROM p"""


# Activity buckets of a user's training line count: (label, lowest count).
ACTIVITY_BUCKETS = (("0", 0), ("1-4", 1), ("5-19", 5), ("20-99", 20), ("100+", 100))


def _activity_bucket(n):
    bucket = F.lit(ACTIVITY_BUCKETS[0][0])
    for label, low in ACTIVITY_BUCKETS[1:]:
        bucket = F.when(n >= low, F.lit(label)).otherwise(bucket)
    return bucket


def rmse_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """CF error on validation by the user's number of training lines."""
    train = numbered_training(spark, data_dir)
    scores = line_scores(spark, data_dir, train, ("rating",))
    counts = aggregates.user_mean_rating(train.cells).select(F.col("user_id").alias("user_number"), "n_ratings")
    bucketed = scores.join(counts, "user_number", "left").withColumn(
        "bucket", _activity_bucket(F.coalesce(F.col("n_ratings"), F.lit(0)))
    )
    return bucketed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"),
        rmse(F.col("prediction"), F.col("rating")).alias("rmse"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
    )


RMSE_BY_USER_ACTIVITY_SQL = f"""WITH {RATING_CTES}, {PAIR_CTES}, {CF_CTES},
b AS (
  SELECT cf.*, CASE WHEN coalesce(um.n, 0) >= 100 THEN '100+' WHEN coalesce(um.n, 0) >= 20 THEN '20-99'
                    WHEN coalesce(um.n, 0) >= 5 THEN '5-19' WHEN coalesce(um.n, 0) >= 1 THEN '1-4' ELSE '0' END AS bucket
  FROM cf LEFT JOIN um ON um.user_id = cf.user_id
)
SELECT bucket, count(*) AS n, sqrt(avg((prediction - rating) * (prediction - rating))) AS rmse,
       avg(rating) AS mean_rating FROM b GROUP BY bucket"""

