"""Both candidate routes are taken and together equal the single-route search."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratecraft.operators import neighbours, similarity
from ratecraft.sources.ratings import train_lines, val_lines
from tests.conftest import data_dir


def test_routes_cover_all_candidates_exactly(spark):
    folder = data_dir("odd")
    train = train_lines(spark, folder)
    edges = similarity.similarity_edges(train)
    keys = neighbours.request_keys(val_lines(spark, folder))
    cells = neighbours.neighbour_cells(train)

    directed = similarity.directed_edges(edges).select("business_id", "neighbour_id", "sim")
    degree = directed.groupBy("business_id").agg(F.count(F.lit(1)).alias("d"))
    history = cells.groupBy("user_id").agg(F.count(F.lit(1)).alias("h"))
    sized = keys.join(degree, "business_id").join(history, "user_id")
    assert sized.where("d <= h").count() > 0 and sized.where("d > h").count() > 0

    cols = ["user_id", "business_id", "neighbour_id", "neighbour_rating", "cnt", "sim"]
    single = keys.join(directed, "business_id").join(cells, ["user_id", "neighbour_id"]).select(*cols)
    routed = neighbours.candidate_cells(keys, cells, edges).select(*cols)
    assert routed.count() == single.count()
    assert routed.exceptAll(single).count() == 0 and single.exceptAll(routed).count() == 0
