"""Approximate nearest neighbours by inner product, from a forest of random-projection trees.

Trees are fitted on a bounded sample; every vector is then filed in one leaf
of each tree.  A query walks all trees through one shared priority queue,
nearest split first, until it has its leaves; the vectors of those leaves are
compared with it exactly.  Equal vectors are searched as one.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm.common import read_table
from ratecraft.session import written


QUERIES_AT_ONCE = 1024


class Forest(NamedTuple):
    """``trees`` complete binary trees: node n splits at normals[t, n] . x > offsets[t, n]."""

    normals: np.ndarray
    offsets: np.ndarray
    longest: float  # the longest vector; shorter ones get a last coordinate that fills them up

    @property
    def depth(self) -> int:
        return (self.normals.shape[1] + 1).bit_length() - 1

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors of one length whose angle to a query orders them by inner product."""
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.concatenate([vectors, rest[:, None]], axis=1)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of every vector in each tree, numbered through the forest (n x trees)."""
        lifted = self.lifted(vectors)
        found = np.empty((len(vectors), len(self.normals)), dtype=np.int64)
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            node = np.zeros(len(vectors), dtype=np.int64)
            for _ in range(self.depth):
                right = np.einsum("ij,ij->i", lifted, normals[node]) > offsets[node]
                node = 2 * node + 1 + right
            found[:, tree] = node - len(normals) + tree * (len(normals) + 1)
        return found

    def nearest_leaves(self, query: np.ndarray, count: int) -> list[int]:
        """The ``count`` leaves of all trees whose worst split is passed by the widest margin."""
        lifted = np.append(query / (np.linalg.norm(query) or 1.0) * self.longest, 0.0)
        margins = self.normals @ lifted - self.offsets
        size = margins.shape[1]
        queue = [(-np.inf, tree, 0) for tree in range(len(margins))]
        found: list[int] = []
        while queue and len(found) < count:
            worst, tree, node = heapq.heappop(queue)
            if node >= size:
                found.append(node - size + tree * (size + 1))
                continue
            margin = margins[tree, node]
            heapq.heappush(queue, (max(worst, margin), tree, 2 * node + 1))
            heapq.heappush(queue, (max(worst, -margin), tree, 2 * node + 2))
        return found


def fit_forest(sample: np.ndarray, longest: float, trees: int, depth: int, seed: int = 11) -> Forest:
    """Splits halve the sample at the median of its projection on the line between two of its points."""
    rng = np.random.default_rng(seed)
    size = (1 << depth) - 1
    forest = Forest(np.zeros((trees, size, sample.shape[1] + 1)), np.zeros((trees, size)), longest)
    lifted = forest.lifted(sample)
    for tree in range(trees):
        members = {0: np.arange(len(lifted))}
        for node in range(size):
            rows = members.pop(node)
            pair = lifted[rng.choice(rows, 2)] if len(rows) else np.zeros((2, lifted.shape[1]))
            normal = pair[0] - pair[1]
            if not (length := np.linalg.norm(normal)):
                normal, length = rng.normal(size=lifted.shape[1]), np.sqrt(lifted.shape[1])
            normal = normal / length
            along = lifted[rows] @ normal
            offset = float(np.median(along)) if len(rows) else 0.0
            forest.normals[tree, node], forest.offsets[tree, node] = normal, offset
            members[2 * node + 1], members[2 * node + 2] = rows[along <= offset], rows[along > offset]
    return forest


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that can be searched.

    Left out are null and zero vectors, those with a null or non-finite
    component, and those whose size is not the most frequent one.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "embedding").filter(sound & F.exists("embedding", lambda x: x != 0))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1)
    return rows.join(F.broadcast(sizes.select("size")), F.size("embedding") == F.col("size")).drop("size")


def nearest_vectors(
    vectors: DataFrame,
    is_query,
    k: int = 20,
    trees: int = 8,
    leaves_per_tree: int = 32,
    searched_share: float = 0.15,
    sample_rows: int = 20_000,
    part_rows: int = 8192,
) -> DataFrame:
    """The ``k`` nearest other vectors of every row of ``vectors`` (vec_id, embedding) where ``is_query`` holds.

    Returns (query_id, rank, vec_id, score): score is the inner product in
    double precision, rank starts at 1 with the largest, ties go to the
    smaller vec_id.  Unusable vectors neither ask nor answer (see
    ``usable_vectors``).  At most ``sample_rows`` vectors fit the trees, all
    are filed in them.  A query visits ``searched_share`` of all leaves, which
    finds over nine in ten true neighbours even of vectors without any
    clusters; where there are clusters, more and smaller leaves do.  Leaves and
    their queries are compared in parts of ``part_rows`` rows at most.
    Rows that repeat a vec_id count as vectors of their own.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors).withColumn("asks", F.coalesce(is_query, F.lit(False)))
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id")))
    # One row per distinct vector; its k + 1 smallest ids suffice for any query's k answers.
    first = rows.filter(F.col("place") <= k + 1).groupBy("embedding")
    first = first.agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asking = rows.filter("asks").select("embedding", F.col("vec_id").alias("query_id"))
    asked = asking.select("embedding").distinct().withColumn("asked", F.lit(True))
    distinct = first.join(asked, "embedding", "left").withColumn("key", F.xxhash64("embedding"))
    distinct = written(distinct, "distinct-vectors")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    count, asked_count, longest = distinct.agg(F.count("*"), F.count("asked"), F.max(norm)).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], result)
    sample = distinct.select("embedding", "key").orderBy("key").limit(sample_rows).toPandas()
    sample = np.stack(sample["embedding"].to_numpy()).astype(np.float64)
    depth = int(np.log2(max(1, min(leaves_per_tree, len(sample) / 16))))
    forest = spark.sparkContext.broadcast(fit_forest(sample, longest * (1 + 1e-9), trees, depth))
    visits = max(trees, round(trees * searched_share * (1 << depth)))
    slices = asked_count // part_rows + 1

    @F.arrow_udf("array<long>")
    def leaves(column: pa.Array) -> pa.Array:
        return pa.array(list(forest.value.leaves(_matrix(column))), pa.list_(pa.int64()))

    @F.arrow_udf("array<long>")
    def near_leaves(column: pa.Array) -> pa.Array:
        return pa.array([forest.value.nearest_leaves(v, visits) for v in _matrix(column)], pa.list_(pa.int64()))

    def compare(queries: pa.Table, answers: pa.Table) -> pa.Table:
        """The best k + 1 of one part of a leaf for every query that visits it."""
        if not len(queries) or not len(answers):
            return pa.table({"query": pa.array([], pa.int64()), "answer": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        answers = answers.sort_by("least")
        asked, stored = (_matrix(side["embedding"].combine_chunks()) for side in (queries, answers))
        keys, best, scores = answers["key"].to_numpy(), [], []
        for start in range(0, len(asked), QUERIES_AT_ONCE):
            products = asked[start : start + QUERIES_AT_ONCE] @ stored.T
            wanted = min(k + 1, len(keys))
            last = -np.partition(-products, wanted - 1, axis=1)[:, wanted - 1, None]
            above, ties = products > last, products == last
            ties &= np.cumsum(ties, axis=1) <= wanted - above.sum(axis=1, keepdims=True)
            nearest = np.nonzero(above | ties)[1].reshape(-1, wanted)  # of equal scores, those with smaller ids
            best.append(keys[nearest].ravel())
            scores.append(np.take_along_axis(products, nearest, axis=1).ravel())
        found = np.repeat(queries["key"].to_numpy(), min(k + 1, len(keys)))
        return pa.table({"query": found, "answer": np.concatenate(best), "score": np.concatenate(scores)})

    filed = written(distinct.select("key", F.col("ids")[0].alias("least"), "embedding", F.explode(leaves("embedding")).alias("leaf")), "filed-vectors")
    parts = filed.groupBy("leaf").agg(F.ceil(F.count("*") / part_rows).alias("parts"))  # one row per leaf
    answers = filed.join(F.broadcast(parts), "leaf").withColumn("part", F.pmod("key", "parts"))
    answers = answers.drop("parts").withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    queries = distinct.filter("asked").select("key", "embedding", F.explode(near_leaves("embedding")).alias("leaf"))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    every_part = parts.select(F.col("leaf").alias("leaf"), every_part)
    queries = queries.join(F.broadcast(every_part), "leaf")
    queries = queries.withColumn("slice", F.pmod(F.xxhash64("key"), F.lit(slices)).cast("int"))
    cell = ("leaf", "part", "slice")
    found = queries.groupBy(*cell).cogroup(answers.groupBy(*cell))
    found = found.applyInArrow(compare, "query long, answer long, score double")
    found = found.groupBy("query", "answer").agg(F.max("score").alias("score"))
    found = found.join(distinct.select(F.col("key").alias("answer"), "ids"), "answer")
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])
    found = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
    asking = asking.select("query_id", F.xxhash64("embedding").alias("query"))
    found = asking.join(found, "query").select("query_id", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.filter("vec_id != query_id").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
