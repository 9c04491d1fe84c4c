"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Anchors are compared with all rows in tiles, a block of anchors against a block
of rows.  A tile keeps what can still count: the best rows of an anchor's label
and, once these positives are known, the first rows of other labels below each.
What is kept goes through a secondary-sort shuffle: the anchor, the descending
score and the row's id are packed into one key, so a partition reads each
anchor's rows from the best down.  Every positive opens a window of scores, and
negatives are given out as they pass; no anchor's rows are held.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm.common import read_table
from ratecraft.session import written

POSITIVES = 5
NEGATIVES = 3
#: A negative scores at least ``LEAST`` and at most ``MOST`` hundredths of its positive.
LEAST, MOST = 50, 95
TILE_ANCHORS = 1 << 15
TILE_ROWS = 1 << 17
SCORES_AT_ONCE = 1 << 22
#: Sums of products stay exact in double precision up to here.
LARGEST_EXACT = float(1 << 53)

KEY = struct.Struct(">QQBQ")  # anchor, inverted score, 0 for a positive or 1, id; each with its sign bit flipped
SIGN = 1 << 63
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable_rows(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector) with components ``floor(scale * x)``.

    Rows without an id or a label, without a vector, or with a null or
    non-finite component are left out.  Equal rows count once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return rows.select("vec_id", F.col("label").cast("long").alias("label"), vector.alias("vector")).distinct()


def _tiled(anchors: DataFrame, rows: DataFrame, per_tile: int, tile, schema: str) -> DataFrame:
    """Applies ``tile(anchors, rows)`` (Arrow tables) to every block of anchors with every block of rows.

    A block is a hash range of ids, so its size is bounded whatever the labels
    or values are.
    """
    n_anchors, n_rows = anchors.count(), rows.count()
    across, down = n_anchors // TILE_ANCHORS + 1, n_rows // per_tile + 1

    def block(count: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    left = anchors.withColumn("across", block(across)).withColumn("down", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
    # Anchors are rows as well: new column identities tell the two sides apart.
    right = rows.select(*(F.col(name).alias(name) for name in rows.columns))
    right = right.withColumn("down", block(down)).withColumn("across", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
    return left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInArrow(tile, schema)


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), -1)


def _scored_slices(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of anchors: the slice, exact integer scores against all rows, the rows' ids and their labels.

    Rows come in ascending order of their ids.
    """
    if not len(anchors) or not len(rows):
        return
    rows = rows.sort_by("vec_id")
    wanted, stored = _vectors(anchors["vector"]), _vectors(rows["vector"])
    if wanted.size and stored.size and np.abs(wanted).max() * np.abs(stored).max() * stored.shape[1] >= LARGEST_EXACT:
        wanted, stored = wanted.astype(np.int64), stored.astype(np.int64)
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    step = max(1, SCORES_AT_ONCE // max(1, len(ids)))
    for start in range(0, len(wanted), step):
        part = slice(start, min(start + step, len(wanted)))
        yield part, (wanted[part] @ stored.T).astype(np.int64), ids, labels


def _first_of_each(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (row, column) of the ``count`` highest allowed scores per row, ties to the lower column."""
    lowest = np.iinfo(np.int64).min
    scores = np.where(allowed, scores, lowest)
    if scores.shape[1] > count:
        least = np.partition(scores, -count, axis=1)[:, -count, None]
        above = scores > least
        ties = scores == least
        ties &= np.cumsum(ties, axis=1) <= count - above.sum(axis=1, keepdims=True)
        scores = np.where(above | ties, scores, lowest)
    return np.nonzero(scores > lowest)


def _best_of_label(positives: int):
    """Tile function: the first rows of each anchor's own label, without the anchor."""

    def tile(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        for part, scores, ids, labels in _scored_slices(anchors, rows):
            allowed = (anchor_labels[part, None] == labels) & (anchor_ids[part, None] != ids)
            a, r = _first_of_each(scores, allowed, positives)
            found.append((anchor_ids[part][a], ids[r], scores[a, r]))
        return _table(found, ("anchor_id", "id", "score"))

    return tile


def _first_in_windows(negatives: int):
    """Tile function: per anchor and positive score, the first rows of other labels within its window."""

    def tile(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        bounds = anchors["positive_score"].to_numpy()
        for part, scores, ids, labels in _scored_slices(anchors, rows):
            allowed = anchor_labels[part, None] != labels
            allowed &= (100 * scores <= MOST * bounds[part, None]) & (100 * scores >= LEAST * bounds[part, None])
            a, r = _first_of_each(scores, allowed, negatives)
            found.append((anchor_ids[part][a], ids[r], scores[a, r]))
        return _table(found, ("anchor_id", "id", "score")).group_by(["anchor_id", "id", "score"]).aggregate([])

    return tile


def _table(parts: list[tuple[np.ndarray, ...]], names: tuple[str, ...]) -> pa.Table:
    columns = [np.concatenate(column) for column in zip(*parts)] if parts else [np.zeros(0, dtype=np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def packed_key(anchor: int, score: int, is_negative: bool, vec_id: int) -> bytes:
    """25 bytes that sort by anchor, descending score, positives first, then id."""
    return KEY.pack(anchor + SIGN, SIGN - 1 - score, is_negative, vec_id + SIGN)


def negatives_in_windows(keys: Iterator[tuple[bytes, None]], negatives: int = NEGATIVES) -> Iterator[tuple]:
    """Streams sorted keys: each positive opens a window, each negative goes to the windows it falls in.

    Holds the open windows of one anchor only.
    """
    current, windows = None, []
    for key, _ in keys:
        anchor, score, is_negative, vec_id = KEY.unpack(key)
        anchor, score, vec_id = anchor - SIGN, SIGN - 1 - score, vec_id - SIGN
        if anchor != current:
            current, windows = anchor, []
        if not is_negative:
            windows.append([vec_id, score, 0])
            continue
        # Scores only fall, so a window that is full or lies above the score is done.
        windows = [w for w in windows if w[2] < negatives and 100 * score >= LEAST * w[1]]
        for window in windows:
            if 100 * score <= MOST * window[1]:
                window[2] += 1
                yield anchor, window[0], window[2], vec_id, window[1], score


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """For each anchor and each of its ``positives``, the first ``negatives`` rows of other labels in its window.

    ``rows`` holds (vec_id, label, vector) as :func:`usable_rows` gives it,
    ``anchors`` some of these rows.  Nearness is the inner product; higher scores
    come first, ties by smaller vec_id.  A positive's window reaches from 50 to
    95 hundredths of its score, so a positive below zero has none.  An anchor
    without positives or negatives gives no rows.  All vectors must have the same
    length.  Different rows with one vec_id are all searched, and as anchors they
    share their results; no row is a positive of its own vec_id.
    """
    spark = rows.sparkSession
    per_tile = min(tile_rows, rows.count() // (2 * spark.sparkContext.defaultParallelism) + 1)
    schema = "anchor_id long, id long, score long"
    best = _tiled(anchors, rows, per_tile, _best_of_label(positives), schema)
    order = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "id")
    best = best.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives)
    best = written(best.select("anchor_id", "id", "score"), "positives")

    scores = best.filter("score >= 0").select(F.col("anchor_id").alias("vec_id"), F.col("score").alias("positive_score")).distinct()
    windows = anchors.join(scores, "vec_id")
    near = _tiled(windows, rows, per_tile, _first_in_windows(negatives), schema).distinct()
    kept = written(best.withColumn("is_negative", F.lit(False)).union(near.withColumn("is_negative", F.lit(True))), "scored-pairs")

    parts = max(spark.sparkContext.defaultParallelism, kept.rdd.getNumPartitions())
    keys = kept.rdd.map(lambda row: (packed_key(row.anchor_id, row.score, row.is_negative, row.id), None))
    ordered = keys.repartitionAndSortWithinPartitions(parts, lambda key: zlib.crc32(key[:8]))
    mined = ordered.mapPartitions(lambda part: negatives_in_windows(part, negatives))
    return spark.createDataFrame(mined, RESULT)


def hard_negative_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every 50th embedding; every 7th row counts to the label after its own."""
    rows = usable_rows(read_table(spark, data_dir, "embeddings"))
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = written(rows.withColumn("label", shifted), "integer-vectors")
    return hard_negatives(rows, rows.filter("vec_id % 50 = 0"))
