"""Co-rating pairs and item-to-item Pearson similarity.

Two training lines of one user on two different businesses form a co-rating
pair, stored once with the lower business id first (binary order).  Pair
statistics are integer sums, so they are exact, merge in any order and can
be partially aggregated before the shuffle.

Scale notes
-----------
* Lines are first collapsed to *cells*, one per (user, business), holding the
  line count and rating sums.  Copies and updated reviews then cost one row,
  and pair sums are recovered exactly by weighting with the counts.
* A user with ``d`` cells emits ``d(d-1)/2`` pairs.  Users above ``block``
  cells are salted over a ``g x g`` grid (``g = ceil(d / block)``): each cell
  goes to one grid row on the left side and one grid column on the right
  side, so every pair is produced exactly once and no task sees more than
  about ``block**2`` pairs of one user.  Ordinary users have ``g = 1`` and are
  not replicated.
* Businesses that cannot reach ``min_co_ratings`` are removed before the
  self-join: a pair's count is at most the sum, over the raters of one side,
  of their lines there times the largest line count of any of their cells.
  The bound holds with copies and repeated keys, so pruning never changes a
  result.
* Businesses are numbered in id order before the self-join, and named again
  once unsupported pairs are gone: pairs outnumber the lines many times.
* Both the self-join and the sums run in as many tasks as the pairs need, not
  the cells, which are few: a task then never holds more pairs than fit in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.metrics import pearson_from_sums
from ratecraft.operators.numbering import numbered
from ratecraft.session import run_dir, written

# Default thresholds of the similarity graph: co-ratings a pair needs, and the similarity an edge must exceed.
MIN_CO_RATINGS = 40
MIN_SIM = 0.1
# Largest number of one user's cells on one side of a grid cell.
DEFAULT_BLOCK = 2048
# Pairs that one task makes, or whose sums it keeps.
PAIRS_PER_TASK = 1 << 20


def line_weight(lines: DataFrame) -> Column:
    """How many lines a row stands for: its ``cnt`` column, else 1.

    Operators accept raw lines or lines already collapsed to cells with a
    copy count, so a job can collapse its input once and reuse it.
    """
    return F.col("cnt").cast("long") if "cnt" in lines.columns else F.lit(1).cast("long")


def rating_cells(lines: DataFrame) -> DataFrame:
    """One row per (user, business): line count ``cnt``, rating sum ``s``, square sum ``q``."""
    r = F.col("rating").cast("long")
    w = line_weight(lines)
    return lines.groupBy("user_id", "business_id").agg(
        F.sum(w).alias("cnt"),
        F.sum(r * w).alias("s"),
        F.sum(r * r * w).alias("q"),
    )


def rated_value_cells(lines: DataFrame) -> DataFrame:
    """One row per (user, business, rating) with its number of lines ``cnt``."""
    if "cnt" in lines.columns and _is_cells(lines):
        return lines.select("user_id", "business_id", "rating", "cnt")
    return lines.groupBy("user_id", "business_id", "rating").agg(F.sum(line_weight(lines)).alias("cnt"))


_CELL_COLUMNS = ("user_id", "business_id", "rating", "cnt")


def _is_cells(lines: DataFrame) -> bool:
    return tuple(lines.columns) == _CELL_COLUMNS


def training_cells(lines: DataFrame, path: str | None = None) -> DataFrame:
    """Collapse lines to (user, business, rating) cells, written once as a table.

    The cells go to ``path`` (default: a new folder under the session's shared
    work folder), so the many aggregates and joins of a similarity job read a
    compact columnar table with real statistics instead of re-reading and
    re-validating the raw export, and lineage is cut there.
    """
    spark = lines.sparkSession
    path = path or run_dir(spark, "training_cells")
    cells = lines.groupBy("user_id", "business_id", "rating").agg(F.sum(line_weight(lines)).alias("cnt"))
    cells.select(*_CELL_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def tasks_for(ordered_pairs: int | None) -> int:
    """Tasks for a number of pairs in which each stands twice, once in either order."""
    return (ordered_pairs or 0) // 2 // PAIRS_PER_TASK + 1


def self_pairs(
    cells: DataFrame,
    value_cols: Sequence[str],
    block: int = DEFAULT_BLOCK,
    group: str = "user_id",
    materialize: bool = True,
) -> DataFrame:
    """Pair every two cells of one ``group`` on different businesses, lower id first.

    Returns ``<group>, business_a, business_b`` plus ``a_<col>`` and
    ``b_<col>`` for each of ``value_cols``.  Heavy groups are spread over a
    grid as described in the module notes.  With ``materialize`` the cells,
    with their grid size and grid position, are written once and both sides
    of the self-join read that table, instead of each side recomputing them;
    the join then runs in as many tasks as its pairs need.
    """
    grid = F.greatest(F.lit(1), F.ceil(F.col("_d") / F.lit(block))).cast("int")
    sized = (
        cells.where(F.col(group).isNotNull())
        .withColumn("_d", F.count(F.lit(1)).over(Window.partitionBy(group)))
        .where(F.col("_d") > 1)
        .withColumn("_g", grid)
        .withColumn("_h", F.pmod(F.xxhash64("business_id"), F.col("_g")).cast("int"))
    )
    tasks = 1
    if materialize:
        sized = written(sized.select(group, "business_id", *value_cols, "_d", "_g", "_h"), "pair_cells")
        tasks = tasks_for(sized.agg(F.sum(F.col("_d") - 1)).first()[0])
    spread = F.explode(F.sequence(F.lit(0), F.col("_g") - 1))
    left = sized.select(
        group,
        F.col("_h").alias("_x"),
        spread.alias("_y"),
        F.col("business_id").alias("business_a"),
        *[F.col(c).alias(f"a_{c}") for c in value_cols],
    )
    right = sized.select(
        group,
        spread.alias("_x"),
        F.col("_h").alias("_y"),
        F.col("business_id").alias("business_b"),
        *[F.col(c).alias(f"b_{c}") for c in value_cols],
    )
    meeting = [group, "_x", "_y"]
    if tasks > 1:
        # The table's files are small, but neither side may go whole to every task.
        left, right = left.repartition(tasks, *meeting), right.repartition(tasks, *meeting).hint("merge")
    return (
        left.join(right, meeting)
        .where(F.col("business_a") < F.col("business_b"))
        .drop("_x", "_y")
    )


def co_rating_pairs(lines: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every pair of one user's lines on two different businesses.

    Copies pair as separate lines, so a cell pair with ``ca`` and ``cb``
    lines yields ``ca * cb`` output rows.
    """
    pairs = self_pairs(rated_value_cells(lines), ["rating", "cnt"], block)
    return pairs.select(
        "user_id",
        "business_a",
        "business_b",
        F.col("a_rating").alias("rating_a"),
        F.col("b_rating").alias("rating_b"),
        F.explode(F.sequence(F.lit(1), F.col("a_cnt") * F.col("b_cnt"))).alias("_copy"),
    ).drop("_copy")


def with_rater_totals(cells: DataFrame) -> DataFrame:
    """``cells`` with the number of the rater's cells (``_cells``) and their largest line count (``_most``)."""
    rater = Window.partitionBy("user_id")
    return cells.select("*", F.count(F.lit(1)).over(rater).alias("_cells"), F.max("cnt").over(rater).alias("_most"))


def numbered_rater_cells(lines: DataFrame) -> DataFrame:
    """Rating cells with rater totals and a number for each ``user_id``, written once.

    Lines are dealt out by rater once, which serves the cells, the totals and
    the numbers alike.  A rater's number is the smallest row id of their cells.
    """
    cells = rating_cells(lines.where(F.col("user_id").isNotNull()).repartition("user_id"))
    cells = with_rater_totals(cells.withColumn("_row", F.monotonically_increasing_id()))
    number = F.min("_row").over(Window.partitionBy("user_id"))
    return written(cells.withColumn("_rater", number).drop("user_id", "_row").withColumnRenamed("_rater", "user_id"), "rating_cells")


def supported_businesses(cells: DataFrame, min_co_ratings: int) -> DataFrame:
    """Businesses that can be in a pair with at least ``min_co_ratings`` co-ratings."""
    sized = cells if "_most" in cells.columns else with_rater_totals(cells)
    reach = sized.where(F.col("_cells") > 1).groupBy("business_id")
    reach = reach.agg(F.sum(F.col("cnt") * F.col("_most")).alias("_reach"))
    return reach.where(F.col("_reach") >= F.lit(min_co_ratings)).select("business_id")


def numbered_businesses(cells: DataFrame, businesses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cells of ``businesses`` with numbers in id order as ``business_id``, written once, and the names of the numbers."""
    names = numbered(businesses, ["business_id"], "_number")
    coded = cells.join(names, "business_id").withColumn("business_id", F.col("_number")).select(*cells.columns)
    return written(coded, "numbered_cells"), names


def named_pairs(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """``pairs`` of numbered businesses with the ids themselves in ``business_a`` and ``business_b``."""
    columns = pairs.columns
    for end in ("business_a", "business_b"):
        name = names.select(F.col("_number").alias(end), F.col("business_id").alias("_name"))
        pairs = pairs.join(name, end).drop(end).withColumnRenamed("_name", end)
    return pairs.select(*columns)


def dealt_out(pairs: DataFrame, cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``pairs`` of ``cells`` by ``keys``, in as many partitions as keep the sums of each in memory.

    Most pairs of businesses meet only once or twice, so adding them up before
    they are dealt out would fill memory and disk and save little.
    """
    degree = cells.groupBy("user_id").agg(F.count(F.lit(1)).alias("_d"))
    total = degree.agg(F.sum(F.col("_d") * (F.col("_d") - 1))).first()[0]
    return pairs.repartition(tasks_for(total), *keys)


def pair_statistics(
    lines: DataFrame,
    min_co_ratings: int = MIN_CO_RATINGS,
    block: int = DEFAULT_BLOCK,
    prune: bool = True,
) -> DataFrame:
    """Per business pair: ``n_co``, ``n_raters`` and the five integer rating sums.

    Only pairs with ``n_co >= min_co_ratings`` are returned.
    """
    cells = numbered_rater_cells(lines)
    supported = supported_businesses(cells, min_co_ratings) if prune and min_co_ratings > 1 else cells.select("business_id").distinct()
    cells, names = numbered_businesses(cells.drop("_cells", "_most"), supported)
    stats = pair_sums(cells, block)
    return named_pairs(stats.where(F.col("n_co") >= F.lit(min_co_ratings)), names)


def pair_sums(cells: DataFrame, block: int = DEFAULT_BLOCK, only: DataFrame | None = None) -> DataFrame:
    """Counts and rating sums of every pair in numbered ``cells``, or of those pairs that ``only`` lists."""
    ends = ["business_a", "business_b"]
    pairs = dealt_out(self_pairs(cells, ["cnt", "s", "q"], block).drop("user_id"), cells, ends)
    if only is not None:
        pairs = pairs.join(only, ends, "left_semi")
    return pairs.groupBy(*ends).agg(
        F.sum(F.col("a_cnt") * F.col("b_cnt")).alias("n_co"),
        F.count(F.lit(1)).alias("n_raters"),
        F.sum(F.col("a_s") * F.col("b_cnt")).alias("sx"),
        F.sum(F.col("b_s") * F.col("a_cnt")).alias("sy"),
        F.sum(F.col("a_q") * F.col("b_cnt")).alias("sxx"),
        F.sum(F.col("b_q") * F.col("a_cnt")).alias("syy"),
        F.sum(F.col("a_s") * F.col("b_s")).alias("sxy"),
    )


def with_similarity(stats: DataFrame) -> DataFrame:
    """Add ``sim`` from the pair sums."""
    return stats.withColumn(
        "sim",
        pearson_from_sums(F.col("n_co"), F.col("sx"), F.col("sy"), F.col("sxx"), F.col("syy"), F.col("sxy")),
    )


def item_pair_pearson(lines: DataFrame, min_co_ratings: int = MIN_CO_RATINGS, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``business_a, business_b, n_co, sim`` for every well-supported pair."""
    return with_similarity(pair_statistics(lines, min_co_ratings, block)).select(
        "business_a", "business_b", "n_co", "sim"
    )


def similarity_edges(
    lines: DataFrame,
    min_co_ratings: int = MIN_CO_RATINGS,
    min_sim: float = MIN_SIM,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """The kept similarity graph: supported pairs with ``sim > min_sim``."""
    return item_pair_pearson(lines, min_co_ratings, block).where(F.col("sim") > F.lit(min_sim))


def directed_edges(edges: DataFrame) -> DataFrame:
    """Each undirected edge from both ends: ``business_id, neighbour_id, sim, n_co``."""
    forward = edges.select(
        F.col("business_a").alias("business_id"), F.col("business_b").alias("neighbour_id"), "sim", "n_co"
    )
    backward = edges.select(
        F.col("business_b").alias("business_id"), F.col("business_a").alias("neighbour_id"), "sim", "n_co"
    )
    return forward.unionByName(backward)
