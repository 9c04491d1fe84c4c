"""Near-duplicate documents by SimHash fingerprints compared bit-sliced.

A fingerprint condenses the word shingles of a text to 64 bits.  Fingerprints
that differ in few bits are found without comparing all pairs: 64 bits cut
into ``distance + 2`` blocks leave at least two blocks untouched, so linked
fingerprints meet in a bucket of some block pair.  Inside a bucket the bits
are stored as planes (plane b holds bit b of every row), and one bitwise
operation updates 64 distances at a time in carry-save counters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.common import read_table, release_held, whole_texts
from ratecraft.llm.components import connected_components
from ratecraft.session import written

BITS = 64
SHINGLES_AT_ONCE = 1 << 16
PLANES_BETWEEN_LOOKS = 16


def text_fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of ``text``, repeats included.

    A-Z count as lower case and ASCII white space parts words.  A text with
    fewer words than a shingle is one shingle; a text without words is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    last = max(len(words) - shingle_words, 0)
    ones, total = np.zeros(BITS, dtype=np.int64), last + 1
    for start in range(0, total, SHINGLES_AT_ONCE):
        stop = min(start + SHINGLES_AT_ONCE, total)
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), seed) for i in range(start, stop)]
        rows = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint_column(shingle_words: int = 3, seed: int = 42):
    """Column function: text to fingerprint, as a signed long with the same 64 bits."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        release_held()
        found = [text_fingerprint(text, shingle_words, seed) for text in whole_texts(texts)]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return fingerprint


def _close_rows(planes: np.ndarray, wanted: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of ``planes`` (64 x words) are near each fingerprint of ``wanted`` (n x 64 masks).

    Returns query positions and row positions.  Counter k of the carry-save
    adder holds bit k of 64 distances; a distance that outgrows the counters
    is marked once in ``over``.  Words whose 64 distances are over for every
    query are dropped from the planes still to come.
    """
    words = np.arange(planes.shape[1])
    counters = [np.zeros((len(wanted), len(words)), dtype=np.uint64) for _ in range(max_distance.bit_length())]
    over = np.zeros((len(wanted), len(words)), dtype=np.uint64)
    for plane in range(BITS):
        carry = planes[plane][words] ^ wanted[:, plane, None]
        for counter in counters:
            counter ^= carry
            carry &= ~counter
        over |= carry
        if plane % PLANES_BETWEEN_LOOKS == PLANES_BETWEEN_LOOKS - 1:
            alive = (~over).any(axis=0)
            if not alive.all():
                words, over, counters = words[alive], over[:, alive], [c[:, alive] for c in counters]
    near = np.zeros_like(over)
    for distance in range(max_distance + 1):
        same = ~over
        for bit, counter in enumerate(counters):
            same &= counter if distance >> bit & 1 else ~counter
        near |= same
    query, word = np.nonzero(near)
    bits = np.unpackbits(near[query, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    hit, lane = np.nonzero(bits)
    return query[hit], words[word[hit]] * BITS + lane


def _root(parents: np.ndarray, row: int) -> int:
    while parents[row] != row:
        parents[row] = parents[parents[row]]
        row = parents[row]
    return row


def bucket_links(fingerprints: np.ndarray, ends: np.ndarray, max_distance: int) -> np.ndarray:
    """Links rows of the same bucket within ``max_distance`` bits, as a tree per linked set.

    ``fingerprints`` (uint64) are ordered by bucket; ``ends[i]`` is where the
    bucket of row i ends.  Returns for every row the row it hangs on (itself,
    if none), so a dense bucket gives a link per row, not one per pair.
    """
    rows = len(fingerprints)
    bits = np.unpackbits(fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((BITS, -(-rows // BITS) * BITS), dtype=np.uint8)
    padded[:, :rows] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    parents = np.arange(rows)
    for start in range(0, rows, BITS):
        stop = min(start + BITS, rows)
        wanted = np.negative(bits[start:stop].astype(np.uint64))
        query, row = _close_rows(planes[:, start // BITS : -(-ends[stop - 1] // BITS)], wanted, max_distance)
        query, row = query + start, row + start
        real = (row > query) & (row < ends[query])
        query, row = parents[query[real]], parents[row[real]]
        new = query != row
        for pair in np.unique(np.stack([query[new], row[new]], axis=1), axis=0):
            a, b = _root(parents, pair[0]), _root(parents, pair[1])
            parents[max(a, b)] = min(a, b)
        while (further := parents[parents] != parents).any():
            parents[further] = parents[parents[further]]
    return parents


def _links_of_partition(max_distance: int, rows_at_once: int):
    """Arrow batches of (bucket, fingerprint), ordered by bucket, to links (fingerprint, linked)."""

    def link(buckets: np.ndarray, fingerprints: np.ndarray) -> pa.RecordBatch:
        last = np.flatnonzero(np.r_[buckets[1:] != buckets[:-1], True]) + 1
        ends = last[np.searchsorted(last, np.arange(len(buckets)), side="right")]
        parents = bucket_links(fingerprints.view(np.uint64), ends, max_distance)
        linked = np.flatnonzero(parents != np.arange(len(parents)))
        return pa.record_batch({"a": fingerprints[linked], "b": fingerprints[parents[linked]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            size += len(batch)
            if size < rows_at_once:
                continue
            buckets, fingerprints = (np.concatenate(x) for x in zip(*held))
            cut = int(np.flatnonzero(buckets == buckets[-1])[0])  # the last bucket may go on
            if cut:
                yield link(buckets[:cut], fingerprints[:cut])
            held, size = [(buckets[cut:], fingerprints[cut:])], len(buckets) - cut
        if size:
            yield link(*(np.concatenate(x) for x in zip(*held)))

    return run


def fingerprint_links(
    fingerprints: DataFrame, max_distance: int = 3, bucket_rows: int = 4096, rows_at_once: int = 16384
) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    Every two fingerprints that near are connected through the links, if not
    by a link of their own.  A bucket of more than ``bucket_rows`` rows is cut
    into parts, and each pair of parts is compared in a task of its own.
    Nulls are ignored.
    """
    blocks = np.linspace(0, BITS, max_distance + 3).astype(int)
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(blocks, blocks[1:])]
    pairs = [np.uint64(a | b).view(np.int64) for a, b in combinations(masks, 2)]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(int(mask))) for i, mask in enumerate(pairs)))
    rows = fingerprints.select("fingerprint").filter("fingerprint is not null")
    rows = rows.select("fingerprint", F.explode(keys).alias("bucket"))
    sizes = rows.groupBy("bucket").count().filter("count > 1")
    parts = F.ceil(F.col("count") / bucket_rows)
    rows = rows.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("fingerprint", F.lit("part")), parts))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    cell = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
    cells = rows.select(cell.alias("cell"), "fingerprint").repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(_links_of_partition(max_distance, rows_at_once), "a long, b long")


def _marked_and_grouped(documents: DataFrame, shingle_words: int, max_distance: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, text_hash, fingerprint) of every row, and (fingerprint, first, component): its smallest doc_id and its group."""
    fingerprint = fingerprint_column(shingle_words, seed)("text").alias("fingerprint")
    marked = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint)
    marked = written(marked, "fingerprints")
    firsts = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(firsts, max_distance))
    firsts = firsts.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return marked, firsts.withColumn("component", F.coalesce("component", "fingerprint"))


def simhash_groups(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3, seed: int = 42) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents`` (doc_id, text).

    Returns (doc_id, fingerprint as signed long, component_id): the smallest
    doc_id that can be reached over fingerprints at most ``max_distance`` bits
    apart.  A null text counts as empty; empty texts share fingerprint 0.  Rows
    that repeat a doc_id are kept, each with its own fingerprint.  A null
    doc_id stays null and names no group: a group with no other id is null.
    Further columns are ignored; no rows give no rows.
    """
    marked, firsts = _marked_and_grouped(documents, shingle_words, max_distance, seed)
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = firsts.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3, seed: int = 42) -> DataFrame:
    """Rows of ``documents`` without near copies: of each group, the row with the smallest doc_id stays.

    All columns are kept.  Of a group's rows that share that doc_id one stays;
    rows that share a doc_id but are no near copies are judged apart.  Rows
    with a null doc_id can't be told apart and all stay.
    """
    marked, firsts = _marked_and_grouped(documents, shingle_words, max_distance, seed)
    leaders = firsts.filter("first is not null").groupBy("component").agg(F.min(F.struct("first", "fingerprint")).alias("leader"))
    leaders = leaders.select(F.col("leader.first").alias("doc_id"), F.col("leader.fingerprint").alias("fingerprint"))
    # Survivors are named by id and text hash in a narrow table, so whole rows are only looked up.
    named = marked.join(leaders, ["doc_id", "fingerprint"]).groupBy("doc_id", "fingerprint", "text_hash").agg(F.count("*").alias("rows"))
    named = named.groupBy("doc_id", "fingerprint").agg(F.min(F.struct("text_hash", "rows")).alias("kept"))
    named = written(named.select("doc_id", F.col("kept.text_hash").alias("__text_hash"), F.col("kept.rows").alias("rows")), "survivors")
    hashed, key = documents.withColumn("__text_hash", F.xxhash64("text")), ["doc_id", "__text_hash"]
    single = hashed.join(named.filter("rows = 1"), key, "left_semi")
    repeated = hashed.join(named.filter("rows > 1"), key, "left_semi").dropDuplicates(key)
    kept = single.union(repeated).select(documents.columns)
    return kept.union(documents.filter("doc_id is null"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
