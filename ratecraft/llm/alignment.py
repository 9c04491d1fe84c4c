"""Alignment of two tokenizers: which tokens of one cover the text of which tokens of the other.

Texts are aligned by the batch, in Arrow tables: token lists are flattened with
the text they belong to, running sums of token sizes give every token's end in
its text, and a hash join on (text, end) finds where both tokenizers cut.  These
common cuts part a text into groups.  Two tokens are linked where their bytes
overlap; links are counted per pair of ids in every batch, and Spark adds up the
counts of all batches.

Counts come back by blocks: a block is a batch of texts with the table of its
distinct id pairs, so a pair's count is looked up once per block, not once per
text.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm.byte_pairs import BytePairs
from ratecraft.llm.common import read_table, tokenizer_file, whole_texts
from ratecraft.session import written

BLOCK_CHARS = 1 << 21
SPACE = "▁"  # stands for a space inside pieces

BLOCKS = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "places array<int>, times array<int>, pairs array<long>, counts array<long>"
)


@dataclass
class Tokens:
    """Tokens of one tokenizer over a batch: the text each belongs to, its id, and its first and last byte's place."""

    text: np.ndarray
    ids: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Aligner:
    """Encodes texts by a byte-level vocabulary (A, over space + text) and a SentencePiece model (B), and aligns them."""

    def __init__(self, vocabulary: bytes, model: bytes):
        self.byte_pairs = BytePairs(vocabulary)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n_pieces = self.library.vocab_size()
        self.piece_bytes = [self._piece_bytes(i) for i in range(n_pieces)]
        self.sizes_a = np.array([len(token) for token in self.byte_pairs.tokens], dtype=np.int64)
        self.sizes_b = np.array([len(piece) for piece in self.piece_bytes], dtype=np.int64)
        #: Ids as text with what may follow them inside a text's groups: ``id,`` ``id|`` ``id;``
        size = max(len(self.sizes_a), n_pieces)
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], pa.large_string())
        self.size = size

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.library.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.library.is_byte(i) else piece.replace(SPACE, " ").encode()

    def pair_code(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number per pair of ids; the id of B is its remainder by the number of pieces."""
        return a.astype(np.int64) * len(self.sizes_b) + b

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[list[int]]]:
        """Ids of every text by both; a text has none where the bytes of B's tokens aren't those of the text."""
        pieces = self.library.encode(texts, num_threads=1)
        for i, (text, ids) in enumerate(zip(texts, pieces)):
            if not text or b"".join(map(self.piece_bytes.__getitem__, ids)) != b" " + text.encode():
                pieces[i] = []
        nothing = np.zeros(0, dtype=np.uint32)
        return [self.byte_pairs.encode(" " + text) if ids else nothing for text, ids in zip(texts, pieces)], pieces


def flattened(lists: pa.ListArray, sizes: np.ndarray) -> Tokens:
    """Tokens of all lists, placed in the bytes of all texts one after another."""
    ids = lists.flatten().to_numpy()
    text = pc.list_parent_indices(lists).to_numpy()
    end = pc.cumulative_sum(pa.array(sizes[ids])).to_numpy()
    return Tokens(text, ids, end - sizes[ids], end)


def common_cuts(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Positions, in order, of the tokens of A and of B that end at a place where both do."""
    left = pa.table({"text": a.text, "end": a.end, "a": np.arange(len(a.ids))})
    right = pa.table({"text": b.text, "end": b.end, "b": np.arange(len(b.ids))})
    joined = left.join(right, ["text", "end"], join_type="inner", use_threads=False)
    return np.sort(joined["a"].to_numpy()), np.sort(joined["b"].to_numpy())


def overlapping_pairs(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Positions of every token of A with each token of B that shares a byte with it."""
    first = np.searchsorted(b.end, a.start, side="right")
    count = np.searchsorted(b.start, a.end, side="left") - first
    of_a = np.repeat(np.arange(len(a.ids)), count)
    before = np.cumsum(count) - count
    return of_a, np.arange(len(of_a)) - np.repeat(before - first, count)


def written_groups(aligner: Aligner, a: Tokens, b: Tokens, cut_a: np.ndarray, cut_b: np.ndarray, texts: int) -> list[str]:
    """Digest of every text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for a text without tokens."""
    group_a = np.searchsorted(cut_a, np.arange(len(a.ids)), side="left")
    group_b = np.searchsorted(cut_b, np.arange(len(b.ids)), side="left")
    code_a, code_b = a.ids.astype(np.int64), b.ids.astype(np.int64)
    code_a[cut_a] += aligner.size
    code_b[cut_b] += 2 * aligner.size
    # Tokens of a group stand together, those of A first.
    codes = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
    codes[np.arange(len(a.ids)) + np.searchsorted(group_b, group_a, side="left")] = code_a
    codes[np.arange(len(b.ids)) + np.searchsorted(group_a, group_b, side="right")] = code_b
    sizes = np.bincount(a.text, minlength=texts) + np.bincount(b.text, minlength=texts)
    if not len(codes):
        return [""] * texts
    # The strings of an Arrow array lie one after another, so a text's groups are one stretch of its buffer.
    _, offsets, content = aligner.written.take(pa.array(codes)).buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[np.r_[0, np.cumsum(sizes)]].tolist()
    content = memoryview(content)
    return [hashlib.sha256(content[lo : hi - 1]).hexdigest() if hi > lo else "" for lo, hi in zip(bounds, bounds[1:])]


def aligned_block(aligner: Aligner, doc_ids: pa.Array, texts: list[str], block: int) -> Iterator[pa.RecordBatch]:
    """Rows of one block: one per text, and one with the block's distinct id pairs and their counts.

    A text's ``places`` name its pairs in that table, and ``times`` its links of each.
    """
    n = len(texts)
    ids_a, ids_b = aligner.encode(texts)
    a = flattened(pa.array(ids_a, pa.list_(pa.uint32())), aligner.sizes_a)
    b = flattened(pa.array(ids_b, pa.list_(pa.uint32())), aligner.sizes_b)
    cut_a, cut_b = common_cuts(a, b)
    of_a, of_b = overlapping_pairs(a, b)
    pairs = pa.array(aligner.pair_code(a.ids[of_a], b.ids[of_b])).dictionary_encode()
    links = pa.table({"text": a.text[of_a], "place": pairs.indices, "times": np.ones(len(of_a), dtype=np.int32)})
    links = links.group_by(["text", "place"], use_threads=False).aggregate([("times", "sum")]).sort_by("text")
    text, times = links["text"].to_numpy(), links["times_sum"].to_numpy()
    offsets = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
    places = links["place"].combine_chunks()
    counts = np.bincount(places.to_numpy(), weights=times, minlength=len(pairs.dictionary)).astype(np.int64)
    yield _rows(
        block=np.full(n, block),
        doc_id=doc_ids,
        n_a=np.bincount(a.text, minlength=n),
        n_b=np.bincount(b.text, minlength=n),
        n_groups=np.bincount(a.text[cut_a], minlength=n),
        n_links=np.bincount(a.text[of_a], minlength=n),
        groups_sha256=written_groups(aligner, a, b, cut_a, cut_b, n),
        places=pa.ListArray.from_arrays(offsets, places),
        times=pa.ListArray.from_arrays(offsets, times.astype(np.int32)),
    )
    yield _rows(block=[block], pairs=[pairs.dictionary.to_numpy()], counts=[counts])


_ROW_TYPES = {
    "block": pa.int64(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(),
    "n_links": pa.int64(), "groups_sha256": pa.string(), "places": pa.list_(pa.int32()), "times": pa.list_(pa.int32()),
    "pairs": pa.list_(pa.int64()), "counts": pa.list_(pa.int64()),
}


def _rows(**columns) -> pa.RecordBatch:
    """A batch of all block columns; those not given are null."""
    size = len(columns["block"])
    arrays = []
    for name, kind in _ROW_TYPES.items():
        column = columns.get(name)
        column = pa.nulls(size, kind) if column is None else column
        arrays.append(column if isinstance(column, pa.Array) else pa.array(column, kind))
    return pa.record_batch(arrays, names=list(_ROW_TYPES))


@lru_cache(maxsize=1)
def _aligner(vocabulary: bytes, model: bytes) -> Aligner:
    return Aligner(vocabulary, model)


def aligned_blocks(documents: DataFrame, vocabulary: bytes, model: bytes, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Aligns every text of ``documents``, in blocks of about ``block_chars`` characters."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(vocabulary, model)
        block = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            texts = whole_texts(batch.column(1))
            ends = np.cumsum([len(text) for text in texts]) // block_chars
            bounds = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)] if texts else [0]
            for start, stop in zip(bounds, bounds[1:]):
                yield from aligned_block(aligner, batch.column(0).slice(start, stop - start), texts[start:stop], next(block))

    return documents.select("doc_id", "text").mapInArrow(align, BLOCKS)


def link_counts(blocks: DataFrame) -> DataFrame:
    """(pair, count) of every id pair over all blocks."""
    parts = blocks.filter("pairs is not null").select(F.explode(F.arrays_zip("pairs", "counts")).alias("part"))
    return parts.groupBy(F.col("part.pairs").alias("pair")).agg(F.sum("part.counts").alias("count"))


def _with_counts(docs: pa.Table, weights: pa.Table) -> pa.Table:
    """Adds up the counts of each text's links, from the pair table of its block."""
    count, best = np.zeros(len(weights), dtype=np.int64), np.zeros(len(weights), dtype=np.int64)
    place = weights["place"].to_numpy()
    count[place], best[place] = weights["count"].to_numpy(), weights["best"].to_numpy()
    places = docs["places"].combine_chunks()
    found, times = places.flatten().to_numpy(), docs["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
    bounds = np.r_[0, np.cumsum(places.value_lengths().to_numpy())]
    result = docs.drop_columns(["block", "places", "times"])
    for name, weight in (("n_best", best), ("count_sum", count)):
        total = np.r_[0, np.cumsum(times * weight[found])]
        result = result.append_column(name, pa.array(total[bounds[1:]] - total[bounds[:-1]]))
    return result


def align_tokenizers(documents: DataFrame, vocabulary: bytes, model: bytes, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """How the tokens of two tokenizers lie to each other in every text of ``documents`` (doc_id, text).

    A is a byte-level vocabulary, over a space and the text; B a SentencePiece
    model, which adds that space itself.  Returns (doc_id, n_a, n_b, n_groups,
    n_links, groups_sha256, n_best, count_sum): tokens, groups and links of the
    text, a digest of its groups, how many links are the most frequent of all
    documents for their token of B (ties included), and the sum of all link
    counts.  A text that is null or empty, or that B changes, has no tokens and
    gives zeros and an empty digest.  Repeated rows and null doc_ids are kept,
    each counting; further columns are ignored, and no rows give none.
    """
    blocks = written(aligned_blocks(documents, vocabulary, model, block_chars), "aligned-blocks")
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model).vocab_size()
    counts = link_counts(blocks).withColumn("most", F.max("count").over(Window.partitionBy(F.col("pair") % pieces)))
    counts = counts.select("pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    pairs = blocks.filter("pairs is not null").select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("place", "pair"))
    weights = pairs.join(counts, "pair").select("of_block", "place", "count", "best")
    columns = "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"
    docs = blocks.filter("pairs is null").select("block", *columns, "places", "times")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return docs.groupBy("block").cogroup(weights.groupBy("of_block")).applyInArrow(_with_counts, schema)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of the byte-level and the SentencePiece vocabulary over every document."""
    vocabulary, model = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return align_tokenizers(read_table(spark, data_dir, "documents"), vocabulary, model)
