"""Token ids of a corpus in a compact, ordered archive.

An archive is a folder of two Parquet tables:

``codebook``  one row per token id: ``id`` and ``length``, the bits of its
              canonical Huffman code, at most 16.  Codes ascend by (length, id).
``blocks``    one row per document, in ascending doc_id order over the part
              files: ``shard`` and ``offset`` (tokens before the document in
              its part), ``n_tokens``, ``bits`` (the codes, high bits first)
              and ``checkpoints`` (the bit where every 512th token starts).

Codes come from the counts of the whole corpus.  A block is decoded without
its neighbours, and its checkpoints are decoded side by side through one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratecraft.llm.byte_pairs import BytePairs
from ratecraft.llm.common import read_table, tokenizer_file, whole_texts
from ratecraft.session import run_dir, written

LONGEST_CODE = 16
CHECKPOINT_TOKENS = 512
TOKENS_AT_ONCE = 1 << 20


class TextTokenizer:
    """Ids as the tokenizers library gives them, by the ranks of its byte-level vocabulary.

    Merging by ranks takes a quarter of the library's time.  Texts that hold an
    added token, such as an end marker, go to the library, and so does a batch
    of which one whole text, compared every time, comes out otherwise.
    """

    def __init__(self, vocabulary: bytes):
        self.library = Tokenizer.from_str(vocabulary.decode())
        self.byte_pairs = BytePairs(vocabulary)
        self.added = [token.content for token in self.library.get_added_tokens_decoder().values()]
        #: The narrowest integers that hold every id.
        self.stored = ">u2" if max(self.library.get_vocab().values()) < 1 << 16 else ">u4"

    def _library_ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def _text_ids(self, text: str) -> np.ndarray:
        return self._library_ids(text) if any(mark in text for mark in self.added) else self.byte_pairs.encode(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        encoded = [self._text_ids(text) for text in texts]
        if texts:
            probe = min(range(len(texts)), key=lambda i: abs(len(texts[i]) - 1000))
            if not np.array_equal(encoded[probe], self._library_ids(texts[probe])):
                return [self._library_ids(text) for text in texts]
        return encoded


@lru_cache(maxsize=2)
def text_tokenizer(vocabulary: bytes) -> TextTokenizer:
    """One tokenizer per Python worker and vocabulary."""
    return TextTokenizer(vocabulary)


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Code length of every symbol, at most ``longest`` bits and least in total (package-merge).

    A symbol that never occurs gets length 0; a single one gets length 1.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols do not fit codes of {longest} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    levels: list[np.ndarray] = []  # per level, by ascending weight: is the entry a symbol (or a package)?
    packages = np.zeros(0, dtype=np.int64)
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(used) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:taken].sum())
        lengths[used[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes that ascend by (length, symbol), from the code lengths alone."""
    codes = np.zeros(len(lengths), dtype=np.int64)
    code = last = 0
    for symbol in np.lexsort((np.arange(len(lengths)), lengths)):
        if length := int(lengths[symbol]):
            code <<= length - last
            codes[symbol], last = code, length
            code += 1
    return codes


def pack_bits(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` one after another, and the bit where every 512th starts."""
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    words = np.zeros(int(ends[-1] if len(ends) else 0) // 32 + 2, dtype=np.uint64)
    place = codes[ids].astype(np.uint64) << (64 - (starts & 31) - sizes).astype(np.uint64)
    word = starts >> 5
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(ids) else word
    gathered = np.bitwise_or.reduceat(place, first) if len(ids) else place
    words[word[first]] |= gathered >> np.uint64(32)
    words[word[first] + 1] |= gathered & np.uint64(0xFFFFFFFF)
    packed = words.astype(">u4").tobytes()[: -(-int(ends[-1] if len(ends) else 0) // 8)]
    return packed, starts[::CHECKPOINT_TOKENS]


class Decoder:
    """Table-driven decoding: the next 16 bits name a symbol and its length."""

    def __init__(self, lengths: np.ndarray):
        used = np.flatnonzero(lengths)
        codes = canonical_codes(lengths)
        self.symbols = np.zeros(1 << LONGEST_CODE, dtype=np.uint32)
        self.sizes = np.ones(1 << LONGEST_CODE, dtype=np.int64)
        order = used[np.lexsort((used, lengths[used]))]
        spans = 1 << (LONGEST_CODE - lengths[order].astype(np.int64))
        filled = int(spans.sum())
        self.symbols[:filled] = np.repeat(order, spans)
        self.sizes[:filled] = np.repeat(lengths[order], spans)
        assert not len(order) or codes[order[0]] == 0

    def decode(self, blocks: list[tuple[bytes, int, np.ndarray]]) -> list[np.ndarray]:
        """Ids of blocks (bits, n_tokens, checkpoints): every checkpoint of all blocks is a lane."""
        data = np.frombuffer(b"".join(bits for bits, _, _ in blocks) + bytes(8), dtype=np.uint8)
        begins = np.cumsum([0] + [8 * len(bits) for bits, _, _ in blocks])
        counts = np.array([n for _, n, _ in blocks], dtype=np.int64)
        lanes = np.array([len(marks) for _, _, marks in blocks], dtype=np.int64)
        if not lanes.sum():
            return [np.zeros(0, dtype=np.uint32) for _ in blocks]
        at = np.concatenate([np.asarray(marks, dtype=np.int64) + b for (_, _, marks), b in zip(blocks, begins)])
        within = np.arange(len(at)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        left = np.minimum(np.repeat(counts, lanes) - within * CHECKPOINT_TOKENS, CHECKPOINT_TOKENS)
        order = np.argsort(-left, kind="stable")
        at, waiting = at[order], -left[order]
        found = np.zeros((CHECKPOINT_TOKENS, len(at)), dtype=np.uint32)
        for step in range(int(left.max())):
            live = int(np.searchsorted(waiting, -step, side="left"))
            at = at[:live]
            byte = at >> 3
            window = (data[byte].astype(np.int64) << 16) | (data[byte + 1].astype(np.int64) << 8) | data[byte + 2]
            window = (window >> (8 - (at & 7))) & 0xFFFF
            found[step, :live] = self.symbols[window]
            at += self.sizes[window]
        lane_rows = np.empty((len(order), CHECKPOINT_TOKENS), dtype=np.uint32)
        lane_rows[order] = found.T
        ids = lane_rows[np.arange(CHECKPOINT_TOKENS) < left[:, None]]
        return np.split(ids, np.cumsum(counts)[:-1])


def token_ids(documents: DataFrame, vocabulary: bytes, end_id: int) -> DataFrame:
    """(doc_id, ids) of every text, ``end_id`` last; ids lie as big-endian integers, so their bytes sort as they do."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = text_tokenizer(vocabulary), np.array([end_id], dtype="<u4")
        for batch in batches:
            ids = [np.append(found, end).astype(tokenizer.stored).tobytes() for found in tokenizer.encode(whole_texts(batch.column(1)))]
            yield pa.record_batch({"doc_id": batch.column(0), "ids": pa.array(ids, pa.binary())})

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def token_counts(ids: DataFrame, stored: str) -> DataFrame:
    """(id, count) over the ``ids`` of all rows; every task sends one row per id at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=stored), minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": used.astype(np.int32), "count": total[used]})

    return ids.select("ids").mapInArrow(count, "id int, count long").groupBy("id").agg(F.sum("count").alias("count"))


def write_token_archive(documents: DataFrame, vocabulary: bytes, end_id: int, path: str) -> None:
    """Encodes every text of ``documents`` (doc_id, text), adds ``end_id``, and writes an archive.

    A null text counts as empty.  Rows that share a doc_id follow each other,
    ordered by their ids; null doc_ids come first.  Further columns are ignored;
    no rows give an archive without blocks.  ``path`` must not exist.

    Texts are tokenised once: their ids are written as a table, which is
    counted and then coded.
    """
    spark, stored = documents.sparkSession, text_tokenizer(vocabulary).stored
    tokenised = written(token_ids(documents, vocabulary, end_id), "token-ids")
    counted = token_counts(tokenised, stored).toPandas()  # one row per vocabulary entry at most
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, dtype=np.int64)
    counts[counted["id"]] = counted["count"]
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    book = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(book, "id int, length int").coalesce(1).write.parquet(f"{path}/codebook")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [np.frombuffer(found, dtype=stored).astype(np.int64) for found in batch.column(1).to_pylist()]
            packed = [pack_bits(x, codes, lengths) for x in ids]
            sizes = np.array([len(x) for x in ids], dtype=np.int64)
            offsets = offset + np.cumsum(sizes) - sizes
            offset += int(sizes.sum())
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "shard": np.full(len(ids), shard, dtype=np.int32),
                    "offset": offsets,
                    "n_tokens": sizes,
                    "bits": pa.array([bits for bits, _ in packed], pa.binary()),
                    "checkpoints": pa.array([marks for _, marks in packed], pa.list_(pa.int64())),
                }
            )

    ordered = tokenised.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    schema = "doc_id long, shard int, offset long, n_tokens long, bits binary, checkpoints array<long>"
    ordered.mapInArrow(encode, schema).write.parquet(f"{path}/blocks")


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document; start counts the ids of all documents before it.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, dtype=np.uint8)
    lengths[book["id"]] = book["length"]

    @F.arrow_udf("binary")
    def decode(bits: pa.Array, sizes: pa.Array, checkpoints: pa.Array) -> pa.Array:
        decoder = _decoder(lengths.tobytes())
        blocks = list(zip(bits.to_pylist(), sizes.to_pylist(), checkpoints.to_pylist()))
        found: list[bytes] = []
        while blocks:
            taken = size = 0
            while taken < len(blocks) and (not taken or size + blocks[taken][1] <= TOKENS_AT_ONCE):
                size += blocks[taken][1]
                taken += 1
            found += [ids.astype("<u4").tobytes() for ids in decoder.decode(blocks[:taken])]
            blocks = blocks[taken:]
        return pa.array(found, pa.binary())

    blocks = spark.read.parquet(f"{path}/blocks")
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))  # one row per part file
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    ids = decode("bits", "n_tokens", "checkpoints").alias("ids")
    return blocks.join(F.broadcast(shards), "shard").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), ids)


@lru_cache(maxsize=2)
def _decoder(lengths: bytes) -> Decoder:
    return Decoder(np.frombuffer(lengths, dtype=np.uint8))


def archived_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives the ids of every document, reads the archive back and sums up each document's ids."""
    path = run_dir(spark, "token-archive")
    documents = read_table(spark, data_dir, "documents")
    write_token_archive(documents, tokenizer_file("byte_bpe_50k.json"), 2, path)
    tokens = read_token_archive(spark, path)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return tokens.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))
