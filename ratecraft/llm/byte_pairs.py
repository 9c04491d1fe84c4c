"""Byte-level BPE encoding and decoding of texts of any length.

A text is cut into overlapping chunks that are split into pre-tokens side by
side, on different executors.  A chunk that starts inside a pre-token soon falls
into step with the chunk before it: where both see a border at the same place,
all later borders are equal, since the split pattern never looks back.  The
text is stitched there, and each stretch between two stitches is encoded on its
own.  Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.common import read_table, tokenizer_file, whole_texts
from ratecraft.session import written

#: How byte-level vocabularies split a text into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
#: A border is certain if this many characters after it are known.
LOOKAHEAD_CHARS = 3

#: The printable character that stands for each byte in JSON vocabularies: itself, or the next one from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF_MARK = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def token_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Bytes and id of every token, from a rank file or a JSON vocabulary.

    Ids must ascend in merge order, as byte-pair encoding by ranks requires.
    Added tokens, such as an end marker, are left out.
    """
    if not vocabulary.lstrip().startswith(b"{"):
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}
    content = json.loads(vocabulary)
    model, added = content["model"], {token["content"] for token in content["added_tokens"]}
    merged = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    ids = [model["vocab"][left + right] for left, right in merged]
    if any(later <= earlier for earlier, later in zip(ids, ids[1:])):
        raise ValueError("the ids of this vocabulary don't ascend in merge order")
    return {bytes(map(BYTE_OF_MARK.__getitem__, token)): i for token, i in model["vocab"].items() if token not in added}


class BytePairs:
    """Encodes and decodes texts by the ranks of a vocabulary; no text counts as a special token."""

    def __init__(self, vocabulary: bytes):
        ranks = token_ranks(vocabulary)
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text (uint32)."""
        if len(text) <= CHUNK_CHARS + OVERLAP_CHARS:
            return self.encoding.encode_to_numpy(text)
        # The library's own splitting fails on runs of about a million spaces, so long texts are split here.
        pieces = (piece.group() for piece in self.pattern.finditer(text))
        return np.fromiter((i for piece in pieces for i in self.encoding._encode_single_piece(piece)), dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def borders(self, text: str) -> np.ndarray:
        """Where pre-tokens of ``text`` end."""
        return np.fromiter((piece.end() for piece in self.pattern.finditer(text)), dtype=np.int32)


@lru_cache(maxsize=2)
def byte_pairs(vocabulary: bytes) -> BytePairs:
    """One encoder per Python worker and vocabulary."""
    return BytePairs(vocabulary)


def ids_column(vocabulary: bytes):
    """Column function: whole text to its ids, as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = byte_pairs(vocabulary)
        return pa.array([encoder.encode(text).tobytes() for text in whole_texts(texts)], pa.binary())

    return encode


def bytes_column(vocabulary: bytes):
    """Column function: ids to the bytes of their tokens, one after another."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        encoder = byte_pairs(vocabulary)
        return pa.array([encoder.decode(np.frombuffer(found, dtype="<u4")) for found in ids.to_pylist()], pa.binary())

    return decode


def text_chunks(texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """(text_key, chunk, text) of every (text_key, text): chunks of ``chunk_chars`` that reach into the next one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*(column.to_pylist() for column in batch.columns)):
                for chunk, start in enumerate(range(0, len(text), chunk_chars)):
                    part = text[start : start + chunk_chars + overlap_chars]
                    yield pa.record_batch({"text_key": [key], "chunk": pa.array([chunk], pa.int32()), "text": [part]})

    return texts.select("text_key", "text").mapInArrow(cut, "text_key string, chunk int, text string")


def stitches(chunks: DataFrame, vocabulary: bytes, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """(text_key, chunk, stitch): where each chunk but the first of a text takes over from the one before it.

    ``stitch`` counts characters of the chunk before the first pre-token border
    that both find; it is null where they agree on none within the overlap.
    """

    @F.arrow_udf("head array<int>, tail array<int>")
    def borders(texts: pa.Array) -> pa.Array:
        encoder, heads, tails = byte_pairs(vocabulary), [], []
        for text in texts.to_pylist():
            found = encoder.borders(text)
            heads.append(np.append(0, found[found <= overlap_chars]).astype(np.int32))
            # Near the end of a full chunk, text that follows could move a border.
            known = len(text) - LOOKAHEAD_CHARS if len(text) == chunk_chars + overlap_chars else len(text)
            tails.append(found[(found >= chunk_chars) & (found <= known)] - chunk_chars)
        return pa.StructArray.from_arrays([pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32()))], ["head", "tail"])

    found = written(chunks.select("text_key", "chunk", borders("text").alias("borders")), "chunk-borders")
    before = found.select("text_key", (F.col("chunk") + 1).alias("chunk"), F.col("borders.tail").alias("tail"))
    both = found.filter("chunk > 0").join(before, ["text_key", "chunk"])
    return both.select("text_key", "chunk", F.array_min(F.array_intersect("borders.head", "tail")).alias("stitch"))


def stitched_ids(
    texts: DataFrame, vocabulary: bytes, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS
) -> DataFrame:
    """(text_key, ids) of every distinct (text_key, text), encoded in chunks that many tasks share.

    A text with a pre-token that covers a whole overlap can't be stitched; it is
    encoded in one piece.
    """
    chunks = text_chunks(texts, chunk_chars, overlap_chars).dropDuplicates(["text_key", "chunk"])
    chunks = written(chunks, "text-chunks")
    joints = written(stitches(chunks, vocabulary, chunk_chars, overlap_chars), "stitches")
    unstitched = joints.filter("stitch is null").select("text_key").distinct()

    @F.arrow_udf("binary")
    def encode(parts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        encoder = byte_pairs(vocabulary)
        spans = zip(parts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        return pa.array([encoder.encode(text[start:end]).tobytes() for text, start, end in spans], pa.binary())

    @F.arrow_udf("binary")
    def join(parts: pa.Array) -> pa.Array:
        return pa.array([b"".join(part["ids"] for part in text) for text in parts.to_pylist()], pa.binary())

    ends = joints.select("text_key", (F.col("chunk") - 1).alias("chunk"), (F.col("stitch") + chunk_chars).alias("end"))
    spans = chunks.join(joints, ["text_key", "chunk"], "left").join(ends, ["text_key", "chunk"], "left")
    spans = spans.join(unstitched, "text_key", "left_anti")
    start, end = F.coalesce("stitch", F.lit(0)), F.coalesce("end", F.length("text"))
    parts = spans.select("text_key", F.struct("chunk", encode("text", start, end).alias("ids")).alias("part"))
    whole = parts.groupBy("text_key").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    rest = texts.join(unstitched, "text_key", "left_semi").dropDuplicates(["text_key"])
    return whole.select("text_key", join("parts").alias("ids")).union(rest.select("text_key", ids_column(vocabulary)("text")))


def encode_byte_pairs(
    documents: DataFrame, vocabulary: bytes, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS
) -> DataFrame:
    """(doc_id, ids, decoded) of every row of ``documents`` (doc_id, text), equal to encoding each text whole.

    ``ids`` holds little-endian unsigned 32-bit integers, ``decoded`` the bytes
    they stand for.  A text that fits one chunk is encoded where it is read;
    longer ones are cut, and equal ones among them are encoded once.  A null text
    counts as empty and gives no ids.  Repeated rows and null doc_ids are kept,
    further columns are ignored, and no rows give none.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = documents.filter(F.length("text") <= chunk_chars).select("doc_id", ids_column(vocabulary)("text").alias("ids"))
    long = documents.filter(F.length("text") > chunk_chars).withColumn("text_key", F.sha2(F.col("text").cast("binary"), 256))
    encoded = stitched_ids(long, vocabulary, chunk_chars, overlap_chars)
    ids = short.union(long.select("doc_id", "text_key").join(encoded, "text_key").select("doc_id", "ids"))
    return ids.withColumn("decoded", bytes_column(vocabulary)("ids"))


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every document."""
    encoded = encode_byte_pairs(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
