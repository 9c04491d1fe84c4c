"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is cut before every run of spaces; no piece of the vocabulary reaches
over such a cut, so each chunk is encoded on its own and remembered.  A chunk
keeps an agenda of adjacent symbol pairs, best score first, and merges until
no pair forms a piece.  Every chunk that a batch met for the first time is
compared with the sentencepiece library before the batch is returned; the
library's ids stand where the two differ.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.common import held_by_worker, hex_digest, read_table, tokenizer_file, whole_texts

SPACE = "▁"  # stands for a space inside pieces
CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*")
TEXTS_AT_ONCE = 256
REMEMBERED_CHUNKS = 400_000
LONGEST_REMEMBERED = 64


class PieceEncoder(dict):
    """Maps a chunk, without its first space mark, to its ids as little-endian 32-bit bytes."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        self.pieces = {self.library.id_to_piece(i): i for i in range(size) if not self._is_special(i)}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.pieces.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unchecked: list[str] = []

    def _is_special(self, i: int) -> bool:
        library = self.library
        return library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)

    def merged_symbols(self, chunk: str) -> list[str]:
        """Symbols of ``chunk`` after all merges: best score first, leftmost of equals."""
        symbols, size = list(chunk), len(chunk)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        agenda: list[tuple[float, int, int, int]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < size:
                score = self.scores.get(piece := symbols[left] + symbols[right])
                if score is not None:
                    heapq.heappush(agenda, (-score, left, right, len(piece)))

        for i in range(size - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, length = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != length:
                continue  # one of the two has been merged since
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
            propose(before[left], left)
            propose(left, after[left])
        return [s for s in symbols if s]

    def chunk_ids(self, chunk: str) -> list[int]:
        ids: list[int] = []
        for symbol in self.merged_symbols(chunk):
            known = self.pieces.get(symbol)
            ids += [known] if known is not None else [self.bytes[b] for b in symbol.encode()]
        return ids

    def __missing__(self, key: str) -> bytes:
        ids = np.array(self.chunk_ids(SPACE + key), dtype="<u4").tobytes()
        self[key] = ids
        if key:
            self.unchecked.append(key)
        return ids

    def _text_ids(self, text: str) -> bytes:
        if not text:
            return b""
        if "  " in text or text[0] == " " or SPACE in text:
            keys = [chunk[1:] for chunk in CHUNK.findall(SPACE + text.replace(" ", SPACE))]
        else:
            keys = text.split(" ")
        return b"".join(map(self.__getitem__, keys))

    def _agrees_with_library(self) -> bool:
        """Compares the chunks that are new since the last call, and mends those that differ."""
        new, self.unchecked = self.unchecked, []
        answers = self.library.encode([key.replace(SPACE, " ") for key in new], num_threads=1) if new else []
        wrong = [(key, ids) for key, ids in zip(new, answers) if np.array(ids, dtype="<u4").tobytes() != self[key]]
        self.update((key, np.array(ids, dtype="<u4").tobytes()) for key, ids in wrong)
        return not wrong

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, equal to the library's, without start or end ids."""
        encoded = [self._text_ids(text) for text in texts]
        new = list(self.unchecked)
        if not self._agrees_with_library():
            encoded = [self._text_ids(text) for text in texts]
        if len(self) > REMEMBERED_CHUNKS:
            self.clear()
        else:
            for key in new:
                if len(key) > LONGEST_REMEMBERED:
                    self.pop(key, None)
        return [np.frombuffer(ids, dtype="<u4") for ids in encoded]


def pieces_column(model: bytes, end_id: bool = True):
    """Column function: text to a struct of its ``ids`` and the text ``decoded`` from them.

    A null text counts as empty.  ``end_id`` appends the model's end id.
    """

    def encoded(encoder: PieceEncoder, texts: list[str]) -> pa.StructArray:
        end = np.array([encoder.library.eos_id()] if end_id else [], dtype="<u4")
        ids = [np.concatenate([found, end]) for found in encoder.encode(texts)]
        decoded = [encoder.library.decode(found.tolist()) for found in ids]
        offsets = np.cumsum([0] + [len(found) for found in ids], dtype=np.int32)
        values = np.concatenate(ids or [end]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
        return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoder = held_by_worker(PieceEncoder, model)  # later batches profit from known chunks
        # A batch may hold thousands of texts; only the finished arrays of all of them are kept.
        starts = range(0, max(len(texts), 1), TEXTS_AT_ONCE)
        return pa.concat_arrays([encoded(encoder, whole_texts(texts.slice(start, TEXTS_AT_ONCE))) for start in starts])

    return encode_and_decode


def encode_pieces(documents: DataFrame, model: bytes, end_id: bool = True) -> DataFrame:
    """(doc_id, ids, decoded) of every row of ``documents``; ids are whatever the library gives.

    A null text is encoded as the empty text, repeated rows and null doc_ids
    are kept as they are, further columns are ignored, and no rows give none.
    """
    encoded = documents.select("doc_id", pieces_column(model, end_id)("text").alias("encoded"))
    return encoded.select("doc_id", "encoded.ids", "encoded.decoded")


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hex_digest(ids).alias("ids_sha256"),
        hex_digest(F.col("decoded")).alias("decoded_sha256"),
    )
