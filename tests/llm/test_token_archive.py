"""Token archives: exact round trips and code lengths against plain Huffman coding."""

from __future__ import annotations

import heapq
import zlib

import numpy as np
from tokenizers import Tokenizer

from ratecraft.llm.common import tokenizer_file
from ratecraft.llm.token_archive import (
    Decoder,
    TextTokenizer,
    archived_token_digests,
    canonical_codes,
    code_lengths,
    pack_bits,
    read_token_archive,
    write_token_archive,
)
from tests.llm.test_pieces import made_up_texts


def huffman_cost(counts):
    heap = [int(c) for c in counts if c]
    heapq.heapify(heap)
    cost = 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


def test_code_lengths_are_optimal_and_limited():
    rng = np.random.default_rng(0)
    counts = rng.integers(50, 1000, 500) * rng.integers(0, 2, 500)
    lengths = code_lengths(counts)
    assert (lengths * counts).sum() == huffman_cost(counts)
    steep = np.array([2**i for i in range(30)])
    limited = code_lengths(steep, 6)
    assert limited.max() == 6 and sum(2.0 ** -limited.astype(float)) <= 1
    assert code_lengths(np.array([0, 9, 0])).tolist() == [0, 1, 0]


def test_bits_round_trip_over_checkpoints():
    rng = np.random.default_rng(1)
    weights = 1 / np.arange(1, 3001) ** 1.2
    blocks = [rng.choice(3000, size=n, p=weights / weights.sum()) for n in (0, 1, 511, 512, 513, 9000, 0, 40)]
    lengths = code_lengths(np.bincount(np.concatenate(blocks), minlength=3000))
    packed = [pack_bits(ids, canonical_codes(lengths), lengths) for ids in blocks]
    found = Decoder(lengths).decode([(bits, len(ids), marks) for (bits, marks), ids in zip(packed, blocks)])
    assert all((a == b).all() and len(a) == len(b) for a, b in zip(found, blocks))


def test_texts_are_encoded_as_by_the_library():
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(vocabulary.decode())
    texts = made_up_texts() + ["a\x1c b\x1f  c", "it's  we'll 'd", "\n  x \n   y", "<|endoftext|> a", "a   b　 c"]
    found = [ids.tolist() for ids in TextTokenizer(vocabulary).encode(texts)]
    assert found == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_a_batch_that_comes_out_otherwise_goes_to_the_library(monkeypatch):
    tokenizer = TextTokenizer(tokenizer_file("byte_bpe_50k.json"))
    monkeypatch.setattr(tokenizer.byte_pairs, "encode", lambda text: np.zeros(1, dtype=np.uint32))
    assert [ids.tolist() for ids in tokenizer.encode(["one", "two"])] == [[505], [11545]]


def test_an_end_marker_inside_a_text_is_one_token():
    texts = ["one<|endoftext|>two", "plain words " * 80]  # the second is nearer to the length that is compared
    marked, _ = TextTokenizer(tokenizer_file("byte_bpe_50k.json")).encode(texts)
    assert marked.tolist() == [505, 50256, 11545]


def test_archive_keeps_order_nulls_and_repeats(spark, scratch):
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    rows = [(5, "five words are in here", 1), (None, None, 2), (3, "", 3), (5, "again five", 4), (4, "long " * 3000, 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    write_token_archive(documents, vocabulary, 2, f"{scratch}/a")
    found = read_token_archive(spark, f"{scratch}/a").orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 3, 4, 5, 5]
    library, start = Tokenizer.from_str(vocabulary.decode()), 0
    repeats = sorted(["again five", "five words are in here"], key=lambda text: library.encode(text).ids)
    for row, text in zip(found, ["", "", "long " * 3000, *repeats]):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == [*library.encode(text, add_special_tokens=False).ids, 2] and row.start == start
        start += len(ids)
    write_token_archive(documents.limit(0), vocabulary, 2, f"{scratch}/b")
    assert read_token_archive(spark, f"{scratch}/b").count() == 0


def test_digests_of_all_documents(spark):
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    library, start = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode()), 0
    found = {r.doc_id: r for r in archived_token_digests(spark, folder).collect()}
    for row in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        r = found.pop(row.doc_id)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not found
