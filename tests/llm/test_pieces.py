"""SentencePiece encoding against the library itself."""

from __future__ import annotations

import hashlib
import random

import pytest
import sentencepiece

from ratecraft.llm.common import tokenizer_file
from ratecraft.llm.pieces import PieceEncoder, encode_pieces, piece_digests

ODD = ["", " ", "  ", "a", " a", "a ", "a  b   c", "▁x ▁", "tab\tand\nline", "naïve 😀 日本語 \u0001\u0000", "<s> </s> <unk> <0x41>",
       "word" * 5000, "x " * 9000, "  nbsp  ", "ﬁ é é", "\n\n  \n", "!" * 300]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


def made_up_texts():
    rng = random.Random(2)
    letters = "aeinrst  \n.,éñßTheING0123_-▁"
    return ODD + ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(400)]


def test_ids_equal_the_library_without_its_help(model):
    encoder = PieceEncoder(model)
    encoder._agrees_with_library = lambda: True
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = made_up_texts()
    assert [ids.tolist() for ids in encoder.encode(texts)] == library.encode(texts)


def test_library_mends_a_wrong_chunk(model):
    encoder = PieceEncoder(model)
    encoder.chunk_ids = lambda chunk: [7]
    assert encoder.encode(["some words"])[0].tolist() == encoder.library.encode("some words")


def test_table_with_nulls_repeats_and_other_columns(spark, model):
    rows = [(1, "hello world", "x"), (1, "hello world", "x"), (None, None, None), (2, "", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = sorted((str(r.doc_id), r.ids[-1], r.decoded) for r in encode_pieces(documents, model).collect())
    assert found == [("1", 2, "hello world")] * 2 + [("2", 2, ""), ("None", 2, "")]
    assert encode_pieces(documents.limit(0), model).count() == 0


def test_digests_of_all_documents(spark, model):
    from tests.conftest import data_dir

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in piece_digests(spark, folder).collect():
        ids = library.encode(texts.pop(row.doc_id), add_eos=True)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(" ".join(map(str, ids))))
        assert row.decoded_sha256 == sha(library.decode(ids))
    assert not texts
