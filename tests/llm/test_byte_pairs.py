"""Byte-level BPE equals encoding whole texts with the library, wherever texts are cut."""

from __future__ import annotations

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecraft.llm.byte_pairs import SPLIT_PATTERN, BytePairs, encode_byte_pairs, token_ranks
from ratecraft.llm.common import tokenizer_file

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")
LIBRARY = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks(RANKS), special_tokens={})

# Texts made up for the test.
TEXTS = [
    None,
    "",
    " ",
    "One short text.",
    "They're sure we'll see 1234 things   here,  don't we?\n\n\n  Yes. " * 4,
    "Zwölf große Bären – 東京タワー 🗼🗼 и ещё слова. " * 5,
    "x" * 150,
    " " * 150 + "end",
    "a <|endoftext|> b " * 6,
]


def test_both_vocabulary_files_give_the_same_ranks():
    assert token_ranks(RANKS) == token_ranks(tokenizer_file("byte_bpe_50k.json"))


def test_ids_out_of_merge_order_are_refused():
    vocabulary = b'{"added_tokens": [], "model": {"vocab": {"a": 0, "b": 1, "ab": 3, "abb": 2}, "merges": ["a b", "ab b"]}}'
    with pytest.raises(ValueError, match="merge order"):
        token_ranks(vocabulary)


@pytest.mark.parametrize("chunk_chars, overlap_chars", [(40, 24), (7, 7), (1 << 16, 1 << 10)])
def test_chunked_texts_equal_whole_ones(spark, chunk_chars, overlap_chars):
    rows = [(i, text, "kept out") for i, text in enumerate(TEXTS)] + [(4, TEXTS[4], "again"), (None, TEXTS[5], "no id")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = encode_byte_pairs(documents, RANKS, chunk_chars, overlap_chars).collect()
    expected = [(i, np.array(LIBRARY.encode_ordinary(text or ""), dtype="<u4").tobytes(), (text or "").encode()) for i, text, _ in rows]
    assert sorted(((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in found), key=repr) == sorted(expected, key=repr)


def test_no_documents_give_no_rows(spark):
    assert encode_byte_pairs(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0


def test_a_very_long_run_of_spaces_is_encoded():
    encoder, text = BytePairs(RANKS), "a" + " " * 2_000_000 + "b"
    assert encoder.decode(encoder.encode(text)) == text.encode()


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=" \n 'srevlaBé1東.,", max_size=60), st.integers(0, 60))
def test_a_scan_from_anywhere_keeps_in_step_once_borders_meet(text, start):
    encoder = BytePairs.__new__(BytePairs)
    encoder.pattern = _pattern()
    whole = set(encoder.borders(text).tolist()) | {0}
    later = [0, *encoder.borders(text[start:]).tolist()]
    common = [b for b in later if b + start in whole]
    if common:
        assert {b + start for b in later if b >= common[0]} == {b for b in whole if b >= common[0] + start}


def _pattern():
    import regex

    return regex.compile(SPLIT_PATTERN)
