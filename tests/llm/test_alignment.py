"""Token alignment equals a plain comparison of all tokens of both tokenizers."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ratecraft.llm.alignment import align_tokenizers
from ratecraft.llm.byte_pairs import token_ranks
from ratecraft.llm.common import tokenizer_file

VOCABULARY, MODEL = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")

# Texts made up for the test; the last but one holds the mark that stands for a space in pieces.
TEXTS = [
    None,
    "",
    " ",
    "x",
    "Unbelievable tokenizers, aren't they?  Two   spaces\nand a line.",
    "Unbelievable tokenizers again and again and again, they are they.",
    "Größe 東京タワー 🗼 naïve \t tab",
    "end <|endoftext|> and </s> <s>",
    "a ▁ mark",
    "word " * 700,
]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """All pairs of tokens of each text, compared one by one."""
    tokenizer = Tokenizer.from_str(VOCABULARY.decode())
    tokenizer.encode_special_tokens = True
    library = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    token_bytes = {i: token for token, i in token_ranks(VOCABULARY).items()}

    def spans(ids, as_bytes):
        ends, at = [], 0
        for i in ids:
            ends.append((i, at, at := at + len(as_bytes(i))))
        return ends

    def piece(i):
        return bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace("▁", " ").encode()

    aligned = []
    for text in texts:
        a = spans(tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, token_bytes.__getitem__)
        b = spans(library.encode(text or ""), piece)
        if not text or b"".join(piece(i) for i, *_ in b) != (" " + text).encode():
            a = b = []
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        cuts = sorted({e for *_, e in a} & {f for *_, f in b})
        groups = [
            ",".join(str(x) for x, s, _ in a if lo <= s < hi) + "|" + ",".join(str(y) for y, t, _ in b if lo <= t < hi)
            for lo, hi in zip([0, *cuts], cuts)
        ]
        aligned.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    counts = Counter(link for *_, links, _ in aligned for link in links)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [
        (n_a, n_b, n, len(links), digest, sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links))
        for n_a, n_b, n, links, digest in aligned
    ]


@pytest.mark.parametrize("block_chars", [10, 1 << 21])
def test_alignment_equals_a_plain_comparison(spark, block_chars):
    texts = [*TEXTS, TEXTS[5], TEXTS[4]]
    doc_ids = [*range(len(TEXTS)), 5, None]  # a repeated row, and one without an id
    documents = spark.createDataFrame([(i, text, -1) for i, text in zip(doc_ids, texts)], "doc_id long, text string, n_a int")
    found = [tuple(row) for row in align_tokenizers(documents, VOCABULARY, MODEL, block_chars).collect()]
    assert sorted(found, key=repr) == sorted(((i, *row) for i, row in zip(doc_ids, plain_alignment(texts))), key=repr)


def test_no_documents_give_no_rows(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY, MODEL).count() == 0
