"""Repeat removal against a plain dictionary of all 50-byte strings."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from ratecraft.llm import repeats
from ratecraft.llm.repeats import repeat_removal, rolling_hashes, without_repeats


def plain_removal(rows: list[tuple], size: int = 50) -> list[tuple]:
    first: dict[bytes, int] = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for at in range(len(text) - size + 1):
            if i is not None:
                first[text[at : at + size]] = min(i, first.get(text[at : at + size], i))
    found = []
    for i, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - size + 1):
            if i is not None and first[text[at : at + size]] < i:
                gone[at : at + size] = b"\1" * size
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        found.append((str(i), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(found)


def test_removal_equals_the_plain_dictionary(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 4000)
    rng = random.Random(6)
    passages = ["".join(rng.choices("abcdeé ñ", k=rng.choice([30, 49, 50, 51, 80, 400]))) for _ in range(12)]
    rows = []
    for i in rng.sample(range(1000), 120):
        text = "".join(rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choices("xyz ", k=rng.randrange(90))) for _ in range(rng.randrange(7)))
        rows.append((i, text))
    rows += [(5000, "a" * 3000), (5001, "a" * 200), (5002, "ab" * 300), (5003, None), (5004, ""), (None, "a" * 100)]
    rows += [rows[0], (rows[1][0], passages[5] * 2), (5000, "a" * 60)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    got = sorted((str(r.doc_id), r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found.collect())
    assert got == plain_removal(rows)
    assert sum(r[1] for r in got) > 5000


def test_a_frequent_name_is_dealt_out_to_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(repeats, "NAME_BYTES", 20_000)
    rng = random.Random(8)
    rows = [(i, "".join(rng.choices("ab", k=1000))) for i in range(200)]  # few trigger strings, so each is frequent
    rows += [(1000 + i, "-" * rng.randrange(40, 900) + rows[i][1][100:300]) for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    phrases, single = repeats.bucketed_phrases(documents.selectExpr("doc_id", "cast(text as binary) text"), 50)
    held: dict[int, int] = {}
    for r in phrases.where("not settled").collect():
        strings = r.n if r.bucket >= single else int((repeats._unpacked(r.packed, r.n)[2] - 49).sum())
        held[r.bucket] = held.get(r.bucket, 0) + strings
    assert max(held.values()) < 0.06 * sum(held.values())
    got = sorted((str(r.doc_id), r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in without_repeats(documents).collect())
    assert got == plain_removal(rows)


def test_single_strings_are_compared_in_steps(monkeypatch):
    monkeypatch.setattr(repeats, "STRINGS_AT_ONCE", 3)
    rng = np.random.default_rng(3)
    strings = np.stack([rng.integers(0, 9, 200), np.arange(200) * 100, rng.integers(0, 30, 200)])
    packed = [(5, repeats._packed(*strings[:, i : i + 5])) for i in range(0, 200, 5)]
    found = {int(place) for _, places, _ in repeats.repeated_strings(packed, 50) for place in places}
    assert found == {int(p) for o, p, h in strings.T if o > strings[0, strings[2] == h].min()}


def test_suffix_order_gives_the_least_owner_of_equal_strings():
    rng = np.random.default_rng(9)
    for size in (8, 9, 16, 50):
        data = np.concatenate([rng.integers(0, 2, 400, dtype=np.uint8) * 255, np.zeros(200, np.uint8), np.tile(np.arange(60, dtype=np.uint8), 9)])
        starts = rng.permutation(len(data) - size + 1)
        owners = rng.integers(-5, 40, len(starts))
        first: dict[bytes, int] = {}
        strings = [data[at : at + size].tobytes() for at in starts]
        for string, owner in zip(strings, owners.tolist()):
            first[string] = min(owner, first.get(string, owner))
        assert repeats.least_owners(data, starts, owners, size).tolist() == [first[string] for string in strings]


def test_all_documents(spark):
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = sorted((str(r.doc_id), r.n_removed, r.n_spans, r.kept_sha256) for r in repeat_removal(spark, folder).collect())
    assert got == plain_removal(rows)


def test_empty_table_and_rolling_hashes(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    data = np.frombuffer(b"the cat and the cat and the dog", dtype=np.uint8)
    for size in (1, 3, 7, 8, 13):
        hashes = rolling_hashes(data, size)
        strings = [bytes(data[i : i + size]) for i in range(len(data) - size + 1)]
        assert len(hashes) == len(strings) and len(set(hashes.tolist())) == len(set(strings))
        assert len(set(zip(hashes.tolist(), strings))) == len(set(strings))
