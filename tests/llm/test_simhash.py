"""SimHash near-duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from ratecraft.llm.components import connected_components
from ratecraft.llm.simhash import bucket_links, drop_near_duplicates, simhash_groups, text_fingerprint


def plain_fingerprint(text: str) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints: dict[int, int], distance: int = 3) -> dict[int, int]:
    group = {i: i for i in fingerprints}
    changed = True
    while changed:
        changed = False
        for a in fingerprints:
            for b in fingerprints:
                if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def made_up_documents() -> list[tuple]:
    rng = random.Random(5)
    vocabulary = ["w%d" % i for i in range(400)]
    rows = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 40, 400]))
        for _ in range(rng.choice([1, 1, 4])):
            copy = list(words)
            if len(copy) > 100:
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    odd = ["", None, " \t\n", "ÀB c d e", "Same TEXT here now", "same text\nHERE now", "x" * 200_000, "a b " * 60_000]
    return rows + [(len(rows) + i, text) for i, text in enumerate(odd)]


def test_groups_equal_all_pairs_comparison(spark):
    rows = made_up_documents()
    found = {r.doc_id: r for r in simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    fingerprints = {i: plain_fingerprint(text or "") for i, text in rows}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == fingerprints
    groups = plain_groups(fingerprints)
    assert {i: r.component_id for i, r in found.items()} == groups
    assert len(set(groups.values())) < len(rows) - 5


def test_fingerprint_over_several_runs_of_shingles(monkeypatch):
    text = " ".join(str(i % 97) for i in range(1000))
    monkeypatch.setattr("ratecraft.llm.simhash.SHINGLES_AT_ONCE", 64)
    assert text_fingerprint(text) == plain_fingerprint(text)


def test_bucket_links_connect_exactly_the_near_rows():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 12, dtype=np.uint64)
    values = np.concatenate([base[rng.integers(0, 12, 400)] ^ np.uint64(1 << int(b)) for b in rng.integers(0, 64, 3)])
    sizes = [1, 2, 63, 64, 65, 300, len(values) - 495]
    ends = np.repeat(np.cumsum(sizes), sizes)
    for distance in (0, 1, 2, 3, 5):
        parents = bucket_links(values, ends, distance)
        start = 0
        for size in sizes:
            plain = plain_groups({i: int(values[i]) for i in range(start, start + size)}, distance)
            assert {i: int(parents[i]) for i in plain} == plain
            start += size


def test_large_buckets_are_cut_without_losing_links(spark):
    from ratecraft.llm.simhash import fingerprint_links

    rng = np.random.default_rng(1)
    values = sorted({int(v) for v in (rng.integers(0, 2**9, 300) | (1 << 40))})
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 1, bucket_rows=20)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == plain_groups({v: v for v in values}, 1)


def test_components_of_a_long_chain_and_of_nothing(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500), (900, 700)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 201)}, 900: 700}
    assert connected_components(edges.limit(0)).count() == 0


def test_one_row_of_each_group_stays_with_all_its_columns(spark):
    rows = [(3, "a b c d", 1.0, None), (1, "a b c d", 2.0, "x"), (1, "a b c d", 2.0, "x"), (None, "a b c d", 3.0, None)]
    rows += [(7, None, 4.0, "first"), (8, "", 5.0, "first"), (9, "quite another text here", 6.0, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint double, first string")
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["1", "7", "9", "None"]
    assert drop_near_duplicates(documents.limit(0)).count() == 0


def test_rows_that_share_a_doc_id_are_judged_by_their_texts(spark):
    first, second, third = (" ".join(f"{word}{i}" for i in range(60)) for word in ("apple", "river", "stone"))
    rows = [(5, first), (5, second), (5, second), (6, first), (3, third), (5, third)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, kept.collect())) == sorted([(5, first), (5, second), (3, third)])
