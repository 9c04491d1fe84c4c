"""Benchmark matches against a plain edit-distance table over every text position."""

from __future__ import annotations

import random

from ratecraft.llm import decontaminate
from ratecraft.llm.decontaminate import ItemFinder, benchmark_matches, drop_contaminated, plain


def plain_least_edits(item: str, text: str) -> int:
    row = list(range(len(item) + 1))
    best = row[-1]
    for char in text:
        new = [0]
        for i, c in enumerate(item):
            new.append(min(row[i] + (c != char), row[i + 1] + 1, new[i] + 1))
        row = new
        best = min(best, row[-1])
    return best


def edited(rng: random.Random, text: str, edits: int) -> str:
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at : at + rng.choice([0, 1])] = rng.choice(["", "x", "y"])
    return "".join(chars)


def test_matches_equal_the_full_table():
    rng = random.Random(4)
    item = lambda n: "".join(rng.choices("abcd ", k=n)).strip().replace("  ", " ")
    items = tuple((i, item(rng.choice([20, 45, 90, 140]))) for i in range(12))
    finder, hits = ItemFinder(items, 0.1), 0
    for _ in range(150):
        _, text = rng.choice(items)
        text = item(60) + edited(rng, text, rng.randrange(len(text) // 6)) + item(60)
        want = {i: e for i, t in items if (e := plain_least_edits(t, text)) <= int(len(t) * 0.1)}
        assert {i: e for i, e, _ in finder.find(text)} == want
        hits += len(want)
    assert hits > 60


def test_odd_rows_and_empty_tables(spark):
    passage = "Which of these five rivers flows through the largest number of countries?"
    documents = spark.createDataFrame(
        [
            (1, "before " + passage.upper().replace(" ", "\n ") + " after", "a"),
            (2, passage.replace("largest", "Largest").replace("rivers", "river"), "b"),
            (3, None, None),
            (4, "", "c"),
            (None, passage * 2, "d"),
            (5, "which of these is clean? " * 5000, "e"),
        ],
        "doc_id long, text string, matches string",
    )
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, ""), (10, "os"), (11, passage)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in benchmark_matches(documents, benchmark).collect()}
    assert found == {(d, i, e) for d, e in ((1, 0), (2, 1), (None, 0)) for i in (7, 11)}
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]
    assert drop_contaminated(documents, benchmark.limit(0)).count() == 6
    assert drop_contaminated(documents.limit(0), benchmark).count() == 0


def test_white_space_and_case_are_narrowed():
    assert plain("  A\tb\n\nC ") == "a b c"


def test_short_items_match_unchanged_and_as_whole_words(spark):
    texts = ["What is 7 x 8?", "so what  IS 7 X 8? yes", "what is 7 x 9?", "what is 7 x 8?5", "somewhat is 7 x 8?", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "what is 7 x 8?"), (2, " "), (3, "yes")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in benchmark_matches(documents, benchmark).collect()}
    assert found == {(0, 1, 0), (1, 1, 0), (1, 3, 0), (3, 1, 0)}
    assert sorted(r.doc_id for r in drop_contaminated(documents, benchmark).collect()) == [2, 4, 5]


def test_a_benchmark_of_several_slices(spark, monkeypatch):
    rng = random.Random(5)
    items = [(i, "".join(rng.choices("abcdefgh ", k=rng.choice([12, 60, 100]))).strip()) for i in range(40)]
    documents = [(i, f"{items[i][1]} and {items[-i - 1][1]}" if i % 2 else f"clean text {i}") for i in range(20)]
    documents = spark.createDataFrame(documents, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = lambda found: sorted(tuple(r) for r in found.collect())
    want = rows(benchmark_matches(documents, benchmark)), rows(drop_contaminated(documents, benchmark))
    monkeypatch.setattr(decontaminate, "CHARS_AT_ONCE", 1000)
    assert sum(1 for _ in decontaminate.item_slices(benchmark)) > 2
    assert (rows(benchmark_matches(documents, benchmark)), rows(drop_contaminated(documents, benchmark))) == want
    assert len(want[0]) >= 20 and len(want[1]) == 10
