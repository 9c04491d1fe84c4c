"""Hard negatives equal a plain search over all rows, ties and odd rows included."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ratecraft.llm.hard_negatives import hard_negatives, packed_key, usable_rows


def plain_search(rows: list[tuple], is_anchor) -> set[tuple]:
    """The definition, row by row."""
    rows = [r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1])]
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    found = set()
    for anchor, wanted, label in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(wanted, v)), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(i, -s) for s, i, other in scored if other != label and 50 * -score <= 100 * -s <= 95 * -score]
            found |= {(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(near[:3], start=1)}
    return found


def vectors(kind: str) -> list[tuple]:
    rng = np.random.default_rng(7)
    if kind == "floats":
        values = rng.normal(size=(300, 4)) + 0.7
    elif kind == "many ties":
        values = rng.integers(0, 2, size=(300, 4)).astype(float)
    else:
        values = np.zeros((40, 4))
    rows = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(values)]
    odd = [(1000, None, 1), (1005, [1.0, None, 0.0, 0.0], 1), (1010, [math.nan] * 4, 1), (1015, [1.0, math.inf, 0.0, 0.0], 1)]
    return rows + odd + [(1020, [1.0, 1.0, 0.0, 0.0], None), (None, [1.0, 1.0, 0.0, 0.0], 1), (-5, [2.0, 1.0, 1.0, 0.5], 1)]


@pytest.mark.parametrize("tile_rows", [37, 1 << 17])
@pytest.mark.parametrize("kind", ["floats", "many ties", "zeros"])
def test_mined_negatives_equal_a_plain_search(spark, kind, tile_rows):
    data = vectors(kind)
    frame = spark.createDataFrame([(*row, "other column") for row in data], "vec_id long, embedding array<float>, label int, score string")
    rows = usable_rows(frame.union(frame.limit(20)))  # some rows come twice
    found = hard_negatives(rows, rows.filter("vec_id % 5 = 0"), tile_rows=tile_rows).collect()
    expected = plain_search([(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in data], lambda i: i % 5 == 0)
    assert len(found) == len(expected) > 0
    assert {tuple(row) for row in found} == expected


def test_scores_beyond_double_precision_stay_exact(spark):
    # Products of about 2**58, one apart.
    data = [(0, [2.0**21, 1 / 256], 0), (1, [2.0**21, 0.0], 0), (2, [2.0**20, 1 / 256], 1), (3, [2.0**20, 0.0], 1)]
    rows = usable_rows(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int"))
    found = {tuple(row) for row in hard_negatives(rows, rows.filter("vec_id = 0")).collect()}
    assert found == plain_search(data, lambda i: i == 0)


def test_empty_and_single_label_tables_give_no_rows(spark):
    schema = "vec_id long, embedding array<float>, label int"
    for data in ([], [(0, [1.0], 1), (5, [1.0], 1)]):
        rows = usable_rows(spark.createDataFrame(data, schema))
        assert hard_negatives(rows, rows.filter("vec_id % 5 = 0")).count() == 0


def test_keys_sort_by_anchor_then_falling_score_then_id():
    rows = [(a, s, n, i) for a in (-3, 0, 9) for s in (5, 0, -5) for n in (False, True) for i in (-1, 0, 2**40)]
    assert sorted(rows, key=lambda r: packed_key(*r)) == rows
