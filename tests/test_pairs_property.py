"""Pair statistics against a brute-force count, for any grid size and partitioning."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratecraft.operators import similarity

lines_strategy = st.lists(
    st.tuples(st.sampled_from(["u1", "u2", "u3", "u4"]), st.sampled_from(["a", "b", "c", "d", "e"]), st.integers(1, 5)),
    min_size=0,
    max_size=40,
)


def brute_force(rows):
    by_user = defaultdict(list)
    for u, b, r in rows:
        by_user[u].append((b, r))
    stats = defaultdict(lambda: [0, set(), 0, 0, 0, 0, 0])
    for u, items in by_user.items():
        for (b1, r1), (b2, r2) in itertools.combinations(items, 2):
            if b1 == b2:
                continue
            (a, ra), (b, rb) = sorted([(b1, r1), (b2, r2)])
            s = stats[(a, b)]
            s[0] += 1
            s[1].add(u)
            s[2] += ra
            s[3] += rb
            s[4] += ra * ra
            s[5] += rb * rb
            s[6] += ra * rb
    out = {}
    for k, (n, users, sx, sy, sxx, syy, sxy) in stats.items():
        num = n * sxy - sx * sy
        sim = 0.0 if num == 0 else num / math.sqrt((n * sxx - sx * sx) * (n * syy - sy * sy))
        out[k] = (n, len(users), sim)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=lines_strategy, block=st.sampled_from([1, 2, 3, 2048]), parts=st.integers(1, 4))
def test_pair_statistics_match_brute_force(spark, rows, block, parts):
    lines = spark.createDataFrame(rows, "user_id string, business_id string, rating int").repartition(parts)
    stats = similarity.with_similarity(similarity.pair_statistics(lines, min_co_ratings=1, block=block))
    got = {(r.business_a, r.business_b): (r.n_co, r.n_raters, r.sim) for r in stats.collect()}
    want = brute_force(rows)
    assert set(got) == set(want)
    for k, (n, raters, sim) in want.items():
        assert got[k][:2] == (n, raters)
        assert math.isclose(got[k][2], sim, abs_tol=1e-12)
        assert -1.0 - 1e-12 <= got[k][2] <= 1.0 + 1e-12


def test_pruning_is_exact_with_copies(spark):
    # Made-up lines: a pair reaches the threshold only through copies.
    rows = [("u1", "a", 4)] * 3 + [("u1", "b", 2)] * 2 + [("u2", "a", 5), ("u2", "b", 1)]
    lines = spark.createDataFrame(rows, "user_id string, business_id string, rating int")
    pruned = similarity.pair_statistics(lines, min_co_ratings=7).collect()
    assert [(r.business_a, r.business_b, r.n_co, r.n_raters) for r in pruned] == [("a", "b", 7, 2)]


def test_heavy_user_grid_spreads_pairs(spark):
    rows = [("heavy", f"b{i:03d}", 1 + i % 5) for i in range(60)] + [("light", "b001", 3), ("light", "b002", 4)]
    lines = spark.createDataFrame(rows, "user_id string, business_id string, rating int")
    cells = similarity.rating_cells(lines)
    pairs = similarity.self_pairs(cells, ["cnt"], block=8)
    assert pairs.count() == 60 * 59 // 2 + 1
    assert pairs.select("business_a", "business_b", "user_id").distinct().count() == pairs.count()


def test_copies_elsewhere_do_not_keep_a_thin_business(spark):
    # Made-up lines: one cell has 20 copies, and no rater of "thin" has any.
    rows = [("u0", "a", 4)] * 20 + [("u0", "b", 4)] * 2 + [(f"u{i}", b, 3) for i in (1, 2, 3) for b in ("thin", "a")]
    cells = similarity.rating_cells(spark.createDataFrame(rows, "user_id string, business_id string, rating int"))
    assert {r.business_id for r in similarity.supported_businesses(cells, 40).collect()} == {"a", "b"}


def test_pairs_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 10)
    rows = [("u", f"b{i}", 1) for i in range(10)]  # 45 pairs
    cells = similarity.rating_cells(spark.createDataFrame(rows, "user_id string, business_id string, rating int"))
    pairs = similarity.self_pairs(cells, ["cnt"])
    assert similarity.dealt_out(pairs, cells, ["business_a", "business_b"]).rdd.getNumPartitions() == 5


def test_pairs_are_made_in_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 4)
    rows = [(f"u{i % 5}", f"b{i}", 1) for i in range(25)]  # 5 raters with 10 pairs each
    cells = similarity.rating_cells(spark.createDataFrame(rows, "user_id string, business_id string, rating int"))
    pairs = similarity.self_pairs(cells, ["cnt"])
    assert pairs.rdd.getNumPartitions() == 13
    assert pairs.count() == 50
