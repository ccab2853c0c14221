"""Exact best items with few of the possible matrix products. All factors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunesift.operators import factors as fa


def _tables(spark, rng, users, items):
    U, V = rng.normal(size=(users, 10)) / 3, rng.normal(size=(items, 10)) / 3
    ub, vb = rng.normal(size=users), rng.normal(size=items) / 2 - 0.5
    V[1::7], vb[1::7] = V[::7][:len(V[1::7])], vb[::7][:len(V[1::7])]  # equal scores
    people = spark.createDataFrame([(i, u.tolist(), float(b), i % 14) for i, (u, b) in enumerate(zip(U, ub))],
                                   "user_id long, factors array<double>, bias double, k int")
    songs = spark.createDataFrame([(f"m{i:05d}", v.tolist(), float(b)) for i, (v, b) in enumerate(zip(V, vb))],
                                  "song_mid string, factors array<double>, bias double")
    return people, songs, U @ V.T + ub[:, None] + vb


@pytest.mark.parametrize("users,items,size", [(150, 900, 64), (40, 9, 4), (3, 0, 4), (0, 9, 4)])
def test_best_items_equal_all_scores(spark, users, items, size):
    people, songs, scores = _tables(spark, np.random.default_rng(items), users, items)
    got = fa.top_items(people, songs, ["song_mid"], [True], block_size=size).collect()
    want = {(u, rank + 1, f"m{i:05d}") for u in range(users)
            for rank, i in enumerate(np.lexsort((np.arange(items), -scores[u].round(12)))[:u % 14])}
    assert {(r.user_id, r.rank, r.song_mid) for r in got} == want


def test_most_blocks_are_out_of_reach(spark):
    people, songs, scores = _tables(spark, np.random.default_rng(1), 300, 6000)
    typical, ranked, bounds = fa._blocks_by_reach(people, songs, 200)
    first = {int(r.song_mid[1:]) for r in ranked.where("block = 0").collect()}
    tenth = np.sort(scores[:, sorted(first)], axis=1)[:, -10]
    least = spark.createDataFrame([(i, float(s)) for i, s in enumerate(tenth)], "user_id long, least double")
    pairs = fa.blocks_in_reach(people, least, bounds, typical)
    assert bounds.count() == 30 and pairs.count() < 0.5 * 29 * 300
    missed = ranked.where("block > 0").select("song_mid", "block").collect()
    met = {(r.user_id, r.block) for r in pairs.select("user_id", F.col("block")).collect()}
    assert all((u, r.block) in met for r in missed for u in np.flatnonzero(scores[:, int(r.song_mid[1:])] >= tenth))


def test_items_ahead_over_groups_and_slices(spark):
    people, songs, users, items = _ahead_tables(spark)
    got = {r.user_id: r.ahead for r in fa.items_ahead(people, songs, block_size=4, group_size=16).collect()}
    want = {}
    for user, factors, bias, own, own_score in users:
        scores = [(-(sum(a * b for a, b in zip(factors, f)) + bias + b0), mid) for mid, f, b0 in items]
        want[user] = sum(s < (-own_score, own) for s in scores)
    assert got == want


def _ahead_tables(spark):
    """Made-up factors in whole numbers, so that many scores tie."""
    rng = np.random.default_rng(3)
    vector = lambda: [float(x) for x in rng.integers(-1, 2, 10)]
    items = [(f"s{i:03}", vector(), 0.0) for i in range(50)]
    users = []
    for user in range(40):
        factors, (own, other, _) = vector(), items[rng.integers(50)]
        users.append((user, factors, 0.0, own, sum(a * b for a, b in zip(factors, other))))
    return (spark.createDataFrame(users, "user_id long, factors array<double>, bias double, own_mid string, own_score double"),
            spark.createDataFrame(items, "song_mid string, factors array<double>, bias double"), users, items)


def test_first_scores_of_rows_equal_a_full_sort():
    rng = np.random.default_rng(3)
    for columns in (1, 4, 300):
        scores = rng.integers(0, 40, (50, columns)).astype(float)
        scores[::7, ::3] = np.nan
        ks = rng.integers(1, 12, 50)
        order = np.argsort(-scores, axis=1, kind="stable")
        want = [(i, int(c)) for i in range(50) for c in order[i, :ks[i]]]
        rows, found = fa._first_of_rows(scores, ks)
        assert list(zip(rows.tolist(), found.tolist())) == want
