import numpy as np
import pandas as pd
import pytest

import brute
from tunesift.operators.factors import similar_items


def _valid(base, name, key):
    rows = brute.read(base, name)
    ok = [f is not None and len(f) == 10 and not pd.isna(np.asarray(f, dtype=float)).any() and not pd.isna(b)
          for f, b in zip(rows.factors, rows.bias)]
    rows = rows[ok].sort_values(key).reset_index(drop=True)
    return rows[key].to_numpy(), np.stack(rows.factors).astype(float), rows.bias.to_numpy(float)


def _log(base):
    log = brute.read(base, "interactions").dropna(subset=["user_id", "song_mid"])
    return log.assign(user_id=log.user_id.astype(int))


def _hits(log, users, U, ub, items, V, vb, k=10):
    """(members judged, hits) of the latest song among the best songs not logged otherwise."""
    place, judged, hits = {u: i for i, u in enumerate(users)}, 0, 0
    for user, rows in log.groupby("user_id"):
        if user not in place or rows.song_mid.nunique() < 2:
            continue
        judged += 1
        held = rows.loc[rows.seq.idxmax(), "song_mid"]
        others = set(rows.song_mid) - {held}
        scores = V @ U[place[user]] + ub[place[user]] + vb
        best = [items[i] for i in np.argsort(-scores, kind="stable") if items[i] not in others][:k]
        hits += held in best
    return judged, hits


def test_length_of_vectors_does_not_change_neighbours(spark):
    # Made-up vectors: m2 points where m1 does, m4 has no direction.
    rows = [("m1", 0.0, [1.0, 0.0]), ("m2", 5.0, [9.0, 0.0]), ("m3", 0.0, [1.0, 1.0]), ("m4", 0.0, [0.0, 0.0])]
    got = similar_items(spark.createDataFrame(rows, "song_mid string, bias double, factors array<double>"), 1)
    assert {(r.song_mid, r.similar_mid) for r in got.collect()} == {("m1", "m2"), ("m2", "m1"), ("m3", "m1")}


def test_neighbours_are_found_across_blocks_and_groups(spark):
    # Made-up vectors, many of them in the same direction.
    V = np.random.default_rng(3).integers(-2, 3, (150, 3)).astype(float)
    V = V[np.abs(V).sum(axis=1) > 0]
    rows = [(f"m{i:03}", 0.0, v.tolist()) for i, v in enumerate(V)]
    got = similar_items(spark.createDataFrame(rows, "song_mid string, bias double, factors array<double>"), 4,
                        block_size=7, group_size=40).toPandas()
    cosine = V @ V.T / np.outer(np.linalg.norm(V, axis=1), np.linalg.norm(V, axis=1))
    np.fill_diagonal(cosine, -2)
    assert len(got) == 4 * len(V) and not (got.song_mid == got.similar_mid).any()
    for mid, mine in got.sort_values("rank").groupby("song_mid"):
        assert np.allclose(mine.similarity, np.sort(cosine[int(mid[1:])])[::-1][:4])
