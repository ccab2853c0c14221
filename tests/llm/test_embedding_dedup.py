"""Links between embeddings against a comparison of all pairs."""

import numpy as np

from tunesift.llm.embedding_dedup import Shard, link_embeddings
from tunesift.llm.small_world import SmallWorld


def _groups(n, size, seed=0):
    """Made-up vectors, some of them in tight groups of different sizes."""
    rng = np.random.default_rng(seed)
    out = rng.normal(size=(n, size))
    at = 0
    for members in (2, 3, 40, 200):
        out[at:at + members] = out[at] + rng.normal(size=(members, size)) * 0.12
        at += members
    return out


def test_graph_finds_the_nearest():
    vectors = _groups(3000, 32)
    vectors = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)
    found, _ = SmallWorld(vectors).search(vectors[:400], 48)
    true = np.argsort(-(vectors[:400] @ vectors.T), axis=1)[:, :10]
    assert np.mean([np.isin(t, f).mean() for t, f in zip(true, found)]) > 0.95


def test_links_and_components_equal_brute_force(spark):
    vectors = _groups(900, 24)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 24), (2003, [float("nan")] * 24), (2004, [None] + [1.0] * 23),
             (2005, [float("inf")] * 24), (2006, [1.0, 2.0]), (2007, [2.0, 4.0]), (2008, [1e-200] * 24),
             (2009, [1e200] * 24), (2010, rows[899][1])]
    got = {r["vec_id"]: r for r in
           link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), shards=3).collect()}
    assert len(got) == len(rows)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    reach = linked.copy()
    for _ in range(8):
        reach = reach @ reach
    for i in range(899):
        assert got[i]["n_links"] == linked[i].sum() - 1
        assert got[i]["component_id"] == np.flatnonzero(reach[i])[0]
        assert got[i]["kept"] == (got[i]["component_id"] == i)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(2000, 2006))
    assert [got[i]["component_id"] for i in range(2006, 2011)] == [2006, 2006, 2008, 2008, 899]


def test_large_group_does_not_hide_missed_links():
    """Made-up vectors: 300 copies and 60 pairs, in a graph whose narrow beams miss the pairs."""
    rng = np.random.default_rng(3)
    pairs = np.repeat(rng.normal(size=(60, 32)), 2, axis=0) + rng.normal(size=(120, 32)) * 0.1
    vectors = np.concatenate([np.repeat(rng.normal(size=(1, 32)), 300, axis=0), pairs])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    shard = Shard(np.arange(420), vectors, 0.9)
    search = shard.graph.search

    def narrow_beams_miss(queries, width):
        found, near = search(queries, width)
        lost = (near < 0.9999) & (width < 64)
        return np.where(lost, -1, found), np.where(lost, -2, near)

    shard.graph.search = narrow_beams_miss
    count, _ = shard.links(np.arange(420), vectors)
    assert count.tolist() == [299] * 300 + [1] * 120


def test_empty_and_repeated_ids(spark):
    schema = "vec_id long, embedding array<float>"
    assert link_embeddings(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [1.0, 0.0])] * 2 + [(None, [1.0, 0.0]), (3, [0.0, 1.0])]
    got = link_embeddings(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"]) for r in got) == [(0, 2, 1), (1, 2, 1), (1, 2, 1), (3, 0, 3)]
