"""SimHash groups against a brute-force comparison of all fingerprints."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from tunesift.llm.simhash import close_groups, fingerprints, simhash_groups


def _fingerprint(text, k=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(ids, values, bits):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in zip(ids, values):
        for j, b in zip(ids, values):
            if (a ^ b).bit_count() <= bits:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def _rows(n=260):
    """Made-up texts: copies, near copies and odd values."""
    rng = np.random.default_rng(3)
    pool = [f"Wört{i}" for i in range(400)]
    base = [" ".join(rng.choice(pool, 60)) for _ in range(12)]
    rows = [None, "", "  \n ", "one", "One", "one two", "a\tb c", "a b\nC", "x" * 5000, "\x00 nul"]
    for i in range(n - len(rows)):
        words = base[i % 12].split()
        for _ in range(i % 3):
            words[rng.integers(60)] = str(rng.choice(pool))
        rows.append(" ".join(words))
    return list(enumerate(rows))


def test_fingerprints_follow_the_definition():
    texts = [t for _, t in _rows()]
    assert fingerprints(pa.array(texts)).tolist() == [_fingerprint(t) for t in texts]


def test_hash_is_the_one_spark_has(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("a b c")).alias("h")).first()
    assert row["h"] % 2**64 == xxhash.xxh64_intdigest("a b c", 42)


def test_tree_search_finds_every_link():
    rng = np.random.default_rng(1)
    value = rng.integers(0, 1 << 12, 900).astype(np.uint64)
    group = np.sort(rng.integers(0, 4, 900))
    label = close_groups(group, value, 2)
    for g in range(4):
        own = np.flatnonzero(group == g)
        assert {i: int(label[i]) for i in own} == _components(own.tolist(), [int(value[i]) for i in own], 2)


def test_groups_equal_brute_force(spark):
    rows = _rows()
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in
           simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = [_fingerprint(t) for _, t in rows]
    want = _components([i for i, _ in rows], prints, 2)
    assert got == {i: (p, want[i]) for (i, _), p in zip(rows, prints)}
    assert len(set(want.values())) < len(set(prints))


def test_close_fingerprints_across_bytes(spark):
    from tunesift.llm.components import connected_components
    from tunesift.llm.simhash import fingerprint_links

    rng = np.random.default_rng(5)
    centres = rng.integers(-2**63, 2**63, 20)
    values = {int(c ^ np.int64((1 << int(a)) ^ (1 << int(b)) if max(a, b) < 63 else 0)) for c in centres
              for a, b in rng.integers(0, 64, (30, 2))}
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    want = _components(sorted(values), [v % 2**64 for v in sorted(values)], 2)
    assert {v: got.get(v, v) for v in values} == want


def test_empty_table_null_ids_and_repeats(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "same text here"), (4, "same text here"), (4, "same text here"), (9, None), (None, None)]
    got = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"]) for r in got) == [(-1, 4), (-1, 9), (4, 4), (4, 4), (9, 9)]
