"""Shards: equal bytes, gapless slots, every row once."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tunesift.llm.kd_shards import shard_documents

SCHEMA = "doc_id long, text string, source string, shard string"


def _shards(spark, rows, **options):
    docs = spark.createDataFrame(rows, SCHEMA)
    dims = {"length": F.length("text"), "source": F.crc32("source")}
    return shard_documents(docs, dims, **options).collect()


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_sizes_are_nearly_equal_under_skew(spark, shards):
    # made up: a third of the rows are one text, half are one source
    rows = [(i, "copy " * 9 if i % 3 == 0 else f"é{i} " * (i % 40), "big" if i % 2 else f"s{i % 9}", "x")
            for i in range(6000)]
    got = _shards(spark, rows, shards=shards)
    text = {r[0]: r[1].encode() for r in rows}
    assert sorted(r["doc_id"] for r in got) == sorted(text)
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        assert (r["size"], r["text_crc32"]) == (len(text[r["doc_id"]]) + 16, zlib.crc32(text[r["doc_id"]]))
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(sizes) == list(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.12 * sum(sizes.values()) / shards
    target, copies, spread = sum(sizes.values()) / shards, Counter(), defaultdict(set)
    for r in got:
        copies[text[r["doc_id"]]] += r["size"]
        spread[text[r["doc_id"]]].add(r["shard"])
    assert all(len(spread[t]) == 1 for t, size in copies.items() if size <= target)


def test_target_bytes_nulls_repeats_and_empty(spark):
    assert _shards(spark, [], shards=3) == []
    rows = [(None, None, None, None)] * 3 + [(5, "", "s", "x")] * 2 + [(i, "abcd", None, "x") for i in range(95)]
    got = _shards(spark, rows, target_bytes=500)
    assert len(got) == 100 and {r["shard"] for r in got} == {0, 1, 2, 3}


def test_thousands_of_shards(spark):
    rows = [(i, f"text {i} " * 5, f"s{i % 9}", "x") for i in range(30000)]
    sizes = Counter()
    for r in _shards(spark, rows, shards=5000):
        sizes[r["shard"]] += 1
    assert len(sizes) == 5000 and max(sizes.values()) <= 9


def test_large_texts_share_shards_evenly(spark):
    # made up: twelve texts of half a shard each beside small ones
    rows = [(i, f"{i % 12}" * 500, f"s{i % 5}", "x") for i in range(120)]
    rows += [(1000 + i, f"small {i}", f"s{i % 7}", None) for i in range(4000)]
    got, sizes, spread = _shards(spark, rows, shards=12), Counter(), defaultdict(set)
    for r in got:
        sizes[r["shard"]] += r["size"]
        spread[r["text_crc32"]].add(r["shard"])
    assert len(got) == len(rows) and all(len(s) == 1 for s in spread.values())
    assert max(sizes.values()) < 1.02 * min(sizes.values())
