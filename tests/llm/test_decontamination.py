"""Benchmark passages against a brute-force search over all windows."""

import re

import numpy as np

from tunesift.llm.decontamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _brute(docs, items, window=10):
    out = {}
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for item_id, item in items:
            own = _words(item)
            size = min(window, len(own))
            for i in range(len(own) - size + 1 if own else 0):
                for j in range(len(words) - size + 1):
                    if words[j:j + size] == own[i:i + size]:
                        hit |= set(range(j, j + size))
                        found.add("" if item_id is None else str(item_id))
        out[doc_id] = (len(words), len(hit), sorted(found))
    return out


def _tables():
    """Made-up texts: whole items, parts of items, near misses, short items and repeats."""
    rng = np.random.default_rng(2)
    pool = ["a", "b", "the", "of", "É", "ß9", "word", "end", "x1", "und"]
    items = [(i, " ".join(rng.choice(pool, rng.integers(10, 30)))) for i in range(12)]
    items += [(20, "Solo"), (21, "two words"), (22, "a a a a a a a a a a a a a"), (23, None), (24, ""),
              (None, "nobody owns these three"), (3, items[4][1]), (25, "three small words")]
    docs = [(100, None), (101, ""), (102, "solo"), (103, "Two-words, two\nWORDS"), (104, "a " * 40),
            (105, "three small"), (106, "!!! ...")]
    for i in range(60):
        source = items[i % 12][1].split()
        cut = source[i % 5:len(source) - i % 4]
        if i % 3 == 0:
            cut[len(cut) // 2] = "changed"
        text = " ".join([*rng.choice(pool, 15), *cut, *rng.choice(pool, 9), "solo" * (i % 7 == 0)])
        docs.append((i, text.replace(" ", " - ", 3)))
    return docs, items


def _result(spark, docs, items, **options):
    got = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string"), **options).collect()
    for r in got:
        assert r["n_hit"] == sum(s["stop"] - s["start"] for s in r["hit_spans"])
    return {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["items"])) for r in got}


def test_hits_equal_brute_force(spark):
    docs, items = _tables()
    want = _brute(docs, items)
    assert _result(spark, docs, items) == want
    assert any(n for _, n, _ in want.values())


def test_blocks_of_the_benchmark_add_up(spark):
    docs, items = _tables()
    got = _result(spark, docs, items, block_bytes=250)
    assert {k: (n, hit, sorted(set(ids))) for k, (n, hit, ids) in got.items()} == _brute(docs, items)
    assert all(len(ids) == len(set(ids)) for _, _, ids in got.values())


def test_empty_tables(spark):
    docs, items = _tables()
    assert _result(spark, [], items) == {}
    assert {k: v[1:] for k, v in _result(spark, docs, []).items()} == {d: (0, []) for d, _ in docs}
