"""Terms and distances of sources against reference SQL, and sorted pointers against Python's sort."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from _util import assert_same_rows
from tunesift.llm import source_terms
from tunesift.llm.source_terms import AUDIT_SOURCES_SQL, audit_sources, sort_pointers, word_pointers


@pytest.mark.parametrize("which", ["small", "odd"])
def test_audit_equals_sql(spark, request, which):
    path = f"{request.getfixturevalue(which)}/documents.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    assert_same_rows(audit_sources(spark.read.parquet(path)), con.sql(AUDIT_SOURCES_SQL).df())


def test_odd_rows_equal_sql(spark):
    """Made-up texts: nulls, repeats, a source without terms, a language without kept terms, long words."""
    rng = np.random.default_rng(4)
    words = ["The", "the", "É", "éa", "zebra", "zebras", "zebrawood", "x1y", "abcdefgh", "abcdefghi", "天地", "a-b"]
    rows = [(" ".join(rng.choice(words, rng.integers(0, 30))), ["en", "de", None, ""][i % 4], ["a", None, "b", "É"][i % 3])
            for i in range(300)]
    rows += [("long " * 5000 + "q" * 3000, "en", "a")] * 40 + [(None, "en", "none"), ("12 !!", "xx", "p"), ("rare", "xx", "q"),
                                                                (None, None, None)]
    columns = ["text", "lang", "source"]
    documents = pd.DataFrame(rows, columns=columns)
    want = duckdb.sql(AUDIT_SOURCES_SQL).df()
    assert len(documents) == len(rows) and set(want["part"]) == {"pair", "term"}
    # columns of results that the input has too make no difference
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, rank int, n int")
    assert_same_rows(audit_sources(docs), want)


def test_terms_of_several_blocks(spark, monkeypatch):
    """Made-up words, each source having some of its own, so that blocks meet the sources in different orders."""
    monkeypatch.setattr(source_terms, "BLOCK_TERMS", 2)
    rows = [(f"shared {word * 3} " * (1 + i % 3), "en", source) for i in range(40)
            for word, source in zip("kqxbhz", ["c", "a", "d", "b", "a", "c"])]
    documents = pd.DataFrame(rows, columns=["text", "lang", "source"])
    want = duckdb.sql(AUDIT_SOURCES_SQL).df()
    assert len(documents) == len(rows) and (want["part"] == "pair").sum() == 12
    assert_same_rows(audit_sources(spark.createDataFrame(rows, "text string, lang string, source string")), want)


def test_no_documents(spark, small):
    assert audit_sources(spark.read.parquet(f"{small}/documents.parquet").where("false")).count() == 0


def test_pointers_are_sorted_by_word():
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(list("aaaaaaaaab éé"), rng.integers(0, 90))).encode() for _ in range(50)]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.append(0, np.cumsum([len(t) for t in texts]))
    starts, lengths = word_pointers(data, offsets)
    words = [data[s:s + n].tobytes() for s, n in zip(starts, lengths)]
    assert words == [w for t in texts for w in t.split()]
    order, first = sort_pointers(data, starts, lengths)
    assert order.tolist() == sorted(range(len(words)), key=lambda i: (words[i], i))
    assert len(first) == len(set(words))
