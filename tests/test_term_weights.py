"""Term weights and request matches, compared with plain Python over every text and song."""

import math

import pytest

import brute
from tunesift.plans import recommend, text


@pytest.mark.parametrize("which", ["small", "odd"])
def test_idf_and_keyword_weights(spark, request, which):
    base = request.getfixturevalue(which)
    words = brute.words(base)
    idf = brute.idf_table(base, words)
    rows = text.build_idf(spark, base).collect()
    assert len(rows) == len(idf) and {r.term for r in rows} == set(idf)
    documents = len(brute.catalog(base))
    for r in rows:
        assert math.isclose(r.idf, idf[r.term], abs_tol=1e-9)
        assert math.isclose(r.idf, math.log((documents + 1) / (r.df + 1)), abs_tol=1e-9)

    middle = brute.median(list(idf.values()))
    expected = {}
    for r in brute.read(base, "requests").drop_duplicates("request_id").itertuples():
        tokens = brute.tokenize(r.text, words)
        kept = [t for t in tokens if len(t) >= 2]
        for term in set(kept):
            expected[int(r.request_id), term] = (kept.count(term) / len(kept), idf.get(term, middle),
                                                 tokens.index(term))
    rows = text.keyword_weights(spark, base).collect()
    assert len(rows) == len(expected)
    for r in rows:
        tf, weight, first = expected[r.request_id, r.term]
        assert r.first_pos == first
        assert math.isclose(r.tf, tf, abs_tol=1e-9) and math.isclose(r.idf, weight, abs_tol=1e-9)
        assert math.isclose(r.weight, tf * weight, abs_tol=1e-9)
