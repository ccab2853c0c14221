"""Lattice likelihoods against sums over all segmentations, and token sums against plain counts."""

import base64
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tunesift.llm.lattice import Subwords, fit_subwords, score_texts

with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as _file:
    RANKS = _file.read()


def _all_segmentations(word, score):
    if not word:
        return 1.0
    return sum(score[word[:i]] * _all_segmentations(word[i:], score) for i in range(1, len(word) + 1) if word[:i] in score)


def test_recursion_sums_all_segmentations():
    model = Subwords.from_ranks(RANKS)
    share = np.exp(model.scores)
    assert share.sum() == pytest.approx(1)
    score = {(int(k) & ((1 << 56) - 1)).to_bytes(7, "little")[:int(k) >> 56]: p for k, p in zip(model.keys, share)}
    words = ["a", "the", "nation", "é漢", "zzzzzzzz", "$%&"]
    want = [math.log(_all_segmentations(w.encode(), score) * share[-1] / (1 - share[-1])) for w in words]
    assert model.likelihood(pa.array(words)) == pytest.approx(want)
    one = np.zeros(len(share))
    counts = model.expected(pa.array(["ab"]))
    one[-1] = 1
    whole = _all_segmentations(b"ab", score)
    at = int(np.searchsorted(model.keys, np.uint64(int.from_bytes(b"ab", "little") | 2 << 56)))
    assert counts[-1] == 1 and counts[at] == pytest.approx(score[b"ab"] / whole)


def test_long_subwords_count():
    known = dict.fromkeys(bytes([b]) for b in range(256))
    for line in RANKS.splitlines():
        word = base64.b64decode(line.split()[0]).removeprefix(b" ")
        if word and word == word.lower():
            known.setdefault(word)
    share = 1 / np.arange(10, 10 + len(known))
    score = dict(zip(known, share / share.sum() * 0.75))
    words = ["molecule", "momentum", "xmolecules", "international", "привет", "--------", "moleculf"]
    assert b"molecule" in known and b"momentum" in known
    model = Subwords.from_ranks(RANKS)
    assert len(model.scores) == len(known) + 1
    want = [math.log(_all_segmentations(w.encode(), score) / 3) for w in words]
    assert model.likelihood(pa.array(words)) == pytest.approx(want)
    counts = model.expected(pa.array(["molecule"]))
    at = len(model.keys) + model.longer.index(b"molecule")
    assert counts[at] == pytest.approx(score[b"molecule"] / _all_segmentations(b"molecule", score))


def test_very_long_word():
    assert np.isfinite(Subwords.from_ranks(RANKS).likelihood(pa.array(["ab" * 5000])))[0]


def _texts():
    """Made-up texts of invented words, with odd rows."""
    rng = np.random.default_rng(8)
    parts = ["ka", "lo", "mi", "ner", "sta", "É"]
    words = ["".join(rng.choice(parts, rng.integers(1, 5))) for _ in range(300)]
    texts = [" ".join(rng.choice(words[:30 + i], 40)) for i in range(240)]
    return [None, "", " \t", "KA ka", "word\x00", "new-word " * 3, *texts, texts[0]]


def test_scores_of_all_texts(spark):
    rows = [(i, t, i % 7 != 2) for i, t in enumerate(_texts())]
    got = {r["doc_id"]: r for r in score_texts(
        spark.createDataFrame(rows, "doc_id long, text string, trains boolean"), RANKS).collect()}
    split = {i: [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] + [None]
             for i, t, _ in rows}
    counts = Counter(w for i, _, trains in rows if trains for w in split[i])
    total = sum(counts.values())
    assert len(got) == len(rows)
    for i, words in split.items():
        assert (got[i]["n_tokens"], got[i]["train_tokens"]) == (len(words), total)
        assert got[i]["n_known"] == sum(counts[w] > 0 for w in words)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert got[i]["score"] < 0
    # what was learned must help on texts that were not: the bare vocabulary is worse by far
    held = [i for i, _, trains in rows if not trains]
    words = pa.array([w for i in held for w in split[i] if w])
    bare = Subwords.from_ranks(RANKS).likelihood(words).sum() / math.log(10)
    assert sum(got[i]["score"] for i in held) > bare / 2


def test_refitting_raises_the_likelihood(spark):
    words = sorted({w for t in _texts()[6:] for w in t.split()})
    start = Subwords.from_ranks(RANKS)
    fitted = fit_subwords(spark.createDataFrame([(w, 1) for w in words], "word string, c long"), start)
    assert fitted.likelihood(pa.array(words)).sum() > start.likelihood(pa.array(words)).sum() + len(words)


def test_empty_table_and_no_training(spark):
    schema = "doc_id long, text string, trains boolean"
    assert score_texts(spark.createDataFrame([], schema), RANKS).count() == 0
    got = score_texts(spark.createDataFrame([(1, "a b", False), (None, "a b", None)], schema), RANKS).collect()
    assert [r["n_known"] for r in got] == [0, 0] and got[0]["score"] == got[1]["score"] < 0
