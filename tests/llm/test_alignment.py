"""Token groups of two tokenizers against whole-text encoding and brute-force counts."""

import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import tokenizers

from tunesift.llm.alignment import Fragment, align_vocabularies

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _encoders():
    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    return first, second


def _brute(docs):
    """Every group of every text, and all links one by one."""
    first, second = _encoders()
    letters = tokenizers.pre_tokenizers.ByteLevel.alphabet()
    visible = [b for b in range(256) if chr(b) in letters]
    byte_of = {chr(b): b for b in visible}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    groups_of, holds = {}, defaultdict(set)
    for n, (_, text) in enumerate(docs):
        groups_of[n] = groups = []
        if not text:
            continue
        sides = []
        ids = first.encode(" " + text, add_special_tokens=False).ids
        sides.append([(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in ids])
        sides.append([(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                       else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)])
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
            continue
        ends = [np.cumsum([len(t) for _, t in side]) for side in sides]
        start = 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for (i, _), e in zip(side, own) if start < e <= end] for side, own in zip(sides, ends)])
            start = end
        for a, b in groups:
            for x in a:
                for y in b:
                    holds[x, y].add(n)
    best = defaultdict(int)
    for (a, _), docs_of in holds.items():
        best[a] = max(best[a], len(docs_of))
    out = []
    for n, (doc_id, _) in enumerate(docs):
        groups = groups_of[n]
        links = [(x, y) for a, b in groups for x in a for y in b]
        out.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                    ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups),
                    sum(len(holds[x]) == best[x[0]] for x in links), sum(len(holds[x]) for x in links)))
    return Counter(out)


def _texts():
    """Made-up texts: prose, odd spacing, other scripts, signs of either tokenizer, repeats and nulls."""
    rng = np.random.default_rng(3)
    words = ["the", "tokenizer", "Élan", "passé", "straße", "naïve", "x y", "天地玄黄", "🙂", "1234567", "don't", "a b",
             "\n", "\t", "", "", "<|endoftext|>", "</s>", "<0x41>", "é", "zzzzzzzz", "under_score", "　"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(40)]
    texts += [None, "", " ", "   ", "a", "a ", " a", "\n x", "\n  x", "é  è", "has ▁ sign", "x▁", "a" * 300, "\x00",
              texts[0], texts[0], "word " * 40 + "  double  spaces   between  words " * 30]
    return [(None if i == 5 else i % 50, text) for i, text in enumerate(texts)]


def _result(spark, docs, **options):
    found = align_vocabularies(spark.createDataFrame(docs, "doc_id long, text string"), *FILES, **options)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    return Counter(map(tuple, found.collect()))


def test_groups_and_counts_equal_brute_force(spark):
    docs = _texts()
    want = _brute(docs)
    assert _result(spark, docs) == want


def test_long_texts_are_put_together_from_ranges(spark):
    docs = _texts()
    assert _result(spark, docs, range_bytes=17) == _brute(docs)


def test_no_documents(spark):
    assert not _result(spark, [])


def test_fragments_join_in_any_order():
    rng = np.random.default_rng(5)
    for _ in range(200):
        ends = [np.flatnonzero(rng.random(40) < 0.3) + 1 for _ in range(2)]
        ends = [np.union1d(e, [41]) for e in ends]
        ids = [np.arange(len(e)) for e in ends]
        whole = Fragment.of(ids[0], ends[0], ids[1], ends[1])
        marks = np.sort(rng.integers(0, 42, 2))  # bytes where the ranges meet; each side cuts at its next end
        at = [[np.searchsorted(e, m) for m in marks] for e in ends]
        runs = [[slice(0, x), slice(x, y), slice(y, None)] for x, y in at]
        x, y, z = (Fragment.of(ids[0][p], ends[0][p], ids[1][q], ends[1][q]) for p, q in zip(*runs))
        for joined in ((x + y) + z, x + (y + z)):
            assert all(np.array_equal(a, b) for a, b in zip(joined, whole))
