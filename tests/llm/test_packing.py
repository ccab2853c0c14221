"""Packing: exact ids, gapless sequences, little padding, and related neighbours."""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tunesift.llm.packing import FragmentIndex, Packer, pack_documents
from tunesift.llm.subwords import ByteLevel, encode

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY = os.path.join(FOLDER, "byte_bpe_50k.json")


def _texts():
    """Made-up texts with all kinds of white space, control strings and long words."""
    rng = np.random.default_rng(4)
    marks = [" ", "  ", "\n", "\t", " \n ", " ", "  ", " x ", "é", "'s", " 12", "!!", "<|endoftext|>",
             "word", " The", "ß", "　", "\x1f", "\x85", "   ", "漢字", "\x7f"]
    texts = ["".join(rng.choice(marks, rng.integers(0, 60))) for _ in range(400)]
    return [None, "", " ", "a", "x" * 3000, "a" + " " * 300_000 + "b", "lorem ipsum " * 2500, *texts]


def _ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return [e.ids + [0] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_are_those_of_the_whole_text():
    with open(VOCABULARY, "rb") as file:
        ids, bounds = encode(pa.array(_texts()), ByteLevel(file.read(), special=True), 0)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == _ids(_texts())


def test_pieces_restore_every_document(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    rows = pack_documents(docs, VOCABULARY, window=128, shard_documents=70).collect()
    want = _ids(texts)
    found = {i: [] for i in range(len(texts))}
    sequences = {}
    for r in rows:
        piece = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["length"] == len(piece) > 0 and r["doc_tokens"] == len(want[r["doc_id"]])
        found[r["doc_id"]].append((r["start"], piece))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], len(piece)))
    for i, pieces in found.items():
        at = 0
        for start, piece in sorted(pieces):
            assert start == at
            at += len(piece)
        assert [x for _, piece in sorted(pieces) for x in piece] == want[i]
    lengths = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        lengths.append(at)
    assert max(lengths) == 128 and sum(n < 128 for n in lengths) <= 2


def test_neighbours_share_rare_terms():
    texts = [[1, 2, 3, 50], [1, 2, 3, 60], [1, 2, 3, 50, 4], [1, 2, 3, 70], [60, 60, 1, 2]]
    ids = np.concatenate(texts)
    stop = np.cumsum([len(t) for t in texts])
    index = FragmentIndex(ids, stop - [len(t) for t in texts], stop)
    unused = np.ones(5)
    unused[0] = 0
    assert index.neighbours(0, unused, 3)[0] == 2
    assert index.neighbours(1, unused, 3)[0] == 4


def test_related_texts_meet_from_anywhere(spark):
    """Made-up texts on 40 subjects, each subject spread evenly over the input."""
    rng = np.random.default_rng(1)
    subjects = ["".join(rng.choice(list("bcdfgklmnprstvz"), 6)) for _ in range(40)]
    common = ["the", "and", "with", "from", "this", "that"]
    texts = [" ".join([*rng.choice(common, 12), *[subjects[i % 40]] * 4]) for i in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    sequences = {}
    for r in pack_documents(docs, VOCABULARY, window=128, shard_documents=40).collect():
        sequences.setdefault(r["sequence_id"], []).append(r["doc_id"] % 40)
    pairs = [a == b for own in sequences.values() for a, b in zip(own, own[1:])]
    assert np.mean(pairs) > 0.6


def test_sequence_takes_all_related_fragments_first():
    # 30 short fragments share a rare term with the first one, 10 more only its commonest; the rest share none
    own = list(range(100, 120))
    texts = [[*own, 7, 8]] + [t for i in range(30) for t in ([200 + i], [own[i % 20], 300 + i])]
    texts += [[8, 400 + i] for i in range(10)]
    ids = np.concatenate([[*t, 0] for t in texts])
    bounds = np.append(0, np.cumsum([len(t) + 1 for t in texts]))
    row, _, _, sequence, offset = Packer(143, 0).pack(ids, bounds)
    first = row[sequence == 0][np.argsort(offset[sequence == 0])]
    assert set(first) == {0, *range(2, 61, 2), *range(61, 71)}


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
