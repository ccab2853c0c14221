"""Fast subword ids: each distinct piece of text between spaces is encoded once, in one call with the others."""

from __future__ import annotations

import functools
import itertools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from tunesift.llm.batches import flat, ragged, strings

#: How the byte-level vocabulary splits a text before it joins bytes.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_CODES = np.arange(256)
#: Bytes that begin a character which is surely not white space.
_SOLID = (_CODES > 32) & ~np.isin(_CODES, [0x7F, 0xC2, 0xE1, 0xE2, 0xE3])


def read_file(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file, from any path that Spark can read."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def byte_of_letter() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """A byte-level tokenizer file; with ``special``, strings of special tokens inside texts become these tokens.

    Of two libraries that give the same ids, the faster one takes short strings; long ones, whose runs of
    white space it can't take, and special tokens go to the other.
    """

    LONG = 1000

    def __init__(self, file: bytes, special: bool = False):
        self.tokenizer = tokenizers.Tokenizer.from_buffer(file)
        self.tokenizer.encode_special_tokens = not special
        read, byte_of = json.loads(file), byte_of_letter()
        ids, added = read["model"]["vocab"], {token["content"] for token in read["added_tokens"]}
        pairs = (merge if isinstance(merge, list) else merge.split() for merge in read["model"]["merges"])
        merged = [ids[a + b] for a, b in pairs]
        if merged != sorted(merged):
            raise ValueError("the vocabulary is not numbered in the order of its merges")
        spelled = {bytes(byte_of[c] for c in token): i for token, i in ids.items() if token not in added}
        self.short = tiktoken.Encoding("vocabulary", pat_str=SPLIT, special_tokens={}, mergeable_ranks=spelled)
        self.special = sorted(added) if special else []
        self.tokens = [b""] * (1 + max([*ids.values(), *(token["id"] for token in read["added_tokens"])]))
        for token, i in spelled.items():
            self.tokens[i] = token
        self.length = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))

    def encode(self, text: str) -> list[int]:
        if len(text) < self.LONG and not any(token in text for token in self.special):
            return self.short.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces in any order, and of each piece where its ids begin and how many it has.

        Pieces that begin with a space and a visible character are encoded as one text: wherever they stand, a new
        token begins with them.
        """
        data, offsets = flat(pieces)
        size = np.diff(offsets)
        padded = np.append(data, np.zeros(2, np.uint8))
        joins = (size > 1) & (size < self.LONG) & (padded[offsets[:-1]] == 32) & _SOLID[padded[offsets[:-1] + 1]]
        for token in self.special:
            joins &= ~pc.match_substring(pieces, token).to_numpy(zero_copy_only=False)
        own = data[np.repeat(joins, size)].tobytes().decode()
        ids = np.array(self.short.encode_ordinary(own), np.int64)
        piece = np.searchsorted(np.cumsum(size[joins]), np.cumsum(self.length[ids]))
        counts = np.zeros(len(pieces), np.int64)
        counts[joins] = np.bincount(piece, minlength=int(joins.sum()))
        others = [self.encode(text) for text in pieces.filter(pa.array(~joins)).to_pylist()]
        counts[~joins] = np.fromiter(map(len, others), np.int64, len(others))
        order = np.append(np.flatnonzero(joins), np.flatnonzero(~joins))
        first = np.zeros(len(pieces), np.int64)
        first[order] = np.cumsum(counts[order]) - counts[order]
        rest = np.fromiter(itertools.chain.from_iterable(others), np.int64, int(counts[~joins].sum()))
        return np.append(ids, rest), first, counts


@functools.lru_cache(maxsize=1)
def byte_level(file: bytes, special: bool) -> ByteLevel:
    """The tokenizer of a file's content, made once in each worker."""
    return ByteLevel(file, special)


def encode(column: pa.Array, vocabulary: ByteLevel, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another, ``end`` after each text, and where each text begins.

    A space before a visible character always begins a new token, so the pieces between such spaces are encoded
    on their own, each distinct one once: the ids are those of the whole text.
    """
    data, offsets = flat(column)
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1][:-1] = (data[:-1] == 32) & _SOLID[data[1:]]
    for token in vocabulary.special:  # a text that holds one is encoded as a whole
        for row in np.flatnonzero(pc.fill_null(pc.match_substring(column, token), False).to_numpy(zero_copy_only=False)):
            cut[offsets[row]:offsets[row + 1]] = False
    cut[offsets] = True
    starts = np.flatnonzero(cut)
    starts = starts if len(data) else starts[:1]
    coded = pc.dictionary_encode(strings(data, starts))
    table, first, sizes = vocabulary.encode_pieces(coded.dictionary)
    code = coded.indices.to_numpy(zero_copy_only=False)
    lengths = sizes[code]
    ends = np.append(0, np.cumsum(lengths))
    bounds = ends[np.searchsorted(starts[:-1], offsets)]
    ids = np.full(int(bounds[-1]) + len(column), end, np.uint32)
    ids[np.arange(int(bounds[-1])) + np.repeat(np.arange(len(column)), np.diff(bounds))] = \
        table.astype(np.uint32)[ragged(first[code], lengths)]
    return ids, bounds + np.arange(len(column) + 1)
