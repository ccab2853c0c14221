"""Packing documents into training sequences next to lexically similar ones.

Document frequencies of all subwords are counted over the whole input. Documents are then sorted over
all tasks by their most telling subwords, those of the highest BM25 weight, so that related texts meet
wherever they lay before. Among many with the same telling subwords the row number decides, so a large
source or a group of copies is spread over as many tasks as it needs.

A task holds an inverted index of its next few thousand documents, one shard. A text longer
than a sequence first gives off full sequences of its own. What is left of it is a fragment;
the next fragment that is still unused opens a sequence, BM25 ranks the other unused fragments of the
shard, by the most telling subwords of the first one and then by the rest of them, and they fill the
sequence in that order. Only when none shares a subword with it does the next fragment follow. The last
one is cut where the sequence is full and its rest stays in the index. So every sequence is full but the
last one of a task, which is padded.

Memory is bounded by a shard or by the longest text. Related texts whose telling subwords differ can
still lie in different shards.

Nulls: a null or empty text is only its end id. Null and repeated doc_ids are kept; each
row is packed on its own. An empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunesift.llm.batches import flat, ragged, schema_with, slices
from tunesift.llm.subwords import byte_level, encode, read_file

K1, B = 1.2, 0.75
QUERY_TERMS = 16
#: Documents are sorted by so many of their subwords.
SORT_TERMS = 3


def count_terms(ids: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, how often) for the distinct ids of each run from ``start`` to ``stop``, sorted."""
    size = stop - start
    width = int(ids.max(initial=0)) + 1
    kind = np.int32 if len(size) * width < 1 << 31 else np.int64  # short keys are sorted twice as fast
    key = np.repeat(np.arange(len(size), dtype=kind) * kind(width), size) + ids[ragged(start, size)].astype(kind)
    key.sort()
    first = np.flatnonzero(np.diff(key, prepend=-1))
    key, seen = key[first].astype(np.int64), np.diff(np.append(first, len(key)))
    return key // width, key % width, seen


def rarity_of(texts: np.ndarray, rows: int) -> np.ndarray:
    """BM25's weight of terms that ``texts`` of ``rows`` documents hold."""
    return np.log1p((rows - texts + 0.5) / (texts + 0.5))


def bm25(rarity: np.ndarray, seen: np.ndarray, relative_size: np.ndarray) -> np.ndarray:
    return rarity * seen * (K1 + 1) / (seen + K1 * (1 - B + B * relative_size))


class FragmentIndex:
    """BM25 over fragments: postings by subword and the terms of each fragment.

    ``rarity`` holds the weight of every subword; without it the fragments themselves are counted.
    """

    def __init__(self, ids: np.ndarray, start: np.ndarray, stop: np.ndarray, rarity: np.ndarray | None = None):
        size = stop - start
        self.rows = len(size)
        row, self.term, seen = count_terms(ids, start, stop)
        texts = np.bincount(self.term, minlength=int(ids.max(initial=0)) + 1)
        rarity = rarity_of(texts, self.rows) if rarity is None else rarity
        weight = bm25(rarity[self.term], seen, size[row] / max(1.0, size.mean() if self.rows else 0))
        self.bounds = np.searchsorted(row, np.arange(self.rows + 1))
        self.telling = np.where(texts[self.term] > 1, rarity[self.term], -1.0)
        by_term = np.argsort(self.term, kind="stable")
        self.posting, self.weight = row[by_term], weight[by_term]
        self.of_term = np.append(0, np.cumsum(texts))

    def forget_used(self, unused: np.ndarray) -> None:
        """Drop the postings of used fragments, so that later searches are short."""
        keep = unused[self.posting] > 0
        self.of_term = np.append(0, np.cumsum(keep))[self.of_term]
        self.posting, self.weight = self.posting[keep], self.weight[keep]

    def _best(self, terms: np.ndarray, unused: np.ndarray, most: int) -> np.ndarray:
        runs = [slice(self.of_term[t], self.of_term[t + 1]) for t in terms.tolist()]
        score = np.bincount(np.concatenate([self.posting[r] for r in runs]),
                            np.concatenate([self.weight[r] for r in runs]), self.rows) * unused
        if most < len(score):
            best = np.argpartition(-score, most)[:most]
        else:
            best = np.arange(len(score))
        best = best[score[best] > 0]
        return best[np.lexsort((best, -score[best]))]

    def _shared_terms(self, seed: int) -> np.ndarray:
        own = slice(self.bounds[seed], self.bounds[seed + 1])
        order = np.argsort(-self.telling[own], kind="stable")
        return self.term[own][order[self.telling[own][order] >= 0]]

    def neighbours(self, seed: int, unused: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` best unused fragments that share telling subwords with the seed."""
        terms = self._shared_terms(seed)[:QUERY_TERMS]
        return self._best(terms, unused, most) if len(terms) else np.zeros(0, np.int64)

    def related(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """All unused fragments that share a subword with the seed, by its most telling ones first.

        The caller marks in ``unused`` what it took before it asks for the next.
        """
        terms, most = self._shared_terms(seed), 12
        while len(terms):
            found = self._best(terms[:QUERY_TERMS], unused, most)
            yield from found.tolist()
            if len(found) < most:
                terms = terms[QUERY_TERMS:]
            else:
                most *= 2


class Packer:
    """Fills sequences over the shards of one task; the open one passes on to the next shard."""

    def __init__(self, window: int, first_sequence: int, rarity: np.ndarray | None = None):
        self.rarity = rarity
        self.window, self.current, self.used, self.next = window, first_sequence, 0, first_sequence + 1

    def pack(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Pieces [document, start, length, sequence, offset]; every id lies in one of them."""
        size = np.diff(bounds)
        full = size // self.window
        row = np.repeat(np.arange(len(size)), full)
        within = np.arange(len(row)) - np.repeat(np.cumsum(full) - full, full)
        whole = np.stack([row, within * self.window, np.full(len(row), self.window),
                          self.next + np.arange(len(row)), np.zeros(len(row), np.int64)])
        self.next += len(row)
        documents = np.flatnonzero(size % self.window)
        start, stop = bounds[documents] + full[documents] * self.window, bounds[documents + 1]
        # the end id is in every fragment and relates none
        pieces = self._fill(FragmentIndex(ids, start, stop - 1, self.rarity), (start - bounds[documents]).tolist(),
                            (stop - start).tolist())
        found = np.array(pieces, np.int64).reshape(-1, 5).T
        found[0] = documents[found[0]]
        return np.concatenate([whole, found], axis=1)

    def _fill(self, index: FragmentIndex, at: list[int], left: list[int]) -> list[tuple[int, ...]]:
        pieces, unused = [], np.ones(len(left))
        indexed = len(left)

        def take(fragment: int) -> None:
            if self.used == self.window:
                self.current, self.used, self.next = self.next, 0, self.next + 1
            length = min(left[fragment], self.window - self.used)
            pieces.append((fragment, at[fragment], length, self.current, self.used))
            at[fragment] += length
            left[fragment] -= length
            self.used += length
            unused[fragment] = left[fragment] > 0

        for seed in range(len(left)):
            while left[seed]:
                take(seed)
                if left[seed] or self.used == self.window:
                    continue
                if 2 * np.count_nonzero(unused) < indexed:
                    index.forget_used(unused)
                    indexed = np.count_nonzero(unused)
                for other in index.related(seed, unused):
                    take(other)
                    if self.used == self.window:
                        break
        return pieces


def _read_ids(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after another, and where each text begins."""
    data, offsets = flat(column)
    width = np.dtype(kind).itemsize
    return data.view(kind), offsets // width


def _encoded(docs: DataFrame, vocabulary: Broadcast, end: int, kind: str) -> DataFrame:
    """(doc_id, row, ids) with a number of its own for each row."""

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, max_bytes=8 << 20):
            ids, bounds = encode(batch.column("text"), byte_level(vocabulary.value, True), end)
            data, at = ids.astype(kind).tobytes(), (bounds * np.dtype(kind).itemsize).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(next_row + np.arange(batch.num_rows)),
                 pa.array([data[a:b] for a, b in zip(at, at[1:])], pa.binary())], ["doc_id", "row", "ids"])
            next_row += batch.num_rows

    return docs.mapInArrow(encode_texts, schema_with(docs.select("doc_id"), row="long", ids="binary"))


def _rarity(encoded: DataFrame, size: int, end: int, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """BM25's weight of each of ``size`` subwords over all documents, and whether two or more hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in slices(batches, "ids"):
            ids, bounds = _read_ids(batch.column("ids"), kind)
            total += np.bincount(count_terms(ids, bounds[:-1], bounds[1:])[1], minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    sums = (encoded.select("ids").mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    texts = np.zeros(size, np.int64)
    texts[sums["term"].to_numpy()] = sums["n"].to_numpy()
    return rarity_of(texts, texts[end]), texts > 1  # every document holds the end id


def most_telling(ids: np.ndarray, bounds: np.ndarray, rarity: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """The ``SORT_TERMS`` shared subwords of the highest weight of each text [SORT_TERMS, texts], -1 for none."""
    row, term, seen = count_terms(ids, bounds[:-1], bounds[1:] - 1)
    weight = np.where(shared[term], bm25(rarity[term], seen, np.ones(len(row))), 0.0)
    row, term, weight = row[weight > 0], term[weight > 0], weight[weight > 0]
    found = np.full((SORT_TERMS, len(bounds) - 1), -1)
    first = np.flatnonzero(np.diff(row, prepend=-1))
    length = np.diff(np.append(first, len(row)))
    for best in found if len(row) else ():
        top = np.repeat(np.maximum.reduceat(weight, first), length)
        at = np.flatnonzero((weight == top) & (top > 0))[::-1]
        best[row[at]] = term[at]
        weight[term == best[row]] = 0
    return found


def _related_together(encoded: DataFrame, rarity: Broadcast, kind: str) -> DataFrame:
    """The same rows, sorted over all partitions by their most telling subwords."""
    keys = [f"telling_{i}" for i in range(SORT_TERMS)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            found = most_telling(*_read_ids(batch.column("ids"), kind), *rarity.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], [*batch.schema.names, *keys])

    keyed = encoded.mapInArrow(find, schema_with(encoded, **dict.fromkeys(keys, "long")))
    return keyed.repartitionByRange(*keys, "row").sortWithinPartitions(*keys, "row").select("doc_id", "ids")


def pack_documents(docs: DataFrame, vocabulary: str, window: int = 1024, end: int = 0,
                   shard_documents: int = 4096) -> DataFrame:
    """One row for each piece of a document: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    ``ids`` are the piece's subword ids as little-endian unsigned 32-bit integers; ``end`` is put
    after each text. ``vocabulary`` is a byte-level tokenizer file; strings of its special tokens
    in texts become these tokens.
    """
    context = docs.sparkSession.sparkContext
    file = read_file(docs.sparkSession, vocabulary)
    size = max(end + 1, len(byte_level(file, True).tokens))
    kind = "<u2" if size <= 1 << 16 else "<u4"
    encoded = _encoded(docs.select("doc_id", "text"), context.broadcast(file), end, kind).checkpoint()
    rarity = context.broadcast(_rarity(encoded, size, end, kind))
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, TaskContext.get().partitionId() << 40, rarity.value[0])
        for batch in slices(batches, "ids", max_rows=shard_documents):
            ids, bounds = _read_ids(batch.column("ids"), kind)
            row, start, length, sequence, offset = packer.pack(ids, bounds)
            data, first = ids.astype("<u4").tobytes(), 4 * (bounds[row] + start)
            pieces = [data[a:b] for a, b in zip(first.tolist(), (first + 4 * length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length),
                 pa.array(pieces, pa.binary()), pa.array(np.diff(bounds)[row]), pa.array(sequence),
                 pa.array(offset)], names)

    return _related_together(encoded, rarity, kind).mapInArrow(pack, schema_with(
        docs.select("doc_id"), start="long", length="long", ids="binary", doc_tokens="long",
        sequence_id="long", offset="long"))
