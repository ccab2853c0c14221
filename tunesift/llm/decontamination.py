"""Benchmark passages in documents, found by a prefix-filtered join on word shingles.

A window is a run of ``window`` consecutive words of a benchmark item; a shorter item is one
window. Every window is represented by its rarest shingle of up to three words: a document that
holds the window holds this shingle, so one shingle is all the prefix that exact containment needs.
Documents look their shingles up among these prefixes; the place of the shingle in its window gives
the only start the window can have, windows that would cross either end of the document are
dropped, and the rest are compared word by word.

The benchmark is taken in blocks of bounded size, each sent to all tasks and checked in a pass over
the documents without a shuffle, so neither table has to fit anywhere and no group of rows meets.

Nulls: a null or empty text has no words, no hits and no items. A null item id counts as the id
"". Items repeated under one id count once. Without benchmark rows nothing is hit. Repeated
documents are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunesift.llm.batches import ALPHANUMERIC, ragged, row_of, schema_with, slices, split_words

SHINGLE = 3


class WindowIndex:
    """Distinct windows of a block of items, filed under their rarest shingle."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        words = split_words(texts, ALPHANUMERIC)
        coded = pc.dictionary_encode(words.values)
        self.words, codes = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        self.base = len(self.words) + 1  # one code more, for "no word"
        sizes = np.diff(words.bounds)
        counts = np.where(sizes >= window, sizes - window + 1, sizes > 0)
        begin, item = ragged(words.bounds[:-1], counts), np.repeat(np.arange(len(sizes)), counts)
        length = np.minimum(window, sizes)[item]
        place = begin[:, None] + np.arange(window)
        inside = np.arange(window) < length[:, None]
        codes = np.append(codes, 0)
        rows = np.where(inside, codes[np.minimum(place, len(codes) - 1)], self.base - 1)
        self.windows, first, which = np.unique(rows, axis=0, return_index=True, return_inverse=True)
        which, self.length = which.ravel(), length[first]
        ids = pc.dictionary_encode(pc.fill_null(item_ids.cast(pa.string()), ""))
        self.items = ids.dictionary
        owners = np.unique(np.stack([which, ids.indices.to_numpy()[item]]), axis=1)
        self.item_bounds, self.item = np.searchsorted(owners[0], np.arange(len(self.windows) + 1)), owners[1]
        self._file_by_rarest_shingle(window)

    def keys(self, one: np.ndarray, two: np.ndarray, three: np.ndarray) -> np.ndarray:
        return (one * self.base + two) * self.base + three

    def _file_by_rarest_shingle(self, window: int) -> None:
        none = np.full((len(self.windows), SHINGLE - 1), self.base - 1)
        padded = np.concatenate([self.windows, none], axis=1)
        keys = self.keys(padded[:, :window], padded[:, 1:window + 1], padded[:, 2:window + 2])
        valid = np.arange(window) <= np.maximum(0, self.length - SHINGLE)[:, None]
        distinct, inverse, seen = np.unique(keys[valid], return_inverse=True, return_counts=True)
        rarity = np.full(keys.shape, np.iinfo(np.int64).max)
        rarity[valid] = (seen * (len(distinct) + 1) + np.arange(len(distinct)))[inverse]
        offset = rarity.argmin(axis=1) if len(keys) else np.zeros(0, np.int64)
        prefix = keys[np.arange(len(keys)), offset]
        self.by_prefix = np.argsort(prefix, kind="stable")
        self.offset = offset
        self.prefixes, start, count = np.unique(prefix[self.by_prefix], return_index=True, return_counts=True)
        self.first, self.count = start, count
        self.short = np.unique(self.length[self.length < SHINGLE]).tolist()

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words before each text, and of every window found: row, first word, window."""
        words = split_words(texts, ALPHANUMERIC)
        bounds, none = words.bounds, self.base - 1
        if not len(self.prefixes) or not len(words.values):
            return bounds, *[np.zeros(0, np.int64)] * 3
        codes = pc.fill_null(pc.index_in(words.values, value_set=self.words), -1)
        codes = np.append(codes.to_numpy(zero_copy_only=False).astype(np.int64), [-1, -1])
        one, two, three = codes[:-2], codes[1:-1], codes[2:]
        known = np.flatnonzero((one >= 0) & (two >= 0) & (three >= 0))
        probes = [(known, self.keys(one[known], two[known], three[known]))]
        if 1 in self.short:
            known = np.flatnonzero(one >= 0)
            probes.append((known, self.keys(one[known], none, none)))
        if 2 in self.short:
            known = np.flatnonzero((one >= 0) & (two >= 0))
            probes.append((known, self.keys(one[known], two[known], none)))
        place, key = np.concatenate([p for p, _ in probes]), np.concatenate([k for _, k in probes])
        slot = np.minimum(np.searchsorted(self.prefixes, key), len(self.prefixes) - 1)
        place, slot = place[self.prefixes[slot] == key], slot[self.prefixes[slot] == key]
        found = [np.zeros((3, 0), np.int64)]
        for i in range(0, len(place), 1 << 17):  # bounds the candidates held at once
            own, at = place[i:i + (1 << 17)], slot[i:i + (1 << 17)]
            window = self.by_prefix[ragged(self.first[at], self.count[at])]
            start = np.repeat(own, self.count[at]) - self.offset[window]
            row = np.searchsorted(bounds, np.repeat(own, self.count[at]), side="right") - 1
            fits = (start >= bounds[row]) & (start + self.length[window] <= bounds[row + 1])
            row, start, window = row[fits], start[fits], window[fits]
            for k in range(self.windows.shape[1]):
                same = (k >= self.length[window]) | \
                    (codes[np.minimum(start + k, len(codes) - 1)] == self.windows[window, k])
                row, start, window = row[same], start[same], window[same]
            found.append(np.stack([row, start, window]))
        return bounds, *np.concatenate(found, axis=1)


def _merge(row: np.ndarray, start: np.ndarray, end: np.ndarray, rows: int) -> tuple[np.ndarray, ...]:
    """Overlapping or touching spans of a row as one; where each row's spans begin."""
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    if not len(row):
        return start, end, np.zeros(rows + 1, np.int64)
    shift = int(end.max()) + 1
    reach = np.maximum.accumulate(end + row * shift)
    opens = np.append(True, start[1:] + row[1:] * shift > reach[:-1])
    at = np.flatnonzero(opens)
    last = np.append(at[1:], len(row)) - 1
    return start[at], reach[last] - row[at] * shift, np.searchsorted(row[at], np.arange(rows + 1))


def _lists(bounds: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                            block_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` with n_words, n_hit, hit_spans (first word and the word after the last) and items.

    ``benchmark`` has item_id and text. ``items`` holds the ids of the items that have a window in the
    document. One block of the benchmark holds about ``block_bytes`` of text or one item id beyond that.
    """
    added = {"n_words": "long", "n_hit": "long", "hit_spans": "array<struct<start:long,stop:long>>",
             "items": "array<string>"}
    docs = docs.drop(*added)
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    of_block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    for block in range(blocks):
        own = benchmark.where(of_block == block).select("item_id", "text").toArrow().combine_chunks()
        index = WindowIndex(_single(own["item_id"]), _single(own["text"]), window)
        held = docs.sparkSession.sparkContext.broadcast(index)
        schema = schema_with(docs, **added) if block == 0 else docs.schema
        docs = docs.mapInArrow(_finder(held, schema.names, block > 0), schema)
        if block + 1 < blocks:
            docs = docs.checkpoint()  # else every task would hold the indices of all blocks
    return docs


def _single(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _finder(held, names: list[str], again: bool):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = held.value
        for batch in slices(batches):
            rows = batch.num_rows
            bounds, row, start, found = index.find(batch.column("text"))
            stop = start + index.length[found] - bounds[row]
            start = start - bounds[row]
            owned = index.item_bounds[found + 1] - index.item_bounds[found]
            item = index.item[ragged(index.item_bounds[found], owned)]
            item_row, item = np.unique(np.stack([np.repeat(row, owned), item]), axis=1)
            items = index.items.take(pa.array(item))
            if again:  # add what earlier blocks have found
                spans, ids = batch.column("hit_spans"), batch.column("items")
                old = row_of(np.concatenate([[0], np.cumsum(pc.list_value_length(spans).to_numpy())]))
                flat = spans.flatten()
                row = np.append(row, old)
                start = np.append(start, flat.field("start").to_numpy())
                stop = np.append(stop, flat.field("stop").to_numpy())
                old = row_of(np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())]))
                items = pa.concat_arrays([items.cast(pa.string()), ids.flatten().cast(pa.string())])
                item_row = np.append(item_row, old)
                order = np.argsort(item_row, kind="stable")
                item_row, items = item_row[order], items.take(pa.array(order))
            start, stop, parts = _merge(row, start, stop, rows)
            hit = np.diff(np.append(0, np.cumsum(stop - start))[parts])
            spans = pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(stop, pa.int64())],
                                               ["start", "stop"])
            new = [pa.array(np.diff(bounds), pa.int64()), pa.array(hit, pa.int64()), _lists(parts, spans),
                   _lists(np.searchsorted(item_row, np.arange(rows + 1)), items)]
            kept = batch.columns[:len(names) - len(new)]
            yield pa.RecordBatch.from_arrays([*kept, *new], names)

    return find
