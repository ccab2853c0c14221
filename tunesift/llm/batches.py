"""Vectorised text handling inside Arrow tasks: bounded slices, words, exact lookups.

A task sees its rows as Arrow batches. ``slices`` cuts them so that the temporary arrays of
one step stay small however long the texts are; ``split_words`` finds all words of a slice at
once. One text is never cut: the longest text of the input sets the least memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_CODES = np.arange(256)
#: ASCII capitals lower-cased, all other bytes as they are.
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
#: Bytes of words that white space separates.
NOT_SPACE = ~np.isin(_CODES, [9, 10, 11, 12, 13, 32])
#: Bytes of words made of ASCII letters and digits and all characters beyond ASCII.
ALPHANUMERIC = ((_CODES >= 48) & (_CODES <= 57)) | ((_CODES >= 65) & (_CODES <= 90)) \
    | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
#: The same without digits.
LETTERS = ALPHANUMERIC & ~((_CODES >= 48) & (_CODES <= 57))


class Words(NamedTuple):
    """All words of a slice in order; words of row i are values[bounds[i]:bounds[i + 1]]."""

    values: pa.Array
    bounds: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", max_bytes: int = 4 << 20,
           max_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of at most ``max_bytes`` of text, or one row beyond that."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.cumsum(size.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + max_bytes, side="right"))
            stop = max(start + 1, min(stop, start + max_rows))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # idle workers are kept for later tasks


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins; a null text is empty."""
    column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow strings from UTF-8 bytes and offsets, without a copy of each string."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)))


def split_words(column: pa.Array, inside: np.ndarray, lower: np.ndarray = LOWER) -> Words:
    """Words: longest runs of bytes that ``inside`` marks, changed by ``lower``."""
    data, offsets = flat(column)
    part = inside[data]
    first = part.copy()
    first[1:] &= ~part[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = part[edges]
    starts = np.flatnonzero(first)
    place = np.cumsum(part, dtype=np.int64)
    kept = lower[data[part]]
    return Words(strings(kept, np.append(place[starts] - 1, len(kept))),
                 np.searchsorted(starts, offsets))


def row_of(bounds: np.ndarray) -> np.ndarray:
    """The row that each item of a ragged column belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices start, start + 1, ... of every run, one run after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - ends + lengths, lengths)


def schema_with(df: DataFrame, **added: str) -> T.StructType:
    """The schema of ``df`` followed by new columns, given by name and type."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(
        ", ".join(f"`{name}` {kind}" for name, kind in added.items())).fields])
