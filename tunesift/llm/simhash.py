"""Near-duplicate texts by SimHash, found with a hierarchical index in Gray order.

A fingerprint has a bit set where more than half of the hashed shingles have it set. Two fingerprints
that differ in at most d bits agree on all but d of their 8 bytes. So each distinct fingerprint
is filed once under every choice of 8 - d shared bytes: these patterns are the top nodes of the
index. A top node holds at most 2^(8 d) fingerprints whatever the data, so no task gets an
unbounded group. Inside a top node fingerprints are sorted by Gray rank, where
neighbours differ in few bits; runs of 16 form nodes that carry the bits all their members
share, runs of 16 nodes the next level. Two nodes whose shared bits already differ in more
than d places are dropped with everything below them.

Tasks return a spanning set of links for each top node, never all pairs, and exact copies are one
fingerprint from the start.

Nulls: a null, empty or blank text has no shingles and fingerprint zero, which links like any other.
Fewer words than a shingle has form one shingle. Rows with a null id are kept apart from ids:
they take part as texts, and a group's component is its least non-null id. Repeated rows come
back repeated.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunesift.llm.batches import NOT_SPACE, ragged, schema_with, slices, split_words
from tunesift.llm.components import connected_components, merge_labels

FANOUT = 16
SEED = 42


def fingerprints(column: pa.Array, shingle_words: int = 3) -> np.ndarray:
    """Fingerprint of every text as an unsigned integer."""
    words = split_words(column, NOT_SPACE)
    offsets = np.frombuffer(words.values.buffers()[1], np.int64)[:len(words.values) + 1]
    data, gaps = np.frombuffer(words.values.buffers()[2], np.uint8), np.arange(len(words.values))
    spaced = np.full(len(data) + len(gaps), 32, np.uint8)
    spaced[np.arange(len(data)) + np.repeat(gaps, np.diff(offsets))] = data
    begins, ends = offsets[:-1] + gaps, offsets[1:] + gaps
    sizes = np.diff(words.bounds)
    counts = np.where(sizes >= shingle_words, sizes - shingle_words + 1, sizes > 0)
    first = ragged(words.bounds[:-1], counts)
    last = np.minimum(first + shingle_words, np.repeat(words.bounds[1:], counts)) - 1
    text, digest = spaced.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in zip(begins[first].tolist(), ends[last].tolist())),
                         np.uint64, len(first))
    out = np.zeros(len(column), np.uint64)
    filled = counts > 0
    if filled.any():
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = (np.cumsum(counts) - counts)[filled]
        totals = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        most = 2 * totals > counts[filled][:, None]
        out[filled] = np.packbits(most, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def close_groups(group: np.ndarray, value: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by group and Gray rank, the first row of each row's linked set.

    Rows link within a group when their values differ in at most ``max_bits`` bits.
    """
    label = np.arange(len(value))
    # levels[0] are the rows; each level: shared mask, shared pattern, first child, child count
    levels = [(np.full(len(value), ~np.uint64(0)), value, None, None)]
    owner = group
    while True:
        change = np.append(True, owner[1:] != owner[:-1])
        start = np.flatnonzero(change)
        if len(start) == len(owner) and len(levels) > 1:
            break
        within = np.arange(len(owner)) - np.repeat(start, np.diff(np.append(start, len(owner))))
        node = np.flatnonzero(within % FANOUT == 0)
        mask, pattern = levels[-1][:2]
        every, some = np.bitwise_and.reduceat(pattern, node), np.bitwise_or.reduceat(pattern, node)
        shared = ~(every ^ some) & np.bitwise_and.reduceat(mask, node)
        levels.append((shared, every & shared, node, np.diff(np.append(node, len(owner)))))
        owner = owner[node]
    top = np.arange(len(owner))
    stack = [(len(levels) - 1, top[i:i + 4096], top[i:i + 4096]) for i in range(0, len(top), 4096)]
    while stack:
        level, a, b = stack.pop()
        _, _, first, size = levels[level]
        across = size[a] * size[b]
        cell = ragged(np.zeros(len(a), np.int64), across)
        wide = np.repeat(size[b], across)
        left = np.repeat(first[a], across) + cell // wide
        right = np.repeat(first[b], across) + cell % wide
        mask, pattern = levels[level - 1][:2]
        keep = left <= right if level > 1 else left < right
        left, right = left[keep], right[keep]
        differing = np.bitwise_count((pattern[left] ^ pattern[right]) & mask[left] & mask[right])
        left, right = left[differing <= max_bits], right[differing <= max_bits]
        if level == 1:
            merge_labels(label, left, right)
        else:
            stack += [(level - 1, left[i:i + 4096], right[i:i + 4096]) for i in range(0, len(left), 4096)]
    return label


def _links(max_bits: int):
    """A task over rows sorted by top node and Gray rank: (a, b) links of representatives."""

    def linked(rows: pa.Table) -> pa.RecordBatch:
        part, shared = rows["part"].to_numpy(), rows["shared"].to_numpy()
        group = np.cumsum(np.append(True, (part[1:] != part[:-1]) | (shared[1:] != shared[:-1])))
        label = close_groups(group, rows["fingerprint"].to_numpy().view(np.uint64), max_bits)
        tied, own = np.flatnonzero(label != np.arange(len(label))), rows["fingerprint"].to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(own[tied]), pa.array(own[label[tied]])], ["a", "b"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last top node may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            part, shared = batch.column("part").to_numpy(), batch.column("shared").to_numpy()
            last = int(np.flatnonzero((part != part[-1]) | (shared != shared[-1]))[-1]) + 1 \
                if part[0] != part[-1] or shared[0] != shared[-1] else 0
            if held and (last or held[-1].column("part")[-1].as_py() != part[0]
                         or held[-1].column("shared")[-1].as_py() != shared[0]):
                yield linked(pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks())
                held = []
            elif last:
                yield linked(pa.Table.from_batches([batch.slice(0, last)]))
            held.append(batch.slice(last))
        if held:
            yield linked(pa.Table.from_batches(held).combine_chunks())

    return task


def gray_rank(value: Column) -> Column:
    """Position of a 64-bit value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Spanning links (a, b) between distinct fingerprints at most ``max_bits`` bits apart."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    value = F.col("fingerprint")
    patterns = []
    for part, free in enumerate(itertools.combinations(range(8), max_bits)):
        mask = ~sum(0xFF << 8 * byte for byte in free)
        patterns.append(F.struct(F.lit(part).alias("part"), value.bitwiseAND(F.lit(_signed(mask))).alias("shared")))
    filed = distinct.select("fingerprint", F.inline(F.array(*patterns)))
    filed = filed.withColumn("n", F.expr("count(*) over (partition by part, shared)")).where("n > 1")
    return (filed.drop("n").sortWithinPartitions("part", "shared", gray_rank(value))
            .mapInArrow(_links(max_bits), "a long, b long").distinct())


def _signed(value: int) -> int:
    value &= (1 << 64) - 1
    return value - (1 << 64) if value >> 63 else value


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row; fingerprint is a signed 64-bit integer.

    ``docs`` has doc_id and text. component_id is the least doc_id in the group.
    """
    docs = docs.select("doc_id", "text")

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=2 << 20):
            value = fingerprints(batch.column("text"), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(value.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    marked = docs.mapInArrow(prints, schema_with(docs.select("doc_id"), fingerprint="long")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = connected_components(fingerprint_links(distinct, max_bits))
    joined = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    joined = joined.withColumn("component", F.coalesce("component", "fingerprint")).checkpoint()
    smallest = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = joined.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
