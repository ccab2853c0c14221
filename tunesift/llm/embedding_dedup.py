"""Near-duplicate embeddings with one small-world graph for each shard.

Vectors are spread over shards at random. The task of a shard builds a graph of its vectors, then all
vectors pass by as queries in blocks. A beam that comes back full of links may have
missed some, so it is searched again twice as wide. In every block the links of some queries that the
graph answered are counted by a full comparison. While it has found less than the wanted share of a query's links,
on average over these queries, the whole block is searched again with a wider beam. Beyond the widest beam the queries concerned are compared with
the whole shard, which is exact. Cosines near the limit are computed in double precision.

A task returns the count of links for each query and a spanning set of links, never all pairs, so a large
group of copies costs no more rows than others. Shards have at most ``shard_vectors`` vectors.

Nulls: a vector that is null, empty, zero, or has a null or non-finite component links with nothing.
Vectors of different lengths do not link. Rows with equal or null ids are rows of their own; a
group's component is its least id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunesift.llm.components import connected_components, merge_labels
from tunesift.llm.small_world import SmallWorld

FIRST_BEAM, WIDEST_BEAM, AUDITED, RECALL = 16, 256, 32, 0.98


class Shard:
    """The graph of one shard, and which of its vectors are known to hang together."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, least: float):
        self.rows, self.exact, self.least = rows, vectors, least
        self.graph = SmallWorld(vectors.astype(np.float32))
        self.label = np.arange(len(rows))
        self.beam = FIRST_BEAM

    def _compared(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) of all pairs at or just below the limit, by full comparison."""
        found = [np.zeros((2, 0), np.int64)]
        step = max(1, (1 << 23) // len(self.rows))
        for i in range(0, len(queries), step):
            query, vector = np.nonzero(queries[i:i + step] @ self.graph.vectors.T >= self.least - 1e-4)
            found.append(np.stack([query + i, vector]))
        return tuple(np.concatenate(found, axis=1))

    def _searched(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same by the graph, with wider beams for queries that fill theirs; and which queries it answered."""
        left, beam, found = np.arange(len(queries)), self.beam, [np.zeros((2, 0), np.int64)]
        while len(left) and beam <= min(WIDEST_BEAM, len(self.rows) - 1):
            vector, near = self.graph.search(queries[left], beam)
            linked = (near >= self.least - 1e-4) & (vector >= 0)
            done = ~linked.all(axis=1)
            query, column = np.nonzero(linked & done[:, None])
            found.append(np.stack([left[query], vector[query, column]]))
            left, beam = left[~done], 2 * beam
        query, vector = self._compared(queries[left])
        query, vector = np.concatenate([*found, np.stack([left[query], vector])], axis=1)
        return query, vector, np.delete(np.arange(len(queries)), left)

    def _recall(self, rows: np.ndarray, queries: np.ndarray, count: np.ndarray, answered: np.ndarray) -> float:
        """Mean share of their links that some of the queries ``answered`` by the graph have found."""
        # half of those audited have links, so that there is something to miss
        audited = np.unique(np.append(answered[count[answered] > 0][:AUDITED // 2],
                                      answered[::max(1, 2 * len(answered) // AUDITED)]))
        query, vector = self._compared(queries[audited])
        true = np.bincount(query[self.rows[vector] != rows[audited][query]], minlength=len(audited))
        linked = true > 0
        return float(np.minimum(1, count[audited][linked] / true[linked]).mean()) if linked.any() else 1.0

    def links(self, rows: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query the number of its links here, and one linked row (-1 for none)."""
        queries = exact.astype(np.float32)
        while True:
            query, vector, answered = self._searched(queries)
            keep = self.rows[vector] != rows[query]
            query, vector = query[keep], vector[keep]
            count = np.bincount(query, minlength=len(rows))
            if self.beam > WIDEST_BEAM or self._recall(rows, queries, count, answered) >= RECALL:
                break
            self.beam *= 2
        sure = np.zeros(len(query), bool)
        for i in range(0, len(query), 1 << 16):
            part = slice(i, i + (1 << 16))
            sure[part] = np.einsum("nd,nd->n", exact[query[part]], self.exact[vector[part]]) >= self.least
        query, vector = query[sure], vector[sure]
        first = np.full(len(rows), -1)
        first[query[::-1]] = vector[::-1]
        merge_labels(self.label, first[query], vector)
        return np.bincount(query, minlength=len(rows)), np.where(first >= 0, self.rows[first], -1)


def _vectors(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    largest = np.abs(values).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    values = values / largest
    return values / np.sqrt(np.einsum("nd,nd->n", values, values))[:, None]


def _link_task(least: float):
    """Over rows sorted by vector length, then the shard's own vectors before all queries."""
    names = ["row", "n", "other"]

    def ends(shard: Shard) -> pa.RecordBatch:
        tied = np.flatnonzero(shard.label != np.arange(len(shard.label)))
        return pa.RecordBatch.from_arrays([pa.array(shard.rows[tied]), pa.array(np.zeros(len(tied), np.int64)),
                                           pa.array(shard.rows[shard.label[tied]])], names)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        shard, size = None, None
        for batch in batches:
            sizes, query = batch.column("size").to_numpy(), batch.column("query").to_numpy()
            edges = np.flatnonzero((sizes[1:] != sizes[:-1]) | (query[1:] != query[:-1])) + 1
            cuts = np.unique(np.concatenate([[0], edges, np.arange(0, len(sizes), 2048), [len(sizes)]]))
            for a, b in zip(cuts, cuts[1:]):
                if sizes[a] != size:
                    if shard:
                        yield ends(shard)
                    shard, held, size = None, [], sizes[a]
                part = batch.slice(a, b - a)
                rows, vectors = part.column("row").to_numpy(), _vectors(part.column("vector"))
                if not query[a]:
                    held.append((rows, vectors))
                    continue
                if shard is None and held:
                    shard = Shard(*map(np.concatenate, zip(*held)), least)
                    held = []
                if shard:
                    n, other = shard.links(rows, vectors)
                    some = np.flatnonzero(n)
                    yield pa.RecordBatch.from_arrays([pa.array(rows[some]), pa.array(n[some]), pa.array(other[some])],
                                                     names)
        if shard:
            yield ends(shard)

    return task


def link_embeddings(embeddings: DataFrame, least_cosine: float = 0.9, shards: int = 8,
                    shard_vectors: int = 1_000_000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``embeddings`` (vec_id, embedding).

    More shards than ``shards`` are made where one would exceed ``shard_vectors``.
    """
    rows = (embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    valid = rows.where(finite & F.exists("vector", lambda x: x != 0))
    shards = max(shards, -(-valid.count() // shard_vectors))
    own = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    spread = valid.select("row", "vector", F.size("vector").alias("size"), F.inline(F.array_append(
        F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(s.alias("shard"), F.lit(1).alias("query"))),
        F.struct(own.alias("shard"), F.lit(0).alias("query")))))
    found = (spread.repartitionById(shards, F.col("shard")).sortWithinPartitions("size", "query", F.xxhash64("row"))
             .select("row", "vector", "size", "query").mapInArrow(_link_task(least_cosine), "row long, n long, other long")
             .checkpoint())
    counts = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.select(F.col("row").alias("a"), F.col("other").alias("b")))
    placed = (rows.select("row", "vec_id").join(groups.withColumnRenamed("node", "row"), "row", "left")
              .withColumn("component", F.coalesce("component", "row")))
    least = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return (placed.join(least, "component").join(counts, "row", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                    F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept")))
