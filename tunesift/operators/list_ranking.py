"""The best songs of many keyword lists, without a row for each list and song that match.

Requests and songs both grow, and the pairs that match grow with their product. Jobs that look for a
list's best songs need few of these pairs:

1. a list is cut into units: single keywords, or keywords that can share characters of a text. Occurrences
   of different units never touch, so a list's count in a song is the sum of its units' counts;
2. units come from the vocabulary, not from the requests. Their counts are found once for all lists;
3. songs are numbered by plays and dealt into blocks. A task adds up the counts of a block's songs for one
   list after the other, goes on with its next block and returns only the songs asked for. Lists are copied once
   for each task's blocks, not for each block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunesift.operators.catalog import plays_order
from tunesift.operators.matching import distinct_lists, keyword_songs, list_matches
from tunesift.operators.ranking import global_rank

#: Songs whose counts a task adds up at a time.
BLOCK_SIZE = 1 << 16
#: Blocks that a task holds at most.
SPAN_SIZE = 16
#: Lists that a task counts for its blocks, at most. Their counts are copied once for each group of lists.
GROUP_SIZE = 1 << 18
#: Lists that are worth a task of their own.
LEAST_GROUP = 1 << 12
#: Songs that a task returns, about.
RETURNED = 1 << 21
#: Rows that a task returns at a time where it returns all matches.
PORTION = 1 << 17


def _same_case(char: str) -> str:
    """One character for all that a pattern takes as equal when it ignores case."""
    upper = char.upper()
    return (upper if len(upper) == 1 else char).lower()[0]


def _can_touch(a: str, b: str) -> bool:
    """Whether some text has occurrences of both words that share a character."""
    return any(x[i:i + len(y)] == y[:len(x) - i] for x, y in ((a, b), (b, a)) for i in range(len(x)))


def units_of(words: list[str]) -> list[list[str]]:
    """Distinct words in units: words of different units never share a character of a text.

    Words keep their order within a unit, as the first one that matches at a place counts there."""
    folded = {w: "".join(map(_same_case, w)) for w in words}
    units: list[list[str]] = []
    for word in words:
        near = [u for u in units if any(_can_touch(folded[word], folded[w]) for w in u)]
        units = [u for u in units if u not in near] + [[w for u in near for w in u] + [word]]
    return [sorted(u, key=words.index) for u in units]


def _block_of(pos: str) -> Column:
    return F.floor(F.col(pos) / BLOCK_SIZE).cast("int").alias("block")


def _place_of(pos: str) -> Column:
    return (F.col(pos) % BLOCK_SIZE).cast("int")


class _Block:
    """Counts of each unit in the songs of one block."""

    def __init__(self, hits: pd.DataFrame):
        size = 1 + max(int(p.max()) for p in hits["places"])
        total = np.zeros(size, np.int64)
        for places, counts in zip(hits["places"], hits["counts"]):
            total[places] += counts
        self.none = np.zeros(size, np.min_scalar_type(total.max()))  # wide enough for any list
        self.sum = self.none.copy()
        self.units = {}
        for unit, places, counts in zip(hits["unit"], hits["places"], hits["counts"]):
            counts = counts.astype(self.none.dtype)
            if len(places) * 64 > size:
                row = self.none.copy()
                row[places] = counts
                places, counts = slice(None), row
            self.units[unit] = places, counts

    def count(self, units: np.ndarray) -> np.ndarray:
        """The count of a list with these units in each song, valid until the next call."""
        self.sum[:] = 0
        for places, counts in (self.units[u] for u in units if u in self.units):
            self.sum[places] += counts
        return self.sum


def _first(counts: np.ndarray, depth: int) -> np.ndarray:
    """Places of the ``depth`` highest counts above zero, earlier songs first among equals."""
    if depth > 32:
        some = np.flatnonzero(counts)
        return some[np.argsort(~counts[some], kind="stable")[:depth]]
    found, taken = [], []
    while len(found) < depth and (n := counts[best := int(counts.argmax())]):
        found.append(best)
        taken.append(n)
        counts[best] = 0
    places = np.array(found, np.int64)
    counts[places] = taken
    return places


def _blocks(hits: pd.DataFrame) -> Iterator[tuple[int, _Block]]:
    """Each block of ``hits`` with its number, in order."""
    return ((block, _Block(mine)) for block, mine in hits.groupby("block"))


def _first_songs(block_size: int) -> Callable:
    """A function of lists and the counts of some blocks: the first ``wanted`` songs of each list among them."""
    def songs(key: tuple, lists: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        row, pos, counts = (np.zeros(0, np.int64) for _ in range(3))
        most = lists["wanted"].to_numpy()
        for number, block in _blocks(hits) if len(lists) else ():
            places, found = [], []
            for units, wanted in zip(lists["units"], most):
                total = block.count(units)
                places.append(_first(total, wanted))
                found.append(total[places[-1]].astype(np.int64))
            row = np.append(row, np.repeat(np.arange(len(lists)), [len(p) for p in places]))
            pos = np.append(pos, np.concatenate(places) + int(number) * block_size)
            counts = np.append(counts, np.concatenate(found))
            order = np.lexsort((pos, -counts, row))
            row, pos, counts = row[order], pos[order], counts[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < most[row]
            row, pos, counts = row[kept], pos[kept], counts[kept]
        return pd.DataFrame({"list_id": lists["list_id"].to_numpy()[row], "pos": pos, "match_count": counts})

    return songs


def _songs_with(block_size: int) -> Callable:
    """A function of lists and one block's counts: the songs that have the ``wanted`` count of a list."""
    def songs(key: tuple, lists: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        block = _Block(hits) if len(lists) and len(hits) else None
        places = [np.flatnonzero(block.count(u) == n) if block else [] for u, n in zip(lists["units"], lists["wanted"])]
        found = lists[["list_id", "wanted"]].loc[lists.index.repeat([len(p) for p in places])]
        pos = np.concatenate([np.zeros(0, np.int64), *places]).astype(np.int64) + key[0] * block_size
        return pd.DataFrame({"list_id": found["list_id"].to_numpy(), "pos": pos, "match_count": found["wanted"].to_numpy()})

    return songs


def _number_with(key: tuple, lists: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
    """How many songs of each block have the ``wanted`` count, for each list with such songs."""
    found = [lists[["list_id", "wanted"]].assign(block=0, songs=0)[:0]]
    for number, block in _blocks(hits) if len(lists) else ():
        songs = [np.count_nonzero(block.count(u) == n) for u, n in zip(lists["units"], lists["wanted"])]
        counted = lists[["list_id", "wanted"]].assign(block=number, songs=np.array(songs, np.int64))
        found.append(counted[counted["songs"] > 0])
    return pd.concat(found)


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each request and song that match, from rows as ``ListRanking.matches`` sorts them.

    The ids and counts of a block's songs come first, then the requests. Rows leave in portions, so a task holds
    one block and one portion."""
    hits, block, mids = [], None, None
    for batch in batches:
        asked = batch.column("request_id").is_valid().to_numpy(zero_copy_only=False)
        rows, size = [], 0
        found, counts = [], []

        def portion() -> pa.RecordBatch:
            which = pa.array(np.repeat(rows, [len(p) for p in found]))
            return pa.RecordBatch.from_arrays(
                [batch.column("request_id").take(which), batch.column("user_id").take(which),
                 mids.take(pa.array(np.concatenate(found))), pa.array(np.concatenate(counts).astype(np.int64))],
                ["request_id", "user_id", "song_mid", "match_count"])

        numbers, others, names = batch.column("numbers"), batch.column("others"), batch.column("mids")
        for i in range(len(batch)):
            if not asked[i]:
                if rows:
                    yield portion()
                    rows, size, found, counts = [], 0, [], []
                if names[i].is_valid:
                    mids, hits, block = names[i].values, [], None
                else:
                    hits.append((batch.column("unit")[i].as_py(), numbers[i].values.to_numpy(), others[i].values.to_numpy()))
                continue
            if block is None:
                block = _Block(pd.DataFrame(hits, columns=["unit", "places", "counts"]))
            total = block.count(numbers[i].values.to_numpy())
            if others[i].is_valid:
                total[others[i].values.to_numpy()[others[i].values.to_numpy() < len(total)]] = 0
            places = np.flatnonzero(total)
            if len(places):
                rows.append(i)
                found.append(places)
                counts.append(total[places])
                size += len(places)
            if size >= PORTION:
                yield portion()
                rows, size, found, counts = [], 0, [], []
        if rows:
            yield portion()


class ListRanking:
    """The catalog as ranked for each of ``lists`` (list_id, keywords): by match count, then by plays."""

    def __init__(self, lists: DataFrame, catalog: DataFrame):
        ranked = global_rank(catalog.select("song_mid", "tags", "total_plays", "song_ord"), plays_order())
        ranked = ranked.withColumn("pos", F.col("pos") - 1)
        self.songs = ranked.drop("tags")
        placed = ranked.select(F.col("pos").alias("song_mid"), "tags")  # numbers are shorter than ids
        words = lists.select("list_id", F.posexplode(F.array_distinct("keywords")).alias("_at", "keyword"))
        hits = keyword_songs(words.select("keyword").distinct(), placed).checkpoint(eager=True)
        cut = F.udf(lambda words: units_of(words), "array<array<string>>")
        parts = (words.join(F.broadcast(hits.select("keyword").distinct()), "keyword")
                 .groupBy("list_id").agg(F.array_sort(F.collect_list(F.struct("_at", "keyword"))).alias("_words"))
                 .select("list_id", F.explode(cut(F.col("_words.keyword"))).alias("keywords")).checkpoint(eager=True))
        units = distinct_lists(parts)
        self.lists = (parts.join(units.withColumnRenamed("list_id", "unit"), "keywords")
                      .groupBy("list_id").agg(F.collect_list("unit").alias("units")).checkpoint(eager=True))
        self.hits = (list_matches(units, placed, hits)
                     .select(F.col("list_id").alias("unit"), F.col("song_mid").alias("pos"), "match_count")
                     .groupBy(_block_of("pos"), "unit")
                     .agg(F.collect_list(_place_of("pos")).alias("places"),
                          F.collect_list(F.col("match_count").cast("int")).alias("counts"))
                     .checkpoint(eager=True))
        self.blocks = self.hits.select("block").distinct().checkpoint(eager=True)

    def _spans(self) -> int:
        """Over how many tasks the blocks are dealt out: one for each core if there are so many blocks."""
        cores = self.lists.sparkSession.sparkContext.defaultParallelism
        blocks = max(1, self.blocks.count())
        return max(min(blocks, cores), math.ceil(blocks / SPAN_SIZE))

    def _groups(self, lists: int, spans: int) -> int:
        """In how many groups so many lists are counted: enough for all cores, and none too large for a task."""
        spread = math.ceil(self.lists.sparkSession.sparkContext.defaultParallelism / spans)
        return max(1, math.ceil(lists / GROUP_SIZE), min(spread, math.ceil(lists / LEAST_GROUP)))

    def _by_span(self, asked: DataFrame, spans: int, groups: int, count: Callable, schema: str) -> DataFrame:
        """``count`` of the lists ``asked`` for (list_id, wanted, span), in so many groups for each span.

        Block b belongs to span b modulo ``spans``."""
        tasks = 3 * groups * spans
        part = F.pmod(F.xxhash64("list_id"), F.lit(groups)).cast("int")
        lists = (asked.join(self.lists, "list_id").select("list_id", "units", "wanted", "span", part.alias("part"))
                 .repartition(tasks, "span", "part"))
        hits = (self.hits.withColumn("span", F.col("block") % spans)
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
                .repartition(tasks, "span", "part"))
        return lists.groupBy("span", "part").cogroup(hits.groupBy("span", "part")).applyInPandas(count, schema)

    def _everywhere(self, asked: DataFrame, spans: int) -> DataFrame:
        """``asked`` once for each span."""
        return asked.withColumn("span", F.explode(F.sequence(F.lit(0), F.lit(spans - 1))))

    def first(self, depths: DataFrame) -> DataFrame:
        """(list_id, song_mid, match_count, total_plays, song_ord, place) of the first songs of each list.

        ``depths`` has list_id and ``depth``, the number of songs wanted."""
        asked = depths.withColumnRenamed("depth", "wanted").checkpoint(eager=True)
        lists, songs = asked.agg(F.count("*"), F.coalesce(F.sum("wanted"), F.lit(0))).first()
        spans = self._spans()
        groups = max(self._groups(lists, spans), math.ceil(songs / RETURNED))
        found = self._by_span(self._everywhere(asked, spans), spans, groups, _first_songs(BLOCK_SIZE),
                              "list_id long, pos long, match_count long")
        order = Window.partitionBy("list_id").orderBy(F.desc("match_count"), "pos")
        return (found.withColumn("place", F.row_number().over(order)).join(asked, "list_id").where("place <= wanted")
                .join(self.songs, "pos").drop("pos", "wanted"))

    def with_count(self, counts: DataFrame) -> DataFrame:
        """(list_id, song_mid, match_count, total_plays, song_ord) of all songs with one of the counts asked for.

        ``counts`` has distinct rows of list_id and match_count."""
        asked = counts.withColumnRenamed("match_count", "wanted").checkpoint(eager=True)
        spans = self._spans()
        sizes = self._by_span(self._everywhere(asked, spans), spans, self._groups(asked.count(), spans), _number_with,
                              "list_id long, wanted long, block int, songs long").checkpoint(eager=True)
        loads = sizes.groupBy("block").agg(F.count("*").alias("lists"), F.sum("songs").alias("songs"))
        lists, songs = loads.agg(F.coalesce(F.max("lists"), F.lit(0)), F.coalesce(F.max("songs"), F.lit(0))).first()
        # Few blocks hold a list's songs with this count: each is a span of its own.
        blocks = 1 + (self.blocks.agg(F.max("block")).first()[0] or 0)
        found = self._by_span(sizes.select("list_id", "wanted", F.col("block").alias("span")), blocks,
                              max(self._groups(lists, blocks), math.ceil(songs / RETURNED)), _songs_with(BLOCK_SIZE),
                              "list_id long, pos long, match_count long")
        return found.join(self.songs, "pos").drop("pos")

    def matches(self, requests: DataFrame, excluded: DataFrame | None = None) -> DataFrame:
        """(request_id, user_id, song_mid, match_count) of all matches of ``requests`` (request_id, user_id, list_id).

        ``excluded`` has the songs (user_id, song_mid) that members must not get. These pairs are by far the largest
        table here. They are made last, by tasks that hold a block of songs, and are never shuffled.
        """
        groups = max(1, math.ceil(8 * self.lists.sparkSession.sparkContext.defaultParallelism / max(1, self.blocks.count())))
        part = F.pmod(F.xxhash64("request_id"), F.lit(groups)).cast("int").alias("part")
        asked = requests.join(self.lists, "list_id").crossJoin(F.broadcast(self.blocks))
        others = F.lit(None).cast("array<int>").alias("others")
        if excluded is not None:
            out = (excluded.join(self.songs.select("song_mid", "pos"), "song_mid")
                   .groupBy("user_id", _block_of("pos")).agg(F.collect_set(_place_of("pos")).alias("others")))
            asked, others = asked.join(out, ["user_id", "block"], "left"), F.col("others")
        asked = asked.select(F.col("block").alias("block"), part, F.lit(2).alias("step"), "request_id", "user_id",
                             F.col("units").alias("numbers"), others)
        every = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part")
        ids = (self.songs.groupBy(_block_of("pos")).agg(F.array_sort(F.collect_list(F.struct("pos", "song_mid"))).alias("_s"))
               .select("block", every, F.lit(0).alias("step"), F.col("_s.song_mid").alias("mids")))
        hits = self.hits.select("block", every, F.lit(1).alias("step"), "unit",
                                F.col("places").cast("array<long>").alias("numbers"), F.col("counts").alias("others"))
        rows = (ids.unionByName(hits, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
                .repartition(groups * max(1, self.blocks.count()), "block", "part")
                .sortWithinPartitions("block", "part", "step"))
        return (rows.select("unit", "request_id", "user_id", "numbers", "others", "mids")
                .mapInArrow(_matches, "request_id long, user_id long, song_mid string, match_count long"))
