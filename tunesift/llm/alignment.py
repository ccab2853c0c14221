"""Which tokens of two tokenizers stand for the same bytes, and how often they meet in a corpus.

Both tokenizers cut the bytes of a text. Where a token of both ends, a group closes: its tokens on either
side cover the same bytes, and each of one side is linked with each of the other. The document count
of a linked pair of ids, over the whole corpus, tells lasting counterparts from chance ones.

A run of bytes gives a ``Fragment``: tokens before its first common end (open, since earlier bytes may belong to
them), closed groups, and tokens after its last common end (open). Fragments compose, and the order
in which neighbours are joined does not matter. So a very long text is cut into ranges of bytes, each encoded in
a task of its own from the next place where that tokenizer surely begins a token, and a tree of joins
puts the fragments together. Shorter texts are put together from fragments of their words, each distinct one of which is
encoded once in a slice of texts.

The counts are exact: every slice counts the documents of each pair, Spark adds these up, and each slice
asks for the pairs it holds. A slice names a pair once however often it occurs, so a frequent pair is
one row for each few megabytes of text.

Nulls: a null or empty text has no tokens, and neither has one whose bytes a tokenizer does not give back
(as where it writes a space as a visible sign and the text holds that sign). Null and repeated ids are rows of their own.
Texts without spaces are encoded in one task each.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunesift.llm.batches import flat, ragged, row_of, slices, strings
from tunesift.llm.subwords import ByteLevel, read_file

#: Fragments that one step of the tree joins.
FAN_IN = 16
_SPACE = 0x20
#: How sentencepiece writes a space.
_MARK = "▁"
#: First bytes of two-byte and longer characters among which there is white space.
_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Vocabulary:
    """The bytes of each token id."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.first = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ragged(self.first[ids], self.length[ids])]


class Pair:
    """The two tokenizers: ``a`` is byte-level, ``b`` a sentencepiece model that puts a space first."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a = ByteLevel(byte_level)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = Vocabulary(self.a.tokens)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(_MARK in name.lstrip(_MARK) for name in names):
            raise ValueError("the second vocabulary has pieces that cross from a word into the next")
        self.bytes_b = Vocabulary([bytes([int(name[3:5], 16)]) if self.b.is_byte(i)
                                   else name.replace(_MARK, " ").encode() for i, name in enumerate(names)])
        self.lone_space = [self.b.piece_to_id(_MARK)]

    def encode_b(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that begin with a space: the one that the model would put there."""
        found = self.b.encode([text[1:] for text in texts], num_threads=1)
        return [ids or self.lone_space for ids in found]


@functools.lru_cache(maxsize=1)
def _pair(byte_level: bytes, pieces: bytes) -> Pair:
    return Pair(byte_level, pieces)


class Fragment(NamedTuple):
    """Tokens of a run of bytes with the offsets where they end, and the ends that both sides share."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray
    joint: np.ndarray

    @classmethod
    def of(cls, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Fragment:
        return cls(a, a_ends, b, b_ends, np.intersect1d(a_ends, b_ends, assume_unique=True))

    def __add__(self, right: Fragment) -> Fragment:
        """This run and the next one: ends become common where an open end of each side meets the other's."""

        def open_ends(own: np.ndarray, following: np.ndarray) -> np.ndarray:
            if len(self.joint):
                own = own[np.searchsorted(own, self.joint[-1], side="right"):]
            if len(right.joint):
                following = following[:np.searchsorted(following, right.joint[0])]
            return np.append(own, following)

        met = np.intersect1d(open_ends(self.a_ends, right.a_ends), open_ends(self.b_ends, right.b_ends))
        return Fragment(*(np.append(x, y) for x, y in zip(self[:4], right[:4])),
                        np.concatenate([self.joint, met, right.joint]))


class Groups:
    """Closed groups of many rows: counts, the groups as text, and links by pair of ids for each row.

    ``bounds`` gives the offset where each row begins; each begins and ends where both sides do.
    """

    def __init__(self, whole: Fragment, bounds: np.ndarray):
        rows = len(bounds) - 1
        of_a, of_b = np.searchsorted(whole.joint, whole.a_ends), np.searchsorted(whole.joint, whole.b_ends)
        n_a, n_b = (np.bincount(x, minlength=len(whole.joint)) for x in (of_a, of_b))
        row = np.searchsorted(bounds, whole.joint) - 1
        firsts = np.searchsorted(row, np.arange(rows + 1))
        self.counts = {"n_a": np.bincount(row, n_a, rows), "n_b": np.bincount(row, n_b, rows),
                       "n_groups": np.diff(firsts), "n_links": np.bincount(row, n_a.astype(float) * n_b, rows)}
        sides = [pc.binary_join(_lists(np.append(0, np.cumsum(n)), pa.array(ids).cast(pa.string())), ",")
                 for n, ids in ((n_a, whole.a), (n_b, whole.b))]
        self.text = pc.binary_join(_lists(firsts, pc.binary_join_element_wise(*sides, "|")), ";")
        # equal ids of a group first, so that a run of one letter gives few pairs, not all of them
        (group_a, a, times_a), (group_b, b, times_b) = _distinct(of_a, whole.a), _distinct(of_b, whole.b)
        start = np.searchsorted(group_b, np.arange(len(whole.joint) + 1))
        partners = np.diff(start)[group_a]
        at = ragged(start[group_a], partners)
        key = np.repeat(a.astype(np.int64) << 32, partners) | b[at]
        self.pairs, code = np.unique(key, return_inverse=True)
        self.row, self.pair, self.links = _distinct(
            np.repeat(row[group_a], partners), code, np.repeat(times_a, partners) * times_b[at])


def _lists(bounds: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _distinct(row: np.ndarray, item: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct (row, item), sorted, and how often each occurs or the sum of its ``times``."""
    width = int(item.max(initial=0)) + 1
    if times is None:
        key, times = np.unique(row * width + item, return_counts=True)
    else:
        key, at = np.unique(row * width + item, return_inverse=True)
        times = np.bincount(at, times, len(key)).astype(np.int64)
    return key // width, key % width, times


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts begin, and all spaces after a character that is surely none: both tokenizers begin a token there."""
    at = np.flatnonzero(data == _SPACE)
    at = at[at > 0]
    before = data[at - 1]
    solid = (before > _SPACE) & (before < 0x7F)
    for back in (2, 3, 4):  # the byte that begins the character before, if it has so many bytes less one
        lead = data[np.maximum(at - back, 0)]
        inside = (data[np.maximum(at - back + 1, 0)] & 0xC0) == 0x80
        solid |= (before >= 0x80) & inside & (lead >= 0xC0) & ~np.isin(lead, _SPACE_LEADS)
    starts = np.zeros(len(data) + 1, bool)
    starts[at[solid]] = starts[offsets] = True
    return np.flatnonzero(starts[:-1])


def _tokens(encode: Callable[[list[str]], list[list[int]]], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another and how many each has, from lists of a few thousand texts at a time."""
    ids, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(texts), 1 << 13):
        lists = encode(texts[at:at + (1 << 13)])
        sizes.append(np.fromiter(map(len, lists), np.int64, len(lists)))
        ids.append(np.fromiter(itertools.chain.from_iterable(lists), np.int64, int(sizes[-1].sum())))
    return np.concatenate(ids), np.concatenate(sizes)


def align_words(pair: Pair, words: pa.Array) -> tuple[Groups, np.ndarray]:
    """Groups of each word, and whether both tokenizers give its bytes back; if not, it has no groups."""
    texts = words.to_pylist()
    data, offsets = flat(words)
    sound, found = np.ones(len(texts), bool), []
    table, first, sizes = pair.a.encode_pieces(words)
    for vocabulary, (ids, sizes) in ((pair.bytes_a, (table[ragged(first, sizes)], sizes)),
                                     (pair.bytes_b, _tokens(pair.encode_b, texts))):
        of_word = np.repeat(np.arange(len(texts)), sizes)
        length = np.bincount(of_word, vocabulary.length[ids], len(texts)).astype(np.int64)
        same = length == np.diff(offsets)
        checked = same[of_word]
        own = np.repeat(np.arange(len(texts))[same], length[same])
        wrong = vocabulary.spell(ids[checked]) != data[ragged(offsets[:-1][same], length[same])]
        same[own[wrong]] = False
        sound &= same
        found.append((ids, of_word, vocabulary))
    parts = []
    for ids, of_word, vocabulary in found:
        ids = ids[sound[of_word]]
        parts += [ids, np.cumsum(vocabulary.length[ids])]
    return Groups(Fragment.of(*parts), np.append(0, np.cumsum(np.diff(offsets) * sound))), sound


def _summary(ids: pa.Array, groups: Groups, word: np.ndarray, bounds: np.ndarray, sound: np.ndarray,
             digest: bool) -> dict[str, pa.Array]:
    """One row for a slice: its documents, which words they hold, and the documents that hold each pair.

    ``word`` lists the rows of ``groups`` that make up each text, those of text i from bounds[i].
    """
    text = row_of(bounds)
    whole = np.ones(len(ids), bool)
    whole[text[~sound[word]]] = False
    kept = whole[text]
    text, word = text[kept], word[kept]
    bounds = np.searchsorted(text, np.arange(len(ids) + 1))
    counts = [np.bincount(text, groups.counts[name][word], len(ids)).astype(np.int64) for name in _COUNTS]
    joined = pc.binary_join(_lists(bounds, groups.text.take(pa.array(word))), ";")
    if digest:
        joined = pa.array([hashlib.sha256(t.encode()).hexdigest() if t else "" for t in joined.to_pylist()], pa.string())
    text, word, times = _distinct(text, word)
    start = np.searchsorted(groups.row, np.arange(len(groups.counts["n_a"]) + 1))
    own = np.diff(start)[word]
    _, pair, _ = _distinct(np.repeat(text, own), groups.pair[ragged(start[word], own)])
    docs = pa.StructArray.from_arrays([ids, *map(pa.array, counts), joined], ["doc_id", *_COUNTS, "groups"])
    return {"docs": docs, "pairs": groups.pairs, "held": np.bincount(pair, minlength=len(groups.pairs)),
            "pair_row": groups.row, "pair": groups.pair, "links": groups.links,
            "text": text, "word": word, "times": times}


_ARRAYS = ["pairs", "held", "pair_row", "pair", "links", "text", "word", "times"]


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as differences, compressed: most lists here are sorted or hold small numbers."""
    return (len(values).to_bytes(8, "little")
            + pa.compress(np.diff(values.astype(np.int64), prepend=0).tobytes(), "zstd", asbytes=True))


def _unpack(data: bytes) -> np.ndarray:
    size = 8 * int.from_bytes(data[:8], "little")
    return np.cumsum(np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.int64))


def _row(number: int, summary: dict) -> pa.RecordBatch:
    docs = summary["docs"]
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), _lists(np.array([0, len(docs)]), docs),
         *(pa.array([_pack(summary[name])], pa.binary()) for name in _ARRAYS)], ["slice", "docs", *_ARRAYS])


def _summary_schema(docs: DataFrame) -> T.StructType:
    doc = T.StructType([docs.schema["doc_id"], *(T.StructField(name, T.LongType()) for name in _COUNTS),
                        T.StructField("groups", T.StringType())])
    return T.StructType([T.StructField("slice", T.LongType()), T.StructField("docs", T.ArrayType(doc)),
                         *(T.StructField(name, T.BinaryType()) for name in _ARRAYS)])


def _with_space(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts, "")
    return pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar("", texts.type), texts,
                                                                               pa.scalar(" ", texts.type)))


def _align_short(docs: DataFrame, models: Broadcast, digest: bool) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = _pair(*models.value), TaskContext.get().partitionId() << 32
        for batch in slices(batches, max_bytes=1 << 20):
            data, offsets = flat(_with_space(batch.column("text")))
            starts = _word_starts(data, offsets)
            coded = pc.dictionary_encode(strings(data, np.append(starts, len(data))))
            groups, sound = align_words(pair, coded.dictionary)
            yield _row(number, _summary(batch.column("doc_id"), groups, coded.indices.to_numpy().astype(np.int64),
                                        np.searchsorted(starts, offsets), sound, digest))
            number += 1

    return docs.mapInArrow(align, _summary_schema(docs))


_FRAGMENT = {"a": "<i4", "a_ends": "<i8", "b": "<i4", "b_ends": "<i8", "joint": "<i8"}


def _cut(docs: DataFrame, range_bytes: int) -> DataFrame:
    """Ranges of about ``range_bytes`` of each text, with the part that each tokenizer encodes.

    The first begins tokens at a space before a visible character, the second at the first of several spaces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, max_rows=1):
            data = b" " + batch.column("text")[0].as_buffer().to_pybytes()
            codes = np.frombuffer(data, np.uint8)
            space = np.flatnonzero(codes[:-1] == _SPACE)
            visible = (codes[space + 1] > _SPACE) & (codes[space + 1] < 0x7F)
            marks = np.arange(range_bytes, len(data), range_bytes)
            ends = []
            for own in (space[visible], space[codes[space - 1] != _SPACE]):
                own = np.append(own[own > 0], len(data))
                ends.append(np.concatenate([[0], own[np.searchsorted(own, marks)], [len(data)]]).tolist())
            a, b = ends
            ranges = [i for i in range(len(marks) + 1) if a[i] < a[i + 1] or b[i] < b[i + 1]]
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([batch.column("doc_id")] * len(ranges)), pa.array([number] * len(ranges)),
                 pa.array(ranges, pa.int64()), pa.array([a[i] for i in ranges]), pa.array([b[i] for i in ranges]),
                 pa.array([data[a[i]:a[i + 1]].decode() for i in ranges], pa.string()),
                 pa.array([data[b[i]:b[i + 1]].decode() for i in ranges], pa.string())],
                ["doc_id", "row", "part", "a_from", "b_from", "a_text", "b_text"])
            number += 1

    return docs.mapInArrow(cut, T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "row long, part long, a_from long, b_from long, a_text string, b_text string")]))


def _fragment_row(doc_id: pa.Array, row: int, part: int, sound: bool, fragment: Fragment) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [doc_id, pa.array([row]), pa.array([part]), pa.array([sound]),
         *(pa.array([x.astype(kind).tobytes()], pa.binary()) for x, kind in zip(fragment, _FRAGMENT.values()))],
        ["doc_id", "row", "part", "sound", *_FRAGMENT])


def _read_fragment(batch: pa.RecordBatch | pa.Table, at: int) -> Fragment:
    return Fragment(*(np.frombuffer(batch[name][at].as_py(), kind).astype(np.int64) for name, kind in _FRAGMENT.items()))


def _fragments(ranges: DataFrame, models: Broadcast) -> DataFrame:
    """The fragment of each range, encoded in tasks over which all ranges are spread."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*models.value)
        for batch in slices(batches, "a_text", max_rows=1):
            sides, sound = [], True
            for name, vocabulary, one in (("a", pair.bytes_a, pair.a.encode),
                                          ("b", pair.bytes_b, lambda own: pair.encode_b([own])[0])):
                text = batch.column(f"{name}_text")[0].as_py()
                ids = np.array(one(text) if text else [], np.int64)
                sound &= vocabulary.spell(ids).tobytes() == text.encode()
                sides += [ids, batch.column(f"{name}_from")[0].as_py() + np.cumsum(vocabulary.length[ids])]
            yield _fragment_row(batch.column("doc_id"), batch.column("row")[0].as_py(),
                                batch.column("part")[0].as_py(), sound, Fragment.of(*sides))

    return ranges.repartition("row", "part").mapInArrow(encode, T.StructType([
        ranges.schema["doc_id"], *T.StructType.fromDDL("row long, part long, sound boolean"),
        *(T.StructField(name, T.BinaryType()) for name in _FRAGMENT)]))


def _join_neighbours(table: pa.Table) -> pa.Table:
    table = table.sort_by("part")
    whole = functools.reduce(Fragment.__add__, (_read_fragment(table, i) for i in range(table.num_rows)))
    return pa.Table.from_batches([_fragment_row(
        table["doc_id"].combine_chunks()[:1], table["row"][0].as_py(), table["part"][0].as_py() // FAN_IN,
        pc.all(table["sound"]).as_py(), whole)])


def _align_long(docs: DataFrame, models: Broadcast, range_bytes: int, digest: bool) -> DataFrame:
    """The same rows as for short texts, from fragments that a tree of joins puts together."""
    fragments = _fragments(_cut(docs, range_bytes), models).checkpoint()  # rows keep their numbers if a task is lost
    parts = fragments.agg(F.max("part")).first()[0]
    parts = 0 if parts is None else parts + 1
    while parts > 1:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInArrow(
            _join_neighbours, fragments.schema)
        parts = -(-parts // FAN_IN)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = -1 - (TaskContext.get().partitionId() << 32)  # short texts have the other numbers
        for batch in slices(batches, "a", max_rows=1):
            sound = np.array([batch.column("sound")[0].as_py()])
            whole = _read_fragment(batch, 0)
            if not sound[0]:
                whole = Fragment(*(x[:0] for x in whole))
            groups = Groups(whole, np.append(0, whole.joint[-1:] if sound[0] else 0))
            yield _row(number, _summary(batch.column("doc_id"), groups, np.zeros(1, np.int64), np.array([0, 1]),
                                        sound, digest))
            number -= 1

    return fragments.mapInArrow(describe, _summary_schema(docs))


def _pairs(summaries: DataFrame) -> DataFrame:
    """(slice, at, a, b, held) for every pair of ids that a slice holds, in as many documents as ``held``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                key, held = (_unpack(batch.column(name)[i].as_py()) for name in ("pairs", "held"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), batch.column("slice")[i].as_py())), pa.array(np.arange(len(key))),
                     pa.array((key >> 32).astype(np.int32)), pa.array((key & 0xFFFFFFFF).astype(np.int32)),
                     pa.array(held)], ["slice", "at", "a", "b", "held"])

    return summaries.select("slice", "pairs", "held").mapInArrow(read, "slice long, at long, a int, b int, held long")


def pair_counts(pairs: DataFrame) -> DataFrame:
    """(a, b, documents, best): how many documents link the ids, and whether no other b has more with this a."""
    counts = pairs.groupBy("a", "b").agg(F.sum("held").alias("documents"))
    highest = counts.groupBy("a").agg(F.max("documents").alias("_most"))
    return counts.join(highest, "a").select("a", "b", "documents", (F.col("documents") == F.col("_most")).alias("best"))


def align_vocabularies(docs: DataFrame, byte_level: str, pieces: str, range_bytes: int = 1 << 16,
                       digest: bool = False) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): its groups and how common their links are.

    ``byte_level`` and ``pieces`` are the files of the two tokenizers, the second one a sentencepiece model.
    Returns doc_id; n_a, n_b, n_groups and n_links; ``groups`` as text, such as "1,2|7;3|8,9", or with
    ``digest`` its SHA-256, which needs far less room; n_best, the links to a counterpart that no other beats; and
    count_sum, the document counts of all links added up. Texts longer than ``range_bytes`` are cut.
    """
    spark = docs.sparkSession
    models = spark.sparkContext.broadcast((read_file(spark, byte_level), read_file(spark, pieces)))
    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    summaries = (_align_short(docs.where(~is_long), models, digest)
                 .unionByName(_align_long(docs.where(is_long), models, range_bytes, digest)).checkpoint())
    pairs = _pairs(summaries)
    answers = (pairs.join(pair_counts(pairs), ["a", "b"])
               .select("slice", "at", "documents", "best"))
    schema = T.StructType([docs.schema["doc_id"], *_summary_schema(docs)["docs"].dataType.elementType.fields[1:],
                           *T.StructType.fromDDL("n_best long, count_sum long")])

    def score(own: pa.Table, found: pa.Table) -> pa.Table:
        held = {name: _unpack(own[name][0].as_py()) for name in _ARRAYS[2:]}
        documents, best = np.zeros((2, found.num_rows), np.int64)
        at = found["at"].to_numpy()
        documents[at], best[at] = found["documents"].to_numpy(), found["best"].to_numpy()
        docs = own["docs"].combine_chunks().flatten()
        sums = []
        for value in (best, documents):
            of_word = np.zeros(1 + int(held["word"].max(initial=0)), np.int64)
            inside = held["pair_row"] < len(of_word)
            np.add.at(of_word, held["pair_row"][inside], (held["links"] * value[held["pair"]])[inside])
            total = np.zeros(len(docs), np.int64)
            np.add.at(total, held["text"], of_word[held["word"]] * held["times"])
            sums.append(pa.array(total))
        return pa.Table.from_arrays([*docs.flatten(), *sums], schema.names)

    return summaries.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(score, schema)
