"""Likelihood of texts under a lattice of words and subwords, summed over all segmentations.

A word can be written as one known word or as any sequence of subwords of a public vocabulary
that spells it. The subword scores start from the vocabulary's own order and are refitted to the words of the
training texts; known words are weighted by their counts, less a discount that goes to the subword
paths. A forward recursion over the bytes of a word, in log space, sums all its segmentations. Subwords never
cross white space, so the log probability of a text is the sum over its words and its end. Probabilities of all texts sum to one at most:
an unseen word is paid for letter by letter.

The recursion runs once for each distinct word of the corpus, not once for each occurrence. Words that
make up a fixed share of the training tokens or more are sent to all tasks; by that share they
can't be more than ``1 / FREQUENT``. All other occurrences are joined with the table of words.

Nulls: a null or empty text consists of its end only. Rows with null or repeated ids are scored on their own.
Without training texts the vocabulary's own scores are all there is.
"""

from __future__ import annotations

import base64
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunesift.llm.batches import NOT_SPACE, flat, row_of, slices, split_words

#: Subwords of up to so many bytes fit 64 bits with their length; longer ones are looked up by their bytes.
KEY_BYTES = 7
#: Words with this share of the training tokens or more go to every task.
FREQUENT = 5e-7


class Subwords:
    """Subwords with natural-log scores.

    Scores are those of the short subwords, in the order of their sorted 64-bit ``keys``, of the ``longer``
    ones, which are sorted by length and bytes, and of the end of a word.
    """

    def __init__(self, keys: np.ndarray, longer: list[bytes], scores: np.ndarray):
        self.keys, self.longer, self.scores = keys, longer, scores
        self.prefixes = np.unique(np.array([_key(w[:KEY_BYTES]) for w in longer], np.uint64))
        self.by_size, at = {}, len(keys)
        for size, words in itertools.groupby(longer, len):
            own = np.array(list(words), f"S{size}")
            self.by_size[size] = own, at
            at += len(own)

    @classmethod
    def from_ranks(cls, ranks: bytes) -> Subwords:
        """All lower-case subwords; the k-th of them is scored as in a text of Zipf's law."""
        known: dict[bytes, None] = {bytes([b]): None for b in range(256)}
        for line in ranks.splitlines():
            word = base64.b64decode(line.split()[0]).removeprefix(b" ")
            if word and word == word.lower():
                known.setdefault(word)
        share = 1 / np.arange(10, 10 + len(known))
        scores = dict(zip(known, np.log(share / share.sum() * 0.75)))
        short = sorted((w for w in known if len(w) <= KEY_BYTES), key=_key)
        longer = sorted((w for w in known if len(w) > KEY_BYTES), key=lambda w: (len(w), w))
        return cls(np.array([_key(w) for w in short], np.uint64), longer,
                   np.array([*(scores[w] for w in short + longer), np.log(0.25)]))

    def refitted(self, counts: np.ndarray) -> Subwords:
        share = counts + 0.01
        return Subwords(self.keys, self.longer, np.log(share / share.sum()))

    def _longer_arcs(self, letters: np.ndarray, start: int, key: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(size, subword or -1) for the longer subwords that begin at ``start``, where ``key`` is read."""
        at = np.minimum(np.searchsorted(self.prefixes, key), len(self.prefixes) - 1)
        rows = np.flatnonzero(self.prefixes[at] == key)
        for size, (words, first) in self.by_size.items() if len(rows) else ():
            if start + size > letters.shape[1]:
                break
            own = np.ascontiguousarray(letters[rows, start:start + size]).view(f"S{size}").ravel()
            place = np.minimum(np.searchsorted(words, own), len(words) - 1)
            same = words[place] == own
            if same.any():
                slot = np.full(len(letters), -1)
                slot[rows[same]] = first + place[same]
                yield size, slot

    def _arcs(self, letters: np.ndarray) -> list[list[tuple[int, np.ndarray, np.ndarray]]]:
        """For each end in words of one length: (start, subword or -1, score or -inf)."""
        arcs: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[] for _ in range(letters.shape[1] + 1)]
        for start in range(letters.shape[1]):
            key = np.zeros(len(letters), np.uint64)
            for size in range(1, min(KEY_BYTES, letters.shape[1] - start) + 1):
                key = key | letters[:, start + size - 1].astype(np.uint64) << np.uint64(8 * (size - 1))
                whole = key | np.uint64(size << 56)
                slot = np.minimum(np.searchsorted(self.keys, whole), len(self.keys) - 1)
                found = self.keys[slot] == whole
                if found.any():
                    arcs[start + size].append((start, np.where(found, slot, -1),
                                               np.where(found, self.scores[slot], -np.inf)))
            if start + KEY_BYTES < letters.shape[1] and self.longer:
                for size, slot in self._longer_arcs(letters, start, whole):
                    arcs[start + size].append((start, slot, np.where(slot >= 0, self.scores[slot], -np.inf)))
        return arcs

    def _forward(self, arcs: list, rows: int) -> list[np.ndarray]:
        reached = [np.zeros(rows)]
        for own in arcs[1:]:
            total = reached[own[0][0]] + own[0][2]
            for start, _, score in own[1:]:
                total = np.logaddexp(total, reached[start] + score)
            reached.append(total)
        return reached

    def likelihood(self, words: pa.Array) -> np.ndarray:
        """Natural log of the probability of each word, over all its segmentations."""
        out = np.zeros(len(words))
        for rows, letters in _by_length(words):
            # a word has one letter at least, so the end can't come first
            end = self.scores[-1] - np.log1p(-np.exp(self.scores[-1]))
            out[rows] = self._forward(self._arcs(letters), len(rows))[-1] + end
        return out

    def expected(self, words: pa.Array) -> np.ndarray:
        """How often each subword, and the end, is expected in the words' segmentations."""
        counts = np.zeros(len(self.scores))
        for rows, letters in _by_length(words):
            arcs = self._arcs(letters)
            reached = self._forward(arcs, len(rows))
            rest = [np.full(len(rows), -np.inf) for _ in reached]
            rest[-1] = np.zeros(len(rows))
            for end in range(len(arcs) - 1, 0, -1):
                for start, slot, score in arcs[end]:
                    onward = score + rest[end]
                    rest[start] = np.logaddexp(rest[start], onward)
                    share = np.exp(reached[start] + onward - reached[-1])
                    counts += np.bincount(slot[slot >= 0], share[slot >= 0], len(counts))
            counts[-1] += len(rows)
        return counts


def _key(word: bytes) -> int:
    return int.from_bytes(word, "little") | len(word) << 56


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time, as a matrix of bytes."""
    data, offsets = flat(words)
    sizes = np.diff(offsets)
    order = np.argsort(sizes, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        size = sizes[rows[0]] if len(rows) else 0
        step = max(1, (1 << 20) // max(1, size))
        for i in range(0, len(rows) if size else 0, step):
            own = rows[i:i + step]
            yield own, data[offsets[own][:, None] + np.arange(size)]


def _gathered(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table[name].chunks) if table[name].num_chunks else pa.array([], pa.string())


def count_words(docs: DataFrame) -> DataFrame:
    """(word, c) for every distinct word of ``docs`` (text, trains); c counts training texts only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=8 << 20):
            words = split_words(batch.column("text"), NOT_SPACE)
            coded = pc.dictionary_encode(words.values)
            trains = batch.column("trains").to_numpy(zero_copy_only=False).astype(np.float64)
            seen = np.bincount(coded.indices.to_numpy(zero_copy_only=False), trains[row_of(words.bounds)],
                               len(coded.dictionary))
            yield pa.RecordBatch.from_arrays([coded.dictionary.cast(pa.string()), pa.array(seen.astype(np.int64))],
                                             ["word", "c"])

    return docs.select("text", "trains").mapInArrow(count, "word string, c long").groupBy("word").agg(F.sum("c").alias("c"))


def fit_subwords(words: DataFrame, start: Subwords, passes: int = 2) -> Subwords:
    """Refit subword scores to the distinct training words; a pass returns one sum for each subword."""
    for _ in range(passes):
        model = start

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(model.scores))
            for table in _gathered(batches):
                total += model.expected(_column(table, "word"))
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["subword", "n"])

        sums = (words.where("c > 0").select("word").mapInArrow(expect, "subword long, n double")
                .groupBy("subword").agg(F.sum("n").alias("n")).toArrow())
        counts = np.zeros(len(start.scores))
        counts[sums["subword"].to_numpy()] = sums["n"].to_numpy()
        if sums.num_rows:
            start = start.refitted(counts)
    return start


def score_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, trains, n_tokens, n_known, train_tokens, base_score, score) for every text.

    ``docs`` has doc_id, text and trains (whether to learn from the text). Tokens are words between
    white space, A-Z lower-cased, and one end for each text. ``base_score`` is the log10 probability
    of the tokens by counts with one added to each; ``score`` is that of the lattice.
    """
    docs = docs.select("doc_id", "text", F.coalesce("trains", F.lit(False)).alias("trains"))
    words = count_words(docs).checkpoint()
    seen = words.agg(F.sum("c"), F.count_if(F.col("c") > 0), F.count_if(F.col("c") == 1), F.count_if(F.col("c") == 2)).first()
    in_words, distinct, once, twice = (n or 0 for n in seen)
    ends = docs.where("trains").count()
    tokens = in_words + ends
    discount = max(0.1, min(0.95, once / (once + 2 * twice))) if once else 0.5
    model = fit_subwords(words, Subwords.from_ranks(ranks))
    spread = np.log(discount * distinct / tokens) if distinct else 0.0
    under = np.log10(tokens + distinct + (ends > 0) + 1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            word, c = _column(table, "word"), table["c"].to_numpy()
            own = np.where(c > 0, np.log(np.maximum(c - discount, 1e-9) / max(1, tokens)), -np.inf)
            score = np.logaddexp(own, spread + model.likelihood(word)) / np.log(10)
            yield pa.RecordBatch.from_arrays([word, pa.array(c), pa.array(np.log10(c + 1) - under), pa.array(score)],
                                             ["word", "c", "base", "score"])

    weighed = words.mapInArrow(weigh, "word string, c long, base double, score double").checkpoint()
    often = max(1, int(np.ceil(FREQUENT * tokens)))
    frequent = weighed.where(F.col("c") >= often).toArrow().combine_chunks()
    held = docs.sparkSession.sparkContext.broadcast(
        (_column(frequent, "word"), frequent["base"].to_numpy(), frequent["score"].to_numpy()))
    names = ["row", "doc_id", "trains", "word", "n", "n_tokens", "n_known", "base", "score"]

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, base, score = held.value
        next_row = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            rows = batch.num_rows
            words = split_words(batch.column("text"), NOT_SPACE)
            coded = pc.dictionary_encode(words.values)
            texts = coded.dictionary.cast(pa.string())
            slot = pc.fill_null(pc.index_in(texts, value_set=known_words), -1).to_numpy(zero_copy_only=False)
            code, row = coded.indices.to_numpy(zero_copy_only=False), row_of(words.bounds)
            place = slot[code]
            common, place = row[place >= 0], place[place >= 0]
            sums = [np.bincount(common, v, rows) for v in (base[place], score[place])] if len(base) else [np.zeros(rows)] * 2
            number = next_row + np.arange(rows)
            next_row += rows
            # a word never holds a space, so the rows of texts meet no word in the join
            yield pa.RecordBatch.from_arrays(
                [pa.array(number), batch.column("doc_id"), batch.column("trains"), pa.array([f" {n}" for n in number]),
                 pa.array(np.ones(rows, np.int64)), pa.array(np.diff(words.bounds) + 1),
                 pa.array(np.bincount(common, minlength=rows)), *map(pa.array, sums)], names)
            rare = slot[code] < 0
            pair, n = np.unique(row[rare] * max(1, len(texts)) + code[rare], return_counts=True)
            none = lambda kind: pa.nulls(len(pair), kind)
            yield pa.RecordBatch.from_arrays(
                [pa.array(number[pair // max(1, len(texts))]), none(batch.schema.field("doc_id").type), none(pa.bool_()),
                 texts.take(pa.array(pair % max(1, len(texts)))), pa.array(n.astype(np.int64)), none(pa.int64()),
                 none(pa.int64()), none(pa.float64()), none(pa.float64())], names)

    kind = dict(docs.dtypes)["doc_id"]
    parts = docs.mapInArrow(total, f"row long, doc_id {kind}, trains boolean, word string, n long, n_tokens long, "
                                   "n_known long, base double, score double")
    rare = weighed.where(F.col("c") < often).select(
        "word", (F.col("c") > 0).cast("long").alias("k"), F.col("base").alias("b"), F.col("score").alias("s"))
    n = F.col("n")
    summed = parts.join(rare, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("trains").alias("trains"), F.max("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("n_known", n * F.col("k"))).alias("n_known"),
        F.sum(F.coalesce("base", n * F.col("b"))).alias("base"), F.sum(F.coalesce("score", n * F.col("s"))).alias("score"))
    end_base, end = float(np.log10(ends + 1) - under), float(np.log10(ends / tokens)) if ends else 0.0
    return summed.select(
        "doc_id", "trains", "n_tokens", (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + end_base).alias("base_score"),
        (F.col("score") + end).alias("score"))
