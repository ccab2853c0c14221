"""Language identification in two steps: the language family, then the language within it.

Texts become counts of hashed groups of one to three letters. Linear support vector machines tell the
families apart, one for each family against the rest. Within the chosen family one machine for each
pair of languages casts a vote, so closely related languages are separated by machines that
saw nothing else. The machines are fitted on a bounded sample of labelled texts, drawn by a
hash of the document id and balanced over the languages; every text is then judged whole, in
one pass without a shuffle.

Nulls: a text that is null, empty or without any letter gets the language ``und`` and score 0.
Rows whose language is null are not learned from. Without any labelled text everything is
``und``. Repeated rows are judged alike.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunesift.llm.batches import LETTERS, LOWER, flat, schema_with, slices
from tunesift.llm.optimise import DRAWS, minimise

#: Families of languages by code; a language not named here is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic",
    "no": "germanic", "fr": "romance", "es": "romance", "it": "romance", "pt": "romance",
    "ro": "romance", "ca": "romance", "ru": "slavic", "uk": "slavic", "pl": "slavic",
    "cs": "slavic", "bg": "slavic",
}
UNKNOWN = "und"
BUCKETS = 4096
#: Letters lower-cased, anything else one separator.
_FOLD = np.where(LETTERS, LOWER, 32).astype(np.uint32)


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed groups of one, two and three letters [3, n], the row of each, groups per row."""
    data, offsets = flat(column)
    codes = _FOLD[data]
    # runs of separators count once, so that layout does not tell languages apart
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    starts = np.searchsorted(np.flatnonzero(keep), offsets)
    codes, sizes = codes[keep], np.diff(starts)
    row = np.repeat(np.arange(len(sizes)), sizes)
    two = np.append(codes[1:], 32).astype(np.uint32)
    three = np.append(two[1:], 32).astype(np.uint32)
    last = np.zeros(len(codes), bool)
    last[starts[1:][sizes > 0] - 1] = True
    two[last] = 32
    three[last | np.append(last[1:], False)] = 32
    pair = codes | two << 8
    keys = np.stack([codes, pair | 1 << 24, (pair | three << 16) ^ 0x5BD1E995])
    keys *= np.uint32(2654435761)
    return (keys >> np.uint32(20)).astype(np.int64), row, sizes


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=2 << 20, max_rows=1024):
        keys, row, sizes = _grams(batch.column("text"))
        counts = np.zeros((batch.num_rows, BUCKETS), np.float32)
        for key in keys:
            counts += np.bincount(row * BUCKETS + key, minlength=counts.size).reshape(counts.shape)
        counts /= np.sqrt(np.maximum(sizes, 1))[:, None]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array([x.tobytes() for x in counts], pa.binary())],
            ["label", "counts"])


def _machine(x: np.ndarray, positive: np.ndarray, penalty: float) -> np.ndarray:
    """Weights, then the bias, of a linear machine under squared hinge loss."""
    y = np.where(positive, 1.0, -1.0)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        gap = np.maximum(0, 1 - y * (x @ w[:-1].astype(np.float32) + w[-1]))
        pull = -2 * weight * gap * y
        grown = np.append(w[:-1], 0.0)
        gradient = np.append(pull.astype(np.float32) @ x, pull.sum()) + penalty * grown
        return float(weight @ gap**2 + penalty / 2 * (grown @ grown)), gradient

    return minimise(loss, np.zeros(x.shape[1] + 1))


def _sure(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-3 * np.clip(margin, -20, 20)))


class LanguageModel:
    """Fitted machines: ``family`` by family name, ``pairs`` by (language, language)."""

    def __init__(self, languages: list[str], x: np.ndarray, labels: np.ndarray,
                 penalty: float = 1e-4):
        self.languages = languages
        groups = [FAMILIES.get(name, name) for name in languages]
        self.families = sorted(set(groups))
        self.members = {f: [i for i, g in enumerate(groups) if g == f] for f in self.families}
        of = np.array([self.families.index(g) for g in groups], np.int64)
        keys, weights = [], []
        if len(self.families) > 1:
            for f in range(len(self.families)):
                keys.append(("family", f))
                weights.append(_machine(x, of[labels] == f, penalty))
        for members in self.members.values():
            for a, b in itertools.combinations(members, 2):
                own = (labels == a) | (labels == b)
                keys.append((a, b))
                weights.append(_machine(x[own], labels[own] == a, penalty))
        counts = np.ones((len(languages), BUCKETS))
        for label, own in zip(labels, x):
            counts[label] += own * (own.sum() / 3)  # features are counts over the square root of their third
        self.typical = np.log(BUCKETS * counts / counts.sum(axis=1, keepdims=True))
        self.keys = keys
        self.weights = np.array(weights).reshape(len(keys), BUCKETS + 1)

    def judge(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language, a score from 0 to 1, and how typical of the language the text is, for every text."""
        keys, row, sizes = _grams(column)
        margins = {}
        for key, w in zip(self.keys, self.weights):
            total = w[keys[0]] + w[keys[1]] + w[keys[2]]
            margins[key] = np.bincount(row, total, len(sizes)) / np.sqrt(np.maximum(sizes, 1)) + w[-1]
        rows = len(sizes)
        family, score = np.zeros(rows, np.int64), np.ones(rows)
        if len(self.families) > 1:
            each = np.stack([margins["family", f] for f in range(len(self.families))])
            family = each.argmax(0)
            score = _sure(each.max(0))
        found = np.zeros(rows, np.int64)
        for f, name in enumerate(self.families):
            members = self.members[name]
            votes = np.zeros((len(members), rows))
            least = np.ones((len(members), rows))
            for i, j in itertools.combinations(range(len(members)), 2):
                p = _sure(margins[members[i], members[j]])
                votes[i] += (p >= 0.5) + p / (2 * len(members))
                votes[j] += (p < 0.5) + (1 - p) / (2 * len(members))
                least[i], least[j] = np.minimum(least[i], p), np.minimum(least[j], 1 - p)
            best, own = votes.argmax(0), family == f
            found[own] = np.array(members)[best[own]]
            score[own] *= least[best[own], np.flatnonzero(own)]
        total = sum(self.typical[found[row], key] for key in keys)
        return found, score, np.bincount(row, total, rows) / np.maximum(3 * sizes, 1)


def train_language_model(labelled: DataFrame, sample_per_language: int = 800) -> LanguageModel | None:
    """Fit on about ``sample_per_language`` texts of each language; None without labels.

    ``labelled`` has doc_id, text and lang. The share to draw comes from the count of each
    language, so no language is sorted or shuffled, and what reaches the driver is bounded by the
    languages times ``sample_per_language``.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return None
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("language")), F.lit(DRAWS))
    chosen = [(F.col("lang") == name) & (draw < min(DRAWS, max(1, DRAWS * sample_per_language // n)))
              for name, n in counts.items()]
    index = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1
    sample = (labelled.where(_any(chosen)).select(index.alias("label"), "text")
              .mapInArrow(_features, "label int, counts binary").toArrow())
    if not sample.num_rows:
        return None
    x = np.frombuffer(b"".join(sample["counts"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    return LanguageModel(languages, x, sample["label"].to_numpy())


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for condition in conditions[1:]:
        out = out | condition
    return out


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with lang_pred, score and fit (replacing columns of these names).

    ``score`` compares the known languages with each other. ``fit`` tells whether the text is in any of them: it is
    the mean log-odds of its groups of letters in the language against even use of all groups. Other languages
    and random letters are below 0.
    """
    docs = docs.drop("lang_pred", "score", "fit")
    names = docs.columns
    held = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = held.value
        for batch in slices(batches, max_bytes=2 << 20):
            text = batch.column("text")
            readable = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False)
            if own is None:
                labels, scores, fits = pa.array([UNKNOWN] * len(text)), np.zeros(len(text)), np.zeros(len(text))
            else:
                found, scores, fits = own.judge(text)
                labels = pc.if_else(readable, pa.array(own.languages).take(pa.array(found)), UNKNOWN)
                scores = np.where(readable.to_numpy(zero_copy_only=False), scores, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, labels, pa.array(scores, pa.float64()), pa.array(fits, pa.float64())],
                [*names, "lang_pred", "score", "fit"])

    return docs.mapInArrow(judge, schema_with(docs, lang_pred="string", score="double", fit="double"))
