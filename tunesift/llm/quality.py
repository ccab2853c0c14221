"""Text quality as an ordered grade: cumulative-link regression over hashed text.

One weight vector, shared by all grades, gives a text a position on a line; ordered thresholds
cut the line into grades. From the position follow the expected grade and the probability of
reaching a wanted grade, by which texts are selected. Features are the distinct words of
the whole text, hashed, its distinct runs of symbols, and its shares of symbols, capitals and repeated words in
steps. Only features seen in several sample texts carry weight.

The regression is fitted on a bounded sample of rated texts, drawn by a hash of the document
id. Every text is then graded in one pass without a shuffle.

Nulls: a null or empty text has no words and is graded by what other empty texts got, else by
the thresholds alone. Ratings with a null grade are left out. Without any rating the
expected grade and the probability are null and every row is selected. Repeated rows are graded alike.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunesift.llm.batches import (ALPHANUMERIC, LETTERS, LOWER, NOT_SPACE, flat, row_of, schema_with,
                                  slices, split_words)
from tunesift.llm.optimise import DRAWS, minimise

BITS = 20
_SYMBOLS = NOT_SPACE & ~ALPHANUMERIC
_CAPITALS = np.isin(np.arange(256), np.arange(65, 91))


def _steps(value: np.ndarray, name: int) -> np.ndarray:
    """One feature for each tenth of a share, numbered apart from the hashed words."""
    return (1 << BITS) + name * 16 + np.clip(value * 10, 0, 10).astype(np.int64)


WIDTH = (1 << BITS) + 64


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of every text, row after row, and where each row begins."""
    data, offsets = flat(column)
    rows = len(column)
    found = []
    kinds = []
    for kind, table in enumerate((LETTERS, _SYMBOLS)):
        words = split_words(column, table, LOWER)
        coded = pc.dictionary_encode(words.values)
        hashes = np.fromiter((zlib.crc32(w.encode(), kind) for w in coded.dictionary.to_pylist()),
                             np.int64, len(coded.dictionary)) >> (32 - BITS)
        codes = coded.indices.to_numpy(zero_copy_only=False)
        row = row_of(words.bounds)
        kept = np.unique(row * max(1, len(hashes)) + codes)
        row = kept // max(1, len(hashes))
        found.append(np.stack([row, hashes[kept % max(1, len(hashes))]]))
        kinds.append((np.diff(words.bounds), np.bincount(row, minlength=rows)))
    count = lambda table: np.diff(np.append(0, np.cumsum(table[data], dtype=np.int64))[offsets])
    size = np.maximum(1, np.diff(offsets))
    (n_words, n_distinct), _ = kinds
    shares = (count(_SYMBOLS) / size, count(_CAPITALS) / size,
              n_distinct / np.maximum(1, n_words))
    found += [np.stack([np.arange(rows), _steps(share, i)]) for i, share in enumerate(shares)]
    row, feature = np.concatenate(found, 1)
    order = np.argsort(row, kind="stable")
    return feature[order], np.searchsorted(row[order], np.arange(rows + 1))


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        feature, bounds = _features(batch.column("text"))
        lists = [feature[a:b].astype(np.int32).tobytes() for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(lists, pa.binary())],
                                         ["grade", "features"])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class GradeModel:
    """Shared weights and ordered thresholds; grades are those seen, in order."""

    def __init__(self, grades: np.ndarray, features: np.ndarray, bounds: np.ndarray,
                 penalty: float = 1e-4, least_texts: int = 4):
        self.grades, level = np.unique(grades, return_inverse=True)
        cuts = len(self.grades) - 1
        common = np.bincount(features, minlength=WIDTH) >= least_texts
        place = np.where(common, np.cumsum(common), 0)  # 0 stands for every rare feature
        index, row = place[features], row_of(bounds)
        row, index = row[index > 0], index[index > 0] - 1
        width, rows = int(common.sum()), len(level)

        def thresholds(raw: np.ndarray) -> np.ndarray:
            return np.append(raw[:1], raw[:1] + np.cumsum(np.exp(raw[1:])))

        def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
            w, t = x[:width], thresholds(x[width:])
            score = np.bincount(row, w[index], rows)
            above = np.append(np.append(-np.inf, t), np.inf)
            upper, lower = _logistic(above[level + 1] - score), _logistic(above[level] - score)
            upper[level == cuts], lower[level == 0] = 1.0, 0.0
            share = np.maximum(upper - lower, 1e-12)
            at_upper, at_lower = upper * (1 - upper) / share, lower * (1 - lower) / share
            by_score = (at_upper - at_lower) / rows
            by_cut = (np.bincount(level, -at_upper, cuts + 1)[:-1]
                      + np.bincount(level, at_lower, cuts + 1)[1:]) / rows
            by_raw = np.cumsum(by_cut[::-1])[::-1].copy()
            by_raw[1:] *= np.exp(x[width + 1:])
            gradient = np.bincount(index, by_score[row], width) + penalty * w
            return (float(-np.log(share).mean() + penalty / 2 * (w @ w)),
                    np.append(gradient, by_raw))

        start = np.zeros(width + cuts)
        if cuts:
            reached = np.clip(np.cumsum(np.bincount(level))[:-1] / rows, 1e-6, 1 - 1e-6)
            first = np.log(reached / (1 - reached))
            start[width:] = np.append(first[:1], np.log(np.maximum(np.diff(first), 1e-3)))
            start = minimise(loss, start, steps=80)
        self.weights = np.zeros(WIDTH, np.float32)
        self.weights[common] = start[:width]
        self.thresholds = thresholds(start[width:]) if cuts else np.zeros(0)

    def grade(self, column: pa.Array, wanted: float) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade of every text, and the probability of grade ``wanted`` or more."""
        features, bounds = _features(column)
        score = np.bincount(row_of(bounds), self.weights[features], len(column))
        reached = _logistic(score[:, None] - self.thresholds)  # of each grade but the lowest
        expected = self.grades[0] + reached @ np.diff(self.grades)
        cut = int(np.searchsorted(self.grades, wanted))
        if cut == 0:
            return expected, np.ones(len(column))
        if cut == len(self.grades):
            return expected, np.zeros(len(column))
        return expected, reached[:, cut - 1]


def train_grade_model(docs: DataFrame, ratings: DataFrame, sample: int = 12_000) -> GradeModel | None:
    """Fit on about ``sample`` rated texts; ``ratings`` has doc_id and a numeric grade.

    Only ids and grades of the drawn ratings are joined with the texts. None without any rating.
    """
    ratings = ratings.where("grade is not null and doc_id is not null").select(
        "doc_id", F.col("grade").cast("double").alias("grade"))
    rated = ratings.count()
    if not rated:
        return None
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("quality")), F.lit(DRAWS))
    drawn = ratings.where(draw < min(DRAWS, max(1, DRAWS * sample // rated)))
    table = (docs.select("doc_id", "text").where(draw < min(DRAWS, max(1, DRAWS * sample // rated)))
             .join(drawn, "doc_id").select("grade", "text")
             .mapInArrow(_sample_features, "grade double, features binary").toArrow())
    if not table.num_rows:
        return None
    lists = [np.frombuffer(x, np.int32) for x in table["features"].to_pylist()]
    bounds = np.cumsum([0, *map(len, lists)])
    return GradeModel(table["grade"].to_numpy(), np.concatenate(lists), bounds)


def grade_documents(docs: DataFrame, model: GradeModel | None, wanted: float,
                    least: float = 0.5) -> DataFrame:
    """``docs`` with expected_grade, tail_probability (of ``wanted`` or more) and selected."""
    added = ["expected_grade", "tail_probability", "selected"]
    docs = docs.drop(*added)
    names = docs.columns
    held = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = held.value
        for batch in slices(batches):
            if own is None:
                new = [pa.nulls(batch.num_rows, pa.float64())] * 2 + [pa.array([True] * batch.num_rows)]
            else:
                expected, tail = own.grade(batch.column("text"), wanted)
                new = [pa.array(expected, pa.float64()), pa.array(tail, pa.float64()), pa.array(tail >= least)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*names, *added])

    return docs.mapInArrow(grade, schema_with(
        docs, expected_grade="double", tail_probability="double", selected="boolean"))
