"""How the words of each source differ from those of the others in its language, and by which terms.

Every slice of texts is one Arrow buffer. Pointers to the places where its words begin are sorted by the word they
point to, eight bytes at a time: only runs of equal beginnings go on to their next eight bytes. A run of
equal words then lies together, in the order of the texts, so one look along it counts its occurrences
and the documents that hold it, for each language and source. Spark adds up what the slices found.

Terms that enough documents of a language hold are kept. Their shares in each source are whole billionths, smoothed,
so all results are exact. Sources are compared over blocks of terms, a few thousand at a time: a task
holds one block for all sources of a language, however many terms the language has.

Nulls: a null text, language or source is the empty string. Rows with null or repeated ids count like any others. A
source whose texts hold no kept term has equal shares of all. Without documents there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunesift.llm.batches import LETTERS, LOWER, flat, ragged, row_of, slices, strings

#: Shares are counted in billionths; every kept term of a group starts with so many occurrences.
UNITS, PRIOR = 1_000_000_000, 5
BLOCK_TERMS = 4096


def word_pointers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts begin, and how long they are."""
    edge = np.zeros(len(data) + 1, np.int8)
    inside = np.append(LETTERS[data], False)
    edge[1:] = inside[:-1]
    edge[offsets] = 0  # a text ends a word
    starts = np.flatnonzero(inside & (edge == 0))
    breaks = ~inside
    breaks[offsets] = True
    stops = np.flatnonzero(breaks)
    return starts, stops[np.searchsorted(stops, starts, side="right")] - starts


def sort_pointers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts words by their bytes, and where each run of equal words begins in it.

    Equal words keep the order of their pointers. Words hold no zero byte.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    order, first = np.arange(len(starts)), np.zeros(len(starts), bool)
    first[:1] = True
    open_at, depth = np.arange(len(starts)), 0  # places in the order that are not settled yet
    while len(open_at):
        own = order[open_at]
        left = lengths[own] - depth
        digit = eight[starts[own] + depth].copy().view(">u8").ravel().astype(np.uint64)
        shift = (8 * (8 - np.clip(left, 1, 8))).astype(np.uint64)
        digit = np.where(left > 0, digit >> shift << shift, np.uint64(0))  # a word that ends here comes first
        run = np.cumsum(first[open_at])
        by = np.argsort(digit, kind="stable")
        if depth:
            by = by[np.argsort(run[by], kind="stable")]
        own, digit, run = own[by], digit[by], run[by]
        order[open_at] = own
        new = np.append(True, (digit[1:] != digit[:-1]) | (run[1:] != run[:-1]))
        first[open_at] |= new
        at = np.flatnonzero(new)
        size = np.diff(np.append(at, len(new)))
        going_on = (size > 1) & (np.maximum.reduceat(lengths[own], at) > depth + 8)
        open_at, depth = open_at[np.repeat(going_on, size)], depth + 8
    return order, np.flatnonzero(first)


def _group_columns(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.StructArray]:
    """A number for the language and source of each row, and the pairs that the numbers stand for."""
    names = [pc.fill_null(batch.column(name).cast(pa.string()), "") for name in ("lang", "source")]
    coded = [pc.dictionary_encode(column) for column in names]
    lang, source = (c.indices.to_numpy().astype(np.int64) for c in coded)
    key, row, group = np.unique(lang * (len(coded[1].dictionary) + 1) + source, return_index=True, return_inverse=True)
    return group, [column.take(pa.array(row)) for column in names]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=8 << 20, max_rows=1 << 16):
        group, names = _group_columns(batch)
        data, offsets = flat(batch.column("text"))
        data = LOWER[data]
        starts, lengths = word_pointers(data, offsets)
        order, first = sort_pointers(data, starts, lengths)
        row = np.searchsorted(offsets, starts[order], side="right") - 1
        run = row_of(np.append(first, len(order)))
        new_text = np.append(True, (run[1:] != run[:-1]) | (row[1:] != row[:-1]))[:len(order)]
        cell = run * len(names[0]) + group[row]
        kept, at = np.unique(cell, return_inverse=True)
        term, own = kept // max(1, len(names[0])), kept % max(1, len(names[0]))
        word = order[first][term]
        texts = strings(data[ragged(starts[word], lengths[word])], np.append(0, np.cumsum(lengths[word])))
        yield pa.RecordBatch.from_arrays(
            [*(pa.concat_arrays([column.take(pa.array(own)), column]) for column in names),
             pa.concat_arrays([texts.cast(pa.string()), pa.nulls(len(names[0]), pa.string())]),
             pa.array(np.append(np.bincount(at, minlength=len(kept)), np.zeros(len(names[0]), np.int64))),
             pa.array(np.append(np.bincount(at, new_text, len(kept)).astype(np.int64), np.zeros(len(names[0]), np.int64)))],
            ["lang", "source", "term", "n", "docs"])


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term in a source and the documents that hold it.

    One row more for each source has a null term and no counts, so that sources without terms are known too.
    All rows of a term and language are in one partition.
    """
    columns = docs.select(F.col("text"), F.col("lang").cast("string"), F.col("source").cast("string"))
    counted = columns.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    return (counted.repartition("lang", "term").groupBy("lang", "term", "source")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count: str, total: str) -> Column:
    """1 + floor(UNITS * (count + PRIOR) / (total + PRIOR * terms)), in whole numbers of any size."""
    share = f"(cast({UNITS} as decimal(10,0)) * cast({count} + {PRIOR} as decimal(19,0))) " \
            f"div cast({total} + {PRIOR} * terms as decimal(28,0))"
    return F.expr(f"case when terms > 0 then 1 + {share} else 0 end")


def _distances(cells: pa.Table) -> pa.Table:
    """Sums of differences between the shares of each two sources over the terms of one block.

    Pairs name the earlier source first, so that the sums of all blocks add up.
    """
    cells = cells.sort_by("source")
    coded = [pc.dictionary_encode(cells[name].combine_chunks()) for name in ("source", "term")]
    source, term = (pc.fill_null(c.indices, -1).to_numpy(zero_copy_only=False).astype(np.int64) for c in coded)
    share = cells["share"].to_numpy()
    table = np.zeros((len(coded[0].dictionary), len(coded[1].dictionary)), np.int64)
    none = term < 0  # such a row holds the share of all terms that the source lacks
    table[source[none]] = share[none, None]
    table[source[~none], term[~none]] = share[~none]
    found = [np.abs(table[i + 1:] - row).sum(axis=1) for i, row in enumerate(table)]
    one, other = np.triu_indices(len(table), 1)
    names, lang = coded[0].dictionary, cells["lang"].combine_chunks()[:1]
    return pa.Table.from_arrays(
        [lang.take(pa.array(np.zeros(len(one), np.int64))), names.take(pa.array(one)), names.take(pa.array(other)),
         pa.array(np.concatenate(found).astype(np.int64))], ["lang", "source", "item", "value"])


def audit_sources(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for ``docs`` with text, lang and source.

    Part "pair" has the distance of a source to each other source of its language: the differences between their
    shares of every kept term, added up. Part "term" has the ``top_terms`` terms that a source uses more than its
    language does, by that difference. A term is kept if ``least_docs`` documents of the language hold it.
    """
    term = Window.partitionBy("lang", "term")
    cells = (count_terms(docs).withColumn("lang_n", F.sum("n").over(term)).withColumn("lang_docs", F.sum("docs").over(term))
             .where(F.col("term").isNull() | (F.col("lang_docs") >= least_docs)).drop("docs", "lang_docs").checkpoint())
    languages = cells.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    sources = cells.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(languages, "lang")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK_TERMS))
    held = (cells.where("term is not null").join(sources, ["lang", "source"])
            .withColumn("share", _share("n", "total")))
    lacking = sources.select("lang", "source", F.lit(None).cast("string").alias("term"), _share("0", "total").alias("share"),
                             F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    placed = held.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), blocks).alias("block"))
    halves = (placed.unionByName(lacking).groupBy("lang", "block")
              .applyInArrow(_distances, "lang string, source string, item string, value long")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = halves.unionByName(halves.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    terms = (held.withColumn("value", F.col("share") - _share("lang_n", "lang_total")).where("value > 0")
             .select("lang", "source", F.col("term").alias("item"), "value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), F.col("item"))
    pairs = pairs.withColumn("rank", F.row_number().over(by_value))
    terms = terms.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    return (pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


AUDIT_SOURCES_SQL = """
WITH d AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                  regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                      'abcdefghijklmnopqrstuvwxyz'), '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+') AS terms FROM documents),
o AS (SELECT id, lang, source, unnest(terms) AS term FROM d),
l AS (SELECT lang, term, count(*) AS n FROM o GROUP BY ALL HAVING count(DISTINCT id) >= 30),
size AS (SELECT lang, count(l.term) AS v, coalesce(sum(n), 0) AS n
         FROM (SELECT DISTINCT lang FROM d) LEFT JOIN l USING (lang) GROUP BY lang),
c AS (SELECT lang, source, term, count(*) AS n FROM o SEMI JOIN l USING (lang, term) GROUP BY ALL),
g AS (SELECT lang, source, coalesce(sum(c.n), 0) AS n FROM (SELECT DISTINCT lang, source FROM d)
      LEFT JOIN c USING (lang, source) GROUP BY ALL),
p AS (SELECT g.lang, g.source, l.term, coalesce(c.n, 0) AS count,
             1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 5) // (g.n + 5 * size.v) AS p,
             1 + 1000000000::HUGEINT * (l.n + 5) // (size.n + 5 * size.v) AS q
      FROM g JOIN size USING (lang) JOIN l USING (lang)
      LEFT JOIN c ON c.lang = g.lang AND c.source = g.source AND c.term = l.term),
f AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
             coalesce((SELECT sum(abs(x.p - y.p)) FROM p x JOIN p y USING (lang, term)
                       WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
      FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
      UNION ALL SELECT lang, source, 'term', term, p - q FROM p WHERE count > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INT) AS rank
FROM f QUALIFY part = 'pair' OR rank <= 50"""
