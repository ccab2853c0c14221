"""Keyword extraction: IDF over catalog tags, TF-IDF per request, top terms, keyword lists.

Per-request term statistics are computed with array functions on the token array, so the
only shuffles are the join with the IDF table (broadcast by AQE when it is small at run
time, a sort-merge join otherwise) and one grouping by request for the top terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunesift.config import (ANSWER_STOP_TERMS, KEYWORD_COUNT, MIN_TERM_CHARS,
                             SEARCH_STOP_TERMS, SEARCH_TOP_TERMS)
from tunesift.functions.text import clean_text, drop_terms, merge_distinct
from tunesift.operators.catalog import first_per_key
from tunesift.operators.tokenize import Tokenizer



def empty_terms() -> Column:
    """An empty string array."""
    return F.array().cast("array<string>")


def build_idf(catalog: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """idf = ln((N + 1) / (df + 1)) for every token of the catalog's tags; N counts every song."""
    docs = tokenizer.tokenize(catalog.select("song_mid", "tags"), "song_mid", "tags")
    n_docs = catalog.count()
    return (docs.select(F.explode(F.array_distinct("tokens")).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("df"))
            .select("term", "df",
                    F.log((F.lit(n_docs) + 1) / (F.col("df") + 1)).alias("idf")))


def median_idf(idf: DataFrame) -> Column:
    """Median of the idf column (mean of the two middle values when their number is even).

    idf falls as df grows, so the median follows from the ranks of df values. Those ranks
    come from the histogram of df, whose size is bounded by the distinct document
    frequencies (at most the square root of twice the number of term-document pairs), not
    by the vocabulary, so no single task holds every term.
    """
    hist = idf.groupBy("df", "idf").agg(F.count(F.lit(1)).alias("terms"))
    w = Window.orderBy("df").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("upto", F.sum("terms").over(w)).withColumn(
        "before", F.col("upto") - F.col("terms"))
    total = idf.count()
    if total == 0:
        return F.lit(None).cast("double")
    lo, hi = (total - 1) // 2, total // 2
    picked = (cum.where(((F.col("before") <= lo) & (F.col("upto") > lo))
                        | ((F.col("before") <= hi) & (F.col("upto") > hi)))
              .select("idf", "before", "upto").collect())

    def at(rank: int) -> float:
        return next(r["idf"] for r in picked if r["before"] <= rank < r["upto"])

    return (F.lit(at(lo)) + F.lit(at(hi))) / 2


def keyword_weights(token_rows: DataFrame, idf: DataFrame, key: str = "request_id",
                    min_chars: int = MIN_TERM_CHARS) -> DataFrame:
    """TF-IDF per (request, distinct term of at least ``min_chars`` characters)."""
    median = median_idf(idf)
    kept = F.filter("tokens", lambda t: F.char_length(t) >= min_chars)
    stats = F.transform(F.array_distinct(kept), lambda t: F.struct(
        t.alias("term"),
        F.size(F.filter(kept, lambda x: x == t)).alias("n"),
        (F.array_position("tokens", t) - 1).cast("int").alias("first_pos")))
    per_term = (token_rows.select(key, F.size(kept).alias("_kept"),
                                  F.explode(stats).alias("s"))
                .select(key, "s.term", (F.col("s.n") / F.col("_kept")).alias("tf"), "s.first_pos"))
    return (per_term.join(idf.select("term", "idf"), "term", "left")
            .select(key, "term", "tf", F.coalesce("idf", median).alias("idf"), "first_pos")
            .withColumn("weight", F.col("tf") * F.col("idf"))
            .select(key, "term", "tf", "idf", "weight", "first_pos"))


def ranked_terms(weights: DataFrame, k: int, key: str = "request_id") -> DataFrame:
    """The k heaviest terms per request, in order: rounded weight descending, first position."""
    w = Window.partitionBy(key).orderBy(F.round("weight", 6).desc(), F.col("first_pos").asc())
    top = weights.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return (top.groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct("_r", "term"))).alias("_t"))
            .select(key, F.transform("_t", lambda s: s["term"]).alias("keywords")))


def search_keywords(weights: DataFrame, key: str = "request_id",
                    top: int = SEARCH_TOP_TERMS) -> DataFrame:
    """Top ``top`` terms, then without the stop terms, then the first ones left."""
    return without_stop_terms(ranked_terms(weights, top, key), key)


def without_stop_terms(terms: DataFrame, key: str = "request_id",
                       stop: Sequence[str] = SEARCH_STOP_TERMS, keep: int = KEYWORD_COUNT) -> DataFrame:
    """The first ``keep`` of each row's ranked terms that are no stop terms."""
    return terms.select(key, F.slice(drop_terms(F.col("keywords"), stop), 1, keep).alias("keywords"))


def choose_answers(completions: DataFrame) -> DataFrame:
    """One answer per request: the earliest non-null answer, ties to the smallest text."""
    return first_per_key(completions, ["request_id"], [
        F.col("answer").isNull().asc(), F.col("created_at").asc(), F.col("answer").asc()])


def answer_words(answers: DataFrame, tokenizer: Tokenizer,
                 stop: Sequence[str] = ANSWER_STOP_TERMS) -> DataFrame:
    """Answers cleaned to Chinese characters and Latin letters, tokenized, echo terms dropped."""
    cleaned = answers.where(F.col("answer").isNotNull()).select(
        "request_id", clean_text(F.col("answer")).alias("cleaned"))
    tokens = tokenizer.tokenize(cleaned, "request_id", "cleaned", "_tok")
    return tokens.select("request_id", "cleaned", drop_terms(F.col("_tok"), stop).alias("words"))


def confide_keywords(requests: DataFrame, words: DataFrame, top_terms: DataFrame,
                     key: str = "request_id") -> DataFrame:
    """Answer words followed by the request's own top terms, distinct, first seen first."""
    return (requests.select(key)
            .join(words.select(key, "words"), key, "left")
            .join(top_terms.select(key, F.col("keywords").alias("_top")), key, "left")
            .select(key, merge_distinct(F.coalesce("words", empty_terms()),
                                        F.coalesce("_top", empty_terms())).alias("keywords")))
