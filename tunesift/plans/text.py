"""Request-understanding jobs: intent, tokens, term weights and keyword lists."""

from __future__ import annotations

import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunesift.config import (ANSWER_STOP_TERMS, GRATITUDE_WORDS, GREETING_WORDS, KEYWORD_COUNT,
                             SEARCH_STOP_TERMS, SEARCH_TOP_TERMS, SEARCH_WORDS)
from tunesift.functions.text import classify_intent as intent_of
from tunesift.functions.text import contains_any, drop_terms, is_short
from tunesift.operators import keywords as kw
from tunesift.operators.catalog import catalog
from tunesift.operators.new_words import find_new_words
from tunesift.operators.tokenize import Tokenizer, dictionary_words
from tunesift.sources.tables import Tables


class TextContext:
    """What keyword extraction needs from a folder of tables: deduplicated requests, the
    tokenizer built from the dictionary, and the IDF table of the catalog's tags."""

    def __init__(self, spark: SparkSession, base: str, force_join: bool = False,
                 requests: DataFrame | None = None):
        self.tables = Tables(spark, base)
        given = self.tables.requests if requests is None else requests
        self.requests = dedupe_requests_df(given)
        self.tokenizer = Tokenizer(dictionary_words(self.tables.dictionary), force_join=force_join)
        self._idf = None

    def for_requests(self, requests: DataFrame) -> TextContext:
        """The same tokenizer and term weights for other requests."""
        other = copy.copy(self)
        other._idf = self.idf
        other.requests = dedupe_requests_df(requests)
        return other

    @property
    def idf(self) -> DataFrame:
        """One row per term; computed once and checkpointed, since several steps join it."""
        if self._idf is None:
            self._idf = kw.build_idf(catalog(self.tables.songs), self.tokenizer).checkpoint()
        return self._idf

    def tokens(self) -> DataFrame:
        return self.tokenizer.tokenize(self.requests.select("request_id", "text"),
                                       "request_id", "text")

    def weights(self) -> DataFrame:
        return kw.keyword_weights(self.tokens(), self.idf)

    def with_intent(self) -> DataFrame:
        return self.requests.withColumn("intent", intent_of(F.col("text")))

    def keywords(self) -> DataFrame:
        """request_id, user_id, ts, intent and keywords (null unless search or confide)."""
        reqs = self.with_intent()
        weights = self.weights()
        # One ranking serves both: searches drop stop terms from it, confessions take its start.
        terms = kw.ranked_terms(weights, SEARCH_TOP_TERMS).checkpoint()
        search = kw.without_stop_terms(terms).withColumnRenamed("keywords", "_search")
        top5 = terms.withColumn("keywords", F.slice("keywords", 1, KEYWORD_COUNT))
        answers = kw.answer_words(kw.choose_answers(self.tables.completions), self.tokenizer)
        confide = kw.confide_keywords(reqs.where(F.col("intent") == "confide"), answers,
                                      top5).withColumnRenamed("keywords", "_confide")
        return (reqs.join(search, "request_id", "left").join(confide, "request_id", "left")
                .select("request_id", "user_id", "ts", "intent",
                        F.when(F.col("intent") == "search", F.coalesce("_search", kw.empty_terms()))
                        .when(F.col("intent") == "confide", F.col("_confide"))
                        .alias("keywords")))


def dedupe_requests_df(requests: DataFrame) -> DataFrame:
    """One row per request_id; copies of a request are identical, so any one is kept."""
    return requests.dropDuplicates(["request_id"])


def dedupe_requests(spark: SparkSession, base: str) -> DataFrame:
    """Repeated chat requests removed so each is answered once."""
    return dedupe_requests_df(Tables(spark, base).requests)


DEDUPE_REQUESTS_SQL = "SELECT DISTINCT request_id, ts, user_id, text FROM requests"


def load_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Distinct extra words for segmentation."""
    return dictionary_words(Tables(spark, base).dictionary)


LOAD_DICTIONARY_SQL = r"""
SELECT DISTINCT split_part(regexp_replace(trim(line, ' ' || chr(9) || chr(10) || chr(13)),
       '\s+', ' ', 'g'), ' ', 1) AS word
FROM dictionary WHERE trim(line, ' ' || chr(9) || chr(10) || chr(13)) <> ''"""


def classify_intent(spark: SparkSession, base: str) -> DataFrame:
    """greeting, thanks, search or confide per request."""
    reqs = dedupe_requests_df(Tables(spark, base).requests)
    return reqs.select("request_id", intent_of(F.col("text")).alias("intent"))


def _any_sql(words) -> str:
    return "(" + " OR ".join(f"contains(text, '{w}')" for w in words) + ")"


CLASSIFY_INTENT_SQL = f"""
SELECT DISTINCT request_id,
  CASE WHEN text IS NULL OR text = '' THEN NULL
       WHEN {_any_sql(GREETING_WORDS)} THEN 'greeting'
       WHEN {_any_sql(GRATITUDE_WORDS)} OR length(text) < 3 THEN 'thanks'
       WHEN {_any_sql(SEARCH_WORDS)} THEN 'search'
       ELSE 'confide' END AS intent
FROM requests"""


def request_word_flags(spark: SparkSession, base: str) -> DataFrame:
    """Which word lists each request touches."""
    reqs = dedupe_requests_df(Tables(spark, base).requests)
    text = F.col("text")
    return reqs.select("request_id",
                       contains_any(text, GREETING_WORDS).alias("greeting_word"),
                       contains_any(text, GRATITUDE_WORDS).alias("gratitude_word"),
                       contains_any(text, SEARCH_WORDS).alias("search_word"),
                       is_short(text).alias("short"))


REQUEST_WORD_FLAGS_SQL = f"""
SELECT DISTINCT request_id, {_any_sql(GREETING_WORDS)} AS greeting_word,
       {_any_sql(GRATITUDE_WORDS)} AS gratitude_word, {_any_sql(SEARCH_WORDS)} AS search_word,
       length(text) < 3 AS short
FROM requests"""


def tokenize_requests(spark: SparkSession, base: str) -> DataFrame:
    """Ordered tokens of each request text."""
    return TextContext(spark, base).tokens().select("request_id", "tokens")


def drop_stop_terms(spark: SparkSession, base: str) -> DataFrame:
    """Request tokens without the search stop terms."""
    toks = TextContext(spark, base).tokens()
    kept = drop_terms(F.col("tokens"), SEARCH_STOP_TERMS)
    return toks.select("request_id", kept.alias("kept"),
                       (F.size("tokens") - F.size(kept)).cast("int").alias("removed"))


def build_idf(spark: SparkSession, base: str) -> DataFrame:
    """IDF of every term of the catalog's tags."""
    return TextContext(spark, base).idf


def keyword_weights(spark: SparkSession, base: str) -> DataFrame:
    """TF-IDF of every term in every request text."""
    return TextContext(spark, base).weights()


def top_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The five heaviest terms of each request text."""
    return kw.ranked_terms(TextContext(spark, base).weights(), KEYWORD_COUNT)


def choose_answers(spark: SparkSession, base: str) -> DataFrame:
    """The stored answer each request uses."""
    return kw.choose_answers(Tables(spark, base).completions).select(
        "request_id", "created_at", "answer")


CHOOSE_ANSWERS_SQL = """
SELECT request_id, created_at, answer FROM completions
QUALIFY row_number() OVER (PARTITION BY request_id
                           ORDER BY answer IS NULL, created_at, answer) = 1"""


def clean_answers(spark: SparkSession, base: str) -> DataFrame:
    """Chosen answers cleaned and segmented into topic and mood words."""
    ctx = TextContext(spark, base)
    return kw.answer_words(kw.choose_answers(ctx.tables.completions), ctx.tokenizer,
                           ANSWER_STOP_TERMS)


def search_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Keywords of each search request."""
    return (TextContext(spark, base).keywords().where(F.col("intent") == "search")
            .select("request_id", "keywords"))


def confide_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Keywords of each confession."""
    return (TextContext(spark, base).keywords().where(F.col("intent") == "confide")
            .select("request_id", "keywords"))


def merge_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Distinct union of answer words and the request's own top terms, per confession."""
    return confide_keywords(spark, base).withColumnRenamed("keywords", "merged")


def discover_words(spark: SparkSession, base: str) -> DataFrame:
    """Recurring strings in requests that the dictionary lacks, with the measures an editor needs."""
    t = Tables(spark, base)
    return find_new_words(dedupe_requests_df(t.requests), dictionary_words(t.dictionary))


DISCOVER_WORDS_SQL = r"""
WITH r AS (SELECT DISTINCT request_id, text FROM requests),
runs AS (SELECT unnest(regexp_extract_all(text, '[一-龥]+')) AS run FROM r),
sized AS (SELECT run, unnest([1, 2, 3, 4]) AS n FROM runs),
placed AS (SELECT run, n, unnest(range(1, length(run) - n + 2)) AS i FROM sized WHERE n <= length(run)),
g AS (SELECT run[i:i + n - 1] AS word, n, CASE WHEN i > 1 THEN run[i - 1:i - 1] ELSE '' END AS l,
             run[i + n:i + n] AS r FROM placed),
w AS (SELECT word, n, count(*) AS occurrences, ln(2) * least(entropy(l), entropy(r)) AS freedom
      FROM g GROUP BY word, n),
p AS (SELECT *, occurrences / sum(occurrences) OVER (PARTITION BY n) AS p FROM w),
cuts AS (SELECT *, unnest(range(1, n)) AS cut FROM p WHERE n > 1 AND occurrences >= 5),
d AS (SELECT DISTINCT regexp_split_to_array(trim(line, E' \t\r\n'), '\s+')[1] AS word FROM dictionary)
SELECT c.word, c.occurrences, min(ln(c.p / (a.p * b.p))) AS cohesion, c.freedom
FROM cuts c JOIN p a ON a.word = c.word[1:cut] JOIN p b ON b.word = c.word[cut + 1:]
WHERE c.word NOT IN (SELECT word FROM d) GROUP BY c.word, c.occurrences, c.freedom"""
