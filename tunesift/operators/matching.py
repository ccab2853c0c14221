"""Matching keyword lists against catalog tags without pairing every list with every song.

Matching is by substring, so tags cannot simply be split and equi-joined ('old' matches
'cold'). Instead:

1. the catalog's folded tags are indexed by their distinct 1- and 2-character grams;
2. every distinct keyword probes the index with its rarest gram (every occurrence of the
   keyword contains all of its grams), and the candidates are confirmed with the exact
   case-insensitive literal pattern;
3. ``list_matches`` counts keywords that can overlap together. ``list_ranking`` does this once for
   the vocabulary and adds the counts up for each list.

All steps are equi-joins and aggregations, so they partition by key and let AQE split
hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunesift.functions.matching import clean_keywords, fold, match_count, word_pattern

_CHARS = "(?s)."
#: Keywords up to this number are sent to all tasks.
SENT_WORDS = 1 << 19


def _grams(text):
    chars = F.regexp_extract_all(text, F.lit(_CHARS), 0)
    pairs = F.filter(F.zip_with(chars, F.slice(chars, 2, F.greatest(F.size(chars), F.lit(1))),
                                lambda a, b: F.concat(a, b)), lambda g: g.isNotNull())
    return chars, pairs


def gram_index(catalog: DataFrame, *kept: str) -> DataFrame:
    """(gram, song_mid) for every distinct 1- and 2-gram of each song's folded tags, with the columns ``kept``."""
    chars, pairs = _grams(fold(F.col("tags")))
    return catalog.select("song_mid", *kept, F.explode(F.array_distinct(F.concat(chars, pairs))).alias("gram"))


def keyword_songs(keywords: DataFrame, catalog: DataFrame) -> DataFrame:
    """(keyword, song_mid, occ) for each catalog song whose tags contain the keyword, ignoring
    case; occ counts its non-overlapping occurrences. ``keywords`` has one column ``keyword``."""
    gram_df = gram_index(catalog).groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    chars, pairs = _grams(fold(F.col("keyword")))
    probes = (keywords.where(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
              .select("keyword", F.explode(
                  F.when(F.size(chars) == 1, chars).otherwise(F.array_distinct(pairs))).alias("gram"))
              .join(gram_df, "gram", "left")
              .groupBy("keyword")
              .agg(F.min_by("gram", F.struct(F.coalesce("df", F.lit(0)), "gram")).alias("gram"))
              .checkpoint(eager=True))
    if probes.count() <= SENT_WORDS:  # the songs then stay where they are
        near = gram_index(catalog, "tags").join(F.broadcast(probes), "gram")
    else:
        near = probes.join(gram_index(catalog), "gram").join(catalog.select("song_mid", "tags"), "song_mid")
    occ = F.regexp_count(F.coalesce("tags", F.lit("")), word_pattern(F.col("keyword")))
    return (near.select("keyword", "song_mid", "tags")
            .sortWithinPartitions("keyword")  # each pattern is compiled once per run of rows
            .withColumn("occ", occ.cast("long"))
            .where(F.col("occ") > 0)
            .select("keyword", "song_mid", "occ"))


def distinct_lists(keyed: DataFrame) -> DataFrame:
    """Distinct non-empty cleaned keyword lists of (key, keywords) rows, each with a list_id.

    The table is small (one row per distinct list) and checkpointed, so its ids stay fixed
    for every later join."""
    return (keyed.select(clean_keywords(F.col("keywords")).alias("keywords"))
            .where(F.size("keywords") > 0).distinct()
            .withColumn("list_id", F.monotonically_increasing_id())
            .checkpoint(eager=True))


def list_words(lists: DataFrame) -> DataFrame:
    """(list_id, keyword) per distinct keyword of each list."""
    return lists.select("list_id", F.explode(F.array_distinct("keywords")).alias("keyword"))


def _whole_counts(pairs: DataFrame, lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """``pairs`` of list_id and song_mid with the match_count of the list's ordered pattern.

    Sorted by list within each partition, so that each pattern is compiled once per run."""
    return (pairs.join(lists.select("list_id", "keywords"), "list_id")
            .join(catalog.select("song_mid", "tags"), "song_mid")
            .sortWithinPartitions("list_id")
            .withColumn("match_count", match_count(F.col("tags"), F.col("keywords")))
            .drop("tags", "keywords"))


def list_matches(lists: DataFrame, catalog: DataFrame, hits: DataFrame) -> DataFrame:
    """(list_id, song_mid, match_count) for each distinct list (list_id, keywords) and each
    catalog song it matches at least once.

    When only one keyword of a list occurs in a song, the list's count is that keyword's own
    occurrence count: no other keyword can match anywhere, so the scan takes the same
    matches. Only pairs where two or more keywords occur are counted with the whole ordered
    pattern. ``hits`` are the ``keyword_songs`` of the lists.
    """
    alone = F.size(F.array_distinct("keywords")) == 1
    single = lists.where(alone).select("list_id", F.col("keywords")[0].alias("keyword")).join(hits, "keyword")
    pairs = (list_words(lists.where(~alone)).join(hits, "keyword")
             .groupBy("list_id", "song_mid")
             .agg(F.count(F.lit(1)).alias("_words"), F.sum("occ").alias("match_count")).checkpoint(eager=True))
    multi = _whole_counts(pairs.where(F.col("_words") > 1), lists, catalog)
    columns = ["list_id", "song_mid", "match_count"]
    return (single.withColumnRenamed("occ", "match_count").select(columns)
            .unionByName(pairs.where(F.col("_words") == 1).select(columns)).unionByName(multi.select(columns)))


def songs_matching(catalog: DataFrame, keywords: list[str]) -> DataFrame:
    """Catalog songs whose tags contain any of the given keywords, ignoring case."""
    words = [k for k in keywords if k]
    if not words:
        return catalog
    spark = catalog.sparkSession
    kw = spark.createDataFrame([(k,) for k in dict.fromkeys(words)], "keyword string")
    ids = keyword_songs(kw, catalog).select("song_mid").distinct()
    return catalog.join(ids, "song_mid", "left_semi")


def tag_match_counts(catalog: DataFrame, keywords: list[str]) -> DataFrame:
    """match_count of one ordered keyword list for every catalog song, zeros included."""
    arr = F.array(*[F.lit(k) for k in keywords]).cast("array<string>")
    return catalog.select("song_mid", match_count(F.col("tags"), arr).alias("match_count"))
