"""Data-quality and listening-profile reports over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunesift.operators import feedback as fb
from tunesift.operators.catalog import first_per_key
from tunesift.operators.recommend import parse_blacklist
from tunesift.sources.tables import Tables


def song_attribute_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Songs whose log rows disagree on attributes fixed per song."""
    rows = Tables(spark, base).interactions.where(
        F.col("song_mid").isNotNull() & F.col("song_id").isNotNull())
    fixed = {"song": "song_values", "singer": "singer_values", "album": "album_values",
             "release_year": "year_values", "genre": "genre_values",
             "song_language": "language_values"}
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.countDistinct(c).alias(a) for c, a in fixed.items()]
    aggs.append(F.countDistinct("comment_count").alias("comment_values"))
    stats = rows.groupBy("song_mid").agg(*aggs)
    conflict = F.lit(False)
    for a in fixed.values():
        conflict = conflict | (F.col(a) > 1)
    return stats.where(conflict)


SONG_ATTRIBUTE_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT song_mid, count(*) AS rows, count(DISTINCT song) AS song_values,
         count(DISTINCT singer) AS singer_values, count(DISTINCT album) AS album_values,
         count(DISTINCT release_year) AS year_values, count(DISTINCT genre) AS genre_values,
         count(DISTINCT song_language) AS language_values,
         count(DISTINCT comment_count) AS comment_values
  FROM interactions WHERE song_mid IS NOT NULL AND song_id IS NOT NULL GROUP BY song_mid)
WHERE song_values > 1 OR singer_values > 1 OR album_values > 1 OR year_values > 1
   OR genre_values > 1 OR language_values > 1"""


def _missing(source: str, refs: DataFrame, key: str, known: DataFrame) -> DataFrame:
    # Counted per key before the join, so a hot key is one row there.
    counts = refs.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    flagged = counts.join(known.select(key).distinct().withColumn("_found", F.lit(True)), key, "left")
    lost = F.col("_found").isNull()
    return flagged.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(lost, F.col("_n"))), F.lit(0)).alias("missing"),
        F.count(F.when(lost, 1)).alias("distinct_missing"),
    ).select(F.lit(source).alias("source"), "rows", "missing", "distinct_missing")


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    """References to songs and members that the catalog or users table lacks."""
    t = Tables(spark, base)
    songs = t.songs.where(F.col("song_mid").isNotNull())
    users = t.users.where(F.col("user_id").isNotNull())
    events = fb.dedupe_events(t.feedback)
    parts = [
        _missing("interactions.song_mid", t.interactions.select("song_mid"), "song_mid", songs),
        _missing("interactions.user_id", t.interactions.select("user_id"), "user_id", users),
        _missing("feedback.song_mid", events.select("song_mid"), "song_mid", songs),
        _missing("feedback.user_id", events.select("user_id"), "user_id", users),
        _missing("blacklist.song_mid", parse_blacklist(t.users).select("song_mid"), "song_mid", songs),
        _missing("item_factors.song_mid", t.item_factors.select("song_mid"), "song_mid", songs),
        _missing("user_factors.user_id", t.user_factors.select("user_id"), "user_id", users),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphan_sql(source: str, refs: str, key: str, table: str) -> str:
    return (f"SELECT '{source}' AS source, count(*) AS rows, "
            f"count(*) FILTER (WHERE {key} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)) AS missing, "
            f"count(DISTINCT {key}) FILTER (WHERE {key} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)) "
            f"AS distinct_missing FROM ({refs}) WHERE {key} IS NOT NULL")


ORPHAN_REFERENCES_SQL = " UNION ALL ".join([
    _orphan_sql("interactions.song_mid", "SELECT song_mid FROM interactions", "song_mid", "songs"),
    _orphan_sql("interactions.user_id", "SELECT user_id FROM interactions", "user_id", "users"),
    _orphan_sql("feedback.song_mid", "SELECT DISTINCT event_id, song_mid FROM feedback", "song_mid", "songs"),
    _orphan_sql("feedback.user_id", "SELECT DISTINCT event_id, user_id FROM feedback", "user_id", "users"),
    _orphan_sql("blacklist.song_mid",
                "SELECT DISTINCT user_id, p AS song_mid FROM (SELECT user_id, unnest(string_split("
                "blacklist, ',')) AS p FROM users WHERE blacklist IS NOT NULL AND user_id IS NOT NULL) "
                "WHERE p <> ''", "song_mid", "songs"),
    _orphan_sql("item_factors.song_mid", "SELECT song_mid FROM item_factors", "song_mid", "songs"),
    _orphan_sql("user_factors.user_id", "SELECT user_id FROM user_factors", "user_id", "users"),
])


def duplicate_catalog_ids(spark: SparkSession, base: str) -> DataFrame:
    """Catalog ids on more than one row, with what differs between the rows."""
    songs = Tables(spark, base).songs.where(F.col("song_mid").isNotNull())
    # Null counts as a value of its own, so distinct values are counted on a null-safe key.
    def distinct_with_null(c):
        return F.countDistinct(F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")))
    return (songs.groupBy("song_mid")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("song_ord").alias("first_ord"),
                 (distinct_with_null("tags") > 1).alias("tags_differ"),
                 (distinct_with_null("total_plays") > 1).alias("plays_differ"))
            .where(F.col("copies") > 1))


DUPLICATE_CATALOG_IDS_SQL = """
SELECT song_mid, count(*) AS copies, min(song_ord) AS first_ord,
       count(DISTINCT coalesce(tags, chr(0) || 'null')) > 1 AS tags_differ,
       count(DISTINCT coalesce(CAST(total_plays AS VARCHAR), chr(0) || 'null')) > 1 AS plays_differ
FROM songs WHERE song_mid IS NOT NULL GROUP BY song_mid HAVING count(*) > 1"""


def genre_language_mix(spark: SparkSession, base: str) -> DataFrame:
    """Listening rows, listeners and songs per genre and song language."""
    log = Tables(spark, base).interactions
    total = log.count()
    return (log.groupBy("genre", "song_language")
            .agg(F.count(F.lit(1)).alias("listens"), F.countDistinct("user_id").alias("listeners"),
                 F.countDistinct("song_mid").alias("songs"))
            .withColumn("share", F.col("listens") / F.lit(total)))


GENRE_LANGUAGE_MIX_SQL = """
SELECT genre, song_language, count(*) AS listens, count(DISTINCT user_id) AS listeners,
       count(DISTINCT song_mid) AS songs, count(*) / (SELECT count(*) FROM interactions) AS share
FROM interactions GROUP BY genre, song_language"""


def user_genre_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each member's rows, distinct songs and favourite genre."""
    log = Tables(spark, base).interactions.where(F.col("user_id").isNotNull())
    totals = log.groupBy("user_id").agg(F.count(F.lit(1)).alias("listens"),
                                        F.countDistinct("song_mid").alias("songs"))
    by_genre = (log.where(F.col("genre").isNotNull()).groupBy("user_id", "genre")
                .agg(F.count(F.lit(1)).alias("n")))
    top = first_per_key(by_genre, ["user_id"], [F.col("n").desc(), F.col("genre").asc()]).select(
        "user_id", F.col("genre").alias("top_genre"), F.col("n").alias("top_genre_listens"))
    return totals.join(top, "user_id", "left")


USER_GENRE_PROFILE_SQL = """
WITH t AS (SELECT user_id, count(*) AS listens, count(DISTINCT song_mid) AS songs
           FROM interactions WHERE user_id IS NOT NULL GROUP BY user_id),
g AS (SELECT user_id, genre, count(*) AS n FROM interactions
      WHERE user_id IS NOT NULL AND genre IS NOT NULL GROUP BY user_id, genre),
b AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre) = 1)
SELECT t.user_id, listens, songs, b.genre AS top_genre, b.n AS top_genre_listens
FROM t LEFT JOIN b USING (user_id)"""
