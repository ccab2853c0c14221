"""Song charts: overall by plays, popularity by log rows, and per genre.

Every chart is a top-k. Overall and genre charts are a ``row_number() <= k`` window, which
Spark plans as a partial WindowGroupLimit, so each task forwards at most k rows per chart
to the final ranking instead of shuffling the catalog. The popularity chart counts log rows
with a partially aggregated groupBy and takes its top k before it meets the catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunesift.config import CHART_GENRES, CHART_SIZE, SONG_LINK_PREFIX
from tunesift.functions.links import chart_line, song_url
from tunesift.operators.catalog import first_per_key, plays_order
from tunesift.operators.ranking import global_rank
from tunesift.schemas import SONG_ATTRIBUTES


def top_songs(catalog: DataFrame, k: int = CHART_SIZE) -> DataFrame:
    """The k catalog songs with the most plays, ranked 1..k without shared ranks."""
    w = Window.orderBy(*plays_order())
    return (catalog.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("rank", "song_mid", "song", "singer", "total_plays"))


def song_popularity(interactions: DataFrame) -> DataFrame:
    """Log rows per song: every row counts once, whatever its user or counts_level."""
    return (interactions.where(F.col("song_mid").isNotNull())
            .groupBy("song_mid").agg(F.count(F.lit(1)).alias("listens")))


def top_listened(counts: DataFrame, k: int = CHART_SIZE) -> DataFrame:
    """The k songs with the most log rows, ties by song_mid."""
    w = Window.orderBy(F.col("listens").desc(), F.col("song_mid").asc())
    return counts.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= k)


def popularity_chart(interactions: DataFrame, songs: DataFrame, k: int = CHART_SIZE) -> DataFrame:
    """Top k songs by log rows, looked up in the catalog only after the cut.

    The k ids are a bounded side, so they are broadcast into the catalog scan; the catalog's
    first row per song is then taken among those k ids only.
    """
    top = top_listened(song_popularity(interactions), k).select("song_mid", "listens")
    found = first_per_key(songs.join(F.broadcast(top), "song_mid"), ["song_mid"],
                          [F.col("song_ord").asc()])
    w = Window.orderBy(F.col("listens").desc(), F.col("song_mid").asc())
    return (found.withColumn("rank", F.row_number().over(w))
            .select("rank", "song_mid", "song", "singer", "genre", "listens"))


def genre_charts(catalog: DataFrame, genres: Sequence[str] = tuple(CHART_GENRES),
                 k: int = CHART_SIZE) -> DataFrame:
    """One chart per listed genre; genre must equal the name exactly."""
    w = Window.partitionBy("genre").orderBy(*plays_order())
    return (catalog.where(F.col("genre").isin(list(genres)))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("genre", "rank", "song_mid", "song", "singer", "total_plays"))


def rank_within_genre(catalog: DataFrame) -> DataFrame:
    """Every catalog song numbered within its genre (null genre is a group of its own)."""
    # One sort by genre and plays, spread over all tasks; a genre's ranks start at its first row.
    ranked = global_rank(catalog.select("song_mid", "genre", "total_plays", "song_ord"),
                         [F.col("genre").asc(), *plays_order()])
    starts = ranked.groupBy(F.col("genre").alias("_g")).agg(F.min("pos").alias("_start"))
    return (ranked.join(starts, F.col("genre").eqNullSafe(F.col("_g")))
            .select("song_mid", "genre", (F.col("pos") - F.col("_start") + 1).cast("int").alias("rank"),
                    "total_plays"))


def most_played(catalog: DataFrame) -> DataFrame:
    """The single most played song; the smallest song_ord wins ties and all-null plays."""
    w = Window.orderBy(*plays_order())
    return (catalog.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("song_ord", "song_mid", "song", "singer", "total_plays"))


def attach_popularity(catalog: DataFrame, counts: DataFrame) -> DataFrame:
    """Catalog songs that have log rows, with their row counts."""
    return (catalog.join(counts, "song_mid")
            .select("song_ord", "song_mid", "song", "singer", "genre", "listens"))


def first_song_attributes(interactions: DataFrame) -> DataFrame:
    """The ten song attributes of each song, all from its smallest-seq log row."""
    first = first_per_key(interactions.where(F.col("song_mid").isNotNull()), ["song_mid"],
                          [F.col("seq").asc()])
    return first.select("song_mid", *SONG_ATTRIBUTES)


def chart_lines(top: DataFrame, prefix: str = SONG_LINK_PREFIX) -> DataFrame:
    """Display line and link of each chart row."""
    return top.select("rank", "song_mid",
                      chart_line(F.col("rank"), F.col("song"), F.col("singer")).alias("line"),
                      song_url(F.col("song_mid"), prefix).alias("url"))


def chart_page(catalog: DataFrame, songs: DataFrame, interactions: DataFrame,
               genres: Sequence[str] = tuple(CHART_GENRES), k: int = CHART_SIZE) -> DataFrame:
    """All charts in one table: overall, popularity and one per genre."""
    cols = ["chart", "rank", "song_mid", "song", "singer", "genre", "plays"]
    w = Window.orderBy(*plays_order())
    overall = (catalog.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
               .select(F.lit("overall").alias("chart"), "rank", "song_mid", "song", "singer",
                       "genre", F.col("total_plays").alias("plays")))
    popular = (popularity_chart(interactions, songs, k)
               .select(F.lit("popularity").alias("chart"), "rank", "song_mid", "song", "singer",
                       "genre", F.col("listens").alias("plays")))
    by_genre = (genre_charts(catalog, genres, k)
                .select(F.col("genre").alias("chart"), "rank", "song_mid", "song", "singer",
                        "genre", F.col("total_plays").alias("plays")))
    return overall.select(cols).unionByName(popular.select(cols)).unionByName(by_genre.select(cols))
