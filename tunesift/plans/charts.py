"""Chart jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

Each SQL constant states the same result in DuckDB SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunesift.config import SONG_LINK_PREFIX
from tunesift.functions.links import song_mid_from_url, song_url
from tunesift.operators import charts as ops
from tunesift.operators.catalog import catalog
from tunesift.sources.tables import Tables

# The catalog as every query sees it: one row per song_mid, the smallest song_ord.
CATALOG_CTE = """catalog AS (
  SELECT * FROM songs WHERE song_mid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_mid ORDER BY song_ord) = 1)"""


def top_songs(spark: SparkSession, base: str) -> DataFrame:
    """Overall chart: the ten catalog songs with the most plays."""
    t = Tables(spark, base)
    return ops.top_songs(catalog(t.songs))


TOP_SONGS_SQL = f"""
WITH {CATALOG_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_plays DESC NULLS LAST, song_ord) AS INT) AS rank,
       song_mid, song, singer, total_plays
FROM catalog QUALIFY rank <= 10"""


def song_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Listening-log rows per song."""
    return ops.song_popularity(Tables(spark, base).interactions)


SONG_POPULARITY_SQL = """
SELECT song_mid, count(*) AS listens FROM interactions WHERE song_mid IS NOT NULL GROUP BY song_mid"""


def popularity_chart(spark: SparkSession, base: str) -> DataFrame:
    """The ten most logged songs, looked up in the catalog after the cut."""
    t = Tables(spark, base)
    return ops.popularity_chart(t.interactions, t.songs).select(
        "rank", "song_mid", "song", "singer", "listens")


POPULARITY_CHART_SQL = f"""
WITH {CATALOG_CTE},
counts AS (SELECT song_mid, count(*) AS listens FROM interactions
           WHERE song_mid IS NOT NULL GROUP BY song_mid),
top AS (SELECT * FROM counts ORDER BY listens DESC, song_mid LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY listens DESC, song_mid) AS INT) AS rank,
       song_mid, song, singer, listens
FROM top JOIN catalog USING (song_mid)"""


def genre_charts(spark: SparkSession, base: str) -> DataFrame:
    """Pop, Rock and Folk charts, ten songs each by plays."""
    return ops.genre_charts(catalog(Tables(spark, base).songs))


GENRE_CHARTS_SQL = f"""
WITH {CATALOG_CTE}
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY total_plays DESC NULLS LAST,
       song_ord) AS INT) AS rank, song_mid, song, singer, total_plays
FROM catalog WHERE genre IN ('Pop', 'Rock', 'Folk') QUALIFY rank <= 10"""


def most_played(spark: SparkSession, base: str) -> DataFrame:
    """The most played catalog song; the first catalog row wins a tie."""
    return ops.most_played(catalog(Tables(spark, base).songs))


MOST_PLAYED_SQL = f"""
WITH {CATALOG_CTE}
SELECT song_ord, song_mid, song, singer, total_plays FROM catalog
ORDER BY total_plays DESC NULLS LAST, song_ord LIMIT 1"""


def first_song_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Each logged song's ten attributes, all from its first log row."""
    return ops.first_song_attributes(Tables(spark, base).interactions)


FIRST_SONG_ATTRIBUTES_SQL = """
SELECT song_mid, song_id, song, singer, singer_id, album, release_year, comment_count,
       comment_level, genre, song_language
FROM interactions WHERE song_mid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_mid ORDER BY seq) = 1"""


def attach_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Catalog songs that appear in the log, with their log row counts."""
    t = Tables(spark, base)
    return ops.attach_popularity(catalog(t.songs), ops.song_popularity(t.interactions))


ATTACH_POPULARITY_SQL = f"""
WITH {CATALOG_CTE}
SELECT song_ord, song_mid, song, singer, genre, listens FROM catalog
JOIN (SELECT song_mid, count(*) AS listens FROM interactions GROUP BY song_mid) USING (song_mid)"""


def rank_within_genre(spark: SparkSession, base: str) -> DataFrame:
    """Every catalog song numbered within its genre by plays."""
    return ops.rank_within_genre(catalog(Tables(spark, base).songs))


RANK_WITHIN_GENRE_SQL = f"""
WITH {CATALOG_CTE}
SELECT song_mid, genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY total_plays DESC
       NULLS LAST, song_ord) AS INT) AS rank, total_plays FROM catalog"""


def chart_lines(spark: SparkSession, base: str) -> DataFrame:
    """Display lines and links of the overall chart."""
    return ops.chart_lines(ops.top_songs(catalog(Tables(spark, base).songs)))


CHART_LINES_SQL = f"""
WITH {CATALOG_CTE},
top AS (SELECT CAST(row_number() OVER (ORDER BY total_plays DESC NULLS LAST, song_ord) AS INT)
        AS rank, * FROM catalog QUALIFY rank <= 10)
SELECT rank, song_mid,
       CAST(rank AS VARCHAR) || '. ' || coalesce(song, '') || ' - ' || coalesce(singer, '') AS line,
       '{SONG_LINK_PREFIX}' || song_mid AS url
FROM top"""


def song_links(spark: SparkSession, base: str) -> DataFrame:
    """Link of each catalog song and the id read back from it."""
    ids = Tables(spark, base).songs.select("song_mid").where(F.col("song_mid").isNotNull()).distinct()
    url = song_url(F.col("song_mid"))
    return ids.select("song_mid", url.alias("url"), song_mid_from_url(url).alias("mid_back"))


SONG_LINKS_SQL = f"""
SELECT DISTINCT song_mid, '{SONG_LINK_PREFIX}' || song_mid AS url, song_mid AS mid_back
FROM songs WHERE song_mid IS NOT NULL"""


def chart_page(spark: SparkSession, base: str) -> DataFrame:
    """All five charts as one table."""
    t = Tables(spark, base)
    return ops.chart_page(catalog(t.songs), t.songs, t.interactions)


CHART_PAGE_SQL = f"""
WITH {CATALOG_CTE},
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY total_plays DESC NULLS LAST, song_ord)
           AS INT) AS rank FROM catalog),
counts AS (SELECT song_mid, count(*) AS listens FROM interactions
           WHERE song_mid IS NOT NULL GROUP BY song_mid),
top AS (SELECT * FROM counts ORDER BY listens DESC, song_mid LIMIT 10),
pop AS (SELECT CAST(row_number() OVER (ORDER BY listens DESC, song_mid) AS INT) AS rank,
        song_mid, song, singer, genre, listens FROM top JOIN catalog USING (song_mid)),
gen AS (SELECT genre AS chart, CAST(row_number() OVER (PARTITION BY genre ORDER BY
        total_plays DESC NULLS LAST, song_ord) AS INT) AS rank, song_mid, song, singer, genre,
        total_plays AS plays FROM catalog WHERE genre IN ('Pop', 'Rock', 'Folk') QUALIFY rank <= 10)
SELECT 'overall' AS chart, rank, song_mid, song, singer, genre, total_plays AS plays
FROM ranked WHERE rank <= 10
UNION ALL SELECT 'popularity', rank, song_mid, song, singer, genre, listens FROM pop
UNION ALL SELECT * FROM gen"""
