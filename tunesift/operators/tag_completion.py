"""Likely tags for songs without any, learned from the tags of other songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunesift.functions.tags import tag_pieces

#: How many songs' worth of weight the wider group has against the narrower one's own counts.
PRIOR_SONGS = 2.0


def _ranked(scores: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("p").desc(), "tag")
    return scores.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k)


def suggest_tags(songs: DataFrame, learned: DataFrame, k: int = 3) -> DataFrame:
    """(song_mid, suggested): the k likeliest tags of each song, by its singer and genre.

    ``songs`` and ``learned`` hold song_mid, singer and genre, ``learned`` also tags. A tag's
    share among a singer's songs in a genre is smoothed by its share in the genre, and that by its
    share in all songs. A tag that the narrower group lacks keeps its place in the wider group's
    order, so the candidates are the group's own tags and the wider group's first k: nothing is
    lost by looking at these alone, and no list of all tags is built for any group.
    """
    tagged = learned.select("genre", "singer", F.array_distinct(tag_pieces(F.col("tags"))).alias("_tags"))
    tagged = tagged.where(F.size("_tags") > 0).select(
        F.coalesce("genre", F.lit("\0")).alias("genre"), F.coalesce("singer", F.lit("\0")).alias("singer"), "_tags")
    targets = songs.select("song_mid", F.coalesce("genre", F.lit("\0")).alias("genre"),
                           F.coalesce("singer", F.lit("\0")).alias("singer"))
    counts = (tagged.select("genre", "singer", F.explode("_tags").alias("tag")).groupBy("genre", "singer", "tag")
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    sizes = tagged.groupBy("genre", "singer").agg(F.count(F.lit(1)).alias("size")).checkpoint()

    total = F.greatest(F.lit(sizes.agg(F.sum("size")).first()[0] or 0), F.lit(1))
    wide = counts.groupBy("tag").agg((F.sum("n") / total).alias("p"))
    first = None
    commonest = [F.struct(F.lit(r["tag"]).alias("tag"), F.lit(r["p"]).alias("p"))
                 for r in wide.orderBy(F.col("p").desc(), "tag").limit(k).collect()]
    if not commonest:
        return songs.select("song_mid", F.array().cast("array<string>").alias("suggested"))
    groups = targets.select("genre", "singer").distinct()
    for keys in (["genre"], ["genre", "singer"]):
        asked = groups.select(*keys).distinct()
        above = keys[:-1]
        own = counts.groupBy(*keys, "tag").agg(F.sum("n").alias("n")).join(asked, keys)
        own = own.join(wide, [*above, "tag"])
        inherited = asked.join(first, above) if above else asked.select(*keys, F.inline(F.array(*commonest)))
        inherited = inherited.join(own.select(*keys, "tag"), [*keys, "tag"], "left_anti")
        both = own.select(*keys, "tag", "n", "p").unionByName(
            inherited.select(*keys, "tag", F.lit(0).cast("long").alias("n"), "p"))
        size = sizes.groupBy(*keys).agg(F.sum("size").alias("size"))
        smoothed = (F.col("n") + PRIOR_SONGS * F.col("p")) / (F.coalesce("size", F.lit(0)) + PRIOR_SONGS)
        wide = both.join(size, keys, "left").select(*keys, "tag", smoothed.alias("p")).checkpoint()
        first = _ranked(wide, keys, k)
    best = first.groupBy("genre", "singer").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_n", "tag"))), lambda s: s["tag"]).alias("suggested"))
    return targets.join(best, ["genre", "singer"], "left").select(
        "song_mid", F.coalesce("suggested", F.array().cast("array<string>")).alias("suggested"))
