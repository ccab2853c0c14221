"""Filling in the tags that keyword search needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunesift.functions.tags import tag_pieces
from tunesift.operators.catalog import catalog
from tunesift.operators.tag_completion import suggest_tags
from tunesift.session import new_run_dir
from tunesift.sources.snapshot import write_snapshot
from tunesift.sources.tables import Tables


def complete_tags(spark: SparkSession, base: str) -> DataFrame:
    """Three suggested tags for each song without tags, and for held-out songs to judge them by.

    Every tenth song of the catalog is held out: its tags are not learned from. The catalog is
    written with the suggestions as tags of the songs that have none.
    """
    cat = catalog(Tables(spark, base).songs)
    untagged = F.size(tag_pieces(F.col("tags"))) == 0
    held_out = ~untagged & (F.col("song_ord") % 10 == 0)
    asked = cat.where(untagged | held_out)
    found = suggest_tags(asked, cat.where(~untagged & ~held_out)).join(
        asked.select("song_mid", held_out.alias("held_out")), "song_mid")
    out = new_run_dir(spark, "complete_tags")
    found = write_snapshot(spark, found.select("song_mid", "held_out", "suggested"), f"{out}/suggestions")
    new = found.where("not held_out").select("song_mid", F.array_join("suggested", ",").alias("_new"))
    write_snapshot(spark, cat.join(new, "song_mid", "left").withColumn("tags", F.coalesce("_new", "tags"))
                   .select(cat.columns), f"{out}/songs")
    return found
