"""Keyed deduplication and the clean song catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key by ``order``.

    Written as ``row_number() == 1`` so Spark plans a partial WindowGroupLimit before the
    shuffle: each task keeps one row per key, and a hot key costs no more than a cold one.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def catalog(songs: DataFrame) -> DataFrame:
    """One row per song_mid: the catalog row with the smallest song_ord ("first row wins")."""
    return first_per_key(songs.where(F.col("song_mid").isNotNull()), ["song_mid"],
                         [F.col("song_ord").asc()])


def plays_order() -> list[Column]:
    """Chart order: most plays first, missing plays last, earlier catalog rows first on ties."""
    return [F.col("total_plays").desc_nulls_last(), F.col("song_ord").asc()]
