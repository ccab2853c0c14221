"""Approximate aggregates: distinct listeners, heavy-hitter songs and play quantiles.

Listeners and quantiles are sketches (HyperLogLog, Greenwald-Khanna), heavy hitters exact counts.
Each task summarises its rows before the shuffle, so a hot song costs one summary, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunesift.operators.catalog import catalog
from tunesift.sources.tables import Tables

# Binary logarithm of the sketch's buckets: a standard error of about 0.6%. Songs with few
# listeners keep a short list instead of the buckets.
LISTENER_LG_BUCKETS = 14

# Share of all log rows that makes a song a heavy hitter.
HEAVY_SHARE = 0.01

# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_song_listeners(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct listeners per song."""
    log = Tables(spark, base).interactions.where(F.col("song_mid").isNotNull())
    return log.groupBy("song_mid").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", LISTENER_LG_BUCKETS)).alias("listeners_est"))


def approx_top_songs(spark: SparkSession, base: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Songs holding at least ``share`` of all log rows, from one pass over the log.

    The log is read once into per-song counts (partially aggregated, so hot songs fold into
    one row per task); the total and the cut come from that small table.
    """
    log = Tables(spark, base).interactions.where(F.col("song_mid").isNotNull())
    counts = log.groupBy("song_mid").agg(F.count(F.lit(1)).alias("listens_est")).checkpoint(eager=True)
    total = counts.agg(F.sum("listens_est").alias("n")).first()["n"] or 0
    return counts.where(F.col("listens_est") >= F.lit(share * total))


def approx_play_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of play totals per genre."""
    songs = catalog(Tables(spark, base).songs).where(F.col("total_plays").isNotNull())
    q = F.percentile_approx("total_plays", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    return (songs.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("genre", "n", *[F.col("_q")[i].cast("long").alias(a)
                                    for i, a in enumerate(["p25", "p50", "p75", "p99"])]))
