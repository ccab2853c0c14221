"""Global positions in a total order, and each user's first position not excluded.

``global_rank`` numbers rows 1..n in a total order without funnelling them through one
task: a range-partitioned sort, a checkpoint so every later read sees the same
partitioning, per-partition counts (one number per partition) and their prefix sums.

``first_free`` answers "the first song in this order that the user has neither heard nor
blocked" for every user at once. The answer is the smallest position that is not
excluded: 1 if 1 is free, else one past an excluded position whose successor is free.
Both cases are anti-joins on (user, position), so a user with a huge history is spread over
many tasks rather than held in one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "pos") -> DataFrame:
    """``df`` with ``out`` = 1, 2, ... in ``order``, which must be a total order."""
    ids = (df.orderBy(*order)
           .withColumn("_pid", F.spark_partition_id())
           .withColumn("_mid", F.monotonically_increasing_id())
           .checkpoint(eager=True))
    counts = sorted((r["_pid"], r["n"]) for r in
                    ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = {}, 0
    for pid, n in counts:
        offsets[pid] = total
        total += n
    spark = df.sparkSession
    offs = spark.createDataFrame([(int(p), int(o)) for p, o in offsets.items()],
                                 "_pid int, _off long")
    return (ids.join(F.broadcast(offs), "_pid")
            .withColumn(out, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
            .drop("_pid", "_mid", "_off"))


def first_free(users: DataFrame, excluded: DataFrame, ranked: DataFrame,
               pos: str = "pos") -> DataFrame:
    """(user_id, pos) with the smallest position of ``ranked`` not in the user's exclusions.

    ``users``: user_id; ``excluded``: (user_id, song_mid); ``ranked``: (song_mid, pos).
    pos is null when every position is excluded.
    """
    n = ranked.count()
    ex = (excluded.join(users.select("user_id"), "user_id", "left_semi")
          .join(ranked.select("song_mid", pos), "song_mid")
          .select("user_id", F.col(pos).alias("_p")).distinct().checkpoint(eager=True))
    after = (ex.select("user_id", (F.col("_p") + 1).alias("_p"))
             .join(ex, ["user_id", "_p"], "left_anti"))
    first = (users.select("user_id", F.lit(1).cast("long").alias("_p"))
             .join(ex, ["user_id", "_p"], "left_anti"))
    best = (after.unionByName(first).where(F.col("_p") <= n)
            .groupBy("user_id").agg(F.min("_p").alias(pos)))
    return users.select("user_id").join(best, "user_id", "left")


def max_before(df: DataFrame, order: Sequence[Column], value: str, out: str) -> DataFrame:
    """``df`` with ``out`` = the largest ``value`` over rows strictly earlier in ``order``.

    A prefix maximum without a global window: rows are range-partitioned by the order and
    checkpointed; each partition's maximum (one row per partition) gives the carry from all
    earlier partitions, and a window within each partition adds the local part.
    """
    ids = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    maxima = sorted((r["_pid"], r["m"]) for r in
                    ids.groupBy("_pid").agg(F.max(value).alias("m")).collect())
    carry, best = [], None
    for pid, m in maxima:
        carry.append((int(pid), best))
        if m is not None and (best is None or m > best):
            best = m
    schema = f"_pid int, _carry {dict(df.dtypes)[value]}"
    carries = df.sparkSession.createDataFrame(carry, schema)
    w = (Window.partitionBy("_pid").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    local = ids.withColumn("_local", F.max(value).over(w))
    return (local.join(F.broadcast(carries), "_pid", "left")
            .withColumn(out, F.greatest("_local", "_carry"))
            .drop("_pid", "_local", "_carry"))
