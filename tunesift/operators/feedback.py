"""Folding click events (served, like, dislike) into the listening log and blacklists.

Per (user, song) pair, in (ts, event_id) order:

* a served event is retracted when the pair's next valid event is a dislike, else kept;
* a like is added unless the pair already has a log row, an earlier like or an earlier
  kept served event, in which case it is ignored;
* every dislike appends the song to the member's blacklist.

Kept and added events become log rows, numbered after the current largest seq in event
order. Events are sorted by pair and time over all tasks, so a pair that holds a large part of
them is cut into several runs. What a run needs to know of its neighbours, whether the pair
counted before and which action follows, comes from one summary row of each such run.
Raw events stay the source of truth: late or redelivered events only change the input,
and rerunning gives the right order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunesift.operators.charts import first_song_attributes
from tunesift.operators.ranking import global_rank
from tunesift.schemas import INTERACTIONS

ACTIONS = ["served", "like", "dislike"]


def dedupe_events(feedback: DataFrame) -> DataFrame:
    """One row per event_id; redelivered copies are identical."""
    return feedback.dropDuplicates(["event_id"])


def normalise(feedback: DataFrame) -> DataFrame:
    """Distinct events with ``act`` = trimmed, lower-cased action and a ``valid`` flag."""
    act = F.lower(F.trim(F.col("action")))
    return (dedupe_events(feedback).withColumn("act", act)
            .withColumn("valid", F.col("act").isin(ACTIONS) & F.col("song_mid").isNotNull()
                        & F.col("user_id").isNotNull()))


def _event_order():
    return [F.col("ts").asc(), F.col("event_id").asc()]


def runs_of_pairs(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid events cut into runs of one pair within a range of the (pair, time) order.

    Returns the events with the number of their range, ``_range``, and for each run of a pair that goes on in
    another range what lies outside of it: ``_before`` (the song counted for the member earlier) and ``_after``
    (the next action). There are at most two such runs for each range.
    """
    spark = events.sparkSession
    order = ["user_id", "song_mid", "ts", "event_id"]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = events.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    pair = F.struct("user_id", "song_mid")
    ends = sorted(cut.groupBy("_range").agg(F.min(pair).alias("low"), F.max(pair).alias("high")).collect())
    split = {tuple(right["low"]) for left, right in zip(ends, ends[1:]) if left["high"] == right["low"]}
    keys = spark.createDataFrame(sorted(split), "user_id long, song_mid string")
    at = F.struct("ts", "event_id")
    run = (_with_next(cut.join(F.broadcast(keys), ["user_id", "song_mid"]))
           .groupBy("user_id", "song_mid", "_range")
           .agg(F.min_by("act", at).alias("first"), F.max_by("act", at).alias("last"),
                F.bool_or(_counts(F.col("_next"), F.lit(False))).alias("counted")))
    following = Window.partitionBy("user_id", "song_mid").orderBy("_range")
    run = run.withColumn("_after", F.lead("first").over(following))
    counted = F.col("counted") | ((F.col("last") == "served") & F.coalesce(F.col("_after") != "dislike", F.lit(True)))
    return cut, run.select("user_id", "song_mid", "_range", "_after", F.coalesce(F.bool_or(counted).over(
        following.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False)).alias("_before"))


def _run_window():
    return Window.partitionBy("_range", "user_id", "song_mid").orderBy(F.asc_nulls_first("ts"), "event_id")


def _with_next(cut: DataFrame) -> DataFrame:
    return cut.withColumn("_next", F.lead("act").over(_run_window()))


def _counts(following: Column, at_end: Column) -> Column:
    """Whether an event makes later likes of its pair void; ``at_end`` for a served event that nothing follows."""
    return F.col("act").isin("logged", "like") | (
        (F.col("act") == "served") & F.coalesce(following != "dislike", at_end))


def outcomes(feedback: DataFrame, interactions: DataFrame) -> DataFrame:
    """event_id, ts, user_id, song_mid, action, act, outcome for every distinct event."""
    events = normalise(feedback)
    cols = ["event_id", "ts", "user_id", "song_mid", "action", "act"]
    valid = events.where("valid").select(cols)
    # a pair of the log counts as an event before all others, one row however often it was logged
    logged = (interactions.select("user_id", "song_mid").distinct()
              .join(valid.select("user_id", "song_mid").distinct(), ["user_id", "song_mid"], "left_semi")
              .withColumn("act", F.lit("logged")))
    cut, outside = runs_of_pairs(valid.unionByName(logged, allowMissingColumns=True))
    earlier = _run_window().rowsBetween(Window.unboundedPreceding, -1)
    known = (_with_next(cut).withColumn("_prior", F.bool_or(_counts(F.col("_next"), F.lit(True))).over(earlier))
             .where("act <> 'logged'").join(F.broadcast(outside), ["user_id", "song_mid", "_range"], "left"))
    prior = F.coalesce("_prior", F.lit(False)) | F.coalesce("_before", F.lit(False))
    retracted_next = F.coalesce(F.coalesce("_next", "_after") == "dislike", F.lit(False))
    decided = known.withColumn("outcome", (
        F.when(F.col("act") == "served", F.when(retracted_next, "retracted").otherwise("kept"))
        .when(F.col("act") == "like", F.when(prior, "ignored").otherwise("added"))
        .otherwise("blacklisted")))
    invalid = events.where(~F.col("valid")).withColumn("outcome", F.lit("invalid"))
    return decided.select(*cols, "outcome").unionByName(invalid.select(*cols, "outcome"))


def retracted(feedback: DataFrame) -> DataFrame:
    """Valid served events whose next event of the same member and song is a dislike."""
    pair = Window.partitionBy("user_id", "song_mid").orderBy(*_event_order())
    return (normalise(feedback).where("valid").withColumn("_next", F.lead("act").over(pair))
            .where((F.col("act") == "served") & (F.col("_next") == "dislike")).drop("_next"))


def number_new_rows(rows: DataFrame, start_after: int, order) -> DataFrame:
    """``rows`` with ``seq`` = start_after + 1, + 2, ... in ``order`` (distributed numbering)."""
    return (global_rank(rows, order, "_n")
            .withColumn("seq", F.col("_n") + F.lit(start_after)).drop("_n"))


def enrich(pairs: DataFrame, users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Log columns for (user_id, song_mid, ...) rows: user_name from users, the song's
    attributes from its first log row (null when it has none), counts_level 1."""
    return with_attributes(pairs, users, first_song_attributes(interactions))


def with_attributes(pairs: DataFrame, users: DataFrame, attrs: DataFrame) -> DataFrame:
    """``enrich`` with the songs' attributes at hand: one row for each song_mid."""
    names = users.select("user_id", "user_name").dropDuplicates(["user_id"])
    return (pairs.join(names, "user_id", "left").join(attrs, "song_mid", "left")
            .withColumn("counts_level", F.lit(1)))


def log_rows(numbered: DataFrame) -> DataFrame:
    """The fifteen log columns of enriched, numbered rows."""
    return numbered.select([F.col(f.name).cast(f.dataType) for f in INTERACTIONS.fields])


def extend_blacklists(users: DataFrame, dislikes: DataFrame) -> DataFrame:
    """users with each member's disliked songs appended in (ts, event_id) order."""
    added = (dislikes.groupBy("user_id")
             .agg(F.array_sort(F.collect_list(F.struct("ts", "event_id", "song_mid"))).alias("_d"))
             .select("user_id", F.array_join(F.transform("_d", lambda s: s["song_mid"]), ",")
                     .alias("_add")))
    old = F.col("blacklist")
    new = (F.when(F.col("_add").isNull(), old)
           .when(old.isNull() | (old == ""), F.col("_add"))
           .otherwise(F.concat(old, F.lit(","), F.col("_add"))))
    return users.join(added, "user_id", "left").select("user_id", "user_name", new.alias("blacklist"))
