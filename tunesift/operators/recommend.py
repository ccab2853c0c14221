"""One song per search or confession request, for guests and members.

Candidates are the catalog songs the request's keywords match (the whole catalog when it
has none), minus the member's blacklist. Order: match_count descending; for members the
model knows, score descending with nulls last; then total_plays descending with nulls
last; then song_ord. A new member without keywords also skips songs already in their log.

Work is shared across requests: each distinct (member, keyword list) is answered once, and each
list's songs are ranked once for all members. A member with b blocked songs
needs at most the first b + 1 songs of a ranking; a few places serve nearly everyone, and only members
still without a song go deeper. For known members, the songs tied at the best count are
scored. Requests without keywords depend on the user only, so
they are answered once per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunesift.functions.matching import clean_keywords
from tunesift.operators.catalog import first_per_key, plays_order
from tunesift.operators.factors import score, top_items, valid_rows
from tunesift.operators.list_ranking import ListRanking
from tunesift.operators.matching import distinct_lists
from tunesift.operators.ranking import first_free, global_rank

#: Places of a ranking that are looked at before members with long blacklists go deeper.
PLACES = 8
#: Members up to this number are sent to all tasks that read the log.
SENT_MEMBERS = 1 << 19


def parse_blacklist(users: DataFrame) -> DataFrame:
    """(user_id, song_mid) per distinct non-empty comma-separated piece, untrimmed."""
    pieces = F.array_distinct(F.filter(F.split(F.col("blacklist"), ",", -1), lambda p: p != ""))
    return (users.where(F.col("blacklist").isNotNull() & F.col("user_id").isNotNull())
            .select("user_id", F.explode(pieces).alias("song_mid")))


def known_users(user_factors: DataFrame) -> DataFrame:
    """Users with a valid factor row: user_id, factors, bias."""
    return valid_rows(user_factors).select("user_id", "factors", "bias")


def flag_known_users(users: DataFrame, user_factors: DataFrame) -> DataFrame:
    known = known_users(user_factors).select("user_id", F.lit(True).alias("known"))
    return (users.select("user_id").join(known, "user_id", "left")
            .select("user_id", F.coalesce("known", F.lit(False)).alias("known")))


def seen_pairs(interactions: DataFrame) -> DataFrame:
    """Distinct (user_id, song_mid) of the log, nulls left out."""
    return (interactions.where(F.col("user_id").isNotNull() & F.col("song_mid").isNotNull())
            .select("user_id", "song_mid").distinct())


def member_default_picks(members: DataFrame, catalog: DataFrame, blacklist: DataFrame,
                         item_factors: DataFrame) -> DataFrame:
    """For known members (user_id, factors, bias): the best scored catalog song not
    blacklisted; songs without factors come after every scored song, by plays."""
    blocked = blacklist.groupBy("user_id").agg(F.count(F.lit(1)).alias("_b"))
    users = (members.join(blocked, "user_id", "left")
             .withColumn("k", F.coalesce("_b", F.lit(0)) + 1).drop("_b"))
    items = (valid_rows(item_factors).join(catalog.select("song_mid", "total_plays", "song_ord"),
                                           "song_mid"))
    best = top_items(users, items, ["total_plays", "song_ord"], [False, True]).checkpoint(eager=True)
    free = best.join(blacklist, ["user_id", "song_mid"], "left_anti")
    picked = first_per_key(free, ["user_id"], [F.col("rank").asc()]).select(
        "user_id", "song_mid", "score")
    rest = members.select("user_id").join(picked, "user_id", "left_anti")
    unscored = catalog.join(items.select("song_mid"), "song_mid", "left_anti")
    ranked = global_rank(unscored.select("song_mid", "total_plays", "song_ord"), plays_order())
    fallback = (first_free(rest, blacklist, ranked).join(ranked, "pos", "left")
                .select("user_id", "song_mid", F.lit(None).cast("double").alias("score")))
    return picked.unionByName(fallback)


def cold_start_picks(members: DataFrame, catalog: DataFrame, blacklist: DataFrame,
                     seen: DataFrame) -> DataFrame:
    """For members unknown to the model: the most played song neither heard nor blocked."""
    ranked = global_rank(catalog.select("song_mid", "total_plays", "song_ord"), plays_order())
    excluded = seen.unionByName(blacklist)
    return (first_free(members.select("user_id"), excluded, ranked)
            .join(ranked, "pos", "left").select("user_id", "song_mid", "total_plays"))


def _most_matched(wanted: DataFrame, ranking: ListRanking, blacklist: DataFrame, places: int) -> DataFrame:
    """The allowed song with the most matches, then plays, of each (user_id, list_id, known) row.

    The first ``places`` of every ranking serve nearly all members. Only those who have blocked all of them
    go deeper, and only into the rankings they ask for.
    """
    blocked = blacklist.groupBy("user_id").agg(F.count(F.lit(1)).alias("_b"))
    asking = (wanted.join(blocked, "user_id", "left")
              .withColumn("_b", F.coalesce("_b", F.lit(0))).checkpoint(eager=True))
    served, depth, found = 0, places, None
    while True:
        depths = asking.groupBy("list_id").agg(F.least(F.max("_b") + 1, F.lit(depth)).alias("depth"))
        free = (asking.join(ranking.first(depths), "list_id")
                .where((F.col("place") > served) & (F.col("place") <= F.col("_b") + 1))
                .join(blacklist, ["user_id", "song_mid"], "left_anti"))
        picked = (first_per_key(free, ["user_id", "list_id"], [F.col("place").asc()])
                  .select("user_id", "list_id", "known", "song_mid", "match_count").checkpoint(eager=True))
        found = picked if found is None else found.unionByName(picked)
        asking = (asking.where(F.col("_b") >= depth).join(picked, ["user_id", "list_id"], "left_anti")
                  .checkpoint(eager=True))
        if asking.isEmpty():
            return found
        served, depth = depth, depth * 8


def _tied(top: DataFrame, songs: DataFrame, blacklist: DataFrame) -> DataFrame:
    """The allowed ``songs`` with the match_count of each (user_id, list_id, match_count) row of ``top``.

    All other columns of both stay. Members bring their blocked songs along: the pairs, which grow with members times
    ties, need no further join.
    """
    blocked = blacklist.groupBy("user_id").agg(F.collect_set("song_mid").alias("_blocked"))
    return (top.join(blocked, "user_id", "left").join(songs, ["list_id", "match_count"])
            .where(~F.coalesce(F.array_contains("_blocked", F.col("song_mid")), F.lit(False))).drop("_blocked"))


def _scored_ties(top: DataFrame, ranking: ListRanking, blacklist: DataFrame, user_factors: DataFrame,
                 item_factors: DataFrame) -> DataFrame:
    """``_tied`` songs with their ``score``, null when either side is not valid."""
    songs = ranking.with_count(top.select("list_id", "match_count").distinct())
    items = valid_rows(item_factors).select("song_mid", F.col("factors").alias("_if"), F.col("bias").alias("_ib"))
    users = known_users(user_factors).select("user_id", F.col("factors").alias("_uf"), F.col("bias").alias("_ub"))
    return (_tied(top.join(users, "user_id", "left"), songs.join(items, "song_mid", "left"), blacklist)
            .withColumn("score", score(F.col("_uf"), F.col("_ub"), F.col("_if"), F.col("_ib")))
            .drop("_uf", "_ub", "_if", "_ib"))


def _highest(wanted: DataFrame, ranking: ListRanking, blacklist: DataFrame, places: int) -> DataFrame:
    """(user_id, list_id, match_count): the highest count that is left to each member."""
    return (_most_matched(wanted, ranking, blacklist, places).where(F.col("user_id").isNotNull())
            .select("user_id", "list_id", "match_count"))


def tied_candidates(wanted: DataFrame, lists: DataFrame, catalog: DataFrame, blacklist: DataFrame,
                    places: int = PLACES) -> DataFrame:
    """(user_id, list_id, song_mid, match_count) of the allowed songs tied at a member's highest count.

    ``wanted`` is as for ``best_matches``. Only the ties are listed, never all matches of a list.
    """
    ranking = ListRanking(lists, catalog)
    top = _highest(wanted, ranking, blacklist, places)
    songs = ranking.with_count(top.select("list_id", "match_count").distinct())
    return _tied(top, songs, blacklist).select("user_id", "list_id", "song_mid", "match_count")


def scored_candidates(wanted: DataFrame, lists: DataFrame, catalog: DataFrame, blacklist: DataFrame,
                      user_factors: DataFrame, item_factors: DataFrame, places: int = PLACES) -> DataFrame:
    """``tied_candidates`` with their ``score``."""
    ranking = ListRanking(lists, catalog)
    return _scored_ties(_highest(wanted, ranking, blacklist, places), ranking, blacklist, user_factors, item_factors).select(
        "user_id", "list_id", "song_mid", "match_count", "score")


def best_matches(wanted: DataFrame, lists: DataFrame, catalog: DataFrame, blacklist: DataFrame,
                 user_factors: DataFrame, item_factors: DataFrame, places: int = PLACES) -> DataFrame:
    """The best match of each (user_id, list_id, known) row that has one.

    ``wanted`` holds distinct rows, user_id null for guests. Returns user_id, list_id, song_mid,
    match_count and score (null unless known). ``places`` is how deep rankings are kept at first.
    """
    ranking = ListRanking(lists, catalog)
    best = _most_matched(wanted, ranking, blacklist, places)
    by_plays = best.where(~F.coalesce("known", F.lit(False))).select(
        "user_id", "list_id", "song_mid", "match_count", F.lit(None).cast("double").alias("score"))

    # A known member's songs tied at the best count: the model decides among them.
    tied = _scored_ties(best.where("known").select("user_id", "list_id", "match_count"), ranking, blacklist,
                        user_factors, item_factors)
    by_score = first_per_key(tied, ["user_id", "list_id"],
                             [F.col("score").desc_nulls_last()] + plays_order())
    return by_plays.unionByName(by_score.select(by_plays.columns))


def recommend(requests: DataFrame, catalog: DataFrame, users: DataFrame, interactions: DataFrame,
              user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """request_id, user_id, known, song_mid, song, singer, match_count, score for each request row.

    ``requests`` holds request_id, user_id (null for a guest) and keywords of search and
    confession requests, one row per request.
    """
    blacklist = parse_blacklist(users)
    known = known_users(user_factors)
    reqs = (requests.select("request_id", "user_id", clean_keywords(F.col("keywords")).alias("kw"))
            .join(known.select("user_id", F.lit(True).alias("known")), "user_id", "left")
            .withColumn("known", F.when(F.col("user_id").isNull(), F.lit(None))
                        .otherwise(F.coalesce("known", F.lit(False)))))
    with_kw = reqs.where(F.size("kw") > 0)
    no_kw = reqs.where(F.size("kw") == 0)

    lists = distinct_lists(with_kw.select(F.col("kw").alias("keywords")))
    with_kw = with_kw.join(lists, with_kw["kw"] == lists["keywords"]).drop("keywords")
    best = best_matches(with_kw.select("user_id", "list_id", "known").distinct(), lists, catalog,
                        blacklist, user_factors, item_factors)
    matched = (with_kw.alias("q").join(best.alias("p"), (F.col("q.list_id") == F.col("p.list_id"))
                                       & F.col("q.user_id").eqNullSafe(F.col("p.user_id")))
               .select("q.request_id", "p.song_mid", "p.match_count", "p.score"))

    top = catalog.orderBy(*plays_order()).select("song_mid").limit(1).collect()
    top_mid = top[0]["song_mid"] if top else None
    guest_default = (no_kw.where(F.col("user_id").isNull())
                     .select("request_id", F.lit(top_mid).cast("string").alias("song_mid"),
                             F.lit(0).cast("long").alias("match_count"),
                             F.lit(None).cast("double").alias("score")))

    known_ids = no_kw.where(F.col("known") == F.lit(True)).select("user_id").distinct()
    member_default = member_default_picks(known.join(known_ids, "user_id", "left_semi"),
                                          catalog, blacklist, item_factors)
    known_default = (no_kw.where(F.col("known") == F.lit(True)).join(member_default, "user_id")
                     .select("request_id", "song_mid",
                             F.when(F.col("song_mid").isNotNull(), F.lit(0)).cast("long")
                             .alias("match_count"), "score"))

    new_ids = no_kw.where(F.col("known") == F.lit(False)).select("user_id").distinct().checkpoint(eager=True)
    few = new_ids.count() <= SENT_MEMBERS  # the rest of the log then stays where it is
    theirs = interactions.join(F.broadcast(new_ids) if few else new_ids, "user_id", "left_semi")
    cold = cold_start_picks(new_ids, catalog, blacklist, seen_pairs(theirs))
    new_default = (no_kw.where(F.col("known") == F.lit(False)).join(cold, "user_id")
                   .select("request_id", "song_mid",
                           F.when(F.col("song_mid").isNotNull(), F.lit(0)).cast("long")
                           .alias("match_count"), F.lit(None).cast("double").alias("score")))

    picks = (matched.unionByName(guest_default).unionByName(known_default)
             .unionByName(new_default)
             .where(F.col("song_mid").isNotNull()))
    names = catalog.select("song_mid", "song", "singer")
    return (reqs.select("request_id", "user_id", "known")
            .join(picks, "request_id", "left")
            .join(names, "song_mid", "left")
            .select("request_id", "user_id", "known", "song_mid", "song", "singer",
                    "match_count", "score"))
