"""Retrieval and personalisation jobs: matches, blacklists, model scores, picks, answers."""

from __future__ import annotations

import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunesift.functions.matching import clean_keywords
from tunesift.functions.tags import tag_pieces
from tunesift.operators import recommend as rec
from tunesift.operators.catalog import catalog as catalog_of
from tunesift.operators.factors import top_items, valid_rows
from tunesift.operators.list_ranking import ListRanking
from tunesift.operators.matching import distinct_lists, keyword_songs, songs_matching
from tunesift.operators.matching import tag_match_counts as count_tags
from tunesift.plans.text import TextContext
from tunesift.sources.tables import Tables

ANSWERING = ["search", "confide"]

# Example keyword lists for the tag jobs that take a list as a parameter.
EXAMPLE_FILTER_KEYWORDS = ["摇滚", "ROCK", "old"]
EXAMPLE_COUNT_KEYWORDS = ["摇滚", "rock", "民谣", "live"]


class ServiceContext:
    """The tables of one folder plus the materialised keyword table of its requests."""

    def __init__(self, spark: SparkSession, base: str, requests: DataFrame | None = None):
        self.spark = spark
        self.tables = Tables(spark, base)
        self.text = TextContext(spark, base, requests=requests)
        self.catalog = catalog_of(self.tables.songs)
        self._keywords = None

    def for_requests(self, requests: DataFrame) -> ServiceContext:
        """The same tables, tokenizer and term weights for other requests."""
        other = copy.copy(self)
        other.text, other._keywords = self.text.for_requests(requests), None
        return other

    @property
    def keywords(self) -> DataFrame:
        """request_id, user_id, ts, intent, keywords; computed once and checkpointed."""
        if self._keywords is None:
            self._keywords = self.text.keywords().checkpoint(eager=True)
        return self._keywords

    def answering(self) -> DataFrame:
        return self.keywords.where(F.col("intent").isin(ANSWERING))

    def recommend(self, requests: DataFrame) -> DataFrame:
        t = self.tables
        return rec.recommend(requests, self.catalog, t.users, t.interactions, t.user_factors,
                             t.item_factors)

    def with_keywords(self) -> DataFrame:
        """Answering requests with a non-empty cleaned keyword list."""
        return (self.answering().withColumn("keywords", clean_keywords(F.col("keywords")))
                .where(F.size("keywords") > 0))

    def matches(self) -> DataFrame:
        """(request_id, user_id, song_mid, match_count) per match."""
        reqs, ranking = self._ranked(self.with_keywords())
        return ranking.matches(reqs)

    def member_matches(self, excluded: DataFrame) -> DataFrame:
        """The matches of members' requests without the songs ``excluded`` (user_id, song_mid) for the member."""
        reqs, ranking = self._ranked(self.with_keywords().where(F.col("user_id").isNotNull()))
        return ranking.matches(reqs, excluded)

    def _ranked(self, reqs: DataFrame) -> tuple[DataFrame, ListRanking]:
        """(request_id, user_id, list_id) of ``reqs``, and the ranking for their lists."""
        lists = distinct_lists(reqs)
        return (reqs.select("request_id", "user_id", "keywords").join(lists, "keywords").drop("keywords"),
                ListRanking(lists, self.catalog))

    def matched_requests(self) -> DataFrame:
        """request_id of the requests with a match: one of their keywords occurs in some song."""
        words = self.with_keywords().select("request_id", F.explode("keywords").alias("keyword"))
        found = keyword_songs(words.select("keyword").distinct(), self.catalog).select("keyword").distinct()
        return words.join(found, "keyword", "left_semi").select("request_id").distinct()

    def known_requests(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Requests of known members with list_id and keywords, the lists, and each (user_id, list_id) once."""
        known = rec.known_users(self.tables.user_factors).select("user_id")
        reqs = self.with_keywords().join(known, "user_id", "left_semi")
        lists = distinct_lists(reqs)
        reqs = reqs.select("request_id", "user_id", "keywords").join(lists, "keywords")
        return reqs, lists, reqs.select("user_id", "list_id", F.lit(True).alias("known")).distinct()

    def known_best(self) -> tuple[DataFrame, DataFrame]:
        """Requests of known members with their list_id and keywords, and the best match of each
        (user_id, list_id)."""
        t = self.tables
        reqs, lists, wanted = self.known_requests()
        return reqs, rec.best_matches(wanted, lists, self.catalog, rec.parse_blacklist(t.users),
                                      t.user_factors, t.item_factors)


def recommend_guest(spark: SparkSession, base: str) -> DataFrame:
    """One song per guest search or confession."""
    ctx = ServiceContext(spark, base)
    reqs = ctx.answering().where(F.col("user_id").isNull())
    return ctx.recommend(reqs).select("request_id", "song_mid", "song", "singer", "match_count")


def recommend_member(spark: SparkSession, base: str) -> DataFrame:
    """One song per member search or confession."""
    ctx = ServiceContext(spark, base)
    reqs = ctx.answering().where(F.col("user_id").isNotNull())
    return ctx.recommend(reqs).select("request_id", "user_id", "known", "song_mid", "song",
                                      "singer", "match_count", "score")


def answers(ctx: ServiceContext) -> DataFrame:
    """Every request with its intent, keywords and song (only searches and confessions)."""
    picks = ctx.recommend(ctx.answering())
    return (ctx.keywords.join(picks.select("request_id", "song_mid", "song", "singer"),
                              "request_id", "left")
            .select("request_id", "user_id", "intent", "keywords", "song_mid", "song", "singer"))


def match_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every (request, matching song) pair with its match count."""
    return ServiceContext(spark, base).matches().select("request_id", "song_mid", "match_count")


def keep_best_matches(spark: SparkSession, base: str) -> DataFrame:
    """Matches tied at each request's highest match count."""
    ctx = ServiceContext(spark, base)
    reqs = ctx.with_keywords()
    lists = distinct_lists(reqs)
    ranking = ListRanking(lists, ctx.catalog)
    highest = ranking.first(lists.select("list_id", F.lit(1).alias("depth")))
    best = ranking.with_count(highest.select("list_id", "match_count"))
    return (reqs.select("request_id", "keywords").join(lists, "keywords").join(best, "list_id")
            .select("request_id", "song_mid", "match_count"))


def parse_blacklist(spark: SparkSession, base: str) -> DataFrame:
    """One row per blocked (member, song)."""
    return rec.parse_blacklist(Tables(spark, base).users)


PARSE_BLACKLIST_SQL = """
SELECT DISTINCT user_id, piece AS song_mid
FROM (SELECT user_id, unnest(string_split(blacklist, ',')) AS piece FROM users
      WHERE blacklist IS NOT NULL AND user_id IS NOT NULL)
WHERE piece <> ''"""


def exclude_blacklisted(spark: SparkSession, base: str) -> DataFrame:
    """Member matches without blacklisted songs."""
    ctx = ServiceContext(spark, base)
    return ctx.member_matches(rec.parse_blacklist(ctx.tables.users))


def exclude_seen(spark: SparkSession, base: str) -> DataFrame:
    """Member matches without songs already in the member's log."""
    ctx = ServiceContext(spark, base)
    return ctx.member_matches(rec.seen_pairs(ctx.tables.interactions))


def flag_known_users(spark: SparkSession, base: str) -> DataFrame:
    """Members the factor model knows."""
    t = Tables(spark, base)
    return rec.flag_known_users(t.users, t.user_factors)


def _valid_sql(table: str) -> str:
    return (f"(len({table}.factors) = 10 AND list_count({table}.factors) = 10 "
            f"AND NOT list_bool_or(list_transform({table}.factors, lambda x: isnan(x))) "
            f"AND {table}.bias IS NOT NULL AND NOT isnan({table}.bias))")


FLAG_KNOWN_USERS_SQL = f"""
SELECT users.user_id, coalesce(bool_or({_valid_sql('user_factors')}), false) AS known
FROM users LEFT JOIN user_factors USING (user_id) GROUP BY users.user_id"""


def score_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Model score of each tied best match of known members."""
    ctx = ServiceContext(spark, base)
    t = ctx.tables
    reqs, lists, wanted = ctx.known_requests()
    ties = rec.scored_candidates(wanted, lists, ctx.catalog, rec.parse_blacklist(t.users),
                                 t.user_factors, t.item_factors)
    return (reqs.join(ties, ["user_id", "list_id"])
            .select("request_id", "song_mid", "match_count", "score"))


def pick_by_score(spark: SparkSession, base: str) -> DataFrame:
    """The tied best match the model ranks first, per known member's request."""
    reqs, best = ServiceContext(spark, base).known_best()
    return reqs.join(best, ["user_id", "list_id"]).select("request_id", "song_mid", "score")


def blocked_top_matches(spark: SparkSession, base: str) -> DataFrame:
    """The song of every (keyword list, known member) pair that was asked for, as a table that
    answers repeated requests without matching again."""
    reqs, best = ServiceContext(spark, base).known_best()
    lists = reqs.select("list_id", "keywords").dropDuplicates(["list_id"])
    return best.join(lists, "list_id").select("keywords", "user_id", "song_mid", "match_count", "score")


def rank_items_for_users(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Each known member's k highest-scoring items."""
    t = Tables(spark, base)
    users = rec.known_users(t.user_factors).withColumn("k", F.lit(k))
    items = valid_rows(t.item_factors).select("song_mid", "factors", "bias")
    return (top_items(users, items, ["song_mid"], [True])
            .select("user_id", F.col("rank").cast("int").alias("rank"), "song_mid", "score"))


def member_default_picks(spark: SparkSession, base: str) -> DataFrame:
    """Best scored song not blacklisted, for every known member of users."""
    t = Tables(spark, base)
    members = rec.known_users(t.user_factors).join(t.users.select("user_id"), "user_id", "left_semi")
    picks = rec.member_default_picks(members, catalog_of(t.songs), rec.parse_blacklist(t.users),
                                     t.item_factors)
    return members.select("user_id").join(picks, "user_id", "left").select(
        "user_id", "song_mid", "score")


def member_default_picks_for_requests(spark: SparkSession, base: str) -> DataFrame:
    """The song of known members who sent requests without keywords, with these requests' ids."""
    ctx = ServiceContext(spark, base)
    t = ctx.tables
    asked = (ctx.answering().where(F.size(clean_keywords(F.col("keywords"))) == 0)
             .where(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.array_sort(F.collect_set("request_id")).alias("request_ids")))
    members = rec.known_users(t.user_factors).join(asked, "user_id", "left_semi")
    picks = rec.member_default_picks(members, ctx.catalog, rec.parse_blacklist(t.users), t.item_factors)
    return (asked.join(members.select("user_id"), "user_id", "left_semi").join(picks, "user_id", "left")
            .select("user_id", "request_ids", "song_mid", "score"))


def cold_start_picks(spark: SparkSession, base: str) -> DataFrame:
    """Most played song neither heard nor blocked, for every member the model does not know."""
    t = Tables(spark, base)
    members = (t.users.select("user_id").where(F.col("user_id").isNotNull())
               .join(rec.known_users(t.user_factors), "user_id", "left_anti"))
    return rec.cold_start_picks(members, catalog_of(t.songs), rec.parse_blacklist(t.users),
                                rec.seen_pairs(t.interactions))


def unmatched_requests(spark: SparkSession, base: str) -> DataFrame:
    """Search and confession requests that got no song, with the reason."""
    ctx = ServiceContext(spark, base)
    got = answers(ctx).where(F.col("intent").isin(ANSWERING) & F.col("song_mid").isNull())
    matched = ctx.matched_requests().withColumn("_any", F.lit(True))
    return (got.join(matched, "request_id", "left")
            .select("request_id", "user_id", "intent",
                    F.when(F.size(clean_keywords(F.col("keywords"))) == 0, "exhausted")
                    .when(F.col("_any"), "blocked").otherwise("no_match").alias("reason")))


def blacklist_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many members block each song, and whether the catalog has it."""
    t = Tables(spark, base)
    ids = t.songs.select("song_mid").where(F.col("song_mid").isNotNull()).distinct()
    return (rec.parse_blacklist(t.users).groupBy("song_mid")
            .agg(F.countDistinct("user_id").alias("members"))
            .join(ids.withColumn("in_catalog", F.lit(True)), "song_mid", "left")
            .select("song_mid", "members", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))


BLACKLIST_COUNTS_SQL = f"""
WITH b AS ({PARSE_BLACKLIST_SQL})
SELECT song_mid, count(DISTINCT user_id) AS members,
       song_mid IN (SELECT song_mid FROM songs WHERE song_mid IS NOT NULL) AS in_catalog
FROM b GROUP BY song_mid"""


def filter_by_tags(spark: SparkSession, base: str, keywords: list[str] | None = None) -> DataFrame:
    """Catalog songs whose tags contain any keyword, ignoring case."""
    words = EXAMPLE_FILTER_KEYWORDS if keywords is None else keywords
    return songs_matching(catalog_of(Tables(spark, base).songs), words).select(
        "song_mid", "song_ord", "tags")


def tag_match_counts(spark: SparkSession, base: str, keywords: list[str] | None = None) -> DataFrame:
    """Occurrences of an ordered keyword list in every catalog song's tags."""
    words = EXAMPLE_COUNT_KEYWORDS if keywords is None else keywords
    return count_tags(catalog_of(Tables(spark, base).songs), words)


def tag_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """How many catalog songs carry each tag, across the varied delimiters."""
    cat = catalog_of(Tables(spark, base).songs)
    return (cat.select("song_mid", F.explode(tag_pieces(F.col("tags"))).alias("tag"))
            .groupBy("tag").agg(F.countDistinct("song_mid").alias("songs"),
                                F.count(F.lit(1)).alias("mentions")))


TAG_VOCABULARY_SQL = r"""
WITH catalog AS (SELECT * FROM songs WHERE song_mid IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY song_mid ORDER BY song_ord) = 1),
p AS (SELECT song_mid, unnest(regexp_split_to_array(tags, '[,，/|\s]')) AS tag
      FROM catalog WHERE tags IS NOT NULL)
SELECT tag, count(DISTINCT song_mid) AS songs, count(*) AS mentions FROM p
WHERE tag <> '' GROUP BY tag"""


def keyword_hit_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per intent, how often request keywords find any catalog song."""
    ctx = ServiceContext(spark, base)
    reqs = ctx.answering().withColumn("has", F.size(clean_keywords(F.col("keywords"))) > 0)
    hit = ctx.matched_requests().withColumn("hit", F.lit(True))
    return (reqs.join(hit, "request_id", "left").groupBy("intent")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("has"), 1)).alias("with_keywords"),
                 F.count(F.when(F.col("has") & F.col("hit"), 1)).alias("matched"))
            .withColumn("rate", F.when(F.col("with_keywords") > 0,
                                       F.col("matched") / F.col("with_keywords"))))
