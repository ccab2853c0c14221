"""Feedback and table-update jobs: outcomes of clicks, appended log rows, new blacklists,
new members and served songs, each written as a new table version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunesift.operators import feedback as fb
from tunesift.operators.catalog import catalog, first_per_key
from tunesift.operators.charts import chart_page
from tunesift.operators.ranking import global_rank, max_before
from tunesift.plans.charts import CHART_PAGE_SQL, FIRST_SONG_ATTRIBUTES_SQL
from tunesift.plans.recommend import ServiceContext, answers
from tunesift.schemas import INTERACTIONS, USERS
from tunesift.session import new_run_dir
from tunesift.sources.snapshot import VersionedTable, max_or, write_snapshot as snapshot
from tunesift.sources.tables import Tables, table_path



def event_order():
    """Order of click events: when they happened, then arrival id."""
    return [F.col("ts").asc(), F.col("event_id").asc()]


def dedupe_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Each click event once."""
    return fb.dedupe_events(Tables(spark, base).feedback)


DEDUPE_FEEDBACK_SQL = "SELECT DISTINCT event_id, ts, user_id, song_mid, action FROM feedback"

_EVENTS_CTE = """e AS (SELECT DISTINCT event_id, ts, user_id, song_mid, action,
                      lower(trim(action)) AS act FROM feedback),
v AS (SELECT * FROM e WHERE act IN ('served', 'like', 'dislike') AND song_mid IS NOT NULL
      AND user_id IS NOT NULL)"""


def already_liked(spark: SparkSession, base: str) -> DataFrame:
    """Likes of songs the member already has in the log."""
    t = Tables(spark, base)
    likes = fb.normalise(t.feedback).where(F.col("valid") & (F.col("act") == "like"))
    logged = t.interactions.select("user_id", "song_mid")
    return likes.join(logged, ["user_id", "song_mid"], "left_semi").select(
        "event_id", "user_id", "song_mid")


ALREADY_LIKED_SQL = f"""
WITH {_EVENTS_CTE}
SELECT event_id, user_id, song_mid FROM v
WHERE act = 'like' AND EXISTS (SELECT 1 FROM interactions i
                               WHERE i.user_id = v.user_id AND i.song_mid = v.song_mid)"""


def enrich_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Full log rows for the (user, song) pairs of served and like clicks."""
    t = Tables(spark, base)
    pairs = (fb.normalise(t.feedback).where(F.col("valid") & F.col("act").isin("served", "like"))
             .select("user_id", "song_mid").distinct())
    return fb.enrich(pairs, t.users, t.interactions).select(
        "user_id", "song_mid", "user_name", "song_id", "song", "singer", "singer_id", "album",
        "release_year", "comment_count", "comment_level", "genre", "song_language",
        F.col("counts_level").cast("int"))


ENRICH_INTERACTIONS_SQL = f"""
WITH {_EVENTS_CTE},
p AS (SELECT DISTINCT user_id, song_mid FROM v WHERE act IN ('served', 'like')),
a AS ({FIRST_SONG_ATTRIBUTES_SQL})
SELECT user_id, song_mid, user_name, song_id, song, singer, singer_id, album, release_year,
       comment_count, comment_level, genre, song_language, 1 AS counts_level
FROM p LEFT JOIN users USING (user_id) LEFT JOIN a USING (song_mid)"""


def retract_served(spark: SparkSession, base: str) -> DataFrame:
    """Served events answered by a dislike."""
    return fb.retracted(Tables(spark, base).feedback).select("event_id", "user_id", "song_mid", "ts")


RETRACT_SERVED_SQL = f"""
WITH {_EVENTS_CTE},
w AS (SELECT *, lead(act) OVER (PARTITION BY user_id, song_mid ORDER BY ts, event_id) AS nxt FROM v)
SELECT event_id, user_id, song_mid, ts FROM w WHERE act = 'served' AND nxt = 'dislike'"""


def _outcome_rows(t: Tables, feedback: DataFrame):
    out = fb.outcomes(feedback, t.interactions).checkpoint(eager=True)
    appended = out.where(F.col("outcome").isin("kept", "added"))
    numbered = fb.number_new_rows(appended.select("event_id", "ts", "user_id", "song_mid"),
                                  max_or(t.interactions, "seq"), event_order())
    return out, numbered


def fold_feedback(spark: SparkSession, base: str, feedback: DataFrame, out_dir: str):
    """Outcomes of ``feedback`` over the base log and users of ``base``; the log (base rows
    plus appended rows), the users and the outcomes are written as versions under
    ``out_dir``. Returns (outcomes, log table, users table)."""
    t = Tables(spark, base)
    out, numbered = _outcome_rows(t, feedback)
    rows = fb.log_rows(fb.enrich(numbered, t.users, t.interactions))
    log = VersionedTable(spark, f"{out_dir}/interactions", INTERACTIONS)
    log.start_from([table_path(base, "interactions")])
    log.append(rows)
    dislikes = out.where(F.col("outcome") == "blacklisted")
    users = VersionedTable(spark, f"{out_dir}/users", USERS)
    users.write(fb.extend_blacklists(t.users, dislikes))
    result = (out.join(numbered.select("event_id", F.col("seq").alias("new_seq")), "event_id", "left")
              .select("event_id", "user_id", "song_mid", F.col("act").alias("action"), "outcome",
                      "new_seq"))
    outcomes = VersionedTable(spark, f"{out_dir}/outcomes")
    outcomes.write(result)
    return outcomes.read(), log, users


def apply_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every click event; the log and users are written as new versions."""
    result, _, _ = fold_feedback(spark, base, Tables(spark, base).feedback,
                                 new_run_dir(spark, "apply_feedback"))
    return result


APPLY_FEEDBACK_SQL = f"""
WITH {_EVENTS_CTE},
logged AS (SELECT DISTINCT user_id, song_mid, true AS is_logged FROM interactions
           WHERE user_id IS NOT NULL AND song_mid IS NOT NULL),
w AS (SELECT v.*, lead(act) OVER (PARTITION BY user_id, song_mid ORDER BY ts, event_id) AS nxt,
             coalesce(is_logged, false) AS is_logged
      FROM v LEFT JOIN logged USING (user_id, song_mid)),
k AS (SELECT *, CASE WHEN act = 'like' OR (act = 'served' AND coalesce(nxt <> 'dislike', true))
                     THEN 1 ELSE 0 END AS c FROM w),
o AS (SELECT *, coalesce(sum(c) OVER (PARTITION BY user_id, song_mid ORDER BY ts, event_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior FROM k),
d AS (SELECT event_id, ts, user_id, song_mid, act,
             CASE WHEN act = 'served' THEN CASE WHEN nxt = 'dislike' THEN 'retracted' ELSE 'kept' END
                  WHEN act = 'like' THEN CASE WHEN NOT is_logged AND prior = 0 THEN 'added'
                                              ELSE 'ignored' END
                  ELSE 'blacklisted' END AS outcome FROM o
      UNION ALL
      SELECT event_id, ts, user_id, song_mid, act, 'invalid' FROM e
      WHERE NOT (act IN ('served', 'like', 'dislike') AND song_mid IS NOT NULL
                 AND user_id IS NOT NULL)),
s AS (SELECT event_id, (SELECT coalesce(max(seq), 0) FROM interactions)
             + row_number() OVER (ORDER BY ts, event_id) AS new_seq
      FROM d WHERE outcome IN ('kept', 'added'))
SELECT event_id, user_id, song_mid, act AS action, outcome, new_seq FROM d LEFT JOIN s USING (event_id)"""


def apply_likes(spark: SparkSession, base: str) -> DataFrame:
    """Likes appended to the log only where the member lacks the song; written as a version."""
    t = Tables(spark, base)
    likes = fb.normalise(t.feedback).where(F.col("valid") & (F.col("act") == "like"))
    first = first_per_key(likes, ["user_id", "song_mid"], event_order())
    logged = t.interactions.select("user_id", "song_mid")
    counted = first.join(logged, ["user_id", "song_mid"], "left_anti")
    numbered = fb.number_new_rows(counted.select("event_id", "ts", "user_id", "song_mid"),
                                  max_or(t.interactions, "seq"), event_order())
    rows = fb.enrich(numbered, t.users, t.interactions)
    out_dir = new_run_dir(spark, "apply_likes")
    log = VersionedTable(spark, f"{out_dir}/interactions", INTERACTIONS)
    log.start_from([table_path(base, "interactions")])
    log.append(fb.log_rows(rows))
    return rows.select("seq", "event_id", "user_id", "song_mid", "user_name", "song",
                       F.col("counts_level").cast("int"))


APPLY_LIKES_SQL = f"""
WITH {_EVENTS_CTE},
l AS (SELECT * FROM v WHERE act = 'like' AND NOT EXISTS (
          SELECT 1 FROM interactions i WHERE i.user_id = v.user_id AND i.song_mid = v.song_mid)
      QUALIFY row_number() OVER (PARTITION BY user_id, song_mid ORDER BY ts, event_id) = 1),
a AS ({FIRST_SONG_ATTRIBUTES_SQL})
SELECT (SELECT coalesce(max(seq), 0) FROM interactions) + row_number() OVER (ORDER BY ts, event_id) AS seq,
       event_id, user_id, song_mid, user_name, song, 1 AS counts_level
FROM l LEFT JOIN users USING (user_id) LEFT JOIN a USING (song_mid)"""


def add_to_blacklist(spark: SparkSession, base: str) -> DataFrame:
    """Members' blacklists extended with their dislikes, oldest first; written as a version."""
    t = Tables(spark, base)
    dislikes = fb.normalise(t.feedback).where(F.col("valid") & (F.col("act") == "dislike"))
    return snapshot(spark, fb.extend_blacklists(t.users, dislikes),
                    f"{new_run_dir(spark, 'add_to_blacklist')}/users")


ADD_TO_BLACKLIST_SQL = f"""
WITH {_EVENTS_CTE},
d AS (SELECT user_id, string_agg(song_mid, ',' ORDER BY ts, event_id) AS added FROM v
      WHERE act = 'dislike' GROUP BY user_id)
SELECT u.user_id, u.user_name,
       CASE WHEN added IS NULL THEN blacklist
            WHEN blacklist IS NULL OR blacklist = '' THEN added
            ELSE blacklist || ',' || added END AS blacklist
FROM users u LEFT JOIN d USING (user_id)"""


def daily_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The day's feedback applied, then the chart page rebuilt from the updated log."""
    out_dir = new_run_dir(spark, "daily_refresh")
    _, log, _ = fold_feedback(spark, base, Tables(spark, base).feedback, out_dir)
    songs = Tables(spark, base).songs
    charts = VersionedTable(spark, f"{out_dir}/charts")
    charts.write(chart_page(catalog(songs), songs, log.read()))
    return charts.read()


# In the chart page, the log's rows and those of the folded clicks count alike.
DAILY_REFRESH_SQL = CHART_PAGE_SQL.replace("FROM interactions", f"""FROM (
    SELECT song_mid FROM interactions UNION ALL
    SELECT song_mid FROM ({APPLY_FEEDBACK_SQL}) WHERE new_seq IS NOT NULL)""")


def late_feedback(spark: SparkSession, base: str, min_seconds: int = 3600) -> DataFrame:
    """Events that arrived after events that happened later, at least ``min_seconds`` late."""
    events = fb.dedupe_events(Tables(spark, base).feedback)
    marked = max_before(events, [F.col("event_id").asc()], "ts", "_latest")
    lateness = F.floor((F.unix_micros("_latest") - F.unix_micros("ts")) / F.lit(1_000_000))
    return (marked.withColumn("lateness_s", lateness.cast("long"))
            .where(F.col("lateness_s") >= min_seconds)
            .select("event_id", "ts", "user_id", "action", "lateness_s"))


LATE_FEEDBACK_SQL = """
WITH e AS (SELECT DISTINCT event_id, ts, user_id, song_mid, action FROM feedback),
m AS (SELECT *, max(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS latest FROM e)
SELECT event_id, ts, user_id, action,
       CAST(floor((epoch_us(latest) - epoch_us(ts)) / 1000000) AS BIGINT) AS lateness_s
FROM m WHERE latest > ts AND (epoch_us(latest) - epoch_us(ts)) / 1000000 >= 3600"""


def song_feedback_stats(spark: SparkSession, base: str) -> DataFrame:
    """Served, liked and disliked counts per song, with the dislike rate."""
    ev = fb.normalise(Tables(spark, base).feedback).where(
        F.col("song_mid").isNotNull() & F.col("act").isin(fb.ACTIONS))
    stats = ev.groupBy("song_mid").agg(
        F.count(F.when(F.col("act") == "served", 1)).alias("served"),
        F.count(F.when(F.col("act") == "like", 1)).alias("likes"),
        F.count(F.when(F.col("act") == "dislike", 1)).alias("dislikes"))
    return stats.withColumn("dislike_rate", F.when(F.col("served") > 0,
                                                   F.col("dislikes") / F.col("served")))


SONG_FEEDBACK_STATS_SQL = """
WITH e AS (SELECT DISTINCT event_id, song_mid, lower(trim(action)) AS act FROM feedback
           WHERE song_mid IS NOT NULL)
SELECT song_mid, count(*) FILTER (WHERE act = 'served') AS served,
       count(*) FILTER (WHERE act = 'like') AS likes,
       count(*) FILTER (WHERE act = 'dislike') AS dislikes,
       CASE WHEN count(*) FILTER (WHERE act = 'served') > 0
            THEN count(*) FILTER (WHERE act = 'dislike') / count(*) FILTER (WHERE act = 'served')
       END AS dislike_rate
FROM e WHERE act IN ('served', 'like', 'dislike') GROUP BY song_mid"""


def register_users(spark: SparkSession, base: str) -> DataFrame:
    """Sign-ups registered with consecutive ids after the current maximum; users rewritten."""
    t = Tables(spark, base)
    valid = t.signups.where(F.col("user_name").isNotNull() & (F.col("user_name") != ""))
    start = max_or(t.users, "user_id", 0)
    ranked = global_rank(valid, [F.col("ts").asc(), F.col("signup_id").asc()], "_n")
    new = ranked.select("signup_id", (F.col("_n") + F.lit(start)).alias("user_id"), "user_name")
    table = VersionedTable(spark, f"{new_run_dir(spark, 'register_users')}/users", USERS)
    table.write(t.users.unionByName(new.select("user_id", "user_name",
                                               F.lit(None).cast("string").alias("blacklist"))))
    return new


REGISTER_USERS_SQL = """
SELECT signup_id, (SELECT coalesce(max(user_id), 0) FROM users)
       + row_number() OVER (ORDER BY ts, signup_id) AS user_id, user_name
FROM signups WHERE user_name IS NOT NULL AND user_name <> ''"""


def write_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The users table written as a new version and read back."""
    users = Tables(spark, base).users
    return snapshot(spark, users, f"{new_run_dir(spark, 'write_snapshot')}/users")


WRITE_SNAPSHOT_SQL = "SELECT user_id, user_name, blacklist FROM users"


def served_rows(ctx: ServiceContext, answered: DataFrame) -> DataFrame:
    """One new log row per song served to a member, numbered by request ts then request_id."""
    t = ctx.tables
    served = (answered.where(F.col("user_id").isNotNull() & F.col("song_mid").isNotNull())
              .join(ctx.keywords.select("request_id", "ts"), "request_id")
              .select("request_id", "ts", "user_id", "song_mid"))
    numbered = fb.number_new_rows(served, max_or(t.interactions, "seq"),
                                  [F.col("ts").asc(), F.col("request_id").asc()])
    return fb.enrich(numbered, t.users, t.interactions)


def answer_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every request routed and answered; served songs appended to the log; answers written."""
    ctx = ServiceContext(spark, base)
    out_dir = new_run_dir(spark, "answer_requests")
    answered = VersionedTable(spark, f"{out_dir}/answers")
    answered.write(answers(ctx))
    result = answered.read()
    log = VersionedTable(spark, f"{out_dir}/interactions", INTERACTIONS)
    log.start_from([table_path(base, "interactions")])
    log.append(fb.log_rows(served_rows(ctx, result)))
    return result


def log_served(spark: SparkSession, base: str) -> DataFrame:
    """Log rows appended for every song served to a member."""
    ctx = ServiceContext(spark, base)
    rows = served_rows(ctx, answers(ctx)).checkpoint(eager=True)
    log = VersionedTable(spark, f"{new_run_dir(spark, 'log_served')}/interactions", INTERACTIONS)
    log.start_from([table_path(ctx.tables.base, "interactions")])
    log.append(fb.log_rows(rows))
    return rows.select("seq", "request_id", "user_id", "song_mid", "user_name", "song", "singer",
                       "genre", F.col("counts_level").cast("int"))


def weekly_chart(spark: SparkSession, base: str, size: int = 10) -> DataFrame:
    """Per week (from Monday, UTC), the songs whose clicks added most rows to the log, with the
    rank of the week before and the number of weekly charts so far."""
    t = Tables(spark, base)
    counted = fb.outcomes(t.feedback, t.interactions).where(F.col("outcome").isin("kept", "added"))
    listens = (counted.groupBy(F.date_trunc("week", "ts").alias("week_start"), "song_mid")
               .agg(F.count(F.lit(1)).alias("listens")))
    week = Window.partitionBy("week_start").orderBy(F.col("listens").desc(), F.col("song_mid").asc())
    top = listens.withColumn("_r", F.row_number().over(week)).where(F.col("_r") <= size)
    charted = (top.join(catalog(t.songs).select("song_mid", "song", "singer"), "song_mid")
               .withColumn("rank", F.row_number().over(week)))
    history = Window.partitionBy("song_mid").orderBy("week_start")
    last_week = F.lag("week_start").over(history) == F.col("week_start") - F.expr("INTERVAL 7 DAYS")
    return charted.select("week_start", "rank", "song_mid", "song", "singer", "listens",
                          F.when(last_week, F.lag("rank").over(history)).alias("previous_rank"),
                          F.row_number().over(history).cast("long").alias("weeks"))


WEEKLY_CHART_SQL = f"""
WITH outcome AS ({APPLY_FEEDBACK_SQL}),
moments AS (SELECT DISTINCT event_id, ts FROM feedback),
listens AS (SELECT date_trunc('week', ts) AS week_start, song_mid, count(*) AS listens
            FROM outcome JOIN moments USING (event_id) WHERE outcome IN ('kept', 'added') GROUP BY ALL),
top AS (SELECT * FROM listens QUALIFY row_number() OVER (PARTITION BY week_start
                                                         ORDER BY listens DESC, song_mid) <= 10),
catalog AS (SELECT song_mid, arg_min(struct_pack(song, singer), song_ord) AS s FROM songs
            WHERE song_mid IS NOT NULL GROUP BY song_mid),
chart AS (SELECT week_start, song_mid, s.song AS song, s.singer AS singer, listens,
                 CAST(row_number() OVER (PARTITION BY week_start ORDER BY listens DESC, song_mid) AS INT) AS rank
          FROM top JOIN catalog USING (song_mid))
SELECT c.week_start, c.rank, c.song_mid, c.song, c.singer, c.listens, p.rank AS previous_rank,
       (SELECT count(*) FROM chart h WHERE h.song_mid = c.song_mid AND h.week_start <= c.week_start) AS weeks
FROM chart c LEFT JOIN chart p ON p.song_mid = c.song_mid AND p.week_start = c.week_start - INTERVAL 7 DAYS"""
