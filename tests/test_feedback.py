import duckdb
import pytest

from _util import assert_same_rows, duck
from tunesift.operators import feedback as fb
from tunesift.plans import feedback as plans

SQL_CASES = [
    (plans.dedupe_feedback, plans.DEDUPE_FEEDBACK_SQL),
    (plans.already_liked, plans.ALREADY_LIKED_SQL),
    (plans.retract_served, plans.RETRACT_SERVED_SQL),
    (plans.apply_feedback, plans.APPLY_FEEDBACK_SQL),
    (plans.add_to_blacklist, plans.ADD_TO_BLACKLIST_SQL),
    (plans.late_feedback, plans.LATE_FEEDBACK_SQL),
    (plans.song_feedback_stats, plans.SONG_FEEDBACK_STATS_SQL),
    (plans.register_users, plans.REGISTER_USERS_SQL),
    (plans.write_snapshot, plans.WRITE_SNAPSHOT_SQL),
    (plans.weekly_chart, plans.WEEKLY_CHART_SQL),
    (plans.enrich_interactions, plans.ENRICH_INTERACTIONS_SQL),
    (plans.apply_likes, plans.APPLY_LIKES_SQL),
    (plans.daily_refresh, plans.DAILY_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_feedback_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base).sql(sql).df())


def _tables(spark):
    # Made-up members, songs and log rows for the click sequences below.
    users = spark.createDataFrame([(1, "u1", None), (2, "u2", "m1")],
                                  "user_id long, user_name string, blacklist string")
    log = [(1, 1, "m2"), (2, 1, "m2"), (3, 1, "m0"), (4, 1, "m1"), (5, 2, "m2"), (6, 2, "m0")]
    inter = spark.createDataFrame([(s, u, "n", m, 7, "t", "a", 8, "al", 2000, 5, 1, "Pop", "国语", 3)
                                   for s, u, m in log],
                                  "seq long, user_id long, user_name string, song_mid string,"
                                  " song_id long, song string, singer string, singer_id long,"
                                  " album string, release_year int, comment_count long,"
                                  " comment_level int, genre string, song_language string,"
                                  " counts_level int")
    return users, inter


SEQUENCES = [
    (1, "m4", ["like", "like"], ["added", "ignored"], None),
    (1, "m2", ["like"], ["ignored"], None),
    (1, "m2", ["served", "served"], ["kept", "kept"], None),
    (1, "m4", ["served", "like"], ["kept", "ignored"], None),
    (1, "m2", ["served", "dislike"], ["retracted", "blacklisted"], "m2"),
    (2, "m5", ["served", "dislike", "like"], ["retracted", "blacklisted", "added"], "m1,m5"),
    (1, "m3", [" Served", "DISLIKE", "skip"], ["retracted", "blacklisted", "invalid"], "m3"),
]


@pytest.mark.parametrize("user,song,actions,expected,blacklist", SEQUENCES)
def test_click_sequences(spark, user, song, actions, expected, blacklist):
    import datetime as dt

    users, inter = _tables(spark)
    t0 = dt.datetime(2026, 1, 1)
    events = spark.createDataFrame(
        [(i + 1, t0 + dt.timedelta(minutes=i), user, song, a) for i, a in enumerate(actions)]
        + [(1, t0, user, song, actions[0])],
        "event_id long, ts timestamp, user_id long, song_mid string, action string")
    got = {r.event_id: r.outcome for r in fb.outcomes(events, inter).collect()}
    assert [got[i + 1] for i in range(len(actions))] == expected
    dislikes = fb.outcomes(events, inter).where("outcome = 'blacklisted'")
    new = {r.user_id: r.blacklist for r in fb.extend_blacklists(users, dislikes).collect()}
    assert new[user] == (blacklist if blacklist else ("m1" if user == 2 else None))


def test_late_arrival_retracts(spark):
    import datetime as dt

    users, inter = _tables(spark)
    t0 = dt.datetime(2026, 1, 1)
    # The dislike happened right after the served click but arrives last.
    events = spark.createDataFrame(
        [(1, t0, 1, "m4", "served"), (2, t0 + dt.timedelta(hours=5), 1, "m4", "like"),
         (3, t0 + dt.timedelta(minutes=1), 1, "m4", "dislike")],
        "event_id long, ts timestamp, user_id long, song_mid string, action string")
    got = {r.event_id: r.outcome for r in fb.outcomes(events, inter).collect()}
    assert got == {1: "retracted", 2: "added", 3: "blacklisted"}


def test_a_pair_with_most_events_is_spread_over_tasks(spark, tmp_path):
    """Made-up clicks: one member clicks one song over and over."""
    import datetime as dt
    import random

    draw, t0 = random.Random(3), dt.datetime(2026, 1, 1)
    events = []
    for i in range(3000):
        user, song = (1, "hot") if i % 3 else (draw.randrange(9), f"m{draw.randrange(9)}")
        action = draw.choice(["served", "served", "dislike", "like" if i > 1500 else "dislike"])
        events.append((i, t0 + dt.timedelta(seconds=draw.randrange(9000)), user, song, action))
    _, inter = _tables(spark)
    clicks = spark.createDataFrame(events, "event_id long, ts timestamp, user_id long, song_mid string, action string")
    clicks.write.parquet(f"{tmp_path}/feedback.parquet")
    inter.write.parquet(f"{tmp_path}/interactions.parquet")
    con = duckdb.connect()
    for name in ("feedback", "interactions"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}.parquet/*.parquet')")
    want = con.sql(f"SELECT event_id, outcome FROM ({plans.APPLY_FEEDBACK_SQL})").df()
    assert_same_rows(fb.outcomes(clicks, inter).select("event_id", "outcome"), want)
    cut, outside = fb.runs_of_pairs(fb.normalise(clicks).where("valid"))
    assert cut.where("song_mid = 'hot'").select("_range").distinct().count() > 2
    largest = cut.groupBy("_range").count().agg({"count": "max"}).first()[0]
    assert largest < 1500 and outside.count() <= 2 * 4


def test_served_songs_are_logged_in_order(spark, small):
    got = plans.log_served(spark, small).toPandas().sort_values("seq")
    con = duck(small)
    # The answers have tests of their own; here they only say what was served.
    con.register("answered", plans.answers(plans.ServiceContext(spark, small))
                 .select("request_id", "user_id", "song_mid").toPandas())
    want = con.sql(f"""
        WITH s AS (SELECT * FROM answered JOIN (SELECT DISTINCT request_id, ts FROM requests) USING (request_id)
                   WHERE user_id IS NOT NULL AND song_mid IS NOT NULL),
        a AS ({plans.FIRST_SONG_ATTRIBUTES_SQL})
        SELECT (SELECT max(seq) FROM interactions) + row_number() OVER (ORDER BY ts, request_id) AS seq, request_id,
               s.user_id, song_mid, user_name, song, singer, genre, 1 AS counts_level
        FROM s LEFT JOIN users USING (user_id) LEFT JOIN a USING (song_mid)""").df()
    assert_same_rows(spark.createDataFrame(got), want)
