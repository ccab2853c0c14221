import math

import pytest

import brute
from _util import assert_same_rows, duck
from tunesift.operators import recommend as rec
from tunesift.operators.catalog import catalog
from tunesift.plans import recommend as plans


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=0, abs_tol=1e-9)


def _golden(spark):
    # Small made-up catalog, members and factors covering every recommendation case.
    songs = spark.createDataFrame([
        (0, "m0", "s0", "a", "Rock", "摇滚,Rock,live", 50),
        (1, "m1", "s1", "a", "Rock", "摇滚,摇滚乐,rock", 30),
        (2, "m2", "s2", "b", "Pop", "流行,分手,疗愈", 90),
        (3, "m3", "s3", "b", "Pop", "流行,分手", 90),
        (4, "m4", "s4", "c", "Folk", "民谣,疗愈", 70),
        (5, "m5", "s5", "c", "Folk", None, 10)],
        "song_ord long, song_mid string, song string, singer string, genre string, tags string,"
        " total_plays long")
    items = spark.createDataFrame(
        [(f"m{i}", 0.0, [float(a), float(b)] + [0.0] * 8)
         for i, (a, b) in enumerate([(1, 4), (2, 5), (5, 1), (6, 0), (0, 3), (0, 0)])],
        "song_mid string, bias double, factors array<double>")
    users = spark.createDataFrame([(1, "u1", None), (2, "u2", "m1"), (9, "u9", "m3,m1")],
                                  "user_id long, user_name string, blacklist string")
    ufac = spark.createDataFrame([(1, 0.0, [1.0, 0.0] + [0.0] * 8), (2, 0.0, [0.0, 1.0] + [0.0] * 8)],
                                 "user_id long, bias double, factors array<double>")
    log = [(1, "m2"), (1, "m2"), (1, "m0"), (1, "m1"), (2, "m2"), (2, "m0"), (2, "m3"), (2, "m4"),
           (9, "m2")]
    inter = spark.createDataFrame([(i, u, m) for i, (u, m) in enumerate(log)],
                                  "seq long, user_id long, song_mid string")
    return songs, items, users, ufac, inter


def test_golden_cases(spark):
    songs, items, users, ufac, inter = _golden(spark)
    cases = [(1, None, []), (2, None, ["摇滚"]), (3, None, ["ROCK"]), (4, None, ["分手", "疗愈"]),
             (5, None, ["爵士"]), (6, 1, ["分手"]), (7, 1, ["分手", "疗愈"]), (8, 2, ["摇滚"]),
             (9, 2, []), (10, 9, []), (11, 9, ["分手"]), (12, 2, ["摇滚乐"])]
    reqs = spark.createDataFrame(cases, "request_id long, user_id long, keywords array<string>")
    got = {r.request_id: r.song_mid for r in
           rec.recommend(reqs, catalog(songs), users, inter, ufac, items).collect()}
    assert got == {1: "m2", 2: "m1", 3: "m0", 4: "m2", 5: None, 6: "m3", 7: "m2", 8: "m0",
                   9: "m0", 10: "m4", 11: "m2", 12: None}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_blacklist_and_tags_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    assert_same_rows(plans.parse_blacklist(spark, base), con.sql(plans.PARSE_BLACKLIST_SQL).df())
    assert_same_rows(plans.blacklist_counts(spark, base), con.sql(plans.BLACKLIST_COUNTS_SQL).df())
    assert_same_rows(plans.flag_known_users(spark, base), con.sql(plans.FLAG_KNOWN_USERS_SQL).df())
    assert_same_rows(plans.tag_vocabulary(spark, base), con.sql(plans.TAG_VOCABULARY_SQL).df())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_tag_jobs_match_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    cat = brute.catalog(base)
    words = plans.EXAMPLE_FILTER_KEYWORDS
    want = {r.song_mid for r in cat.itertuples() if brute.tag_count(r.tags, words) > 0}
    assert {r.song_mid for r in plans.filter_by_tags(spark, base).collect()} == want
    words = plans.EXAMPLE_COUNT_KEYWORDS
    want = {r.song_mid: brute.tag_count(r.tags, words) for r in cat.itertuples()}
    assert {r.song_mid: r.match_count for r in plans.tag_match_counts(spark, base).collect()} == want


def test_match_counts_follow_list_order(spark):
    from pyspark.sql import functions as F

    from tunesift.functions.matching import match_count

    df = spark.createDataFrame([("abc",), (None,), ("a.c",)], "tags string")
    got = df.select(match_count(F.col("tags"), F.array(F.lit("ab"), F.lit("abc"), F.lit("c"))).alias("a"),
                    match_count(F.col("tags"), F.array(F.lit("abc"), F.lit("ab"), F.lit("c"))).alias("b"),
                    match_count(F.col("tags"), F.array(F.lit("."))).alias("dot")).collect()
    assert [(r.a, r.b, r.dot) for r in got] == [(2, 1, 0), (0, 0, 0), (1, 1, 1)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rank_items_and_default_picks_match_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    uf = brute.factor_map(base, "user_factors", "user_id")
    itf = brute.factor_map(base, "item_factors", "song_mid")
    got = {}
    for r in plans.rank_items_for_users(spark, base).collect():
        got.setdefault(r.user_id, []).append((r["rank"], r.song_mid))
    for uid, u in list(uf.items())[:40]:
        ranked = sorted(itf, key=lambda m: (-brute.score(u, itf[m]), m))[:10]
        assert [m for _, m in sorted(got[uid])] == ranked
    cat = brute.catalog(base)
    black = brute.blacklists(base)
    users = brute.read(base, "users")
    picks = {r.user_id: r.song_mid for r in plans.member_default_picks(spark, base).collect()}
    for uid in users.user_id:
        if uid not in uf:
            continue
        cands = []
        for s in cat.itertuples():
            if s.song_mid in black.get(uid, set()):
                continue
            sc = brute.score(uf[uid], itf[s.song_mid]) if s.song_mid in itf else None
            plays = None if s.total_plays is None or s.total_plays != s.total_plays else s.total_plays
            cands.append(((0, -sc) if sc is not None else (1, 0),
                          (0, -plays) if plays is not None else (1, 0), s.song_ord, s.song_mid))
        assert picks[uid] == (min(cands)[3] if cands else None)


def test_blocked_top_items_with_many_blocks(spark, small):
    from pyspark.sql import functions as F

    from tunesift.operators.factors import top_items, valid_rows
    from tunesift.sources.tables import Tables

    t = Tables(spark, small)
    users = valid_rows(t.user_factors).withColumn("k", (F.col("user_id") % 4 + 1).cast("int"))
    items = valid_rows(t.item_factors).select("song_mid", "factors", "bias")
    one = {(r.user_id, r["rank"], r.song_mid) for r in
           top_items(users, items, ["song_mid"], [True], block_size=100000).collect()}
    many = {(r.user_id, r["rank"], r.song_mid) for r in
            top_items(users, items, ["song_mid"], [True], block_size=7).collect()}
    assert one == many and len(one) > 0
