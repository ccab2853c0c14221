"""Members who have blocked many of a keyword's songs, compared with plain Python over all songs."""

import pytest

from tunesift.operators.matching import distinct_lists
from tunesift.operators.recommend import best_matches, tied_candidates

SONGS = [(f"s{i:03}", "rock " * (1 + i % 3) + ("jazz" if i % 4 == 0 else ""), 1000 - i if i % 5 else None, i)
         for i in range(90)]
KEYWORDS = {"rock": ["rock"], "jazz": ["jazz"], "both": ["jazz", "rock"]}
BLOCKED = {1: 0, 2: 1, 3: 7, 4: 40, 5: 89, 6: 90}  # songs blocked, the best ones first


def _ranking(words):
    counts = [(sum(tags.count(w) for w in words), mid, plays, order) for mid, tags, plays, order in SONGS]
    return sorted((c for c in counts if c[0]), key=lambda c: (-c[0], c[2] is None, -(c[2] or 0), c[3]))


@pytest.fixture(scope="module")
def case(spark):
    catalog = spark.createDataFrame(SONGS, "song_mid string, tags string, total_plays long, song_ord long")
    lists = distinct_lists(spark.createDataFrame([(k,) for k in KEYWORDS.values()], "keywords array<string>"))
    ids = {tuple(r.keywords): r.list_id for r in lists.collect()}
    black = {u: {mid for _, mid, _, _ in _ranking(["jazz", "rock"])[:n]} for u, n in BLOCKED.items()}
    blacklist = spark.createDataFrame([(u, m) for u, mids in black.items() for m in mids],
                                      "user_id long, song_mid string")
    wanted = spark.createDataFrame([(u, i, None if u is None else False) for u in [None, *BLOCKED]
                                    for i in ids.values()], "user_id long, list_id long, known boolean")
    allowed = {(u, i): [s for s in _ranking(words) if s[1] not in black.get(u, set())]
               for u in [None, *BLOCKED] for words, i in ids.items()}
    return catalog, lists, blacklist, wanted, allowed


@pytest.mark.parametrize("places", [1, 3, 200])
def test_best_match_is_found_at_any_depth(spark, case, places):
    catalog, lists, blacklist, wanted, allowed = case
    factors = spark.createDataFrame([], "user_id long, song_mid string, factors array<double>, bias double")
    got = best_matches(wanted, lists, catalog, blacklist, factors.drop("song_mid"), factors.drop("user_id"), places)
    rows = got.collect()
    assert {(r.user_id, r.list_id): (r.match_count, r.song_mid) for r in rows} == {
        key: songs[0][:2] for key, songs in allowed.items() if songs}
    assert len(rows) == sum(bool(songs) for songs in allowed.values())


def test_ties_are_all_allowed_songs_with_the_highest_count(case):
    catalog, lists, blacklist, wanted, allowed = case
    rows = [tuple(r) for r in tied_candidates(wanted, lists, catalog, blacklist, places=3).collect()]
    assert sorted(rows) == sorted((u, i, mid, count) for (u, i), songs in allowed.items() if u is not None
                                  for count, mid, _, _ in songs if count == songs[0][0])
