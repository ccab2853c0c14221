"""Rankings of songs for many keyword lists, compared with plain Python over every list and song."""

import numpy as np
import pandas as pd
import pytest

import brute
from tunesift.operators import list_ranking
from tunesift.operators.list_ranking import ListRanking, units_of
from tunesift.operators.matching import distinct_lists

TAGS = ["rock", "rock,Rock old", "cold rock", "hard rocket", "old,cold", "aaa", "aa a", None, "", "ab" * 150, "jazz,aaab"]
SONGS = [(f"s{i:02}", TAGS[i % len(TAGS)], None if i % 7 == 3 else i % 5, i) for i in range(40)]
LISTS = [["rock"], ["rock", "old"], ["old", "cold", "rock"], ["cold", "old"], ["aa", "a"], ["a", "aa", "b"],
         ["ROCK", "rock", "jazz"], ["missing", "jazz"], ["missing"]]


def _expected(words):
    counts = [(brute.tag_count(tags, words), mid, plays, at) for mid, tags, plays, at in SONGS]
    return [(c[1], c[0]) for c in sorted((c for c in counts if c[0]), key=lambda c: (-c[0], c[2] is None, -(c[2] or 0), c[3]))]


def test_words_that_can_touch_share_a_unit():
    assert units_of(["old", "jazz", "cold"]) == [["jazz"], ["old", "cold"]]
    assert units_of(["ab", "cd", "bc"]) == [["ab", "cd", "bc"]]
    assert units_of(["Rock", "pop", "ROCK"]) == [["pop"], ["Rock", "ROCK"]]


@pytest.fixture(scope="module")
def lists(spark):
    found = distinct_lists(spark.createDataFrame([(k,) for k in LISTS], "keywords array<string>"))
    return found, {r.list_id: list(r.keywords) for r in found.collect()}


def test_songs_are_ranked_across_blocks_and_groups(spark, lists, monkeypatch):
    monkeypatch.setattr(list_ranking, "BLOCK_SIZE", 16)
    monkeypatch.setattr(list_ranking, "GROUP_SIZE", 4)
    monkeypatch.setattr(list_ranking, "RETURNED", 20)
    table, words = lists
    ranking = ListRanking(table, spark.createDataFrame(
        SONGS, "song_mid string, tags string, total_plays long, song_ord long"))
    for depth in (3, 40):
        rows = ranking.first(table.selectExpr("list_id", f"{depth} as depth")).collect()
        for i, keywords in words.items():
            mine = sorted((r for r in rows if r.list_id == i), key=lambda r: r.place)
            assert [(r.song_mid, r.match_count) for r in mine] == _expected(keywords)[:depth]
    wanted = [(i, n) for i, keywords in words.items() for n in {n for _, n in _expected(keywords)}]
    rows = ranking.with_count(spark.createDataFrame(wanted, "list_id long, match_count long")).collect()
    assert sorted((r.list_id, r.song_mid, r.match_count) for r in rows) == sorted(
        (i, mid, n) for i, keywords in words.items() for mid, n in _expected(keywords))


def test_a_task_returns_only_the_first_songs_of_all_its_blocks():
    hits = pd.DataFrame([(b, 7, np.array([0, 2]), np.array([1, 1 + b])) for b in range(3)],
                        columns=["block", "unit", "places", "counts"])
    lists = pd.DataFrame({"list_id": [5, 6], "units": [np.array([7]), np.array([8])], "wanted": [3, 3]})
    found = list_ranking._first_songs(4)((0, 0), lists, hits)
    assert found.values.tolist() == [[5, 10, 3], [5, 6, 2], [5, 0, 1]]


def test_the_shared_table_grows_with_keywords_not_with_lists(spark):
    names = ["rock", "jazz", "folk", "indie", "metal", "swing"]
    songs = [(f"s{i:02}", ",".join(names), i, i) for i in range(20)]
    catalog = spark.createDataFrame(songs, "song_mid string, tags string, total_plays long, song_ord long")
    many = [[n for b, n in enumerate(names) if mask >> b & 1] for mask in range(1, 64)]
    ranking = ListRanking(distinct_lists(spark.createDataFrame([(k,) for k in many], "keywords array<string>")), catalog)
    assert ranking.lists.count() == 63
    assert ranking.hits.selectExpr("sum(size(places))").first()[0] == len(names) * len(songs)


def test_all_matches_are_made_without_shuffling_them(spark, lists, monkeypatch):
    monkeypatch.setattr(list_ranking, "BLOCK_SIZE", 16)
    monkeypatch.setattr(list_ranking, "PORTION", 5)
    table, words = lists
    ranking = ListRanking(table, spark.createDataFrame(
        SONGS, "song_mid string, tags string, total_plays long, song_ord long"))
    asked = [(n * 100 + k, [None, 1, 2][n], i) for k, i in enumerate(words) for n in range(3)]
    requests = spark.createDataFrame(asked, "request_id long, user_id long, list_id long")
    out = {(1, f"s{i:02}") for i in range(0, 40, 3)} | {(2, "s01"), (2, "gone"), (3, "s02")}
    for excluded in (None, out):
        table = None if excluded is None else spark.createDataFrame(list(out) * 2, "user_id long, song_mid string")
        found = ranking.matches(requests, table)
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString().split("MapInArrow")[0]
        assert sorted(map(tuple, found.collect()), key=str) == sorted(
            ((r, u, mid, n) for r, u, i in asked for mid, n in _expected(words[i]) if (u, mid) not in (excluded or ())), key=str)
