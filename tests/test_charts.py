import pytest

from _util import assert_same_rows, duck
from tunesift.plans import charts

CASES = [
    (charts.top_songs, charts.TOP_SONGS_SQL),
    (charts.song_popularity, charts.SONG_POPULARITY_SQL),
    (charts.popularity_chart, charts.POPULARITY_CHART_SQL),
    (charts.genre_charts, charts.GENRE_CHARTS_SQL),
    (charts.most_played, charts.MOST_PLAYED_SQL),
    (charts.first_song_attributes, charts.FIRST_SONG_ATTRIBUTES_SQL),
    (charts.attach_popularity, charts.ATTACH_POPULARITY_SQL),
    (charts.rank_within_genre, charts.RANK_WITHIN_GENRE_SQL),
    (charts.chart_lines, charts.CHART_LINES_SQL),
    (charts.song_links, charts.SONG_LINKS_SQL),
    (charts.chart_page, charts.CHART_PAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_chart_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base).sql(sql).df())


def test_chart_page_shape(spark, small):
    rows = charts.chart_page(spark, small).collect()
    by_chart = {}
    for r in rows:
        by_chart.setdefault(r.chart, []).append(r["rank"])
    assert set(by_chart) <= {"overall", "popularity", "Pop", "Rock", "Folk"}
    for ranks in by_chart.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
        assert len(ranks) <= 10


def test_song_links_round_trip(spark, small):
    for r in charts.song_links(spark, small).collect():
        assert r.mid_back == r.song_mid
