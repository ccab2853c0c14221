import math

import pytest

import brute
from _util import assert_same_rows, duck
from tunesift.plans import approx, ingest, quality

SQL_CASES = [
    (quality.song_attribute_conflicts, quality.SONG_ATTRIBUTE_CONFLICTS_SQL),
    (quality.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    (quality.duplicate_catalog_ids, quality.DUPLICATE_CATALOG_IDS_SQL),
    (quality.genre_language_mix, quality.GENRE_LANGUAGE_MIX_SQL),
    (quality.user_genre_profile, quality.USER_GENRE_PROFILE_SQL),
    (ingest.ingest_songs, ingest.INGEST_SONGS_SQL),
    (ingest.ingest_interactions, ingest.INGEST_INTERACTIONS_SQL),
    (ingest.ingest_users, ingest.INGEST_USERS_SQL),
    (ingest.load_factors, ingest.LOAD_FACTORS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_reports_match_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base).sql(sql).df())


def test_csv_songs_bad_integers_become_null(spark, tmp_path):
    from tunesift.sources.ingest import load_songs

    path = str(tmp_path / "songs.csv")
    # Made-up catalog rows: a repeated id, a missing id and a play total that is not a number.
    with open(path, "w", encoding="utf-8") as f:
        f.write("ord,song_mid,song,singer,genre,tags,total_plays\n"
                "1,a,x,y,Pop,t,12\n2,a,x2,y,Pop,t,13\n3,,z,y,Pop,t,1\n4,b,w,v,Rock,t,lots\n")
    catalog, quarantine = load_songs(spark, path, "csv", {"ord": "song_ord"})
    got = {r.song_mid: (r.song_ord, r.total_plays) for r in catalog.collect()}
    assert got == {"a": (1, 12), "b": (4, None)}
    assert sorted(r.reason for r in quarantine.collect()) == ["duplicate_id", "missing_id"]


def test_users_keep_text_and_drop_password(spark, tmp_path):
    from tunesift.sources.ingest import load_users

    path = str(tmp_path / "users.csv")
    # Made-up accounts, including a password column that must not be carried.
    with open(path, "w", encoding="utf-8") as f:
        f.write("user_id,user_name,blacklist,password\n1,007,,pw1\n2, 猫 ,\"a,b\",pw2\n")
    rows = {r.user_id: (r.user_name, r.blacklist) for r in load_users(spark, path, "csv").collect()}
    assert rows == {1: ("007", None), 2: (" 猫 ", "a,b")}


def test_interaction_files_with_other_columns_are_rejected(spark, tmp_path, small):
    from tunesift.sources.ingest import load_interactions
    from tunesift.sources.tables import read_table

    good = str(tmp_path / "good")
    bad = str(tmp_path / "bad")
    log = read_table(spark, small, "interactions")
    log.write.parquet(good)
    log.drop("album").write.parquet(bad)
    loaded, report = load_interactions(spark, [good, bad])
    assert loaded.count() == log.count()
    assert [r["status"] for r in report] == ["loaded", "rejected"]
    assert report[1]["missing"] == ["album"]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approximations_within_bounds(spark, request, which):
    base = request.getfixturevalue(which)
    log = brute.read(base, "interactions")
    log = log[log.song_mid.notna()]
    exact = log.groupby("song_mid").user_id.nunique()
    est = {r.song_mid: r.listeners_est for r in approx.approx_song_listeners(spark, base).collect()}
    assert set(est) == set(exact.index)
    close = sum(1 for s, n in exact.items() if abs(est[s] - n) <= max(2, 0.06 * n))
    assert close >= 0.99 * len(exact)
    counts = log.groupby("song_mid").size()
    n = counts.sum()
    top = {r.song_mid: r.listens_est for r in approx.approx_top_songs(spark, base).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(top)
    assert all(counts[s] >= 0.009 * n and abs(c - counts[s]) <= 0.001 * n for s, c in top.items())
    cat = brute.catalog(base)
    cat = cat[cat.total_plays.notna()]
    for r in approx.approx_play_quantiles(spark, base).collect():
        vals = sorted(cat[cat.genre.isna()].total_plays if r.genre is None
                      else cat[cat.genre == r.genre].total_plays)
        assert r.n == len(vals)
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)]:
            target = math.ceil(q * len(vals))
            slack = max(1, 0.01 * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_csv_text_is_kept_exactly(spark, tmp_path):
    from tunesift.sources.ingest import load_users

    path = tmp_path / "users.csv"
    # Made-up accounts: an empty blacklist in quotes, doubled quotes and a line break in a name.
    path.write_text('user_id,user_name,blacklist\n1,"","" \n2,"a ""b"" c",\n3,"""q""","x,y"\n4,"two\nlines",""\n',
                    encoding="utf-8")
    rows = {r.user_id: (r.user_name, r.blacklist) for r in load_users(spark, f"file://{path}", "csv").collect()}
    assert (rows[1][0], rows[2], rows[3]) == ("", ('a "b" c', None), ('"q"', "x,y"))
    assert rows[4] == ("two\nlines", "")


def test_one_bad_file_under_a_uri_is_rejected(spark, tmp_path, small):
    from tunesift.sources.ingest import load_interactions
    from tunesift.sources.tables import read_table

    folder = tmp_path / "all files"
    log = read_table(spark, small, "interactions").coalesce(1)
    log.write.parquet(str(folder))
    log.drop("album").write.mode("append").parquet(str(folder))
    loaded, report = load_interactions(spark, [f"file://{folder}"])
    assert loaded.count() == log.count()
    assert sorted(r["status"] for r in report) == ["loaded", "rejected"]


def test_unreadable_versions_stop_a_write(spark, tmp_path):
    from tunesift.sources.snapshot import VersionedTable

    table = VersionedTable(spark, str(tmp_path / "t"))
    table.write(spark.range(3))
    listed = tmp_path / "t" / "_versions" / "id=broken"
    listed.mkdir()
    (listed / "part-broken.parquet").write_bytes(b"not a table")  # made-up damage
    with pytest.raises(Exception):
        table.append(spark.range(2))
    (listed / "part-broken.parquet").unlink()
    listed.rmdir()
    assert table.latest_version() == 1 and table.read().count() == 3
