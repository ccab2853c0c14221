"""Versioned tables under several writers."""

from concurrent.futures import ThreadPoolExecutor

from tunesift.sources.snapshot import VersionedTable


def test_appends_at_once_all_count(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table")
    assert table.write(spark.range(3)) == 1
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: VersionedTable(spark, table.root).append(spark.range(10 * i, 10 * i + 2)), range(1, 5)))
    assert [version for version, _, _ in table.versions()] == [1, 2, 3, 4, 5]
    assert sorted(r["id"] for r in table.read().collect()) == [0, 1, 2, 10, 11, 20, 21, 30, 31, 40, 41]
    assert table.read(1).count() == 3


def test_writers_with_one_number_keep_all_rows(spark, tmp_path, monkeypatch):
    """Both look before either has written, so both take the same number."""
    table = VersionedTable(spark, f"{tmp_path}/table")
    table.write(spark.range(2))
    other, before = VersionedTable(spark, table.root), table._writes()
    table.append(spark.range(5, 6))
    looks = iter([before])
    real = other._writes
    monkeypatch.setattr(other, "_writes", lambda: next(looks, None) or real())
    other.append(spark.range(7, 8))
    assert len({write[0] for write in table._writes()}) == 2 and table.latest_version() == 3
    assert sorted(r["id"] for r in table.read().collect()) == [0, 1, 5, 7]
    assert table.write(spark.range(1)) == 4 and table.read().count() == 1
