import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from tunesift.plans import feedback, recommend, text
from tunesift.sources.tables import read_table
from tunesift.schemas import FEEDBACK
from tunesift.streaming.click_state import ClickState


def _split(spark, base, name, order, parts=4):
    """The table written as several files in order, so a stream reads it in batches."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = read_table(spark, base, name).orderBy(order)
    n = rows.count()
    indexed = rows.withColumn("_i", F.monotonically_increasing_id())
    ordered = indexed.orderBy("_i").collect()
    size = max(1, (n + parts - 1) // parts)
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        if not chunk:
            continue
        df = spark.createDataFrame(chunk, indexed.schema).drop("_i")
        df.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    files = []
    for i in range(parts):
        d = os.path.join(folder, f"part{i}")
        if os.path.isdir(d):
            files += sorted(os.path.join(d, f) for f in os.listdir(d) if f.endswith(".parquet"))
    flat = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, f in enumerate(files):
        os.link(f, os.path.join(flat, f"{i:04d}.parquet"))
    return flat


def _restartable(spark, flat):
    """A source folder that first holds half the files; the rest are added later."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = sorted(os.listdir(flat))
    half = len(files) // 2
    for f in files[:half]:
        os.link(os.path.join(flat, f), os.path.join(src, f))

    def add_rest():
        for f in files[half:]:
            os.link(os.path.join(flat, f), os.path.join(src, f))

    return src, add_rest


def test_a_batch_of_clicks_touches_only_its_pairs_and_days(spark, small):
    """Made-up clicks: a late dislike takes back a served song; a repeated batch changes nothing."""
    state = ClickState(spark, small, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    day = [dt.datetime(2026, 2, d, 12) for d in (1, 2, 3)]
    first = [(1, day[0], 1, "m1", "served"), (2, day[1], 2, "m2", "served"), (3, day[2], 1, "m2", "like")]
    late = [(4, day[0] + dt.timedelta(minutes=1), 1, "m1", "dislike"), (2, day[1], 2, "m2", "served")]
    as_rows = lambda rows: spark.createDataFrame(rows, FEEDBACK)
    state.fold(as_rows(first), 0)
    seq = {r["event_id"]: r["new_seq"] for r in state.outcomes().collect()}
    assert seq[2] == seq[1] + 1 and seq[3] == seq[1] + 2
    for _ in range(2):  # the second time as after a failure
        state.fold(as_rows(late), 1)
        assert {r["event_id"]: (r["outcome"], r["new_seq"]) for r in state.outcomes().collect()} == {
            1: ("retracted", None), 2: ("kept", seq[1]), 3: ("added", seq[2]), 4: ("blacklisted", None)}
    written = spark.read.parquet(f"{state.root}/clicks/batch=1")
    assert {r["event_id"] for r in written.collect()} == {1, 4}
    counts = spark.read.parquet(f"{state.root}/counts/batch=1").where("date is not null").collect()
    assert [(r["date"], r["n"]) for r in counts] == [(day[0].date(), 0)]
