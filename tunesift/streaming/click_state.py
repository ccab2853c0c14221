"""The listening log, blacklists and click outcomes, kept current batch by batch.

A batch of clicks changes only what it touches. The earlier clicks of its members and songs are read and folded
again, and outcomes that are new or differ are stored under the batch. Days whose log rows changed are written
anew, with each row's place in its day; a row's seq is the number of rows of all days before plus that place, so a late
click shifts the numbers of later days without a write. Members with new dislikes get a new blacklist row.

Everything is stored by batch and written over if the batch is repeated. A batch reads only earlier ones, and counts
for readers once its row counts, which it writes last, are there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunesift.operators import feedback as fb
from tunesift.operators.charts import first_song_attributes
from tunesift.operators.ranking import global_rank
from tunesift.schemas import FEEDBACK, INTERACTIONS, USERS
from tunesift.sources.snapshot import VersionedTable, max_or
from tunesift.sources.tables import Tables, read_if_written

#: Clicks are stored in so many folders by member; a batch reads those of its members.
BUCKETS = 64
APPENDED = ("kept", "added")



def _with(fields: list[T.StructField], **added: T.DataType) -> T.StructType:
    return T.StructType([*fields, *(T.StructField(name, kind) for name, kind in added.items())])


_CLICKS = _with(FEEDBACK.fields, act=T.StringType(), outcome=T.StringType(), previous=T.StringType())
_LOG = _with([f for f in INTERACTIONS.fields if f.name != "seq"], event_id=T.LongType(), ts=T.TimestampType(),
             place=T.LongType())
_COUNTS = _with([], date=T.DateType(), n=T.LongType())
_OF_BATCH = {"batch": T.LongType()}
_OF_BUCKET = _OF_BATCH | {"bucket": T.IntegerType()}
_OF_DAY = _OF_BATCH | {"day": T.DateType()}


def _bucket(user_id: str = "user_id"):
    return F.pmod(F.xxhash64(user_id), F.lit(BUCKETS)).cast("int")


class ClickState:
    def __init__(self, spark: SparkSession, base: str, root: str):
        self.spark, self.root, self.tables = spark, root, Tables(spark, base)

    # ---- stored tables ----

    def _read(self, name: str, schema: T.StructType, folders: dict, before: int | None = None) -> DataFrame:
        """Rows of the batches before ``before``, or of all that are complete."""
        stored = read_if_written(self.spark, f"{self.root}/{name}", _with(schema.fields, **folders))
        return stored.where(F.col("batch") < (self.complete() + 1 if before is None else before))

    def complete(self) -> int:
        """The last batch whose tables are all written, -1 before the first."""
        counts = read_if_written(self.spark, f"{self.root}/counts", _with(_COUNTS.fields, **_OF_BATCH))
        return max_or(counts, "batch", -1)

    def _write(self, rows: DataFrame, name: str, batch_id: int, *folders: str) -> None:
        if folders:
            rows = rows.hint("rebalance", *folders)  # few files in each folder, but several for a large one
        rows.write.mode("overwrite").partitionBy(*folders).parquet(f"{self.root}/{name}/batch={batch_id}")

    def _once(self, name: str, make) -> DataFrame:
        """A table derived from the base log, made by the first batch that needs it."""
        table = VersionedTable(self.spark, f"{self.root}/{name}")
        if not table.latest_version():
            table.write(make())
        return table.read()

    def _clicks(self, before: int | None = None) -> DataFrame:
        return self._read("clicks", _CLICKS, _OF_BUCKET, before)

    def _days(self, before: int | None = None) -> DataFrame:
        """(date, n, batch): log rows that clicks added on each day, and the batch that wrote them."""
        counts = self._read("counts", _COUNTS, _OF_BATCH, before).where("date is not null")
        return counts.groupBy("date").agg(F.max_by("n", "batch").alias("n"), F.max("batch").alias("batch"))

    # ---- one batch ----

    def fold(self, batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["event_id"]).withColumn("bucket", _bucket()).checkpoint()
        buckets = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        self._fold_pairs(new, buckets, batch_id)
        changed = self._read("clicks", _CLICKS, _OF_BUCKET, batch_id + 1).where(F.col("batch") == batch_id)
        self._extend_blacklists(changed, buckets, batch_id)
        self._write_counts(self._write_days(changed, batch_id), batch_id)

    def _fold_pairs(self, new: DataFrame, buckets: list[int], batch_id: int) -> None:
        """Outcomes of the batch's members and songs, where they are new or no longer what they were."""
        pairs = new.select(F.col("user_id").alias("_user"), F.col("song_mid").alias("_song")).distinct()
        earlier = self._clicks(batch_id).where(F.col("bucket").isin(buckets)).join(
            pairs, F.col("user_id").eqNullSafe(F.col("_user")) & F.col("song_mid").eqNullSafe(F.col("_song")), "left_semi")
        known = _latest(earlier).checkpoint()
        names = FEEDBACK.names
        logged = self._once("logged", lambda: self.tables.interactions.select("user_id", "song_mid").distinct()
                            .withColumn("bucket", _bucket()).repartitionByRange("bucket").sortWithinPartitions("bucket"))
        folded = fb.outcomes(known.select(names).unionByName(new.select(names)), logged.where(F.col("bucket").isin(buckets)))
        previous = known.select("event_id", F.col("outcome").alias("previous"))
        changed = folded.join(previous, "event_id", "left").where(~F.col("outcome").eqNullSafe(F.col("previous")))
        self._write(changed.select(_CLICKS.names).withColumn("bucket", _bucket()), "clicks", batch_id, "bucket")

    def _extend_blacklists(self, changed: DataFrame, buckets: list[int], batch_id: int) -> None:
        """New rows for members with new dislikes. A dislike is stored once, as its outcome never changes."""
        dislikes = (self._clicks(batch_id).where(F.col("bucket").isin(buckets)).unionByName(changed)
                    .where("outcome = 'blacklisted'"))
        members = changed.where("outcome = 'blacklisted'").select("user_id").distinct()
        self._write(fb.extend_blacklists(self.tables.users.join(members, "user_id", "left_semi"),
                                         dislikes.join(members, "user_id", "left_semi")), "users", batch_id)

    def _write_days(self, changed: DataFrame, batch_id: int) -> DataFrame:
        """(date, n) of the days whose log rows change; these rows are written with their places."""
        appended, was = F.col("outcome").isin(*APPENDED), F.coalesce(F.col("previous").isin(*APPENDED), F.lit(False))
        moved = changed.where(appended != was).withColumn("date", F.to_date("ts"))
        dates = [r["date"] for r in moved.select("date").distinct().collect()]
        stored = self._log(batch_id).where(F.col("date").isin(dates)).join(moved.select("event_id"), "event_id", "left_anti")
        attributes = self._once("attributes", lambda: first_song_attributes(self.tables.interactions))
        added = fb.with_attributes(moved.where(appended).select("event_id", "ts", "user_id", "song_mid"),
                                   self.tables.users, attributes)
        names = [name for name in _LOG.names if name != "place"]
        ranked = global_rank(stored.select(names).unionByName(added.select(names)), [F.asc("ts"), F.asc("event_id")], "_n")
        ranked = ranked.withColumn("date", F.to_date("ts"))
        counts = ranked.groupBy("date").agg(F.min("_n").alias("_first"), F.count("*").alias("n"))
        placed = ranked.join(F.broadcast(counts), "date").withColumn("place", F.col("_n") - F.col("_first") + 1)
        self._write(placed.select(*_LOG.names, F.col("date").alias("day")), "log", batch_id, "day")
        every = self.spark.createDataFrame([(date,) for date in dates], "date date")
        return every.join(counts, "date", "left").select("date", F.coalesce("n", F.lit(0)).alias("n"))

    def _write_counts(self, counts: DataFrame, batch_id: int) -> None:
        mark = self.spark.createDataFrame([(None, 0)], _COUNTS)  # a batch may change no day
        self._write(counts.unionByName(mark).coalesce(1), "counts", batch_id)

    # ---- the current state ----

    def _log(self, before: int | None = None) -> DataFrame:
        """Log rows that clicks added, with ``date`` and their place in it."""
        rows = self._read("log", _LOG, _OF_DAY, before).withColumnRenamed("day", "date")
        return rows.join(F.broadcast(self._days(before).select("date", "batch")), ["date", "batch"], "left_semi")

    def _numbered(self) -> DataFrame:
        days = self._days()
        earlier = F.sum("n").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1))  # one row a day
        starts = days.select("date", F.coalesce(earlier, F.lit(0)).alias("_start"))
        base = max_or(self.tables.interactions, "seq")
        return self._log().join(F.broadcast(starts), "date").withColumn("seq", F.lit(base) + F.col("_start") + F.col("place"))

    def log(self) -> DataFrame:
        """The base log and the rows that clicks added."""
        return self.tables.interactions.unionByName(fb.log_rows(self._numbered()))

    def users(self) -> DataFrame:
        """All members with their current blacklists."""
        new = self._read("users", USERS, _OF_BATCH).groupBy("user_id").agg(F.max_by("blacklist", "batch").alias("_new"))
        return self.tables.users.join(new, "user_id", "left").select(
            "user_id", "user_name", F.coalesce("_new", "blacklist").alias("blacklist"))

    def outcomes(self) -> DataFrame:
        """Each distinct click with its outcome and the seq of its log row, if it has one."""
        return _latest(self._clicks()).join(self._numbered().select("event_id", "seq"), "event_id", "left").select(
            "event_id", "user_id", "song_mid", F.col("act").alias("action"), "outcome", F.col("seq").alias("new_seq"))


def _latest(clicks: DataFrame) -> DataFrame:
    """The last stored row of each click; copies share their event_id."""
    return clicks.groupBy("event_id").agg(F.max_by(F.struct(*_CLICKS.names), "batch").alias("_click")).select("_click.*")
