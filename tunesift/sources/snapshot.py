"""Versioned tables: every write makes a new complete version; readers switch after commit.

A table lives under a root folder. Each version's data is written to a fresh folder, and
only after that write has committed is a row added to the small ``_versions`` table. It says which
folders (parts) the write brings, and whether they replace those before or are added to them. Readers
go through these rows in order, so they never see a partial write, never read a folder being written, and
older versions stay readable. Appending rows to a large log writes only the new rows.

Two writers at once may add rows of the same number. Both count, one after the other by their
ids, so each gives a version of its own and no rows are lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunesift.sources.tables import read_if_written

_VERSIONS = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("adds", T.BooleanType()),
    T.StructField("parts", T.ArrayType(T.StringType())),
    T.StructField("format", T.StringType()),
    T.StructField("id", T.StringType()),
])


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def _versions_path(self) -> str:
        return f"{self.root}/_versions"

    def _writes(self) -> list[tuple]:
        rows = read_if_written(self.spark, self._versions_path, _VERSIONS).collect()
        return sorted((r["number"], r["id"], r["adds"], list(r["parts"]), r["format"]) for r in rows)

    def versions(self) -> list[tuple[int, list[str], str]]:
        """Number, parts and format of every version, oldest first."""
        found, parts = [], []
        for version, (_, _, adds, new, fmt) in enumerate(self._writes(), 1):
            parts = parts + new if adds else new
            found.append((version, parts, fmt))
        return found

    def latest_version(self) -> int:
        found = self.versions()
        return found[-1][0] if found else 0

    def read(self, version: int | None = None) -> DataFrame:
        found = {v: (parts, fmt) for v, parts, fmt in self.versions()}
        if not found:
            raise FileNotFoundError(f"no committed version under {self.root}")
        parts, fmt = found[version if version is not None else max(found)]
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.format(fmt).load(parts)

    def _commit(self, parts: list[str], adds: bool = False, fmt: str = "parquet") -> int:
        writes, own = self._writes(), uuid.uuid4().hex
        number = writes[-1][0] + 1 if writes else 1
        row = self.spark.createDataFrame([(number, adds, parts, fmt, own)], _VERSIONS).drop("id").coalesce(1)
        row.write.parquet(f"{self._versions_path}/id={own}")  # a folder for each, as writers at once would share one
        return 1 + [write[1] for write in self._writes()].index(own)

    def write(self, df: DataFrame) -> int:
        """A new version holding exactly the rows of ``df``."""
        part = f"{self.root}/data/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(part)
        return self._commit([part])

    def start_from(self, paths: list[str]) -> int:
        """A first version made of existing Parquet data, referenced in place, not copied."""
        return self._commit(list(paths))

    def append(self, df: DataFrame) -> int:
        """A new version: the latest version's parts plus a part holding ``df``'s rows."""
        part = f"{self.root}/data/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(part)
        return self._commit([part], adds=True)


def write_snapshot(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Writes ``df`` as the next version of the table at ``root`` and reads it back."""
    table = VersionedTable(spark, root, df.schema)
    table.write(df)
    return table.read()


def max_or(df: DataFrame, column: str, default: int = 0) -> int:
    """Largest value of a numeric column, or ``default`` when there is none."""
    found = df.agg(F.max(column).alias("m")).first()["m"]
    return default if found is None else int(found)
