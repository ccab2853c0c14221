"""Loading raw exports (Parquet or CSV) under declared schemas, with quarantine and reports."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunesift import schemas


def read_raw(spark: SparkSession, path: str | list[str], fmt: str = "parquet",
             rename: Mapping[str, str] | None = None) -> DataFrame:
    """Raw rows with every column as found: CSV as text (no type inference), Parquet as stored."""
    if fmt == "csv":
        # quotes inside quoted text are doubled; only a bare empty field is null
        df = spark.read.csv(path, header=True, inferSchema=False, quote='"', escape='"', multiLine=True,
                            nullValue="\x00", emptyValue="")
    else:
        df = spark.read.format(fmt).load(path)
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    return df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns under their declared types; values that do not parse become null."""
    cols = []
    for f in schema.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = df.schema[f.name].dataType
        if src == f.dataType:
            cols.append(F.col(f.name))
        elif isinstance(f.dataType, (T.StringType,)):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").try_cast(f.dataType).alias(f.name))
    return df.select(cols)


def load_songs(spark: SparkSession, path: str, fmt: str = "parquet",
               rename: Mapping[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(catalog, quarantine): one row per song_mid (smallest song_ord); rows with a null or
    empty id are quarantined as missing_id, later copies of an id as duplicate_id."""
    rows = conform(read_raw(spark, path, fmt, rename), schemas.SONGS)
    from tunesift.operators.catalog import first_per_key

    keyed = rows.where(F.col("song_mid").isNotNull() & (F.col("song_mid") != ""))
    missing = rows.where(F.col("song_mid").isNull() | (F.col("song_mid") == "")).withColumn(
        "reason", F.lit("missing_id"))
    kept = first_per_key(keyed, ["song_mid"], [F.col("song_ord").asc_nulls_last()])
    dupes = keyed.join(kept.select("song_mid", F.col("song_ord").alias("_k")), "song_mid").where(
        ~F.col("song_ord").eqNullSafe(F.col("_k"))).drop("_k").withColumn("reason", F.lit("duplicate_id"))
    quarantine = missing.unionByName(dupes.select(missing.columns))
    return kept.select(schemas.SONGS.fieldNames()), quarantine


def load_interactions(spark: SparkSession, paths: list[str], fmt: str = "parquet",
                      rename: Mapping[str, str] | None = None) -> tuple[DataFrame | None, list[dict]]:
    """(log, report): every row of every file whose columns are the declared fifteen; files
    with other columns are rejected whole and listed in the report.

    Spark lists the files, so ``paths`` may lie in any store. Files with one schema are read together.
    """
    expected = set(schemas.INTERACTIONS.fieldNames())
    alike: dict[str, list[str]] = {}
    report = []
    for path in paths:
        for file in sorted(map(unquote, read_raw(spark, path, fmt).inputFiles())):
            raw = read_raw(spark, file, fmt, rename)
            found = set(raw.columns)
            report.append({"path": file, "status": "loaded" if found == expected else "rejected",
                           "missing": sorted(expected - found), "extra": sorted(found - expected)})
            if found == expected:
                alike.setdefault(raw.schema.json(), []).append(file)
    accepted = [conform(read_raw(spark, files, fmt, rename), schemas.INTERACTIONS) for files in alike.values()]
    if not accepted:
        return None, report
    log = accepted[0]
    for more in accepted[1:]:
        log = log.unionByName(more)
    return log, report


def load_users(spark: SparkSession, path: str, fmt: str = "parquet",
               rename: Mapping[str, str] | None = None) -> DataFrame:
    """Users with names and blacklists as exact text; any password column is dropped."""
    raw = read_raw(spark, path, fmt, rename)
    return conform(raw.drop("password"), schemas.USERS)


def factor_rows(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Both factor tables as (kind, id, bias, factors, valid)."""
    from tunesift.operators.factors import is_valid

    valid = is_valid(F.col("factors"), F.col("bias"))
    users = user_factors.select(F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("id"),
                                "bias", "factors", valid.alias("valid"))
    items = item_factors.select(F.lit("item").alias("kind"), F.col("song_mid").alias("id"),
                                "bias", "factors", valid.alias("valid"))
    return users.unionByName(items)
