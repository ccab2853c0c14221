"""Ingest jobs: raw exports in, clean tables written as versions, reports out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunesift import schemas
from tunesift.session import new_run_dir
from tunesift.sources import ingest as ing
from tunesift.sources.snapshot import VersionedTable
from tunesift.sources.tables import Tables, table_path


def ingest_songs(spark: SparkSession, base: str) -> DataFrame:
    """The raw catalog loaded under its schema, repeats and keyless rows quarantined, the
    clean catalog written and read back."""
    catalog, quarantine = ing.load_songs(spark, table_path(base, "songs"))
    out = new_run_dir(spark, "ingest_songs")
    VersionedTable(spark, f"{out}/quarantine").write(quarantine)
    table = VersionedTable(spark, f"{out}/songs", schemas.SONGS)
    table.write(catalog)
    return table.read()


INGEST_SONGS_SQL = """
SELECT song_ord, song_mid, song, singer, genre, tags, total_plays FROM songs
WHERE song_mid IS NOT NULL AND song_mid <> ''
QUALIFY row_number() OVER (PARTITION BY song_mid ORDER BY song_ord) = 1"""


def ingest_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Every log row loaded under the declared schema and written as a table."""
    log, report = ing.load_interactions(spark, [table_path(base, "interactions")])
    out = new_run_dir(spark, "ingest_interactions")
    spark.createDataFrame(report, "path string, status string, missing array<string>, "
                                  "extra array<string>").write.parquet(f"{out}/report")
    table = VersionedTable(spark, f"{out}/interactions", schemas.INTERACTIONS)
    table.write(log)
    return table.read()


INGEST_INTERACTIONS_SQL = "SELECT * FROM interactions"


def ingest_users(spark: SparkSession, base: str) -> DataFrame:
    """Member accounts with exact text names and blacklists, written as a table."""
    users = ing.load_users(spark, table_path(base, "users"))
    table = VersionedTable(spark, f"{new_run_dir(spark, 'ingest_users')}/users", schemas.USERS)
    table.write(users)
    return table.read()


INGEST_USERS_SQL = "SELECT user_id, user_name, blacklist FROM users"


def load_factors(spark: SparkSession, base: str) -> DataFrame:
    """Both factor tables with a validity flag; invalid counts per kind are written as a report."""
    t = Tables(spark, base)
    rows = ing.factor_rows(t.user_factors, t.item_factors)
    out = new_run_dir(spark, "load_factors")
    (rows.groupBy("kind").agg(F.count(F.when(~F.col("valid"), 1)).alias("invalid"),
                              F.count(F.lit(1)).alias("rows"))
     .write.parquet(f"{out}/report"))
    return rows


LOAD_FACTORS_SQL = """
SELECT 'user' AS kind, CAST(user_id AS VARCHAR) AS id, bias, factors,
       coalesce(len(factors) = 10 AND list_count(factors) = 10
                AND NOT list_bool_or(list_transform(factors, lambda x: isnan(x)))
                AND bias IS NOT NULL AND NOT isnan(bias), false) AS valid FROM user_factors
UNION ALL
SELECT 'item', song_mid, bias, factors,
       coalesce(len(factors) = 10 AND list_count(factors) = 10
                AND NOT list_bool_or(list_transform(factors, lambda x: isnan(x)))
                AND bias IS NOT NULL AND NOT isnan(bias), false) FROM item_factors"""
