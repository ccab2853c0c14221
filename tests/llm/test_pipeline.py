"""The corpus pipeline on the small and the odd tables."""

import pytest
from pyspark.sql import functions as F


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stages_hand_on_documents(spark, request, which):
    from corpus_pipeline import STAGES

    folder = request.getfixturevalue(which)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert ids <= before and len(ids) > 0.6 * len(before), name
        if name != STAGES[-1][0]:
            assert docs.columns == columns
        before = ids


def test_no_documents(spark, small):
    from corpus_pipeline import STAGES

    none = spark.read.parquet(f"{small}/documents.parquet").where("false")
    for _, stage in STAGES:
        assert stage(spark, none, small).count() == 0


def test_columns_named_like_results_are_kept(spark, small):
    from corpus_pipeline import STAGES

    names = ["score", "selected", "items", "_row", "lang_pred", "fit", "expected_grade", "tail_probability", "n_words",
             "n_hit", "hit_spans", "a.b", "_others", "component_id", "fingerprint"]
    docs = spark.read.parquet(f"{small}/documents.parquet").select(
        "*", *(F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in names))
    strange = docs.limit(1).withColumn("doc_id", F.lit(-1).cast("long")).withColumn("text", F.lit("Η γλώσσα είναι παλιά " * 5))
    docs = docs.unionByName(strange.withColumn("lang", F.lit(None).cast("string")))
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, small).checkpoint()
        rows = docs.collect()
        assert all(r[own] == f"{own}{r['doc_id']}" for r in rows for own in names), name
        assert rows and -1 not in {r["doc_id"] for r in rows}
