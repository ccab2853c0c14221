"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept, is written as a table in the shared
output folder and read again, so a lost executor repeats a part of one stage only. Stages need
the columns doc_id and text and pass all columns of documents on, whatever else they are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunesift.llm.decontamination import find_benchmark_passages
from tunesift.llm.language import UNKNOWN, identify_languages, train_language_model
from tunesift.llm.packing import pack_documents
from tunesift.llm.quality import grade_documents, train_grade_model
from tunesift.llm.queries import GOOD_GRADE, ratings, table, vocabulary_path
from tunesift.llm.simhash import simhash_groups
from tunesift.session import new_run_dir

def _core(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns as one, which operators pass on whatever these are called."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _restored(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of ``_core(docs)`` with the columns that ``docs`` has."""
    return kept.select(*(F.col(name) if name in ("doc_id", "text") else F.col("_others").getField(name).alias(name)
                         for name in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those that fit no language of the labelled ones.

    Null and empty texts go. Repeated rows and ids are judged one by one. If no text is labelled, none is known and all go.
    """
    model = train_language_model(docs.select("doc_id", "text", "lang"))
    judged = identify_languages(_core(docs), model)
    return _restored(judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("fit") > 0)), docs)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic texts and texts of low quality, as learned from the rated ones.

    An empty or null text is graded by what empty texts have in common with the rated ones. Equal texts get equal
    grades. Without ratings all stay.
    """
    model = train_grade_model(docs.select("doc_id", "text"), ratings(table(spark, folder, "labels")))
    return _restored(grade_documents(_core(docs), model, GOOD_GRADE).where("selected"), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies, and one row of it.

    Texts without words are copies of each other. Rows without an id can't be told apart and all stay.
    """
    copies = simhash_groups(docs.select("doc_id", "text"), shingle_words=3, max_bits=2).where("doc_id <> component_id")
    kept = _core(docs).join(copies.select("doc_id").distinct(), "doc_id", "left_anti")
    return _restored(kept.where("doc_id is not null").dropDuplicates(["doc_id"])
                     .unionByName(kept.where("doc_id is null")), docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a shorter item whole.

    Null and empty texts hold none and stay. Repeated rows are judged alike.
    """
    found = find_benchmark_passages(_core(docs), table(spark, folder, "benchmark"), window=10)
    return _restored(found.where("n_hit = 0"), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill sequences of 1024 subwords; one row for each piece of a document, with its ids.

    A null or empty text is packed as its end. Each of several rows with one id is packed on its own.
    """
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the packed pieces."""
    docs, out = table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for place, (name, stage) in enumerate(STAGES):
        path = f"{out}/{place}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
