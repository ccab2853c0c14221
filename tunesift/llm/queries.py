"""Queries over whole tables: each reads its tables from a folder and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunesift.llm.alignment import align_vocabularies
from tunesift.llm.chat_format import format_chats, formatted, gather_messages, loss_text, read_turns
from tunesift.llm.decontamination import find_benchmark_passages
from tunesift.llm.embedding_dedup import link_embeddings
from tunesift.llm.kd_shards import shard_documents
from tunesift.llm.language import identify_languages, train_language_model
from tunesift.llm.lattice import score_texts
from tunesift.llm.packing import pack_documents
from tunesift.llm.personal_data import CONTACT_KINDS, find_personal_data
from tunesift.llm.quality import grade_documents, train_grade_model
from tunesift.llm.simhash import simhash_groups
from tunesift.llm.source_terms import audit_sources
from tunesift.llm.subwords import read_file
from tunesift.llm.url_rules import SPAM_PATTERNS, judge_urls, rule_table

#: Ratings from 0 to 2: toxic texts, texts of low quality, good texts.
GOOD_GRADE = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remainder(column: str, divisor: int):
    """crc32 of an id written as text, modulo ``divisor``: a fixed split of documents."""
    return F.crc32(F.col(column).cast("string")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; machines learn from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(remainder("doc_id", 4) == 2, F.lit(False)))
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def ratings(labels: DataFrame) -> DataFrame:
    """Labels as grades 0, 1 and 2; where a missing label leaves the grade open, null."""
    grade = (F.when(F.col("toxic") == 1, 0).when(F.col("toxic").isNull(), None)
             .when(F.col("quality") == 0, 1).when(F.col("quality") == 1, GOOD_GRADE))
    return labels.select("doc_id", grade.alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether it is selected as good text.

    One document in five is held out of the fit, so that accuracy can be measured on it.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)))
    model = train_grade_model(docs.where(~F.col("held_out")), ratings(table(spark, folder, "labels")))
    return grade_documents(docs, model, GOOD_GRADE).drop("text")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it is in."""
    groups = simhash_groups(table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of ten words from a benchmark item."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names: the byte-level one unless another is named."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 subwords, related texts side by side."""
    pieces = pack_documents(table(spark, folder, "documents"), vocabulary_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


#: Sites with their own verdict; other pages are judged by the spam patterns.
SITE_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
              ("allow", "com/fr/"), ("block", "com/de/"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its address."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(pages, SITE_RULES, SPAM_PATTERNS)).drop("url")


def chat_digests(rows: DataFrame) -> DataFrame:
    """Digests of every formatted chat, read back from the formatted text and its loss mask.

    ``rows`` has conv_id, turn, role and text. Digests equal those of the source where nothing
    was lost or moved.
    """
    chats = format_chats(gather_messages(rows)).select(
        "conv_id", formatted(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("loss"))
    chats = chats.withColumn("turns", read_turns(F.col("formatted")))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """40 shards of nearly equal bytes, each narrow in length, source and language."""
    docs = table(spark, folder, "documents")
    order = lambda name: F.pmod(F.xxhash64(F.col(name)), F.lit(1 << 20))  # one number for each name
    placed = shard_documents(docs, {"length": F.log1p(F.octet_length("text")), "source": order("source"),
                                    "language": order("lang")}, shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every vector at a cosine of 0.9 or more, and the group it is in."""
    return link_embeddings(table(spark, folder, "embeddings"), least_cosine=0.9)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by the lattice; one in seven is held out of the fit."""
    held_out = F.coalesce(remainder("doc_id", 7) == 2, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("trains"))
    scored = score_texts(docs, read_file(spark, vocabulary_path("byte_bpe_50k.tiktoken")))
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Which tokens of a byte-level and a sentencepiece vocabulary stand for the same bytes of each document."""
    aligned = align_vocabularies(table(spark, folder, "documents"), vocabulary_path(),
                                 vocabulary_path("piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of every source are from those of each other one in its language, and the telling terms."""
    return audit_sources(table(spark, folder, "documents"))


def personal_data_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest of the contact details among it."""
    found = find_personal_data(table(spark, folder, "documents"))
    of_kind = lambda *kinds: F.filter("spans", lambda span: span["kind"].isin(*kinds))
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in CONTACT_KINDS]
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", *(
        span[part].cast("string") for part in ("kind", "start", "stop")))), ",")
    return found.select("doc_id", *counts, F.sha2(listed(of_kind(*CONTACT_KINDS)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
