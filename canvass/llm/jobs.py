"""Jobs that apply the corpus operators to the tables of a folder.

Each takes ``(spark, tables_dir)``, reads ``documents`` and, where it needs
them, ``labels`` or ``benchmark``, and returns one row per document with ids,
counts and digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm import (bpe, decontamination, language_id, licences, line_rules, lm_scoring, near_duplicates,
                         quality_model, repeated_passages, secret_scan, sharding)
from canvass.sources.tables import table_path

SHARDS = 40
VOCABULARY_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _sha256(text: F.Column) -> F.Column:
    return F.sha2(text.cast("binary"), 256)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents into 40 shards of nearly equal bytes, equal texts together."""
    placed = sharding.assign_shards(_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def classify_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by its perplexity under a model of the texts labelled good and not toxic."""
    trusted = _table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0")
    judged = quality_model.judge_quality(_table(spark, tables_dir, "documents"), trusted)
    return judged.withColumnRenamed("id", "doc_id")


def find_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the licences that each document's paragraphs declare."""
    # By text as well as id, so that rows that share an id keep their own notices.
    documents = _table(spark, tables_dir, "documents").select("doc_id", repeated_passages.text_key().alias("key"), "text")
    notices = (licences.scan_licences(documents, "key").groupBy(F.col("id").alias("key"))
               .agg(F.count_distinct("paragraph", "family").alias("n_notices"),
                    F.array_sort(F.collect_set("family")).alias("families"),
                    F.min("paragraph").alias("first_paragraph")))
    return (documents.select("doc_id", "key").join(notices, "key", "left")
            .select("doc_id", F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
                    F.coalesce(F.array_join("families", ","), F.lit("")).alias("families"), "first_paragraph"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a bigram model of the documents outside the held-out fold."""
    documents = _table(spark, tables_dir, "documents")
    fold = [language_id.is_held_out(F.col("doc_id"), 7, k) for k in (2, 3)]
    scores = lm_scoring.score_texts(documents, ~fold[0], fold[1])
    return scores.withColumnRenamed("id", "doc_id").select(
        "doc_id", fold[0].alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name each document's language, having learned from two of three folds."""
    documents = _table(spark, tables_dir, "documents")
    held_out = language_id.is_held_out(F.col("doc_id"), 3, 1)
    dictionaries = language_id.learn_dictionaries(documents.where(~held_out))
    found = language_id.identify_languages(documents.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_accepted").alias("accepted"))


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name each document's group of near copies and the one document of it to keep."""
    linked = near_duplicates.link_components(_table(spark, tables_dir, "documents"))
    return linked.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tell which documents hold passages of the benchmark, and how much of them that is."""
    found = decontamination.find_contamination(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                               _table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        _sha256(F.array_join(items, ",")).alias("items_sha256"), "contaminated")


def scan_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the secrets of every document and list their spans."""
    found = secret_scan.scan_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s["depth"] == 0)

    def count(kind: str) -> F.Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def spans(secrets: F.Column) -> F.Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, secret_scan.KINDS), _sha256(spans(plain)).alias("base_sha256"),
                        spans(F.col("secrets")).alias("spans"))


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document, clean it line by line, and tell whether to keep it."""
    judged = line_rules.apply_line_rules(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def encode_and_decode_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode every document with a public BPE vocabulary and decode it again.

    The vocabulary file defaults to ``byte_bpe_50k.json`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    vocabulary = bpe.read_vocabulary(
        spark, vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    decoded = bpe.decode_documents(bpe.encode_documents(documents, vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          bpe.ids_digest("token_ids").alias("ids_sha256"),
                          _sha256(F.col("decoded_text")).alias("decoded_sha256"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tell how much of every document is left without the passages of 400 bytes that occur elsewhere too."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = repeated_passages.find_repeats(documents).select("text_key", "spans", "kept_sha256")
    text = F.coalesce("text", F.lit(""))
    whole = documents.select("doc_id", repeated_passages.text_key().alias("text_key"),
                             F.octet_length(text).cast("long").alias("n_bytes"), _sha256(text).alias("text_sha256"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return whole.join(found, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce(removed, F.lit(0)).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "text_sha256").alias("kept_sha256"))
