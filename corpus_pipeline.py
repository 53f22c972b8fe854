"""From raw documents to token ids: the corpus operators in a row.

Every stage works on all documents that the stage before kept, and its
decisions take effect: the next stage reads what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm import bpe, decontamination, language_id, near_duplicates, secret_scan
from canvass.llm.work_tables import WorkTables
from canvass.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language and drop those whose language is not certain."""
    found = language_id.identify_languages(docs, language_id.learn_dictionaries(docs))
    return (found.where("lang_accepted").withColumn("lang", F.col("lang_pred")).select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return decontamination.find_contamination(docs, benchmark).where("NOT contaminated").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with its secrets blanked out."""
    found = secret_scan.scan_secrets(docs).withColumn("text", F.col("redacted_text"))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every remaining document, which decode to its text again."""
    vocabulary = bpe.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode_documents(docs, vocabulary)
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's rows."""
    tables = WorkTables(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        before, docs = docs, tables.write(stage(spark, docs, sf_dir))
        tables.drop(before)
    return docs
