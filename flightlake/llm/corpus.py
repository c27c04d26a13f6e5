"""Read corpus tables from a data directory and train classifiers on them.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from flightlake.llm.language import LanguageModel, fit_languages
from flightlake.llm.packing import chunk_documents
from flightlake.llm.tokens import token_ids, tokenizer_file
from flightlake.llm.toxicity import ToxicityModel, fit_toxicity

TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 1024
TOKENIZER = "byte_bpe_50k.json"

# Marks the end of each document in a packed sequence.
SEPARATOR_ID = 2


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def held_out() -> Column:
    """Return whether a document is in the deterministic 25% holdout set. False for a null ID."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity tagger on the labelled documents, excluding the holdout set."""
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(read_corpus(spark, data_dir), labels)


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language classifier on the documents, excluding the holdout set."""
    return fit_languages(read_corpus(spark, data_dir).filter(~held_out()))


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit a sequence, each with an ``ids_crc32`` checksum."""
    ids = token_ids("text", tokenizer_file(TOKENIZER), end_id=SEPARATOR_ID)
    chunks = chunk_documents(docs.select("doc_id", ids.alias("ids")), SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", crc32("ids"))
