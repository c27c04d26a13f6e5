"""Queries that run each corpus operator on a full table in a data directory (see ``corpus``).

Large outputs are reported as checksums, which are sufficient to compare two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
)

from flightlake.llm import bpe, corpus
from flightlake.llm.corpus import held_out, read_corpus
from flightlake.llm.frames import with_struct_fields
from flightlake.llm.language import identify_language
from flightlake.llm.neighbours import build_index, nearest_neighbours
from flightlake.llm.packing import pack_chunks
from flightlake.llm.prefix_table import Vocabulary
from flightlake.llm.repeats import remove_repeats_with_spans
from flightlake.llm.segmentation import count_words
from flightlake.llm.simhash import near_duplicate_groups
from flightlake.llm.token_files import read_token_files, write_token_files
from flightlake.llm.tokens import id_count, token_ids, tokenizer_file
from flightlake.llm.toxicity import score_toxicity
from flightlake.llm.urls import classify_urls, parse_url_rules
from flightlake.sources.scratch import new_scratch_path

URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity score and toxic spans for each document."""
    docs = read_corpus(spark, data_dir)
    return score_toxicity(docs, corpus.train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= corpus.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def token_file_index(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the documents as Huffman-coded token files and return an index of their contents."""
    target = target or new_scratch_path(spark, "tokens")
    ids = token_ids("text", tokenizer_file(corpus.TOKENIZER), end_id=0)
    write_token_files(
        read_corpus(spark, data_dir).select("doc_id", ids.alias("ids")), target
    )
    return read_token_files(spark, target).select(
        "doc_id",
        "start",
        id_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify page URLs as allowed or blocked, segmenting hosts with the pages' word counts."""
    pages = read_corpus(spark, data_dir, "pages")
    word_counts = count_words(pages, regexp_replace("html", "<[^<>]*>", " "))
    verdicts = classify_urls(
        pages.select("page_id", "url"), parse_url_rules(spark, URL_RULES), word_counts
    )
    return verdicts.drop("url")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate group for each document."""
    groups = near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted language for each document."""
    docs = read_corpus(spark, data_dir)
    return identify_language(docs, corpus.train_language_model(spark, data_dir)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings."""
    deduped = remove_repeats_with_spans(
        read_corpus(spark, data_dir).select("doc_id", "text"), min_bytes=200
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE, then decode the token ids."""
    vocabulary = Vocabulary.from_file(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = read_corpus(spark, data_dir)
    return with_struct_fields(docs, bpe.round_trip("text", vocabulary)).select(
        "doc_id",
        id_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1024-token sequences and return each chunk's placement."""
    chunks = corpus.build_training_chunks(read_corpus(spark, data_dir)).drop("ids")
    return pack_chunks(chunks, corpus.SEQUENCE_TOKENS)
