"""Pipeline that transforms raw documents into packed training sequences.

Filters out toxic documents and documents in unidentified languages, deduplicates near-duplicate
documents, removes long repeated passages, then tokenizes and packs the result. Each stage takes
``(spark, docs, sf_dir)``; the classifiers are trained on the data directory ``sf_dir``. Every
stage except the last preserves the columns of ``docs`` and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from flightlake.llm import corpus
from flightlake.llm.frames import checkpoint_frame
from flightlake.llm.language import identify_language
from flightlake.llm.packing import pack_chunks
from flightlake.llm.repeats import remove_repeats
from flightlake.llm.simhash import drop_near_duplicates
from flightlake.llm.toxicity import score_toxicity

# Minimum language classifier confidence required to keep a document.
MIN_LANGUAGE_SCORE = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic. Null and empty texts are kept."""
    scored = score_toxicity(
        _pack_row_with_text(docs), corpus.train_toxicity_model(spark, sf_dir)
    )
    return scored.filter(col("score") < corpus.TOXICITY_THRESHOLD).select("row.*")


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, has no letters or is in an unidentified language.

    If the trained model has no languages, only null texts and texts without letters are dropped.
    """
    model = corpus.train_language_model(spark, sf_dir)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified = identify_language(_pack_row_with_text(docs), model)
    return identified.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and update ``n_chars`` if present.

    Documents are dropped if their text is null, is empty or becomes empty.
    """
    deduped = remove_repeats(docs, min_bytes=200).filter(col("text") != "")
    if "n_chars" in docs.columns:
        return deduped.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ``ids`` and position in a packed sequence.

    Null text is treated as empty.
    """
    packed = pack_chunks(corpus.build_training_chunks(docs), corpus.SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing after each stage."""
    docs = corpus.read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_frame(stage(spark, docs, sf_dir))
    return docs


def _pack_row_with_text(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct beside ``text`` to avoid column name collisions."""
    return docs.select(struct("*").alias("row"), "text")
