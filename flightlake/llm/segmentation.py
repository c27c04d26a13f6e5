"""Word segmentation of concatenated names, such as ``cheapflights``, using a unigram model."""

from __future__ import annotations

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    when,
)

from flightlake.llm.arrays import map_slices
from flightlake.llm.frames import checkpoint_frame

# A DNS label has at most 63 characters, so longer letter sequences are split into several names.
_NAME_PATTERN = r"\p{L}{1,63}"

# The probability of an out-of-vocabulary word is divided by this factor for each letter.
_UNKNOWN_LETTER_ODDS = 10.0


def extract_names(text: Column | str) -> Column:
    """Extract lowercased letter sequences from a text. Null text returns an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(_NAME_PATTERN), 0)


def count_words(texts: DataFrame, text: Column | str = "text") -> DataFrame:
    """Return word frequencies across all texts as ``(word, count)`` rows."""
    return (
        texts.select(explode(extract_names(text)).alias("word")).groupBy("word").count()
    )


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return the most likely split of each distinct, non-empty ``name`` as ``(name, words)``.

    The names' substrings are joined with ``word_counts``, so the vocabulary can be of any size.
    """
    counts = checkpoint_frame(
        word_counts.select("word", "count").filter(col("count") > 0)
    )
    total = counts.agg(F.sum("count")).first()[0] or 0

    substrings = (
        names.select("name", explode(sequence(lit(1), length("name"))).alias("at"))
        .withColumn(
            "letters", explode(sequence(lit(1), length("name") - col("at") + 1))
        )
        .select("name", substring("name", col("at"), col("letters")).alias("word"))
    )
    known_words = collect_set(when(isnotnull("count"), struct("word", "count")))
    lattices = (
        substrings.join(counts, "word", "left")
        .groupBy("name")
        .agg(known_words.alias("known"))
    )

    def segment_batch(encoded_names: pa.Array, word_lists: pa.Array) -> pa.Array:
        splits = [
            viterbi_split(
                name.decode(), {entry["word"]: entry["count"] for entry in words}, total
            )
            for name, words in zip(
                encoded_names.to_pylist(), word_lists.to_pylist(), strict=True
            )
        ]
        return pa.array(splits, pa.list_(pa.string()))

    words = map_slices(
        lambda: segment_batch, "array<string>", col("name").cast("binary"), col("known")
    )
    return lattices.select("name", words.alias("words"))


def viterbi_split(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Find the most probable word sequence using Viterbi. Ties prefer the earlier split point."""
    word_penalty = math.log(total + 2)
    letter_penalty = math.log(_UNKNOWN_LETTER_ODDS)

    def cost(word: str) -> float:
        return word_penalty + (
            -math.log(counts[word]) if word in counts else letter_penalty * len(word)
        )

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min((best[start][0] + cost(name[start:end]), start) for start in range(end))
        )
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]
