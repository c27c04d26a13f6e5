"""Tag toxic spans with a conditional random field (CRF) and score documents for toxicity.

A word is a run of Unicode letters. The tagger is trained on texts annotated with toxic spans.
When only document-level labels are available, ``mark_spans`` derives the annotations first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from flightlake.llm.arrays import (
    byte_slices,
    flatten_lists,
    list_array,
    map_slices,
    sorted_distinct,
    struct_array,
    utf8_bytes,
)
from flightlake.llm.characters import letter_table, padded_code_points
from flightlake.llm.crf import FEATURE_BITS, ChainCrf
from flightlake.llm.frames import long_array, checkpoint_frame, with_struct_fields
from flightlake.llm.hashing import SubstringHasher

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_STEM_LENGTHS = (4, 5)

# A stem is frequent in a text if it repeats and accounts for at least this fraction of the words.
_FREQUENT_STEM_THRESHOLD = 0.005


@dataclass(frozen=True)
class ToxicityModel:
    """A trained tagger in sparse form. Hashing limits it to ``2 ** FEATURE_BITS`` weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transition: float

    @classmethod
    def of(cls, crf: ChainCrf) -> ToxicityModel:
        """Build a sparse model from the CRF's non-zero weights."""
        nonzero_idx = np.flatnonzero(crf.weights).astype(np.int32)
        return cls(nonzero_idx, crf.weights[nonzero_idx], crf.bias, crf.transition)

    def expand(self) -> ChainCrf:
        """Return the equivalent CRF with a dense weight vector."""
        dense = ChainCrf.untrained().weights
        dense[self.features] = self.weights
        return ChainCrf(dense, self.bias, self.transition)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 20_000,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
) -> ToxicityModel:
    """Train a tagger on the 0/1 labels of a hash sample of at most ``max_documents`` documents.

    Labels with a null id or value are ignored, and texts are deduplicated. Unless the sample has
    both toxic and clean examples, the model tags nothing as toxic.
    """
    sample = (
        labels.select(doc_id, col(toxic).cast("boolean"))
        .toDF("doc_id", "toxic")
        .dropna()
    )
    sample = sample.orderBy(xxhash64("doc_id"), "toxic").limit(max_documents)
    labelled = (
        docs.select(doc_id, text)
        .toDF("doc_id", "text")
        .join(broadcast(sample), "doc_id")
    )
    return fit_tagger(mark_spans(labelled))


def mark_spans(
    labelled: DataFrame,
    min_precision: float = 0.9,
    min_odds: float = 10.0,
    passes: int = 3,
) -> DataFrame:
    """Derive ``(text, spans)`` from a ``(text, toxic)`` sample, one row per near-duplicate group.

    An indicator is a word, a stem, or a stem frequent within a text, that predicts toxic documents
    with at least ``min_precision``. Its likelihood ratio against the base rate must reach
    ``min_odds`` times the document count, since larger samples have more chance matches. Each of
    the ``passes`` excludes toxic documents already covered by an indicator, so that rarer ones can
    be detected. A toxic document's spans are the words that match an indicator. Near-duplicates
    count once; otherwise all their rare words would look like indicators.
    """
    hashes = _map_words(
        _indicators_and_minhash, "clues array<bigint>, family bigint", "text"
    )
    hashed = with_struct_fields(labelled.select("text", "toxic"), hashes)
    first_row = F.min(struct("text", "toxic", "clues"))
    examples = checkpoint_frame(
        hashed.groupBy("family", "toxic").agg(first_row.alias("row")).select("row.*")
    )

    indicators = np.zeros(0, np.int64)
    for _ in range(passes):
        is_covered = col("toxic") & arrays_overlap("clues", long_array(indicators))
        new_indicators = _select_toxic_indicators(
            examples.filter(~is_covered), min_precision, min_odds
        )
        if not len(new_indicators):
            break
        indicators = np.append(indicators, new_indicators)

    def find_spans(words: _WordBatch) -> pa.Array:
        return words.spans(np.isin(words.clues, indicators).any(axis=0))

    toxic_text = when(col("toxic"), col("text"))
    return examples.select(
        "text", _map_words(find_spans, _SPANS_TYPE, toxic_text).alias("spans")
    )


def fit_tagger(annotated: DataFrame, max_documents: int = 3000) -> ToxicityModel:
    """Train a tagger on ``text`` and its toxic ``spans``, given as ``(start, end)`` in code points.

    A single task trains on a hash sample of at most ``max_documents`` whole texts, half with spans
    and half without. Null text and null spans are treated as empty.
    """
    annotated = checkpoint_frame(
        annotated.select(utf8_bytes("text").alias("text"), "spans")
    )
    has_spans = coalesce(size("spans") > 0, lit(False))
    positives, negatives = (
        annotated.filter(condition).orderBy(xxhash64("text")).limit(max_documents // 2)
        for condition in (has_spans, ~has_spans)
    )
    sample = positives.unionByName(negatives).repartition(1)
    trained = sample.sortWithinPartitions("text", "spans").mapInArrow(
        _train,
        "features array<int>, weights array<float>, bias double, transition double",
    )
    model_table = trained.toArrow()
    if not model_table.num_rows:
        return ToxicityModel.of(ChainCrf.untrained())
    return ToxicityModel(*(column.to_numpy()[0] for column in model_table.columns))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1, and toxic ``spans`` as code point offsets.

    A span is a run of words that each have a toxicity probability above 0.5. The score is the
    probability that any word is toxic (noisy-OR), with word probabilities squared first so that
    small values don't accumulate over thousands of clean words. Text that is null or has no letters
    scores 0 and has no spans. Rows are scored independently, and existing ``score`` and ``spans``
    columns are overwritten.
    """

    def build_scorer() -> Callable[[pa.Array], pa.Array]:
        read_words = _build_word_reader()
        crf = model.expand()

        def score_batch(texts: pa.Array) -> pa.Array:
            words = read_words(texts)
            toxic_probs, _ = crf.marginals(words.features(), words.continues())
            surprisal = -np.log1p(-np.minimum(toxic_probs**2, 1 - 1e-12))
            scores = -np.expm1(
                -np.bincount(words.row, surprisal, len(texts)).astype(float)
            )
            return struct_array(score=scores, spans=words.spans(toxic_probs > 0.5))

        return score_batch

    scored = map_slices(
        build_scorer, f"score double, spans {_SPANS_TYPE}", utf8_bytes(text)
    )
    return with_struct_fields(docs, scored)


def _select_toxic_indicators(
    examples: DataFrame, min_precision: float, min_odds: float
) -> np.ndarray:
    """Return the indicator hashes that predict toxicity, or none if either class is missing."""
    num_examples, base_rate = examples.agg(
        count("*"), avg(col("toxic").cast("int"))
    ).first()
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64)
    counts = examples.select("toxic", explode("clues").alias("clue")).groupBy("clue")
    counts = counts.agg(count_if("toxic").alias("toxic"), count("*").alias("all"))
    precision = col("toxic") / col("all")
    clean_count = col("all") - col("toxic")
    log_ratio = col("toxic") * F.log(precision / base_rate) + coalesce(
        clean_count * F.log((1 - precision) / (1 - base_rate)), lit(0.0)
    )
    significant = counts.filter(
        (precision >= min_precision) & (log_ratio >= log(min_odds * num_examples))
    )
    return significant.filter(precision > base_rate).toArrow()["clue"].to_numpy()


class _WordBatch(NamedTuple):
    """The flattened words of a batch of texts. ``clues`` holds the word and stem hashes."""

    texts: int
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    clues: np.ndarray

    def continues(self) -> np.ndarray:
        return np.diff(self.row, prepend=-1) == 0

    def features(self) -> np.ndarray:
        """Return hashed features per word: the word, its stems, and its left and right bigrams."""
        word_hash = self.clues[0]
        has_prev = self.continues()
        prev_hash = np.roll(word_hash, 1) * has_prev
        next_hash = np.roll(word_hash * has_prev, -1)
        hashes = np.vstack(
            [self.clues, 31 * word_hash + prev_hash, 37 * word_hash + next_hash]
        )
        return (hashes.view(np.uint64) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Merge consecutive words selected by ``mask`` into a list of spans for each text."""
        extends_span = mask & np.roll(mask, 1) & self.continues()
        is_first = mask & ~extends_span
        is_last = mask & ~np.roll(extends_span, -1)
        runs = struct_array(start=self.start[is_first], end=self.end[is_last])
        return list_array(runs, self.row[is_first], self.texts)

    def overlapping(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the words that overlap any span in their text."""
        flat_spans, row = flatten_lists(spans)
        start, end = (row << 32 | field.to_numpy() for field in flat_spans.flatten())
        deltas = np.zeros(len(self.row) + 1, np.int64)
        np.add.at(
            deltas, np.searchsorted(self.row << 32 | self.end, start, side="right"), 1
        )
        np.add.at(deltas, np.searchsorted(self.row << 32 | self.start, end), -1)
        return np.cumsum(deltas)[:-1] > 0


def _build_word_reader() -> Callable[[pa.Array], _WordBatch]:
    return partial(_read_words, letter_table(), SubstringHasher())


def _read_words(
    is_letter: np.ndarray, hasher: SubstringHasher, texts: pa.Array
) -> _WordBatch:
    code_points, offsets = padded_code_points(texts)
    start, end = (
        (np.flatnonzero(np.diff(is_letter.take(code_points))) + 1).reshape(-1, 2).T
    )
    row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, offsets)))
    hasher.load(code_points)
    ends = [end, *(np.minimum(end, start + length) for length in _STEM_LENGTHS)]
    hashes = [hasher.between(start, stop) * (2 * i + 1) for i, stop in enumerate(ends)]
    frequency_hashes = [
        np.where(_is_frequent_stem(stems, row), ~stems, stems) for stems in hashes[1:]
    ]
    indicators = np.stack([*hashes, *frequency_hashes])
    text_start = offsets[row] + 1
    return _WordBatch(
        len(texts), row, start - text_start, end - text_start, indicators.view(np.int64)
    )


def _is_frequent_stem(stems: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Return a mask of the words whose stem is repeated frequently within their text."""
    keys = stems + row.view(np.uint64)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return (
        counts[inverse]
        >= np.maximum(2, _FREQUENT_STEM_THRESHOLD * np.bincount(row))[row]
    )


def _map_words(
    func: Callable[[_WordBatch], pa.Array], result_type: str, text: Column | str
) -> Column:
    def build_mapper() -> Callable[[pa.Array], pa.Array]:
        read_words = _build_word_reader()
        return lambda texts: func(read_words(texts))

    return map_slices(build_mapper, result_type, utf8_bytes(text))


def _indicators_and_minhash(words: _WordBatch) -> pa.Array:
    """Return each text's distinct candidate indicators and the MinHash of its 5-word shingles."""
    indicators, minhashes = [], []
    for text_hashes in np.split(
        words.clues, np.searchsorted(words.row, range(1, words.texts)), axis=1
    ):
        shingles = text_hashes[0]
        for _ in range(min(5, len(shingles)) - 1):
            shingles = 1_000_003 * shingles[:-1] + shingles[1:] * 2
        indicators.append(sorted_distinct(text_hashes.ravel()))
        minhashes.append(shingles.min(initial=np.iinfo(np.int64).max))
    return struct_array(
        clues=pa.array(indicators, pa.list_(pa.int64())), family=np.array(minhashes)
    )


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read_words = _build_word_reader()
    chunks = []
    crf = ChainCrf.untrained()
    for batch in batches:
        for row_slice in byte_slices(batch["text"]):
            words = read_words(batch["text"][row_slice])
            tags = words.overlapping(batch["spans"][row_slice])
            chunks.append((words.features(), words.continues(), tags))
    if chunks:
        crf.fit(*(np.hstack(arrays) for arrays in zip(*chunks, strict=True)))
        yield pa.RecordBatch.from_pylist([vars(ToxicityModel.of(crf))])
