"""Language identification by kernel ridge regression on a string kernel.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share,
normalised so that self-similarity is 1 (Popescu and Ionescu, "The Story of the Characters, the DNA
and the Native Language", 2013). Texts are lower-cased, and each run of non-letters is collapsed to
one space. The Nystroem method restricts each language's one-versus-rest regression to kernel values
against a few landmark texts, so training only needs to aggregate partial sums from each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from flightlake.llm.arrays import (
    byte_slices,
    map_slices,
    sorted_distinct,
    struct_array,
    utf8_bytes,
)
from flightlake.llm.characters import letter_table, padded_code_points
from flightlake.llm.frames import checkpoint_frame, with_struct_fields
from flightlake.llm.hashing import SubstringHasher

UNDETERMINED = "und"

# A slice's presence matrix has one row per text and one column per landmark n-gram.
_SLICE_LIMITS = {"max_bytes": 1 << 17, "max_rows": 64}
_GRAM_BITS = np.uint64(48)
_TRAINING_TASKS = 8

# Landmarks are sampled from texts up to this size, falling back to the shortest remaining texts.
_LANDMARK_BYTES = 2000


@dataclass(frozen=True)
class LanguageModel:
    """The sorted landmark n-gram hashes and their regression weights for each language."""

    languages: tuple[str, ...]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray


class SpectrumKernel:
    """Maps texts to feature vectors whose dot products are the normalised presence kernel."""

    def __init__(self, longest_gram: int) -> None:
        self._longest = longest_gram
        self._is_letter = letter_table()
        self._hasher = SubstringHasher()

    def gram_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and hashes of each text's distinct n-grams.

        Texts without letters have no n-grams.
        """
        _, rows, hashes = self._find(texts, np.zeros(0, np.uint64))
        return rows, hashes

    def vectors(self, texts: pa.Array, vocab: np.ndarray) -> np.ndarray:
        """Return each text's unit feature vector, projected onto the distinct ``vocab`` n-grams."""
        present, rows, _ = self._find(texts, vocab)
        counts = np.bincount(rows, minlength=len(texts)) + [
            np.count_nonzero(x) for x in present
        ]
        scale = np.maximum(counts, 1) ** -0.5
        return present * scale.astype(np.float32)[:, None]

    def _find(self, texts: pa.Array, vocab: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the ``vocab`` presence matrix, and rows and hashes of out-of-vocabulary n-grams.

        Only the out-of-vocabulary (OOV) n-grams have to be sorted for deduplication.
        """
        # Column 0 is a dummy column for all OOV n-grams.
        vocab_index = pd.Index(vocab)
        present = np.zeros((len(texts), 1 + len(vocab)), bool)

        def match_ngrams(chunk: np.ndarray, row_ids: np.ndarray) -> list[np.ndarray]:
            window, prefix_hashes = self._windows(chunk)
            row_start = row_ids.astype(np.intp) * present.shape[1]
            oov_keys = []
            for hashes in prefix_hashes:
                column = (vocab_index.get_indexer(hashes) + 1)[window]
                present.ravel()[row_start + column] = True
                oov = np.flatnonzero(column == 0)
                oov_keys.append(
                    row_ids[oov].astype(np.uint64) << _GRAM_BITS | hashes[window[oov]]
                )
            return oov_keys

        symbols, rows = self._symbols(texts)
        keys = np.zeros(0, np.uint64)
        step = 2 * _SLICE_LIMITS["max_bytes"]
        for i in range(0, len(rows), step):
            oov_keys = match_ngrams(
                symbols[i : i + step + self._longest - 1], rows[i : i + step]
            )
            keys = sorted_distinct(np.concatenate([keys, *oov_keys]))
        return (
            present[:, 1:],
            (keys >> _GRAM_BITS).view(np.int64),
            keys & ((1 << _GRAM_BITS) - 1),
        )

    def _symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Normalise texts to letters and spaces, returning the code points and their row indices.

        The code points are padded with trailing spaces to fill the last window.
        """
        code_points, offsets = padded_code_points(texts)
        is_letter = self._is_letter.take(code_points)
        keep = is_letter | np.roll(is_letter, 1)
        keep[offsets[:-1]] = np.logical_or.reduceat(is_letter, offsets[:-1])
        symbols = np.where(is_letter, code_points, ord(" "))[keep]
        rows = np.repeat(np.arange(len(texts), dtype=np.uint16), np.diff(offsets))[keep]
        return np.pad(symbols, (0, self._longest - 1), constant_values=ord(" ")), rows

    def _windows(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's window id, and the distinct windows' prefix hashes by length.

        A window is as long as the longest n-gram, so every n-gram is a prefix of one. Most windows
        repeat, so they are deduplicated to hash and look up their prefixes only once.
        """
        self._hasher.load(symbols)
        window_ids = pd.factorize(self._hasher.of_length(self._longest))[0]
        starts = np.empty(window_ids.max() + 1, np.intp)
        starts[window_ids] = np.arange(len(window_ids))
        # Consecutive spaces occur only at the end of a text, which a prefix must not cross.
        can_extend = (symbols[:-1] != ord(" ")) | (symbols[1:] != ord(" "))
        ends = np.tile(starts + 1, (self._longest, 1))
        for length in range(1, self._longest):
            ends[length] = ends[length - 1] + can_extend[ends[length - 1] - 1]
        return window_ids, self._hasher.between(starts, ends) >> (
            np.uint64(64) - _GRAM_BITS
        )


def fit_languages(
    docs: DataFrame,
    *,
    documents_per_language: int = 2000,
    landmarks: int = 128,
    longest_gram: int = 4,
    ridge: float = 0.1,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train on a hash sample of at most ``documents_per_language`` distinct texts per language.

    Texts are not truncated, and ``landmarks`` is split evenly across the languages. Rows with a
    null language or no letters are ignored. If no rows remain, the model has no languages.
    """
    labelled = docs.select(col(lang).cast("string"), text).toDF("lang", "text")
    labelled = labelled.dropna(subset="lang")
    counts = dict(labelled.groupBy("lang").count().limit(landmarks + 1).collect())
    if len(counts) > landmarks:
        raise ValueError(
            f"{landmarks} landmarks are too few to give every language one"
        )
    sample = checkpoint_frame(
        _sample_per_language(labelled, counts, documents_per_language)
    )

    length_key = greatest(F.length("text"), lit(_LANDMARK_BYTES))
    rank = row_number().over(Window.partitionBy("lang").orderBy(length_key, "ticket"))
    selected = sample.withColumn("rank", rank).where(
        col("rank") * len(counts) <= landmarks
    )
    selected = selected.toArrow().sort_by(
        [("lang", "ascending"), ("rank", "ascending")]
    )
    languages = tuple(sorted(set(selected["lang"].to_pylist())))
    if not languages:
        return LanguageModel(
            (), longest_gram, np.zeros(1, np.uint64), np.zeros((1, 0), np.float32)
        )

    texts = selected["text"].combine_chunks()
    vocab, basis = _landmark_basis(SpectrumKernel(longest_gram), texts)
    train = sample.repartitionById(
        _TRAINING_TASKS, (col("ticket") % _TRAINING_TASKS).cast("int")
    )
    partial_sums = train.sortWithinPartitions("ticket", "lang").mapInArrow(
        partial(_normal_equations, texts, languages, longest_gram), "sums array<double>"
    )
    total = partial_sums.toArrow()["sums"].to_numpy().sum().reshape(len(texts), -1)
    gram_matrix, targets = np.hsplit(total, [len(texts)])
    dual_coef, *_ = np.linalg.lstsq(
        gram_matrix + ridge * basis @ basis.T, targets, rcond=1e-9
    )
    # Scores are (vectors @ basis.T) @ dual_coef. Multiplying the last two first shrinks the model.
    return LanguageModel(
        languages, longest_gram, vocab, basis.T @ dual_coef.astype(np.float32)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Predict the language of each full text, adding or replacing ``lang_pred`` and ``score``.

    The score is the predicted language's fraction of the summed positive regression outputs. Rows
    get ``und`` with score 0 if the text is null or has no letters, or the model has no languages.
    Ties are broken alphabetically. Rows are scored independently.
    """

    def make_predictor() -> Callable[[pa.Array], pa.Array]:
        kernel = SpectrumKernel(model.longest_gram)
        labels = pa.array([UNDETERMINED, *model.languages])

        def predict(texts: pa.Array) -> pa.Array:
            vectors = kernel.vectors(texts, model.grams)
            outputs = (vectors @ model.weights).astype(np.float64)
            # Any text containing a letter shares at least the space unigram with the landmarks.
            undetermined = np.where(vectors.max(axis=1) > 0, -np.inf, np.inf)
            label_idx = np.column_stack([undetermined, outputs]).argmax(axis=1)
            clipped = np.maximum(outputs, 0)
            scores = clipped.max(axis=1, initial=0) / np.maximum(
                clipped.sum(axis=1), 1e-30
            )
            return struct_array(lang_pred=labels.take(label_idx), score=scores)

        return predict

    prediction = map_slices(
        make_predictor,
        "lang_pred string, score double",
        utf8_bytes(text),
        **_SLICE_LIMITS,
    )
    return with_struct_fields(docs, prediction)


def _sample_per_language(
    labelled: DataFrame, counts: dict[str, int], size: int
) -> DataFrame:
    """Sample up to ``size`` distinct texts per language, taking the lowest hashes (``ticket``).

    A hash threshold limits the shuffle to about twice that many rows.
    """
    max_hash = (1 << 63) - 1
    thresholds = map_from_arrays(
        lit(list(counts)).cast("array<string>"),
        lit([min(1.0, 2 * size / count) * max_hash for count in counts.values()]),
    )
    df = labelled.withColumn("ticket", shiftrightunsigned(xxhash64("text"), 1))
    df = df.where(
        (col("ticket") <= thresholds[col("lang")]) & col("text").rlike(r"\p{L}")
    )
    deduplicated = df.groupBy("lang", "ticket").agg(
        utf8_bytes(F.min("text")).alias("text")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("ticket"))
    return deduplicated.withColumn("rank", rank).where(col("rank") <= size).drop("rank")


def _landmark_basis(
    kernel: SpectrumKernel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    vocab = sorted_distinct(kernel.gram_sets(texts)[1])
    return vocab, kernel.vectors(texts, vocab)


def _normal_equations(
    landmarks: pa.Array,
    languages: tuple[str, ...],
    longest_gram: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial K'K and K'Y, for kernel values K and one-hot targets Y."""
    kernel = SpectrumKernel(longest_gram)
    vocab, basis = _landmark_basis(kernel, landmarks)
    sums = np.zeros((len(landmarks), len(landmarks) + len(languages)))
    for batch in batches:
        for rows in byte_slices(batch["text"], **_SLICE_LIMITS):
            values = (kernel.vectors(batch["text"][rows], vocab) @ basis.T).astype(
                np.float64
            )
            labels = batch["lang"][rows].to_numpy(zero_copy_only=False)
            sums += values.T @ np.hstack(
                [values, labels[:, None] == np.array(languages, object)]
            )
    yield pa.RecordBatch.from_pydict({"sums": [sums.ravel()]})
