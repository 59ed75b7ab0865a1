"""Document quality classifier: a factorisation machine over word, structure and metadata features.

Pairwise terms capture feature interactions: a low ratio of distinct words is normal in a long text
but suspicious in a short one. The model is trained on a bounded sample of labelled documents, and
then scores any number of full texts map-side, without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm.arrays import (
    SLICE_BYTES,
    Batches,
    RaggedArray,
    byte_sizes,
    as_byte_arrays,
    run_start_mask,
    chunk_ranges,
    slice_batches,
)
from retailmart.llm.corpus import unused_column_name, text_or_empty, text_version_hash
from retailmart.llm.factorisation import (
    FactorisationMachine,
    SparseFeatures,
    TrainingConfig,
)
from retailmart.llm.hashing import shingles, word_hashes

_WORD_BUCKETS = 2**14
_METADATA_BUCKETS = 2**10
_BYTE_CLASSES = [
    list(characters.encode())
    for characters in (
        string.ascii_uppercase,
        string.ascii_lowercase,
        string.digits,
        " \t",
        "\n",
        ".,;:",
        "!?",
        "#$%&*@^~",
        "|/\\<>[]{}=_",
    )
] + [list(range(128, 256))]
_NUM_STATISTICS = len(_BYTE_CLASSES) + 7
# Ramp features per statistic in [0, 1]; this piecewise-linear encoding allows non-linear effects.
_NUM_RAMPS = 8
_NUM_HASHED_FEATURES = _WORD_BUCKETS + _METADATA_BUCKETS
# Hashed features far outnumber the training examples, so they need much stronger regularisation.
_PENALTIES = np.repeat([3.0, 0.3], [_NUM_HASHED_FEATURES, _NUM_STATISTICS * _NUM_RAMPS])


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model and the ``metadata`` features it uses in addition to the document text."""

    machine: FactorisationMachine
    metadata: Sequence[Column]

    def score(self) -> Column:
        """Return the probability, from 0 to 1, that a document is high quality.

        Null text is scored as empty, long text is scored in full, and null metadata is its own
        category. No other column is read, so rows with equal text and metadata get equal scores.
        """
        model = self.machine

        @F.arrow_udf("double")
        def quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for start, stop in chunk_ranges(byte_sizes(texts), SLICE_BYTES):
                features = _extract_features(texts[start:stop], metadata[start:stop])
                scores[start:stop] = model.probabilities(features)
            return pa.array(scores)

        return quality(text_or_empty(), _hash_metadata(self.metadata))

    def accepted(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``min_score``, leaving all columns unchanged.

        Duplicate rows are either all kept or all dropped. Empty input returns an empty result.
        """
        score_col = unused_column_name(docs)
        return (
            docs.withColumn(score_col, self.score())
            .where(F.col(score_col) >= min_score)
            .drop(score_col)
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    max_examples: int = 8000,
    training_config: TrainingConfig = TrainingConfig(),
) -> QualityClassifier:
    """Train on at most ``max_examples`` documents to predict ``labels.quality`` (0 or 1).

    Labels are joined on ``doc_id``. ``metadata`` holds categorical features derived from document
    columns. The sample takes the documents with the lowest id hashes, so training is reproducible.

    Null or invalid labels, null ids and labels with no matching document are ignored. Duplicate
    labels count once, and conflicting labels are both used. Unless both classes are present, all
    documents get the same score, which is 0.5 if there are no examples.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id", "quality"]
    sample = (
        labels.where(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int"))
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    examples = (
        docs.select(
            "doc_id",
            text_or_empty().alias("text"),
            _hash_metadata(metadata).alias("metadata"),
        )
        .join(F.broadcast(sample), "doc_id")
        .select(
            F.xxhash64("doc_id", text_version_hash()).alias("key"),
            "quality",
            "text",
            "metadata",
        )
        .mapInArrow(
            _build_examples,
            "key long, quality int, indices array<int>, values array<float>",
        )
        .orderBy("key", "quality")
        .limit(max_examples)
        .toArrow()
    )
    indices, values = (
        examples[name].combine_chunks() for name in ("indices", "values")
    )
    features = SparseFeatures(
        RaggedArray.of_lengths(
            indices.flatten().to_numpy(), indices.value_lengths().to_numpy()
        ),
        values.flatten().to_numpy(),
    )
    targets = examples["quality"].to_numpy()
    model = FactorisationMachine.fit(features, targets, _PENALTIES, training_config)
    return QualityClassifier(model, tuple(metadata))


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = (F.hash(F.lit(index), value) for index, value in enumerate(metadata))
    buckets = (
        F.pmod(value, F.lit(_METADATA_BUCKETS)) + _WORD_BUCKETS for value in hashes
    )
    return F.array(*buckets).cast("array<int>")


def _build_examples(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        features = _extract_features(batch["text"], batch["metadata"])
        values = RaggedArray(features.values, features.indices.offsets)
        columns = [
            batch["key"],
            batch["quality"],
            features.indices.as_lists(),
            values.as_lists(),
        ]
        yield pa.record_batch(columns, ["key", "quality", "indices", "values"])


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseFeatures:
    """Concatenate L2-normalised word buckets, metadata and ramp-encoded statistics for each text."""
    words, word_lengths = word_hashes(texts)
    hashed = RaggedArray(
        (words.values & (_WORD_BUCKETS - 1)).astype(np.int32), words.offsets
    )
    buckets, counts = hashed.counted()
    frequencies = np.sqrt(counts / np.repeat(words.lengths, buckets.lengths)).astype(
        np.float32
    )

    statistics = np.column_stack(
        [
            *_byte_statistics(as_byte_arrays(texts)),
            *_word_statistics(words, word_lengths),
            buckets.reduce(np.maximum, frequencies),
            buckets.lengths / np.maximum(words.lengths, 1),
        ]
    )
    ramps = (
        np.clip(statistics[:, :, None] * _NUM_RAMPS - np.arange(_NUM_RAMPS), 0, 1) - 0.5
    )
    ramps = ramps.reshape(len(texts), -1)
    categories = metadata.flatten().to_numpy().reshape(len(texts), -1)
    ramp_indices = np.broadcast_to(
        _NUM_HASHED_FEATURES + np.arange(ramps.shape[1]), ramps.shape
    )
    indices = np.hstack([categories, ramp_indices])
    values = np.hstack([np.ones(categories.shape), ramps])

    insert_positions = np.repeat(buckets.offsets[1:], indices.shape[1])
    lengths = buckets.lengths + indices.shape[1]
    return SparseFeatures(
        RaggedArray.of_lengths(
            np.insert(buckets.values, insert_positions, indices.ravel()), lengths
        ),
        np.insert(frequencies, insert_positions, values.ravel()),
    )


def _byte_statistics(content: RaggedArray) -> list[np.ndarray]:
    """Return the fraction of bytes in each class, square-rooted to spread out small values."""
    rows = range(len(content.lengths))
    counts = np.array([np.bincount(content.row(row), minlength=256) for row in rows])
    totals = np.maximum(content.lengths, 1)
    return [
        np.sqrt(counts[:, byte_class].sum(axis=1) / totals)
        for byte_class in _BYTE_CLASSES
    ]


def _word_statistics(words: RaggedArray, word_lengths: np.ndarray) -> list[np.ndarray]:
    """Return word-level statistics for each text.

    These are the scaled log word count, the scaled mean word length in bytes, and the fractions of
    short words, consecutive duplicate words and duplicate trigrams.
    """
    word_count = np.maximum(words.lengths, 1)
    repeats_previous = ~run_start_mask(words.values)
    repeats_previous[words.offsets[:-1][words.lengths > 0]] = False
    trigrams = shingles(words, 3)
    return [
        np.log2(word_count) / 16,
        words.reduce(np.add, word_lengths) / word_count / 16,
        words.reduce(np.add, word_lengths <= 3) / word_count,
        words.reduce(np.add, repeats_previous) / word_count,
        (trigrams.lengths - trigrams.distinct().lengths) / word_count,
    ]
