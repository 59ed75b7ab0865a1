"""Deduplicate passages across documents using longest-previous-factor (LPF) arrays.

A suffix whose LPF is at least the window length starts a duplicate passage. A single suffix array
would be many times the size of the corpus, so suffixes are bucketed by the minimiser of their first
window. The result is still exact, because identical windows have identical minimisers:

* A minimiser unique to one text cannot start a duplicate. Its suffixes are never shuffled or sorted.
* Adjacent suffixes usually share a minimiser, and are shuffled as one short text segment.
* Each task builds the suffix array and LPF array for a few complete buckets at a time.

Skewed buckets are first deduplicated map-side with the same algorithm. Their remaining windows are
then repartitioned by the hash of the full window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm.arrays import (
    Batches,
    RaggedArray,
    as_byte_arrays,
    run_start_mask,
    group_bounds,
    slice_batches_by_group,
    ragged_ranges,
    slice_batches,
    gather_spans,
)
from retailmart.llm.collisions import find_key_collisions
from retailmart.llm.corpus import (
    select_texts_with_id,
    secondary_hash,
    text_or_empty,
    text_version_hash,
    join_lookup,
)
from retailmart.llm.suffixes import gram_bytes, longest_previous_factors, minimiser_runs
from retailmart.llm.workspace import Workspace, stored
from retailmart.operators.frames import union_all
from retailmart.operators.joins import broadcast_if_small, lookup

_DOCUMENT_KEYS = ["doc_id", "version"]
_SLICE_BYTES = 64 * 1024
_SPAN_SCHEMA = "doc_id long, version long, start int, stop int"
_SEGMENT_SCHEMA = "bucket long, doc_id long, version long, start int, content binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, bucket_suffixes: int = 250_000
) -> DataFrame:
    """Add ``removed_spans`` (UTF-8 byte ranges) and the concatenated ``kept_bytes`` to ``docs``.

    A byte is removed if it lies in a substring of ``window`` bytes that also occurs in a document
    with a smaller id. Matches are evaluated on the original input, and duplicates within a single
    document are ignored. Spans are maximal and ``stop`` is exclusive. They may split a multi-byte
    character, so ``kept_bytes`` is binary. ``bucket_suffixes`` caps the number of suffixes in any
    bucket that a task sorts, and does not affect the result.

    Null text is treated as empty, text shorter than the window is kept, and long text is searched
    in full. Rows with the same id are not deduplicated against each other. Rows with a null id are
    excluded from matching and keep all their bytes. Other columns pass through, unless they share
    a name with one of the two output columns. Empty input returns an empty result.
    """
    if window < 8:
        raise ValueError("The window must be at least 8 bytes")
    texts = select_texts_with_id(docs).where(F.octet_length("text") >= window)
    with Workspace() as workspace:
        doc_index = workspace.store(_index_documents(texts))
        # Exact duplicates are removed in full, and contain no substring that the first copy lacks.
        exact_duplicates = doc_index.where("doc_id > first").select(
            *_DOCUMENT_KEYS, F.lit(0).alias("start"), "stop"
        )
        segments = workspace.store(
            _find_shared_segments(workspace, texts, doc_index, window)
        )
        spans = union_all(
            [
                exact_duplicates,
                *_find_repeated_spans(workspace, segments, window, bucket_suffixes),
            ]
        )
        removals = stored(
            spans.repartition(*_DOCUMENT_KEYS)
            .sortWithinPartitions(*_DOCUMENT_KEYS)
            .mapInArrow(
                _merge_spans,
                "doc_id long, version long, starts array<int>, stops array<int>",
            )
        )
    return join_lookup(
        docs,
        removals,
        {"doc_id": F.col("doc_id"), "version": text_version_hash()},
        _apply_span_removals,
    )


def _index_documents(texts: DataFrame) -> DataFrame:
    """Return each document's byte length (``stop``) and lowest id with the same text (``first``)."""
    hashed = texts.select(
        *_DOCUMENT_KEYS,
        secondary_hash(F.col("text")).alias("check"),
        F.octet_length("text").alias("stop"),
    )
    first_ids = hashed.groupBy("version", "check").agg(F.min("doc_id").alias("first"))
    return lookup(hashed, first_ids, ["version", "check"]).drop("check")


def _find_shared_segments(
    workspace: Workspace, texts: DataFrame, doc_index: DataFrame, window: int
) -> DataFrame:
    """Return segments of each text's first copy whose minimiser (``bucket``) is in another text."""
    total_bytes = doc_index.agg(F.sum("stop")).first()[0] or 0
    estimated_runs = 2 * total_bytes // (window - gram_bytes(window) + 2)
    collisions = find_key_collisions(
        texts.select("version", "text"),
        partial(_generate_postings, window),
        estimated_runs,
    )
    shared_minimisers = workspace.store(
        collisions.groupBy(F.col("owner").alias("version"))
        .agg(F.collect_set("key").alias("minimisers"))
        .join(
            doc_index.where("doc_id = first").select(*_DOCUMENT_KEYS).distinct(),
            "version",
        )
    )
    candidates = texts.join(broadcast_if_small(shared_minimisers), _DOCUMENT_KEYS)
    return candidates.mapInArrow(partial(_stretches, window), _SEGMENT_SCHEMA)


def _find_repeated_spans(
    workspace: Workspace, segments: DataFrame, window: int, bucket_suffixes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of the spans covered by duplicate windows. Spans may overlap."""
    suffix_count = F.sum(F.octet_length("content") - window + 1).alias("suffixes")
    bucket_sizes = segments.groupBy("bucket").agg(suffix_count)
    skewed_buckets = workspace.store(
        bucket_sizes.where(F.col("suffixes") > bucket_suffixes).select("bucket")
    )
    if not skewed_buckets.isEmpty():
        skewed_segments, segments = (
            lookup(segments, broadcast_if_small(skewed_buckets), ["bucket"], how)
            for how in ("left_semi", "left_anti")
        )
        prefiltered = workspace.store(
            skewed_segments.mapInArrow(
                partial(_prefilter_windows, window), f"{_SPAN_SCHEMA}, content binary"
            )
        )
        yield prefiltered.where(F.col("content").isNull()).drop("content")
        unresolved = prefiltered.where(F.col("content").isNotNull()).drop("stop")
        segments = segments.unionByName(
            unresolved.withColumn("bucket", F.xxhash64("content"))
        )
    partitioned = segments.repartition("bucket").sortWithinPartitions("bucket")
    yield partitioned.mapInArrow(partial(_search_buckets, window), _SPAN_SCHEMA)


def _generate_postings(
    window: int, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        runs = minimiser_runs(as_byte_arrays(batch["text"]), window)
        yield runs.minimiser, batch["version"].to_numpy()[runs.row]


def _stretches(window: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        texts = as_byte_arrays(batch["text"])
        runs = minimiser_runs(texts, window)
        shared_minimisers = np.sort(batch["minimisers"].flatten().to_numpy())
        is_shared = (
            shared_minimisers.take(
                np.searchsorted(shared_minimisers, runs.minimiser), mode="clip"
            )
            == runs.minimiser
        )
        bucket, row, start, count = (column[is_shared] for column in runs)
        content = gather_spans(
            texts.values, texts.offsets[row] + start, count + window - 1
        )
        yield pa.record_batch(
            {
                "bucket": bucket,
                **{name: batch[name].take(row) for name in _DOCUMENT_KEYS},
                "start": start.astype(np.int32),
                "content": content.as_binary(),
            }
        )


class _WindowIndex:
    """Index of a segment batch's windows, flagging those in an earlier document of the batch."""

    def __init__(self, segments: pa.RecordBatch, window: int) -> None:
        self._stretches, self._window = segments, window
        self._content = content = as_byte_arrays(segments["content"])
        window_counts = content.lengths - window + 1
        self._places = ragged_ranges(content.offsets[:-1], window_counts).values
        self._rows = np.repeat(np.arange(len(window_counts)), window_counts)
        doc_ids = segments["doc_id"].to_numpy()[self._rows]
        lpf = longest_previous_factors(content.values, self._places, doc_ids, window)
        self._repeated = lpf >= window

    def repeated_spans(self) -> pa.RecordBatch:
        run_starts = np.flatnonzero(run_start_mask(self._repeated, self._rows))
        run_lengths = np.diff(run_starts, append=len(self._rows))
        return self._spans(
            run_starts[self._repeated[run_starts]],
            run_lengths[self._repeated[run_starts]],
        )

    def other_windows(self) -> pa.RecordBatch:
        unmatched = np.flatnonzero(~self._repeated)
        lengths = np.full(len(unmatched), self._window)
        content = gather_spans(self._content.values, self._places[unmatched], lengths)
        return self._spans(unmatched, 1).append_column("content", content.as_binary())

    def _spans(
        self, run_starts: np.ndarray, run_lengths: np.ndarray | int
    ) -> pa.RecordBatch:
        row_indices = self._rows[run_starts]
        offsets_in_segment = (
            self._places[run_starts] - self._content.offsets[row_indices]
        )
        starts = self._stretches["start"].to_numpy()[row_indices] + offsets_in_segment
        return pa.record_batch(
            {
                **{
                    name: self._stretches[name].take(row_indices)
                    for name in _DOCUMENT_KEYS
                },
                "start": starts.astype(np.int32),
                "stop": (starts + run_lengths + self._window - 1).astype(np.int32),
            }
        )


def _search_buckets(window: int, batches: Batches) -> Batches:
    for batch in slice_batches_by_group(batches, ["bucket"], "content", _SLICE_BYTES):
        yield _WindowIndex(batch, window).repeated_spans()


def _prefilter_windows(window: int, batches: Batches) -> Batches:
    """Yield known duplicate spans with null ``content``, and one row per remaining window."""
    for segments in slice_batches(batches, "content", 8 * _SLICE_BYTES):
        window_index = _WindowIndex(segments, window)
        duplicate_spans = window_index.repeated_spans()
        yield duplicate_spans.append_column(
            "content", pa.nulls(len(duplicate_spans), pa.binary())
        )
        yield window_index.other_windows()


def _merge_spans(batches: Batches) -> Batches:
    """Merge overlapping or adjacent spans within each document."""
    for batch in slice_batches_by_group(batches, _DOCUMENT_KEYS):
        bounds = group_bounds(batch, _DOCUMENT_KEYS)
        # Shift each document into its own offset range so spans cannot merge across documents.
        doc_offsets = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) << 32
        starts, stops = (
            np.sort(doc_offsets + batch[column].to_numpy())
            for column in ("start", "stop")
        )
        first_indices = np.flatnonzero(np.append(True, starts[1:] > stops[:-1]))
        last_indices = np.append(first_indices[1:], len(batch)) - 1
        offsets = np.searchsorted(first_indices, bounds)
        yield pa.record_batch(
            {
                **{name: batch[name].take(bounds[:-1]) for name in _DOCUMENT_KEYS},
                "starts": RaggedArray(
                    (starts - doc_offsets)[first_indices].astype(np.int32), offsets
                ).as_lists(),
                "stops": RaggedArray(
                    (stops - doc_offsets)[last_indices].astype(np.int32), offsets
                ).as_lists(),
            }
        )


def _apply_span_removals(removal: Column) -> dict[str, Column]:
    starts, stops = (
        F.coalesce(removal[field], F.array()) for field in ("starts", "stops")
    )

    def remove_spans(content: Column) -> Column:
        kept_segments = F.zip_with(
            F.array_prepend(stops, 0),
            F.array_append(starts, F.octet_length(content)),
            lambda start, stop: F.substring(content, start + 1, stop - start).cast(
                "string"
            ),
        )
        return F.array_join(kept_segments, "").cast("binary")

    return {
        "removed_spans": F.arrays_zip(starts.alias("start"), stops.alias("stop")),
        # Bind the text to a lambda argument so it is encoded once, not once per kept segment.
        "kept_bytes": F.transform(
            F.array(text_or_empty().cast("binary")), remove_spans
        )[0],
    }
