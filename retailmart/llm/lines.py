"""Corpus-wide removal of exact and near-duplicate lines.

Each line gets a MinHash signature of its character shingles, split into LSH bands. Distinct lines
that share a band are compared by exact Jaccard similarity, union-find groups the matches into
connected components, and each component keeps its first line. Most lines have no band collisions,
so only their hashes are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm.arrays import Batches, byte_sizes, matrix_to_ragged, slice_batches
from retailmart.llm.buckets import BLOCK_ROWS, SimilarityConfig, link_buckets
from retailmart.llm.collisions import find_key_collisions
from retailmart.llm.corpus import (
    select_texts_with_id,
    secondary_hash,
    text_version_hash,
    join_lookup,
)
from retailmart.llm.hashing import character_shingles, minhashes, required_matches
from retailmart.llm.union_find import compute_connected_components
from retailmart.llm.workspace import Workspace, stored
from retailmart.operators.joins import broadcast_if_small, lookup

_DIGEST_KEYS = ["digest", "second_digest"]
_SLICE_BYTES = 128 * 1024
# The match-count prefilter only saves comparisons, so it must miss far fewer pairs than banding.
_SCREEN_MISS_RATE = 1e-5


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 5,
    bands: int = 20,
    rows: int = 6,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Deduplicate lines across ``docs`` and list the dropped line numbers in ``removed_lines``.

    Lines are split on line feeds, numbered from 0 and compared without surrounding spaces. Two
    lines match if the Jaccard similarity of their shingles of ``shingle_chars`` code points is at
    least ``threshold``; lines shorter than a shingle match only exact duplicates. The default
    ``bands`` and ``rows`` per band give 99.8% recall at similarity 0.8 and 99.99% at 0.85. Each
    component keeps its first line in the document with the lowest id.

    Blank lines are always kept, null text stays null, and a text with all lines removed becomes
    empty. Long lines are not truncated. Rows with the same id and text count as one document and
    get the same result; different texts with the same id are ordered by hash. Rows with a null id
    are excluded from matching and left unchanged. Other columns pass through, except that
    ``removed_lines`` is overwritten. Empty input produces empty output.
    """
    similarity = SimilarityConfig(
        shingles=partial(character_shingles, size=shingle_chars),
        threshold=threshold,
        bands=bands,
        rows=rows,
        min_matches=required_matches(bands * rows, threshold, _SCREEN_MISS_RATE),
        # Sketches also detect collisions in earlier bands; a narrower type gives false positives.
        sketch_type=np.uint32,
    )
    lines = _explode_lines(docs)
    with Workspace() as workspace:
        positions = workspace.store(lines.drop("text"))
        collisions = find_key_collisions(
            lines.select("digest", "text"),
            partial(_generate_postings, similarity),
            positions.count() * bands,
        )
        candidate_digests = workspace.store(
            collisions.select(F.col("owner").alias("digest")).distinct()
        )
        candidates = workspace.store(
            lines.join(broadcast_if_small(candidate_digests), "digest", "left_semi")
            .select(*_DIGEST_KEYS, "text")
            .distinct()
            .withColumn("id", F.monotonically_increasing_id())
        )
        texts = candidates.select("id", "text")
        members = workspace.store(
            texts.mapInArrow(
                partial(_compute_signature_batches, similarity),
                "id long, size long, sketch binary, buckets array<long>",
            )
        )
        components = compute_connected_components(
            workspace, link_buckets(workspace, members, texts, similarity, block_rows)
        )
        digest_components = candidates.join(components, "id").select(
            *_DIGEST_KEYS, "component"
        )
        removals = stored(
            _find_duplicate_lines(lookup(positions, digest_components, _DIGEST_KEYS))
        )
    return join_lookup(
        docs,
        removals,
        {"doc_id": F.col("doc_id"), "version": text_version_hash()},
        _apply_line_removals,
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its ``text``, digests and position."""
    split_docs = select_texts_with_id(docs).withColumn(
        "text",
        F.transform(
            F.split(F.make_valid_utf8("text"), "\n"), lambda line: F.trim(line)
        ),
    )
    return (
        split_docs.select(
            "doc_id", "version", F.posexplode_outer("text").alias("number", "text")
        )
        .where(F.ltrim("text", F.lit(" \t\v\f\r")) != "")
        .withColumns(
            {
                "digest": F.xxhash64("text"),
                "second_digest": secondary_hash(F.col("text")),
            }
        )
    )


def _compute_signatures(similarity: SimilarityConfig, texts: pa.Array) -> np.ndarray:
    return minhashes(
        similarity.shingles(texts), similarity.bands * similarity.rows, np.uint32
    )


def _generate_postings(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        keys = similarity.bucket_keys(_compute_signatures(similarity, batch["text"]))
        yield keys.ravel(), np.repeat(batch["digest"].to_numpy(), similarity.bands)


def _compute_signature_batches(
    similarity: SimilarityConfig, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        signatures = _compute_signatures(similarity, batch["text"])
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": byte_sizes(batch["text"]),
                "sketch": similarity.sketches(signatures),
                "buckets": matrix_to_ragged(
                    similarity.bucket_keys(signatures)
                ).as_lists(),
            }
        )


def _find_duplicate_lines(positions: DataFrame) -> DataFrame:
    """Return each document's duplicate line ``numbers``, excluding first occurrences."""
    is_unlinked = F.col("component").isNull()
    dedup_keys = {
        "unlinked": is_unlinked,
        **{
            name: F.when(is_unlinked, F.col(name)).otherwise(F.col("component"))
            for name in _DIGEST_KEYS
        },
    }
    keyed_lines = positions.withColumns(dedup_keys).withColumn(
        "place", F.struct("doc_id", "version", "number")
    )
    first_occurrences = (
        keyed_lines.groupBy(*_DIGEST_KEYS, "unlinked")
        .agg(F.min("place").alias("first"), F.count("*").alias("lines"))
        .where(F.col("lines") > 1)
    )
    return (
        lookup(
            keyed_lines.select(*dedup_keys, "place"),
            first_occurrences,
            list(dedup_keys),
            "inner",
        )
        .where(F.col("place") != F.col("first"))
        .groupBy("place.doc_id", "place.version")
        .agg(F.sort_array(F.collect_set("place.number")).alias("numbers"))
    )


def _apply_line_removals(removal: Column) -> dict[str, Column]:
    removed_indices = removal["numbers"]

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the split text to a lambda argument so it is evaluated once rather than once per line.
    deduplicated_text = F.transform(
        F.array(F.split("text", "\n")), join_remaining_lines
    )[0]
    return {
        "text": F.when(removed_indices.isNull(), F.col("text")).otherwise(
            deduplicated_text
        ),
        "removed_lines": F.coalesce(removed_indices, F.array()),
    }
