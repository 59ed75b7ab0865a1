"""Near-duplicate document detection using an inverted index over MinHash signatures.

Each distinct shingle set is indexed under every (position, value) pair in its signature. Two sets
are candidates if they share enough posting lists, and candidates are verified against their full
shingle sets. The merge uses two optimisations, neither of which reduces recall:

* Prefix filtering: with posting lists ordered from shortest to longest, two sets that share T lists
  must share one before the last T - 1 lists of either. Only that prefix generates candidates, so
  the long lists caused by boilerplate are only probed for candidates found elsewhere.
* Pruning: a set is skipped if it shares too few lists with other sets, and a pair is skipped once
  it has too many signature mismatches or is already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.arrays import Batches, byte_sizes, matrix_to_ragged, slice_batches
from retailmart.llm.buckets import BLOCK_ROWS, SimilarityConfig, link_buckets
from retailmart.llm.collisions import find_key_collisions
from retailmart.llm.corpus import unused_column_name, text_or_empty
from retailmart.llm.hashing import (
    minhashes,
    splitmix64,
    required_matches,
    word_shingles,
)
from retailmart.llm.union_find import compute_connected_components, with_component
from retailmart.llm.workspace import Workspace, stored
from retailmart.operators.joins import broadcast_if_small, lookup

_DIGEST_KEYS = ["digest", "second_digest"]
_SIGNATURE_SCHEMA = """
    id long, n_shingles long, size long, digest long, second_digest long, sketch binary,
    lists binary"""


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_permutations: int = 64,
    miss_rate: float = 1e-6,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster ``docs``, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    A document is represented by its distinct shingles of ``shingle_words`` words, or one shingle if
    it is shorter; see ``hashing.word_hashes``. Two documents match if their Jaccard similarity is
    at least ``threshold``. A pair exactly at the threshold is missed with probability at most
    ``miss_rate``. Each connected component is labelled with its lowest id, which is the one kept.

    Null or blank texts have no shingles or matches, and long texts are not truncated. Rows sharing
    an id each produce an output row but count as one document with the matches of all its texts.
    Rows with a null id are kept, with a null component and no matches. Other columns are ignored
    regardless of name. Empty input produces empty output.
    """
    similarity = SimilarityConfig(
        shingles=partial(word_shingles, size=shingle_words),
        threshold=threshold,
        bands=n_permutations,
        rows=1,
        min_matches=required_matches(n_permutations, threshold, miss_rate),
        sketch_type=np.uint32,
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), text_or_empty().alias("text")
    )
    with Workspace() as workspace:
        signatures = workspace.store(
            texts.mapInArrow(
                partial(_compute_signature_batches, similarity), _SIGNATURE_SCHEMA
            )
        )
        valid_signatures = signatures.where("id IS NOT NULL AND n_shingles > 0")
        duplicate_sets = workspace.store(
            _find_duplicate_sets(valid_signatures.select("id", *_DIGEST_KEYS))
        )
        canonical_sets = valid_signatures.join(
            broadcast_if_small(duplicate_sets), ["id", *_DIGEST_KEYS], "left_anti"
        )

        n_postings = signatures.count() * n_permutations
        collisions = find_key_collisions(
            valid_signatures.select("digest", "lists"), _generate_postings, n_postings
        )
        members = workspace.store(
            canonical_sets.join(
                _select_prefix_buckets(workspace, collisions, similarity.min_matches),
                "digest",
            )
            .select("id", "size", "sketch", "buckets")
            .distinct()
        )
        edges = link_buckets(workspace, members, texts, similarity, block_rows)

        all_edges = edges.unionByName(
            duplicate_sets.select(F.col("id").alias("one"), "other")
        )
        clusters = with_component(
            signatures.select("id", "n_shingles"),
            compute_connected_components(workspace, all_edges),
        )
        return stored(
            clusters.select(
                F.col("id").alias("doc_id"),
                "n_shingles",
                F.col("component").alias("component_id"),
                F.col("id").eqNullSafe(F.col("component")).alias("kept"),
            )
        )


def remove_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that ``cluster_near_duplicates`` marked as duplicates."""
    join_key = unused_column_name(docs)
    duplicate_ids = broadcast_if_small(
        clusters.where(~F.col("kept")).select(F.col("doc_id").alias(join_key))
    )
    return docs.join(duplicate_ids, F.col("doc_id") == F.col(join_key), "left_anti")


def _compute_signature_batches(
    similarity: SimilarityConfig, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "text"):
        shingle_sets = similarity.shingles(batch["text"]).distinct()
        signatures = minhashes(shingle_sets, similarity.bands, np.uint64)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": shingle_sets.lengths,
                "size": byte_sizes(batch["text"]),
                "digest": shingle_sets.reduce(np.add, shingle_sets.values).view(
                    np.int64
                ),
                "second_digest": shingle_sets.reduce(
                    np.add, splitmix64(shingle_sets.values)
                ).view(np.int64),
                "sketch": similarity.sketches(signatures),
                "lists": matrix_to_ragged(
                    similarity.bucket_keys(signatures)
                ).as_binary(),
            }
        )


def _find_duplicate_sets(set_digests: DataFrame) -> DataFrame:
    """Return rows whose shingle set duplicates a lower id's, with the lowest id as ``other``."""
    id_ranges = set_digests.groupBy(*_DIGEST_KEYS).agg(
        F.min("id").alias("other"), F.max("id").alias("last")
    )
    canonical_ids = id_ranges.where("other < last").drop("last")
    return lookup(set_digests, canonical_ids, _DIGEST_KEYS, "inner").where(
        "id <> other"
    )


def _generate_postings(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in slice_batches(batches, "lists"):
        keys = np.frombuffer(b"".join(batch["lists"].to_pylist()), np.int64)
        yield keys, np.repeat(batch["digest"].to_numpy(), len(keys) // len(batch))


def _select_prefix_buckets(
    workspace: Workspace, collisions: DataFrame, min_matches: int
) -> DataFrame:
    """Return the shortest posting lists as ``buckets`` for sets that can reach ``min_matches``."""
    has_enough_lists = F.size("lists") >= min_matches
    keys_by_digest = collisions.groupBy(F.col("owner").alias("digest")).agg(
        F.collect_set("key").alias("lists")
    )
    postings = workspace.store(keys_by_digest.where(has_enough_lists)).select(
        "digest", F.explode("lists").alias("key")
    )
    posting_counts = postings.groupBy("key").count().where(F.col("count") > 1)
    prefix = F.slice(F.col("lists.key"), 1, F.size("lists") - min_matches + 1)
    return (
        lookup(postings, posting_counts, ["key"], "inner")
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(F.struct("count", "key"))).alias("lists"))
        .where(has_enough_lists)
        .select("digest", prefix.alias("buckets"))
    )
