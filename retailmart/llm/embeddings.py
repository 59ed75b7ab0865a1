"""Detect near-duplicate vectors using a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane, and vectors close to the plane go to both
children. A pair is counted only in the first leaf it shares, so a task returns each vector's link
count and one link to its component, and pairs are never materialized.

Vectors are routed through the trees as int8 codes. Each leaf compares codes with a margin for
quantization error. Only vectors that still have a candidate are fetched and verified exactly.

No hyperplane splits a large group of near-duplicates, so it creates oversized leaves. By the
triangle inequality, vectors within half the threshold angle of a pivot are all linked. Links within
such a core are counted without comparisons, and only the remaining vectors are compared with the
whole leaf, in tiles.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm.arrays import Batches
from retailmart.llm.buckets import replicate_to_tiles
from retailmart.llm.corpus import secondary_hash
from retailmart.llm.directions import (
    decode_unit_vectors,
    encode,
    to_unit_vectors,
    max_quantization_angle,
)
from retailmart.llm.forest import RandomProjectionForest
from retailmart.llm.union_find import (
    find_component_roots,
    compute_connected_components,
    with_component,
)
from retailmart.llm.workspace import Workspace, stored
from retailmart.operators.frames import union_all
from retailmart.operators.joins import broadcast_if_small, lookup

_DIGEST_KEYS = ["digest", "second_digest"]
_LEAF_KEYS = ["leaf", "length"]
_TILE_KEYS = [*_LEAF_KEYS, "low", "high"]
_LINKS_SCHEMA = "point long, links long, one long, other long"
_ROW_BATCH_SIZE = 1024
# Limit the number of trees shuffled at a time to bound disk usage.
_TREES_PER_PASS = 4


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    leaf_rows: int = 512,
    spill: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Rows are linked if the cosine similarity of their ``embedding``, in double precision, is at
    least ``threshold``. The forest scales with the data, so that two codes exactly at the threshold
    share no leaf with probability at most ``miss_rate``. Each connected component is identified by
    its minimum id, which is the one kept. Exact duplicates are compared once.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has
    a null id. Vectors of different dimensions are never linked. Duplicate rows link to each other,
    and rows with the same id share a component. Other columns are ignored; empty input gives empty
    output.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            "The threshold must be above 0 and up to 1, and the miss rate below 1"
        )
    vector = F.when(
        F.col("vec_id").isNotNull() & _is_valid_embedding(), F.col("embedding")
    )
    cleaned = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    hashed = cleaned.withColumns(
        {
            "digest": F.xxhash64("vector"),
            "second_digest": secondary_hash(F.col("vector")),
        }
    )
    with Workspace() as workspace:
        deduplicated = workspace.store(_distinct_points(hashed))
        forest = RandomProjectionForest.sized(
            deduplicated.count() / leaf_rows, threshold, miss_rate, spill, seed
        )
        points, oversized_leaves = _with_cores(
            workspace, deduplicated, forest, threshold, leaf_rows
        )
        trees = range(forest.trees)
        codes = points.select("point", "core", "length", "code")
        tree_batches = (
            trees[start : start + _TREES_PER_PASS] for start in trees[::_TREES_PER_PASS]
        )
        candidates = [
            workspace.store(
                _filter_candidates(
                    _assign_leaves(codes, forest, tree_batch),
                    oversized_leaves,
                    forest,
                    threshold,
                )
            )
            for tree_batch in tree_batches
        ]
        candidate_ids = broadcast_if_small(union_all(candidates).select("point"))
        candidate_vectors = workspace.store(
            deduplicated.drop(*_DIGEST_KEYS, "length").join(
                candidate_ids, "point", "left_semi"
            )
        )
        verified_links = union_all(
            workspace.store(
                _verify_candidates(
                    tiles.join(candidate_vectors, "point"), forest, threshold
                )
            )
            for tiles in candidates
        )
        link_counts = workspace.store(
            lookup(
                hashed.drop("vector"),
                _count_links(points, verified_links),
                _DIGEST_KEYS,
            )
            .select(F.col("vec_id").alias("id"), "first", "n_links")
            .fillna(0, "n_links")
        )
        core_links = link_counts.where("id <> first").selectExpr(
            "id AS one", "first AS other"
        )
        components = compute_connected_components(
            workspace, core_links.unionByName(verified_links.select("one", "other"))
        )
        return stored(
            with_component(link_counts, components).select(
                F.col("id").alias("vec_id"),
                "n_links",
                F.col("component").alias("component_id"),
                F.col("id").eqNullSafe(F.col("component")).alias("kept"),
            )
        )


def _is_valid_embedding() -> Column:
    all_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return all_finite & F.exists("embedding", lambda x: x != 0)


def _distinct_points(hashed: DataFrame) -> DataFrame:
    """Deduplicate valid vectors into one ``point`` each, with ``first`` id, ``copies`` and ``code``."""
    points = (
        hashed.where(F.col("vector").isNotNull())
        .groupBy(*_DIGEST_KEYS, "vector")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumns(
            {"point": F.monotonically_increasing_id(), "length": F.size("vector")}
        )
    )
    return points.mapInArrow(
        _encode_batches, points.withColumn("code", F.lit(b"")).schema
    )


def _assign_leaves(
    points: DataFrame, forest: RandomProjectionForest, trees: range
) -> DataFrame:
    """Return one row per point and ``leaf`` that its ``code`` is routed to in ``trees``."""
    schema = points.withColumn("leaf", F.lit(0).cast("long")).schema
    return points.mapInArrow(partial(_assign_leaves_in_batches, forest, trees), schema)


def _with_cores(
    workspace: Workspace,
    points: DataFrame,
    forest: RandomProjectionForest,
    threshold: float,
    leaf_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return ``points`` with ``core`` replacing the vector, and block counts for oversized leaves.

    A leaf's pivot is its point with the minimum digest, so a group has the same pivot in every
    tree. A point that is not near any pivot is its own core.
    """
    trees = range(forest.trees)
    in_core = F.col("core") == F.col("pivot")
    pivots = workspace.store(
        _assign_leaves(
            points.select("point", "digest", "length", "code"), forest, trees
        )
        .groupBy(*_LEAF_KEYS)
        .agg(F.count("*").alias("size"), F.min_by("point", "digest").alias("pivot"))
        .where(F.col("size") > 2 * leaf_rows)
        .join(
            points.selectExpr("point AS pivot", "digest AS turn", "vector AS centre"),
            "pivot",
        )
    )
    if pivots.isEmpty():
        empty_block_counts = pivots.selectExpr(
            *_LEAF_KEYS, "pivot", "size AS inner", "size AS outer"
        )
        return (
            points.drop("vector").withColumn("core", F.col("point")),
            empty_block_counts,
        )

    def join_oversized_leaves(df: DataFrame) -> DataFrame:
        return lookup(
            _assign_leaves(df, forest, trees),
            broadcast_if_small(pivots),
            _LEAF_KEYS,
            "inner",
        )

    near_pivot = join_oversized_leaves(points).mapInArrow(
        partial(_filter_near_centre, threshold), "point long, pivot long, turn long"
    )
    cores = near_pivot.groupBy("point").agg(F.min_by("pivot", "turn").alias("core"))
    labelled = points.drop("vector").join(cores, "point", "left")
    points = workspace.store(labelled.withColumn("core", F.coalesce("core", "point")))
    block_counts = (
        join_oversized_leaves(points)
        .groupBy(*_LEAF_KEYS, "pivot")
        .agg(
            F.ceil(F.count_if(in_core) / leaf_rows).alias("inner"),
            F.ceil(F.count_if(~in_core) / leaf_rows).alias("outer"),
        )
    )
    return points, workspace.store(block_counts)


def _filter_candidates(
    leaf_points: DataFrame,
    crowded: DataFrame,
    forest: RandomProjectionForest,
    threshold: float,
) -> DataFrame:
    """Keep each tile's points that have a candidate pair first seen there, and drop their codes."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        codes = tile["code"].combine_chunks()
        max_angle = min(
            math.acos(threshold) + 2 * max_quantization_angle(codes), math.pi
        )
        rows, _ = _find_new_pairs(
            tile, decode_unit_vectors(codes), math.cos(max_angle), forest
        )
        return tile.drop_columns("code").take(rows)

    with_block_counts = lookup(
        leaf_points, broadcast_if_small(crowded), _LEAF_KEYS
    ).fillna({"inner": 0, "outer": 1})
    tiles = replicate_to_tiles(
        with_block_counts, F.col("core").eqNullSafe(F.col("pivot")), "point"
    )
    tile_codes = tiles.select(*_TILE_KEYS, "side", "core", "point", "code")
    return tile_codes.groupBy(*_TILE_KEYS).applyInArrow(
        filter_tile, tile_codes.drop("code").schema
    )


def _verify_candidates(
    tiles: DataFrame, forest: RandomProjectionForest, threshold: float
) -> DataFrame:
    """Verify the cross-core links first seen in these tiles, and sum them per point and tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _summarize_tile_links(tile, forest, threshold)

    return tiles.groupBy(*_TILE_KEYS).applyInArrow(verify_tile, _LINKS_SCHEMA)


def _count_links(points: DataFrame, verified_links: DataFrame) -> DataFrame:
    """Return each point's ``n_links``, within and across cores, and its core's ``first`` id."""
    cross_core_counts = verified_links.groupBy("point").agg(
        F.sum("links").alias("links")
    )
    cores = points.groupBy("core").agg(
        F.min("first").alias("first"), F.sum("copies").alias("rows")
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("rows") - 1
    points_with_counts = points.select(*_DIGEST_KEYS, "point", "core").join(
        cross_core_counts, "point", "left"
    )
    return lookup(points_with_counts, cores, ["core"]).select(
        *_DIGEST_KEYS, "first", n_links.alias("n_links")
    )


def _batch_by_dimension(batches: Batches) -> Batches:
    for batch in batches:
        dims = batch["length"].to_numpy()
        for dim in np.unique(dims):
            dim_batch = batch.filter(dims == dim)
            for start in range(0, len(dim_batch), _ROW_BATCH_SIZE):
                yield dim_batch.slice(start, _ROW_BATCH_SIZE)


def _encode_batches(batches: Batches) -> Batches:
    for points in _batch_by_dimension(batches):
        yield points.append_column("code", encode(points["vector"]))


def _assign_leaves_in_batches(
    forest: RandomProjectionForest, trees: range, batches: Batches
) -> Batches:
    for points in _batch_by_dimension(batches):
        rows, leaves = forest.leaves(decode_unit_vectors(points["code"]), trees)
        for start in range(0, len(rows), _ROW_BATCH_SIZE):
            chunk = slice(start, start + _ROW_BATCH_SIZE)
            yield points.take(rows[chunk]).append_column(
                "leaf", pa.array(leaves[chunk])
            )


def _filter_near_centre(threshold: float, batches: Batches) -> Batches:
    # Cosine of half the threshold angle, with a margin for rounding error.
    min_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    for points in _batch_by_dimension(batches):
        cosines = (
            to_unit_vectors(points["vector"]) * to_unit_vectors(points["centre"])
        ).sum(axis=1)
        yield points.filter(cosines >= min_cosine).select(["point", "pivot", "turn"])


def _find_new_pairs(
    tile: pa.Table,
    unit_vectors: np.ndarray,
    min_cosine: float,
    forest: RandomProjectionForest,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and adjacency matrix of pairs first seen here that reach ``min_cosine``."""
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1)
    for exclusion_key in (tile["side"].to_numpy(), tile["core"].to_numpy()):
        adjacency &= exclusion_key[:, None] != exclusion_key
    adjacency |= adjacency.T
    rows = np.flatnonzero(adjacency.any(axis=1))
    decoded = decode_unit_vectors(tile["code"].combine_chunks())[rows]
    adjacency = adjacency[np.ix_(rows, rows)] & ~forest.met_before(
        decoded, tile["leaf"][0].as_py()
    )
    has_pair = adjacency.any(axis=1)
    return rows[has_pair], adjacency[np.ix_(has_pair, has_pair)]


def _summarize_tile_links(
    tile: pa.Table, forest: RandomProjectionForest, threshold: float
) -> pa.Table:
    unit_vectors = to_unit_vectors(tile["vector"].combine_chunks())
    rows, adjacency = _find_new_pairs(tile, unit_vectors, threshold, forest)
    ids = tile["first"].to_numpy()[rows]
    link_counts = adjacency @ tile["copies"].to_numpy()[rows]
    roots = find_component_roots(*np.nonzero(np.triu(adjacency)), len(rows))
    summary = {
        "point": tile["point"].take(rows),
        "links": link_counts,
        "one": ids,
        "other": ids[roots],
    }
    return pa.table(summary)
