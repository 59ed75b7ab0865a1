"""Link similar texts within MinHash buckets without materializing all pairs of a bucket.

Each bucket is split into blocks of bounded size, and a task compares a tile of at most two blocks.
It first counts matching coordinates using only the signatures. Texts are fetched and compared
exactly only if they still have a candidate, and only links that merge two components are returned.

A hot bucket is mostly one group of near-duplicates. Pairing adjacent blocks connects that group in
linear time. The remaining rows are then compared with the whole bucket, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.llm.arrays import (
    Batches,
    RaggedArray,
    as_byte_arrays,
    run_start_mask,
    chunk_ranges,
    group_bounds,
    slice_batches_by_group,
    ragged_ranges,
    matrix_to_ragged,
)
from retailmart.llm.hashing import splitmix64, hash_multipliers
from retailmart.llm.union_find import compute_connected_components, with_component
from retailmart.llm.workspace import Workspace
from retailmart.operators.joins import broadcast_if_small, lookup

# The lowest bits of a bucket key hold its band index.
MAX_BANDS = 64
BLOCK_ROWS = 512

# A longer text counts as several rows, which also bounds the size of a block in bytes.
_ROW_BYTES = 1024
_MAX_CHAINED_BUCKETS = 4
_PAIR_BATCH_SIZE = 50_000
_COORDINATE_BATCH_SIZE = 32
_TILE_KEYS = ["bucket", "low", "high"]


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings for selecting and verifying candidate pairs.

    Two texts are candidates if they share one of ``bands`` bands of ``rows`` coordinates and match
    in at least ``min_matches`` coordinates. A sketch stores each coordinate as a ``sketch_type``.
    Candidates are linked if the Jaccard similarity of their ``shingles`` is at least ``threshold``.
    """

    shingles: Callable[[pa.Array], RaggedArray]
    threshold: float
    bands: int
    rows: int
    min_matches: int
    sketch_type: type[np.unsignedinteger]

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.bands <= MAX_BANDS):
            raise ValueError(
                f"Need a threshold above 0 and up to 1, and 1 to {MAX_BANDS} bands"
            )

    def bucket_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one bucket key per band for each signature."""
        hashes = splitmix64(self._band_hashes(signatures)).view(np.int64)
        return hashes * MAX_BANDS + np.arange(self.bands)

    def sketches(self, signatures: np.ndarray) -> pa.Array:
        return matrix_to_ragged(
            splitmix64(signatures).astype(self.sketch_type)
        ).as_binary()

    def screen(self, batches: Batches) -> Batches:
        """Yield the rows that have a candidate in their tile. Input must be sorted by tile."""
        for tiles in slice_batches_by_group(batches, _TILE_KEYS, "sketch"):
            has_candidate = np.zeros(len(tiles), bool)
            for left, right in self._candidates(tiles):
                has_candidate[left] = has_candidate[right] = True
            yield tiles.filter(has_candidate)

    def confirm(self, batches: Batches) -> Batches:
        """Yield enough exactly verified links to connect the similar texts in each sorted tile."""
        for tiles in slice_batches_by_group(batches, _TILE_KEYS, "text"):
            shingle_sets = self.shingles(tiles["text"]).distinct()
            component = tiles["component"].to_numpy().copy()
            links = []
            for row, candidates in self._partners(tiles):
                candidates = candidates[component[candidates] != component[row]]
                for neighbor in self._similar(shingle_sets, row, candidates):
                    if component[neighbor] != component[row]:
                        component[component == component[neighbor]] = component[row]
                        links.append((row, neighbor))
            if links:
                left_ids, right_ids = tiles["id"].to_numpy()[np.array(links).T]
                yield pa.record_batch({"one": left_ids, "other": right_ids})

    def _band_hashes(self, signatures: np.ndarray) -> np.ndarray:
        banded = signatures.astype(np.uint64).reshape(-1, self.bands, self.rows)
        return banded @ hash_multipliers(self.rows)

    def _similar(
        self, shingle_sets: RaggedArray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        if not len(candidates):
            return candidates
        row_set = shingle_sets.row(row)
        candidate_sets = shingle_sets.take(candidates)
        is_shared = (
            row_set.take(np.searchsorted(row_set, candidate_sets.values), mode="clip")
            == candidate_sets.values
        )
        overlap = candidate_sets.reduce(np.add, is_shared)
        return candidates[
            overlap / (len(row_set) + candidate_sets.lengths - overlap)
            >= self.threshold
        ]

    def _partners(self, tiles: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for left, right in self._candidates(tiles):
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(left)), len(left)]
            ):
                yield left[start], right[start:stop]

    def _candidates(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row pairs that reach ``min_matches`` and share no earlier bucket."""
        num_rows = len(tiles)
        sketches = np.frombuffer(
            as_byte_arrays(tiles["sketch"]).values.tobytes(), self.sketch_type
        )
        sketches = sketches.reshape(num_rows, -1)
        exclusion_keys = [tiles["component"].to_numpy(), tiles["side"].to_numpy()]
        exclusion_keys += self._earlier_buckets(tiles, sketches)
        bounds = group_bounds(tiles, _TILE_KEYS)
        pair_counts = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(num_rows) - 1
        for start, stop in chunk_ranges(pair_counts, _PAIR_BATCH_SIZE):
            rows = np.arange(start, stop)
            left = np.repeat(rows, pair_counts[rows])
            right = ragged_ranges(rows + 1, pair_counts[rows]).values
            for key in exclusion_keys:
                differs = key[left] != key[right]
                left, right = left[differs], right[differs]
            yield self._colliding(sketches, left, right)

    def _earlier_buckets(
        self, tiles: pa.RecordBatch, sketches: np.ndarray
    ) -> list[np.ndarray]:
        """Return keys for each earlier band that match only for rows sharing a bucket in it."""
        bands = np.arange(self.bands)
        has_posting = (tiles["posted"].to_numpy()[:, None] >> bands) & 1 == 1
        is_earlier = has_posting & (
            bands < tiles["bucket"].to_numpy()[:, None] % MAX_BANDS
        )
        sentinels = splitmix64(np.arange(len(tiles)) + MAX_BANDS)[:, None]
        return list(
            np.where(is_earlier, self._band_hashes(sketches), sentinels).T[
                is_earlier.any(axis=0)
            ]
        )

    def _colliding(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep pairs that reach ``min_matches``, pruning a pair once it has too many mismatches."""
        mismatch_budget = np.full(len(left), sketches.shape[1] - self.min_matches)
        for start in range(0, sketches.shape[1], _COORDINATE_BATCH_SIZE):
            chunk = sketches[:, start : start + _COORDINATE_BATCH_SIZE]
            mismatch_budget = mismatch_budget - np.count_nonzero(
                chunk[left] != chunk[right], axis=1
            )
            left = left[mismatch_budget >= 0]
            right = right[mismatch_budget >= 0]
            mismatch_budget = mismatch_budget[mismatch_budget >= 0]
        return left, right


def link_buckets(
    workspace: Workspace,
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return materialized links (``one``, ``other``) connecting all similar texts in each bucket.

    ``members`` is a materialized table of ``id``, text ``size`` in bytes, ``sketch`` and the keys
    of the text's ``buckets``. ``texts`` maps each ``id`` to its ``text``.
    """
    band_mask = F.expr(
        f"aggregate(buckets, 0L, (m, b) -> m | shiftleft(1L, pmod(b, {MAX_BANDS})))"
    )
    sketches = members.select("id", "sketch", band_mask.alias("posted"))

    def find_links(tiles: DataFrame) -> DataFrame:
        tile_sketches = tiles.select(
            *_TILE_KEYS, "side", "component", *sketches.columns
        )
        with Workspace() as scratch:
            candidates = scratch.store(
                _partition_by_tile(tile_sketches).mapInArrow(
                    similarity.screen, tile_sketches.schema
                )
            )
            candidate_ids = broadcast_if_small(
                scratch.store(candidates.select("id").distinct())
            )
            candidate_texts = lookup(
                candidates,
                texts.join(candidate_ids, "id", "left_semi"),
                ["id"],
                "inner",
            )
            links = _partition_by_tile(candidate_texts).mapInArrow(
                similarity.confirm, "one long, other long"
            )
            return workspace.store(links)

    postings = workspace.store(_candidate_postings(members, block_rows))
    links = find_links(
        _pair_adjacent_blocks(_limit_hot_buckets(postings).join(sketches, "id"))
    )
    hot_postings = postings.where(F.col("blocks") > 2)
    if hot_postings.isEmpty():
        return links
    labelled = workspace.store(
        with_component(hot_postings, compute_connected_components(workspace, links))
    )
    postings_with_cores = _with_cores(labelled, block_rows).join(sketches, "id")
    in_core = F.col("component") == F.col("core")
    return links.unionByName(
        find_links(replicate_to_tiles(postings_with_cores, in_core, "id"))
    )


def replicate_to_tiles(df: DataFrame, in_core: Column, key: str) -> DataFrame:
    """Replicate rows into tiles that cover every pair in a group except those within its core.

    A group has ``inner`` blocks of core rows and ``outer`` blocks of other rows. A tile contains
    blocks ``low`` and ``high``, and covers the pairs that differ in ``side``.
    """
    inner = F.col("inner")
    outer = F.col("outer")
    key_hash = F.xxhash64(key)
    block = F.when(in_core, outer + F.pmod(key_hash, inner)).otherwise(
        F.pmod(key_hash, outer)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_core, outer).otherwise(outer + inner) - 1
    )
    side = F.when(F.col("block") == F.col("partner"), F.col(key)).otherwise(
        F.col("block")
    )
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    return (
        df.where(outer > 0)
        .withColumn("block", block)
        .withColumn("partner", F.explode(partner_blocks))
        .withColumns({"low": low, "high": high, "side": side})
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "id")


def _candidate_postings(members: DataFrame, block_rows: int) -> DataFrame:
    """Return the postings of multi-member buckets, each with its bucket's number of ``blocks``.

    Near-duplicates collide in many bands, so buckets with identical members are deduplicated,
    keeping the one in the lowest band.
    """
    size_in_rows = F.least(F.floor(F.col("size") / _ROW_BYTES), F.lit(block_rows // 4))
    weight = F.greatest(size_in_rows, F.lit(1)).alias("weight")
    member_hash = F.xxhash64("id", "sketch").alias("mark")
    postings = members.select(
        "id", weight, member_hash, F.explode("buckets").alias("bucket")
    )
    buckets = (
        postings.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.bit_xor("mark").alias("roster"),
            F.ceil(F.sum("weight") / block_rows).alias("blocks"),
        )
        .where(F.col("members") > 1)
        .groupBy("roster", "members", "blocks")
        .agg(F.min_by("bucket", F.pmod("bucket", F.lit(MAX_BANDS))).alias("bucket"))
    )
    return lookup(
        postings.drop("mark"), buckets.select("bucket", "blocks"), ["bucket"], "inner"
    )


def _limit_hot_buckets(postings: DataFrame) -> DataFrame:
    """Drop each member's hot-bucket postings after the first ``_MAX_CHAINED_BUCKETS``.

    A group of near-duplicates creates a hot bucket in every band, and a few are enough to connect
    it. Pairs in the rest are not missed, since every hot bucket gets a second pass around its core.
    """
    is_hot = F.col("blocks") > 2
    band_window = Window.partitionBy("id").orderBy(F.pmod("bucket", F.lit(MAX_BANDS)))
    ranked = postings.withColumn("so_far", F.count_if(is_hot).over(band_window))
    return ranked.where(~is_hot | (F.col("so_far") <= _MAX_CHAINED_BUCKETS))


def _pair_adjacent_blocks(postings: DataFrame) -> DataFrame:
    """Pair each block with the next in a tile. A bucket of up to two blocks is a single tile."""
    block = F.pmod(F.xxhash64("bucket", "id"), F.col("blocks"))
    last_tile = F.greatest(F.col("blocks") - 2, F.lit(0))
    tiles = F.sequence(F.greatest(block - 1, F.lit(0)), F.least(block, last_tile))
    return postings.withColumn("low", F.explode(tiles)).withColumns(
        {"high": F.col("low") + 1, "side": F.col("id"), "component": F.col("id")}
    )


def _with_cores(postings: DataFrame, block_rows: int) -> DataFrame:
    """Add each bucket's ``core`` (its largest component) and block counts to the postings."""
    weight = F.col("weight")
    cores = (
        postings.groupBy("bucket", "component")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct(weight, "component"))["component"].alias("core"),
            F.ceil(F.max(weight) / block_rows).alias("inner"),
            F.ceil((F.sum(weight) - F.max(weight)) / block_rows).alias("outer"),
        )
    )
    return lookup(postings, cores, ["bucket"], "inner")
