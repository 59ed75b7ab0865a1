"""Tests for near-duplicate vector detection against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from retailmart.llm.arrays import matrix_to_ragged
from retailmart.llm.corpus import read_table
from retailmart.llm.directions import (
    decode_unit_vectors,
    encode,
    to_unit_vectors,
    max_quantization_angle,
)
from retailmart.llm.embeddings import near_duplicate_vectors
from retailmart.llm.forest import RandomProjectionForest
from retailmart.llm.jobs import cluster_vectors
from tests.building import multiset, values
from tests.llm.corpora import with_conflicting_columns, reference_components

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(rows):
    ids = [row[0] for row in rows]
    matrix = np.array([row[1] for row in rows])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    roots = reference_components(
        ids, ((ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency)))
    )
    degrees = adjacency.sum(axis=1)
    return multiset(
        *(
            (vec_id, n, roots[vec_id], roots[vec_id] == vec_id)
            for vec_id, n in zip(ids, degrees)
        )
    )


def test_sample_matches_brute_force(spark, large_sample):
    rows = read_table(spark, large_sample, "embeddings").collect()
    assert values(cluster_vectors(spark, large_sample)) == brute_force(rows)


def test_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 10),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (-2, [1e300, 1e299]),
    ]
    rows += [
        (3, [-1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (5, [1.0]),
        (6, [1e-300]),
        (None, [1.0, 0.0]),
    ]
    assert values(
        near_duplicate_vectors(
            with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
        )
    ) == multiset(
        *((vec_id, 0, vec_id, True) for vec_id in (3, 4, None, *range(10, 22))),
        *[(1, 2, -2, False)] * 2,
        (-2, 2, -2, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_dense_cluster_counts_each_edge_once(spark):
    rng = np.random.default_rng(1)
    cluster = (
        rng.normal(size=16) + rng.normal(size=(150, 16)) * rng.random((150, 1)) * 0.3
    )
    matrix = np.vstack([cluster, cluster[:20], rng.normal(size=(150, 16))])
    rows = list(enumerate(rng.permutation(matrix).tolist()))
    vectors = spark.createDataFrame(rows, SCHEMA)
    result = near_duplicate_vectors(vectors, miss_rate=1e-6, leaf_rows=30)
    assert values(result) == brute_force(rows)


def test_large_near_duplicate_group_is_counted_without_pairwise_comparison(spark):
    rng = np.random.default_rng(3)
    matrix = np.vstack(
        [1 + rng.normal(0, 0.01, (40_000, 32)), rng.normal(size=(300, 32))]
    )
    table = pa.table(
        {"vec_id": range(len(matrix)), "embedding": matrix_to_ragged(matrix).as_lists()}
    )
    result = near_duplicate_vectors(spark.createDataFrame(table))
    assert values(result.groupBy("n_links", "kept").count()) == multiset(
        (39_999, True, 1), (39_999, False, 39_999), (0, True, 300)
    )


def test_deep_forest_maintains_recall_at_threshold():
    rng = np.random.default_rng(2)
    base, orthogonal = np.linalg.qr(rng.normal(size=(400, 32, 2)))[0].transpose(2, 0, 1)
    neighbours = 0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal
    forest = RandomProjectionForest.sized(
        10_000, threshold=0.95, miss_rate=0.02, spill=0.1, seed=0
    )
    leaf_assignments = [
        set(zip(*forest.leaves(vectors, range(forest.trees))))
        for vectors in (base, neighbours)
    ]
    assert (
        len({row for row, _ in leaf_assignments[0] & leaf_assignments[1]}) >= 0.95 * 400
    )


def test_pairs_at_threshold_are_verified_with_exact_vectors(spark):
    rng = np.random.default_rng(4)
    base, orthogonal = np.linalg.qr(rng.normal(size=(200, 32, 2)))[0].transpose(2, 0, 1)
    cosines = 0.95 + np.resize([1e-9, -1e-9], (200, 1))
    neighbours = cosines * base + np.sqrt(1 - cosines**2) * orthogonal
    rows = list(enumerate(np.vstack([base, neighbours]).tolist()))
    result = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), leaf_rows=64)
    assert values(result) == brute_force(rows)
    assert result.where("NOT kept").count() == 100


@pytest.mark.parametrize("length", [1, 2, 64, 4096, 100_000])
def test_encoding_error_is_within_max_quantization_angle(length):
    for vector in np.random.default_rng(length).standard_cauchy((20, 1, length)):
        vectors = matrix_to_ragged(vector).as_lists()
        codes = encode(vectors)
        cosine = (to_unit_vectors(vectors) * decode_unit_vectors(codes)).sum()
        assert cosine >= math.cos(max_quantization_angle(codes))


def test_empty_input(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
