"""Tests for shard sizes, source distribution and output files."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from retailmart.llm.corpus import read_table
from retailmart.llm.jobs import shard_manifest
from retailmart.llm.sharding import assign_shards, write_shards
from tests.building import multiset, values
from tests.llm.corpora import with_conflicting_columns, make_documents


def assert_evenly_sharded(rows, n_shards):
    counts = Counter(row.shard for row in rows)
    sizes = [counts[shard] for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_sample_shards_are_stratified_by_source(spark, large_sample):
    docs = read_table(spark, large_sample, "documents")
    rows = shard_manifest(spark, large_sample).join(docs, "doc_id").collect()
    assert_evenly_sharded(rows, 40)
    for row in rows:
        content = row.text.encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
    source_shard_counts = Counter((row.source, row.shard) for row in rows)
    for source, total in Counter(row.source for row in rows).items():
        assert all(
            abs(source_shard_counts[source, shard] - total / 40) < 3
            for shard in range(40)
        )


@pytest.mark.parametrize("shards", [3, 50])
def test_edge_cases(spark, shards):
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "x" * 2_000_000, "a"),
        *[(3, "same", "a")] * 7,
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    sharded = assign_shards(docs, shards)
    assert sorted(sharded.columns) == sorted(docs.columns)
    assert values(sharded, "doc_id", "text", "source") == multiset(*rows)
    assert_evenly_sharded(sharded.collect(), shards)


def test_order_is_deterministic_per_seed_and_preserved_on_write(spark, configure, out):
    rows = [(n, "text", f"source {n % 3}") for n in range(200)]
    baseline = values(assign_shards(make_documents(spark, rows), 2))
    configure({"spark.sql.shuffle.partitions": 9})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        values(assign_shards(make_documents(spark, rows[::-1], partitions=5), 2))
        == baseline
    )
    reseeded = assign_shards(make_documents(spark, rows), 2, seed=1)
    assert values(reseeded) != baseline
    write_shards(reseeded, out)
    files = sorted(Path(out, "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [n for file in files for n in pq.read_table(file)["slot"].to_pylist()] == [
        *range(100)
    ]


def test_empty_input(spark):
    assert assign_shards(make_documents(spark, []), 4).collect() == []
