"""Per-tenant topic model that assigns each purchase a distribution over topics (tastes).

The model is fitted by collapsed variational inference (Asuncion et al., 2009). Each iteration
updates a purchase's topic shares from those of the customer's other purchases and the product's
other buyers. Purchases are partitioned into blocks by customer once and never reshuffled. An
iteration shuffles only each block's per-product totals: to a reducer block, and back.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.operators.frames import materialize
from retailmart.operators.joins import broadcast_if_small, counted, lookup
from retailmart.sources.schemas import PARTY_KEYS, PRODUCT_KEYS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pseudo-count per customer and topic, which limits the influence of a single purchase.
PRIOR_PURCHASES = 0.3
# Weight of the prior that smooths each topic towards overall product popularity.
PRIOR_POPULARITY = 0.1
# Block size is the number of purchases per core, clamped to these bounds. It never affects the fit.
_MIN_BLOCK, _MAX_BLOCK = 20_000, 2_000_000
_BATCH_ROWS = 20_000
# Sentinel product ID under which the tenant-wide totals are shuffled.
_ALL_PRODUCTS_KEY = -1


@dataclass
class _Block:
    """A subset of one tenant's purchases. ``peers`` holds the IDs of all the tenant's blocks."""

    tenant: str
    peers: range
    customers: pa.DictionaryArray
    products: pa.DictionaryArray
    numbers: np.ndarray
    first_tastes: np.ndarray
    shares: np.ndarray | None = None


def fit_topics(purchases: DataFrame, tastes: int, num_iterations: int) -> DataFrame:
    """Fit the model and return each purchase's topic shares as ``share0``, ``share1``, etc.

    ``purchases`` must be distinct. Each is initially assigned entirely to its ``first_taste``.
    """
    blocks = _build_blocks(purchases).mapValues(partial(_start, tastes=tastes))
    cached_rdds = []
    num_partitions = blocks.getNumPartitions()
    try:
        for _ in range(num_iterations):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            partial_totals = blocks.flatMap(_emit_partial_totals).partitionBy(
                num_partitions
            )
            totals = partial_totals.mapPartitions(_reduce_totals).partitionBy(
                num_partitions
            )
            # Running the shuffle caches this iteration's blocks, so older ones can be unpersisted.
            totals.count()
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            # The RDDs are co-partitioned, so the union needs no shuffle.
            blocks = totals.union(blocks).mapPartitions(
                _run_iteration, preservesPartitioning=True
            )
        share_fields = ", ".join(f"share{topic} double" for topic in range(tastes))
        batches = blocks.values().flatMap(_serialize_batches)
        serialized_df = purchases.sparkSession.createDataFrame(batches, "batch binary")
        schema = f"tenant string, iclis string, cpros string, {share_fields}"
        return materialize(serialized_df.mapInArrow(_deserialize_batches, schema))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _build_blocks(purchases: DataFrame) -> RDD:
    """Partition purchases into blocks keyed by ID, largest first to balance the tasks."""
    purchases = materialize(purchases)
    tenant_sizes = materialize(counted(purchases.select("tenant"), "size"))
    total_rows = tenant_sizes.agg(F.sum("size")).first()[0] or 1
    num_cores = purchases.sparkSession.sparkContext.defaultParallelism
    block_size = min(max(-(-total_rows // num_cores), _MIN_BLOCK), _MAX_BLOCK)
    largest_first = Window.orderBy(-F.col("size") / F.col("blocks"), "tenant")
    layout = tenant_sizes.withColumn(
        "blocks", F.ceil(F.col("size") / block_size)
    ).withColumn("first_block", F.sum("blocks").over(largest_first) - F.col("blocks"))
    products = purchases.select(*PRODUCT_KEYS).distinct()
    product_ids = materialize(
        products.withColumn("number", F.monotonically_increasing_id())
    )
    serialized_df = (
        lookup(purchases, product_ids, PRODUCT_KEYS)
        .join(broadcast_if_small(layout.drop("size")), "tenant")
        .withColumn(
            "block", F.col("first_block") + F.pmod(F.xxhash64("iclis"), F.col("blocks"))
        )
        .groupBy("block")
        .applyInArrow(_serialize_block, "block long, content binary")
    )
    return serialized_df.rdd.mapValues(cloudpickle.loads).partitionBy(
        -(-total_rows // block_size)
    )


def _serialize_block(rows: pa.Table) -> pa.Table:
    (first_row,) = rows.slice(0, 1).to_pylist()
    customers, products = (
        rows[c].combine_chunks().dictionary_encode() for c in ("iclis", "cpros")
    )
    product_ids = np.full(len(products.dictionary) + 1, _ALL_PRODUCTS_KEY)
    product_ids[products.indices.to_numpy()] = rows["number"].to_numpy()
    peers = range(
        first_row["first_block"], first_row["first_block"] + first_row["blocks"]
    )
    initial_topics = rows["first_taste"].to_numpy()
    block = _Block(
        first_row["tenant"], peers, customers, products, product_ids, initial_topics
    )
    return pa.table(
        {"block": [first_row["block"]], "content": [cloudpickle.dumps(block)]}
    )


def _start(block: _Block, tastes: int) -> _Block:
    block.shares = (np.arange(tastes)[:, None] == block.first_tastes).astype(float)
    return block


def _emit_partial_totals(numbered: tuple[int, _Block]) -> Iterator[tuple[int, tuple]]:
    """Yield a block's partial totals per topic and product, keyed by reducer block ID."""
    block_id, block = numbered
    product_idx = block.products.indices.to_numpy()
    sums = np.array(
        [np.append(np.bincount(product_idx, row), row.sum()) for row in block.shares]
    )
    reducer_offsets = block.numbers % len(block.peers)
    for offset in np.unique(reducer_offsets):
        indices = np.flatnonzero(reducer_offsets == offset)
        yield block.peers[offset], (block_id, block.numbers[indices], sums[:, indices])


def _reduce_totals(parts: Iterable[tuple[int, tuple]]) -> Iterator[tuple[int, tuple]]:
    """Sum the partial totals and send each block its products' totals, in the order received."""
    partials_by_reducer = defaultdict(list)
    for reducer_id, part in parts:
        partials_by_reducer[reducer_id].append(part)
    for reducer_id, partials in partials_by_reducer.items():
        block_ids, product_ids, sums = zip(*sorted(partials, key=lambda part: part[0]))
        _, inverse = np.unique(np.concatenate(product_ids), return_inverse=True)
        totals = np.array(
            [np.bincount(inverse, np.concatenate(rows)) for rows in zip(*sums)]
        )
        for block_id, idx in zip(
            block_ids, np.split(inverse, np.cumsum([*map(len, product_ids)]))
        ):
            yield block_id, (reducer_id, totals[:, idx])


def _run_iteration(
    records: Iterable[tuple[int, tuple | _Block]],
) -> Iterator[tuple[int, _Block]]:
    """Update each block in a partition once. A block's totals must precede it in ``records``."""
    totals_by_block = defaultdict(list)
    for block_id, record in records:
        if not isinstance(record, _Block):
            totals_by_block[block_id].append(record)
            continue
        reducer_ids = record.peers.start + record.numbers % len(record.peers)
        totals = np.empty((len(record.shares), len(reducer_ids)))
        for reducer_id, reducer_totals in totals_by_block.pop(block_id):
            totals[:, reducer_ids == reducer_id] = reducer_totals
        _update_topic_shares(record, buyers=totals[:, :-1], everyone=totals[:, -1])
        yield block_id, record


def _update_topic_shares(
    block: _Block, buyers: np.ndarray, everyone: np.ndarray
) -> None:
    """Update each purchase's shares in place, excluding it from its customer and product totals."""
    customer_idx, product_idx = (
        np.array(c.indices, int) for c in (block.customers, block.products)
    )
    prior = PRIOR_POPULARITY / len(everyone)
    popularity = prior * buyers.sum(axis=0).round()[product_idx]
    topic_sizes = everyone + prior * everyone.sum().round()
    for share, product_totals, topic_size in zip(block.shares, buyers, topic_sizes):
        affinity = (
            np.bincount(customer_idx, share)[customer_idx] - share + PRIOR_PURCHASES
        )
        share[:] = affinity * (
            (product_totals[product_idx] - share + popularity) / topic_size
        )
    block.shares /= block.shares.sum(axis=0)


def _serialize_batches(block: _Block) -> Iterator[tuple[bytes]]:
    """Serialize a block in batches, sorted by customer to allow map-side aggregation."""
    order = np.argsort(block.customers.indices.to_numpy(), kind="stable")
    for start in range(0, len(order), _BATCH_ROWS):
        indices = order[start : start + _BATCH_ROWS]
        codes = (
            c.take(indices).dictionary_decode()
            for c in (block.customers, block.products)
        )
        columns = [
            pa.repeat(block.tenant, len(indices)),
            *codes,
            *block.shares[:, indices],
        ]
        yield (cloudpickle.dumps(columns),)


def _deserialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["batch"]:
            columns = cloudpickle.loads(payload.as_py())
            share_names = (f"share{topic}" for topic in range(len(columns) - 3))
            yield pa.record_batch(columns, names=[*PARTY_KEYS, "cpros", *share_names])
