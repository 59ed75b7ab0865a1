"""Find the few keys with multiple owners in a large set of mostly unique keys.

Deduplication emits dozens of keys per text, and almost none of them collide. They are shuffled here
in binary packets of raw integers, which is much cheaper than one Spark row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from retailmart.llm.arrays import Batches, RaggedArray, run_start_mask, slice_batches
from retailmart.llm.hashing import splitmix64

# Maps a task's rows to chunks of postings: 64-bit keys and the owner of each key.
PostingGenerator = Callable[[Batches], Iterable[tuple[np.ndarray, np.ndarray]]]

_PACKET_SCHEMA = "bin long, settled boolean, records binary"
_POSTING_BYTES = 16
_BUFFERED_POSTINGS = 500_000
_POSTINGS_PER_BIN = 250_000
_MIN_BINS = 256
# Splitting a buffer into more packets than this would leave too few postings in each.
_FAN_OUT = 16_384


@dataclass(frozen=True)
class _PostingPartitioner:
    """Hash-partitions postings into one packet per ``width`` adjacent ``bins``."""

    bins: int
    width: int

    def pack(self, generate_postings: PostingGenerator, batches: Batches) -> Batches:
        """Send one posting per key and buffer to its bin; emit local collisions as ``settled``."""
        for buffer in _buffer_postings(generate_postings(batches)):
            records, is_first, is_collision = _sort_by_key(buffer)
            yield self._packets(records[is_first], settled=False)
            yield self._packets(records[is_collision], settled=True)

    def repack(self, batches: Batches) -> Batches:
        for packets in slice_batches(
            batches, "records", _BUFFERED_POSTINGS * _POSTING_BYTES
        ):
            for settled in (False, True):
                yield self._packets(_decode_records(packets, settled), settled)

    def _packets(self, records: np.ndarray, settled: bool) -> pa.RecordBatch:
        partition_keys = records.sum(axis=1) if settled else records[:, 0]
        bins = splitmix64(partition_keys) % self.bins // self.width
        order = np.argsort(bins)
        starts = np.flatnonzero(run_start_mask(bins[order]))
        payloads = RaggedArray(
            records.take(order, axis=0).ravel(), 2 * np.append(starts, len(order))
        )
        return pa.record_batch(
            {
                "bin": bins[order[starts]].astype(np.int64),
                "settled": np.full(len(starts), settled),
                "records": payloads.as_binary(),
            }
        )


def find_key_collisions(
    df: DataFrame,
    generate_postings: PostingGenerator,
    num_postings: int,
    fan_out: int = _FAN_OUT,
) -> DataFrame:
    """Return ``key`` and ``owner`` of every posting whose key has multiple owners.

    The result may contain duplicates. ``num_postings`` is an estimate of the total and determines
    the number of bins. With more than ``fan_out`` bins, partitioning takes several stages. A hot
    key cannot skew its bin, because its collisions are detected before the shuffle.
    """
    num_bins = max(num_postings // _POSTINGS_PER_BIN, _MIN_BINS)
    widths = [1]
    while num_bins > widths[0] * fan_out:
        widths.insert(0, widths[0] * fan_out)
    first_partitioner, *finer_partitioners = (
        _PostingPartitioner(num_bins, width) for width in widths
    )
    # A posting's bin depends on its buffer, so a retried task must fill the buffers identically.
    sorted_df = df.sortWithinPartitions(*df.columns)
    packets = sorted_df.mapInArrow(
        partial(first_partitioner.pack, generate_postings), _PACKET_SCHEMA
    )
    for partitioner in finer_partitioners:
        rebalanced = packets.hint("rebalance", "bin").sortWithinPartitions("bin")
        packets = rebalanced.mapInArrow(partitioner.repack, _PACKET_SCHEMA)
    return packets.groupBy("bin").applyInArrow(_unpack, "key long, owner long")


def _buffer_postings(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for keys, owners in chunks:
        buffer.append(np.column_stack([keys.view(np.int64), owners]))
        count += len(keys)
        if count >= _BUFFERED_POSTINGS:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _sort_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort records by key and drop consecutive duplicates.

    Also return masks for the first record of each key and for records that share their key.
    """
    records = records.take(np.argsort(records[:, 0]), axis=0)
    records = records.compress(run_start_mask(records[:, 0], records[:, 1]), axis=0)
    is_first = run_start_mask(records[:, 0])
    is_collision = ~is_first
    is_collision[:-1] |= ~is_first[1:]
    return records, is_first, is_collision


def _decode_records(packets: pa.Table | pa.RecordBatch, settled: bool) -> np.ndarray:
    payloads = packets["records"].filter(pc.equal(packets["settled"], settled))
    return np.frombuffer(b"".join(payloads.to_pylist()), np.int64).reshape(-1, 2)


def _unpack(packets: pa.Table) -> pa.Table:
    records, _, is_collision = _sort_by_key(_decode_records(packets, settled=False))
    keys, owners = np.concatenate(
        [records[is_collision], _decode_records(packets, settled=True)]
    ).T
    return pa.table({"key": keys, "owner": owners})
