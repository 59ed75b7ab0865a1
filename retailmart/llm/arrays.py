"""NumPy views of Arrow batches, and batch slicing to limit memory use per task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 256 * 1024
# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
_ROW_BYTES = 32


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[indices]
        return gather_spans(self.values, starts, self.offsets[indices + 1] - starts)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values``, aligned with ``self.values``, per row. Empty rows yield 0."""
        non_empty = self.lengths > 0
        reduced = ufunc.reduceat(values, self.offsets[:-1][non_empty])
        result = np.zeros(len(non_empty), reduced.dtype)
        result[non_empty] = reduced
        return result

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_run_start = run_start_mask(values)
        is_run_start[self.offsets[:-1][self.lengths > 0]] = True
        run_starts = np.flatnonzero(is_run_start)
        distinct = RaggedArray(
            values[run_starts], np.searchsorted(run_starts, self.offsets)
        )
        return distinct, np.diff(run_starts, append=len(values))

    def distinct(self) -> RaggedArray:
        return self.counted()[0]

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binary(self) -> pa.Array:
        """Return an Arrow binary array of each row's raw bytes."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, offsets, data]
        )


def matrix_to_ragged(matrix: np.ndarray) -> RaggedArray:
    """Convert a 2D array to a ragged array with the same rows."""
    return RaggedArray(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def as_byte_arrays(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy byte view of a string or binary array that has no nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return RaggedArray(values, bounds - bounds[0])


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Build one row of ``range(start, start + length)`` for each start and length."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def gather_spans(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    """Copy spans of ``values`` into a ragged array. Spans may overlap."""
    indices = ragged_ranges(starts, lengths)
    return RaggedArray(values[indices.values], indices.offsets)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any of ``keys`` changes value."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each totaling under ``limit`` excluding its last item."""
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes, dtype=np.int64) - sizes) // limit)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the byte size, including row overhead, of non-null string or binary values."""
    return pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES


def slice_batches(
    batches: Batches, column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``limit`` bytes of ``column`` each, never splitting a row."""
    for batch in batches:
        for start, stop in chunk_ranges(byte_sizes(batch[column]), limit):
            yield batch[start:stop]
    # Python workers are reused across tasks and would otherwise hold peak memory in later stages.
    pa.default_memory_pool().release_unused()


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal integer ``keys``, plus the final end offset."""
    starts = np.flatnonzero(run_start_mask(*(batch[key].to_numpy() for key in keys)))
    return np.append(starts, len(batch))


def slice_batches_by_group(
    batches: Batches,
    keys: Sequence[str],
    column: str | None = None,
    limit: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Slice like ``slice_batches``, but never split a group. Rows must be sorted by ``keys``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        bounds = group_bounds(rows, keys)
        row_sizes = (
            byte_sizes(rows[column]) if column else np.full(len(rows), _ROW_BYTES)
        )
        group_sizes = np.add.reduceat(row_sizes, bounds[:-1])
        for start, stop in chunk_ranges(group_sizes[:-1], limit):
            yield rows[bounds[start] : bounds[stop]]
        pending = [rows[bounds[-2] :]]
    yield from pending
