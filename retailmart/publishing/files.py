"""Executor-side file I/O for Parquet objects, each stored as a single file or a directory.

Files are accessed through PyArrow. Copies are streamed, holding one chunk in memory at a time.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import string
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Record = dict[str, Any]
# Wraps a file's chunk stream during a copy, given the file's path, e.g. to meter or throttle it.
Channel = Callable[[str, Iterator[bytes]], Iterable[bytes]]

CHUNK_BYTES = 8 * 1024 * 1024


def for_each(
    rows: DataFrame, action: Callable[[Record], list[Record]], added: str
) -> DataFrame:
    """Flat-map ``action`` over ``rows``, appending the columns in the DDL schema ``added``.

    If the action raises, the row is emitted with ``error`` set, and subsequent actions skip it.
    Each row is tiny but represents a whole file, so rows are repartitioned by count, not by size.
    """
    input_fields = [
        field for field in rows.schema.toNullable() if field.name != "error"
    ]
    schema = StructType([*input_fields, *StructType.fromDDL(f"{added}, error string")])
    arrow_schema = to_arrow_schema(schema)

    def process_row(row: Record) -> list[Record]:
        try:
            return (
                [row] if row.get("error") else [row | result for result in action(row)]
            )
        except Exception as error:
            return [row | {"error": f"{type(error).__name__}: {error}"}]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                result for row in batch.to_pylist() for result in process_row(row)
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_partitions).mapInArrow(process_batches, schema)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a URI.

    Unlike Spark, Arrow requires percent-encoded non-ASCII characters and the ``s3`` scheme for S3.
    """
    if not uri.startswith("/"):
        uri = quote(re.sub("^s3a:", "s3:", uri), safe=string.punctuation)
    return fs.FileSystem.from_uri(uri)


def get_data_file_sizes(uri: str) -> dict[str, int]:
    """Return an object's data file sizes, keyed and sorted by the path suffix after ``uri``."""
    filesystem, root = resolve_filesystem(uri)
    file_infos = [filesystem.get_file_info(root)]
    if file_infos[0].type == fs.FileType.Directory:
        file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    sizes = {
        info.path.removeprefix(root): info.size for info in file_infos if info.is_file
    }
    return {name: sizes[name] for name in sorted(sizes) if not re.search("/[._]", name)}


def read_chunks(uri: str, name: str = "") -> Iterator[bytes]:
    """Yield a data file's bytes in chunks. ``name`` is a key from ``get_data_file_sizes``."""
    filesystem, root = resolve_filesystem(uri)
    with filesystem.open_input_stream(root + name, compression=None) as file:
        yield from iter(lambda: file.read(CHUNK_BYTES), b"")


def write_chunks(uri: str, name: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically, even if two attempts of a task run concurrently."""
    filesystem, root = resolve_filesystem(uri)
    parent_dir = posixpath.dirname(root + name)
    temp_path = f"{parent_dir}/.{uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.writelines(chunks)
    filesystem.move(temp_path, root + name)


def compute_size_and_digest(uri: str, name: str) -> tuple[int, bytes]:
    """Read a file and return its size and SHA-256 digest."""
    size, digest = 0, hashlib.sha256()
    for chunk in read_chunks(uri, name):
        size += len(chunk)
        digest.update(chunk)
    return size, digest.digest()


def read_footer(uri: str, name: str) -> tuple[int, list[str]]:
    """Return a Parquet file's row count and column names. Raises if the file is not Parquet."""
    filesystem, root = resolve_filesystem(uri)
    with pq.ParquetFile(root + name, filesystem=filesystem) as file:
        return file.metadata.num_rows, file.schema_arrow.names


def copy_file(source: str, target: str, name: str, channel: Channel | None) -> bytes:
    """Copy one file of an object, and return the digest of the bytes read from the source."""
    digest = hashlib.sha256()

    def read_and_hash() -> Iterator[bytes]:
        for chunk in read_chunks(source, name):
            digest.update(chunk)
            yield chunk

    write_chunks(
        target,
        name,
        channel(source + name, read_and_hash()) if channel else read_and_hash(),
    )
    return digest.digest()
