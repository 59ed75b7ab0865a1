"""File listing, small-file I/O and scratch space on any file system that Spark can write to."""

from __future__ import annotations

import posixpath
import re
import tempfile
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cache
from uuid import uuid4

from pyspark.sql import SparkSession

# Separators, glob characters and the prefixes that make Spark skip an entry.
_UNSAFE_NAME_PATTERN = re.compile(r"^$|^[._]|[/\\:*?\[\]{}\x00-\x1f]")

# Output subfolder for tables that span all tenants and are therefore never published.
REPORTS_FOLDER = "reports"


@dataclass(frozen=True)
class Entry:
    """A file or folder in a directory listing."""

    name: str
    path: str
    is_folder: bool


def child_path(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``, rejecting names that could resolve to another path."""
    for name in names:
        if _UNSAFE_NAME_PATTERN.search(name):
            raise ValueError(f"{name!r} cannot be the name of a file or folder")
    return f"{folder.removesuffix('/')}/{'/'.join(names)}"


def report_path(output: str, name: str) -> str:
    """Return the path of a report in an output folder."""
    return child_path(output, REPORTS_FOLDER, name)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[Entry]:
    """List the direct children of ``folder`` in name order, skipping marker and checksum files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"No such folder: {folder}")
    statuses = {
        status.getPath().getName(): status
        for status in file_system.listStatus(hadoop_path)
    }
    return [
        Entry(name, f"{folder.removesuffix('/')}/{name}", statuses[name].isDirectory())
        for name in sorted(statuses)
        if not name.startswith(("_", "."))
    ]


def first_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the base name of the first path that matches a glob, or ``None``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[0].getPath().getName() if matches else None


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a query or a metadata record."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file in place from the driver, without waiting for a free executor."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def add_file(spark: SparkSession, folder: str, suffix: str, content: bytes) -> None:
    """Atomically add a small file to a table's folder, so readers never see a partial write."""
    name = f"part-{uuid4()}{suffix}"
    temp_path = f"{folder}/.{name}"
    write_file(spark, temp_path, content)
    file_system, src = _resolve_hadoop_path(spark, temp_path)
    _, dst = _resolve_hadoop_path(spark, child_path(folder, name))
    if not file_system.rename(src, dst):
        raise OSError(f"Could not add {name} to {folder}")


def as_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to the URI format used by Spark's file metadata columns."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, qualified = _resolve_hadoop_path(
        spark, file_system.makeQualified(hadoop_path).toString()
    )
    return qualified.toUri().toString()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the folder shared by all executors."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_root(spark)}/retailmart-{app_id}/{purpose}-{uuid4().hex}"


class _ManagedPath:
    """A path generated by this run, so deleting it cannot affect other data."""

    _spark: SparkSession
    _path: str

    @property
    def path(self) -> str:
        return self._path

    def discard(self) -> None:
        """Delete the path recursively."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        file_system.delete(hadoop_path, True)


class ScratchFolder(_ManagedPath):
    """A temporary work folder that can be discarded."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._path = work_folder(spark, purpose)


class StagedReplacement(_ManagedPath):
    """A hidden staging path next to ``target`` for writing its next version."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._spark, self.target = spark, target
        self._path = posixpath.join(
            posixpath.dirname(target), f"_incoming-{uuid4().hex}"
        )

    def commit(self) -> None:
        """Swap in the staged version, archiving the old one in a sibling ``_superseded`` folder."""
        file_system, target = _resolve_hadoop_path(self._spark, self.target)
        moves = [(_resolve_hadoop_path(self._spark, self._path)[1], target)]
        if file_system.exists(target):
            folder, name = posixpath.split(self.target)
            timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
            _, backup = _resolve_hadoop_path(
                self._spark, posixpath.join(folder, "_superseded", name, timestamp)
            )
            file_system.mkdirs(backup.getParent())
            moves.insert(0, (target, backup))
        for num_completed, move in enumerate(moves):
            try:
                if not file_system.rename(*move):
                    raise OSError(f"Could not replace {self.target}")
            except BaseException:
                for src, dst in moves[:num_completed]:
                    file_system.rename(dst, src)
                raise


def _shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return (root or _local_temp_root()).removesuffix("/")


@cache
def _local_temp_root() -> str:
    return "file:" + tempfile.mkdtemp(prefix="retailmart-")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``; PySpark has no listing API."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
