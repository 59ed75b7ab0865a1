"""Verified byte-for-byte snapshot copies, with failures isolated per snapshot.

A single job lists all snapshots' files, copies them to staging paths next to their targets, and
reads each copy back to verify its size and digest. A snapshot is committed only after all of its
files pass verification, so the previous copy stays readable until then and is preserved on failure.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from retailmart.attempts import JOB_ERRORS, log_failure, run_concurrently
from retailmart.operators.frames import from_records
from retailmart.publishing.files import (
    Channel,
    Record,
    copy_file,
    get_data_file_sizes,
    for_each,
    compute_size_and_digest,
    read_footer,
)
from retailmart.publishing.objects import Snapshot
from retailmart.sinks.ledger import Step
from retailmart.storage import StagedReplacement, as_uri

_COPY_REQUEST_SCHEMA = (
    "number int, source string, staged string, target string, columns array<string>"
)


class PublishingError(RuntimeError):
    """Raised when a job wrote its output but could not publish all of it."""


@dataclass(frozen=True)
class Transfer(Step):
    """The result of a copy: ``verified``, ``size_mismatch``, ``content_mismatch`` or ``failed``."""

    finding: str = "failed"


def copy_snapshots(
    spark: SparkSession,
    snapshots: Iterable[Snapshot],
    get_target_path: Callable[[Snapshot], str],
    kind: str = "upload",
    channel: Channel | None = None,
) -> list[Transfer]:
    """Copy each snapshot to its target, overwriting existing data, and return a step for each.

    File names, and therefore file order, are preserved. A snapshot fails if any of its files is not
    Parquet or lacks a column of its declared schema. Identical targets are left unchanged.
    """
    sources = list(snapshots)

    def build_transfer(index: int, **fields: object) -> Transfer:
        return Transfer(kind, sources[index].tenant, sources[index].dataset, **fields)

    def handle_failure(index: int, error: BaseException, **fields: object) -> Transfer:
        error_text = log_failure(f"Copying {sources[index].path}", error)
        return build_transfer(index, error_text=error_text, **fields)

    transfers, replacements, requests = {}, {}, []
    for index, snapshot in enumerate(sources):
        try:
            replacements[index] = StagedReplacement(spark, get_target_path(snapshot))
            requests.append(
                {
                    "number": index,
                    **_build_copy_request(spark, snapshot, replacements[index]),
                }
            )
        except JOB_ERRORS as error:
            transfers[index] = handle_failure(index, error)

    def finalize_copy(result: Row) -> Transfer:
        replacement = replacements[result.number]
        status = _get_verification_status(result)
        fields = {"source_bytes": result.source_bytes, "elapsed": result.seconds}
        try:
            if status == "failed":
                raise OSError(result.error)
            fields["copied_bytes"] = result.copied_bytes
            if status != "verified":
                fields["finding"] = status
                raise OSError(
                    f"The copy for {replacement.target} differs from its source"
                )
            if not result.in_place:
                replacement.commit()
            return build_transfer(
                result.number, row_count=result.rows, finding=status, **fields
            )
        except JOB_ERRORS as error:
            return handle_failure(result.number, error, **fields)
        finally:
            with suppress(*JOB_ERRORS):
                replacement.discard()

    results = _copy_to_staging(spark, requests, channel) if requests else []
    transfers |= zip(
        (result.number for result in results),
        run_concurrently(spark, finalize_copy, results),
    )
    return [transfers[index] for index in range(len(sources))]


def _build_copy_request(
    spark: SparkSession, snapshot: Snapshot, replacement: StagedReplacement
) -> Record:
    source = as_uri(spark, snapshot.path)
    target = as_uri(spark, replacement.target)
    if f"{source}/".startswith(f"{target}/") or target.startswith(f"{source}/"):
        raise ValueError(f"{replacement.target} overlaps its source")
    columns = snapshot.schema.names if snapshot.schema else []
    staged = as_uri(spark, replacement.path)
    return {"source": source, "staged": staged, "target": target, "columns": columns}


def _copy_to_staging(
    spark: SparkSession, requests: Sequence[Record], channel: Channel | None
) -> list[Row]:
    """Copy all files to staging, and return metrics and verification results per snapshot."""

    def list_files(request: Record) -> list[Record]:
        sizes = get_data_file_sizes(request["source"])
        if not sizes:
            raise FileNotFoundError(f"{request['source']} holds no data")
        sizes_match = sizes == get_data_file_sizes(request["target"])
        return [
            {"name": name, "size": size, "alike": sizes_match}
            for name, size in sizes.items()
        ]

    def copy_and_verify_file(file: Record) -> list[Record]:
        start_time, name = time.monotonic(), file["name"]
        row_count, columns = read_footer(file["source"], name)
        if missing_columns := {*map(str.lower, file["columns"])} - {
            *map(str.lower, columns)
        }:
            raise ValueError(
                f"{file['source']}{name} lacks {', '.join(sorted(missing_columns))}"
            )
        source_digest = copy_file(file["source"], file["staged"], name, channel)
        size, staged_digest = compute_size_and_digest(file["staged"], name)
        is_up_to_date = (
            file["alike"]
            and compute_size_and_digest(file["target"], name)[1] == source_digest
        )
        checks = {
            "copied": size,
            "intact": staged_digest == source_digest,
            "in_place": is_up_to_date,
        }
        return [{"rows": row_count, **checks, "seconds": time.monotonic() - start_time}]

    result_schema = (
        "rows long, copied long, intact boolean, in_place boolean, seconds double"
    )
    return (
        from_records(spark, requests, _COPY_REQUEST_SCHEMA)
        .transform(for_each, list_files, "name string, size long, alike boolean")
        .transform(for_each, copy_and_verify_file, result_schema)
        .groupBy("number")
        .agg(
            F.sum("size").alias("source_bytes"),
            F.sum("copied").alias("copied_bytes"),
            F.sum("rows").alias("rows"),
            F.sum("seconds").alias("seconds"),
            F.bool_and(F.col("size") == F.col("copied")).alias("whole"),
            F.bool_and("intact").alias("intact"),
            F.bool_and("in_place").alias("in_place"),
            F.min("error").alias("error"),
        )
        .collect()
    )


def _get_verification_status(result: Row) -> str:
    if result.error:
        return "failed"
    if not result.whole:
        return "size_mismatch"
    return "verified" if result.intact else "content_mismatch"
