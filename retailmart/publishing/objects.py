"""Discover and summarize stored Parquet objects, each a single file or a directory of files."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from enum import Flag, auto

from pyspark.sql import Column, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailmart import storage
from retailmart.attempts import JOB_ERRORS, log_failure, run_concurrently
from retailmart.sinks.snapshots import snapshot_path, list_stored_tenants

SUFFIX = ".parquet"


class Layout(Flag):
    """Directory layout: ``DATASET/tenant=TENANT`` (pipeline output) or ``TENANT/NAME.parquet``."""

    BY_DATASET = auto()
    BY_TENANT = auto()
    ANY = BY_DATASET | BY_TENANT


@dataclass(frozen=True)
class Snapshot:
    """The location of one tenant's dataset, with an optional expected ``schema``."""

    tenant: str
    dataset: str
    path: str
    schema: StructType | None = None

    @property
    def object_name(self) -> str:
        return self.dataset + SUFFIX


@dataclass(frozen=True)
class Summary:
    """An object's row count and the sum of an expression, or the error from reading it."""

    row_count: int | None = None
    total: object = None
    error: str | None = None


def find_snapshots(
    spark: SparkSession, root: str, layout: Layout = Layout.ANY
) -> list[Snapshot]:
    """List the snapshots matching ``layout`` under ``root``, which must exist.

    Reports and other cross-tenant tables are excluded. So are streaming sink directories, which may
    contain uncommitted files.
    """
    snapshots = []
    for folder in storage.list_folder(spark, root):
        if not folder.is_folder or not _may_hold_snapshots(spark, folder):
            continue
        for tenant in (
            list_stored_tenants(spark, folder.path)
            if Layout.BY_DATASET in layout
            else ()
        ):
            path = snapshot_path(folder.path, tenant)
            if storage.first_match(spark, f"{path}/*{SUFFIX}"):
                snapshots.append(
                    Snapshot(tenant, folder.name.removesuffix(SUFFIX), path)
                )
        for entry in (
            storage.list_folder(spark, folder.path)
            if Layout.BY_TENANT in layout
            else ()
        ):
            if entry.name.endswith(SUFFIX):
                snapshots.append(
                    Snapshot(folder.name, entry.name.removesuffix(SUFFIX), entry.path)
                )
    return snapshots


def summarize(
    spark: SparkSession, paths: Collection[str], schema: StructType, measure: Column
) -> dict[str, Summary]:
    """Count rows and sum ``measure`` for each object, in one job that shuffles only aggregates.

    If that job fails, potentially unreadable objects are retried individually, so that errors are
    reported only for the objects that caused them.
    """
    if not paths:
        return {}
    try:
        return _summarize_batch(spark, paths, schema, measure)
    except JOB_ERRORS as error:
        if len(paths) == 1:
            return {
                path: Summary(error=log_failure(f"Reading {path}", error))
                for path in paths
            }
    paths_to_isolate = _find_unreadable_objects(spark, paths) or set(paths)
    batches = [set(paths) - paths_to_isolate, *([path] for path in paths_to_isolate)]
    results = run_concurrently(
        spark, lambda batch: summarize(spark, batch, schema, measure), batches
    )
    return {
        path: summary for summaries in results for path, summary in summaries.items()
    }


def _may_hold_snapshots(spark: SparkSession, folder: storage.Entry) -> bool:
    is_table = storage.first_match(
        spark, f"{folder.path}/{{part-[0-9]*,_spark_metadata}}"
    )
    return not is_table and folder.name != storage.REPORTS_FOLDER


def _find_unreadable_objects(spark: SparkSession, paths: Collection[str]) -> set[str]:
    """Return the paths that are missing, or have no rows after skipping corrupt-footer files."""
    existing_paths = [path for path in paths if storage.exists(spark, path)]
    summaries = _summarize_batch(
        spark, existing_paths, StructType(), F.lit(0), skip_corrupt=True
    )
    return {
        path for path in paths if path not in summaries or not summaries[path].row_count
    }


def _summarize_batch(
    spark: SparkSession,
    paths: Collection[str],
    schema: StructType,
    measure: Column,
    skip_corrupt: bool = False,
) -> dict[str, Summary]:
    paths_by_uri = {storage.as_uri(spark, path): path for path in paths}
    object_uri_pattern = (
        "^(" + "|".join(rf"\Q{uri}\E" for uri in paths_by_uri) + ")(/|$)"
    )
    totals: list[Row] = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("ignoreCorruptFiles", skip_corrupt)
        .parquet(*paths)
        .groupBy(F.col("_metadata.file_path").alias("file"))
        .agg(F.count("*").alias("row_count"), F.sum(measure).alias("total"))
        .groupBy(F.regexp_extract("file", object_uri_pattern, 1))
        .agg(F.sum("row_count"), F.sum("total"))
        .collect()
    )
    summaries = {
        paths_by_uri[uri]: Summary(row_count, total or 0)
        for uri, row_count, total in totals
    }
    return dict.fromkeys(paths, Summary(0, 0)) | summaries
