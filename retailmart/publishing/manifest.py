"""Build a manifest of snapshot files and verify published copies against their sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailmart.operators.compare import row_checksum
from retailmart.operators.frames import from_records
from retailmart.publishing.objects import SUFFIX, Summary, summarize
from retailmart.sinks.snapshots import snapshot_path, list_stored_tenants
from retailmart.sources.schemas import without_tenant
from retailmart.storage import report_path, work_folder

_SNAPSHOT_FILE_PATTERN = r"/([^/]+)/tenant=([^/]+)/[^/]+$"
_VERIFICATION_SCHEMA = (
    "tenant string, source_rows bigint, copy_rows bigint, status string"
)


def list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per snapshot file under ``root``: tenant, dataset, path, size and row count.

    Executors list the directories and read the Parquet footers; file contents are not loaded.
    """
    options = {"recursiveFileLookup": "true", "pathGlobFilter": f"*{SUFFIX}"}
    path = F.col("_metadata.file_path").alias("path")
    is_snapshot_file = F.col("_metadata.file_path").rlike(_SNAPSHOT_FILE_PATTERN)
    files_df = (
        spark.read.format("binaryFile")
        .options(**options)
        .load(root)
        .where(is_snapshot_file)
    )
    rows_df = (
        spark.read.schema(StructType())
        .options(**options)
        .parquet(root)
        .where(is_snapshot_file)
    )
    return (
        files_df.select(path, "length")
        .join(rows_df.groupBy(path).count(), "path", "left")
        .select(
            _percent_decode(
                _percent_decode(F.regexp_extract("path", _SNAPSHOT_FILE_PATTERN, 2))
            ).alias("tenant"),
            _percent_decode(F.regexp_extract("path", _SNAPSHOT_FILE_PATTERN, 1)).alias(
                "dataset"
            ),
            "path",
            F.col("length").alias("size"),
            F.coalesce("count", F.lit(0)).alias("row_count"),
        )
    )


def write_manifest(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Write a manifest of the data files under ``root``; return totals per tenant and dataset."""
    files_df = list_data_files(spark, root)
    manifest_path = report_path(output or work_folder(spark, "output"), "manifest")
    files_df.write.mode("overwrite").parquet(manifest_path)
    return (
        spark.read.schema(files_df.schema)
        .parquet(manifest_path)
        .groupBy("tenant", "dataset")
        .agg(
            F.count("*").alias("files"),
            F.sum("size").alias("total_bytes"),
            F.sum("row_count").alias("row_count"),
        )
    )


def verify_publication(
    spark: SparkSession,
    snapshot_dir: str,
    published_dir: str,
    schema: StructType,
    output: str | None = None,
) -> DataFrame:
    """Compare a dataset's source and published snapshots, then write and return the report.

    A tenant is ``missing`` if it has no copy and ``extra`` if it has no source. It is a ``match``
    if both sides have the same row count and checksum, regardless of row order and file layout.
    """
    file_schema = without_tenant(schema)

    def summarize_by_tenant(root: str) -> dict[str, Summary]:
        tenants_by_path = {
            snapshot_path(root, name): name for name in list_stored_tenants(spark, root)
        }
        summaries = summarize(
            spark, tenants_by_path, file_schema, row_checksum(file_schema)
        )
        return {tenants_by_path[path]: summary for path, summary in summaries.items()}

    source_summaries = summarize_by_tenant(snapshot_dir)
    copy_summaries = summarize_by_tenant(published_dir)
    records = [
        _build_verification_record(
            tenant, source_summaries.get(tenant), copy_summaries.get(tenant)
        )
        for tenant in sorted({*source_summaries, *copy_summaries})
    ]
    report_df = from_records(spark, records, _VERIFICATION_SCHEMA)
    report_dir = report_path(output or work_folder(spark, "output"), "verification")
    report_df.write.mode("overwrite").parquet(report_dir)
    return report_df


def _build_verification_record(
    tenant: str, source: Summary | None, copy: Summary | None
) -> dict:
    if copy is None:
        status = "missing"
    elif source is None:
        status = "extra"
    else:
        status = "match" if source == copy and not source.error else "mismatch"
    return {
        "tenant": tenant,
        "source_rows": source and source.row_count,
        "copy_rows": copy and copy.row_count,
        "status": status,
    }


def _percent_decode(text: Column) -> Column:
    """Decode one level of percent-encoding. Plus signs are literal in paths and are preserved."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
