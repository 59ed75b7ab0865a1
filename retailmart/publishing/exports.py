"""Per-tenant Parquet exports, each with the metadata descriptor a downstream service expects."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from retailmart.operators.frames import from_records
from retailmart.publishing.objects import SUFFIX
from retailmart.sinks.snapshots import partition_path
from retailmart.sources.tenants import collect_tenants

FILE_TYPE = "parquet"

_DESCRIPTOR_SCHEMA = (
    "tenant string, filename string, file_size bigint, file_type string, rows_count bigint, "
    "columns_count int, extra_fields map<string,string>"
)
_BUILT_IN_FIELDS = ("filename", "file_size", "file_type", "rows_count", "columns_count")


def with_suffix(name: str) -> str:
    """Return the export file name for a table, appending the Parquet suffix if it is missing."""
    return name if name.endswith(SUFFIX) else name + SUFFIX


def export_path(outbox: str, tenant: str, filename: str) -> str:
    """Return an export's partition directory. Its descriptor is at the same path plus ``.json``."""
    return partition_path(outbox, tenant=tenant, export=filename)


def export_with_descriptor(
    df: DataFrame, name: str, outbox: str, extra_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Export each tenant's rows under ``name``, and return the descriptors written alongside them.

    Sizes and counts are taken from the written files. Extra fields cannot override built-in ones.
    """
    spark = df.sparkSession
    filename = with_suffix(name)
    extras = {
        key: value
        for key, value in (extra_fields or {}).items()
        if key not in _BUILT_IN_FIELDS
    }
    _tenant_partitioned_writer(df, filename).parquet(outbox)

    export_paths = [
        export_path(outbox, tenant, filename) for tenant in collect_tenants(df)
    ]
    if not export_paths:
        return from_records(spark, [], _DESCRIPTOR_SCHEMA)
    descriptors_df = (
        spark.read.schema("tenant string, export string")
        .option("basePath", outbox)
        .parquet(*export_paths)
        .groupBy("tenant", "_metadata.file_path", "_metadata.file_size")
        .count()
        .groupBy("tenant")
        .agg(
            F.lit(filename).alias("filename"),
            F.sum("file_size").alias("file_size"),
            F.lit(FILE_TYPE).alias("file_type"),
            F.sum("count").alias("rows_count"),
            F.lit(len(df.columns) - 1).alias("columns_count"),
            F.create_map(*(F.lit(text) for pair in extras.items() for text in pair))
            .cast("map<string,string>")
            .alias("extra_fields"),
        )
    )
    _tenant_partitioned_writer(descriptors_df, f"{filename}.json").json(outbox)
    return descriptors_df


def _tenant_partitioned_writer(df: DataFrame, export_name: str) -> DataFrameWriter:
    writer = df.withColumn("export", F.lit(export_name)).write.partitionBy(
        "tenant", "export"
    )
    return writer.option("partitionOverwriteMode", "dynamic").mode("overwrite")
