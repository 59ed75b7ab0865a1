"""Snapshot health metrics derived from the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.datasets.standard import standard_datasets
from retailmart.functions.dates import month_of
from retailmart.monitoring.runs import read_log_entries, succeeded
from retailmart.operators.frames import materialize
from retailmart.operators.joins import broadcast_if_small
from retailmart.operators.ordered import Preceding, scan
from retailmart.sources.tables import Source, open_tables

_SNAPSHOT_KEYS = ["tenant", "dataset"]


def snapshot_freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Report the last extract, last upload and failures since, per enabled tenant and dataset."""
    tables = open_tables(spark, source)
    dataset_name = F.explode(F.lit([dataset.name for dataset in standard_datasets()]))
    expected = (
        tables["tenants"]
        .where("enabled")
        .select("tenant", dataset_name.alias("dataset"))
    )
    log_position = F.struct("logged_at", "entry_id")
    extract_position = F.when(F.col("kind") == "extract", log_position)
    successes = (
        tables["run_log"]
        .where(F.col("kind").isin("extract", "upload") & succeeded())
        .groupBy(*_SNAPSHOT_KEYS)
        .agg(
            F.max(extract_position).alias("extracted"),
            F.max_by("row_count", extract_position).alias("row_count"),
            F.max(F.when(F.col("kind") == "upload", log_position)).alias("uploaded"),
        )
    )
    latest = materialize(expected.join(successes, _SNAPSHOT_KEYS, "left"))
    failures = (
        read_log_entries(tables, ["extract"], *_SNAPSHOT_KEYS, "status", "logged_at")
        .where(~succeeded())
        .join(broadcast_if_small(latest), _SNAPSHOT_KEYS)
        .where(F.col("extracted").isNull() | (log_position > F.col("extracted")))
        .groupBy(*_SNAPSHOT_KEYS)
        .count()
    )
    is_published = F.coalesce(F.col("uploaded") > F.col("extracted"), F.lit(False))
    return latest.join(failures, _SNAPSHOT_KEYS, "left").select(
        *_SNAPSHOT_KEYS,
        F.col("extracted.logged_at").alias("extracted_at"),
        "row_count",
        F.col("uploaded.logged_at").alias("uploaded_at"),
        F.coalesce("count", F.lit(0)).alias("failures_since"),
        (F.col("extracted").isNotNull() & ~is_published).alias("unpublished"),
    )


def dataset_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate extraction counts, sizes and durations per tenant, dataset and month."""
    columns = (
        *_SNAPSHOT_KEYS,
        "logged_at",
        "status",
        "row_count",
        "col_count",
        "elapsed",
    )
    success_position = F.when(succeeded(), F.struct("logged_at", "entry_id"))
    return (
        read_log_entries(open_tables(spark, source), ["extract"], *columns)
        .groupBy(*_SNAPSHOT_KEYS, month_of("logged_at").alias("month_start"))
        .agg(
            F.count("*").alias("executions"),
            F.count_if(~succeeded()).alias("failures"),
            F.max_by("row_count", success_position).alias("row_count"),
            F.max_by("col_count", success_position).alias("col_count"),
            F.avg("elapsed").alias("mean_seconds"),
            F.max("elapsed").alias("max_seconds"),
        )
    )


def row_count_drops(spark: SparkSession, source: Source, history: int = 5) -> DataFrame:
    """Find successful extractions with under half the max row count of the previous ``history``."""
    columns = ("run_id", *_SNAPSHOT_KEYS, "logged_at", "row_count")
    extractions = (
        read_log_entries(open_tables(spark, source), ["extract"], *columns, "status")
        .where(succeeded())
        .dropna(subset=[*_SNAPSHOT_KEYS, "row_count"])
    )
    prev_counts = Preceding(F.col("row_count"), history)
    baseline = F.array_max("earlier")
    count = F.col("row_count")
    return (
        scan(
            extractions,
            by=_SNAPSHOT_KEYS,
            order=["logged_at", "entry_id"],
            earlier=prev_counts,
        )
        .where((baseline > 0) & (count < baseline - count))
        .select(
            "entry_id",
            *columns,
            baseline.alias("usual_rows"),
            (count == 0).alias("emptied"),
        )
    )
