"""Reports on the status, extractions and transfers of each run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.dates import timestamp_ntz_literal
from retailmart.operators.latest import greatest_per_key
from retailmart.operators.ordered import RunningSum, scan
from retailmart.sinks.ledger import UnknownRunError
from retailmart.sources.tables import Source, Tables, open_tables

FINAL_STATUSES = ("completed", "failed")


def read_log_entries(tables: Tables, kinds: list[str], *columns: str) -> DataFrame:
    """Return ``entry_id`` and ``columns`` for log entries of the given kinds, deduplicated."""
    entries = tables["run_log"].where(F.col("kind").isin(kinds))
    return entries.select("entry_id", *columns).distinct()


def succeeded() -> Column:
    """Return a predicate matching successful extract, upload or download entries."""
    return F.col("status") == "success"


def run_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each run's extractions: totals, errors in log order and an overall verdict."""
    columns = (
        "run_id",
        "status",
        "tenant",
        "dataset",
        "row_count",
        "elapsed",
        "error_text",
    )
    error = F.concat_ws("", "tenant", F.lit("/"), "dataset", F.lit(": "), "error_text")
    failure = F.when(~succeeded(), F.struct("entry_id", error.alias("text")))
    return (
        read_log_entries(open_tables(spark, source), ["extract"], *columns)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("executions"),
            F.count_if(succeeded()).alias("successful"),
            F.count_if(~succeeded()).alias("failed"),
            _sum_of_successes("row_count").alias("total_rows"),
            F.coalesce(F.sum("elapsed"), F.lit(0.0)).alias("total_seconds"),
            F.sort_array(F.collect_list(failure))["text"].alias("errors"),
        )
        .withColumn(
            "verdict",
            F.when(F.col("failed") == 0, "success")
            .when(F.col("successful") == 0, "failed")
            .otherwise("partial"),
        )
    )


def transfer_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each run's uploads and downloads, including failures, per tenant and in total."""
    columns = (
        "run_id",
        "kind",
        "status",
        "tenant",
        "dataset",
        "source_bytes",
        "copied_bytes",
    )
    size_mismatch = F.col("source_bytes") != F.col("copied_bytes")
    keys = ["run_id", "kind", "tenant"]
    failed_datasets = F.collect_set(F.when(~succeeded(), F.col("dataset")))
    return (
        read_log_entries(open_tables(spark, source), ["upload", "download"], *columns)
        .groupingSets([keys, keys[:2]], *keys)
        .agg(
            (F.grouping("tenant") == 1).alias("is_total"),
            F.count("*").alias("files"),
            F.count_if(succeeded()).alias("ok_files"),
            F.count_if(~succeeded()).alias("failed_files"),
            F.count_if(succeeded() & size_mismatch).alias("size_mismatches"),
            _sum_of_successes("copied_bytes").alias("bytes_copied"),
            F.sort_array(failed_datasets).alias("failed_datasets"),
        )
    )


def run_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return all runs with their current status, ranked newest first in ``place``."""
    newest_first = timestamp_ntz_literal(date(1970, 1, 1)) - F.col("started_at")
    runs = _get_latest_states(open_tables(spark, source)["run_log"])
    return scan(
        runs, by=[], order=[newest_first, "run_id"], place=RunningSum(F.lit(1))
    ).select(
        "run_id",
        "place",
        "status",
        "tenant",
        "destination",
        "started_at",
        "completed_at",
        "error_text",
    )


def overlapping_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs that started on a tenant while others were active, and may have mixed its files.

    A run is active on a tenant from its first log entry for that tenant through its last. A running
    sum of start (+1) and end (-1) events counts the concurrent ``others`` without a self-join.
    """
    events = F.array(
        F.struct(F.col("first_seen").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("last_seen").alias("at"), F.lit(-1).alias("change")),
    )
    intervals = (
        open_tables(spark, source)["run_log"]
        .dropna(subset=["tenant"])
        .groupBy("tenant", "run_id")
        .agg(
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )
    delta = F.col("change")
    timeline = scan(
        intervals.select("*", F.inline(events)),
        by=["tenant"],
        order=["at", -delta, "run_id"],
        under_way=RunningSum(delta),
    )
    other_run_count = F.col("under_way") - 1
    overlapping = timeline.where((delta > 0) & (other_run_count > 0))
    return overlapping.select(*intervals.columns, other_run_count.alias("others"))


def run_results(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run's status, totals and the steps that still failed after all retries.

    A step is an extract, upload or download of one tenant's dataset, and only its latest entry
    counts. ``failed_steps`` lists the failures as ``KIND:TENANT/DATASET``.
    """
    kind = F.col("kind")
    is_job = kind == "job"
    is_extract = kind == "extract"
    is_transfer = kind.isin("upload", "download")
    is_step = is_extract | is_transfer
    entries = open_tables(spark, source)["run_log"].withColumns(
        {name: F.when(is_step, F.col(name)) for name in ("tenant", "dataset")}
    )
    value_cols = [
        "logged_at",
        "entry_id",
        "status",
        "error_text",
        "row_count",
        "copied_bytes",
    ]
    label = F.concat_ws("", kind, F.lit(":"), "tenant", F.lit("/"), "dataset")

    def sum_successful(condition: Column, column: str) -> Column:
        return F.coalesce(
            F.sum(F.when(condition & succeeded(), F.col(column))), F.lit(0)
        )

    return (
        greatest_per_key(entries, ["run_id", "kind", "tenant", "dataset"], value_cols)
        .groupBy("run_id")
        .agg(
            F.max(F.when(is_job, F.col("status"))).alias("status"),
            F.max(F.when(is_job, F.col("error_text"))).alias("error_text"),
            F.count_if(is_extract & succeeded()).alias("extracts_ok"),
            F.count_if(is_extract & ~succeeded()).alias("extracts_failed"),
            sum_successful(is_extract, "row_count").alias("total_rows"),
            F.count_if(is_transfer & succeeded()).alias("transfers_ok"),
            F.count_if(is_transfer & ~succeeded()).alias("transfers_failed"),
            sum_successful(is_transfer, "copied_bytes").alias("bytes_copied"),
            F.collect_list(F.when(is_step & ~succeeded(), label)).alias("failed_steps"),
        )
        .withColumn("failed_steps", F.sort_array("failed_steps"))
    )


def get_run_status(spark: SparkSession, source: Source, run_id: str) -> Row:
    """Return the current state and results of a single run."""
    tables = open_tables(spark, source)
    run_tables = tables.replacing(
        run_log=tables.stored("run_log").where(F.col("run_id") == run_id)
    )
    states = _get_latest_states(run_tables["run_log"]).drop("status", "error_text")
    state = states.join(run_results(spark, run_tables), "run_id", "right").first()
    if state is None:
        raise UnknownRunError(f"No run has the id {run_id}")
    return state


def _sum_of_successes(column: str) -> Column:
    return F.coalesce(F.sum(F.when(succeeded(), F.col(column))), F.lit(0))


def _get_latest_states(run_log: DataFrame) -> DataFrame:
    """Return each run's latest job entry. Duplicate entries do not affect the min and max."""
    entry = F.struct(
        "logged_at", "entry_id", "status", "tenant", "destination", "error_text"
    )
    has_ended = F.col("status").isin(*FINAL_STATUSES)
    return (
        run_log.where(F.col("kind") == "job")
        .groupBy("run_id")
        .agg(F.min("logged_at").alias("started_at"), F.max(entry).alias("current"))
        .select("run_id", "started_at", "current.*")
        .withColumn("completed_at", F.when(has_ended, F.col("logged_at")))
        .drop("logged_at", "entry_id")
    )
