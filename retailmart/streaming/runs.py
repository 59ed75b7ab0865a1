"""Run progress tracking from the stream of log entries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.monitoring.runs import FINAL_STATUSES, succeeded
from retailmart.sinks.partitioned import by_month
from retailmart.sources.tables import Source
from retailmart.streaming.jobs import (
    StreamJob,
    first_of_each,
    build_upsert_job,
    with_streams,
)


def run_progress(
    spark: SparkSession,
    source: Source,
    inbox: str,
    output: str,
    patience_minutes: int = 60,
) -> StreamJob:
    """Maintain each run's status and step counts, flagging stalled runs at read time.

    A stalled run logs nothing while other runs continue, so it has no entry that could update a
    stored flag. Progress is partitioned by month so that new runs do not rewrite old partitions,
    and is aggregated across months on read.
    """
    entries = (
        with_streams(spark, source, inbox, "run_log")["run_log"]
        .select("entry_id", "run_id", "logged_at", "kind", "status")
        .transform(first_of_each, ["entry_id"])
    )
    month = by_month("last_seen")
    job = build_upsert_job(
        entries,
        _summarize,
        ["run_id"],
        _aggregate_by_month,
        month,
        output,
        "run_progress",
    )

    def read() -> DataFrame:
        return _with_stalled_flag(
            _merge_progress(job.read()).drop("status_at"), patience_minutes
        )

    return replace(job, read=read)


def _summarize(entries: DataFrame) -> DataFrame:
    is_job = F.col("kind") == "job"
    progress_columns = {
        "status_at": F.when(is_job, F.struct("logged_at", "entry_id")),
        "steps_done": (~is_job & succeeded()).cast("long"),
        "steps_failed": (~is_job & ~succeeded()).cast("long"),
        "last_seen": F.col("logged_at"),
    }
    return _aggregate_by_month(entries.withColumns(progress_columns))


def _aggregate_by_month(progress: DataFrame) -> DataFrame:
    return _merge_progress(progress, by_month("last_seen").alias("month")).drop("month")


def _merge_progress(progress: DataFrame, *within: Column) -> DataFrame:
    return progress.groupBy("run_id", *within).agg(
        F.max_by("status", "status_at").alias("status"),
        F.max("status_at").alias("status_at"),
        F.sum("steps_done").alias("steps_done"),
        F.sum("steps_failed").alias("steps_failed"),
        F.max("last_seen").alias("last_seen"),
    )


def _with_stalled_flag(runs: DataFrame, patience_minutes: int) -> DataFrame:
    latest_log_time = runs.select(F.max("last_seen")).scalar()
    is_overdue = F.col("last_seen") < latest_log_time - F.make_dt_interval(
        mins=F.lit(patience_minutes)
    )
    is_finished = F.coalesce(F.col("status").isin(*FINAL_STATUSES), F.lit(False))
    return runs.withColumn("stalled", ~is_finished & is_overdue)
