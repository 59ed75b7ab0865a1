"""Streaming jobs that deduplicate sales targets and alert when a store reaches one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.datasets.rules import sale_lines, target_periods
from retailmart.functions.amounts import MONEY, coalesce_zero, total
from retailmart.functions.dates import day_of, epoch_hour
from retailmart.operators.frames import (
    from_records,
    materialize,
    read_if_present,
    union_all,
    transient,
)
from retailmart.operators.joins import lookup
from retailmart.operators.ordered import RunningSum, scan
from retailmart.operators.timeline import join_periods
from retailmart.sources.schemas import STORE_KEYS
from retailmart.sources.tables import Source
from retailmart.storage import child_path
from retailmart.streaming.jobs import (
    StreamJob,
    build_append_job,
    build_checkpointed_writer,
    first_of_each,
    with_streams,
)

_PERIOD_KEYS = ["tenant", "emps", "first_day", "final_day"]
_PERIOD_SCHEMA = "tenant string, emps string, first_day date, final_day date"
_PROGRESS_SCHEMA = f"{_PERIOD_SCHEMA}, so_far decimal(38,4), alerted boolean"
_ALERTS_SCHEMA = f"{_PERIOD_SCHEMA}, target decimal(12,2), reached_at timestamp_ntz, net decimal(38,4)"


def distinct_targets(
    spark: SparkSession, source: Source, inbox: str, output: str
) -> StreamJob:
    """Append each store or seller target once, however late its duplicates arrive."""
    quotas = with_streams(spark, source, inbox, "quotas")["quotas"]
    keys = ["tenant", "kind", "emps", "usuars", "datinis", "datfins"]
    return build_append_job(first_of_each(quotas, keys), output, "distinct_targets")


def target_alerts(
    spark: SparkSession, source: Source, inbox: str, output: str
) -> StreamJob:
    """Append one alert when a store's posted sales first reach its target for a period.

    Lines must arrive in posting order, and lines with the same posting time must arrive together.
    File order does not reflect posting order, so each micro-batch reads all pending files.

    Progress state alternates between two folders, and each batch writes alerts to its own folder.
    Replays are therefore idempotent: a batch reads the same state and overwrites only its own output.
    """
    tables = with_streams(spark, source, inbox, "movements", batch_bytes=None)
    periods = materialize(
        target_periods(tables, "store", ["emps"]).where(F.col("target") > 0)
    )
    lines = sale_lines(tables).select("tenant", "emps", "datas", "posted_at", "totas")
    alerts_path = child_path(output, "target_alerts")

    def get_state_path(batch_id: int) -> str:
        return child_path(output, "target_standings", str(batch_id % 2))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_state = from_records(spark, [], _PROGRESS_SCHEMA)
        if batch_id > 0:
            previous_state = spark.read.schema(_PROGRESS_SCHEMA).parquet(
                get_state_path(batch_id - 1)
            )
        batch_alerts_path = child_path(alerts_path, f"batch={batch_id}")
        with transient(_aggregate_postings(batch_df, periods), spark) as postings:
            _find_first_target_crossings(postings, previous_state).write.mode(
                "overwrite"
            ).parquet(batch_alerts_path)
            new_alerts = spark.read.schema(_ALERTS_SCHEMA).parquet(batch_alerts_path)
            updated_state = _standings_after(previous_state, postings, new_alerts)
            updated_state.write.mode("overwrite").parquet(get_state_path(batch_id))

    writer = build_checkpointed_writer(lines, output, "target_alerts").foreachBatch(
        process_batch
    )
    return StreamJob(
        spark,
        writer,
        lambda: read_if_present(spark, alerts_path, _ALERTS_SCHEMA).drop("batch"),
    )


def _aggregate_postings(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Sum sales by target period and posting time."""
    return (
        join_periods(
            lines.withColumn("day", day_of("datas")), periods, STORE_KEYS, "day"
        )
        .groupBy(*_PERIOD_KEYS, "target", "posted_at")
        .agg(total("totas", MONEY).alias("amount"))
    )


def _find_first_target_crossings(postings: DataFrame, before: DataFrame) -> DataFrame:
    """Find the first posting whose running total reaches the target, per period not yet alerted."""
    running_totals = scan(
        lookup(postings, before, _PERIOD_KEYS).where(
            ~F.col("alerted").eqNullSafe(True)
        ),
        by=_PERIOD_KEYS,
        order=["posted_at"],
        slice_by=epoch_hour("posted_at"),
        added=RunningSum(F.col("amount")),
    )
    return (
        running_totals.withColumn(
            "net", (coalesce_zero("so_far", MONEY) + F.col("added")).cast(MONEY)
        )
        .where(F.col("net") >= F.col("target"))
        .groupBy(*_PERIOD_KEYS, "target")
        .agg(
            F.min("posted_at").alias("reached_at"),
            F.min_by("net", "posted_at").alias("net"),
        )
    )


def _standings_after(
    before: DataFrame, postings: DataFrame, new_alerts: DataFrame
) -> DataFrame:
    increments = postings.select(*_PERIOD_KEYS, F.col("amount").alias("so_far"))
    alerted_periods = new_alerts.select(*_PERIOD_KEYS, F.lit(True).alias("alerted"))
    return (
        union_all([before, increments, alerted_periods], ragged=True)
        .groupBy(*_PERIOD_KEYS)
        .agg(
            total("so_far", MONEY).alias("so_far"),
            F.bool_or("alerted").alias("alerted"),
        )
    )
