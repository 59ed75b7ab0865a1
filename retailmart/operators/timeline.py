"""Time-series operators: as-of joins, range joins, period totals and gap filling."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.functions.dates import timestamp_ntz_literal, month_of
from retailmart.operators.frames import materialize
from retailmart.operators.grouping import window_per
from retailmart.operators.joins import lookup
from retailmart.operators.latest import greatest_per_key
from retailmart.operators.ordered import Following, RunningMax, scan


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    row_time: str,
    event_time: str,
    strictly_before: bool = False,
) -> DataFrame:
    """Join each row to the latest event for its key at or before the row's timestamp.

    Unmatched rows get nulls. Timestamp ties resolve to the event with the greatest values. Both
    sides are unioned into one timeline and scanned in slices, so each row matches at most one
    event. Data skewed on one key, or even one timestamp, is still distributed across many tasks.
    """
    event_cols = [
        event_time,
        *(name for name in events.columns if name not in (*on, event_time)),
    ]
    event_structs = events.dropna(subset=[*on, event_time]).select(
        *on, F.col(event_time).alias(row_time), F.struct(*event_cols).alias("_event")
    )
    timeline = rows.unionByName(event_structs, allowMissingColumns=True)
    is_left_row = F.col("_event").isNull()
    matched = scan(
        timeline,
        by=on,
        order=[
            row_time,
            ~is_left_row if strictly_before else is_left_row,
            F.hash(*rows.columns),
        ],
        _match=RunningMax(F.col("_event")),
    )
    return matched.where(is_left_row).select(*rows.columns, "_match.*")


def join_effective_events(
    rows: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    row_time: str,
    event_time: str,
) -> DataFrame:
    """Join like ``as_of_join`` without sorting ``rows``, for when ``events`` is much smaller.

    Each event is effective until the next event for its key. Time is bucketed by the key's average
    gap between events, and the bucket is part of the join key, so a row is compared only with
    nearby events and a hot key is distributed across many tasks.
    """
    value_cols = [name for name in events.columns if name not in (*on, event_time)]
    start, end = F.col("_start"), F.col("_end")

    def to_epoch_micros(name: str) -> Column:
        return F.timestamp_diff(
            "MICROSECOND", timestamp_ntz_literal(date(1970, 1, 1)), F.col(name)
        )

    def to_bucket(micros: Column) -> Column:
        """Return the time bucket, capped at the bucket of the key's last event."""
        return F.floor(
            (F.least(micros, F.col("_last")) - F.col("_first")) / F.col("_width")
        )

    deduped = greatest_per_key(
        events.dropna(subset=[*on, event_time]), [*on, event_time], value_cols
    )
    with_start = deduped.withColumn("_start", to_epoch_micros(event_time))
    intervals = scan(with_start, on, ["_start"], _end=Following(start))
    key_stats = materialize(
        with_start.groupBy(*on).agg(
            F.min(start).alias("_first"),
            F.max(start).alias("_last"),
            ((F.max(start) - F.min(start)) / F.count("*") + 1).alias("_width"),
        )
    )
    buckets = F.explode(F.sequence(to_bucket(start), to_bucket(end))).alias("_bucket")
    bucketed = materialize(
        lookup(intervals, key_stats, on).select(*intervals.columns, buckets)
    )
    aliases = {name: f"_own{name}" for name in (*on, "_bucket")}
    row_micros = to_epoch_micros(row_time)
    key_conditions = [F.col(name) == F.col(alias) for name, alias in aliases.items()]
    is_effective = (start <= row_micros) & (end.isNull() | (row_micros < end))
    return (
        lookup(rows, key_stats, on)
        .withColumn("_bucket", to_bucket(row_micros))
        .join(
            bucketed.withColumnsRenamed(aliases),
            [*key_conditions, is_effective],
            "left",
        )
        .select(*rows.columns, event_time, *value_cols)
    )


def sum_over_periods(
    periods: DataFrame, daily: DataFrame, on: Sequence[str], day: str, amount: str
) -> DataFrame:
    """Sum ``amount`` by key over each distinct period, from ``first_day`` through ``final_day``.

    ``daily`` must have one row per key and day. Each sum is the difference of two running totals,
    so the cost is independent of period length and overlap, and window size is bounded by the
    number of calendar days. The sum is 0 if the period has no daily rows.
    """
    baseline_day = F.least(F.date_sub("first_day", 1), "final_day")
    boundaries = F.array(
        F.struct(baseline_day.alias(day), F.lit(-1).alias("_sign")),
        F.struct(F.col("final_day").alias(day), F.lit(1).alias("_sign")),
    )
    timeline = periods.select("*", F.inline(boundaries)).unionByName(
        daily.select(*on, day, amount).dropna(subset=[*on, day]),
        allowMissingColumns=True,
    )
    running_total = F.coalesce(
        F.sum(amount).over(window_per(*on).orderBy(day)), F.lit(0)
    )
    return (
        timeline.withColumn(amount, running_total * F.col("_sign"))
        .where(F.col("_sign").isNotNull())
        .groupBy(*periods.columns)
        .agg(F.sum(amount).alias(amount))
    )


def join_periods(
    rows: DataFrame, periods: DataFrame, on: Sequence[str], day: str
) -> DataFrame:
    """Range-join rows to periods by key, where ``day`` is between ``first_day`` and ``final_day``.

    The month is part of the join key, so a row is compared only with periods overlapping its month.
    """
    months = F.sequence(
        month_of("first_day"), month_of("final_day"), F.expr("INTERVAL 1 MONTH")
    )
    by_month = periods.where(F.col("first_day") <= F.col("final_day")).withColumn(
        "_month", F.explode(months)
    )
    joined = lookup(
        rows.withColumn("_month", month_of(day)), by_month, [*on, "_month"], "inner"
    )
    return joined.where(
        F.col(day).between(F.col("first_day"), F.col("final_day"))
    ).drop("_month")


def forward_fill(
    rows: DataFrame, by: Sequence[str], day: str, last_day: date, step_days: int = 1
) -> DataFrame:
    """Forward-fill each row every ``step_days`` until its key's next row, or through ``last_day``.

    ``rows`` must have at most one row per key and day, and none after ``last_day``. The added
    column ``observed`` is false for filled rows.
    """
    next_day = F.lead(day).over(window_per(*by).orderBy(day))
    intervals = rows.withColumn(
        "_until", F.coalesce(F.date_sub(next_day, 1), F.lit(last_day))
    )
    offsets = F.sequence(F.lit(0), F.datediff("_until", day), F.lit(step_days))
    return (
        intervals.withColumn("_offset", F.explode(offsets))
        .withColumns(
            {day: F.date_add(day, "_offset"), "observed": F.col("_offset") == 0}
        )
        .drop("_until", "_offset")
    )


def fill_with_zeros(
    rows: DataFrame,
    by: Sequence[str],
    day: str,
    amount: str,
    span: tuple[date, date],
    step_days: int = 1,
) -> DataFrame:
    """Return one row per key and time step in ``span``, filling gaps with an ``amount`` of 0.

    ``rows`` must have at most one row per key and time step, all within ``span``.
    """
    first_day, last_day = span
    window = window_per(*by).orderBy(day)
    is_first = F.row_number().over(window) == 1
    intervals = rows.withColumns(
        {
            "_from": F.when(is_first, F.lit(first_day)).otherwise(F.col(day)),
            "_until": F.coalesce(
                F.date_sub(F.lead(day).over(window), 1), F.lit(last_day)
            ),
        }
    )
    dates = F.sequence("_from", "_until", F.expr(f"INTERVAL {step_days} DAYS"))
    return intervals.withColumn("_step", F.explode(dates)).select(
        *by,
        F.col("_step").alias(day),
        F.when(F.col("_step") == F.col(day), F.col(amount)).otherwise(0).alias(amount),
    )
