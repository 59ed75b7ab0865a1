"""Test sliced windows and time-series operators against plain Python on small random datasets."""

import random
from datetime import date, datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from retailmart.operators import timeline
from retailmart.operators.latest import greatest_per_key, latest_per_key
from retailmart.operators.ordered import (
    Following,
    GroupSum,
    Preceding,
    RunningMax,
    RunningSum,
    scan,
)
from tests.building import multiset, values

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize(
    ("slice_width", "crowded"), [(None, True), (2, True), (1000, True), (None, False)]
)
def test_scan_matches_sequential_reference_per_group(spark, slice_width, crowded):
    rng = random.Random(1)
    sizes = {"hot": 90, "small": 3, "single": 1, "medium": 20}
    amounts = {
        key: [rng.randint(-9, 9) for _ in range(size)] for key, size in sizes.items()
    }
    rows = [(key, *entry) for key in amounts for entry in enumerate(amounts[key])]
    rng.shuffle(rows)
    amount = F.col("amount")
    result = scan(
        spark.createDataFrame(rows, "key string, turn int, amount int"),
        by=["key"],
        order=["turn"],
        slice_by=F.floor(F.col("turn") / slice_width) if slice_width else None,
        crowded=crowded,
        so_far=RunningSum(amount),
        whole=GroupSum(amount),
        peak=RunningMax(amount),
        last=Preceding(amount),
        last_five=Preceding(amount, 5),
        following=Following(F.nullif(amount, F.lit(0))),
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        group, index = amounts[row.key], row.turn
        assert (row.so_far, row.whole) == (list(accumulate(group))[index], sum(group))
        assert row.peak == max(group[: index + 1])
        assert (row.last, row.last_five) == (group[:index][-1:], group[:index][-5:])
        assert row.following == ([*group, 0][index + 1] or None)


def test_scan_numbers_all_rows_without_partition_key(spark):
    ranked_df = scan(
        spark.range(50), by=[], order=[-F.col("id")], place=RunningSum(F.lit(1))
    )
    assert values(ranked_df) == multiset(
        *((number, 50 - number) for number in range(50))
    )


@pytest.mark.parametrize("strictly", [False, True])
def test_as_of_join_matches_brute_force_search(spark, strictly):
    rng = random.Random(2)
    times = [datetime(2024, 1, 1) + timedelta(minutes=25 * step) for step in range(12)]
    rows = [
        (rng.choice(["x", "x", "y", "z", None]), rng.choice(times), n)
        for n in range(80)
    ]
    rows += [("x", times[5], n) for n in range(80, 120)] + [("x", None, 120)]
    keys = ["x", "y", None]
    events = [(rng.choice(keys), rng.choice([*times, None]), n) for n in range(20)]

    def find_latest_event(key, time):
        candidates = [
            event[1:]
            for event in events
            if key and time and event[0] == key and event[1]
        ]
        prior_events = [
            e for e in candidates if e[0] < time or (e[0] == time and not strictly)
        ]
        return max(prior_events, default=(None, None))

    result = timeline.as_of_join(
        spark.createDataFrame(rows, "key string, at timestamp_ntz, number int"),
        spark.createDataFrame(events, "key string, since timestamp_ntz, rate int"),
        ["key"],
        "at",
        "since",
        strictly,
    )
    assert values(result) == multiset(
        *((*row, *find_latest_event(*row[:2])) for row in rows)
    )


def test_handles_overlapping_empty_and_reversed_periods(spark):
    rng = random.Random(3)
    days = [date(2023, 12, 1) + timedelta(9 * step) for step in range(12)]
    daily = [(key, day, rng.randint(-5, 20)) for key in "xy" for day in days[1:-1:2]]
    periods = {
        (rng.choice("xyz"), rng.choice(days), rng.choice(days)) for _ in range(40)
    }
    periods.add(("x", date(1900, 1, 1), date(2100, 12, 31)))
    periods_df = spark.createDataFrame(
        periods, "key string, first_day date, final_day date"
    )
    daily_df = spark.createDataFrame(daily, "key string, day date, amount int")

    def get_period_rows(period):
        return [
            row
            for row in daily
            if row[0] == period[0] and period[1] <= row[1] <= period[2]
        ]

    sums_df = timeline.sum_over_periods(periods_df, daily_df, ["key"], "day", "amount")
    assert values(sums_df) == multiset(
        *((*p, sum(row[2] for row in get_period_rows(p))) for p in periods)
    )
    joined_df = timeline.join_periods(daily_df, periods_df, ["key"], "day")
    assert values(joined_df) == multiset(
        *((*row, *p[1:]) for p in periods for row in get_period_rows(p))
    )


def test_gaps_are_forward_filled_or_zero_filled(spark):
    days = [date(2024, 2, 26) + timedelta(step) for step in range(6)]
    observations = [("x", days[1], 5), ("x", days[4], 7)]
    df = spark.createDataFrame(observations, "key string, day date, amount int")
    forward_filled_df = timeline.forward_fill(df, ["key"], "day", days[-1])
    assert values(forward_filled_df, "day", "amount") == multiset(
        *zip(days[1:], [5, 5, 5, 7, 7])
    )
    zero_filled_df = timeline.fill_with_zeros(
        df, ["key"], "day", "amount", (days[0], days[-1])
    )
    assert values(zero_filled_df, "day", "amount") == multiset(
        *zip(days, [0, 5, 0, 0, 7, 0])
    )


def test_latest_keeps_ties_and_greatest_breaks_them(spark):
    quotes = [("x", 2, 1), ("x", 2, None), ("x", 1, 9), ("y", None, 3), (None, 5, 4)]
    df = spark.createDataFrame(quotes, "key string, time int, rate int")
    assert values(latest_per_key(df, ["key"], "time")) == multiset(*quotes[:2])
    assert values(greatest_per_key(df, ["key"], ["time", "rate"])) == multiset(
        quotes[0], *quotes[3:]
    )
