"""Tests for sorted aggregation and skew-based plan selection."""

import pytest
from pyspark.sql import functions as F

from retailmart.datasets.sales import build_sales
from retailmart.operators.grouping import aggregate_in_order, is_skewed
from tests.building import multiset, get_final_plan, values

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize(
    ("size", "key", "expected"),
    [
        (90_000, "id div 5", False),
        (90_000, "if(id % 3 = 0, 0, id)", True),
        (90_000, "if(id % 3 = 0, NULL, id)", True),
        (50, "0", False),
        (0, "0", False),
    ],
)
def test_is_skewed_requires_hot_key_and_large_input(spark, size, key, expected):
    assert is_skewed(spark.range(size).selectExpr(f"{key} AS key"), ["key"]) is expected


@pytest.mark.parametrize(("crowded", "shuffles"), [(False, 1), (True, 2)])
def test_both_plans_sort_and_split_ties_across_partitions(
    spark, capsys, crowded, shuffles
):
    df = spark.range(600).selectExpr(
        "if(id < 100, id div 10, NULL) AS day", "id div 2 AS item"
    )
    result_df = aggregate_in_order(
        df,
        ["day", "item"],
        [F.count("*").alias("n")],
        [F.desc_nulls_last("day")],
        crowded,
    ).withColumn("task", F.spark_partition_id())
    assert get_final_plan(result_df, capsys).count("Exchange") == shuffles
    totals = result_df.collect()
    expected_days = [day for day in range(9, -1, -1) for _ in range(5)] + [None] * 250
    assert [(row.day, row.n) for row in totals] == [(day, 2) for day in expected_days]
    assert len({row.task for row in totals if row.day is None}) > 3


@pytest.mark.parametrize(("copies", "reduced_first"), [(3, False), (3000, True)])
def test_skewed_sales_are_preaggregated_before_sorting(
    tables, capsys, copies, reduced_first
):
    sales_df = build_sales(tables(movements=[{}] * copies + [{"numes": 1}]))
    plan = get_final_plan(sales_df, capsys)
    assert (
        plan.index("partial_sum") > plan.index("rangepartitioning")
    ) == reduced_first
    assert values(sales_df, "Qtd") == multiset(copies, 1)
