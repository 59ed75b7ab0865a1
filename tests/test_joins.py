"""Tests for skewed joins and broadcast size checks."""

import pytest
from pyspark.sql import functions as F

from retailmart.operators import joins
from tests.building import multiset, get_final_plan, values


def test_lookup_never_matches_null_keys(spark):
    df = spark.createDataFrame(
        [("A", None), ("A", ""), ("B", "")], "tenant string, code string"
    )
    lookup_df = df.where("tenant = 'A'").withColumn("label", F.lit("found"))
    assert values(joins.lookup(df, lookup_df, ["tenant", "code"])) == multiset(
        ("A", None, None), ("A", "", "found"), ("B", "", None)
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        joins.lookup(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


def test_prefilter_keeps_all_duplicates_including_null_keys(spark):
    df = spark.createDataFrame(
        zip(["a", "a", "b", None, None], range(5)), "key string, n int"
    )
    assert values(joins.prefilter_duplicates(df, ["key"]), "n") == multiset(0, 1, 3, 4)


def test_aqe_splits_skewed_join_between_aggregations(
    spark, as_on_a_cluster, configure, capsys
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 30_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"),
        F.xxhash64("id").alias("payload"),
    )
    lookup_df = joins.counted(
        spark.range(0, 60_000).select(F.expr("id div 2 AS key")), "copies"
    )
    result_df = (
        joins.lookup(df, lookup_df, ["key"])
        .groupBy("key", "payload")
        .agg(F.sum("copies"))
    )
    assert "skew=true" in get_final_plan(result_df, capsys)


def test_broadcast_hint_applies_only_below_threshold(spark, configure, capsys):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, joins.SMALL_TABLE_SETTING: 1000}
    )
    for size, expected in ((10, True), (10_000, False)):
        result_df = spark.range(100).join(
            joins.broadcast_if_small(spark.range(size)), "id"
        )
        assert ("BroadcastHashJoin" in get_final_plan(result_df, capsys)) == expected


def test_prune_lookup_keeps_all_rows_for_referenced_keys(spark, as_on_a_cluster):
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b")], "key int, label string"
    )
    fact_df = spark.createDataFrame([(1,), (1,), (3,), (None,)], "key int")
    assert values(joins.prune_lookup(lookup_df, fact_df, ["key"]), "label") == multiset(
        "a", "a"
    )


def test_tiled_join_emits_each_pair_once_across_partitions(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    df = spark.range(30).withColumns({"key": F.lit(1), "size": F.lit(30)})
    left_df = df.withColumnRenamed("id", "a")
    right_df = df.withColumnRenamed("id", "b")
    pairs_df = joins.tiled_join(left_df, right_df, ["key"], "size", "b")
    assert values(pairs_df, "a", "b") == multiset(
        *((a, b) for a in range(30) for b in range(30))
    )
    assert len(values(pairs_df.select(F.spark_partition_id().alias("task")))) > 1
