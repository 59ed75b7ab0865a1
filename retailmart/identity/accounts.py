"""Account hierarchies: root resolution and sales rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.datasets.rules import sale_lines
from retailmart.functions.amounts import MONEY, coalesce_zero
from retailmart.functions.text import all_non_empty
from retailmart.operators.frames import materialize
from retailmart.operators.hierarchy import family_totals, find_roots
from retailmart.operators.joins import lookup
from retailmart.sources.tables import Source, Tables, open_tables

_ACCOUNT_KEYS = ["tenant", "node"]


def account_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's parent, root and depth; ``loops`` flags a cycle in its ancestry."""
    tables = open_tables(spark, source)
    edges = _parent_links(tables)
    is_root = F.col("parent").isNull()
    return (
        _accounts(tables, "node")
        .join(edges, _ACCOUNT_KEYS, "left")
        .join(find_roots(edges, ["tenant"]), _ACCOUNT_KEYS, "left")
        .select(
            "tenant",
            F.col("node").alias("iclis"),
            "parent",
            F.when(is_root, F.col("node")).otherwise(F.col("root")).alias("root"),
            F.when(is_root, 0).otherwise(F.col("depth")).cast("int").alias("depth"),
            (~is_root & F.col("root").isNull()).alias("loops"),
        )
    )


def account_tree_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return each parent account's own net sales and the total for its entire subtree."""
    tables = open_tables(spark, source)
    edges = _parent_links(tables)
    parents = edges.select("tenant", F.col("parent").alias("node")).distinct()
    sales = sale_lines(tables).groupBy("tenant", F.col("iclis").alias("node"))
    return (
        edges.join(parents, _ACCOUNT_KEYS, "full")
        .join(sales.agg(F.sum("totas").alias("amount")), _ACCOUNT_KEYS, "left")
        .withColumn("amount", coalesce_zero("amount", MONEY))
        .transform(family_totals, ["tenant"])
        .where(F.col("members") > 1)
        .select(
            "tenant",
            F.col("node").alias("iclis"),
            "members",
            F.col("amount").alias("own_net"),
            F.col("total").cast(MONEY).alias("family_net"),
        )
    )


def _accounts(tables: Tables, output_col: str) -> DataFrame:
    parties = tables["parties"].where(all_non_empty("iclis"))
    return parties.select("tenant", F.col("iclis").alias(output_col)).distinct()


def _parent_links(tables: Tables) -> DataFrame:
    """Map accounts to their highest parent code, ignoring self-references and unknown parents."""
    return materialize(
        tables["parties"]
        .where(
            all_non_empty("iclis", "contaprinc")
            & (F.col("iclis") != F.col("contaprinc"))
        )
        .transform(
            lookup,
            _accounts(tables, "contaprinc"),
            ["tenant", "contaprinc"],
            "left_semi",
        )
        .groupBy("tenant", F.col("iclis").alias("node"))
        .agg(F.max("contaprinc").alias("parent"))
    )
