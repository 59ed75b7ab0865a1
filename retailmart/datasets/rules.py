"""Business rules for sales, inventory, exchange rates and targets, used by datasets and reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.operators.joins import broadcast_if_small, counted
from retailmart.operators.latest import latest_per_key
from retailmart.settings import (
    FINISHED_GOODS_GROUPS,
    FIRST_NON_SALE_TYPE,
    INVENTORY_TYPES,
    UNREPORTABLE_GROUP_CLASS,
)
from retailmart.sources.tables import Tables


def is_sale_type() -> Column:
    """Return a predicate for sale and return movements, excluding transfers and adjustments."""
    return F.col("tipoops") < FIRST_NON_SALE_TYPE


def is_reportable() -> Column:
    """Return a predicate for reportable major groups. A null report class does not match."""
    return F.col("relgers") != UNREPORTABLE_GROUP_CLASS


def reportable_groups(tables: Tables, key: str = "ggrus") -> DataFrame:
    """Return the code list rows for the major groups that appear in reports."""
    return tables.code_list("major_group", key).where(is_reportable())


def reportable_movements(tables: Tables) -> DataFrame:
    """Return movements of any type in a reportable major group, without join fan-out."""
    groups = broadcast_if_small(reportable_groups(tables).select("tenant", "ggrus"))
    return tables["movements"].join(groups, ["tenant", "ggrus"], "left_semi")


def sale_lines(tables: Tables) -> DataFrame:
    """Return reportable sale movements, including returns, which have negative amounts."""
    return reportable_movements(tables).where(is_sale_type())


def inventory_groups(tables: Tables) -> DataFrame:
    """Return the code list rows for the stock groups classified as inventory."""
    return tables.code_list("stock_group", "grupos").where(
        F.col("tipoinvs").isin(*INVENTORY_TYPES)
    )


def stock_on_hand(tables: Tables) -> DataFrame:
    """Return the stock balances in inventory groups, without join fan-out."""
    groups = broadcast_if_small(inventory_groups(tables).select("tenant", "grupos"))
    return tables["stock_balances"].join(groups, ["tenant", "grupos"], "left_semi")


def finished_goods(tables: Tables) -> DataFrame:
    """Return the product master rows for goods that are ready for sale."""
    return tables["product_master"].where(F.col("mercs").isin(*FINISHED_GOODS_GROUPS))


def stock_thresholds(tables: Tables) -> DataFrame:
    """Return each product's lowest ``minimum`` (null counts as 0) and highest ``ideal`` stock."""
    return (
        tables["stock_policies"]
        .groupBy("tenant", "cpros")
        .agg(
            F.min(F.coalesce("qmins", F.lit(Decimal(0)))).alias("minimum"),
            F.max("qideal").alias("ideal"),
        )
    )


def latest_exchange_rates(tables: Tables, key: str = "cmoes") -> DataFrame:
    """Return the distinct rates at each currency's latest timestamp, with counts in ``quotes``."""
    quotes = counted(tables["fx_rates"].withColumnRenamed("cmoes", key), "quotes")
    return latest_per_key(quotes, ["tenant", key], "datas")


def target_periods(tables: Tables, kind: str, group_keys: list[str]) -> DataFrame:
    """Return the maximum ``target`` by ``group_keys``, ``first_day`` and ``final_day``."""
    return (
        tables["quotas"]
        .where(F.col("kind") == kind)
        .dropna(subset=[*group_keys, "datinis", "datfins"])
        .groupBy(
            "tenant",
            *group_keys,
            F.col("datinis").cast("date").alias("first_day"),
            F.col("datfins").cast("date").alias("final_day"),
        )
        .agg(F.max("cotas").alias("target"))
    )
