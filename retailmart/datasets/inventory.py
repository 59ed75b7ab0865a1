"""The inventory dataset: stock on hand, valued at cost and sale price using the latest FX rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.datasets.dataset import Dataset, cast_or_raise
from retailmart.datasets.rules import (
    inventory_groups,
    latest_exchange_rates,
    stock_on_hand,
)
from retailmart.functions.amounts import to_local_currency, value_of
from retailmart.operators.joins import broadcast_if_small, lookup, prune_lookup, weight
from retailmart.sources.schemas import PRODUCT_KEYS
from retailmart.sources.tables import Source, Tables


def extract_inventory(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite every tenant's inventory snapshot and return the new rows."""
    return INVENTORY.extract(spark, source, output)


def build_inventory(tables: Tables) -> DataFrame:
    """Aggregate stock quantity and value by location, product and price.

    A balance counts once per duplicate group, account or product row, and per distinct rate tied
    at the latest timestamp. Balances and lookup tables are pre-aggregated before joining, so
    duplicates become a multiplier instead of causing join fan-out.
    """
    balances = (
        stock_on_hand(tables)
        .groupBy("tenant", "emps", "grupos", "estos", "cunis", "cpros")
        .agg(F.sum("sqtds").alias("balance"))
    )
    groups = (
        inventory_groups(tables)
        .groupBy("tenant", "grupos", "tipoinvs")
        .agg(F.max("descs").alias("group_name"), F.count("*").alias("group_copies"))
    )
    quantity = F.col("balance") * weight("group_copies", "account_copies")
    return (
        balances.transform(lookup, _stock_accounts(tables), ["tenant", "estos"])
        .transform(lookup, _unit_values(tables), PRODUCT_KEYS)
        .join(broadcast_if_small(groups), ["tenant", "grupos"])
        .select(
            "tenant",
            F.col("emps").alias("Empresa"),
            F.col("grupos").alias("Cod_Gr_Est"),
            F.col("group_name").alias("Desc_Gr_Est"),
            F.col("estos").alias("Cod_Cta_Est"),
            F.col("account_name").alias("Desc_Cta_Est"),
            F.col("tipoinvs").cast("string").alias("Tipo_inventario"),
            F.col("cunis").alias("Unidade"),
            F.col("cpros").alias("Cod_Prod"),
            F.col("pcuss").cast("string").alias("Custo_Produto"),
            F.col("pvens").cast("string").alias("Preco_Venda"),
            cast_or_raise(quantity * weight("valuations"), "int", "Qtd"),
            value_of(quantity, F.col("unit_cost")).alias("Custo_Real"),
            value_of(quantity, F.col("unit_price")).alias("Pr_Venda_Real"),
        )
    )


def _stock_accounts(tables: Tables) -> DataFrame:
    parties = tables["parties"].select("tenant", F.col("iclis").alias("estos"), "rclis")
    return (
        prune_lookup(parties, tables["stock_balances"], ["tenant", "estos"])
        .groupBy("tenant", "estos")
        .agg(F.max("rclis").alias("account_name"), F.count("*").alias("account_copies"))
    )


def _unit_values(tables: Tables) -> DataFrame:
    """Return local-currency unit values by product and price, summed over catalogue rows and rates."""
    rates = (
        latest_exchange_rates(tables, "moecusfs")
        .groupBy("tenant", "moecusfs")
        .agg(
            F.sum(F.coalesce("valos", F.lit(1))).alias("rate"),
            F.count("*").alias("rates"),
        )
    )
    return (
        lookup(tables["product_master"], rates, ["tenant", "moecusfs"])
        .groupBy("tenant", "cpros", "pcuss", "pvens")
        .agg(
            F.sum(weight("rates")).alias("valuations"),
            F.sum(to_local_currency("custofs", "rate")).alias("unit_cost"),
            F.sum(to_local_currency("pvens", "rate")).alias("unit_price"),
        )
    )


INVENTORY = Dataset("inventory", "stock_balances", build_inventory)
