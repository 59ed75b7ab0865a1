"""The sales dataset: reportable lines with store, seller and campaign, aggregated by item."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from retailmart.datasets.dataset import Dataset, ValidationRule
from retailmart.datasets.rules import is_sale_type, reportable_groups
from retailmart.functions.amounts import overflows
from retailmart.functions.dates import day_of
from retailmart.functions.text import ticket_id
from retailmart.operators.frames import materialize
from retailmart.operators.grouping import (
    SAMPLE_FRACTION,
    aggregate_in_order,
    has_hot_key,
)
from retailmart.operators.joins import (
    broadcast_if_small,
    counted,
    is_small,
    lookup,
    weight,
)
from retailmart.sources.schemas import OPERATION_KEYS, PARTY_KEYS, STORE_KEYS
from retailmart.sources.tables import Source, Tables

# Each line's amounts are rounded to this type before they are summed.
LINE_AMOUNT = DecimalType(10, 3)
ROUNDED_AMOUNTS = ("totas", "valrats", "custos", "totbrts")

LINE_KEYS = (
    "tenant",
    "datas",
    "emps",
    "dopes",
    "tipoops",
    "numes",
    "iclis",
    "rclis",
    "vends",
    "ggrus",
    "cpros",
    "codbarras",
    "codtams",
)
ITEM_KEYS = (*LINE_KEYS, "store_class", "seller_name", "codevents", "campaign_name")
ITEM_SUMS = ("qtds", *ROUNDED_AMOUNTS, "discount_gap")

_SELLER_KEYS = ["tenant", "vends"]
_CAMPAIGN_KEYS = ["tenant", "codevents"]


def extract_sales(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite every tenant's sales snapshot and return the new rows."""
    return SALES.extract(spark, source, output)


def build_sales(tables: Tables) -> DataFrame:
    """Build the sales dataset, sorted by tenant and descending timestamp."""
    sort_order = ["tenant", F.desc_nulls_last("datas")]
    return format_sales(
        item_totals(sale_items(tables), sort_order, has_skewed_items(tables))
    )


def has_skewed_items(tables: Tables) -> bool:
    """Check a sample for hot keys: items that may have too many lines for one task.

    The sample is keyed by timestamp and operation number, which all lines of an item share.
    """
    return has_hot_key(
        tables.summary(_profile_movements).where(F.col("sampled_item").isNotNull())
    )


def item_totals(
    items: DataFrame, order: Sequence[Column | str], crowded: bool = True
) -> DataFrame:
    """Compute exact ``ITEM_SUMS`` by ``ITEM_KEYS``, weighted by ``copies`` and sorted by ``order``.

    ``crowded`` indicates that the keys may be skewed.
    """
    aggregations = [
        F.sum(F.col(name) * F.col("copies")).alias(name) for name in ITEM_SUMS
    ]
    return aggregate_in_order(items, ITEM_KEYS, aggregations, order, crowded)


def sale_items(tables: Tables) -> DataFrame:
    """Return the ``ITEM_KEYS``, ``ITEM_SUMS`` and ``copies`` weight of every sale line.

    Source join keys are not unique, so a line counts once per combination of matching rows.
    Distinct matches produce separate rows; duplicate matches increase the row's ``copies``.
    """
    groups = counted(reportable_groups(tables).select("tenant", "ggrus"), "groups")
    stores = (
        tables["companies"]
        .select("tenant", "cemps", "class")
        .toDF(*STORE_KEYS, "store_class")
    )
    parties = (
        tables["parties"]
        .select(*PARTY_KEYS, "rclis")
        .toDF(*_SELLER_KEYS, "seller_name")
    )
    sellers = parties if is_small(parties) else _filter_sellers(parties, tables)
    campaign_codes = tables.code_list("campaign", "codevents")
    campaigns = campaign_codes.select(
        *_CAMPAIGN_KEYS, F.col("descs").alias("campaign_name")
    )
    return (
        tables["movements"]
        .where(is_sale_type())
        .join(broadcast_if_small(groups), ["tenant", "ggrus"])
        .transform(
            lookup, counted(tables["operation_headers"], "headers"), OPERATION_KEYS
        )
        .transform(lookup, counted(stores, "stores"), STORE_KEYS)
        .transform(lookup, counted(sellers, "sellers"), _SELLER_KEYS)
        .join(
            broadcast_if_small(counted(campaigns, "campaigns")), _CAMPAIGN_KEYS, "left"
        )
        .select(
            *ITEM_KEYS,
            "qtds",
            *(F.col(name).cast(LINE_AMOUNT) for name in ROUNDED_AMOUNTS),
            (F.col("valdescs") - F.col("valrats")).alias("discount_gap"),
            weight("groups", "headers", "stores", "sellers", "campaigns").alias(
                "copies"
            ),
        )
    )


def format_sales(totals: DataFrame) -> DataFrame:
    """Map item totals to the published schema.

    The time of day is dropped, so items that differ only by time appear as duplicates.
    """
    return totals.select(
        "tenant",
        F.col("emps").alias("Empresa"),
        F.col("store_class").alias("Classificacao_Emp"),
        F.col("dopes").alias("Operacao"),
        F.col("tipoops").cast("string").alias("Tipo_operacao"),
        F.col("numes").alias("No_Oper"),
        day_of("datas").alias("Data"),
        F.col("iclis").alias("Cod_Cliente"),
        F.col("rclis").alias("Nome_Cliente"),
        F.col("vends").alias("Cod_Vend"),
        F.col("seller_name").alias("Consultora"),
        F.col("ggrus").alias("Grande_Grupo"),
        F.col("cpros").alias("Cod_Prod"),
        F.col("codbarras").alias("Cod_Barras"),
        F.col("codtams").alias("Tamanho"),
        F.col("qtds").cast("long").alias("Qtd"),
        F.col("totas").cast("decimal(38,3)").alias("Total_Liq"),
        F.col("valrats").cast("decimal(38,3)").alias("Desconto"),
        F.col("discount_gap").cast("decimal(38,4)").alias("Desconto_validado"),
        F.col("custos").cast("decimal(38,3)").alias("Custo"),
        F.col("totbrts").cast("decimal(38,3)").alias("Total_Bruto"),
        F.col("codevents").alias("Evento"),
        F.col("campaign_name").alias("Desc_Evento"),
        ticket_id("iclis", "datas").alias("ID_Venda"),
    )


def has_oversized_amount() -> Column:
    """Return a predicate for movements with an amount that overflows ``LINE_AMOUNT``."""
    return reduce(or_, (overflows(name, LINE_AMOUNT) for name in ROUNDED_AMOUNTS))


def _profile_movements(tables: Tables) -> DataFrame:
    """Profile movements in a single pass for seller pruning, skew detection and overflow checks.

    Lines are counted per seller. Sampled lines are further grouped by item, and sale lines with
    an overflowing amount by major group.
    """
    sampled_item = F.when(
        F.rand(seed=0) < SAMPLE_FRACTION, F.xxhash64("datas", "numes")
    )
    overflow_group = F.when(is_sale_type() & has_oversized_amount(), F.col("ggrus"))
    profile_columns = {"sampled_item": sampled_item, "oversized_in": overflow_group}
    return (
        tables["movements"]
        .withColumns(profile_columns)
        .groupBy(*_SELLER_KEYS, *profile_columns)
        .count()
    )


def _filter_sellers(parties: DataFrame, tables: Tables) -> DataFrame:
    """Filter parties to the sellers referenced by movements.

    The small result is materialized so that the broadcast decision uses its actual size.
    """
    seller_keys = tables.summary(_profile_movements).select(*_SELLER_KEYS)
    lookup_keys = (
        seller_keys if is_small(seller_keys) else materialize(seller_keys.distinct())
    )
    return materialize(
        lookup(parties, broadcast_if_small(lookup_keys), _SELLER_KEYS, "left_semi")
    )


def _oversized_sales(tables: Tables) -> DataFrame:
    groups = broadcast_if_small(reportable_groups(tables, "oversized_in"))
    return tables.summary(_profile_movements).join(
        groups, ["tenant", "oversized_in"], "left_semi"
    )


AMOUNT_OVERFLOW_RULE = ValidationRule(
    _oversized_sales, "A sale line holds an amount of 10,000,000 or more"
)
SALES = Dataset("sales", "movements", build_sales, AMOUNT_OVERFLOW_RULE)
