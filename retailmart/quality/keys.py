"""Referential integrity and key uniqueness reports, since the source declares no constraints."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.datasets.rules import is_reportable, is_sale_type
from retailmart.functions.amounts import MONEY, total
from retailmart.functions.dates import month_of
from retailmart.functions.text import blank_as_null
from retailmart.operators.frames import union_all
from retailmart.operators.joins import (
    broadcast_if_small,
    counted,
    lookup,
    prune_lookup,
    weight,
)
from retailmart.sources.schemas import OPERATION_KEYS, STORE_KEYS
from retailmart.sources.tables import Source, Tables, open_tables

# The join key of each lookup table.
LOOKUP_KEYS = {
    "companies": "cemps",
    "operation_headers": "empdopnums",
    "parties": "iclis",
    "product_master": "cpros",
    "code_lists": "codigos",
    "fx_rates": "cmoes",
}

# The main foreign keys used by the datasets: (referencing table, column, referenced table).
FOREIGN_KEYS = (
    ("movements", "emps", "companies"),
    ("movements", "empdopnums", "operation_headers"),
    ("movements", "iclis", "parties"),
    ("movements", "vends", "parties"),
    ("movements", "cpros", "product_master"),
    ("stock_balances", "estos", "parties"),
    ("stock_balances", "cpros", "product_master"),
    ("parties", "contaprinc", "parties"),
    ("product_master", "moecusfs", "fx_rates"),
)


def orphan_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Count blank and orphaned codes per tenant and foreign key.

    Each referencing table is scanned once and aggregated to distinct codes before a single join.
    """
    tables = open_tables(spark, source)
    fk_structs_by_table = defaultdict(list)
    for table, column, target in FOREIGN_KEYS:
        fk_name = F.lit(f"{table}.{column}").alias("link")
        code = blank_as_null(column).alias("code")
        fk_structs_by_table[table].append(
            F.struct(fk_name, F.lit(target).alias("target"), code)
        )
    foreign_keys_df = union_all(
        tables[table].select("tenant", F.inline(F.array(*fk_structs)))
        for table, fk_structs in fk_structs_by_table.items()
    )
    lookup_keys_df = union_all(
        tables[name].select(
            "tenant", F.lit(name).alias("target"), F.col(key).alias("code")
        )
        for name, key in LOOKUP_KEYS.items()
        if any(name == target for _, _, target in FOREIGN_KEYS)
    )
    is_blank = F.col("code").isNull()
    is_orphan = ~is_blank & F.col("copies").isNull()
    return (
        counted(foreign_keys_df, "uses")
        .join(counted(lookup_keys_df, "copies"), ["tenant", "target", "code"], "left")
        .groupBy("tenant", "link")
        .agg(
            F.sum("uses").alias("total_rows"),
            F.sum(F.when(is_blank, F.col("uses")).otherwise(0)).alias("blank_rows"),
            F.sum(F.when(is_orphan, F.col("uses")).otherwise(0)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphans"),
        )
    )


def repeated_lookup_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate lookup keys with total (``copies``) and distinct (``versions``) row counts."""
    tables = open_tables(spark, source)

    def find_duplicate_keys(table: str) -> DataFrame:
        lookup_name = (
            F.concat(F.lit(f"{table}."), "kind")
            if table == "code_lists"
            else F.lit(table)
        )
        key = LOOKUP_KEYS[table]
        return (
            counted(tables[table].dropna(subset=[key]), "equal_rows")
            .groupBy("tenant", lookup_name.alias("lookup"), F.col(key).alias("code"))
            .agg(F.sum("equal_rows").alias("copies"), F.count("*").alias("versions"))
            .where(F.col("copies") > 1)
        )

    return union_all(
        find_duplicate_keys(table) for table in LOOKUP_KEYS if table != "fx_rates"
    )


def sales_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly lines and amounts dropped by each sales filter or inflated by join fan-out."""
    tables = open_tables(spark, source)
    group_matches_df = (
        tables.code_list("major_group", "ggrus")
        .groupBy("tenant", "ggrus")
        .agg(F.count_if(is_reportable()).alias("group_matches"))
    )
    outcome = (
        F.when(~F.coalesce(is_sale_type(), F.lit(False)), "other_type")
        .when(F.col("group_matches").isNull(), "unknown_group")
        .when(F.col("group_matches") == 0, "unreportable")
        .otherwise("kept")
    )
    fan_out = weight(
        "group_matches", "store_matches", "seller_matches", "header_matches"
    )
    times_reported = F.when(outcome == "kept", fan_out).otherwise(0)
    return (
        _with_match_counts(tables)
        .join(broadcast_if_small(group_matches_df), ["tenant", "ggrus"], "left")
        .groupBy(
            "tenant", month_of("datas").alias("month_start"), outcome.alias("outcome")
        )
        .agg(
            F.count("*").alias("lines"),
            total("totas", MONEY).alias("net"),
            F.sum(times_reported).alias("reported_lines"),
            total(times_reported * F.col("totas"), MONEY).alias("reported_net"),
        )
    )


def _with_match_counts(tables: Tables) -> DataFrame:
    """Return the movements with their store, seller and header match counts, where above one.

    Zero or one match both give a fan-out of one, so only the few duplicate keys need to be joined.
    """

    def count_duplicates(keys_df: DataFrame, count_column: str) -> DataFrame:
        return counted(keys_df, count_column).where(F.col(count_column) > 1)

    stores_df = tables["companies"].select("tenant", F.col("cemps").alias("emps"))
    parties_df = tables["parties"].select("tenant", F.col("iclis").alias("vends"))
    sellers_df = prune_lookup(parties_df, tables["movements"], ["tenant", "vends"])
    campaigns_df = tables.code_list("campaign", "codevents").select(
        "tenant", "codevents"
    )
    headers_df = (
        tables["operation_headers"]
        .join(
            broadcast_if_small(count_duplicates(campaigns_df, "campaigns")),
            ["tenant", "codevents"],
            "left",
        )
        .groupBy("tenant", "empdopnums")
        .agg(F.sum(weight("campaigns")).alias("header_matches"))
        .where(F.col("header_matches") > 1)
    )
    return (
        tables["movements"]
        .transform(lookup, count_duplicates(stores_df, "store_matches"), STORE_KEYS)
        .transform(
            lookup, count_duplicates(sellers_df, "seller_matches"), ["tenant", "vends"]
        )
        .transform(lookup, headers_df, OPERATION_KEYS)
    )
