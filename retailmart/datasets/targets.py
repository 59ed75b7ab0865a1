"""The sales target datasets: one amount per period for each store or store-seller pair."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.datasets.dataset import Dataset, ValidationRule
from retailmart.functions.dates import day_of
from retailmart.sources.tables import Source, Tables

_INT_LIMIT = 2**31


def extract_seller_targets(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite every tenant's seller target snapshot and return the new rows."""
    return SELLER_TARGETS.extract(spark, source, output)


def extract_store_targets(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite every tenant's store target snapshot and return the new rows."""
    return STORE_TARGETS.extract(spark, source, output)


def build_seller_targets(tables: Tables) -> DataFrame:
    """Return one quota per store, seller and period, sorted by those keys."""
    return (
        _max_target_per_period(tables, "seller", ["emps", "usuars"])
        .select(
            "tenant",
            F.col("emps").alias("Empresa"),
            day_of("datinis").alias("Data_Inicio"),
            day_of("datfins").alias("Data_Fim"),
            F.col("usuars").alias("Usuario"),
            F.col("amount").alias("Cota"),
        )
        .orderBy("tenant", "Empresa", "Usuario", "Data_Inicio")
    )


def build_store_targets(tables: Tables) -> DataFrame:
    """Return one target per store and period, sorted by those keys."""
    return (
        _max_target_per_period(tables, "store", ["emps"])
        .select(
            "tenant",
            F.col("emps").alias("Empresa"),
            day_of("datinis").alias("Data_Inicio"),
            day_of("datfins").alias("Data_Fim"),
            F.col("amount").alias("MetasEmp"),
        )
        .orderBy("tenant", "Empresa", "Data_Inicio")
    )


def _quotas(tables: Tables, kind: str) -> DataFrame:
    return tables["quotas"].where(F.col("kind") == kind)


def _max_target_per_period(
    tables: Tables, kind: str, group_keys: list[str]
) -> DataFrame:
    """Deduplicate targets per period, keeping the maximum amount so reruns are deterministic."""
    grouped = _quotas(tables, kind).groupBy("tenant", *group_keys, "datinis", "datfins")
    return grouped.agg(F.max("cotas").cast("int").alias("amount"))


def _oversized_targets(tables: Tables, kind: str) -> DataFrame:
    amount = F.col("cotas")
    return _quotas(tables, kind).where(
        (amount >= _INT_LIMIT) | (amount <= -_INT_LIMIT - 1)
    )


def _build_overflow_rule(kind: str) -> ValidationRule:
    return ValidationRule(
        partial(_oversized_targets, kind=kind), f"A {kind} target does not fit 32 bits"
    )


SELLER_TARGETS = Dataset(
    "seller_targets", "quotas", build_seller_targets, _build_overflow_rule("seller")
)
STORE_TARGETS = Dataset(
    "store_targets", "quotas", build_store_targets, _build_overflow_rule("store")
)
