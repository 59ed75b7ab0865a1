"""The customer, seller and store dimension datasets."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.datasets.dataset import Dataset
from retailmart.functions.dates import day_of, years_since
from retailmart.functions.text import active_label
from retailmart.operators.frames import materialize
from retailmart.operators.joins import lookup, prune_lookup
from retailmart.settings import BUSINESS_DATE
from retailmart.sources.schemas import PARTY_KEYS
from retailmart.sources.tables import Source, Tables

# Default name for sellers with no match in the parties table.
UNKNOWN_SELLER = "Sem Vendedor"


def extract_customers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Overwrite every tenant's customer snapshot and return the new rows."""
    return customers_dataset(today).extract(spark, source, output)


def extract_sellers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite every tenant's seller snapshot and return the new rows."""
    return SELLERS.extract(spark, source, output)


def extract_stores(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite every tenant's store snapshot and return the new rows."""
    return STORES.extract(spark, source, output)


def build_customers(tables: Tables, today: date = BUSINESS_DATE) -> DataFrame:
    """Enrich every party with its direct parent account and assigned seller.

    Ages and tenure are calendar-year differences as of ``today``.
    """
    parties = tables["parties"]

    def join_name(df: DataFrame, join_key: str, name_col: str) -> DataFrame:
        names = parties.select(
            "tenant", F.col("iclis").alias(join_key), F.col("rclis").alias(name_col)
        )
        return lookup(
            df, prune_lookup(names, parties, ["tenant", join_key]), ["tenant", join_key]
        )

    enriched = join_name(
        join_name(parties, "contaprinc", "parent_name"), "contavens", "seller_name"
    )
    return enriched.select(
        "tenant",
        F.col("contaprinc").alias("Cod_Conta_Principal"),
        F.coalesce("parent_name", "rclis").alias("Conta_Principal"),
        F.col("grupos").alias("Grupo"),
        F.col("iclis").alias("Cod_Cliente"),
        F.col("rclis").alias("Nome"),
        F.col("sexos").alias("Sexo"),
        F.col("estcivils").alias("Estado_Civil"),
        F.col("cpfs").alias("CPF"),
        day_of("nascs").alias("Data_Nascimento"),
        years_since("nascs", today).alias("Idade"),
        day_of("dtcasas").alias("Data_Casamento"),
        years_since("dtcasas", today).alias("Idade_Casamento"),
        F.col("contavens").alias("Cod_Vend"),
        F.col("seller_name").alias("Consultora"),
        F.col("ddds").alias("DDD"),
        F.col("faxs").alias("Cel"),
        F.col("tel1s").alias("Tel1"),
        F.col("tel2s").alias("Tel2"),
        F.col("tel3s").alias("Tel3"),
        F.lower("emails").alias("Email"),
        F.col("conjuges").alias("Conjuge"),
        F.col("cpfcs").alias("CPF_Conjuge"),
        F.col("ceps").alias("CEP"),
        F.col("endes").alias("Endereco"),
        F.col("nums").alias("Numero"),
        F.col("compls").alias("Complemento"),
        F.col("bairs").alias("Bairro"),
        F.col("cidas").alias("Cidade"),
        F.col("estas").alias("Estado"),
        F.col("paises").alias("Pais"),
        F.col("fpubls").alias("VIP"),
        day_of("ultcomps").alias("Ultima_Compra"),
        day_of("dataincs").alias("Data_Inclusao"),
        years_since("dataincs", today).alias("Anos_Marca"),
        day_of("dtalts").alias("Data_Alteracao"),
        "ctelems",
        active_label(F.col("inativas") == 0).alias("Status"),
        F.dayofmonth("nascs").alias("Dia_Nascimento"),
        F.month("nascs").alias("Mes_Nascimento"),
    )


def build_sellers(tables: Tables) -> DataFrame:
    """Return the distinct sellers across all movement types, with defaults for missing values."""
    seller_keys = materialize(
        tables["movements"].select("tenant", "vends").toDF(*PARTY_KEYS).distinct()
    )
    matched = lookup(
        tables["parties"].select(*PARTY_KEYS, "grupos", "rclis"),
        seller_keys,
        PARTY_KEYS,
        "left_semi",
    )
    unmatched = seller_keys.join(
        matched.select(*PARTY_KEYS).distinct(), PARTY_KEYS, "left_anti"
    )
    return (
        matched.unionByName(unmatched, allowMissingColumns=True)
        .select(
            "tenant",
            F.coalesce("grupos", F.lit("")).alias("Grupo"),
            F.coalesce("iclis", F.lit("")).alias("Cod_Funcionario"),
            F.coalesce("rclis", F.lit(UNKNOWN_SELLER)).alias("Nome"),
        )
        .distinct()
    )


def build_stores(tables: Tables) -> DataFrame:
    """Return each store's code, class and legal name without deduplicating."""
    return tables["companies"].select(
        "tenant",
        F.col("cemps").alias("Empresa"),
        F.col("class").alias("Classificacao"),
        F.col("razas").alias("RazaoSocial"),
    )


def customers_dataset(today: date) -> Dataset:
    """Return the customer dataset definition as of ``today``."""
    params = {"today": today}
    return Dataset(
        "customers", "parties", partial(build_customers, **params), recipe=params
    )


SELLERS = Dataset("sellers", "movements", build_sellers)
STORES = Dataset("stores", "companies", build_stores)
