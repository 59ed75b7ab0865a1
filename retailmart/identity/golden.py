"""Entity resolution by weighted attribute matching, with one golden record per person.

Two parties match if the total weight of their matching attributes reaches the threshold. Instead
of scoring pairs, each party gets one match key per sufficient attribute combination, and parties
sharing a key are linked. This finds exactly the pairs that would reach the threshold. Clusters
with conflicting tax IDs or birth dates are then split. A birth date conflict always causes a split;
a tax ID conflict is overridden only by a shared email address and a near-identical name.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.dates import day_of
from retailmart.functions.text import (
    blank_as_null,
    extract_digits,
    normalize_email,
    all_non_empty,
    normalize_text,
    tax_id,
)
from retailmart.identity.duplicates import cluster_parties
from retailmart.operators.frames import materialize
from retailmart.operators.joins import lookup
from retailmart.settings import NO_DATE
from retailmart.sources.schemas import PARTY_KEYS
from retailmart.sources.tables import Source, Tables, open_tables

# A name is split into two attributes so that a misspelling loses only part of its weight.
ATTRIBUTE_WEIGHTS = {
    "tax_id": 5,
    "email": 4,
    "mobile": 4,
    "birth_date": 3,
    "given_name": 3,
    "surnames": 2,
    "landline": 2,
    "home": 2,
}
MATCH_THRESHOLD = 7

# A household can share all other attributes, so a match requires at least one of these.
_PERSONAL_ATTRIBUTES = {"tax_id", "birth_date", "given_name"}
# Attributes for which clerks enter a placeholder when the customer provides no value.
_PLACEHOLDER_PRONE_ATTRIBUTES = ("tax_id", "email", "mobile", "landline", "home")
# Such a value is a placeholder if more than this many distinct people (not records) share it.
# Parties count as distinct people if their names differ and they do not share a birth date.
_MAX_HOUSEHOLD_SIZE = 6
# Maximum Levenshtein distance at which a name counts as a misspelling of another.
_MAX_EDIT_DISTANCE = 2
_CLUSTER_KEYS = ["tenant", "cluster_code"]
_ADDRESS_COLUMNS = ("endes", "nums", "compls", "bairs", "cidas", "estas", "ceps")


def party_crosswalk(spark: SparkSession, source: Source) -> DataFrame:
    """Map each party code to its ``person_code``, for joining other tables to golden records."""
    return _resolve_entities(_extract_match_attributes(open_tables(spark, source)))


def golden_party_records(spark: SparkSession, source: Source) -> DataFrame:
    """Build one golden record per person, keyed by their lowest party code.

    Each field takes its latest valid value, and all address fields come from the same row. The
    name comes from the earliest registration, since later duplicates are caused by misspellings.
    """
    parties = _extract_match_attributes(open_tables(spark, source))
    registration = F.struct(F.col("dataincs").isNull(), "dataincs", "iclis", "rclis")
    contact_cols = ("tax_id", "birth_date", "email", "mobile", "landline")
    return (
        lookup(parties, _resolve_entities(parties), PARTY_KEYS)
        .groupBy("tenant", "person_code", "members")
        .agg(
            F.min(F.when(all_non_empty("rclis"), registration))["rclis"].alias("name"),
            *map(_latest_non_null, contact_cols),
            F.min("dataincs").alias("first_registered"),
            F.bool_or(F.col("inativas").eqNullSafe(0)).alias("active"),
            F.max(F.struct(all_non_empty("endes"), "dtalts", *_ADDRESS_COLUMNS)).alias(
                "address"
            ),
        )
        .withColumns({name: F.col("address")[name] for name in _ADDRESS_COLUMNS})
        .drop("address")
    )


def sufficient_combinations(
    weights: Mapping[str, int], threshold: int
) -> list[tuple[str, ...]]:
    """Return minimal attribute sets that reach ``threshold`` and include a personal attribute."""
    rules: list[tuple[str, ...]] = []
    for size in range(1, len(weights) + 1):
        for attributes in combinations(weights, size):
            is_sufficient = sum(
                weights[name] for name in attributes
            ) >= threshold and _PERSONAL_ATTRIBUTES & set(attributes)
            if is_sufficient and not any(
                set(rule) <= set(attributes) for rule in rules
            ):
                rules.append(attributes)
    return rules


def _extract_match_attributes(tables: Tables) -> DataFrame:
    """Return all party versions with normalized match attributes and placeholders set to null."""
    name_parts = F.split(normalize_text("rclis"), " ", 2)
    attributes = {
        "tax_id": tax_id("cpfs"),
        "email": normalize_email("emails"),
        "mobile": extract_digits("faxs"),
        "birth_date": F.when(day_of("nascs") > NO_DATE, day_of("nascs")),
        "given_name": blank_as_null(F.get(name_parts, 0)),
        "surnames": F.get(name_parts, 1),
        "landline": extract_digits("tel1s"),
        "home": F.concat(extract_digits("ceps"), F.lit("/"), extract_digits("nums")),
    }
    source_cols = (
        "tenant",
        "iclis",
        "rclis",
        "dataincs",
        "dtalts",
        "inativas",
        *_ADDRESS_COLUMNS,
    )
    versions = tables["parties"].where(all_non_empty("iclis")).withColumns(attributes)
    parties = materialize(versions.select(*source_cols, *attributes))
    # Without a birth date or tax ID, a shared name does not prove two codes are the same person.
    fallback_id = F.when(
        F.col("birth_date").isNull() & F.col("tax_id").isNull(), F.col("iclis")
    )
    placeholders = materialize(
        parties.withColumn(
            "name", F.concat_ws(" ", "given_name", "surnames", fallback_id)
        )
        .unpivot(
            [*PARTY_KEYS, "name", "birth_date"],
            list(_PLACEHOLDER_PRONE_ATTRIBUTES),
            "trait",
            "value",
        )
        .dropna(subset=["value"])
        .groupBy("tenant", "trait", "value", "name")
        .agg(F.min("birth_date").cast("string").alias("born"))
        .groupBy("tenant", "trait", "value")
        .agg(F.count_distinct(F.coalesce("born", "name")).alias("holders"))
        .where(F.col("holders") > _MAX_HOUSEHOLD_SIZE)
    )
    for attribute in _PLACEHOLDER_PRONE_ATTRIBUTES:
        invalid_values = placeholders.where(
            F.col("trait") == attribute
        ).withColumnRenamed("value", attribute)
        parties = (
            lookup(parties, invalid_values, ["tenant", attribute])
            .withColumn(attribute, F.when(F.col("holders").isNull(), F.col(attribute)))
            .drop("trait", "holders")
        )
    return parties


def _resolve_entities(parties: DataFrame) -> DataFrame:
    def build_match_key(rule_id: int, columns: tuple[str, ...]) -> Column:
        """Build the match key for a rule, or null if any of its attributes is null."""
        parts = [
            part
            for name in columns
            for part in (F.lit("|"), F.col(name).cast("string"))
        ]
        return F.concat(F.lit(str(rule_id)), *parts)

    rules = enumerate(sufficient_combinations(ATTRIBUTE_WEIGHTS, MATCH_THRESHOLD))
    keys = F.explode(
        F.array(*(build_match_key(rule_id, columns) for rule_id, columns in rules))
    )
    clusters = materialize(
        cluster_parties(parties, parties.select("tenant", "iclis", keys.alias("clue")))
    )
    is_singleton = F.col("members") == 1
    candidates = (
        lookup(parties, clusters.where(~is_singleton), PARTY_KEYS, "inner")
        .withColumn("name", blank_as_null(F.concat_ws(" ", "given_name", "surnames")))
        .groupBy(*_CLUSTER_KEYS, "iclis")
        .agg(*map(_latest_non_null, ("tax_id", "birth_date", "email", "name")))
    )
    singletons = clusters.where(is_singleton).withColumnRenamed(
        "cluster_code", "person_code"
    )
    return singletons.unionByName(
        _split_conflicting_clusters(_merge_mistyped_tax_ids(materialize(candidates)))
    )


def _latest_non_null(name: str) -> Column:
    return F.max(F.when(F.col(name).isNotNull(), F.struct("dtalts", name)))[name].alias(
        name
    )


def _merge_mistyped_tax_ids(parties: DataFrame) -> DataFrame:
    """Merge the tax IDs of cluster members with the same email and near-identical names."""
    candidates = parties.dropna(subset=["tax_id", "email", "name"])
    email_keys = [*_CLUSTER_KEYS, "email"]
    canonical = candidates.groupBy(*email_keys).agg(
        F.min(F.struct("tax_id", "name")).alias("first")
    )
    corrections = (
        lookup(candidates, canonical, email_keys)
        .where(F.levenshtein("name", "first.name", _MAX_EDIT_DISTANCE) >= 0)
        .groupBy(*_CLUSTER_KEYS, "tax_id")
        .agg(F.min("first.tax_id").alias("meant"))
    )
    corrected = lookup(parties, corrections, [*_CLUSTER_KEYS, "tax_id"])
    return materialize(corrected.withColumn("tax_id", F.coalesce("meant", "tax_id")))


def _split_conflicting_clusters(parties: DataFrame) -> DataFrame:
    """Split each cluster into distinct people by tax ID and birth date.

    A missing value is imputed from parties that share the other attribute, or from the whole
    cluster, if their values agree. A party that could match two people is merged with neither.
    """

    def impute(df: DataFrame, attribute: str, keys: list[str]) -> DataFrame:
        consensus = F.when(
            F.min(attribute) == F.max(attribute), F.min(attribute)
        ).alias("agreed")
        joined = lookup(df, parties.groupBy(*keys).agg(consensus), keys)
        return joined.withColumn(attribute, F.coalesce(attribute, "agreed")).drop(
            "agreed"
        )

    person_key = F.to_json(F.struct("cluster_code", "tax_id", "birth_date")).alias(
        "person"
    )
    assignments = materialize(
        parties.transform(impute, "tax_id", [*_CLUSTER_KEYS, "birth_date"])
        .transform(impute, "birth_date", [*_CLUSTER_KEYS, "tax_id"])
        .transform(impute, "tax_id", _CLUSTER_KEYS)
        .transform(impute, "birth_date", _CLUSTER_KEYS)
        .select(*PARTY_KEYS, person_key)
    )
    person_codes = assignments.groupBy("tenant", "person").agg(
        F.min("iclis").alias("person_code"), F.count("*").alias("members")
    )
    return lookup(assignments, person_codes, ["tenant", "person"]).drop("person")
