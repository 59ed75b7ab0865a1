"""Duplicate detection for people registered under multiple party codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.text import extract_digits, normalize_email, all_non_empty
from retailmart.operators.components import connected_components
from retailmart.operators.frames import materialize
from retailmart.operators.fuzzy import find_similar_texts
from retailmart.operators.grouping import aggregate_texts
from retailmart.operators.joins import counted, lookup, tiled_join, prefilter_duplicates
from retailmart.sources.schemas import PARTY_KEYS
from retailmart.sources.tables import Source, open_tables

# A tax ID, address or number shared by more codes than this is a placeholder, not an identifier.
MAX_BLOCK_SIZE = 10


def similar_party_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of party codes in the same city whose names are within edit distance 2.

    Names are deduplicated first, so each is compared once regardless of how many codes share it.
    """
    city_keys = ["tenant", "city"]
    party_names = materialize(
        open_tables(spark, source)["parties"]
        .withColumns(
            {"city": F.upper(F.trim("cidas")), "name": F.upper(F.trim("rclis"))}
        )
        .where(all_non_empty("iclis", "city", "name"))
        .select(*city_keys, "name", "iclis")
        .distinct()
    )
    name_counts = counted(
        party_names.select(*city_keys, F.col("name").alias("text_b")), "codes"
    )
    exact_matches = name_counts.where(F.col("codes") > 1).select(
        *city_keys,
        F.col("text_b").alias("text_a"),
        "text_b",
        F.lit(0).alias("distance"),
    )
    matches = find_similar_texts(party_names, city_keys, "name").unionByName(
        exact_matches
    )

    left = party_names.withColumnsRenamed({"iclis": "one", "name": "text_a"})
    right = party_names.withColumnsRenamed({"iclis": "other", "name": "text_b"})
    join_keys = [*city_keys, "text_b"]
    pairs = tiled_join(
        lookup(
            left,
            lookup(matches, name_counts, join_keys),
            [*city_keys, "text_a"],
            "inner",
        ),
        lookup(right, name_counts, join_keys),
        on=join_keys,
        size="codes",
        spread_by="other",
    )
    return (
        pairs.where(F.col("one") != F.col("other"))
        .withColumns(
            {"code_a": F.least("one", "other"), "code_b": F.greatest("one", "other")}
        )
        .groupBy("tenant", "code_a", "code_b")
        .agg(F.min("distance").alias("distance"))
    )


def party_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster party codes that are transitively linked by shared tax IDs or email addresses."""
    parties = open_tables(spark, source)["parties"].where(all_non_empty("iclis"))
    # Tax ID digits never contain "@", so the two kinds of match key cannot collide.
    match_key = F.explode(
        F.array(extract_digits("cpfs"), normalize_email("emails"))
    ).alias("clue")
    return cluster_parties(
        parties, parties.select(*PARTY_KEYS, match_key), MAX_BLOCK_SIZE
    )


def cluster_parties(
    parties: DataFrame, match_keys: DataFrame, max_block_size: int | None = None
) -> DataFrame:
    """Return each party code with its cluster's lowest code (``cluster_code``) and ``members``.

    Codes sharing a match key (``clue``) are linked, unless more than ``max_block_size`` share it.
    Linking each code only to its block's lowest code gives the same components as all pairs.
    """
    candidates = materialize(
        prefilter_duplicates(match_keys.dropna(), ["tenant", "clue"]).distinct()
    )
    blocks = aggregate_texts(
        candidates,
        ["tenant", "clue"],
        F.min("iclis").alias("hub"),
        F.count("*").alias("holders"),
    )
    if max_block_size:
        blocks = blocks.where(F.col("holders") <= max_block_size)
    edges = lookup(candidates, blocks, ["tenant", "clue"], "inner")
    components = connected_components(edges, ["tenant"], "iclis", "hub").toDF(
        *PARTY_KEYS, "cluster_code"
    )
    sizes = components.groupBy("tenant", "cluster_code").agg(
        (F.count("*") + 1).alias("members")
    )
    return (
        parties.select(*PARTY_KEYS)
        .distinct()
        .join(components, PARTY_KEYS, "left")
        .withColumn("cluster_code", F.coalesce("cluster_code", "iclis"))
        .transform(lookup, sizes, ["tenant", "cluster_code"])
        .fillna({"members": 1})
    )
