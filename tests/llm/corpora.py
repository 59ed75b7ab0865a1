"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.operators.frames import from_records

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id version row size rank total count digest bucket origin ticket first start component "
    "copies kept draw score shard slot offset n_shingles removed_lines kept_bytes _found _hash"
).split()


@cache
def _vocabulary() -> list[str]:
    rng = random.Random(0)
    letters = "abcdefghiklmnoprstuvé"
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(3000)]


def random_words(rng: random.Random, count: int) -> list[str]:
    return rng.choices(_vocabulary(), k=count)


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return ``text`` with randomly chosen words replaced."""
    words = text.split(" ")
    for word in random_words(rng, num_replacements):
        words[rng.randrange(len(words))] = word
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from rows of an ID, a text and an optional source."""
    records = [
        dict(
            zip(("doc_id", "text", "source"), row),
            n_chars=row[1] and len(row[1]) or None,
        )
        for row in rows
    ]
    return from_records(spark, records, DOCUMENTS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with those used by the operators."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left and right else 0.0


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using a naive algorithm."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
