"""Weighted source mixing using deterministic hash-based sampling.

Each document gets a sampling hash of its id (the ``ticket`` column). A source meets its token target
with a number of full epochs plus a partial epoch of the documents whose hashes are below a
threshold. A histogram of token counts by hash prefix locates the bucket containing the threshold,
and only that bucket is refined with the next bits. Documents are never sorted, and only DataFrame
functions are used.

All budgets use the same hashes, so their samples are nested: a larger one contains a smaller one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.llm.corpus import source_key, unused_column_name, join_lookup
from retailmart.llm.ranks import integer_divide
from retailmart.llm.workspace import Workspace, stored
from retailmart.operators.joins import broadcast_if_small, lookup
from retailmart.operators.ordered import GroupSum, RunningSum, scan

# Adds a ``weight`` to a table with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 12
_QUOTA_KEYS = ["origin", "budget"]


@dataclass(frozen=True)
class Mixture:
    """A sampling plan with a materialised table of ``quotas`` per source and budget."""

    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def annotate(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Add per-source ``source_size`` and ``target`` and per-document ``copies`` to ``docs``."""
        return self._with_quota(
            docs,
            budget,
            lambda quota: {
                "source_size": quota["source_size"],
                "target": quota["target"],
                "copies": self._copies(quota),
            },
        )

    def sample(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return each row of ``docs`` unchanged, repeated as many times as it is sampled."""
        copies_col = f"{unused_column_name(docs)}copies"
        with_copies = self._with_quota(
            docs, budget, lambda quota: {copies_col: self._copies(quota)}
        )
        return with_copies.withColumn(
            copies_col, F.explode(F.array_repeat(F.lit(0), copies_col))
        ).drop(copies_col)

    def _with_quota(
        self,
        docs: DataFrame,
        budget: float,
        build_columns: Callable[[Column], dict[str, Column]],
    ) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"The mixture was planned for the budgets {self.budgets} only"
            )
        quotas = self.quotas.where(F.col("budget") == budget)
        return join_lookup(docs, quotas, {"origin": source_key()}, build_columns)

    def _copies(self, quota: Column) -> Column:
        extra_copy = (_sampling_hash(self.seed) < quota["threshold"]).cast("int")
        return F.coalesce(quota["epochs"] + extra_copy, F.lit(0)).cast("int")


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name. Unlisted sources get weight 0."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to sources in code point order, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = scan(sources, [], [source_key()], place=RunningSum(F.lit(1)))
        index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(w) for w in weights])[index]
        ).drop("place")

    return assign_weights


def plan_mixture(
    docs: DataFrame,
    size: Column,
    weight_fn: WeightFunction,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> Mixture:
    """Build a sampling plan. ``docs`` needs ``doc_id`` and ``source``; ``size`` is the token count.

    Each budget is a multiple of the total token count and is allocated to sources by weight. A
    source is capped at ``max_epochs`` times its size, and the excess is redistributed by weight.
    Documents are never split, so a source can miss its target by up to half a document.

    A null source forms its own group, and a null size counts as 0. Sources with no tokens or no
    positive weight are not sampled. Rows that share an id, including null, all count and are
    sampled equally often. Other columns are ignored. Empty input produces an empty mixture.
    """
    unique_budgets = tuple(sorted({float(budget) for budget in budgets}))
    if not unique_budgets or unique_budgets[0] < 0 or max_epochs < 1:
        raise ValueError(
            "There must be a budget, none may be negative, and an epoch is the least"
        )
    n_tokens = F.greatest(size.cast("long"), F.lit(0))
    with Workspace() as workspace:
        hashed_docs = workspace.store(
            docs.select(
                "source", _sampling_hash(seed).alias("ticket"), n_tokens.alias("size")
            )
        )
        sources = workspace.store(
            hashed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets = workspace.store(
            _compute_token_targets(weight_fn(sources), unique_budgets, max_epochs)
        )
        quotas = targets.join(
            _compute_sampling_thresholds(workspace, hashed_docs, targets),
            _QUOTA_KEYS,
            "left",
        )
        return Mixture(
            stored(quotas.drop("wanted").fillna(0, "threshold")), unique_budgets, seed
        )


def _sampling_hash(seed: int) -> Column:
    hashed = F.xxhash64(F.lit(f"mixture {seed}"), F.col("doc_id").cast("long"))
    return F.shiftrightunsigned(hashed, 64 - _SAMPLING_HASH_BITS)


def _compute_token_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute the ``target``, full ``epochs`` and remainder (``wanted``) per source and budget.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. Assuming that all
    earlier sources are capped gives a candidate tokens-per-weight level for the rest, and the true
    level is the maximum of these candidates.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = F.col("cap")
    source_caps = sources.select(
        source_key().alias("origin"),
        size,
        F.greatest(weight.cast("double"), F.lit(0.0)).alias("weight"),
        F.when(weight > 0, size * max_epochs).otherwise(0).alias("cap"),
    )
    with_totals = scan(
        source_caps,
        [],
        [F.try_divide(cap, weight), "origin"],
        tokens=GroupSum(size),
        weights=GroupSum(weight),
        caps_so_far=RunningSum(cap),
        weights_so_far=RunningSum(weight),
    )
    exploded_budgets = F.explode(F.lit(list(budgets)))
    remaining_tokens = F.col("budget") * F.col("tokens") - (F.col("caps_so_far") - cap)
    remaining_weight = (
        F.greatest(F.col("weights") - F.col("weights_so_far"), F.lit(0.0)) + weight
    )
    levels = (
        with_totals.withColumn("budget", exploded_budgets)
        .groupBy("budget")
        .agg(F.max(F.try_divide(remaining_tokens, remaining_weight)).alias("level"))
    )
    target = F.least(cap.cast("double"), F.coalesce("level", F.lit(0.0)) * weight)
    rounded_target = F.round(target).cast("long")
    epoch_size = F.greatest(size, F.lit(1))
    return (
        with_totals.withColumn("budget", exploded_budgets)
        .join(F.broadcast(levels), "budget")  # One row per budget.
        .select(
            *_QUOTA_KEYS,
            size,
            target.alias("target"),
            integer_divide(rounded_target, epoch_size).alias("epochs"),
            (rounded_target % epoch_size).alias("wanted"),
        )
    )


def _compute_sampling_thresholds(
    workspace: Workspace, hashed_docs: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find the hash threshold that samples closest to ``wanted`` tokens per source and budget."""
    cumulative_window = Window.partitionBy(*_QUOTA_KEYS).orderBy("bucket")
    boundaries = targets.select(
        *_QUOTA_KEYS, "wanted", F.lit(0).cast("long").alias("bucket")
    )
    for remaining_bits in range(_SAMPLING_HASH_BITS, 0, -_BUCKET_BITS):
        bucketed_docs = hashed_docs.withColumns(
            {"origin": source_key(), "bucket": F.shiftright("ticket", remaining_bits)}
        )
        boundary_buckets = broadcast_if_small(
            boundaries.select(*_QUOTA_KEYS, "wanted", "bucket")
        )
        sub_bucket = F.shiftright("ticket", remaining_bits - _BUCKET_BITS).alias(
            "bucket"
        )
        histogram = (
            lookup(bucketed_docs, boundary_buckets, ["origin", "bucket"], "inner")
            .groupBy(*_QUOTA_KEYS, "wanted", sub_bucket)
            .agg(
                F.sum("size").alias("size"),
                F.min("ticket").alias("least"),
                F.max("ticket").alias("greatest"),
            )
        )
        remaining_tokens = F.col("wanted") - (
            F.sum("size").over(cumulative_window) - F.col("size")
        )
        boundaries = workspace.store(
            histogram.withColumn("wanted", remaining_tokens).where(
                "wanted >= 0 AND wanted < size"
            )
        )
        if boundaries.where("least < greatest").isEmpty():
            break
    include_boundary = (2 * F.col("wanted") >= F.col("size")).cast("long")
    return boundaries.select(
        *_QUOTA_KEYS, (F.col("least") + include_boundary).alias("threshold")
    )
