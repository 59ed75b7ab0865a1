"""Product recommendations from a per-tenant topic model of customer purchases.

Each purchase is softly assigned to a few latent topics ("tastes"), with no sampling. A product's
score for a customer is proportional to its probability under their topic mixture. Customers are
hashed into buckets ("tiles") and scored against products in rank order, and each task emits only
the top-k results per customer.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from retailmart.datasets.rules import sale_lines
from retailmart.functions.dates import timestamp_ntz_literal, months_before
from retailmart.functions.text import all_non_empty
from retailmart.models.tastes import PRIOR_POPULARITY, PRIOR_PURCHASES, fit_topics
from retailmart.operators.frames import materialize, union_all
from retailmart.operators.grouping import aggregate_texts
from retailmart.operators.joins import broadcast_if_small
from retailmart.operators.latest import top_per_key
from retailmart.operators.ordered import RunningSum, scan
from retailmart.settings import BUSINESS_DATE, WALK_IN_CUSTOMER
from retailmart.sources.schemas import PARTY_KEYS, PRODUCT_KEYS
from retailmart.sources.tables import Source, Tables, open_tables

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Default training cutoff, which leaves a six-month holdout period for evaluation.
HOLD_OUT_START = months_before(BUSINESS_DATE, 6)

# Multiplier applied to the search depth while any customer's top-k is not yet final.
_DEPTH_GROWTH_FACTOR = 3
# Batch sizes, which never affect the results: the initial and maximum candidate products per round,
# the target purchases per bucket, and the customers and products per scoring block.
_FIRST_DEPTH, _MAX_SHELF = 4096, 200_000
_TILE_PURCHASES = 100_000
_SCORED_TOGETHER = 256


def product_recommendations(
    spark: SparkSession,
    source: Source,
    start: date = HOLD_OUT_START,
    count: int = 10,
    tastes: int = 8,
    passes: int = 16,
) -> DataFrame:
    """Return each customer's top ``count`` products, excluding those they bought before ``start``.

    The results match exhaustive scoring of all products, with ties broken by product code.
    """
    purchases = _fit(
        _get_training_purchases(open_tables(spark, source), start), tastes, passes
    )
    return _recommend_unpurchased(purchases, tastes, count).select(
        *PARTY_KEYS, "place", "cpros"
    )


def _recommend_unpurchased(purchases: DataFrame, tastes: int, count: int) -> DataFrame:
    """Score batches of products in rank order until every customer's top ``count`` is final.

    The peak probability at the next rank bounds the topic probabilities of all unscored products,
    which gives an upper bound on their scores. A customer's search stops once their k-th best score
    exceeds that bound or no products remain.
    """
    products = materialize(_rank_products(purchases, tastes))
    active_customers = materialize(_build_customer_profiles(purchases, tastes))
    upper_bound = (F.col("weight") * F.col("peak")).cast("float")
    prev_depth = 0
    depth = _FIRST_DEPTH
    results = []
    pending_top_k = None
    while True:
        top_k = _score_candidates(
            active_customers,
            products.where(F.col("rank").between(prev_depth + 1, depth)),
            count,
        )
        if pending_top_k is not None:
            top_k = top_per_key(
                top_k.unionByName(pending_top_k),
                PARTY_KEYS,
                [F.desc("score"), "cpros"],
                count,
            )
        top_k = materialize(top_k)
        thresholds = top_k.where(F.col("place") == count).select(
            *PARTY_KEYS, F.col("score").alias("to_beat")
        )
        next_peaks = products.where(F.col("rank") == depth + 1).select("tenant", "peak")
        active_customers = materialize(
            active_customers.drop("to_beat")
            .join(broadcast_if_small(materialize(next_peaks)), "tenant")
            .join(thresholds, list(PARTY_KEYS), "left")
            .where(F.col("to_beat").isNull() | (upper_bound >= F.col("to_beat")))
            .drop("peak")
        )
        if active_customers.isEmpty():
            return union_all([*results, top_k])
        active_keys = broadcast_if_small(active_customers.select(*PARTY_KEYS))
        results.append(top_k.join(active_keys, list(PARTY_KEYS), "left_anti"))
        pending_top_k = top_k.join(active_keys, list(PARTY_KEYS), "left_semi")
        prev_depth = depth
        depth = min(depth * _DEPTH_GROWTH_FACTOR, depth + _MAX_SHELF)


def _score_candidates(
    customers: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top products, replicating ``candidates`` across the tenant's buckets."""
    num_buckets = F.ceil(F.sum(F.size("bought")) / _TILE_PURCHASES).alias("tiles")
    bucket_counts = materialize(customers.groupBy("tenant").agg(num_buckets))
    parallelism = customers.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, bucket_counts.agg(F.sum(F.col("tiles") - 1)).first()[0] or 0
    )

    def group_by_bucket(df: DataFrame, bucket: Column) -> GroupedData:
        bucketed = df.join(broadcast_if_small(bucket_counts), "tenant").withColumn(
            "tile", bucket
        )
        return (
            bucketed.drop("tiles")
            .repartition(num_partitions, "tile", "tenant")
            .groupBy("tile", "tenant")
        )

    customer_bucket = F.pmod(F.xxhash64("iclis"), F.col("tiles"))
    all_buckets = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    schema = "tenant string, iclis string, place int, cpros string, score float"
    return (
        group_by_bucket(customers, customer_bucket)
        .cogroup(group_by_bucket(candidates, all_buckets))
        .applyInArrow(_make_top_k_search(count), schema)
    )


def _make_top_k_search(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(customers: pa.Table, candidates: pa.Table) -> pa.Table:
        # Each entry packs the score (high 32 bits) and product row index (low 32); larger is better.
        candidates = candidates.sort_by([("cpros", "descending")])
        top_k = np.zeros((len(customers), count), np.int64)
        if top_k.size and len(candidates):
            _update_top_k(top_k, customers, candidates)
        top_k = np.sort(top_k)[:, ::-1]
        customer_idx, rank_idx = np.nonzero(top_k)
        packed_entries = top_k[customer_idx, rank_idx]
        columns = {name: customers[name].take(customer_idx) for name in PARTY_KEYS}
        columns["place"] = (rank_idx + 1).astype(np.int32)
        columns["cpros"] = candidates["cpros"].take(packed_entries & 0xFFFFFFFF)
        columns["score"] = (packed_entries >> 32).astype(np.int32).view(np.float32)
        return pa.table(columns)

    return search


def _update_top_k(top_k: np.ndarray, customers: pa.Table, candidates: pa.Table) -> None:
    """Merge candidates into ``top_k`` in place by rank, skipping customers whose top-k can't improve."""
    topic_weights, product_probs = (
        pc.list_flatten(column).to_numpy().astype(float).reshape(len(column), -1)
        for column in (customers["leanings"], candidates["chances"])
    )
    rank_order = np.argsort(candidates["rank"].to_numpy())
    product_codes = candidates["cpros"].take(rank_order).combine_chunks()
    purchased_idx = (
        pc.index_in(pc.list_flatten(customers["bought"]), product_codes)
        .fill_null(-1)
        .to_numpy()
    )
    buyer_idx = pc.list_parent_indices(customers["bought"].combine_chunks()).to_numpy()
    total_weights = customers["weight"].to_numpy()
    thresholds = customers["to_beat"].fill_null(0).to_numpy()
    for start in range(0, len(rank_order), _SCORED_TOGETHER):
        product_idx = rank_order[start : start + _SCORED_TOGETHER]
        kth_scores = (top_k.min(axis=1) >> 32).astype(np.int32).view(np.float32)
        upper_bounds = (total_weights * product_probs[product_idx[0]].max()).astype(
            np.float32
        )
        active_idx = np.flatnonzero(upper_bounds >= np.maximum(kth_scores, thresholds))
        if not len(active_idx):
            return
        is_purchased = np.zeros((len(top_k), len(product_idx)), bool)
        in_block = (purchased_idx >= start) & (purchased_idx < start + len(product_idx))
        is_purchased[buyer_idx[in_block], purchased_idx[in_block] - start] = True
        for customer_idx in np.split(
            active_idx, range(_SCORED_TOGETHER, len(active_idx), _SCORED_TOGETHER)
        ):
            # Round to float32 so that floating-point summation order doesn't decide ties.
            scores = (
                topic_weights[customer_idx] @ product_probs[product_idx].T
            ).astype(np.float32)
            new_entries = np.where(
                is_purchased[customer_idx],
                0,
                scores.view(np.int32).astype(np.int64) << 32 | product_idx,
            )
            merged = np.hstack([new_entries, top_k[customer_idx]])
            top_k[customer_idx] = np.partition(merged, len(product_idx))[
                :, len(product_idx) :
            ]


def _get_training_purchases(tables: Tables, start: date) -> DataFrame:
    return (
        sale_lines(tables)
        .where(all_non_empty("iclis", "cpros") & (F.col("iclis") != WALK_IN_CUSTOMER))
        .where((F.col("qtds") > 0) & (F.col("datas") < timestamp_ntz_literal(start)))
        .select(*PARTY_KEYS, "cpros")
        .distinct()
    )


def _fit(purchases: DataFrame, tastes: int, passes: int) -> DataFrame:
    """Fit each purchase's ``share`` per topic, initializing topics from a hash of the customer key."""
    initial_topic = F.pmod(F.xxhash64(*PARTY_KEYS), F.lit(tastes)).cast("int")
    return fit_topics(
        purchases.withColumn("first_taste", initial_topic), tastes, passes
    )


def _build_customer_profiles(purchases: DataFrame, tastes: int) -> DataFrame:
    """Aggregate each customer's purchased products, topic weights (``leanings``) and total ``weight``."""
    topic_weights = F.array(
        *(F.sum(f"share{topic}") + PRIOR_PURCHASES for topic in range(tastes))
    )
    # The total weight is used to bound scores, so pad it by more than any rounding error.
    total_weight = (F.count("*") + tastes * PRIOR_PURCHASES) * (1 + 1e-9)
    purchased_products = F.collect_list("cpros").alias("bought")
    return aggregate_texts(
        purchases,
        PARTY_KEYS,
        topic_weights.alias("leanings"),
        total_weight.alias("weight"),
        purchased_products,
    ).withColumn("to_beat", F.lit(None).cast("float"))


def _rank_products(purchases: DataFrame, tastes: int) -> DataFrame:
    """Rank each tenant's products by the maximum (``peak``) of their topic probabilities (``chances``)."""
    topic_sums = [
        F.sum(f"share{topic}").alias(f"buyers{topic}") for topic in range(tastes)
    ]
    products = materialize(
        purchases.groupBy(*PRODUCT_KEYS).agg(F.count("*").alias("buyers"), *topic_sums)
    )
    total_exprs = (
        F.sum(f"buyers{suffix}").alias(f"everyone{suffix}")
        for suffix in ("", *range(tastes))
    )
    tenant_totals = broadcast_if_small(
        materialize(products.groupBy("tenant").agg(*total_exprs))
    )
    probabilities = F.array(
        *(_product_probability(topic, tastes) for topic in range(tastes))
    )
    product_probs = (
        products.join(tenant_totals, "tenant")
        .select(*PRODUCT_KEYS, probabilities.cast("array<float>").alias("chances"))
        .withColumn("peak", F.array_max("chances"))
    )
    return scan(
        product_probs, ["tenant"], [-F.col("peak"), "cpros"], rank=RunningSum(F.lit(1))
    )


def _product_probability(topic: int, tastes: int) -> Column:
    """Return P(product | topic), smoothed with a popularity prior."""
    prior = PRIOR_POPULARITY / tastes
    smoothed_buyers = F.col(f"buyers{topic}") + prior * F.col("buyers")
    return smoothed_buyers / (F.col(f"everyone{topic}") + prior * F.col("everyone"))
