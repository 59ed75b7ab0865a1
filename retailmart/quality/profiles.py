"""Single-pass profiling of movements, using fixed-size sketches to avoid shuffling every code."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.text import normalize_code
from retailmart.sources.schemas import CODE, COLUMNS
from retailmart.sources.tables import Source, open_tables

# 2 ** 14 registers give a standard error below 1%.
_HLL_BITS = 14
# A frequent-items sketch of this size has a count error below 0.03% of the total rows.
_TRACKED_CODES = 10_000


def approx_source_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return null, blank, lowercase and approximate distinct counts per tenant and code column."""
    code_columns = [
        name
        for name, column_type in COLUMNS["movements"].items()
        if column_type == CODE
    ]
    raw_value = F.col("value")
    code = normalize_code("value")
    blank_count = F.count_if(code == "")
    distinct_non_blank = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.when(code != "", code), _HLL_BITS)
    )
    return (
        open_tables(spark, source)
        .stored("movements")
        .unpivot("tenant", code_columns, "column_name", "value")
        .groupBy("tenant", "column_name")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(raw_value.isNull()).alias("null_rows"),
            blank_count.alias("blank_rows"),
            F.count_if(raw_value.rlike("[a-z]")).alias("lower_case_rows"),
            (distinct_non_blank + F.least(blank_count, F.lit(1))).alias(
                "distinct_codes"
            ),
        )
    )


def approx_hot_keys(
    spark: SparkSession, source: Source, min_share: float = 0.01
) -> DataFrame:
    """Find customer, product and seller codes in more than ``min_share`` of a tenant's movements.

    The threshold is 90% of ``min_share``, so estimation error does not cause false negatives.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(1 / threshold)
    max_items_tracked = max(_TRACKED_CODES, 50 * top_k)
    estimates = F.inline("frequent").alias("code", "estimated_rows")
    return (
        open_tables(spark, source)["movements"]
        .unpivot("tenant", ["iclis", "cpros", "vends"], "column_name", "code")
        .dropna(subset=["code"])
        .groupBy("tenant", "column_name")
        .agg(
            F.expr(f"approx_top_k(code, {top_k}, {max_items_tracked})").alias(
                "frequent"
            ),
            F.count("*").alias("total_rows"),
        )
        .select("tenant", "column_name", estimates, "total_rows")
        .where(F.col("estimated_rows") > threshold * F.col("total_rows"))
    )
