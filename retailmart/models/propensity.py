"""Customer repurchase propensity, modelled by logistic regression on purchase history."""

from __future__ import annotations

from datetime import date
from itertools import combinations_with_replacement

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.datasets.rules import sale_lines
from retailmart.functions.dates import day_of, months_before
from retailmart.functions.text import all_non_empty
from retailmart.operators.frames import materialize
from retailmart.settings import BUSINESS_DATE
from retailmart.sources.tables import Source, Tables, open_tables

HORIZON_MONTHS = 6
# Default scoring date, which holds out one horizon for evaluation.
HOLD_OUT_START = months_before(BUSINESS_DATE, HORIZON_MONTHS)

_FEATURES = ("days_silent", "days_known", "purchase_days")
# Log features are rounded to this step, so similar customers form one weighted training row.
_FEATURE_STEP = 0.25
_REG_PARAM = 1e-4


def repurchase_propensity(
    spark: SparkSession, source: Source, start: date = HOLD_OUT_START
) -> DataFrame:
    """Predict each existing customer's probability of buying in the six months from ``start``.

    The model is trained on features as of six months before ``start``, labelled with purchases up
    to ``start``, so no later data leaks into a score. ``bought_again`` is the observed outcome.
    """
    training_start = months_before(start, HORIZON_MONTHS)
    features_df = materialize(
        _build_labeled_features(open_tables(spark, source), [training_start, start])
    )
    score = _fit(features_df.where(F.col("as_of") == training_start))
    scoring_df = features_df.where(F.col("as_of") == start)
    return scoring_df.select("tenant", "iclis", score.alias("score"), "bought_again")


def _build_labeled_features(tables: Tables, as_of_dates: list[date]) -> DataFrame:
    """Build features and a label for each customer and as-of date after their first purchase."""
    day, as_of = F.col("day"), F.col("as_of")
    is_past = day < as_of
    return (
        sale_lines(tables)
        .where(all_non_empty("iclis") & (F.col("qtds") > 0))
        .select("tenant", "iclis", day_of("datas").alias("day"))
        .distinct()
        .withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .groupBy("tenant", "iclis", "as_of")
        .agg(
            F.datediff(as_of, F.max(F.when(is_past, day))).alias("days_silent"),
            F.datediff(as_of, F.min(day)).alias("days_known"),
            F.count_if(is_past).alias("purchase_days"),
            F.bool_or(~is_past & (day < F.add_months(as_of, HORIZON_MONTHS))).alias(
                "bought_again"
            ),
        )
        .where(F.col("purchase_days") > 0)
    )


def _fit(training_df: DataFrame) -> Column:
    """Fit the model and return its probability as an expression over the feature columns.

    The probability need not be monotonic in recency, so degree-2 polynomial terms are included.
    """
    log_features = [
        F.round(F.log1p(name) / _FEATURE_STEP) * _FEATURE_STEP for name in _FEATURES
    ]
    features = [
        *log_features,
        *(a * b for a, b in combinations_with_replacement(log_features, 2)),
    ]
    label = F.col("bought_again").cast("double").alias("label")
    weighted_df = training_df.groupBy(
        F.array(*features).alias("features"), label
    ).count()
    # Sort the rows so the optimizer produces identical coefficients on every run.
    sorted_df = materialize(weighted_df.orderBy("features", "label"))
    label_counts = dict(sorted_df.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return F.lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))
    estimator = LogisticRegression(weightCol="count", regParam=_REG_PARAM, maxIter=50)
    model = estimator.fit(
        sorted_df.withColumn("features", array_to_vector(F.col("features")))
    )
    log_odds = sum(
        float(coef) * feature for coef, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-log_odds - model.intercept))
