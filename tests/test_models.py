"""Tests for model accuracy on held-out sales and behaviour on edge cases."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retailmart.functions.dates import timestamp_ntz_literal
from retailmart.models import forecast, propensity, recommendations
from retailmart.models.anomalies import unusual_operations
from retailmart.models.segments import MEASURES, customer_segments
from retailmart.models.stock_policies import tune_stock_policies
from retailmart.operators.frames import Iteration
from retailmart.sources.tables import open_tables
from tests.building import multiset, values
from tests.comparing import query_frame


def get_source_before_day(spark, folder, cutoff_date):
    source = open_tables(spark, folder)
    history_df = source.stored("movements").where(
        F.col("datas") < timestamp_ntz_literal(cutoff_date)
    )
    return source.replacing(movements=history_df)


@pytest.mark.parametrize(
    ("job", "name", "series", "amount"),
    [
        (forecast.forecast_sku_volume, "sku_volume_forecast", "cpros", "qtds"),
        (forecast.forecast_store_sales, "store_sales_forecast", "emps", "totas"),
    ],
)
def test_forecasts_outperform_prior_year_mean(
    spark, large_sample, out, job, name, series, amount
):
    weekly = query_frame(
        large_sample,
        f"""SELECT tenant, {series}, floor((sale_date - DATE '2024-09-30') / 7)::INT AS week,
                   sum({amount})::DOUBLE AS amount
            FROM sale_lines WHERE abs({amount}) < 10000000 GROUP BY ALL""",
    )
    keys = ["tenant", series]
    predicted = (
        job(spark, large_sample, out).toPandas().pivot(index=keys, columns="week_start")
    )
    history = weekly.pivot(index=keys, columns="week", values="amount")
    history = (
        history.reindex(index=predicted.index, columns=range(-52, 13))
        .fillna(0)
        .to_numpy()
    )
    model_sse = ((history[:, 52:] - predicted.to_numpy()) ** 2).sum()
    baseline_sse = (
        (history[:, 52:] - history[:, :52].mean(axis=1, keepdims=True)) ** 2
    ).sum()
    assert model_sse <= 0.97 * baseline_sse
    metrics = spark.read.parquet(f"{out}/reports/{name}_errors").toPandas()
    assert metrics.squared_error.sum() == pytest.approx(model_sse)
    assert metrics.baseline_squared_error.sum() == pytest.approx(baseline_sse)


def test_forecasts_exclude_holdout_data_and_are_published(spark, tables, out):
    start = forecast.HOLD_OUT_START
    constant_sales = [
        {"datas": start - timedelta(weeks=n), "totas": 70} for n in range(1, 105)
    ]
    edge_cases = [
        {"datas": start, "totas": 9_000_000},
        {"datas": start, "emps": "OPENS_LATER"},
        {"totas": 10**7},
        {"datas": None},
        {"tenant": "B", "emps": "RETURNS", "totas": -5},
        {"tenant": "B", "emps": "BLANK", "totas": None},
    ]
    result = forecast.forecast_store_sales(
        spark, tables(movements=constant_sales + edge_cases), out
    )
    assert values(
        result.select("emps", F.round("forecast", 9).alias("forecast"))
    ) == multiset(*[("S1", 70), ("RETURNS", 0), ("BLANK", 0)] * 13)
    assert (
        spark.read.parquet(f"{out}/ai/A/vendas/store_sales_forecast.parquet").count()
        == 13
    )


def test_segments_explain_most_of_the_variance(spark, rough_sample):
    customers = customer_segments(spark, rough_sample).toPandas()
    large_tenants = [
        group for _, group in customers.groupby("tenant") if len(group) >= 100
    ]
    assert large_tenants
    for group in large_tenants:
        log_features = np.log1p(group[list(MEASURES)].astype(float).clip(lower=0))
        standardized = (log_features - log_features.mean()) / log_features.std(ddof=0)
        residuals = standardized - standardized.groupby(group.segment).transform("mean")
        assert set(group.segment) == set(range(5))
        assert (residuals**2).to_numpy().sum() <= 0.45 * (
            standardized**2
        ).to_numpy().sum()


def test_segments_handle_tenants_with_few_customers(spark, tables):
    amounts = {"C1": None, "C2": -4, "C3": 500, "C4": 500}
    lines = [{"iclis": code, "totas": net} for code, net in amounts.items()] + [
        {"tenant": "B"}
    ]
    result = customer_segments(spark, tables(movements=lines))
    assert values(result, "tenant", "iclis", "segment") == multiset(
        ("A", "C1", 0), ("A", "C2", 0), ("A", "C3", 1), ("A", "C4", 1), ("B", "C1", 0)
    )


def test_propensity_meets_auc_threshold_without_data_leakage(spark, sample):
    scored = propensity.repurchase_propensity(spark, sample).toPandas()
    positives = scored.bought_again.sum()
    negatives = (~scored.bought_again).sum()
    u_statistic = (
        scored.score.rank()[scored.bought_again].sum() - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.65
    training_source = get_source_before_day(spark, sample, propensity.HOLD_OUT_START)
    scored_without_holdout = propensity.repurchase_propensity(
        spark, training_source
    ).toPandas()
    merged = scored.merge(scored_without_holdout, on=["tenant", "iclis"], how="outer")
    assert np.allclose(merged.score_x, merged.score_y, rtol=0, atol=1e-9)


def test_propensity_without_training_data(spark, tables):
    lines = [
        {},
        {"datas": "2024-12-31 23:59"},
        {"iclis": "C2"},
        {"iclis": "C3", "qtds": -1},
    ]
    result = propensity.repurchase_propensity(spark, tables(movements=lines))
    assert values(result.drop("tenant")) == multiset(
        ("C1", 0.5, True), ("C2", 0.5, False)
    )


def test_recommendations_outperform_popularity_baseline(spark, sample):
    purchases = query_frame(
        sample,
        """SELECT DISTINCT tenant, iclis, cpros, datas >= DATE '2024-07-01' AS later FROM sale_lines
           WHERE qtds > 0 AND cpros <> '' AND iclis NOT IN ('', 'CONSUMIDOR') AND datas NOTNULL""",
    )
    keys = ["tenant", "iclis", "cpros"]
    train = purchases[~purchases.later][keys]
    holdout = purchases[purchases.later][keys]
    buyer_counts = (
        train.groupby(["tenant", "cpros"]).size().rename("buyers").reset_index()
    )
    candidates = train[keys[:2]].drop_duplicates().merge(buyer_counts)
    unpurchased = candidates.merge(train, "left", indicator="found").query(
        "found == 'left_only'"
    )
    best_sellers = unpurchased.sort_values(
        ["buyers", "cpros"], ascending=[False, True]
    ).groupby(keys[:2])

    def count_hits(predictions):
        return len(predictions.merge(holdout).drop_duplicates(keys[:2]))

    recommended = recommendations.product_recommendations(spark, sample).toPandas()
    assert len(recommended) == len(
        recommended[keys].drop_duplicates().merge(unpurchased)
    )
    assert len(recommended) == len(best_sellers.head(10))
    assert count_hits(recommended) >= 1.05 * count_hits(best_sellers.head(10))


def test_recommendations_match_brute_force_scoring(spark, sample, monkeypatch):
    train_df = recommendations._get_training_purchases(
        open_tables(spark, sample), recommendations.HOLD_OUT_START
    )
    fitted_df = recommendations._fit(train_df, tastes=8, passes=16)
    monkeypatch.setattr(recommendations, "_fit", lambda *_: fitted_df)
    recommended = recommendations.product_recommendations(spark, sample).toPandas()
    rankings = (
        recommended.sort_values("place").groupby(["tenant", "iclis"]).cpros.agg(list)
    )

    share_cols = [f"share{topic}" for topic in range(8)]
    matches = []
    for tenant, purchases in fitted_df.toPandas().groupby("tenant"):
        product_counts = purchases.groupby("cpros")[share_cols].sum()
        smoothed = product_counts.add(0.1 / 8 * product_counts.sum(axis=1), axis=0)
        probabilities = smoothed / smoothed.sum()
        for customer, history in purchases.groupby("iclis"):
            scores = (probabilities @ (history[share_cols].sum() + 0.3)).drop(
                history.cpros
            )
            actual = scores[rankings.get((tenant, customer), [])]
            matches.append(
                list(actual) == pytest.approx(list(scores.nlargest(10)), rel=1e-6)
            )
    assert sum(matches) == len(matches) > 0


def test_recommendations_search_beyond_already_purchased_products(
    spark, tables, as_on_a_cluster
):
    purchased = {"MOST": range(38), "ALL": range(40), "CONSUMIDOR": range(45)}
    lines = [
        {"iclis": name, "cpros": f"P{n:02}"}
        for name in purchased
        for n in purchased[name]
    ]
    lines.append({"iclis": "MOST", "cpros": "P39", "datas": "2024-07-01"})
    result = recommendations.product_recommendations(spark, tables(movements=lines))
    assert values(result, "iclis", "place", "cpros") == multiset(
        ("MOST", 1, "P38"), ("MOST", 2, "P39")
    )


def generate_purchases(spark):
    """Generate synthetic purchases for two tenants with overlapping customer and product codes."""
    rng = random.Random(8)
    rows = [
        (tenant, f"C{customer}", f"P{product:02}")
        for tenant, num_customers in (("A", 50), ("B", 8))
        for customer in range(num_customers)
        for product in rng.sample(range(40), rng.choice([1, 1, 2, 5, 9, 35]))
    ]
    return spark.createDataFrame(
        pd.DataFrame(rows, columns=["tenant", "iclis", "cpros"])
    )


def test_materialized_row_count_is_independent_of_training_passes(spark, monkeypatch):
    def advance_spy(iteration, df):
        result = original_advance(iteration, df)
        row_counts[-1] += result.count()
        return result

    row_counts = []
    original_advance = Iteration.advance
    monkeypatch.setattr(Iteration, "advance", advance_spy)
    for passes in (1, 3):
        row_counts.append(0)
        recommendations._fit(generate_purchases(spark), 4, passes)
    assert row_counts[0] == row_counts[1]


def test_blockwise_topic_fit_matches_whole_tenant_fit(spark, monkeypatch):
    monkeypatch.setattr("retailmart.models.tastes._MAX_BLOCK", 100)
    initial_topic = F.pmod(F.xxhash64("tenant", "iclis"), F.lit(4))
    fitted_df = recommendations._fit(generate_purchases(spark), 4, 3).withColumn(
        "start", initial_topic
    )
    for _, rows in fitted_df.toPandas().groupby("tenant"):
        shares = pd.DataFrame(np.eye(4)[rows.start], rows.index)
        for _ in range(3):
            customer_counts, product_counts = (
                shares.groupby(rows[key]).transform("sum") for key in ("iclis", "cpros")
            )
            smoothed = (product_counts - shares).add(
                0.1 / 4 * product_counts.sum(axis=1), axis=0
            )
            weights = (
                (customer_counts - shares + 0.3)
                * smoothed
                / (shares.sum() + 0.1 / 4 * len(rows))
            )
            shares = weights.div(weights.sum(axis=1), axis=0)
        assert np.allclose(rows.filter(like="share"), shares, rtol=1e-9, atol=0)


def test_recommendations_are_independent_of_tiling_and_search_depth(
    spark, monkeypatch, as_on_a_cluster
):
    # With equal topic shares, products are ranked by buyer count, which produces many ties.
    fitted_df = generate_purchases(spark).withColumns(
        {"share0": F.lit(0.5), "share1": F.lit(0.5)}
    )
    for name, size in {
        "_FIRST_DEPTH": 14,
        "_TILE_PURCHASES": 100,
        "_SCORED_TOGETHER": 3,
    }.items():
        monkeypatch.setattr(recommendations, name, size)
    expected = []
    for tenant, rows in fitted_df.toPandas().groupby("tenant"):
        ranking = (-rows.groupby("cpros").size()).sort_values(kind="stable").index
        for customer, history in rows.groupby("iclis"):
            ranked_products = enumerate(ranking.drop(history.cpros)[:10], 1)
            expected += [(tenant, customer, *entry) for entry in ranked_products]
    result = recommendations._recommend_unpurchased(fitted_df, 2, 10)
    assert values(result, "tenant", "iclis", "place", "cpros") == multiset(*expected)


def test_no_recommendations_without_purchases(spark, tables):
    source = tables(movements=[{"iclis": "CONSUMIDOR"}])
    assert (
        recommendations.product_recommendations(spark, source, passes=1).collect() == []
    )


def test_injected_anomalies_rank_first_with_reasons(spark, tables):
    baseline = {"totbrts": 500, "valrats": 25}
    anomalies = {
        "DISCOUNT": {"valrats": 400},
        "PRICE": {"totbrts": 50, "valrats": 2},
        "REFUND": {"qtds": -1, "totas": -9000},
        "HOUR": {"datas": "2024-03-01 03:00"},
    }
    lines = [{**baseline, "empdopnums": str(number)} for number in range(300)]
    lines += [
        {**baseline, "empdopnums": name, **overrides}
        for name, overrides in anomalies.items()
    ]
    lines.append(
        {"empdopnums": "BLANK", "datas": None, "qtds": 0, "totas": None, "totbrts": 0}
    )
    source = tables(movements=lines, product_master=[{"pvens": 100, "moecusfs": "USD"}])
    scored = unusual_operations(spark, source).orderBy("place").collect()
    assert [row.place for row in scored] == list(range(1, 306))
    assert {row.empdopnums: row.reasons for row in scored[:4]} == {
        n: [n.lower()] for n in anomalies
    }
    assert not any(row.reasons for row in scored[4:])


def test_mistyped_discount_is_more_anomalous_than_full_discount(spark, tables):
    discounts = {
        "GIFT": 500,
        "TYPO": 25_000,
        **{str(number): 25 for number in range(50)},
    }
    lines = [
        {"empdopnums": name, "totbrts": 500, "valrats": discounts[name]}
        for name in discounts
    ]
    scored = unusual_operations(spark, tables(movements=lines)).orderBy("place").take(2)
    assert [row.empdopnums for row in scored] == ["TYPO", "GIFT"]
    assert scored[0].score > scored[1].score


def test_tuned_minimum_stock_covers_future_demand(spark, tables):
    rng, today = random.Random(11), date(2025, 1, 1)
    rates = {f"P{number}": rng.uniform(0.02, 0.6) for number in range(150)}
    days = range(-364, 28)
    active_products = [{"cpros": code, "situas": 1} for code in (*rates, "IDLE")]
    sales = [
        (code, day) for code in rates for day in days if rng.random() < rates[code]
    ]
    source = tables(
        movements=[
            {"cpros": code, "datas": today + timedelta(day)} for code, day in sales
        ],
        product_master=[*active_products, {"cpros": "DELISTED"}],
    )
    policies = tune_stock_policies(spark, source, today).toPandas().set_index("cpros")
    demand = pd.Series([code for code, day in sales if day >= 0]).value_counts()
    covered = demand.reindex(policies.index, fill_value=0) <= policies.minimum
    assert 0.9 <= covered.mean() < 1
    assert set(policies.index) == {*rates, "IDLE"}
    assert (policies.minimum <= policies.ideal).all()
    assert policies.ideal["IDLE"] == policies.to_order["IDLE"] == 0


def test_longer_lead_times_increase_minimum_stock(spark, tables):
    quotes = [
        ("SLOW", 1, 70),
        ("SLOW", 1, 10),
        ("SLOW", 2, 42),
        ("FAST", 1, 7),
        ("OTHER", 1, -3),
    ]
    codes = ("SLOW", "FAST", "OTHER")
    days = pd.date_range("2024-01-03", "2024-12-31").date
    source = tables(
        movements=[{"cpros": code, "datas": day} for code in codes for day in days],
        product_master=[{"cpros": code, "situas": 1} for code in codes],
        supply_terms=[
            dict(zip(("cpros", "supplier_id", "lead_days"), quote)) for quote in quotes
        ],
    )
    policies = tune_stock_policies(spark, source, service_level=0.5)
    assert values(policies, "cpros", "minimum") == multiset(
        ("SLOW", 56), ("FAST", 7), ("OTHER", 28)
    )
