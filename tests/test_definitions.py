"""Tests that deterministic jobs match their reference SQL definitions."""

import re

import pytest
from retailmart.datasets.standard import standard_datasets
from retailmart.plans.delivery import extract_and_publish
from retailmart.plans.runs import run_all_tenants
from retailmart.sources.tables import open_tables

SAME_NAME = """
    product_sales_totals weekly_volume_series sales_rollup store_daily_trend top_products_per_store
    campaign_results discount_audit store_target_attainment seller_target_attainment product_abc
    collection_sell_through products_bought_together match_returns inventory_value_by_store
    currency_exposure replenishment_needs stock_cover stock_transfers customer_day_tickets
    customer_rfm cohort_retention seller_portfolios upcoming_celebrations latest_rates daily_rates
    convert_currency_as_of account_roots account_tree_sales similar_party_names
    party_identity_clusters orphan_codes repeated_lookup_keys sales_reconciliation posting_delays
    target_period_faults run_summary transfer_summary run_history snapshot_freshness
    dataset_metrics row_count_drops overlapping_runs missing_operations double_postings
    barcode_conflicts suspect_quotes contact_coverage like_for_like_sales sales_bridge size_curves
    run_results
""".split()


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "dataset", standard_datasets(), ids=lambda dataset: dataset.name
)
def test_build_plan_scans_large_tables_at_most_once(
    spark, small_sample, dataset, capsys, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    dataset.build(open_tables(spark, small_sample)).explain()
    plan = capsys.readouterr().out
    assert small_sample in plan
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|SinglePartition|Broadcast", plan
    )
    for table in ("movements", "operation_headers", "stock_balances"):
        assert plan.count(f"/{table}.parquet") <= 1
