"""The jobs that the command line offers by name."""

from __future__ import annotations

from collections.abc import Callable

from retailmart.analytics import (
    customers,
    growth,
    products,
    rates,
    sales,
    stock,
    targets,
)
from retailmart.datasets import volume
from retailmart.datasets.products import product_sales_totals
from retailmart.identity import accounts, duplicates, golden
from retailmart.maintenance.parties import extract_party_history
from retailmart.models.anomalies import unusual_operations
from retailmart.models.forecast import forecast_sku_volume, forecast_store_sales
from retailmart.models.product_groups import predict_product_group
from retailmart.models.propensity import repurchase_propensity
from retailmart.models.recommendations import product_recommendations
from retailmart.models.segments import customer_segments
from retailmart.models.stock_policies import tune_stock_policies
from retailmart.monitoring import runs, snapshots
from retailmart.quality import keys, master_data, postings, profiles, timing, validation
from retailmart.sinks.delimited import export_contacts
from retailmart.streaming.rates import current_rates
from retailmart.streaming.runs import run_progress
from retailmart.streaming.sales import (
    campaign_lines,
    customer_visits,
    daily_sales,
    land_sales,
)
from retailmart.streaming.targets import distinct_targets, target_alerts


def _index_by_name(*jobs: Callable) -> dict[str, Callable]:
    return {job.__name__: job for job in jobs}


# Each takes a session and a source, and returns a table.
REPORTS = _index_by_name(
    product_sales_totals,
    volume.extract_recent_movements,
    volume.extract_sales_volume,
    volume.select_top_skus,
    volume.weekly_volume_series,
    export_contacts,
    extract_party_history,
    sales.sales_rollup,
    sales.store_daily_trend,
    sales.top_products_per_store,
    sales.campaign_results,
    sales.discount_audit,
    sales.approx_ticket_quantiles,
    growth.like_for_like_sales,
    growth.sales_bridge,
    targets.store_target_attainment,
    targets.seller_target_attainment,
    products.product_abc,
    products.collection_sell_through,
    products.size_curves,
    products.products_bought_together,
    products.match_returns,
    stock.inventory_value_by_store,
    stock.currency_exposure,
    stock.replenishment_needs,
    stock.stock_cover,
    stock.stock_transfers,
    customers.customer_day_tickets,
    customers.customer_rfm,
    customers.cohort_retention,
    customers.seller_portfolios,
    customers.upcoming_celebrations,
    customers.approx_active_customers,
    rates.latest_rates,
    rates.daily_rates,
    rates.convert_currency_as_of,
    accounts.account_roots,
    accounts.account_tree_sales,
    duplicates.similar_party_names,
    duplicates.party_identity_clusters,
    golden.golden_party_records,
    golden.party_crosswalk,
    validation.validate_movements,
    keys.orphan_codes,
    keys.repeated_lookup_keys,
    keys.sales_reconciliation,
    postings.missing_operations,
    postings.double_postings,
    postings.barcode_conflicts,
    master_data.suspect_quotes,
    master_data.contact_coverage,
    timing.posting_delays,
    timing.target_period_faults,
    profiles.approx_source_profile,
    profiles.approx_hot_keys,
    runs.run_summary,
    runs.transfer_summary,
    runs.run_history,
    runs.run_results,
    runs.overlapping_runs,
    snapshots.snapshot_freshness,
    snapshots.dataset_metrics,
    snapshots.row_count_drops,
    forecast_sku_volume,
    forecast_store_sales,
    customer_segments,
    repurchase_propensity,
    product_recommendations,
    predict_product_group,
    unusual_operations,
    tune_stock_policies,
)

# Each takes a session, a source, an inbox and an output folder, and returns a job to start.
STREAMS = _index_by_name(
    land_sales,
    daily_sales,
    campaign_lines,
    customer_visits,
    current_rates,
    distinct_targets,
    target_alerts,
    run_progress,
)
