"""Every warehouse job by name, each a function of (spark, source_dir)."""

from __future__ import annotations

from storeledger.plans import (
    batch_load, checks, customers, dds, exports, loads, mart_versions, members, normalized_store, products, quality_results, sales_marts, till, web,
)

JOBS = {
    "cast_till_lines": till.cast_till_lines,
    "dedupe_till_lines": till.dedupe_till_lines,
    "quarantine_till_lines": till.quarantine_till_lines,
    "load_nds_receipt_lines": till.sales_lines,
    "nds_receipts": till.nds_receipts,
    "quality_gate": till.quality_gate,
    "quality_by_export_file": till.quality_by_export_file,
    "fill_missing_unit_price": till.fill_missing_unit_price,
    "load_nds_products": products.load_nds_products,
    "products_bought_together": customers.products_bought_together,
    "like_for_like_growth": customers.like_for_like_growth,
    "member_value_segments": customers.member_value_segments,
    "cohort_retention": customers.cohort_retention,
    "peak_parallel_loads": loads.peak_parallel_loads,
    "load_nds_members": members.load_nds_members,
    "store_quality_results": quality_results.store_quality_results,
    "load_dds_fact_web_orders": dds.load_dds_fact_web_orders,
    "kpi_summary": sales_marts.kpi_summary,
    "revenue_rollup_city_shop": sales_marts.revenue_rollup_city_shop,
    "daily_revenue_series": sales_marts.daily_revenue_series,
    "monthly_revenue_change": sales_marts.monthly_revenue_change,
    "ytd_and_moving_average": sales_marts.ytd_and_moving_average,
    "top_products_per_category": sales_marts.top_products_per_category,
    "shop_revenue_share": sales_marts.shop_revenue_share,
    "category_by_weekday_crosstab": sales_marts.category_by_weekday_crosstab,
    "returns_by_category": sales_marts.returns_by_category,
    "refresh_daily_mart": dds.refresh_daily_mart,
    "card_share_by_shop_month": sales_marts.card_share_by_shop_month,
    "hourly_traffic_profile": sales_marts.hourly_traffic_profile,
    "describe_receipt_values": sales_marts.describe_receipt_values,
    "receipt_value_histogram": sales_marts.receipt_value_histogram,
    "correlate_line_measures": sales_marts.correlate_line_measures,
    "flag_price_outliers": sales_marts.flag_price_outliers,
    "products_never_sold": sales_marts.products_never_sold,
    "price_vs_list_asof": sales_marts.price_vs_list_asof,
    "payment_type_counts": sales_marts.payment_type_counts,
    "clean_member_text": members.clean_member_text,
    "member_row_hash": members.member_row_hash,
    "member_quality_checks": members.member_quality_checks,
    "diff_member_snapshots": members.diff_member_snapshots,
    "member_churn_by_snapshot": members.member_churn_by_snapshot,
    "load_member_history": members.load_member_history,
    "member_tier_at_sale": members.member_tier_at_sale,
    "mart_member_tier_sales": members.mart_member_tier_sales,
    "load_status_dashboard": loads.load_status_dashboard,
    "latest_step_status": loads.latest_step_status,
    "pending_batches": loads.pending_batches,
    "row_flow": loads.row_flow,
    "batch_freshness": loads.batch_freshness,
    "duplicate_deliveries": loads.duplicate_deliveries,
    "step_failure_reasons": loads.step_failure_reasons,
    "reconcile_log_to_staging": loads.reconcile_log_to_staging,
    "late_line_report": loads.late_line_report,
    "candidate_keys_till_lines": checks.candidate_keys_till_lines,
    "check_till_dependencies": checks.check_till_dependencies,
    "check_unique_keys": checks.check_unique_keys,
    "orphan_references": checks.orphan_references,
    "data_dictionary": checks.data_dictionary,
    "profile_till_lines": checks.profile_till_lines,
    "dim_product": products.dim_product,
    "dim_date": dds.dim_date,
    "dim_shop": dds.dim_shop,
    "dim_line_flags": dds.dim_line_flags,
    "load_dds_fact_sales": dds.load_dds_fact_sales,
    "flagship_revenue_by_city_year": dds.flagship_revenue_by_city_year,
    "reconcile_nds_to_fact": dds.reconcile_nds_to_fact,
    "profile_till_lines_approx": checks.profile_till_lines_approx,
    "describe_receipt_values_approx": sales_marts.describe_receipt_values_approx,
    "distinct_cards_per_shop_approx": sales_marts.distinct_cards_per_shop_approx,
    "web_order_lines": web.web_order_lines,
    "upsert_web_orders": web.upsert_web_orders,
    "web_order_status_funnel": web.web_order_status_funnel,
    "union_sales_channels": web.union_sales_channels,
    "channel_mix_monthly": web.channel_mix_monthly,
    "web_page_quality": web.web_page_quality,
    "export_dashboard_extract": exports.export_dashboard_extract,
    "verify_nds_lossless": exports.verify_nds_lossless,
    "run_batch_load": batch_load.run_batch_load,
    "incremental_loads": batch_load.incremental_loads,
    "mart_version_changes": mart_versions.mart_version_changes,
    "load_normalized_store": normalized_store.load_normalized_store,
}
