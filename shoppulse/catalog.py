"""Catalog of the batch queries by name, for the command line and for tests."""

from __future__ import annotations

from shoppulse.plans import (
    alerting, backfill, buyers, collection, commerce, device_tables, reports, sale_index, visits)

BATCH_QUERIES = {
    "collect_app_logs": collection.collect_app_logs,
    "log_rejects": collection.log_rejects,
    "log_routing_audit": collection.log_routing_audit,
    "route_change_log": collection.route_change_log,
    "change_routing_audit": collection.change_routing_audit,
    "duplicate_delivery_report": collection.duplicate_delivery_report,
    "late_log_report": collection.late_log_report,
    "ingest_orders": commerce.ingest_orders,
    "order_rejects": commerce.order_rejects,
    "flag_first_orders": commerce.flag_first_orders,
    "buyer_first_orders": commerce.buyer_first_orders,
    "mark_known_buyers": commerce.mark_known_buyers,
    "new_buyer_revenue_by_day": commerce.new_buyer_revenue_by_day,
    "order_amount_history": commerce.order_amount_history,
    "order_revenue_by_province_day": commerce.order_revenue_by_province_day,
    "latest_users": commerce.latest_users,
    "order_lines": commerce.order_lines,
    "order_detail_orphans": commerce.order_detail_orphans,
    "sale_details": commerce.sale_details,
    "sale_keyword_matches": commerce.sale_keyword_matches,
    "sale_detail_search": commerce.sale_detail_search,
    "facet_shares": commerce.facet_shares,
    "page_sales": commerce.page_sales,
    "province_sales_map": commerce.province_sales_map,
    "user_sku_daily": commerce.user_sku_daily,
    "device_window_profiles": alerting.device_window_profiles,
    "alert_candidate_windows": alerting.alert_candidate_windows,
    "coupon_abuse_alerts": alerting.coupon_abuse_alerts,
    "alerts_by_day": alerting.alerts_by_day,
    "alert_device_history": alerting.alert_device_history,
    "alerted_account_orders": alerting.alerted_account_orders,
    "coupon_claims_by_item": alerting.coupon_claims_by_item,
    "realtime_totals": reports.realtime_totals,
    "hourly_dau_comparison": reports.hourly_dau_comparison,
    "hourly_order_amount_comparison": reports.hourly_order_amount_comparison,
    "hourly_maps_report": reports.hourly_maps_report,
    "daily_kpi_history": reports.daily_kpi_history,
    "province_activity_by_day": reports.province_activity_by_day,
    "export_dau_documents": backfill.export_dau_documents,
    "backfill_dau": backfill.backfill_dau,
    "order_status_history": commerce.order_status_history,
    "net_revenue_by_day": commerce.net_revenue_by_day,
    "products_bought_together": commerce.products_bought_together,
    "alert_precision_by_account": alerting.alert_precision_by_account,
    "coupon_abuse_rings": alerting.coupon_abuse_rings,
    "load_active_devices": device_tables.load_active_devices,
    "refresh_sale_index": sale_index.refresh_sale_index,
    "sale_word_index": sale_index.sale_word_index,
    "user_profile_history": buyers.user_profile_history,
    "buyer_segments": buyers.buyer_segments,
    "recommend_products": buyers.recommend_products,
    "order_amount_check": buyers.order_amount_check,
    "app_sessions": visits.app_sessions,
    "order_revenue_by_channel": visits.order_revenue_by_channel,
}
