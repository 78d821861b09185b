"""Run one job over a folder of tables from the command line.

    python -m marketlens monthly_revenue /data/marketplace --show 20
    python -m marketlens seller_scorecard /data/marketplace --out /data/results/scorecard

``--out`` writes the result as Parquet to a new folder; otherwise the first
rows are printed.  ``--list`` names every job.
"""

from __future__ import annotations

import argparse
import sys

from marketlens.plans import (
    approx,
    backlog,
    cities,
    complaints,
    customers,
    delivery,
    demand,
    geography,
    history,
    ingest,
    load,
    logistics,
    mart,
    models,
    products,
    profile,
    quality,
    quarantine,
    recommendations,
    reports,
    revenue,
    sellers,
    sql_jobs,
)
from marketlens.session import build_session

JOBS = {
    "monthly_revenue": revenue.monthly_revenue,
    "revenue_kpis": revenue.revenue_kpis,
    "monthly_payment_type_pivot": revenue.monthly_payment_type_pivot,
    "monthly_cohort_retention": revenue.monthly_cohort_retention,
    "order_item_rollup": mart.order_item_rollup_job,
    "order_payment_rollup": mart.order_payment_rollup_job,
    "latest_review": mart.latest_review_job,
    "delivery_delay": mart.delivery_delay_job,
    "order_summary": mart.order_summary,
    "customer_rfm": customers.customer_rfm,
    "rfm_segments": customers.rfm_segments,
    "segment_counts": customers.segment_counts,
    "segment_revenue": customers.segment_revenue,
    "repeat_purchase_rate": customers.repeat_purchase_rate,
    "days_to_next_order": customers.days_to_next_order,
    "retention_followup_candidates": customers.retention_followup_candidates,
    "one_time_buyer_revenue_share": customers.one_time_buyer_revenue_share,
    "top_categories": products.top_categories,
    "category_revenue_share": products.category_revenue_share,
    "category_rank_by_state": products.category_rank_by_state,
    "top_category_seller_late_rate": products.top_category_seller_late_rate,
    "delivery_vs_reviews": delivery.delivery_vs_reviews,
    "score_by_payment_type": delivery.score_by_payment_type,
    "score_by_order_size": delivery.score_by_order_size,
    "score_by_category": delivery.score_by_category,
    "delay_score_correlation": delivery.delay_score_correlation,
    "state_metrics": geography.state_metrics,
    "state_centroids": geography.state_centroids,
    "state_performance": geography.state_performance,
    "state_map_points": geography.state_map_points,
    "seller_customer_state_flow": geography.seller_customer_state_flow,
    "seller_shipping": sellers.seller_shipping,
    "seller_reviews": sellers.seller_reviews,
    "seller_scorecard": sellers.seller_scorecard,
    "top_sellers": sellers.top_sellers,
    "worst_sellers": sellers.worst_sellers,
    "data_quality_report": quality.data_quality_report,
    "dq_status_profile": quality.dq_status_profile,
    "dq_orphan_orders": quality.dq_orphan_orders,
    "dq_orphan_item_products": quality.dq_orphan_item_products,
    "dq_orphan_item_sellers": quality.dq_orphan_item_sellers,
    "dq_orphan_payments": quality.dq_orphan_payments,
    "dq_orphan_reviews": quality.dq_orphan_reviews,
    "dq_duplicate_orders": quality.dq_duplicate_orders,
    "dq_nonpositive_prices": quality.dq_nonpositive_prices,
    "dq_negative_payments": quality.dq_negative_payments,
    "dq_delivered_before_purchase": quality.dq_delivered_before_purchase,
    "dq_review_score_range": quality.dq_review_score_range,
    "dq_missing_purchase_time": quality.dq_missing_purchase_time,
    "enforce_primary_keys": quality.enforce_primary_keys,
    "enforce_foreign_keys": quality.enforce_foreign_keys,
    "enforce_not_null": quality.enforce_not_null,
    "enforce_checks": quality.enforce_checks,
    "conform_schema": quality.conform_schema,
    "dedupe_rows": ingest.dedupe_rows,
    "dedupe_reviews_by_id": ingest.dedupe_reviews_by_id,
    "missing_categories": ingest.missing_categories,
    "patch_categories": ingest.patch_categories,
    "load_audit": load.load_audit,
    "load_raw_tables": load.load_raw_tables,
    "sql_source": sql_jobs.sql_source_job,
    "approx_distinct_buyers_by_month": approx.approx_distinct_buyers_by_month,
    "approx_delivery_delay_quantiles": approx.approx_delivery_delay_quantiles,
    "approx_top_products": approx.approx_top_products,
    "rfm_cluster_segments": models.rfm_cluster_segments,
    "late_delivery_risk_model": models.late_delivery_risk_model,
    "review_score_drivers": models.review_score_drivers,
    "repeat_purchase_propensity": models.repeat_purchase_propensity,
    "dashboard_refresh": reports.dashboard_refresh,
    "analysis_report": reports.analysis_report,
    "category_delivery_delay": delivery.category_delivery_delay,
    "review_response_time": delivery.review_response_time,
    "payment_installment_profile": revenue.payment_installment_profile,
    "seller_monthly_growth": sellers.seller_monthly_growth,
    "shipping_distance_profile": logistics.shipping_distance_profile,
    "delivery_promise_by_route": logistics.delivery_promise_by_route,
    "delivery_stage_times": logistics.delivery_stage_times,
    "freight_share_by_state": logistics.freight_share_by_state,
    "state_category_late_share": logistics.state_category_late_share,
    "payment_reconciliation": complaints.payment_reconciliation,
    "low_score_words": complaints.low_score_words,
    "quarantine_load": quarantine.quarantine_load,
    "product_recommendations": recommendations.product_recommendations,
    "order_history_features": history.order_history_features,
    "daily_order_backlog": backlog.daily_order_backlog,
    "column_profile": profile.column_profile,
    "unify_city_names": cities.unify_city_names,
    "category_demand_forecast": demand.category_demand_forecast,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session(f"marketlens-{args.job}")
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
