"""Report jobs: recompute every result set of the dashboard or of the analysis script.

The cleaned tables are written once to the run's folder and every result is
computed from that copy, so the de-duplication shuffles run once per report
rather than once per result.  Results that build on an earlier one read it
from where it was written.  Each result is written as its own table; the
job returns one row per result with its row count and location.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.customers import customer_rfm_of, repeat_purchase_rate_of, rfm_segments_of
from marketlens.plans.customers import segment_counts_of, segment_revenue_of
from marketlens.plans.delivery import delivery_vs_reviews_of
from marketlens.plans.geography import state_centroids_of, state_map_points_of, state_metrics_of, state_performance_of
from marketlens.plans.products import category_lookup, lines_with_category, top_categories_of
from marketlens.plans.revenue import monthly_revenue_of, revenue_kpis_of
from marketlens.plans.sellers import seller_reviews_of, seller_scorecard_of, seller_shipping_of, top_by
from marketlens.sources.store import new_run_dir
from marketlens.sources.tables import Marketplace

# Takes the cleaned tables and a function that reads an earlier result by its name.
Result = Callable[[Marketplace, Callable[[str], DataFrame]], DataFrame]


def _segments(m: Marketplace, _written: Callable | None = None) -> DataFrame:
    return rfm_segments_of(customer_rfm_of(m.orders, m.customers, m.items))


def _performance(m: Marketplace, _written: Callable | None = None) -> DataFrame:
    return state_performance_of(
        state_metrics_of(m.orders, m.customers, m.items, m.reviews), state_centroids_of(m.geolocation)
    )


def _scorecard(m: Marketplace, _written: Callable | None = None) -> DataFrame:
    return seller_scorecard_of(seller_shipping_of(m.items, m.orders), seller_reviews_of(m.items, m.reviews))


# What the dashboard shows, page by page.
DASHBOARD: dict[str, Result] = {
    "monthly_revenue": lambda m, _: monthly_revenue_of(m.orders, m.items),
    "revenue_kpis": lambda m, written: revenue_kpis_of(written("monthly_revenue")),
    "rfm_segments": _segments,
    "segment_counts": lambda m, written: segment_counts_of(written("rfm_segments")),
    "segment_revenue": lambda m, written: segment_revenue_of(written("rfm_segments")),
    "top_categories": lambda m, _: top_categories_of(lines_with_category(m.items, category_lookup(m), m.translation)),
    "delivery_vs_reviews": lambda m, _: delivery_vs_reviews_of(m.orders, m.reviews),
    "state_map_points": lambda m, _: state_map_points_of(_performance(m)),
    "seller_scorecard": _scorecard,
    "top_sellers": lambda m, written: top_by(written("seller_scorecard"), "total_revenue"),
    "worst_sellers": lambda m, written: top_by(written("seller_scorecard"), "late_shipment_rate_pct"),
}

# What the standalone analysis script computes.
ANALYSIS: dict[str, Result] = {
    "rfm_segments": _segments,
    "repeat_purchase_rate": lambda m, _: repeat_purchase_rate_of(m.orders, m.customers),
    "state_performance": _performance,
    "seller_scorecard": _scorecard,
}


def run_report(spark: SparkSession, base_dir: str, results: dict[str, Result], folder: str) -> DataFrame:
    """Write each result under ``folder`` and return (result_name, rows, path) per result."""
    cleaned = Marketplace(spark, base_dir).materialize(f"{folder}/tables")

    def path_of(name: str) -> str:
        return f"{folder}/results/{name}"

    def written(name: str) -> DataFrame:
        return spark.read.parquet(path_of(name))

    summary = []
    for name, build in results.items():
        build(cleaned, written).write.mode("errorifexists").parquet(path_of(name))
        summary.append((name, written(name).count(), path_of(name)))
    return spark.createDataFrame(summary, "result_name string, rows bigint, path string")


def dashboard_refresh(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    return run_report(spark, base_dir, DASHBOARD, folder or new_run_dir(spark, "dashboard_refresh"))


def analysis_report(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    return run_report(spark, base_dir, ANALYSIS, folder or new_run_dir(spark, "analysis_report"))
