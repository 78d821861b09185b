"""Regional performance: per-state metrics, state centroids and seller-to-buyer flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import is_delivered, rounded_ratio, whole_days
from marketlens.operators.rollups import latest_review, order_values
from marketlens.sources.tables import Marketplace

COORDINATE_TYPE = "decimal(10,6)"


def state_metrics_of(
    orders: DataFrame, customers: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Per customer state over delivered orders: revenue, orders, mean delay and mean score."""
    delivered = orders.where(is_delivered()).select(
        "order_id",
        "customer_id",
        whole_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("delay"),
    )
    per_order = (
        delivered.join(order_values(items), "order_id", "left")
        .join(latest_review(reviews).select("order_id", "review_score"), "order_id", "left")
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    )
    return per_order.groupBy("customer_state").agg(
        F.sum("order_value").cast("decimal(31,2)").alias("revenue"),
        # One row per order: the joins above are to sides unique on their keys.
        F.count(F.lit(1)).alias("num_orders"),
        rounded_ratio(F.sum("delay"), F.count("delay")).alias("avg_delivery_delay_days"),
        rounded_ratio(F.sum("review_score"), F.count("review_score")).alias("avg_review_score"),
    )


def state_centroids_of(geolocation: DataFrame) -> DataFrame:
    """Plain mean of each state's de-duplicated samples, each first rounded to 6 places.

    No outlier is removed.  A coordinate that does not fit decimal(10,6)
    counts as missing here (the load reports it as a conformance violation).
    """
    lat = F.col("geolocation_lat").try_cast(COORDINATE_TYPE)
    lng = F.col("geolocation_lng").try_cast(COORDINATE_TYPE)
    return (
        geolocation.select(F.col("geolocation_state").alias("state"), lat.alias("lat"), lng.alias("lng"))
        .groupBy("state")
        .agg(
            rounded_ratio(F.sum("lat"), F.count("lat"), places=6).cast(COORDINATE_TYPE).alias("lat"),
            rounded_ratio(F.sum("lng"), F.count("lng"), places=6).cast(COORDINATE_TYPE).alias("lng"),
        )
    )


def state_performance_of(metrics: DataFrame, centroids: DataFrame) -> DataFrame:
    """State metrics with coordinates where known, highest revenue first.

    Both sides hold one row per distinct state text; adaptive execution
    broadcasts the centroids once it has measured them as small.
    """
    return (
        metrics.withColumnRenamed("customer_state", "state")
        .join(centroids, "state", "left")
        .select("state", "revenue", "num_orders", "avg_delivery_delay_days", "avg_review_score", "lat", "lng")
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("state").asc_nulls_last())
    )


def state_map_points_of(performance: DataFrame) -> DataFrame:
    return performance.dropna(subset=["lat", "lng"])


def seller_customer_state_flow_of(
    items: DataFrame, sellers: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Delivered lines per (seller state, customer state), with mean delay over their distinct orders.

    Lines are first reduced to one row per pair and order, so the delay of an
    order counts once however many of its lines share the pair.
    """
    delivered = orders.where(is_delivered()).select(
        "order_id",
        "customer_id",
        whole_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("delay"),
    ).join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    lines = items.select("order_id", "seller_id").join(
        sellers.select("seller_id", "seller_state"), "seller_id", "left"
    )
    per_pair_order = (
        lines.join(delivered, "order_id")
        .groupBy("seller_state", "customer_state", "order_id")
        .agg(F.count(F.lit(1)).alias("_lines"), F.max("delay").alias("delay"))
    )
    return per_pair_order.groupBy("seller_state", "customer_state").agg(
        F.sum("_lines").alias("num_lines"),
        F.count(F.lit(1)).alias("num_orders"),
        rounded_ratio(F.sum("delay"), F.count("delay")).alias("avg_delivery_delay_days"),
    )


def _performance(m: Marketplace) -> DataFrame:
    metrics = state_metrics_of(m.delivered_orders, m.customers, m.items, m.reviews)
    return state_performance_of(metrics, state_centroids_of(m.geolocation))


# Jobs over a folder of tables.

def state_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return state_metrics_of(m.delivered_orders, m.customers, m.items, m.reviews)


def state_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_centroids_of(Marketplace(spark, base_dir).geolocation)


def state_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return _performance(Marketplace(spark, base_dir))


def state_map_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_map_points_of(_performance(Marketplace(spark, base_dir)))


def seller_customer_state_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return seller_customer_state_flow_of(
        m.items, m.lookup("sellers", "seller_id", "seller_state"), m.delivered_orders, m.customers
    )
