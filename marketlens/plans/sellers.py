"""Seller scorecards: shipping punctuality, revenue and review scores.

One seller may carry a tenth or more of all order lines.  Every per-seller
figure is an aggregation with a map-side partial step, so that seller's lines
are summed on each executor and only one partial row per executor is
shuffled.  Review scores weight each line by each review of its order; rather
than joining lines to reviews (which multiplies rows within an order), lines
are counted per (order, seller) and reviews summed per order, and the two
one-row-per-order sides are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import is_delivered, month_start, rounded_ratio
from marketlens.sources.tables import Marketplace

MIN_SCORECARD_ORDERS = 5
TOP_SELLER_COUNT = 10


def late_rate_columns():
    """Late lines (carrier date strictly after the limit) as a percentage of lines with a carrier date.

    Expects ``order_delivered_carrier_date`` and ``shipping_limit_date``.  A
    null limit counts in the divisor but is never late.
    """
    carrier, limit = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    late = F.count_if(carrier > limit)
    shipped = F.count_if(carrier.isNotNull())
    return [rounded_ratio(late, shipped, times=100).alias("late_shipment_rate_pct")]


def seller_shipping_of(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller over delivered orders: distinct orders, item revenue and late-shipment rate."""
    delivered = orders.where(is_delivered()).select("order_id", "order_delivered_carrier_date")
    return (
        items.join(delivered, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count_distinct("order_id").alias("num_orders"),
            F.sum("price").alias("total_revenue"),
            *late_rate_columns(),
        )
    )


def seller_reviews_of(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean review score per seller, each order line weighted by each review of its order."""
    lines = items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("_lines"))
    per_order = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("_score_sum"), F.count("review_score").alias("_score_n")
    )
    pairs = lines.join(per_order, "order_id")
    return pairs.groupBy("seller_id").agg(
        rounded_ratio(
            F.sum(F.col("_lines") * F.col("_score_sum")), F.sum(F.col("_lines") * F.col("_score_n"))
        ).alias("avg_review_score")
    )


def seller_scorecard_of(shipping: DataFrame, seller_scores: DataFrame, min_orders: int = MIN_SCORECARD_ORDERS):
    """Sellers with at least ``min_orders`` delivered orders, with their review mean, by revenue."""
    return (
        shipping.where(F.col("num_orders") >= min_orders)
        .join(seller_scores, "seller_id", "left")
        .select("seller_id", "num_orders", "total_revenue", "late_shipment_rate_pct", "avg_review_score")
        .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("seller_id").asc_nulls_last())
    )


def top_by(scorecard: DataFrame, metric: str, k: int = TOP_SELLER_COUNT) -> DataFrame:
    """The ``k`` scorecard rows with the highest ``metric``, nulls last, ties by seller id."""
    return scorecard.orderBy(F.col(metric).desc_nulls_last(), F.col("seller_id").asc_nulls_last()).limit(k)


def _scorecard(m: Marketplace) -> DataFrame:
    return seller_scorecard_of(seller_shipping_of(m.items, m.delivered_orders), seller_reviews_of(m.items, m.reviews))


# Jobs over a folder of tables.

def seller_shipping(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return seller_shipping_of(m.items, m.delivered_orders)


def seller_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return seller_reviews_of(m.items, m.reviews)


def seller_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scorecard(Marketplace(spark, base_dir))


def top_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_by(_scorecard(Marketplace(spark, base_dir)), "total_revenue")


def worst_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_by(_scorecard(Marketplace(spark, base_dir)), "late_shipment_rate_pct")


def seller_monthly_growth_of(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: delivered item revenue and the change from the seller's previous active month.

    Lines are summed per (seller, month) first; the window then runs over at
    most one row per month of each seller, so even the largest seller's
    partition is bounded by the calendar.
    """
    delivered = orders.where(is_delivered()).select("order_id", "order_purchase_timestamp")
    monthly = (
        items.join(delivered, "order_id")
        .groupBy("seller_id", month_start("order_purchase_timestamp").alias("order_month"))
        .agg(F.sum("price").alias("revenue"), F.count_distinct("order_id").alias("num_orders"))
    )
    w = Window.partitionBy("seller_id").orderBy(F.col("order_month").asc_nulls_last())
    prev = F.lag("revenue").over(w)
    return monthly.select(
        "seller_id", "order_month", "revenue", "num_orders", prev.alias("prev_month_revenue")
    ).select(
        "seller_id",
        "order_month",
        "revenue",
        "num_orders",
        "prev_month_revenue",
        rounded_ratio(
            F.col("revenue") - F.col("prev_month_revenue"), "prev_month_revenue", times=100, denominator_scale=2
        ).alias("pct_change"),
    )


def seller_monthly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return seller_monthly_growth_of(m.items, m.delivered_orders)
