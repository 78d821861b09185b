"""Delivery punctuality against review scores.

Each delivered order carries its whole-day delay and the score of its latest
review; every breakdown below is one aggregation over that order-level set.
Means are exact: integer sums and counts, divided and rounded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import is_delivered, rounded_ratio, whole_days
from marketlens.operators.rollups import latest_review, order_item_rollup, order_payment_rollup
from marketlens.plans.products import category_lookup, lines_with_category
from marketlens.sources.tables import Marketplace

# Delay buckets, checked in this order (first match wins).
BUCKET_NOT_DELIVERED = "Not Delivered"
BUCKET_VERY_EARLY = "Very Early (7+ days)"
BUCKET_EARLY = "Early"
BUCKET_ON_TIME = "On Time"
BUCKET_LATE = "Late"


def delivered_with_score(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delivered orders with their whole-day delay and latest review score (null if unreviewed)."""
    delivered = orders.where(is_delivered()).select(
        "order_id",
        whole_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("delivery_delay_days"),
    )
    return delivered.join(latest_review(reviews).select("order_id", "review_score"), "order_id", "left")


def score_summary(df: DataFrame, *keys) -> DataFrame:
    """Orders and mean non-null score per key, best score first (nulls first)."""
    return (
        df.groupBy(*keys)
        .agg(
            rounded_ratio(F.sum("review_score"), F.count("review_score")).alias("avg_review_score"),
            F.count(F.lit(1)).alias("num_orders"),
        )
        .orderBy(F.col("avg_review_score").desc_nulls_first(), *[F.col(k).asc_nulls_last() for k in keys])
    )


def delay_bucket(delay: str = "delivery_delay_days"):
    d = F.col(delay)
    return (
        F.when(d.isNull(), BUCKET_NOT_DELIVERED)
        .when(d <= -7, BUCKET_VERY_EARLY)
        .when(d < 0, BUCKET_EARLY)
        .when(d == 0, BUCKET_ON_TIME)
        .otherwise(BUCKET_LATE)
    )


def delivery_vs_reviews_of(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    scored = delivered_with_score(orders, reviews).withColumn("delivery_bucket", delay_bucket())
    return score_summary(scored, "delivery_bucket").select("delivery_bucket", "avg_review_score", "num_orders")


def score_by_payment_type_of(orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    scored = delivered_with_score(orders, reviews).join(
        order_payment_rollup(payments).select("order_id", "payment_type"), "order_id", "left"
    )
    return score_summary(scored, "payment_type").select("payment_type", "avg_review_score", "num_orders")


def score_by_order_size_of(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    scored = delivered_with_score(orders, reviews).join(
        order_item_rollup(items).select("order_id", "num_items"), "order_id", "left"
    )
    return score_by_key(scored, "num_items")


def score_by_key(scored: DataFrame, key: str) -> DataFrame:
    return score_summary(scored, key).select(key, "avg_review_score", "num_orders")


def score_by_category_of(
    orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Per English category: its delivered orders and their mean score, each order once."""
    order_cats = lines_with_category(items, products, translation).select("order_id", "category").distinct()
    scored = delivered_with_score(orders, reviews).join(order_cats, "order_id")
    return score_by_key(scored, "category").select("category", "avg_review_score", "num_orders")


def delay_score_correlation_of(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Pearson correlation of whole-day delay and latest score over delivered orders having both."""
    both = delivered_with_score(orders, reviews).where(
        F.col("delivery_delay_days").isNotNull() & F.col("review_score").isNotNull()
    )
    r = F.corr(F.col("delivery_delay_days").cast("double"), F.col("review_score").cast("double"))
    return both.agg(F.count(F.lit(1)).alias("n"), r.alias("_r")).select(
        "n", F.when(~F.isnan("_r"), F.col("_r")).alias("correlation")
    )


# Jobs over a folder of tables.

def delivery_vs_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return delivery_vs_reviews_of(m.delivered_orders, m.reviews)


def score_by_payment_type(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return score_by_payment_type_of(m.delivered_orders, m.payments, m.reviews)


def score_by_order_size(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return score_by_order_size_of(m.delivered_orders, m.items, m.reviews)


def score_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return score_by_category_of(m.delivered_orders, m.items, category_lookup(m), m.translation, m.reviews)


def delay_score_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return delay_score_correlation_of(m.delivered_orders, m.reviews)


def category_delivery_delay_of(
    orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Per English category: delivered orders, mean whole-day delay and share delivered late.

    An order counts once in each distinct category its lines reach.  Late means
    at least one whole day after the promised date; the share is over orders
    with a known delay.
    """
    order_cats = lines_with_category(items, products, translation).select("order_id", "category").distinct()
    delays = orders.where(is_delivered()).select(
        "order_id",
        whole_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("delay"),
    )
    return (
        delays.join(order_cats, "order_id")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("num_orders"),
            rounded_ratio(F.sum("delay"), F.count("delay")).alias("avg_delivery_delay_days"),
            rounded_ratio(F.count_if(F.col("delay") > 0), F.count("delay"), times=100).alias("late_share_pct"),
        )
        .orderBy(F.col("avg_delivery_delay_days").desc_nulls_last(), "category")
    )


def review_response_time_of(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews, answered reviews and mean whole days from creation to answer."""
    days = whole_days("review_answer_timestamp", "review_creation_date")
    return (
        reviews.groupBy("review_score")
        .agg(
            F.count(F.lit(1)).alias("num_reviews"),
            F.count(days).alias("num_answered"),
            rounded_ratio(F.sum(days), F.count(days)).alias("avg_days_to_answer"),
        )
        .orderBy(F.col("review_score").asc_nulls_last())
    )


def category_delivery_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return category_delivery_delay_of(m.delivered_orders, m.items, category_lookup(m), m.translation)


def review_response_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_response_time_of(Marketplace(spark, base_dir).reviews)
