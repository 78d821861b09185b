"""Order-level rollups of the child tables.

Each rollup reduces a child table to one row per ``order_id`` before it is
joined to orders, so no join fans out.  The aggregations combine map-side
first, so even an order with a very large number of lines is summed on every
executor before one partial row per executor is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import whole_days


def order_item_rollup(items: DataFrame) -> DataFrame:
    """Lines, total price and total freight per order (sums skip nulls; all-null gives null)."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("num_items"),
        F.sum("price").alias("total_item_price"),
        F.sum("freight_value").alias("total_freight_value"),
    )


def order_values(items: DataFrame) -> DataFrame:
    """Per order, price sum plus freight sum: the revenue an order contributes.

    Null when either sum is null.  Orders without lines have no row.
    """
    return order_item_rollup(items).select(
        "order_id", (F.col("total_item_price") + F.col("total_freight_value")).alias("order_value")
    )


def order_payment_rollup(payments: DataFrame) -> DataFrame:
    """Amount paid, most installments and the most frequent payment method per order.

    The method counts payment rows, not money; null types are ignored and a tie
    goes to the type that sorts first by character code.
    """
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.max("payment_installments").alias("max_installments"),
        F.mode("payment_type", deterministic=True).alias("payment_type"),
    )


def review_recency_key():
    """Ordering of reviews of one order, greatest = latest.

    An undated review counts as later than any dated one; ties go to the later
    answer (a null answer losing, as nulls sort lowest), then the greater id.
    """
    return F.struct(
        F.col("review_creation_date").isNull(),
        F.col("review_creation_date"),
        F.col("review_answer_timestamp"),
        F.col("review_id"),
    )


def latest_review(reviews: DataFrame) -> DataFrame:
    """Score and creation date of each order's latest review."""
    latest = reviews.groupBy("order_id").agg(
        F.max_by(F.struct("review_score", "review_creation_date"), review_recency_key()).alias("_latest")
    )
    return latest.select("order_id", "_latest.review_score", "_latest.review_creation_date")


def delivery_delay(orders: DataFrame) -> DataFrame:
    """Whole days from promised to actual delivery per order; negative means early."""
    return orders.select(
        "order_id",
        whole_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("delivery_delay_days"),
    )
