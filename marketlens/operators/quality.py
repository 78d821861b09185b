"""Data-quality checks over the loaded tables.

Each check returns the offending rows, so an empty result is a pass.  Orphan
checks are left-anti joins.  Repeats among the parents change nothing there,
so the parent may come as read: both sides then reach the join by a shuffle of
its own, and adaptive execution can split a parent that very many rows name.  A null reference matches nothing,
so it is reported as an orphan (unlike the foreign-key constraint, which lets
null pass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    keys = parent.select(F.col(parent_column).alias("_parent_key"))
    return child.join(keys, child[column] == keys["_parent_key"], "left_anti")


def dq_orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return _orphans(orders, "customer_id", customers, "customer_id").select("order_id", "customer_id")


def dq_orphan_item_products(items: DataFrame, products: DataFrame) -> DataFrame:
    return _orphans(items, "product_id", products, "product_id").select("order_id", "product_id")


def dq_orphan_item_sellers(items: DataFrame, sellers: DataFrame) -> DataFrame:
    return _orphans(items, "seller_id", sellers, "seller_id").select("order_id", "seller_id")


def dq_orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    return _orphans(payments, "order_id", orders, "order_id").select("order_id")


def dq_orphan_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    return _orphans(reviews, "order_id", orders, "order_id").select("order_id")


def dq_duplicate_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def dq_nonpositive_prices(items: DataFrame) -> DataFrame:
    return items.where(F.col("price") <= 0).select("order_id", "product_id", "price")


def dq_negative_payments(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("payment_value") < 0).select("order_id", "payment_value")


def dq_delivered_before_purchase(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")).select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date"
    )


def dq_review_score_range(reviews: DataFrame) -> DataFrame:
    score = F.col("review_score")
    return reviews.where((score < 1) | (score > 5)).select("review_id", "review_score")


def dq_missing_purchase_time(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_purchase_timestamp").isNull()).select("order_id")


def dq_status_profile(orders: DataFrame) -> DataFrame:
    """Orders per exact status text (null one row), largest first; informational."""
    return (
        orders.groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.col("order_count").desc(), F.col("order_status").asc_nulls_last())
    )


def quality_checks(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> dict[str, DataFrame]:
    """The eleven pass-or-fail checks, by name, in reporting order."""
    return {
        "dq_orphan_orders": dq_orphan_orders(orders, customers),
        "dq_orphan_item_products": dq_orphan_item_products(items, products),
        "dq_orphan_item_sellers": dq_orphan_item_sellers(items, sellers),
        "dq_orphan_payments": dq_orphan_payments(payments, orders),
        "dq_orphan_reviews": dq_orphan_reviews(reviews, orders),
        "dq_duplicate_orders": dq_duplicate_orders(orders),
        "dq_nonpositive_prices": dq_nonpositive_prices(items),
        "dq_negative_payments": dq_negative_payments(payments),
        "dq_delivered_before_purchase": dq_delivered_before_purchase(orders),
        "dq_review_score_range": dq_review_score_range(reviews),
        "dq_missing_purchase_time": dq_missing_purchase_time(orders),
    }


def data_quality_report(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per check: its name, the rows it returns and whether that is zero.

    Each check is reduced to a single count inside the cluster and the eleven
    one-row results are unioned, so the report is one job whose scans and
    exchanges Catalyst can share between checks reading the same table.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check_name"), "violations"
        )
        for name, df in checks.items()
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select("check_name", "violations", (F.col("violations") == 0).alias("passed"))
