"""Revenue over time: monthly trend, headline figures, payment mix and cohorts.

Revenue here is the price plus freight of the lines of delivered orders
(payments play no part).  The per-month aggregates are partial-then-final
hash aggregations; the only unpartitioned window (the previous-month lag)
sees one row per month, so its size is bounded by the calendar, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import is_delivered, month_start, rounded_ratio
from marketlens.operators.rollups import order_values
from marketlens.sources.tables import Marketplace

# Payment types that get their own column in the monthly pivot.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")


def delivered_order_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered orders with their purchase time and value (null without lines)."""
    delivered = orders.where(is_delivered()).select("order_id", "order_purchase_timestamp")
    return delivered.join(order_values(items), "order_id", "left")


def monthly_revenue_of(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered revenue per purchase month with the previous row's revenue and % change.

    A null purchase time forms its own month, sorted last.  Empty months are
    not filled, so "previous" is the previous row.
    """
    per_month = (
        delivered_order_values(orders, items)
        .groupBy(month_start("order_purchase_timestamp").alias("order_month"))
        .agg(F.sum("order_value").alias("revenue"))
    )
    w = Window.orderBy(F.col("order_month").asc_nulls_last())
    prev = F.lag("revenue").over(w)
    return (
        per_month.select("order_month", "revenue", prev.alias("prev_month_revenue"))
        .select(
            "order_month",
            "revenue",
            "prev_month_revenue",
            rounded_ratio(
                F.col("revenue") - F.col("prev_month_revenue"),
                "prev_month_revenue",
                times=100,
                denominator_scale=2,
            ).alias("pct_change_mom"),
        )
        .orderBy(F.col("order_month").asc_nulls_last())
    )


def revenue_kpis_of(monthly: DataFrame) -> DataFrame:
    """Total revenue, mean monthly revenue and the last row's % change, as one row."""
    return monthly.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
        rounded_ratio(F.sum("revenue"), F.count("revenue"), denominator_scale=0).alias("avg_monthly_revenue"),
        F.max_by(
            "pct_change_mom", F.struct(F.col("order_month").isNull(), F.col("order_month"))
        ).alias("latest_mom_change"),
    )


def monthly_payment_type_pivot_of(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Amount paid on delivered orders per purchase month, one column per payment type.

    The type list is fixed, so the pivot needs no extra pass to discover it.
    """
    delivered = orders.where(is_delivered()).select("order_id", "order_purchase_timestamp")
    return (
        payments.join(delivered, "order_id")
        .groupBy(month_start("order_purchase_timestamp").alias("order_month"))
        .pivot("payment_type", list(PAYMENT_TYPES))
        .agg(F.sum("payment_value"))
        .orderBy(F.col("order_month").asc_nulls_last())
    )


def monthly_cohort_retention_of(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People of each first-purchase cohort active in each later month.

    Months are reduced to one row per person and month first, so the cohort
    lookup and the distinct count work on that compact set.
    """
    person_months = (
        orders.where(is_delivered() & F.col("order_purchase_timestamp").isNotNull())
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id", F.trunc("order_purchase_timestamp", "month").alias("month"))
        .distinct()
    )
    cohorts = person_months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    return (
        person_months.join(cohorts, "customer_unique_id")
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since_first"),
        )
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .orderBy("cohort_month", "months_since_first")
    )


# Jobs over a folder of tables.

def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return monthly_revenue_of(m.delivered_orders, m.items)


def revenue_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return revenue_kpis_of(monthly_revenue_of(m.delivered_orders, m.items))


def monthly_payment_type_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return monthly_payment_type_pivot_of(m.delivered_orders, m.payments)


def monthly_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return monthly_cohort_retention_of(m.delivered_orders, m.customers)



def payment_installment_profile_of(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment rows of delivered orders per type and number of installments: orders, rows and amount."""
    delivered = orders.where(is_delivered()).select("order_id")
    return (
        payments.join(delivered, "order_id")
        .groupBy("payment_type", "payment_installments")
        .agg(
            F.count_distinct("order_id").alias("num_orders"),
            F.count(F.lit(1)).alias("num_payments"),
            F.sum("payment_value").alias("total_paid"),
        )
        .orderBy(F.col("payment_type").asc_nulls_last(), F.col("payment_installments").asc_nulls_last())
    )


def payment_installment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return payment_installment_profile_of(m.delivered_orders, m.payments)
