"""The order-level mart: one row per order with its customer and child rollups.

Plan shape: the item, payment and review rollups are one row per order, so the
three left joins on ``order_id`` never fan out and share one partitioning of
the orders; the customers join, on ``customer_id``, re-partitions once (or
broadcasts, when adaptive execution measures the customers side as small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.rollups import (
    delivery_delay,
    latest_review,
    order_item_rollup,
    order_payment_rollup,
)
from marketlens.functions.expressions import whole_days
from marketlens.sources.store import new_run_dir, publish, write_table
from marketlens.sources.tables import Marketplace

ORDER_SUMMARY_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "delivery_delay_days",
    "num_items",
    "total_item_price",
    "total_freight_value",
    "order_total_value",
    "payment_type",
    "max_installments",
    "total_payment_value",
    "review_score",
)


def build_order_summary(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Every order with its customer, item, payment and latest-review rollups.

    Columns of an absent child stay null, never 0, and the order is kept.
    """
    item_agg = order_item_rollup(items)
    pay_agg = order_payment_rollup(payments)
    review_agg = latest_review(reviews).select("order_id", "review_score")
    cust = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    joined = (
        orders.join(item_agg, "order_id", "left")
        .join(pay_agg, "order_id", "left")
        .join(review_agg, "order_id", "left")
        .join(cust, "customer_id", "left")
    )
    return joined.select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        whole_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("delivery_delay_days"),
        "num_items",
        "total_item_price",
        "total_freight_value",
        (F.col("total_item_price") + F.col("total_freight_value")).alias("order_total_value"),
        "payment_type",
        "max_installments",
        "total_payment_value",
        "review_score",
    )


def order_summary_of(m: Marketplace) -> DataFrame:
    return build_order_summary(m.orders, m.customers, m.items, m.payments, m.reviews)


def order_summary(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the order summary, write it and publish it as the view ``order_summary``.

    Each run writes a new folder under the store; the view then points at the
    stored rows, so later SQL reads them instead of recomputing the rollups.
    """
    summary = order_summary_of(Marketplace(spark, base_dir))
    path = output_dir or new_run_dir(spark, "order_summary")
    stored = write_table(summary, path)
    return publish(stored.select(*ORDER_SUMMARY_COLUMNS), "order_summary")


# Rollup jobs over a folder of tables.

def order_item_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_item_rollup(Marketplace(spark, base_dir).items)


def order_payment_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_payment_rollup(Marketplace(spark, base_dir).payments)


def latest_review_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_review(Marketplace(spark, base_dir).reviews)


def delivery_delay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_delay(Marketplace(spark, base_dir).orders)


def changed_order_ids(
    items: DataFrame, payments: DataFrame, reviews: DataFrame, all_reviews: DataFrame
) -> DataFrame:
    """Orders whose summary a batch of new child rows can change.

    These are the orders that the rows name, and every order in ``all_reviews``
    (all review rows, repeats included) that shares a review id with the batch:
    the first row of an id counts, so a new row can take the id from another order.
    """
    rivals = all_reviews.join(reviews.select("review_id").distinct(), "review_id", "left_semi")
    named = [df.select("order_id") for df in (items, payments, reviews, rivals)]
    return named[0].unionByName(named[1]).unionByName(named[2]).unionByName(named[3]).distinct()


# The summary stored by purchase month.
#
# A folder holds one sub-folder per month and refresh.  The latest refresh of a
# month has all of its rows, so a refresh writes the months it touches and
# leaves every other file alone.  One that stopped half way is put right by
# running it again.

def _with_month(summary: DataFrame) -> DataFrame:
    """Add the purchase month as a number such as 203101, 0 without a purchase time."""
    bought = F.col("order_purchase_timestamp")
    return summary.withColumn("purchase_month", F.coalesce(F.year(bought) * 100 + F.month(bought), F.lit(0)))


def _write_months(rows: DataFrame, path: str, refresh: int) -> None:
    # Rebalancing gathers the rows of a month in few files and splits a month too large for one task.
    numbered = rows.withColumn("refresh", F.lit(refresh)).hint("rebalance", "purchase_month")
    numbered.write.mode("append").partitionBy("purchase_month", "refresh").parquet(path)


def _latest_refreshes(spark: SparkSession, path: str) -> dict[int, int]:
    """The latest refresh of every stored month; reads folder names only, one entry per calendar month."""
    months = spark.read.parquet(path).groupBy("purchase_month").agg(F.max("refresh").alias("refresh"))
    return {r.purchase_month: r.refresh for r in months.collect()}


def _read_months(spark: SparkSession, path: str, refreshes: dict[int, int]) -> DataFrame:
    folders = [f"{path}/purchase_month={month}/refresh={refresh}" for month, refresh in sorted(refreshes.items())]
    rows = spark.read.option("basePath", path).parquet(*folders)
    return rows.where("order_id is not null").select(*ORDER_SUMMARY_COLUMNS, "purchase_month")


def store_summary_by_month(summary: DataFrame, path: str) -> DataFrame:
    """Store an order summary at a new ``path`` so that :func:`refresh_order_summary` can follow."""
    rows = _with_month(summary.select(*ORDER_SUMMARY_COLUMNS))
    # Month 0 is always there, so an empty summary can be read back.
    _write_months(rows.unionByName(_month_marks(rows, [0])), path, 0)
    return read_summary_by_month(summary.sparkSession, path)


def read_summary_by_month(spark: SparkSession, path: str) -> DataFrame:
    """The stored summary as of its latest refresh."""
    return _read_months(spark, path, _latest_refreshes(spark, path)).drop("purchase_month")


def _month_marks(like: DataFrame, months: list[int]) -> DataFrame:
    """A row without an order for each month, so that a month that lost its last order is written too."""
    marks = like.sparkSession.createDataFrame([(month,) for month in months], "purchase_month int")
    nothing = {f.name: F.lit(None).cast(f.dataType) for f in like.schema.fields if f.name != "purchase_month"}
    return marks.withColumns(nothing)


def refresh_order_summary(
    path: str,
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    changed_orders: DataFrame,
) -> DataFrame:
    """Bring the summary stored by month at ``path`` up to date with new rows.

    ``orders`` … ``reviews`` are the full current tables and ``changed_orders``
    holds the ``order_id`` of every order they can change (:func:`changed_order_ids`).
    Only those orders are rebuilt, each table being semi-joined to the changed
    ids first, and only the months they are or were in are written.  The result
    is exactly what a full rebuild would give.
    """
    spark = orders.sparkSession
    ids = changed_orders.select("order_id").distinct()

    def only(df: DataFrame) -> DataFrame:
        return df.join(ids, "order_id", "left_semi")

    refreshes = _latest_refreshes(spark, path)
    before = _read_months(spark, path, refreshes)
    now = _with_month(only(orders).select("order_id", "order_purchase_timestamp"))
    moved = only(before).select("purchase_month").unionByName(now.select("purchase_month")).distinct()
    touched = sorted(r.purchase_month for r in moved.collect())  # calendar months
    if touched:
        rebuilt = build_order_summary(only(orders), customers, only(items), only(payments), only(reviews))
        rows = _with_month(rebuilt.select(*ORDER_SUMMARY_COLUMNS))
        stored = {month: refreshes[month] for month in touched if month in refreshes}
        if stored:
            rows = rows.unionByName(_read_months(spark, path, stored).join(ids, "order_id", "left_anti"))
        _write_months(rows.unionByName(_month_marks(rows, touched)), path, max(refreshes.values()) + 1)
    return read_summary_by_month(spark, path)
