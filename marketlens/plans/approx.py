"""Approximate analytics with stated error bounds.

Each query merges small fixed-size sketches map-side, so the shuffle carries
one sketch per group and executor whatever the data size, and a group holding
a large share of the rows costs no more to merge than any other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import is_delivered, month_start, whole_days
from marketlens.plans.customers import orders_with_person
from marketlens.sources.tables import Marketplace

# HyperLogLog sketch size (log2 of the register count): 2^16 registers give a
# relative standard error of about 0.4%, which puts the allowed 2% (+1) error
# five standard errors away.
DISTINCT_LG_K = 16
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Products on more than 1% of lines must be reported and none under 0.5% may
# be; the report cut-off sits between the two.
REPORT_SHARE = 0.0075
# Frequent-items sketch size, and the share of all lines by which its counts may be off at most, times that size.
ITEMS_TRACKED = 10_000
SKETCH_ERROR = 3.5


def approx_distinct_buyers_by_month_of(orders: DataFrame, customers: DataFrame, lg_k: int = DISTINCT_LG_K):
    """Estimated distinct people buying per purchase month (any status; orders without a person left out).

    The HyperLogLog sketch is a compact binary buffer merged map-side, so a
    month's shuffle cost is one sketch per executor.
    """
    known = orders_with_person(
        orders.where(F.col("order_purchase_timestamp").isNotNull()).select("customer_id", "order_purchase_timestamp"),
        customers,
    ).where(F.col("customer_unique_id").isNotNull())
    return (
        known.groupBy(month_start("order_purchase_timestamp").alias("order_month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", lg_k)).alias("approx_buyers"))
        .orderBy("order_month")
    )


def approx_delivery_delay_quantiles_of(
    orders: DataFrame, customers: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median and 90th percentile of whole-day delivery delay per customer state, from a quantile sketch."""
    delays = (
        orders.where(is_delivered())
        .select(
            "customer_id",
            whole_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("delay"),
        )
        .where(F.col("delay").isNotNull())
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    )
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return delays.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q")).select(
        "customer_state",
        "n_orders",
        F.col("_q")[0].cast("int").alias("p50_delay_days"),
        F.col("_q")[1].cast("int").alias("p90_delay_days"),
    )


def approx_top_products_of(
    items: DataFrame,
    report_share: float = REPORT_SHARE,
    items_tracked: int = ITEMS_TRACKED,
) -> DataFrame:
    """Products on more than ``report_share`` of all order lines, with estimated line counts.

    A frequent-items sketch tracking ``items_tracked`` items estimates every
    count within 3.5 / ``items_tracked`` of all lines (0.035% here, inside the
    0.1% allowed).  The report cut-off at 0.75% keeps every product truly over
    1% and none truly under 0.5%.  The number of estimates examined follows
    from the cut-off: no more products than that can reach it.  A cut-off
    within twice the error needs a larger sketch and is refused.  The lines are
    counted in the same aggregation as the sketch.
    """
    error = SKETCH_ERROR / items_tracked
    if report_share <= 2 * error:
        raise ValueError(f"report_share {report_share} needs items_tracked over {2 * SKETCH_ERROR / report_share:.0f}")
    candidates = min(items_tracked, math.ceil(1 / (report_share - error)))
    top = f"approx_top_k(product_id, {candidates}, {items_tracked}) FILTER (WHERE product_id IS NOT NULL)"
    sketch = items.agg(F.count(F.lit(1)).alias("n_lines"), F.expr(top).alias("top"))
    return (
        sketch.select("n_lines", F.explode("top").alias("t"))
        .where(F.col("t.count") > F.col("n_lines") * F.lit(report_share))
        .select(F.col("t.item").alias("product_id"), F.col("t.count").cast("bigint").alias("approx_lines"))
        .orderBy(F.col("approx_lines").desc(), "product_id")
    )


# Jobs over a folder of tables.

def approx_distinct_buyers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    # Repeated rows cannot change a distinct count, so the tables are used as read.
    return approx_distinct_buyers_by_month_of(m.raw("shop_orders"), m.raw("customers"))


def approx_delivery_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return approx_delivery_delay_quantiles_of(m.delivered_orders, m.customers)


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_top_products_of(Marketplace(spark, base_dir).items)
