"""Orders that wait at the end of each day, by the step they wait for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import is_delivered
from marketlens.sources.tables import Marketplace

ENDED_STATUSES = ("canceled", "unavailable")  # waiting ended, but the tables do not say when


def daily_order_backlog_of(orders: DataFrame) -> DataFrame:
    """Per day with a purchase, the orders at each stage when the day ends, and those past their promised date.

    An order enters a stage on one day and leaves it on another, so it adds
    two changes however long it waits.  The running total of the changes is the
    backlog, and only one row per calendar day is ever in one task.
    """
    ended = F.col("order_status").isin(*ENDED_STATUSES) | (is_delivered() & F.col("order_delivered_customer_date").isNull())
    estimated = F.col("order_estimated_delivery_date")
    days = orders.where(~F.coalesce(ended, F.lit(False))).select(
        F.to_date("order_purchase_timestamp").alias("bought"),
        F.to_date("order_approved_at").alias("approved"),
        F.to_date("order_delivered_carrier_date").alias("shipped"),
        F.to_date("order_delivered_customer_date").alias("delivered"),
        # The first day that ends 24 hours or more after the promised time.
        F.to_date(estimated + F.expr("interval '1' day - interval '0.000001' second")).alias("overdue"),
    )

    # A later step ends a stage even if the steps between were never recorded.
    first_step = F.least("bought", "approved", "shipped")
    stages: dict[str, tuple[Column, Column]] = {
        "awaiting_approval": (F.col("bought"), F.least("approved", "shipped", "delivered")),
        "with_seller": (F.col("approved"), F.least("shipped", "delivered")),
        "with_carrier": (F.col("shipped"), F.col("delivered")),
        "overdue": (F.when(F.col("overdue").isNotNull() & first_step.isNotNull(), F.greatest("overdue", first_step)), F.col("delivered")),
    }

    def change(day: Column, stage: str, by: int) -> Column:
        return F.struct(day.alias("day"), F.lit(stage).alias("stage"), F.lit(by).alias("by"))

    changes = [change(F.col("bought"), "purchase", 1)]
    for stage, (start, end) in stages.items():
        stays = F.coalesce(start < end, start.isNotNull())
        changes += [F.when(stays, change(start, stage, 1)), F.when(stays, change(end, stage, -1))]
    per_day = (
        days.select(F.inline(F.array_compact(F.array(*changes)))).where("day is not null")
        .groupBy("day")
        .agg(
            F.count_if(F.col("stage") == "purchase").alias("purchases"),
            *[F.coalesce(F.sum(F.when(F.col("stage") == s, F.col("by"))), F.lit(0)).alias(s) for s in stages],
        )
    )
    # One row per calendar day.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_day.select("day", "purchases", *[F.sum(s).over(so_far).alias(s) for s in stages])
    return totals.where("purchases > 0").drop("purchases")


def daily_order_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_order_backlog_of(Marketplace(spark, base_dir).orders)
