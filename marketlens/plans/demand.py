"""Expected orders per category in the coming months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import month_start
from marketlens.plans.products import category_lookup, lines_with_category
from marketlens.sources.tables import Marketplace

MONTHS_AHEAD = 3
MONTHS_BACK = 12  # a whole year, so that every season counts once


def category_demand_forecast_of(orders: DataFrame, lines: DataFrame, months_ahead: int = MONTHS_AHEAD) -> DataFrame:
    """Orders to expect per category and month, the categories with the most recent revenue first.

    Few orders a month make a category's own trend mostly chance.  The trend is
    therefore that of all categories together, a line through their orders per
    day of the last twelve months, and each category gets its share of those
    months.  A last month whose purchases stop before its last day is forecast
    too.  ``lines`` carry a ``category``; undated orders are left out, and a category
    without an order in these months has no rows.
    """
    bought = orders.where("order_purchase_timestamp is not null")
    after_last = F.date_add(F.to_date(F.max("order_purchase_timestamp")), 1)
    first = bought.select(F.trunc(after_last, "month")).scalar()  # the first month to forecast

    sold = lines.groupBy("order_id", "category").agg(F.sum("price").alias("revenue"))
    month = month_start("order_purchase_timestamp").cast("date").alias("order_month")
    recent = bought.select("order_id", month).where((F.col("order_month") < first) & (F.col("order_month") >= F.add_months(first, -MONTHS_BACK)))
    monthly = sold.join(recent, "order_id").groupBy("category", "order_month").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))

    days = F.dayofmonth(F.last_day("order_month"))
    per_day = monthly.groupBy("order_month").agg(F.sum("orders").alias("orders")).select(
        F.months_between("order_month", first).alias("month"), (F.col("orders") / days).alias("rate"), "orders"
    )
    trend = per_day.select(
        F.struct(
            F.coalesce(F.regr_slope("rate", "month"), F.lit(0.0)).alias("slope"),
            F.coalesce(F.regr_intercept("rate", "month"), F.avg("rate")).alias("start"),
            F.sum("orders").alias("orders"),
        )
    ).scalar()

    coming = F.posexplode(F.sequence(first, F.add_months(first, months_ahead - 1), F.expr("interval 1 month")))
    categories = monthly.groupBy("category").agg(F.sum("orders").alias("recent_orders"), F.sum("revenue").alias("recent_revenue"))
    rate = F.greatest(F.col("trend.start") + F.col("trend.slope") * F.col("ahead"), F.lit(0.0))
    return (
        categories.withColumn("trend", trend)
        .select("*", coming.alias("ahead", "order_month"))
        .select(
            "category",
            "order_month",
            F.round(rate * days * F.col("recent_orders") / F.col("trend.orders"), 1).alias("expected_orders"),
            "recent_orders",
            "recent_revenue",
        )
        .orderBy(F.col("recent_revenue").desc_nulls_last(), "category", "order_month")
    )


def category_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return category_demand_forecast_of(m.orders, lines_with_category(m.items, category_lookup(m), m.translation))
