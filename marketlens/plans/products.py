"""Category analytics: top categories, revenue shares and per-state rankings.

Order lines reach an English category through their product and the
translation; an untranslated category keeps its own name.  The
translation is a fixed lookup of a few hundred rows at most and products are
one row per product, so adaptive execution broadcasts them when their measured
size is under the broadcast threshold and falls back to a shuffle join when
not; the order lines never move for these joins in the common case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import is_delivered, rounded_ratio
from marketlens.plans.sellers import late_rate_columns
from marketlens.sources.tables import Marketplace

TOP_CATEGORY_COUNT = 15


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Each categorized product with its English category name.

    A category missing from the translation keeps its own name, which is what
    completing the translation with every missing category would give, done
    here as one left join on the category name (the translation holds one row
    per name).
    """
    names = translation.select("product_category_name", F.col("product_category_name_english").alias("_english"))
    return (
        products.select("product_id", "product_category_name")
        .where(F.col("product_category_name").isNotNull())
        .join(names, "product_category_name", "left")
        .select("product_id", F.coalesce("_english", "product_category_name").alias("category"))
    )


def category_lookup(m: Marketplace) -> DataFrame:
    """Each product's native category, in a form that a product on very many lines can be joined to."""
    return m.lookup("products", "product_id", "product_category_name")


def lines_with_category(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Order lines with the English category of their product; lines without one drop out."""
    return items.join(product_categories(products, translation), "product_id")


def top_categories_of(lines: DataFrame, k: int = TOP_CATEGORY_COUNT) -> DataFrame:
    """The ``k`` categories with the highest item revenue (null revenue first, ties by name)."""
    return (
        lines.groupBy("category")
        .agg(F.sum("price").alias("category_revenue"), F.count_distinct("order_id").alias("num_orders"))
        .orderBy(F.col("category_revenue").desc_nulls_first(), F.col("category").asc())
        .limit(k)
    )


def category_revenue_share_of(lines: DataFrame) -> DataFrame:
    """Item revenue per category and its percentage of all categorized item revenue.

    The total is a window over the per-category rows, one per category, so the
    single partition it needs holds a row per category, not per line.
    """
    per_cat = lines.groupBy("category").agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("category_revenue")
    )
    total = F.sum("category_revenue").over(Window.partitionBy())
    return per_cat.select(
        "category",
        "category_revenue",
        rounded_ratio("category_revenue", total, times=100, denominator_scale=2).alias("revenue_share_pct"),
    ).orderBy(F.col("category_revenue").desc(), "category")


def category_rank_by_state_of(
    lines: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Categories ranked by delivered item revenue within each customer state.

    The ranking window runs over the aggregated (state, category) rows, at most
    one per category in each state, so even a dominant state stays small there.
    """
    delivered = (
        orders.where(is_delivered())
        .select("order_id", "customer_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    )
    per = (
        lines.join(delivered.select("order_id", "customer_state"), "order_id")
        .groupBy("customer_state", "category")
        .agg(F.sum("price").alias("category_revenue"))
    )
    w = Window.partitionBy("customer_state").orderBy(F.col("category_revenue").desc_nulls_last())
    return per.select(
        "customer_state", "category", "category_revenue", F.rank().over(w).alias("category_rank")
    )


def top_category_seller_late_rate_of(lines: DataFrame, orders: DataFrame, top_n: int = 3) -> DataFrame:
    """Late-shipment rate per seller within the ``top_n`` categories by all-status item revenue.

    The top categories are a ``top_n``-row table, so broadcasting it is bounded
    by construction.
    """
    top = (
        lines.groupBy("category")
        .agg(F.sum("price").alias("_rev"))
        .orderBy(F.col("_rev").desc_nulls_first(), "category")
        .limit(top_n)
        .select("category")
    )
    delivered = orders.where(is_delivered()).select("order_id", "order_delivered_carrier_date")
    return (
        lines.join(F.broadcast(top), "category")
        .join(delivered, "order_id")
        .groupBy("category", "seller_id")
        .agg(F.count(F.lit(1)).alias("num_lines"), *late_rate_columns())
        .select("category", "seller_id", "num_lines", "late_shipment_rate_pct")
    )


def _lines(m: Marketplace) -> DataFrame:
    return lines_with_category(m.items, category_lookup(m), m.translation)


# Jobs over a folder of tables.

def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_categories_of(_lines(Marketplace(spark, base_dir)))


def category_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_revenue_share_of(_lines(Marketplace(spark, base_dir)))


def category_rank_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return category_rank_by_state_of(_lines(m), m.delivered_orders, m.customers)


def top_category_seller_late_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return top_category_seller_late_rate_of(_lines(m), m.delivered_orders)
