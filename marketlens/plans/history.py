"""What was known about an order's buyer and sellers at the moment it was bought.

Models that estimate late deliveries or repeat purchases may only see the
past.  Every count here therefore stops just before the purchase: a delivery
that happened later, even of an older order, does not show.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import is_delivered, whole_days
from marketlens.sources.tables import Marketplace


def counts_before(moments: DataFrame, events: DataFrame, key: str, counts: list[str]) -> DataFrame:
    """For each row of ``moments``, the sums of ``counts`` over the key's ``events`` strictly before it.

    Both frames have ``key`` and ``at``.  Running totals are taken within each
    day of a key and added to the totals of its earlier days, so a key with a
    large share of all rows is spread over as many tasks as it has days.
    """
    asked = moments.withColumns({name: F.lit(0).cast("long") for name in counts} | {"_event": F.lit(False)})
    rows = asked.unionByName(events.withColumn("_event", F.lit(True)), allowMissingColumns=True).withColumn("_day", F.to_date("at"))
    # At the same instant the question comes before the event, which leaves the event out.
    so_far = Window.partitionBy(key, "_day").orderBy("at", "_event").rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumns({name: F.sum(name).over(so_far) for name in counts}).where(~F.col("_event"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, "_day").agg(*[F.sum(name).alias(name) for name in counts])
    before = days.select(key, "_day", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in counts])
    return within.join(before, [key, "_day"]).select(*moments.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in counts])


def order_history_features_of(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Per order with a purchase time, the earlier orders and deliveries of its buyer and of its sellers.

    Deliveries count once they have arrived, as late if at least one whole day
    after the promised date.  Seller counts add up over the order's sellers.
    Counts are null where the buyer, or every seller, is unknown.
    """
    late = F.coalesce(whole_days("order_delivered_customer_date", "order_estimated_delivery_date") > 0, F.lit(False)).cast("long")
    arrived = F.coalesce(is_delivered() & F.col("order_delivered_customer_date").isNotNull(), F.lit(False))
    people = customers.where("customer_unique_id is not null").select("customer_id", F.col("customer_unique_id").alias("buyer"))
    known = orders.join(people, "customer_id", "left").select(
        "order_id", "buyer", F.col("order_purchase_timestamp").alias("bought"), F.col("order_delivered_customer_date").alias("delivered"),
        arrived.alias("arrived"), late.alias("late"),
    )
    # Faulty rows are delivered before they are bought; such an order is no part of its own past.
    own: Column = F.coalesce(F.col("arrived") & (F.col("delivered") < F.col("bought")), F.lit(False)).cast("long")
    moments = known.where("bought is not null").select(
        "order_id", "buyer", F.col("bought").alias("at"), own.alias("own"), (own * F.col("late")).alias("own_late")
    )
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    deliveries = known.where("arrived").select("order_id", "buyer", F.col("delivered").alias("at"), one.alias("deliveries"), "late")

    buyers = moments.where("buyer is not null")
    events = buyers.select("buyer", "at", one.alias("orders"), none.alias("deliveries"), none.alias("late")).unionByName(
        deliveries.where("buyer is not null").select("buyer", "at", none.alias("orders"), "deliveries", "late")
    )
    of_buyer = counts_before(buyers, events, "buyer", ["orders", "deliveries", "late"]).select(
        "order_id", F.col("orders").alias("buyer_orders"), (F.col("deliveries") - F.col("own")).alias("buyer_deliveries"),
        (F.col("late") - F.col("own_late")).alias("buyer_late"),
    )

    sold_by = items.where("seller_id is not null").select("order_id", "seller_id").distinct()
    asked = moments.drop("buyer").join(sold_by, "order_id")
    sold = deliveries.join(sold_by, "order_id").select("seller_id", "at", "deliveries", "late")
    of_sellers = counts_before(asked, sold, "seller_id", ["deliveries", "late"]).groupBy("order_id").agg(
        F.sum(F.col("deliveries") - F.col("own")).alias("seller_deliveries"), F.sum(F.col("late") - F.col("own_late")).alias("seller_late")
    )
    return moments.select("order_id").join(of_buyer, "order_id", "left").join(of_sellers, "order_id", "left")


def order_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return order_history_features_of(m.orders, m.customers, m.items)
