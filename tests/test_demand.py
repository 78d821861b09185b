"""Expected orders follow the market's trend and each category's share."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.plans.demand import category_demand_forecast, category_demand_forecast_of
from marketlens.plans.products import lines_with_category
from marketlens.sources.tables import Marketplace
from tests.tables import item, order, write_tables

PRODUCTS = [{"product_id": "p1", "product_category_name": "casa"}, {"product_id": "p2", "product_category_name": "arte"}, {"product_id": "p3"}]
NAMES = [("casa", "home")]


def folder_of(spark, orders_a_day, last_day="30"):
    """April to June 2031 with so many orders a day; every third is of the second category."""
    orders, items = [], []
    for month, daily in zip((4, 5, 6), orders_a_day, strict=True):
        for day in range(1, (30 if month != 5 else 31) + 1):
            if month == 6 and day > int(last_day):
                break
            for n in range(daily):
                name = f"{month}-{day}-{n}"
                orders.append(order(name, purchased=f"2031-{month:02}-{day:02} 23:00:00"))
                items += [item(name, 1, product="p2" if n % 3 == 0 else "p1"), item(name, 2, product="p3")]
    orders += [order("undated", purchased=None), orders[0]]
    items += [item("undated"), items[0], item("unknown")]
    return write_tables(spark, shop_orders=orders, order_items=items, products=PRODUCTS, product_category_name_translation=NAMES)


def expected(rows):
    return {(r.category, str(r.order_month)): r.expected_orders for r in rows}


def test_growth_goes_on_and_is_shared_out(spark):
    rows = category_demand_forecast(spark, folder_of(spark, (3, 6, 9))).collect()
    got = expected(rows)
    assert [r.category for r in rows] == ["home"] * 3 + ["arte"] * 3  # most revenue first
    assert list(got) == [(c, f"2031-{m}-01") for c in ("home", "arte") for m in ("07", "08", "09")]
    # 12, 15 and 18 orders a day, two thirds of them for the home.
    assert list(got.values()) == pytest.approx([248, 310, 360, 124, 155, 180], abs=2)


def test_unfinished_month_is_forecast(spark):
    got = expected(category_demand_forecast(spark, folder_of(spark, (3, 3, 9), last_day="20")).collect())
    assert got["home", "2031-06-01"] == 60 and got["home", "2031-07-01"] == 62


def test_one_month_or_none(spark):
    one = write_tables(spark, shop_orders=[order("a", purchased="2031-04-30 12:00:00")], order_items=[item("a")], products=PRODUCTS)
    assert expected(category_demand_forecast(spark, one).collect())["casa", "2031-05-01"] == 1
    assert category_demand_forecast(spark, write_tables(spark)).collect() == []


def test_better_than_repeating_the_last_month(spark, sf_dir):
    m = Marketplace(spark, sf_dir)
    lines = lines_with_category(m.items, m.products, m.translation)
    orders = m.orders.where("order_purchase_timestamp is not null")
    month = F.trunc("order_purchase_timestamp", "month")
    sold = lines.select("order_id", "category").distinct().join(orders, "order_id").groupBy("category", month.alias("month")).count()
    actual = {(r.category, str(r.month)): r["count"] for r in sold.collect()}
    cut = orders.select(F.add_months(F.trunc(F.date_add(F.max("order_purchase_timestamp").cast("date"), 1), "month"), -3)).first()[0]
    last = str(orders.select(F.add_months(F.lit(cut), -1)).first()[0])
    got = expected(category_demand_forecast_of(orders.where(F.col("order_purchase_timestamp") < F.lit(cut)), lines).collect())
    forecast_error = sum(abs(n - actual.get(key, 0)) for key, n in got.items())
    repeated_error = sum(abs(actual.get((category, last), 0) - actual.get((category, m), 0)) for category, m in got)
    assert forecast_error < repeated_error
