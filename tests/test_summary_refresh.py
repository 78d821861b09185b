"""The order summary stored by month: a refresh writes the months it touches and equals a rebuild."""

from __future__ import annotations

from pathlib import Path

from marketlens.plans.mart import order_summary_of, read_summary_by_month, refresh_order_summary, store_summary_by_month
from marketlens.sources.tables import Marketplace
from tests.oracle import normalized
from tests.tables import customer, item, order, payment, write_tables

PEOPLE = [customer("c1", "u1")]


def refresh(spark, path, folder, changed):
    m = Marketplace(spark, folder)
    ids = spark.createDataFrame([(i,) for i in changed], "order_id string")
    got = refresh_order_summary(path, m.orders, m.customers, m.items, m.payments, m.reviews, ids)
    assert normalized(got.collect()) == normalized(order_summary_of(m).collect())
    return got


def files(path):
    return {str(p.relative_to(path)): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def test_only_touched_months_are_written(spark, scratch):
    path = f"{scratch}/summary"
    orders = [order("o1", purchased="2031-01-05"), order("o2", purchased="2031-01-31"), order("o3", purchased="2031-02-01"), order("o4", purchased=None)]
    first = write_tables(spark, customers=PEOPLE, shop_orders=orders, order_items=[item("o1"), item("o3")])
    store_summary_by_month(order_summary_of(Marketplace(spark, first)), path)
    before = files(path)

    # New lines and payments for one order of January.
    more = write_tables(
        spark, customers=PEOPLE, shop_orders=orders, order_items=[item("o1"), item("o1", 2), item("o3")], payments=[payment("o1", 1, "voucher", 22)]
    )
    refresh(spark, path, more, ["o1"])
    after = files(path)
    assert before.items() <= after.items()
    assert {name.split("/")[0] for name in after.keys() - before.keys()} == {"purchase_month=203101"}

    # The only order of February moves to March, an undated order gets a date, and one is new.
    moved = [*orders[:2], order("o3", purchased="2031-03-01"), order("o4", purchased="2031-03-02"), order("o5", purchased="2031-04-01")]
    last = write_tables(spark, customers=PEOPLE, shop_orders=moved, order_items=[item("o1"), item("o1", 2), item("o3")], payments=[payment("o1", 1, "voucher", 22)])
    refresh(spark, path, last, ["o3", "o4", "o5"])

    # Nothing changed, or only an order that does not exist: no file is written.
    before = files(path)
    refresh(spark, path, last, [])
    refresh(spark, path, last, ["unknown"])
    assert files(path) == before


def test_empty_summary(spark, scratch):
    path = f"{scratch}/summary"
    assert store_summary_by_month(order_summary_of(Marketplace(spark, write_tables(spark))), path).collect() == []
    refresh(spark, path, write_tables(spark, customers=PEOPLE, shop_orders=[order("o1")]), ["o1"])
    assert [r.order_id for r in read_summary_by_month(spark, path).collect()] == ["o1"]
