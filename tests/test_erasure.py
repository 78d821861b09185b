"""Erasing people removes all that belongs to them and nothing else."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from marketlens.plans.erasure import erase_people
from marketlens.plans.mart import order_summary_of
from marketlens.sources.tables import Marketplace
from tests.oracle import normalized
from tests.tables import customer, item, order, payment, review, write_tables

NAMES = ("customers", "shop_orders", "order_items", "payments", "reviews")


def stored(spark):
    folder = write_tables(
        spark,
        customers=[customer("c1", "ann"), customer("c2", "ann"), customer("c2", "ann"), customer("c3", "bob"), customer("c4", "annika")],
        shop_orders=[order("o1", "c1"), order("o2", "c2"), order("o2", "c2"), order("o3", "c3"), order("o4", "nobody"), order("o5", None)],
        order_items=[item("o1"), item("o2"), item("o3"), item("o3"), item("unknown")],
        payments=[payment("o2", 1, "voucher", 5), payment("o3", 1, "voucher", 5), payment("unknown", 1, "voucher", 5)],
        reviews=[review("r1", "o1", 1), review("r1", "o3", 1), review("r2", "o2", 5)],
    )
    m = Marketplace(spark, folder)
    return {name: m.raw(name) for name in NAMES} | {"order_summary": order_summary_of(m)}


def request(spark, *people):
    return spark.createDataFrame([(p,) for p in people], "customer_unique_id string")


def test_erased_people_leave_no_trace(spark, scratch):
    tables = stored(spark)
    report, paths = erase_people(tables, request(spark, "ann", "ann", "stranger", None), f"{scratch}/new")
    assert {r.table_name: tuple(r)[1:] for r in report.collect()} == {
        "customers": (5, 3, 2),
        "shop_orders": (6, 3, 3),
        "order_items": (5, 2, 3),
        "payments": (3, 1, 2),
        "reviews": (3, 2, 1),
        "order_summary": (5, 2, 3),
    }
    left = {value for file in Path(f"{scratch}/new").rglob("*.parquet") for row in pq.read_table(file).to_pylist() for value in row.values()}
    assert not left & {"ann", "c1", "c2", "o1", "o2"}
    assert {"bob", "annika", "c3", "c4", "o3", "o4", "o5", "unknown"} <= left

    # The same request again, on the new tables, erases nothing.
    now = {name: spark.read.parquet(path) for name, path in paths.items()}
    again, _ = erase_people(now, request(spark, "ann"), f"{scratch}/again")
    assert {r.rows_erased for r in again.collect()} == {0}


def test_nobody_asked(spark, scratch):
    tables = stored(spark)
    report, paths = erase_people(tables, request(spark), f"{scratch}/new")
    assert {r.rows_erased for r in report.collect()} == {0}
    for name, path in paths.items():
        assert normalized(spark.read.parquet(path).collect()) == normalized(tables[name].collect())
