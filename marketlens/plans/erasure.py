"""Erasing people who ask for it from stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from marketlens.sources.store import write_table
from marketlens.sources.tables import table_path

REPORT = "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint"
ORDER_TABLES = ("order_items", "payments", "reviews", "order_summary")  # erased by order


def erase_people(tables: Mapping[str, DataFrame], people: DataFrame, folder: str) -> tuple[DataFrame, dict[str, str]]:
    """Store ``tables`` without the people listed in ``people`` (``customer_unique_id``) in the new ``folder``.

    ``tables`` holds ``customers``, ``shop_orders`` and any of ``ORDER_TABLES``,
    as stored.  With a person go their customer rows, the orders of those and
    all that belongs to the orders; every other row stays as it is, repeats and
    rows that refer to nothing included.  A null id names nobody.  Returns the
    counts per table and the path of each new table.

    Parquet files cannot lose single rows, and this library deletes no folder
    that it is given.  No file in ``folder`` holds an erased row, but the erasure
    is complete only when the owner of the old tables has removed them.
    """
    customers, orders = tables["customers"], tables["shop_orders"]
    persons = people.select("customer_unique_id")
    accounts = customers.join(persons, "customer_unique_id", "left_semi").select("customer_id")
    order_ids = orders.join(accounts, "customer_id", "left_semi").select("order_id").persist()
    erased = {"customers": persons, "shop_orders": accounts} | {name: order_ids for name in ORDER_TABLES if name in tables}

    report, paths = [], {}
    for name, ids in erased.items():
        before = tables[name]
        paths[name] = table_path(folder, name)
        kept = before.join(ids, ids.columns, "left_anti").select(*before.columns)
        rows_before, rows_left = before.count(), write_table(kept, paths[name]).count()
        report.append((name, rows_before, rows_before - rows_left, rows_left))
    order_ids.unpersist()
    return people.sparkSession.createDataFrame(report, REPORT), paths
