"""Load, CSV, append, streaming, approximate and model jobs: round trips,
brute-force comparisons and held-out accuracy."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marketlens.operators.constraints import conform
from marketlens.plans import approx
from marketlens.schema import CUSTOMERS, ORDER_ITEMS, REVIEWS
from marketlens.sources.csv import csv_scan
from marketlens.sources.store import table_append, write_table
from marketlens.sources.tables import Marketplace


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_conform_casts_text_and_reports_what_does_not_fit(spark):
    raw = spark.createDataFrame(
        [("o1", "40.0", "p", "s", None, "1.005", "1"), ("o2", "x", "p", "s", None, "123456789", "2")],
        "order_id string, order_item_id string, product_id string, seller_id string, "
        "shipping_limit_date string, price string, freight_value string",
    )
    typed, bad = conform(ORDER_ITEMS, raw)
    rows = {r.order_id: r for r in typed.collect()}
    assert rows["o1"].order_item_id == 40 and str(rows["o1"].price) == "1.01"
    got = sorted((r.column_name, r.rule, r.bad_value) for r in bad.collect())
    assert got == [("order_item_id", "unparsable", "x"), ("price", "overflow", "123456789")]
    too_long = spark.createDataFrame([("c1", "u1", "01037", "city", "TOOLONG")], CUSTOMERS.struct())
    _, bad = conform(CUSTOMERS, too_long)
    assert [(r.rule, r.bad_value) for r in bad.collect()] == [("too_long", "TOOLONG")]


def test_csv_scan_keeps_quoted_multiline_text_and_matches_columns_by_name(spark, scratch):
    # Made-up review texts for the test: line breaks, quotes, a trailing backslash, emoji, blank space.
    text = (
        "﻿review_answer_timestamp,review_creation_date,review_comment_message,review_comment_title,"
        "review_score,order_id,review_id\n"
        '2032-01-02 10:00:00,2032-01-01 00:00:00,"line one\r\nline ""two"", end\\",,5,o1,r1\n'
        '2032-01-03 10:00:00.5,2032-01-02 00:00:00,"  ",Title 😀,4,o2,r2\n'
        ",,,,,o3,r3\n"
    )
    path = f"{scratch}/reviews.csv"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    typed, bad = csv_scan(spark, path, REVIEWS)
    rows = {r.review_id: r for r in typed.collect()}
    assert typed.columns == REVIEWS.column_names
    assert rows["r1"].review_comment_message == 'line one\r\nline "two", end\\'
    assert rows["r2"].review_comment_message == "  " and rows["r2"].review_comment_title == "Title 😀"
    assert rows["r2"].review_answer_timestamp.microsecond == 500000
    assert rows["r3"].review_score is None and rows["r3"].review_comment_message is None
    assert bad.count() == 0


def test_table_append_matches_columns_by_name(spark, scratch):
    first = spark.createDataFrame([("c1", "u1", "01037", "a", "SP")], CUSTOMERS.struct())
    write_table(first, f"{scratch}/customers")
    batch = spark.createDataFrame([("RJ", "b", "20000", "u2", "c2")], "customer_state string, customer_city string, "
                                  "customer_zip_code_prefix string, customer_unique_id string, customer_id string")
    stored = table_append(batch, f"{scratch}/customers")
    assert sorted(tuple(r) for r in stored.collect()) == [("c1", "u1", "01037", "a", "SP"), ("c2", "u2", "20000", "b", "RJ")]


def _arrive(spark, rows, schema, folder):
    for chunk in rows:
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(folder)


def test_approximate_answers_stay_within_their_bounds(spark, sf_dir):
    m = Marketplace(spark, sf_dir)
    exact_buyers = {
        r.order_month: r.n
        for r in m.orders.where(F.col("order_purchase_timestamp").isNotNull())
        .join(m.customers, "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
        .groupBy(F.trunc("order_purchase_timestamp", "month").cast("timestamp_ntz").alias("order_month"))
        .agg(F.count_distinct("customer_unique_id").alias("n"))
        .collect()
    }
    approx_buyers = {r.order_month: r.approx_buyers for r in approx.approx_distinct_buyers_by_month(spark, sf_dir).collect()}
    assert approx_buyers.keys() == exact_buyers.keys()
    for month, exact in exact_buyers.items():
        assert abs(approx_buyers[month] - exact) <= 0.02 * exact + 1

    n = m.items.count()
    exact_lines = {r.product_id: r.c for r in m.items.where(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("c")).collect()}
    reported = {r.product_id: r.approx_lines for r in approx.approx_top_products(spark, sf_dir).collect()}
    for pid, c in exact_lines.items():
        if c > 0.01 * n:
            assert pid in reported
        if c < 0.005 * n:
            assert pid not in reported
    for pid, est in reported.items():
        assert abs(est - exact_lines[pid]) <= 0.001 * n

    delays = (
        m.orders.where(F.col("order_status") == "delivered")
        .select("customer_id", F.extract(F.lit("DAY"), F.col("order_delivered_customer_date") - F.col("order_estimated_delivery_date")).alias("d"))
        .where(F.col("d").isNotNull())
        .join(m.customers.select("customer_id", "customer_state"), "customer_id", "left")
        .groupBy("customer_state").agg(F.sort_array(F.collect_list("d")).alias("ds"))
    )
    by_state = {r.customer_state: r.ds for r in delays.collect()}
    for r in approx.approx_delivery_delay_quantiles(spark, sf_dir).collect():
        ds = by_state[r.customer_state]
        assert r.n_orders == len(ds)
        for q, v in ((0.5, r.p50_delay_days), (0.9, r.p90_delay_days)):
            target = math.ceil(q * len(ds))
            ranks = [i + 1 for i, x in enumerate(ds) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(ds) + 1

def test_csv_null_tokens_are_opt_in(spark, scratch):
    from marketlens.sources.csv import PANDAS_NULL_TOKENS

    path = f"{scratch}/customers.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n")
        fh.write("c1,u1,01037,NA,null\n")
    kept, _ = csv_scan(spark, path, CUSTOMERS)
    assert tuple(kept.first()) == ("c1", "u1", "01037", "NA", "null")
    nulled, _ = csv_scan(spark, path, CUSTOMERS, null_tokens=PANDAS_NULL_TOKENS)
    assert tuple(nulled.first()) == ("c1", "u1", "01037", None, None)
