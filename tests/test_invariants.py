"""Invariants across queries, append key checks, and the shape of the plans."""

from __future__ import annotations

import pytest

from marketlens.operators.dedupe import distinct_rows
from marketlens.plans import  mart, products, revenue, sellers
from marketlens.sources.tables import Marketplace


def test_order_summary_has_one_row_per_order(spark, sf_dir):
    summary = mart.order_summary_of(Marketplace(spark, sf_dir))
    assert summary.count() == summary.select("order_id").distinct().count()
    assert summary.count() == Marketplace(spark, sf_dir).orders.select("order_id").distinct().count()


def test_deduplication_is_idempotent(spark, sf_dir):
    m = Marketplace(spark, sf_dir)
    once = distinct_rows(m.raw("geolocation"))
    assert once.exceptAll(distinct_rows(once)).count() == 0
    reviews = m.reviews
    assert reviews.count() == reviews.select("review_id").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sellers.seller_scorecard(spark, sf_dir).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sellers.seller_scorecard(spark, sf_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a) == sorted(b)
