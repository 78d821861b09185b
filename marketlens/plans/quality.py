"""Jobs that validate the marketplace tables: data-quality checks and declared constraints.

These jobs check the guarantees other jobs rely on, so they compare whole rows
when removing repeats rather than trusting that equal keys mean copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import quality as dq
from marketlens.operators.constraints import (
    check_violations,
    conform,
    foreign_key_violations,
    not_null_violations,
    primary_key_violations,
)
from marketlens.schema import SPECS, TABLES
from marketlens.sources.tables import Marketplace


def loaded_tables(m: Marketplace) -> dict[str, DataFrame]:
    """Each table as the load stores it: repeats removed, reviews first per id."""
    return {
        "customers": m.customers,
        "sellers": m.sellers,
        "product_category_name_translation": m.translation,
        "products": m.products,
        "shop_orders": m.orders,
        "order_items": m.items,
        "payments": m.payments,
        "reviews": m.reviews,
        "geolocation": m.geolocation,
    }


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_checks_of(m: Marketplace) -> dict[str, DataFrame]:
    return dq.quality_checks(
        m.orders, m.raw("customers"), m.items, m.raw("products"), m.raw("sellers"), m.payments, m.reviews
    )


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return dq.data_quality_report(quality_checks_of(Marketplace(spark, base_dir, trust_keys=False)))


def dq_orphan_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir, trust_keys=False)
    return dq.dq_orphan_orders(m.orders, m.raw("customers"))


def dq_orphan_item_products(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir, trust_keys=False)
    return dq.dq_orphan_item_products(m.items, m.raw("products"))


def dq_orphan_item_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir, trust_keys=False)
    return dq.dq_orphan_item_sellers(m.items, m.raw("sellers"))


def dq_orphan_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir, trust_keys=False)
    return dq.dq_orphan_payments(m.payments, m.raw("shop_orders"))


def dq_orphan_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir, trust_keys=False)
    return dq.dq_orphan_reviews(m.reviews, m.raw("shop_orders"))


def dq_duplicate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return dq.dq_duplicate_orders(Marketplace(spark, base_dir, trust_keys=False).orders)


def dq_nonpositive_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return dq.dq_nonpositive_prices(Marketplace(spark, base_dir, trust_keys=False).items)


def dq_negative_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return dq.dq_negative_payments(Marketplace(spark, base_dir, trust_keys=False).payments)


def dq_delivered_before_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    return dq.dq_delivered_before_purchase(Marketplace(spark, base_dir, trust_keys=False).orders)


def dq_review_score_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return dq.dq_review_score_range(Marketplace(spark, base_dir, trust_keys=False).reviews)


def dq_missing_purchase_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return dq.dq_missing_purchase_time(Marketplace(spark, base_dir, trust_keys=False).orders)


def dq_status_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return dq.dq_status_profile(Marketplace(spark, base_dir, trust_keys=False).orders)


def enforce_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = loaded_tables(Marketplace(spark, base_dir, trust_keys=False))
    return _union([primary_key_violations(s, tables[s.name]) for s in TABLES if s.primary_key])


def enforce_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir, trust_keys=False)
    tables = loaded_tables(m)
    parents = dict(tables)
    parents["product_category_name_translation"] = m.translation_completed
    return _union([foreign_key_violations(s, tables[s.name], parents) for s in TABLES if s.references])


def enforce_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = loaded_tables(Marketplace(spark, base_dir, trust_keys=False))
    return _union([not_null_violations(s, tables[s.name]) for s in TABLES if s.required])


def enforce_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = loaded_tables(Marketplace(spark, base_dir, trust_keys=False))
    return _union([check_violations(s, tables[s.name]) for s in TABLES if s.checks])


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value of the de-duplicated tables that does not fit its declared type or length."""
    m = Marketplace(spark, base_dir, trust_keys=False)
    parts = []
    for spec in TABLES:
        deduped = m.raw(spec.name).dropDuplicates()
        parts.append(conform(spec, deduped)[1])
    return _union(parts)


def conformed_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table in its declared types (values that do not fit become null)."""
    return conform(SPECS[name], Marketplace(spark, base_dir, trust_keys=False).raw(name).dropDuplicates())[0]


