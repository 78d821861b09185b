"""Each data-quality check and constraint finds exactly its planted fault and nothing on clean rows."""

from __future__ import annotations

from marketlens.plans import quality
from tests.tables import customer, item, order, payment, review, write_tables

CLEAN = dict(
    customers=[customer("c1", "u1"), customer("c2", "u2")],
    sellers=[{"seller_id": "s1", "seller_state": "SP"}],
    products=[{"product_id": "p1", "product_category_name": "casa"}],
    product_category_name_translation=[("casa", "home")],
    shop_orders=[
        order("o1", "c1", order_delivered_customer_date="2032-01-05 00:00:00"),
        order("o2", "c2", status="shipped"),
    ],
    order_items=[item("o1", 1), item("o2", 1, price=0.5)],
    payments=[payment("o1", 1, "boleto", 11), payment("o2", 1, "voucher", 0)],
    reviews=[review("r1", "o1", 5, "2032-01-06"), review("r2", "o2", 1)],
)


def _report(spark, **tables) -> dict[str, int]:
    folder = write_tables(spark, **tables)
    return {r.check_name: r.violations for r in quality.data_quality_report(spark, folder).collect()}


def test_clean_tables_pass_every_check(spark):
    report = _report(spark, **CLEAN)
    assert len(report) == 11 and set(report.values()) == {0}


def test_each_planted_fault_trips_its_own_check(spark):
    t = {k: list(v) for k, v in CLEAN.items()}
    t["shop_orders"] += [
        order("o3", "missing-customer"),                      # orphan order
        order("o4", "c1", purchased=None),                    # no purchase time
        order("o5", "c1", order_delivered_customer_date="2031-12-31 00:00:00"),  # delivered before purchase
        order("o6", "c1", status="canceled"),                 # same id as below, other row
        order("o6", "c1", status="delivered"),
    ]
    t["order_items"] += [
        item("o1", 2, product="no-such-product"),             # orphan product
        item("o1", 3, seller=None),                           # null seller is an orphan
        item("o1", 4, price=0),                               # non-positive price
    ]
    t["payments"] += [payment("x1", 1, "boleto", 5), payment("o1", 2, "boleto", -1)]
    t["reviews"] += [review("r3", "x2", 4), review("r4", "o1", 6), review("r5", "o1", None)]
    report = _report(spark, **t)
    assert report == {
        "dq_orphan_orders": 1,
        "dq_orphan_item_products": 1,
        "dq_orphan_item_sellers": 1,
        "dq_orphan_payments": 1,
        "dq_orphan_reviews": 1,
        "dq_duplicate_orders": 1,
        "dq_nonpositive_prices": 1,
        "dq_negative_payments": 1,
        "dq_delivered_before_purchase": 1,
        "dq_review_score_range": 1,
        "dq_missing_purchase_time": 1,
    }


def test_constraints_are_looser_than_checks_on_nulls_and_zero(spark):
    t = {k: list(v) for k, v in CLEAN.items()}
    t["shop_orders"] += [order("o7", None, status=None)]      # null reference passes, null status does not
    t["order_items"] += [item("o7", 1, price=0), item("o7", 2, price=-1, freight=-2)]
    folder = write_tables(spark, **t)
    fks = quality.enforce_foreign_keys(spark, folder).collect()
    assert fks == []
    nulls = [(r.table_name, r.column_name, r.row_key) for r in quality.enforce_not_null(spark, folder).collect()]
    assert nulls == [("shop_orders", "order_status", "o7")]
    checks = sorted((r.rule, r.row_key) for r in quality.enforce_checks(spark, folder).collect())
    assert checks == [("freight_nonnegative", "o7|2"), ("price_nonnegative", "o7|2")]
    keys = quality.enforce_primary_keys(spark, folder).collect()
    assert keys == []
