"""Hand-worked cases for the rules every query shares: whole days, latest review,
payment mode, missing children, segments, revenue meanings, rounding and ordering."""

from __future__ import annotations

from decimal import Decimal

from marketlens.functions.expressions import rounded_ratio
from marketlens.plans import delivery, mart, products, revenue, sellers
from tests.tables import customer, item, order, payment, review, write_tables

EST = "2032-02-01 00:00:00"


def _delivered_at(hours: int) -> str:
    import datetime as dt

    return (dt.datetime.fromisoformat(EST) + dt.timedelta(hours=hours)).isoformat(sep=" ")


def test_whole_days_truncate_toward_zero_and_buckets(spark):
    hours = [-168, -167, -24, -23, 23, 24]
    orders = [
        order(f"o{i}", order_delivered_customer_date=_delivered_at(h), order_estimated_delivery_date=EST)
        for i, h in enumerate(hours)
    ]
    folder = write_tables(spark, shop_orders=orders)
    got = dict(mart.delivery_delay_job(spark, folder).collect())
    assert [got[f"o{i}"] for i in range(len(hours))] == [-7, -6, -1, 0, 0, 1]
    buckets = {r.delivery_bucket: r.num_orders for r in delivery.delivery_vs_reviews(spark, folder).collect()}
    assert buckets == {"Very Early (7+ days)": 1, "Early": 2, "On Time": 2, "Late": 1}


def test_undated_review_is_latest_and_ties_go_to_later_answer(spark):
    folder = write_tables(
        spark,
        reviews=[
            review("r1", "a", 5, "2032-01-02"),
            review("r2", "a", 1, None),
            review("r3", "b", 2, "2032-01-05", "2032-01-06"),
            review("r4", "b", 4, "2032-01-05", "2032-01-07"),
            review("r5", "c", 3, "2032-01-05", None),
            review("r6", "c", 5, "2032-01-05", "2032-01-06"),
        ],
    )
    got = {r.order_id: r.review_score for r in mart.latest_review_job(spark, folder).collect()}
    assert got == {"a": 1, "b": 4, "c": 5}


def test_first_review_row_per_id_wins(spark):
    # The same review id appears later on another order with other text.
    folder = write_tables(spark, reviews=[review("r1", "o1", 5), review("r2", "o2", 3), review("r1", "o9", 1)])
    got = sorted((r.review_id, r.order_id) for r in mart.Marketplace(spark, folder).reviews.collect())
    assert got == [("r1", "o1"), ("r2", "o2")]


def test_payment_mode_counts_rows_and_breaks_ties_by_name(spark):
    folder = write_tables(
        spark,
        payments=[
            payment("a", 1, "voucher", 1),
            payment("a", 2, "voucher", 1),
            payment("a", 3, "credit_card", 90),
            payment("b", 1, "voucher", 5),
            payment("b", 2, "boleto", 5),
        ],
    )
    got = {r.order_id: (r.payment_type, r.total_payment_value) for r in mart.order_payment_rollup_job(spark, folder).collect()}
    assert got == {"a": ("voucher", Decimal("92.00")), "b": ("boleto", Decimal("10.00"))}


def test_order_without_children_keeps_null_columns(spark, scratch):
    folder = write_tables(spark, shop_orders=[order("o1")], customers=[customer("c1", "u1")])
    row = mart.order_summary(spark, folder, output_dir=f"{scratch}/summary").collect()[0]
    for c in ("num_items", "total_item_price", "total_freight_value", "order_total_value", "payment_type",
              "max_installments", "total_payment_value", "review_score"):
        assert row[c] is None
    assert row.customer_unique_id == "u1"


def test_three_meanings_of_revenue(spark):
    folder = write_tables(
        spark,
        shop_orders=[
            order("d", order_delivered_carrier_date="2032-01-02 00:00:00"),
            order("x", status="canceled"),
        ],
        order_items=[item("d", price=100, freight=10), item("x", price=50, freight=5)],
        products=[{"product_id": "p1", "product_category_name": "cat"}],
        product_category_name_translation=[("cat", "Category")],
    )
    assert revenue.monthly_revenue(spark, folder).collect()[0].revenue == Decimal("110.00")
    assert sellers.seller_shipping(spark, folder).collect()[0].total_revenue == Decimal("100.00")
    assert products.top_categories(spark, folder).collect()[0].category_revenue == Decimal("150.00")


def test_seller_score_weights_each_line_by_each_review(spark):
    folder = write_tables(
        spark,
        order_items=[item("a", 1), item("a", 2), item("b", 1)],
        reviews=[review("r1", "a", 5), review("r2", "a", 3), review("r3", "b", 1)],
    )
    assert sellers.seller_reviews(spark, folder).collect()[0].avg_review_score == Decimal("3.40")


def test_late_rate_counts_lines_with_a_carrier_date(spark):
    limit = "2032-01-05 00:00:00"
    folder = write_tables(
        spark,
        shop_orders=[
            order("late", order_delivered_carrier_date="2032-01-05 00:00:01"),
            order("exact", order_delivered_carrier_date=limit),
            order("nolimit", order_delivered_carrier_date="2032-01-09 00:00:00"),
            order("nocarrier"),
        ],
        order_items=[item("late", limit=limit), item("exact", limit=limit), item("nolimit"), item("nocarrier", limit=limit)],
    )
    row = sellers.seller_shipping(spark, folder).collect()[0]
    assert row.late_shipment_rate_pct == Decimal("33.33")
    assert row.num_orders == 4


def test_previous_month_is_previous_row_and_kpis(spark):
    months = [("a", "2032-01-10 00:00:00", 100), ("b", "2032-03-10 00:00:00", 150),
              ("c", "2032-04-10 00:00:00", 0), ("d", "2032-05-10 00:00:00", 50)]
    folder = write_tables(
        spark,
        shop_orders=[order(o, purchased=p) for o, p, _ in months],
        order_items=[item(o, price=v, freight=0) for o, _, v in months],
    )
    rows = revenue.monthly_revenue(spark, folder).collect()
    assert [r.pct_change_mom for r in rows] == [None, Decimal("50.00"), Decimal("-100.00"), None]
    k = revenue.revenue_kpis(spark, folder).collect()[0]
    assert (k.total_revenue, k.avg_monthly_revenue, k.latest_mom_change) == (Decimal("300.00"), Decimal("75.00"), None)


def test_null_purchase_month_sorts_last_and_feeds_latest_change(spark):
    folder = write_tables(
        spark,
        shop_orders=[order("a", purchased="2032-01-10 00:00:00"), order("b", purchased=None)],
        order_items=[item("a", price=100, freight=0), item("b", price=50, freight=0)],
    )
    rows = revenue.monthly_revenue(spark, folder).collect()
    assert rows[-1].order_month is None and rows[-1].pct_change_mom == Decimal("-50.00")
    assert revenue.revenue_kpis(spark, folder).collect()[0].latest_mom_change == Decimal("-50.00")


def test_rounding_is_exact_and_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(40054, 10001), (-201, 200), (201, 200), (5, 0), (1, 3)], "n long, d long"
    ).select(rounded_ratio("n", "d").alias("r"))
    assert [r.r for r in df.collect()] == [Decimal("4.00"), Decimal("-1.01"), Decimal("1.01"), None, Decimal("0.33")]
    money = spark.sql("SELECT CAST(1234449.60 AS DECIMAL(31,2)) a, CAST(10000000.00 AS DECIMAL(31,2)) b")
    assert money.select(rounded_ratio("a", "b", times=100, denominator_scale=2)).first()[0] == Decimal("12.34")


def test_categories_sharing_an_english_name_merge_and_uncategorized_drop(spark):
    folder = write_tables(
        spark,
        order_items=[item("o1", product="p1", price=10), item("o2", product="p2", price=20), item("o3", product="p3", price=40)],
        products=[
            {"product_id": "p1", "product_category_name": "casa"},
            {"product_id": "p2", "product_category_name": "lar"},
            {"product_id": "p3", "product_category_name": None},
        ],
        product_category_name_translation=[("casa", "home"), ("lar", "home")],
    )
    rows = products.top_categories(spark, folder).collect()
    assert [(r.category, r.category_revenue, r.num_orders) for r in rows] == [("home", Decimal("30.00"), 2)]


def test_untranslated_category_maps_to_itself(spark):
    folder = write_tables(
        spark,
        products=[{"product_id": "p1", "product_category_name": "a"}, {"product_id": "p2", "product_category_name": "b"},
                  {"product_id": "p3", "product_category_name": None}],
        product_category_name_translation=[("a", "A")],
    )
    m = mart.Marketplace(spark, folder)
    got = sorted(tuple(r) for r in m.translation_completed.collect())
    assert got == [("a", "A"), ("b", "b")]
    from marketlens.operators.categories import patch_categories

    twice = patch_categories(m.products, m.translation_completed)
    assert sorted(tuple(r) for r in twice.collect()) == got


def test_exact_repeats_count_once(spark):
    folder = write_tables(
        spark,
        shop_orders=[order("o1"), order("o1")],
        order_items=[item("o1", price=10, freight=1), item("o1", price=10, freight=1)],
    )
    row = revenue.monthly_revenue(spark, folder).collect()[0]
    assert row.revenue == Decimal("11.00")
