"""Loading exports with faults: nothing may be lost in silence. The rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.operators.constraints import conform
from marketlens.plans.exports import load_exports
from marketlens.plans.ingest import patch_categories
from marketlens.plans.mart import changed_order_ids
from marketlens.plans.quarantine import load_rows
from marketlens.schema import SPECS
from marketlens.sources.csv import csv_scan
from marketlens.sources.tables import Marketplace
from tests.tables import customer, item, order, payment, write_tables

SELLERS = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
PRODUCTS = ",".join(SPECS["products"].column_names) + "\n"


def test_files_of_one_folder_are_read_by_their_own_headers(spark, scratch):
    for name, text in (("a", f"{SELLERS}s1,01000,x,SP\n"), ("b", "seller_state,seller_city,seller_zip_code_prefix,seller_id\nRJ,y,02000,s2\n")):
        with open(f"{scratch}/{name}.csv", "w") as out:
            out.write(text)
    typed, _ = csv_scan(spark, f"{scratch}/b.csv", SPECS["sellers"])
    assert typed.first().seller_id == "s2"
    both, _ = csv_scan(spark, scratch, SPECS["sellers"])
    assert sorted(map(tuple, both.collect())) == [("s1", "01000", "x", "SP"), ("s2", "02000", "y", "RJ")]


def test_fractions_do_not_fit_whole_numbers(spark):
    spec = SPECS["products"]
    for kind, values in (("string", ["40.7", "-0.9", "40.0", "3e9"]), ("double", [40.7, -0.9, 40.0, 3e9])):
        rows = spark.createDataFrame([(f"p{k}", v) for k, v in enumerate(values)], f"product_id string, product_weight_g {kind}")
        rows = rows.select(*[c if c in rows.columns else F.lit(None).cast("int").alias(c) for c in spec.column_names])
        typed, violations = conform(spec, rows, by_row=True)
        assert [r.product_weight_g for r in typed.orderBy("product_id").collect()] == [None, None, 40, None]
        assert {r.row_key: r.rule for r in violations.collect()} == {"p0": "unparsable", "p1": "unparsable", "p3": "overflow"}


def test_rows_are_set_aside_with_their_children(spark, scratch):
    folder = write_tables(
        spark,
        customers=[customer("c1", "u1"), customer("c2", None), customer("c3", "u3", state="TOO LONG")],
        products=[{"product_id": "p1", "product_category_name": "toys"}],
        shop_orders=[order("o1"), order("o2", "c2"), order("o3", None), order("o4", status=None)],
        order_items=[item("o1"), item("o1"), item("o1", 2, price=-1, seller="none"), item("o2"), item("o3", seller=None, product=None)],
        sellers=[{"seller_id": "s1"}],
        payments=[payment("o2", 1, "x" * 21, 5)],
        geolocation=[("1", 9999.9999999, 0.0, None, None), ("1", float("nan"), None, None, None), ("1", 1.0, None, None, None)],
    )
    report, store = load_rows(Marketplace(spark, folder), f"{scratch}/store")
    counts = {r.table_name: tuple(r)[1:] for r in report.collect()}
    assert counts == {
        "customers": (3, 0, 2, 1), "sellers": (1, 0, 0, 1), "product_category_name_translation": (0, 0, 0, 0), "products": (1, 0, 0, 1),
        "shop_orders": (4, 0, 2, 2), "order_items": (5, 1, 2, 2), "payments": (1, 0, 1, 0), "reviews": (0, 0, 0, 0), "geolocation": (3, 0, 2, 1),
    }
    reasons = {(r.order_id, r.order_item_id): r.broken_rules for r in store.quarantined("order_items").collect()}
    assert reasons == {("o1", 2): ["price_nonnegative", "foreign_key:seller_id"], ("o2", 1): ["foreign_key:order_id"]}
    assert [tuple(r) for r in store.loaded("product_category_name_translation").collect()] == [("toys", "toys")]
    assert store.quarantined("payments").first().broken_rules == ["too_long:payment_type", "foreign_key:order_id"]
    analysis = store.marketplace()
    assert [r.order_id for r in analysis.items.orderBy("order_id").collect()] == ["o1", "o3"]
    assert analysis.payments.count() == 0


def test_exports_are_stored_unless_a_value_is_bad(spark, scratch):
    for name, text in (
        ("shops 1", f"{SELLERS}s1,01000,NA,SP\ns1,01000,null,SP\n"),
        ("shops 2", 'seller_state,seller_city,seller_zip_code_prefix,seller_id\nRJ,"São\n""João""",N/A,s2\n'),
        ("goods", f"{PRODUCTS}p1,toys,1,2,3,400,5,6,7.0\np2,nan,1,2,3,400 g,5,6,7.5\n"),
    ):
        with open(f"{scratch}/{name}.csv", "w") as out:
            out.write(text)
    load = load_exports(spark, {"sellers": [f"{scratch}/shops 1.csv", f"{scratch}/shops 2.csv"], "products": f"{scratch}/goods.csv"}, f"{scratch}/store")
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in load.report.collect()}
    assert report["sellers", "seller_city"] == (3, 2, 0, True)
    assert report["sellers", "seller_zip_code_prefix"] == (3, 1, 0, True)
    assert report["products", "product_weight_g"] == (2, 0, 1, False)
    assert report["products", "product_category_name"] == (2, 1, 0, False)
    assert sorted(map(tuple, load.bad_values.collect())) == [
        ("products", "product_weight_g", "p2", "400 g"), ("products", "product_width_cm", "p2", "7.5")
    ]
    assert set(load.paths) == {"sellers"}
    stored = Marketplace(spark, scratch, deduplicated=True, paths=load.paths).sellers
    assert sorted(r.seller_city or "" for r in stored.collect()) == ["", 'São\n"João"']


def test_patching_a_store_twice_adds_nothing(spark, small_dir, scratch):
    once = patch_categories(spark, small_dir, f"{scratch}/names").count()
    assert patch_categories(spark, small_dir, f"{scratch}/names").count() == once


def test_an_order_that_loses_its_review_counts_as_changed(spark):
    reviews = spark.createDataFrame([("r1", "o1"), ("r1", "o2"), ("r2", "o3")], "review_id string, order_id string")
    none = spark.createDataFrame([], "order_id string")
    changed = changed_order_ids(none, none, reviews.where("order_id = 'o1'"), reviews)
    assert sorted(r.order_id for r in changed.collect()) == ["o1", "o2"]
