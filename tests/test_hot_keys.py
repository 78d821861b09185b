"""Joins on sellers and products must let adaptive execution split a key that very many order lines share."""

from __future__ import annotations

import pytest

from marketlens.plans import approx, geography, products, quality

THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def low_thresholds(spark):
    before = {key: spark.conf.get(key, None) for key in THRESHOLDS}
    for key, value in THRESHOLDS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.mark.parametrize(
    "job",
    [
        products.top_categories,
        geography.seller_customer_state_flow,
        quality.dq_orphan_item_sellers,
        quality.dq_orphan_item_products,
    ],
)
def test_hot_keys_are_split(spark, sf_dir, low_thresholds, job):
    df = job(spark, sf_dir)
    df.collect()
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_every_product_over_a_low_share_is_reported(spark):
    lines = spark.range(0, 50_000).selectExpr("concat('p', id % 400) AS product_id")
    assert approx.approx_top_products_of(lines, report_share=0.002).count() == 400
    with pytest.raises(ValueError, match="items_tracked"):
        approx.approx_top_products_of(lines, report_share=0.0001)
