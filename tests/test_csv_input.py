"""The same jobs over the tables exported as headed CSV files give the Parquet results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.plans import geography, mart, revenue, sellers
from marketlens.sources.tables import TABLE_NAMES, Marketplace, table_path
from tests.oracle import normalized


@pytest.fixture(scope="module")
def csv_dir(spark, sf_dir):
    import tempfile

    folder = tempfile.mkdtemp(prefix="marketlens-csv-")
    for name in TABLE_NAMES:
        df = spark.read.parquet(table_path(sf_dir, name))
        text = df.select(*[F.col(f.name).cast(StringType()).alias(f.name) for f in df.schema.fields])
        (
            text.coalesce(1)
            .write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(table_path(folder, name, "csv"))
        )
    return folder


def _same(a, b) -> bool:
    return normalized(a.collect()) == normalized(b.collect())


@pytest.mark.parametrize(
    "job",
    [
        lambda m: revenue.monthly_revenue_of(m.orders, m.items),
        lambda m: mart.order_summary_of(m),
        lambda m: geography.state_centroids_of(m.geolocation),
        lambda m: sellers.seller_reviews_of(m.items, m.reviews),
    ],
    ids=["monthly_revenue", "order_summary", "state_centroids", "seller_reviews"],
)
def test_csv_tables_give_the_parquet_results(spark, sf_dir, csv_dir, job):
    assert _same(job(Marketplace(spark, csv_dir, fmt="csv")), job(Marketplace(spark, sf_dir)))
