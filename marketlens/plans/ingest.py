"""Jobs for the first load steps: de-duplication and completing the category translation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.categories import missing_categories as find_missing_categories
from marketlens.operators.dedupe import distinct_rows
from marketlens.sources.store import new_run_dir, stored_table, table_append, write_table
from marketlens.sources.tables import Marketplace


def dedupe_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One copy of each fully identical coordinate sample."""
    return distinct_rows(Marketplace(spark, base_dir).raw("geolocation"))


def dedupe_reviews_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first review row per review_id in file order."""
    return Marketplace(spark, base_dir).reviews


def missing_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return find_missing_categories(m.products, m.translation)


def patch_categories(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the translation unless it is stored already, then append each missing category mapped to itself.

    Returns the stored table after the append: the original rows unchanged plus
    one row per product category it lacked.  Missing names are found against
    the stored rows, so patching the same store again adds nothing.
    """
    m = Marketplace(spark, base_dir)
    path = store_dir or new_run_dir(spark, "product_category_name_translation")
    stored = stored_table(spark, path)
    if stored is None:
        stored = write_table(m.translation, path)
    added = find_missing_categories(m.products, stored).select(
        "product_category_name", F.col("product_category_name").alias("product_category_name_english")
    )
    return table_append(added, path)
