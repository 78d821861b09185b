"""Completing the category translation before products are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Distinct non-null product categories that have no translation row (exact comparison)."""
    used = products.select("product_category_name").where(F.col("product_category_name").isNotNull()).distinct()
    known = translation.select("product_category_name")
    return used.join(known, "product_category_name", "left_anti")


def patch_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """The translation plus one row per missing category, using its own name as the English name.

    The added rows come from :func:`missing_categories`, which excludes names
    already present, so applying the patch again adds nothing.
    """
    added = missing_categories(products, translation).select(
        "product_category_name", F.col("product_category_name").alias("product_category_name_english")
    )
    return translation.select("product_category_name", "product_category_name_english").unionByName(added)
