"""Reading the nine marketplace tables and their de-duplicated forms.

:class:`Marketplace` is the entry point of every job: it reads the raw tables
from one folder and hands out lazily built, de-duplicated DataFrames.  Each
property returns the same DataFrame object every time, so a job that uses a
table twice gives Catalyst one sub-plan it can reuse (``ReusedExchange``)
rather than two scans and two shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import is_delivered
from marketlens.operators.categories import patch_categories
from marketlens.operators.dedupe import (
    FILE_COL,
    ROW_COL,
    dedupe_reviews_by_id,
    distinct_rows,
)
from marketlens.schema import SPECS, raw_struct
from marketlens.sources.csv import read_csv_table

# Raw table names, parents before children (the load order).
TABLE_NAMES = (
    "customers",
    "sellers",
    "product_category_name_translation",
    "products",
    "shop_orders",
    "order_items",
    "payments",
    "reviews",
    "geolocation",
)


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives in ``base_dir``: ``<name>.parquet`` or ``<name>.csv`` (file or folder)."""
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def with_position(df: DataFrame) -> DataFrame:
    """Add the row's source file and its position in that file.

    Parquet exposes the row index within the file as hidden metadata, so file
    order survives any split of the scan into tasks.
    """
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(FILE_COL),
        F.col("_metadata.row_index").alias(ROW_COL),
    )


class Marketplace:
    """The marketplace tables of one folder, raw and de-duplicated."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        deduplicated: bool = False,
        fmt: str = "parquet",
        trust_keys: bool = True,
        null_tokens: Sequence[str] = (),
        paths: Mapping[str, str] | None = None,
    ):
        """``fmt`` is ``parquet`` or ``csv`` (headed files, as exported by the source system).
        ``deduplicated`` says the folder already holds de-duplicated tables (as
        written by :meth:`materialize`), so repeats need not be removed again.
        ``trust_keys`` de-duplicates on each table's copies key (rows equal in
        it are copies); jobs that verify that guarantee pass False and compare
        whole rows.  ``null_tokens`` are texts that CSV files use for missing
        values, and ``paths`` names the file or folder of tables that are not
        at their usual place."""
        if fmt not in ("parquet", "csv"):
            raise ValueError(f"unsupported table format {fmt!r}")
        self.spark = spark
        self.base_dir = base_dir
        self.deduplicated = deduplicated
        self.fmt = fmt
        self.trust_keys = trust_keys
        self.null_tokens = tuple(null_tokens)
        self.paths = dict(paths or {})

    def raw(self, name: str) -> DataFrame:
        """A table as stored in the folder, read with its known file schema."""
        return self._read(name)

    def raw_with_position(self, name: str) -> DataFrame:
        """The raw table with each row's source file and place in it."""
        if self.fmt == "csv":
            return self._read(name, positions=True)
        return with_position(self._read(name))

    def raw_values(self, name: str) -> DataFrame:
        """The raw table with positions and its values as the files hold them: text in CSV files.

        Loading reads this form, so that values which do not parse can be reported.
        """
        if self.fmt == "csv":
            return self._read(name, positions=True, parsed=False)
        return self.raw_with_position(name)

    def _read(self, name: str, positions: bool = False, parsed: bool = True) -> DataFrame:
        path = self.paths.get(name) or table_path(self.base_dir, name, self.fmt)
        if self.fmt == "csv":
            schema = raw_struct(SPECS[name])
            return read_csv_table(
                self.spark, path, schema, positions=positions, null_tokens=self.null_tokens, parsed=parsed
            )
        return self.spark.read.schema(raw_struct(SPECS[name])).parquet(path)

    def _clean(self, name: str, rows: Column | None = None) -> DataFrame:
        table = self.raw(name) if rows is None else self.raw(name).where(rows)
        if self.deduplicated:
            return table
        key = SPECS[name].copies_key if self.trust_keys else ()
        return distinct_rows(table, key)

    def lookup(self, name: str, key: str, *attributes: str) -> DataFrame:
        """``key`` and ``attributes`` of a table, one row per key, for joining to rows in which some key is hot.

        Repeats are removed on all the columns, not the key alone.  The result
        is then not partitioned by the key, the join has to shuffle both of
        its sides, and adaptive execution can split a hot key among tasks.
        """
        columns = self.raw(name).select(key, *attributes)
        return columns if self.deduplicated else columns.distinct()

    def materialize(self, folder: str) -> "Marketplace":
        """Write every de-duplicated table once under ``folder`` and read them from there.

        Jobs that run many queries over the same tables then pay for the
        de-duplication shuffles once, and their plans start from the stored
        rows instead of the whole lineage.
        """
        tables = {
            "customers": self.customers,
            "sellers": self.sellers,
            "product_category_name_translation": self.translation,
            "products": self.products,
            "shop_orders": self.orders,
            "order_items": self.items,
            "payments": self.payments,
            "reviews": self.reviews,
            "geolocation": self.geolocation,
        }
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(table_path(folder, name))
        return Marketplace(self.spark, folder, deduplicated=True)

    # De-duplicated tables.

    @cached_property
    def customers(self) -> DataFrame:
        return self._clean("customers")

    @cached_property
    def sellers(self) -> DataFrame:
        return self._clean("sellers")

    @cached_property
    def translation(self) -> DataFrame:
        return self._clean("product_category_name_translation")

    @cached_property
    def products(self) -> DataFrame:
        return self._clean("products")

    @cached_property
    def orders(self) -> DataFrame:
        return self._clean("shop_orders")

    @cached_property
    def delivered_orders(self) -> DataFrame:
        """Delivered orders.  Copies are alike, so the filter comes first and reaches the scan."""
        return self._clean("shop_orders", is_delivered())

    @cached_property
    def items(self) -> DataFrame:
        return self._clean("order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return self._clean("payments")

    @cached_property
    def reviews(self) -> DataFrame:
        """First row per review_id in file order."""
        if self.deduplicated:
            return self.raw("reviews")
        return dedupe_reviews_by_id(self.raw_with_position("reviews"))

    @cached_property
    def geolocation(self) -> DataFrame:
        return self._clean("geolocation")

    @cached_property
    def translation_completed(self) -> DataFrame:
        """The translation with every untranslated product category mapped to itself."""
        return patch_categories(self.products, self.translation)
