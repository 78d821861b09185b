"""One spelling per city across buyers, sellers and coordinates."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StructType

from marketlens.sources.store import new_run_dir, write_table
from marketlens.sources.tables import Marketplace, table_path

CITY_COLUMNS = {"customers": "customer_city", "sellers": "seller_city", "geolocation": "geolocation_city"}
COUNTS = {"customers": "customer_rows", "sellers": "seller_rows", "geolocation": "geolocation_rows"}


def tidy(name: str) -> str:
    """``name`` without white space at its ends and with single spaces inside."""
    return " ".join(name.split())


def city_key(name: str) -> str:
    """What all spellings of a city have in common: no accents, no capitals, single spaces."""
    parts = unicodedata.normalize("NFD", tidy(name).lower())
    return "".join(char for char in parts if not unicodedata.category(char).startswith("M"))


@pandas_udf(StructType().add("spelling", "string").add("key", "string"))
def _spelling_and_key(names: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({"spelling": names.map(tidy), "key": names.map(city_key)})


def city_names(tables: dict[str, DataFrame]) -> DataFrame:
    """Every city name as given, with the ``city`` it is to be called and its rows in each table.

    Spark has no function that takes accents apart, so Python does it, once for
    each different name.  A city gets the spelling that most of its rows have.
    """
    named = [
        df.groupBy(F.col(CITY_COLUMNS[t]).alias("name")).agg(F.count(F.lit(1)).alias(COUNTS[t])) for t, df in tables.items()
    ]
    rows = named[0]
    for more in named[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    counts = rows.where("name is not null").groupBy("name").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS.values()])
    keyed = counts.withColumn("_both", _spelling_and_key("name")).select("*", "_both.*").drop("_both").where("spelling <> ''")
    uses = sum((F.col(c) for c in COUNTS.values()), F.lit(0))
    # The smallest of (-rows, spelling) is the most used spelling, the first by character code among equals.
    spellings = keyed.groupBy("key", "spelling").agg(F.sum(uses).alias("uses"))
    chosen = spellings.groupBy("key").agg(F.min(F.struct(-F.col("uses"), "spelling"))["spelling"].alias("city"))
    return keyed.join(chosen, "key").select("name", "city", *COUNTS.values())


def with_unified_city(df: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """``df`` with the names in ``column`` replaced by their city's spelling; null and blank names stay."""
    replace = names.select(F.col("name").alias("_name"), F.col("city").alias("_city"))
    joined = df.join(replace, df[column] == F.col("_name"), "left")
    return joined.withColumn(column, F.coalesce("_city", column)).select(*df.columns)


def unify_city_names(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the three tables with one spelling per city, and report the cities.

    The tables are written without repeated rows to ``output_dir``, or to a new
    folder of the store.
    """
    m = Marketplace(spark, base_dir)
    tables = {"customers": m.customers, "sellers": m.sellers, "geolocation": m.geolocation}
    folder = output_dir or new_run_dir(spark, "unify_city_names")
    names = write_table(city_names(tables), f"{folder}/city_names")
    for name, df in tables.items():
        write_table(with_unified_city(df, CITY_COLUMNS[name], names), table_path(folder, name))
    return names.groupBy("city").agg(F.count(F.lit(1)).alias("spellings"), *[F.sum(c).alias(c) for c in COUNTS.values()])
