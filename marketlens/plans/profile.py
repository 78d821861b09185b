"""Fill, variety and range of every column, for the data dictionary and to spot a faulty export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, StructField

from marketlens.sources.tables import TABLE_NAMES, Marketplace


def _cell(field: StructField) -> Column:
    """One column's value as text that is equal exactly where the values are, and as a number or a time."""
    value, number, time = F.col(f"`{field.name}`"), F.lit(None), F.lit(None)
    if isinstance(field.dataType, DoubleType | FloatType):
        value = value + F.lit(0.0)  # makes -0.0 and 0.0 one value
        number = F.when(~F.isnan(value), value)
    elif isinstance(field.dataType, NumericType):
        number = value
    elif not isinstance(field.dataType, StringType):
        time = value
    length = F.char_length(value) if isinstance(field.dataType, StringType) else F.lit(None)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        value.cast("string").alias("value"),
        number.cast("double").alias("number"),
        time.cast("timestamp_ntz").alias("time"),
        length.cast("int").alias("length"),
    )


def column_profile_of(table: DataFrame) -> DataFrame:
    """One row per column of ``table``, repeated rows included.

    All columns are counted in one pass: equal values of a column are summed up
    inside each task first, so a value that fills most rows costs no more to
    shuffle than a rare one.  An empty table has a row per column too.
    """
    fields = table.schema.fields
    cells = table.select(F.inline(F.array(*[_cell(f) for f in fields])))
    # The rest of a cell follows from its value, so any one will do.
    values = cells.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), *[F.max(name).alias(name) for name in ("number", "time", "length")]
    )
    known = F.col("value").isNotNull()
    profile = values.groupBy("column_name").agg(
        F.sum("rows").alias("num_rows"),
        F.sum(F.when(~known, F.col("rows"))).alias("null_rows"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(known, F.col("rows"))).alias("top_value_rows"),
        *[f(c).alias(f"{f.__name__}_{c}") for c in ("number", "time", "length") for f in (F.min, F.max)],
    )
    names = table.sparkSession.createDataFrame([(f.name,) for f in fields], "column_name string")
    counts = ["num_rows", "null_rows", "distinct_values", "top_value_rows"]
    return names.join(profile, "column_name", "left").fillna(0, subset=counts)


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every column of the nine tables as they are stored."""
    m = Marketplace(spark, base_dir)
    profiles = [column_profile_of(m.raw(name)).select(F.lit(name).alias("table_name"), "*") for name in TABLE_NAMES]
    return reduce(DataFrame.unionByName, profiles)
