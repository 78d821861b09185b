"""Loading headed CSV exports from any paths, with an account of every column.

Each table's files are read once, by their own headers.  The typed rows are
stored together with the values that do not read as their column's type; all
counts, the list of bad values and the final table come from there.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.functions.expressions import key_text
from marketlens.operators.constraints import parse_as
from marketlens.plans.load import deduplicated
from marketlens.schema import TABLES, TableSpec, raw_struct
from marketlens.sources.csv import PANDAS_NULL_TOKENS, PLACE_COLS, read_csv_text
from marketlens.sources.store import write_table
from marketlens.sources.tables import table_path

REPORT = "table_name string, column_name string, rows_read bigint, missing_values bigint, bad_values bigint, stored boolean"
BAD_VALUES = "table_name string, column_name string, row_key string, value string"


@dataclass
class ExportLoad:
    report: DataFrame  # one row per table and column
    bad_values: DataFrame  # every value that does not parse, with its row's key
    paths: dict[str, str]  # where each stored table lies


def parsed_rows(spec: TableSpec, text: DataFrame, null_tokens: Sequence[str]) -> DataFrame:
    """The rows of a text table in their types, with ``bad``: a (column, value) for every value that does not parse."""
    typed, bad = [], []
    for field in raw_struct(spec).fields:
        value = F.when(~F.col(field.name).isin("", *null_tokens), F.col(field.name))
        if isinstance(field.dataType, StringType):
            typed.append(value.alias(field.name))
            continue
        parsed = parse_as(value, field.dataType)
        typed.append(parsed.alias(field.name))
        bad.append(F.when(value.isNotNull() & parsed.isNull(), F.struct(F.lit(field.name).alias("column_name"), value.alias("value"))))
    empty = F.array().cast("array<struct<column_name: string, value: string>>")
    return text.select(*typed, *PLACE_COLS, (F.array_compact(F.array(*bad)) if bad else empty).alias("bad"))


def load_exports(
    spark: SparkSession,
    paths: Mapping[str, str | Sequence[str]],
    folder: str,
    null_tokens: Sequence[str] = PANDAS_NULL_TOKENS,
) -> ExportLoad:
    """Load the tables named in ``paths`` (files or folders each) into the new ``folder``.

    Empty fields and ``null_tokens`` are missing values, in text columns too.  A
    table with a bad value is not stored; all others are, without repeats.
    """
    report, stored = [], {}
    bad_values = spark.createDataFrame([], BAD_VALUES)
    for spec in TABLES:
        if spec.name not in paths:
            continue
        text = read_csv_text(spark, paths[spec.name])
        absent = [c for c in spec.column_names if c not in text.columns]
        if absent:
            raise ValueError(f"{paths[spec.name]}: header lacks {absent}")
        rows = write_table(parsed_rows(spec, text, null_tokens), f"{folder}/_parsed/{spec.name}")
        present = rows.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in spec.column_names]).first()
        key = key_text(*spec.primary_key) if spec.primary_key else F.lit(None).cast("string")
        bad = rows.select(key.alias("row_key"), F.explode("bad").alias("bad")).select(
            F.lit(spec.name).alias("table_name"), "bad.column_name", "row_key", "bad.value"
        )
        n_bad = {row.column_name: row["count"] for row in bad.groupBy("column_name").count().collect()}
        if n_bad:
            bad_values = bad_values.unionByName(bad)
        else:
            stored[spec.name] = table_path(folder, spec.name)
            write_table(deduplicated(spec, rows), stored[spec.name])
        for c in spec.column_names:
            missing = present["_rows"] - present[c] - n_bad.get(c, 0)
            report.append((spec.name, c, present["_rows"], missing, n_bad.get(c, 0), not n_bad))
    return ExportLoad(spark.createDataFrame(report, REPORT), bad_values, stored)
