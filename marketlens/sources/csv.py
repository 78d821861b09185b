"""Reading headed comma-separated files with a declared schema.

Columns are matched by header name, not position, in every file: files of one
table may have their columns in different orders.  Quoted fields may hold
commas, doubled quotes and CR/LF line breaks; backslashes are ordinary characters.  Parsing
multi-line records makes each file one unsplittable scan task, so large
inputs should arrive as many files, which Spark then reads in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructType

from marketlens.operators.constraints import conform, parse_as
from marketlens.schema import TableSpec

_BOM = "﻿"

# Texts that pandas' CSV reader takes as missing by default (the empty field
# is already null here).  Pass these as ``null_tokens`` to read files the way
# a pandas-based loader of the same exports would.
PANDAS_NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


HEADERS_AT_ONCE = 16
PLACE_COLS = ("_source_file", "_source_row")


def with_place(df: DataFrame) -> DataFrame:
    """``df``, read directly from files, with each row's file and its place there: split start, then scan order."""
    row = F.struct(F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("n"))
    return df.select("*", F.col("_metadata.file_path").alias(PLACE_COLS[0]), row.alias(PLACE_COLS[1]))


def read_csv_text(spark: SparkSession, path: str | Sequence[str], multiline: bool = True) -> DataFrame:
    """Every column of headed CSV files as text, named by the header, and each row's place.

    ``path`` is a file or folder, or several.  Files are read together with those
    that have the same header, and the groups are joined by column name, so
    there are as many scans as different headers.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        # A file whose header is not the expected one stops the read.
        .option("enforceSchema", False)
    )

    def header(file: str) -> tuple[str, ...]:
        return tuple(reader.csv(file).columns)

    paths = path if isinstance(path, str) else list(path)
    files = sorted(map(unquote, spark.read.text(paths).inputFiles()))
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(header, files))
    alike: dict[tuple[str, ...], list[str]] = {}
    for file, columns in zip(files, headers, strict=True):
        if columns:  # Spark leaves empty files where a partition had no rows
            alike.setdefault(columns, []).append(file)
    if not alike:
        return with_place(reader.csv(paths))
    groups = [with_place(reader.csv(group)).toDF(*[c.lstrip(_BOM) for c in columns], *PLACE_COLS) for columns, group in alike.items()]
    return reduce(DataFrame.unionByName, groups)


def csv_scan(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    multiline: bool = True,
    null_tokens: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Read ``path`` and conform it to ``spec``; returns ``(typed rows, conformance violations)``.

    Empty fields are null.  ``null_tokens`` lists further texts to read as null
    (such as ``NA``); by default every other text is kept exactly.
    """
    text = read_csv_text(spark, path, multiline)
    missing = [c for c in spec.column_names if c not in text.columns]
    if missing:
        raise ValueError(f"{path}: header lacks {missing}")
    cols = []
    for c in spec.column_names:
        v = F.col(c)
        if null_tokens:
            v = F.when(~v.isin(list(null_tokens)), v)
        cols.append(v.alias(c))
    return conform(spec, text.select(*cols))


def read_csv_table(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    multiline: bool = True,
    positions: bool = False,
    null_tokens: Sequence[str] = (),
    parsed: bool = True,
) -> DataFrame:
    """A headed CSV file or folder read into ``schema``, columns by header name.

    Texts in ``null_tokens`` are null.  Text that does not parse as its
    column's type becomes null too, unless ``parsed`` is False: then every
    value stays text, for a caller that checks it, but equal numbers and times
    are spelled alike (``-46.50`` as ``-46.5``), so that repeats can be told.  With ``positions`` each row also
    carries its file and its place in it (split start, then scan order), so
    first-in-file-order rules hold for CSV input too.
    """
    text = read_csv_text(spark, path, multiline)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path}: header lacks {missing}")
    cols = []
    for f in schema.fields:
        value = F.when(~F.col(f.name).isin(list(null_tokens)), F.col(f.name)) if null_tokens else F.col(f.name)
        if not isinstance(f.dataType, StringType):
            typed = parse_as(value, f.dataType)
            value = typed if parsed else F.coalesce(typed.cast("string"), value)
        cols.append(value.alias(f.name))
    if not positions:
        return text.select(*cols)
    return text.select(*cols, *PLACE_COLS)
