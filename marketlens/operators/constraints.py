"""Declared constraints re-expressed as Spark jobs that return their violations.

Parquet tables accept any rows, so keys, references, required columns, value
checks and declared types are enforced by these jobs before a table is
written.  Each returns one row per violation; an empty result means the
table satisfies the rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, StringType, TimestampNTZType

from marketlens.functions.expressions import key_text
from marketlens.schema import TableSpec


def _empty(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([], ", ".join(f"{c} string" for c in columns))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def primary_key_violations(spec: TableSpec, df: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Key values carried by more than one row, or with a null part.

    ``stored`` holds rows already in the target table when appending; its
    keys count too, so a batch repeating a stored key is caught.
    """
    keys = list(spec.primary_key)
    rows = df.select(*keys)
    if stored is not None:
        rows = rows.unionByName(stored.select(*keys))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where((F.col("rows") > 1) | any_null)
        .select(F.lit(spec.name).alias("table_name"), key_text(*keys).alias("row_key"), "rows")
    )


def foreign_key_violations(spec: TableSpec, df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null references with no parent row, counted per dangling value.

    A parent missing from ``parents`` counts as empty, so every non-null
    reference to it dangles.
    """
    parts = []
    for ref in spec.references:
        # Count child rows per referenced value first (combined map-side), so the
        # anti-join sees each distinct value once and reuses that partitioning.
        counts = (
            df.where(F.col(ref.column).isNotNull())
            .groupBy(F.col(ref.column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parent = parents.get(ref.parent)
        if parent is not None:
            keys = parent.select(F.col(ref.parent_column).cast("string").alias("value")).distinct()
            counts = counts.join(keys, "value", "left_anti")
        parts.append(
            counts.select(
                F.lit(spec.name).alias("table_name"),
                F.lit(ref.column).alias("column_name"),
                "value",
                "rows",
            )
        )
    if not parts:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, value string, rows bigint"
        )
    return _union_all(parts)


def dangling_rows(spec: TableSpec, df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame | None:
    """Every row with a non-null reference to no parent row: table, column, the row's own key and the value.

    None for a table without references; a parent missing from ``parents`` counts as empty.
    """
    parts = []
    for ref in spec.references:
        rows = df.where(F.col(ref.column).isNotNull()).withColumn("value", F.col(ref.column).cast("string"))
        parent = parents.get(ref.parent)
        if parent is not None:
            rows = rows.join(parent.select(F.col(ref.parent_column).cast("string").alias("value")), "value", "left_anti")
        row_key = key_text(*spec.primary_key) if spec.primary_key else F.lit(None).cast("string")
        parts.append(
            rows.select(
                F.lit(spec.name).alias("table_name"), F.lit(ref.column).alias("column_name"), row_key.alias("row_key"), "value"
            )
        )
    return _union_all(parts) if parts else None


def not_null_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Rows with a null in a required column; one row per row and column."""
    parts = [
        df.where(F.col(c).isNull()).select(
            F.lit(spec.name).alias("table_name"),
            F.lit(c).alias("column_name"),
            key_text(*spec.primary_key).alias("row_key"),
        )
        for c in spec.required
    ]
    if not parts:
        return _empty(df, ["table_name", "column_name", "row_key"])
    return _union_all(parts)


def check_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Rows breaking a declared value check (null passes); a row breaking two rules gives two rows."""
    parts = []
    for chk in spec.checks:
        v = F.col(chk.column)
        bad = F.lit(False)
        if chk.low is not None:
            bad = bad | (v < chk.low)
        if chk.high is not None:
            bad = bad | (v > chk.high)
        parts.append(
            df.where(bad).select(
                F.lit(spec.name).alias("table_name"),
                F.lit(chk.rule).alias("rule"),
                key_text(*spec.primary_key).alias("row_key"),
            )
        )
    if not parts:
        return _empty(df, ["table_name", "rule", "row_key"])
    return _union_all(parts)


def parse_as(source, dtype):
    """``source`` cast to ``dtype``; null when it does not fit."""
    if isinstance(dtype, IntegerType):
        # "40.0" is a whole number and "40.7" is none; a plain cast would cut the fraction off.
        number = source.try_cast("decimal(38,10)")
        return F.when(number == F.floor(number), number.try_cast("int"))
    return source.try_cast(dtype.simpleString())


def _fraction(number, dtype):
    """True for a number in range that a whole-number column cannot hold."""
    if not isinstance(dtype, IntegerType):
        return F.lit(False)
    return (F.abs(number) < 2**31) & (number != F.floor(number))


def _problem(column: str, rule, value):
    return F.struct(
        F.lit(column).alias("column_name"), rule.alias("rule"), value.cast("string").alias("bad_value")
    )


def conform(spec: TableSpec, df: DataFrame, by_row: bool = False) -> tuple[DataFrame, DataFrame]:
    """Cast ``df`` to the declared types and list every value that does not fit.

    Returns ``(typed, violations)``.  A violation is a non-null value that
    becomes null (``unparsable`` for text that is not a number or time,
    ``overflow`` for a number too large after rounding) or text longer than its
    declared length (``too_long``, counting characters).  With ``by_row`` each
    violation names its row by ``row_key``; otherwise violations are
    counted per table, column, rule and offending value, all in one pass over
    the table: each row contributes an array of its problems, which is
    exploded and aggregated.
    """
    typed_cols, problems = typed_columns(spec, df)
    typed_df = df.select(*typed_cols)
    if not problems:
        violations = df.sparkSession.createDataFrame(
            [],
            "table_name string, column_name string, rule string, bad_value string, "
            + ("row_key string" if by_row else "rows bigint"),
        )
        return typed_df, violations
    row_key = key_text(*spec.primary_key) if spec.primary_key else F.lit(None).cast("string")
    found = df.select(row_key.alias("row_key"), F.explode(F.filter(F.array(*problems), lambda p: p.isNotNull())).alias("p"))
    if by_row:
        return typed_df, found.select(F.lit(spec.name).alias("table_name"), "p.column_name", "p.rule", "p.bad_value", "row_key")
    violations = (
        found.groupBy("p.column_name", "p.rule", "p.bad_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(spec.name).alias("table_name"), "column_name", "rule", "bad_value", "rows")
    )
    return typed_df, violations


def typed_columns(spec: TableSpec, df: DataFrame) -> tuple[list, list]:
    """The columns of ``df`` in their declared types, and for each that may not fit a struct that says so, or null."""
    typed_cols = []
    problems = []
    for c in spec.columns:
        src = F.col(c.name)
        source_type = df.schema[c.name].dataType
        if isinstance(c.dtype, StringType):
            typed = src.cast("string")
            if c.max_length is not None:
                problems.append(
                    F.when(F.char_length(typed) > c.max_length, _problem(c.name, F.lit("too_long"), typed))
                )
        else:
            typed = parse_as(src, c.dtype)
            if source_type != c.dtype:
                if isinstance(source_type, StringType) and isinstance(c.dtype, TimestampNTZType):
                    rule = F.lit("unparsable")
                elif isinstance(source_type, StringType):
                    # Text that reads as a number but does not fit is an overflow.
                    number = src.try_cast("double")
                    rule = F.when(number.isNotNull() & ~F.isnan(number) & ~_fraction(number, c.dtype), F.lit("overflow")).otherwise(
                        F.lit("unparsable")
                    )
                elif isinstance(source_type, (DoubleType, FloatType)):
                    rule = F.when(F.isnan(src) | _fraction(src, c.dtype), F.lit("unparsable")).otherwise(F.lit("overflow"))
                else:
                    rule = F.lit("overflow")
                problems.append(F.when(src.isNotNull() & typed.isNull(), _problem(c.name, rule, src)))
        typed_cols.append(typed.alias(c.name))
    return typed_cols, problems


def broken_rules(spec: TableSpec, df: DataFrame) -> Column:
    """The rules about its own values that a row of ``df`` breaks, as an array of names such as ``not_null:order_status``.

    References and repeated keys need other rows and are not looked at here.
    """
    _, problems = typed_columns(spec, df)
    rules = [F.when(p.isNotNull(), F.concat_ws(":", p["rule"], p["column_name"])) for p in problems]
    rules += [F.when(F.col(c).isNull(), f"not_null:{c}") for c in spec.required]
    for check in spec.checks:
        too_low = F.lit(False) if check.low is None else F.col(check.column) < check.low
        too_high = F.lit(False) if check.high is None else F.col(check.column) > check.high
        rules.append(F.when(too_low | too_high, check.rule))
    return F.array_compact(F.array(*rules)).cast("array<string>")
