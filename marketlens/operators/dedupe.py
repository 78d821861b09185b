"""Removing repeated rows, the first step of every load and analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns that carry a row's place in its source: file path, then position in the file.
FILE_COL = "_source_file"
ROW_COL = "_source_row"
POSITION_COLS = (FILE_COL, ROW_COL)


def distinct_rows(df: DataFrame, copies_key: Sequence[str] = ()) -> DataFrame:
    """One copy of each fully identical row (nulls equal nulls, text exact, numbers by value).

    Planned as a partial aggregation on every executor before the shuffle, so
    copies of a row collapse where they are read: even a row repeated across a
    third of the table sends one copy per input split over the network.

    ``copies_key`` names columns whose equal values mark copies of one row, as
    the marketplace tables guarantee for their keys.  De-duplicating on them
    gives the same rows, but only the key is shuffled on, the columns a query
    does not use are pruned down to the scan, and later joins and
    aggregations on the key reuse the partitioning.
    """
    if copies_key:
        return df.dropDuplicates(list(copies_key))
    return df.dropDuplicates()


def first_by_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = POSITION_COLS,
    keep_order_columns: bool = False,
) -> DataFrame:
    """Keep the first row per key, by the given ordering (file order by default).

    Written as ``row_number() == 1`` over a key partition, which Spark plans as
    a partial per-partition group limit before the shuffle, so repeated keys
    are reduced map-side and only one candidate per key and input split moves.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    out = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    if not keep_order_columns:
        out = out.drop(*order)
    return out


def dedupe_reviews_by_id(reviews_with_position: DataFrame) -> DataFrame:
    """The first review row per ``review_id`` in file order (files by path, rows by position).

    Later rows with the same id are dropped even when they name another order
    or carry other text.  The input must carry the position columns added by
    :func:`marketlens.sources.tables.with_position`.
    """
    return first_by_position(reviews_with_position, ["review_id"])
