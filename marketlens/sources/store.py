"""Stored tables: where jobs write, how batches are appended, and SQL over them.

Stored tables live under one shared folder.  It is taken from the session
setting ``marketlens.store.dir`` or, when that is unset, from a ``marketlens``
folder inside ``spark.checkpoint.dir`` - the folder a cluster shares between
its executors.  Every run of a job writes into a fresh sub-folder, so a job
never deletes or overwrites files it did not make in the same run.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

STORE_SETTING = "marketlens.store.dir"


def store_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORE_SETTING, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        raise RuntimeError(
            f"no shared folder for stored tables: set {STORE_SETTING} or spark.checkpoint.dir"
        )
    return checkpoint.rstrip("/") + "/marketlens"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the store root."""
    return f"{store_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new path and return the stored table read back.

    Reading the written files back cuts the lineage, so later steps start from
    the stored rows instead of recomputing the plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table stored at ``path``, or None when there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def table_append(batch: DataFrame, path: str) -> DataFrame:
    """Append ``batch`` to the stored table at ``path``, matching columns by name.

    Stored rows are not rewritten: the batch lands as new files next to them.
    Columns are reordered to the stored table's order; a batch missing a stored
    column, or carrying an extra one, is refused.
    """
    spark = batch.sparkSession
    stored = spark.read.parquet(path)
    missing = [c for c in stored.columns if c not in batch.columns]
    extra = [c for c in batch.columns if c not in stored.columns]
    if missing or extra:
        raise ValueError(f"batch does not match stored columns: missing {missing}, extra {extra}")
    batch.select(*[batch[c].cast(stored.schema[c].dataType).alias(c) for c in stored.columns]).write.mode(
        "append"
    ).parquet(path)
    return spark.read.parquet(path)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` queryable from SQL under ``name``, replacing an earlier view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def sql_source(spark: SparkSession, sql_text: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``sql_text`` with each of ``tables`` registered under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql_text)


# Committed parts of stored tables.
#
# A stored table is a set of parts, each written once to its own attempt
# folder.  A part counts only after a small manifest entry naming it has been
# written next to the data; an attempt that stopped before its entry is never
# read, so a rerun simply writes a new attempt instead of removing anything.

MANIFEST_SCHEMA = "table_name string, part string, path string, rows bigint"


def manifest(spark: SparkSession, store: str) -> DataFrame:
    """All committed parts in ``store`` (an empty frame when nothing is committed yet)."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).json(f"{store}/_manifest/*/*")
    except Exception as err:  # a store with no manifest entries yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], MANIFEST_SCHEMA)
        raise


def committed_parts(spark: SparkSession, store: str) -> dict[tuple[str, str], tuple[str, int]]:
    """``(table, part) -> (path, rows)`` of every committed part; a small driver-side index."""
    rows = manifest(spark, store).collect()
    return {(r.table_name, r.part): (r.path, r.rows) for r in rows}


def write_part(df: DataFrame, store: str, table: str, part: str) -> tuple[str, int]:
    """Write ``df`` as a new attempt of ``table``/``part`` and return its path and row count.

    The part is not committed yet: call :func:`commit_part` once it is valid.
    Most of a table is ids in hexadecimal digits, which zstd stores in half the space.
    """
    spark = df.sparkSession
    path = f"{store}/{table}/{part}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path).count()
    return path, rows


def commit_part(spark: SparkSession, store: str, table: str, part: str, path: str, rows: int) -> None:
    entry = spark.createDataFrame([(table, part, path, rows)], MANIFEST_SCHEMA)
    entry.coalesce(1).write.mode("errorifexists").json(f"{store}/_manifest/{table}/{part}-{uuid.uuid4().hex}")


def read_stored(spark: SparkSession, store: str, table: str, parts: dict) -> DataFrame | None:
    """The committed rows of ``table`` (union of its parts), or None when nothing is committed."""
    paths = sorted(p for (t, _), (p, _) in parts.items() if t == table)
    if not paths:
        return None
    return spark.read.parquet(*paths)
