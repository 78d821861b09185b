"""Shared pieces of the text operators: reading, staging and per-row Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.sources.store import new_run_dir, write_table


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share, and return the stored rows.

    Later steps then read files instead of computing the plan again, and a
    lost executor costs only the tasks it was running.
    """
    return write_table(df, new_run_dir(df.sparkSession, job))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it where ``df`` has such a column already."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def texts_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, under fixed names that no other column can clash with."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))


def map_text_lists(
    rows: DataFrame,
    make: Callable[[], Callable[[list[str | None]], list[Iterable[Sequence]]]],
    schema: str,
    chunk_rows: int = 512,
) -> DataFrame:
    """Apply a function to the texts of an (id, text) frame inside the tasks, ``chunk_rows`` texts at a time.

    ``make`` is called once per task and returns a function that gives, for
    each text (or None) of a list, any number of output tuples; they follow
    the id in ``schema``.  Memory does not grow with the partition.
    """
    id_type = rows.schema["id"].dataType.simpleString()
    out_schema = f"id {id_type}, {schema}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(out_schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_rows):
                part = batch.slice(start, chunk_rows)
                results = apply(part.column(1).to_pylist())
                found = [
                    (key, *values)
                    for key, result in zip(part.column(0).to_pylist(), results, strict=True)
                    for values in result
                ]
                if found:
                    columns = [
                        pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), arrow_schema.types, strict=True)
                    ]
                    yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return rows.select("id", "text").mapInArrow(run, out_schema)


def map_texts(
    rows: DataFrame, make: Callable[[], Callable[[str | None], Iterable[Sequence]]], schema: str, chunk_rows: int = 512
) -> DataFrame:
    """As :func:`map_text_lists`, for a function of one text."""

    def make_for_list() -> Callable:
        apply = make()
        return lambda texts: [apply(text) for text in texts]

    return map_text_lists(rows, make_for_list, schema, chunk_rows)
