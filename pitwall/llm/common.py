"""Helpers shared by the text operators: reading tables and writing intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.config import materialize, table_path

#: A word: a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` below ``root``, read by Spark so that any store works."""
    return spark.read.parquet(table_path(root, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back (see ``config.materialize``)."""
    return materialize(df, name)


def crc_remainder(column: str, modulus: int):
    """``crc32`` of the column's decimal text, modulo ``modulus``; null counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus


def map_slices(function: Callable[[pa.RecordBatch], pa.RecordBatch],
               rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``function`` to slices of at most ``rows`` rows, to bound a task's memory."""
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield function(batch.slice(start, rows))
    return run


def add_from_column(documents: DataFrame, column: str, added: str,
                    task: Callable[[], Callable[[pa.Array], list]], rows: int = 500) -> DataFrame:
    """``documents`` with the columns that the DDL ``added`` names, computed from ``column``.

    ``task`` is called once in each task and returns a function from an Arrow
    array of ``column``'s values to one Arrow array for each new column.  A
    column of ``documents`` with a new column's name is replaced.
    """
    fields = T.StructType.fromDDL(added).fields
    names = [field.name for field in fields]
    row = documents.select(F.struct(*(c for c in documents.columns if c not in names)).alias("row"))

    def run(batches):
        compute = task()

        def extend(batch):
            found = compute(pc.struct_field(batch.column(0), column))
            return pa.RecordBatch.from_arrays([batch.column(0), *found], ["row", *names])
        return map_slices(extend, rows)(batches)

    return row.mapInArrow(run, T.StructType([row.schema["row"], *fields])).select("row.*", *names)


def add_from_text(documents: DataFrame, added: str, task: Callable[[], Callable[[list[str | None]], list]],
                  rows: int = 500) -> DataFrame:
    """``add_from_column`` for whole texts: the function that ``task`` returns gets a list of them."""
    def on_lists():
        compute = task()
        return lambda texts: compute(texts.to_pylist())

    return add_from_column(documents, "text", added, on_lists, rows)


def found_in_texts(documents: DataFrame, added: str, task: Callable[[], Callable[[list[bytes]], list]],
                   rows: int = 100) -> DataFrame:
    """``doc_id`` and the columns that the DDL ``added`` names, computed from every row's whole text.

    ``task`` is called once in each task and returns a function from a list of
    UTF-8 texts (null: empty) to one Arrow array for each column.
    """
    names = [field.name for field in T.StructType.fromDDL(added).fields]

    def run(batches):
        compute = task()

        def find(batch):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            return pa.RecordBatch.from_arrays([batch.column(0), *compute(texts)], ["doc_id", *names])
        return map_slices(find, rows)(batches)

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return documents.select(F.col("doc_id").cast("long"), text).mapInArrow(run, f"doc_id long, {added}")
