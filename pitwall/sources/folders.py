"""CSV files below a folder on disk, read line by line in byte ranges.

Spark's own file sources skip names that start with ``.`` or ``_``.  Here the
folder is listed and read through Arrow's file systems, so every name counts;
``folder`` is a path that all executors see, or a URI that Arrow knows
(``hdfs://``, ``s3://``, ``gs://``).  A file is dealt to tasks in ranges, each
of which yields the lines that begin in it, so one large file is read by many
tasks.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import materialize
from pitwall.sources.csvfiles import LATIN1, UTF8, csv_fields, padded, without_return

RANGE_BYTES = 64 << 20
_BATCH_BYTES = 4 << 20


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    store, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
    return store, root.rstrip("/")


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """path (relative to ``folder``) and length of every file whose name ends in '.csv' or '.CSV'."""
    store, root = _store(folder)
    found = [(info.path[len(root) + 1:], info.size) for info in store.get_file_info(fs.FileSelector(root, recursive=True))
             if info.type == fs.FileType.File and info.path.endswith((".csv", ".CSV"))]
    return spark.createDataFrame(found, "path string, length long")


def lines_from(store: fs.FileSystem, path: str, start: int, stop: int) -> Iterator[tuple[int, bytes]]:
    """(offset, line) of the lines that begin at ``start`` or later and before ``stop``."""
    with io.BufferedReader(store.open_input_file(path), 1 << 20) as file:
        at = max(start - 1, 0)
        file.seek(at)
        if start:
            at += len(file.readline())
        while at < stop and (line := file.readline()):
            yield at, line.removesuffix(b"\n")
            at += len(line)


def file_lines(listed: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """path, offset and line (bytes) of every line of the ``listed`` files, or path and error."""
    def read(batches):
        store, root = _store(folder)

        def batch(path, rows, error=None):
            return pa.RecordBatch.from_arrays(
                [pa.array([path] * len(rows), pa.string()), pa.array([at for at, _ in rows], pa.int64()),
                 pa.array([line for _, line in rows], pa.binary()), pa.array([error] * len(rows), pa.string())],
                ["path", "offset", "line", "error"])

        for ranges in batches:
            for row in ranges.to_pylist():
                rows, size = [], 0
                try:
                    for at, line in lines_from(store, f"{root}/{row['path']}", row["start"], row["start"] + range_bytes):
                        rows.append((at, line))
                        size += len(line) + 50
                        if size > _BATCH_BYTES:
                            yield batch(row["path"], rows)
                            rows, size = [], 0
                except OSError as error:
                    yield batch(row["path"], [(None, None)], f"cannot be read: {error}")
                yield batch(row["path"], rows)

    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("length", F.lit(1)) - 1, F.lit(range_bytes)))
    ranges = listed.select("path", starts.alias("start")).repartition("path", "start")
    return ranges.mapInArrow(read, "path string, offset long, line binary, error string")


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The files and records of ``lines``, by the rules of :func:`pitwall.sources.csvfiles.parse_csv_files`.

    A file whose lines are all valid UTF-8 is read as such, any other as
    Latin-1.  Neither encoding can hide a line break, so lines are decoded one
    by one.  ``files`` has a further column, ``error``, for unreadable files.
    """
    as_utf8 = F.col("line").cast("string")
    text = without_return(F.when(F.col("utf8"), as_utf8).otherwise(F.decode("line", "ISO-8859-1")))
    full = without_return(as_utf8) != ""
    heads = materialize(lines.groupBy("path").agg(
        F.coalesce(F.bool_and(F.is_valid_utf8(as_utf8)), F.lit(True)).alias("utf8"), F.max("error").alias("error"),
        F.coalesce(F.bool_or(as_utf8.rlike(r"\S")), F.lit(False)).alias("has_text"),
        F.min(F.when(full, F.struct("offset", "line"))).alias("first")), "upload-headers")
    has_header = F.col("has_text") & F.col("error").isNull()
    heads = heads.select("path", "utf8", "error", has_header.alias("has_header"), "first.offset", "first.line").select(
        "path", "utf8", "error", "has_header", F.col("offset").alias("first"),
        F.when(F.col("has_header"), csv_fields(text, empty_as_null=False)).alias("header"))
    width = F.size("header")
    data = (lines.drop("error").where(full).join(heads.where("has_header"), "path").where("offset > first")
            .select("path", csv_fields(text).alias("fields"), width.alias("width")))
    fits = F.size("fields") <= F.col("width")
    counts = data.groupBy("path").agg(F.count_if(fits).alias("rows"), F.count_if(~fits).alias("skipped_lines"))
    zero = F.lit(0).cast("long")
    files = heads.join(counts, "path", "left").select(
        "path", F.when(F.col("utf8"), UTF8).otherwise(LATIN1).alias("encoding"), "has_header", "header",
        F.coalesce("rows", zero).alias("rows"), F.coalesce("skipped_lines", zero).alias("skipped_lines"), "error")
    return files, data.where(fits).select("path", padded(F.col("fields"), F.col("width")).alias("fields"))
