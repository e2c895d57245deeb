"""Reader for the loggers' long telemetry files: CSV with a header, one file per session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import materialize
from pitwall.sources.csvfiles import csv_fields
from pitwall.sources.csvrecords import csv_records

READING_COLUMNS = ["vehicle_id", "timestamp", "telemetry_name", "telemetry_value"]


def _location(spark: SparkSession, path: str) -> str:
    """``path`` as Spark names it in a file's metadata, but for the slashes after the scheme."""
    own = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = own.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.makeQualified(own).toUri().toString().rstrip("/").replace(":///", ":/")


def read_telemetry_csv(spark: SparkSession, files: Mapping[int | None, str]) -> DataFrame:
    """Readings of all ``files`` (session id to path), numbered in file order by ``row_no``.

    A path names a file, or a folder that holds just one.  Columns are found by header
    name and stay text, with their line breaks; further columns are ignored and
    an empty field is NULL.  All files are read in one scan, and a large one by
    many tasks (see :mod:`pitwall.sources.csvrecords`).  A missing file or column is an
    error.  To prepare the readings, name ``row_no`` ``ingest_seq``.
    """
    if not files:
        raise ValueError("no telemetry files given")
    records = materialize(csv_records(spark, list(dict.fromkeys(files.values()))).select(
        "path", "record", csv_fields(F.col("text")).alias("fields")), "telemetry-records")
    places = [F.array_position("fields", c).cast("int").alias(f"_{c}") for c in READING_COLUMNS]
    headers = materialize(records.where("record = 1").select("path", *places), "telemetry-headers")
    for column in READING_COLUMNS:
        lacking = headers.where(F.col(f"_{column}") == 0).first()
        if lacking:
            raise ValueError(f"{lacking['path']} has no column {column}")
    sessions = spark.createDataFrame([(session, _location(spark, path)) for session, path in files.items()],
                                     "session_id long, location string")
    folder = F.regexp_replace("path", "/[^/]*$", "")
    named = headers.withColumn("location", F.explode(F.array("path", folder))).join(sessions, "location").drop("location")
    return records.where("record > 1").join(materialize(named, "telemetry-files"), "path").select(
        "session_id", (F.col("record") - 1).alias("row_no"),
        *[F.get("fields", F.col(f"_{c}") - 1).alias(c) for c in READING_COLUMNS])
