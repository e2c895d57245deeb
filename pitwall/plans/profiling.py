"""Profiling jobs over uploaded files: those of the ``raw_files`` table, or of a folder on disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import fresh_table_dir, materialize
from pitwall.operators import profile
from pitwall.sources.csvfiles import csv_records, discover_csv, files_and_records, parse_csv_files
from pitwall.sources.folders import file_lines, list_csv_files, parse_lines
from pitwall.sources.tables import read_table


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "raw_files")
    csv = files.join(discover_csv(files).select("path"), "path", "left_semi")
    return parse_csv_files(csv)


def _profiled(parsed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Files, records and column types; parsed uploads are written once for the branches that read them."""
    files, records = files_and_records(materialize(parsed, "parsed-uploads"))
    return files, records, materialize(profile.profile_schema(files, records), "upload-columns")


def discover_csv_files(spark: SparkSession, root: str) -> DataFrame:
    return discover_csv(read_table(spark, root, "raw_files"))


def read_csv_tolerant(spark: SparkSession, root: str) -> DataFrame:
    return csv_records(_parsed(spark, root))


def read_csv_tolerant_job(spark: SparkSession, root: str) -> DataFrame:
    """Parse every CSV; write per-file counts (records, skipped over-long
    lines) beside the records and return the records."""
    out = fresh_table_dir(spark, "csv_records")
    parsed = _parsed(spark, root).persist()
    parsed.select("path", "encoding", F.size("records").cast("long").alias("records"),
                  "skipped_lines").write.parquet(f"{out}/files")
    csv_records(parsed).write.parquet(f"{out}/records")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/records")


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first five data rows of each CSV."""
    return read_csv_tolerant(spark, root).where(F.col("record_no") <= 5).select(
        "path", "record_no", "fields")


def profile_schema(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_schema(*files_and_records(materialize(_parsed(spark, root), "parsed-uploads")))


def profile_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_stats(*_profiled(_parsed(spark, root))[1:])


def approx_profile_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_numeric_stats(*_profiled(_parsed(spark, root))[1:])


def _write_profile(discovered: DataFrame, files: DataFrame, records: DataFrame, schema: DataFrame,
                   out_dir: str) -> DataFrame:
    """Write status, schema and stats tables under ``out_dir`` and return the status rows."""
    profile.file_status(discovered, files, schema).write.parquet(f"{out_dir}/status")
    schema.write.parquet(f"{out_dir}/columns")
    profile.profile_stats(records, schema).write.parquet(f"{out_dir}/stats")
    return discovered.sparkSession.read.parquet(f"{out_dir}/status")


def profile_directory_to(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Profile every CSV of the upload table into tables under ``out_dir``; returns the status rows."""
    return _write_profile(discover_csv_files(spark, root), *_profiled(_parsed(spark, root)), out_dir)


def profile_directory(spark: SparkSession, root: str) -> DataFrame:
    return profile_directory_to(spark, root, fresh_table_dir(spark, "upload_profile"))


def profile_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Profile every CSV file below ``folder``, at any depth, into tables under ``out_dir``.

    Returns one status row per file, as :func:`profile_directory` does for the
    upload table.  A file that cannot be read has its reason in ``error``.
    """
    out_dir = out_dir or fresh_table_dir(spark, "folder_profile")
    listed = list_csv_files(spark, folder)
    lines = materialize(file_lines(listed, folder), "upload-lines")
    files, records = parse_lines(lines)
    files, records = materialize(files, "upload-files"), materialize(records, "upload-records")
    schema = materialize(profile.profile_schema(files, records), "upload-columns")
    return _write_profile(listed, files, records, schema, out_dir)
