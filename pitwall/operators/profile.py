"""Profiles of uploaded CSV files: shape, inferred types and statistics.

``files`` has one row per file (path, encoding, has_header, header, rows,
skipped_lines, error) and ``records`` one per data line (path, fields).  Cells are exploded per (file, column) and aggregated with a shuffle on that
pair, so a wide or long file spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?\d+$"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
NUMERIC_TYPES = ("bigint", "double")


def cells(records: DataFrame) -> DataFrame:
    """(path, position, value) for every field of every kept record."""
    return records.select("path", F.posexplode("fields").alias("pos", "value")) \
        .select("path", (F.col("pos") + 1).alias("position"), "value")


def profile_schema(files: DataFrame, records: DataFrame) -> DataFrame:
    """Per file and header column: shape, non-NULL count and inferred type."""
    files = files.where("has_header").select(
        "path", "rows", F.size("header").alias("columns"),
        F.posexplode("header").alias("pos", "column"))
    files = files.select("path", (F.col("pos") + 1).alias("position"), "column", "rows",
                         "columns")
    v = F.col("value")
    stats = cells(records).groupBy("path", "position").agg(
        F.count(v).alias("non_null"),
        F.count(F.when(v.isNotNull() & ~(v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull()),
                       1)).alias("_not_int"),
        F.count(F.when(v.isNotNull() & ~(v.rlike(DECIMAL_TEXT) & v.try_cast("double").isNotNull()),
                       1)).alias("_not_dec"))
    out = files.join(stats, ["path", "position"], "left")
    non_null = F.coalesce(F.col("non_null"), F.lit(0)).cast("long")
    inferred = (F.when(non_null == 0, F.lit("string"))
                 .when(F.col("_not_int") == 0, F.lit("bigint"))
                 .when(F.col("_not_dec") == 0, F.lit("double"))
                 .otherwise(F.lit("string")))
    return out.select("path", F.col("position").cast("int"), "column", "rows",
                      F.col("columns").cast("int"), non_null.alias("non_null"),
                      inferred.alias("inferred_type"))


def _numeric_cells(records: DataFrame, schema: DataFrame) -> DataFrame:
    numeric = schema.where(F.col("inferred_type").isin(*NUMERIC_TYPES)).select(
        "path", "position", "column")
    return cells(records).join(numeric, ["path", "position"]).withColumn(
        "x", F.col("value").cast("double"))


def profile_stats(records: DataFrame, schema: DataFrame) -> DataFrame:
    """Numeric statistics per numeric column, or value counts when a file has none."""
    x = F.col("x")
    num = _numeric_cells(records, schema).groupBy("path", "column").agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.percentile(x, [0.25, 0.5, 0.75]).alias("q"),
        F.max(x).alias("max"))
    num = num.select("path", "column", "count", "mean", "std", "min",
                     F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                     F.col("q")[2].alias("p75"), "max",
                     F.lit(None).cast("long").alias("unique"), F.lit(None).cast("string").alias("top"),
                     F.lit(None).cast("long").alias("freq"))
    has_numeric = (schema.groupBy("path")
                   .agg(F.max(F.col("inferred_type").isin(*NUMERIC_TYPES)).alias("_num")))
    text_cols = (schema.join(has_numeric.where(~F.col("_num")), "path")
                 .select("path", "position", "column"))
    counts = (cells(records).where(F.col("value").isNotNull())
              .join(text_cols, ["path", "position"])
              .groupBy("path", "column", "value").agg(F.count(F.lit(1)).alias("n")))
    text = counts.groupBy("path", "column").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min(F.struct(-F.col("n"), F.col("value"))).alias("best"))
    empty_text = text_cols.join(text, ["path", "column"], "left_anti").select(
        "path", "column", F.lit(0).cast("long").alias("count"),
        F.lit(0).cast("long").alias("unique"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("long").alias("freq"))
    text = text.select("path", "column", F.col("count").cast("long"), "unique",
                       F.col("best.value").alias("top"), (-F.col("best.col1")).alias("freq"))
    text = text.unionByName(empty_text)
    nulls = {c: F.lit(None).cast("double") for c in
             ["mean", "std", "min", "p25", "p50", "p75", "max"]}
    text = text.select("path", "column", "count", *[v.alias(k) for k, v in nulls.items()],
                       "unique", "top", "freq")
    return num.unionByName(text)


def approx_numeric_stats(records: DataFrame, schema: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count/min/max and approximate quartiles of every numeric column."""
    x = F.col("x")
    out = _numeric_cells(records, schema).groupBy("path", "column").agg(
        F.count(x).alias("count"), F.min(x).alias("min"),
        F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("q"), F.max(x).alias("max"))
    return out.select("path", "column", "count", "min", F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


def file_status(discovered: DataFrame, files: DataFrame, schema: DataFrame) -> DataFrame:
    """One status row per discovered CSV; files without a header line are errors."""
    numeric = schema.groupBy("path").agg(
        F.count(F.when(F.col("inferred_type").isin(*NUMERIC_TYPES), 1)).cast("int")
        .alias("numeric_columns"))
    info = files.select("path", "encoding", "has_header", "rows",
                        F.size("header").cast("int").alias("columns"), "skipped_lines", "error")
    joined = discovered.select("path").join(info, "path", "left").join(numeric, "path", "left")
    ok = F.coalesce(F.col("has_header"), F.lit(False))

    def when_ok(c):
        return F.when(ok, c)
    return joined.select(
        "path", F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.when(~ok, F.coalesce("error", F.lit("no header line: file is empty or blank"))).alias("error"),
        when_ok(F.col("encoding")).alias("encoding"), when_ok(F.col("rows")).alias("rows"),
        when_ok(F.col("columns")).alias("columns"),
        when_ok(F.col("skipped_lines")).alias("skipped_lines"),
        when_ok(F.coalesce(F.col("numeric_columns"), F.lit(0))).alias("numeric_columns"))
