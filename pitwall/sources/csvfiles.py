"""Uploaded side files: discovery and tolerant CSV parsing, all inside Spark.

The upload table holds one row per file with its bytes.  Decoding, line
splitting, quote-aware field splitting, and the skip/pad rules are array
expressions on that row, so a file is parsed where it is stored and only the
resulting records are exploded; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A field with the comma before it; commas inside double-quoted sections belong to the field.
FIELD = r',(?:[^",]++|"[^"]*+")*+'
# With an odd number of quotes, the first one is taken for text.
FIRST_OR_FIELD = r'^,[^"]*+"(?:[^",]++|"[^"]*+")*+|' + FIELD
UTF8 = "utf-8"
LATIN1 = "latin-1"


def discover_csv(files: DataFrame) -> DataFrame:
    """Files whose name ends in exactly '.csv' or '.CSV', at any folder depth."""
    path = F.col("path")
    return (files.where(path.endswith(".csv") | path.endswith(".CSV"))
            .select("path",
                    F.regexp_extract(path, r"^(.*)/[^/]*$", 1).alias("folder"),
                    F.regexp_extract(path, r"[^/]*$", 0).alias("file_name"),
                    "length"))


def csv_fields(line: Column, empty_as_null: bool = True) -> Column:
    """Quote-aware split of one line; quotes removed, doubled quotes unescaped,
    empty fields NULL unless ``empty_as_null`` is off (header names)."""
    def clean(found: Column) -> Column:
        f = F.substr(found, F.lit(2))
        quoted = (F.length(f) > 1) & f.startswith('"') & f.endswith('"')
        unq = F.when(quoted, F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
        return F.when(unq == "", F.lit(None)).otherwise(unq) if empty_as_null else unq
    odd = (F.length(line) - F.length(F.replace(line, F.lit('"')))) % 2 == 1
    led = F.concat(F.lit(","), line)
    found = F.when(odd, F.regexp_extract_all(led, F.lit(FIRST_OR_FIELD), F.lit(0))).otherwise(
        F.regexp_extract_all(led, F.lit(FIELD), F.lit(0)))
    return F.transform(found, clean)


def padded(fields: Column, width: Column) -> Column:
    """``fields`` filled up to ``width`` with NULLs."""
    return F.concat(fields, F.array_repeat(F.lit(None).cast("string"), width - F.size(fields)))


def without_return(line: Column) -> Column:
    """``line`` without the carriage return at its end."""
    return F.regexp_replace(line, "\r$", "")


def parse_csv_files(files: DataFrame) -> DataFrame:
    """One row per file: encoding, header, kept records and skipped line count.

    UTF-8 is used when the bytes are valid UTF-8, else Latin-1.  Lines split
    at newlines (a trailing carriage return is dropped); empty lines are
    ignored, and a file of nothing but white space has no lines.  The first
    line is the header; a later line with more fields
    than the header is skipped, one with fewer is padded with NULLs.
    """
    as_utf8 = F.col("content").cast("string")
    valid = F.is_valid_utf8(as_utf8)
    text = F.when(valid, as_utf8).otherwise(F.decode(F.col("content"), "ISO-8859-1"))
    text = F.when(text.rlike(r"\S"), text).otherwise(F.lit(""))
    lines = F.filter(F.transform(F.split(text, "\n", -1),
                                 without_return),
                     lambda l: l != "")
    parsed = files.select(
        "path", F.when(valid, F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding"),
        F.transform(lines, lambda line: csv_fields(line)).alias("_rows"),
        csv_fields(F.get(lines, 0), empty_as_null=False).alias("_header"))
    header = F.col("_header")
    width = F.size(header)
    body = F.slice(F.col("_rows"), 2, F.greatest(F.size("_rows") - 1, F.lit(0)))
    kept = F.filter(body, lambda r: F.size(r) <= width)
    return parsed.select(
        "path", "encoding", (F.size("_rows") > 0).alias("has_header"),
        header.alias("header"),
        F.when(F.size("_rows") > 0, F.transform(kept, lambda r: padded(r, width))).otherwise(F.array().cast("array<array<string>>"))
        .alias("records"),
        F.when(F.size("_rows") > 0, F.size(body) - F.size(kept)).otherwise(F.lit(0))
        .cast("long").alias("skipped_lines"))


def csv_records(parsed: DataFrame) -> DataFrame:
    """One row per kept data line, numbered from 1 within its file.

    For a plain ``posexplode`` Spark would first filter the files by the size of
    ``records``, and for that parse a file once for each of its lines.
    """
    return parsed.select("path", "encoding", F.posexplode_outer("records").alias("pos", "fields")) \
        .where("pos is not null").select("path", "encoding", (F.col("pos") + 1).cast("long").alias("record_no"), "fields")


def files_and_records(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed files as the two tables that profiles read: one row per file, and one per record."""
    files = parsed.select("path", "encoding", "has_header", "header", F.size("records").cast("long").alias("rows"),
                          "skipped_lines", F.lit(None).cast("string").alias("error"))
    return files, parsed.select("path", F.explode("records").alias("fields"))
