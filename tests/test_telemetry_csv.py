import csv
import random

import pytest

from pitwall.sources.csvrecords import csv_records
from pitwall.sources.telemetry_csv import READING_COLUMNS, read_telemetry_csv


def write(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])
    return str(path)


def test_text_survives_in_file_order(spark, tmp_path):
    # Field texts made up to be hard to carry through CSV.
    rows = [(" car 1 ", "2024-05-01T12:00:00Z", "Speed", "NaN"), ('say "hi", ok', "line\nbreak", "é\r\nx", "N/A"),
            ("", "t", "a\\", "1"), ("", "t", "a\\", "1"), ("", "", "", ""), ("#x", "'", '"', ",")]
    first = write(tmp_path / "a.csv", READING_COLUMNS, rows)
    turned = write(tmp_path / "b.csv", ["extra", *READING_COLUMNS[::-1]], [("e", *row[::-1]) for row in rows])
    found = read_telemetry_csv(spark, {7: first, 8: turned}).orderBy("session_id", "row_no").collect()
    assert [tuple(r) for r in found] == [
        (session, i, *(value or None for value in row)) for session in (7, 8) for i, row in enumerate(rows, 1)]


def test_missing_file_or_column_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_telemetry_csv(spark, {1: str(tmp_path / "none.csv")})
    with pytest.raises(Exception, match="telemetry_value"):
        read_telemetry_csv(spark, {1: write(tmp_path / "c.csv", READING_COLUMNS[:3], [("a", "b", "c")])})


def test_one_file_is_read_by_many_tasks(spark, tmp_path):
    # Fields made up so that blocks begin inside and outside quotes, some within a long field.
    rng = random.Random(1)
    fields = ["plain", 'q"uo"te', "a\nb", '\n\n"\n', "\r\n,", "x\n" * 3000, "", "é"]
    rows = [[str(i), *(rng.choice(fields[:5] + fields[6:]) for _ in range(3))] for i in range(3000)]
    rows[1500][1] = fields[5]
    path = write(tmp_path / "large.csv", READING_COLUMNS, rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 20
        records = csv_records(spark, [path]).count()
        found = read_telemetry_csv(spark, {5: path}).orderBy("row_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert records == len(rows) + 1
    assert [tuple(row) for row in found] == [(5, i, *(f or None for f in row)) for i, row in enumerate(rows, 1)]
