import os
import time

from pyspark.sql import functions as F

from pitwall.operators.profile import file_status, profile_schema
from pitwall.plans.profiling import profile_folder
from pitwall.sources.csvfiles import csv_fields, files_and_records, parse_csv_files
from pitwall.sources.folders import file_lines, list_csv_files, parse_lines

# Contents made up to be hard to split: long lines, odd quotes, blank lines and other encodings.
CONTENTS = {
    "a.csv": b'x,"y, z",w\r\n1,2.5,"say ""hi"""\n\n\r\n,,\n1,2,3,4\n7\n', ".hidden.csv": b"a\n1\n2",
    "_sub/_b é%20#+.CSV": "ü,ö\n1,x\n".encode(), "_sub/.deep/latin.csv": "name,é\nJosé,1\n".encode("latin-1"),
    "k=1/wide.csv": b"\n\nid,text\n" + b"".join(b"%d,%s\n" % (i, b"x" * (i % 91)) for i in range(200)),
    "empty.csv": b"", "blank.csv": b" \n\t\r\n ", "odd.csv": b'a,b"c,d\n"1,2,3\n1,"2"x,3\n"",1\n', "notes.txt": b"a,b\n",
    "no.Csv": b"a\n"}


def folder_of(tmp_path):
    for path, content in CONTENTS.items():
        file = tmp_path / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    return str(tmp_path)


def test_folder_equals_table_however_files_are_cut(spark, tmp_path):
    folder = folder_of(tmp_path)
    listed = list_csv_files(spark, folder)
    assert {row["path"] for row in listed.collect()} == {p for p in CONTENTS if p.endswith((".csv", ".CSV"))}
    table = spark.createDataFrame([(p, bytearray(c)) for p, c in CONTENTS.items()], "path string, content binary")
    parsed = files_and_records(parse_csv_files(table.join(listed, "path", "left_semi")))

    def rows(df):
        return sorted(map(repr, df.collect()))

    status = rows(file_status(listed, parsed[0], profile_schema(*parsed)))
    for size in (50, 1 << 20):
        files, records = parse_lines(file_lines(listed, folder, size))
        assert rows(records) == rows(parsed[1])
        assert rows(file_status(listed, files, profile_schema(files, records))) == status


def test_unreadable_files_do_not_stop_the_rest(spark, tmp_path):
    folder = folder_of(tmp_path)
    listed = list_csv_files(spark, folder).union(spark.createDataFrame([("gone.csv", 5)], "path string, length long"))
    files, _ = parse_lines(file_lines(listed, folder))
    found = {row["path"]: row for row in files.collect()}
    assert "cannot be read" in found["gone.csv"]["error"] and not found["gone.csv"]["has_header"]
    assert found["a.csv"]["rows"] == 3 and found["a.csv"]["skipped_lines"] == 1


def test_profile_tables_lie_beside_the_status_rows(spark, tmp_path):
    out = str(tmp_path / "profile")
    os.mkdir(tmp_path / "in")
    status = {row["path"]: row for row in profile_folder(spark, folder_of(tmp_path / "in"), out).collect()}
    assert status["empty.csv"]["status"] == status["blank.csv"]["status"] == "error"
    assert status["k=1/wide.csv"]["rows"] == 200 and status["_sub/.deep/latin.csv"]["encoding"] == "latin-1"
    assert spark.read.parquet(f"{out}/columns").where("path = '.hidden.csv'").first()["inferred_type"] == "bigint"
    assert spark.read.parquet(f"{out}/stats").where("path = '.hidden.csv'").first()["mean"] == 1.5


def test_a_long_line_is_split_in_linear_time(spark):
    line = ",".join(['"a,b"', "c"] * 100_000)
    start = time.perf_counter()
    row = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line")).alias("f")).select(
        F.size("f").alias("n"), F.col("f")[0].alias("first")).first()
    assert tuple(row) == (200_000, "a,b") and time.perf_counter() - start < 30
