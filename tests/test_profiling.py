"""Profiling jobs against a plain-Python reading of the same upload rules."""

import csv
import io
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from pitwall.plans import profiling
from pitwall.sources.csvfiles import csv_records, parse_csv_files

INT_OK = __import__("re").compile(r"^[+-]?\d+$")
DEC_OK = __import__("re").compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def _parse(content: bytes):
    try:
        text, enc = content.decode("utf-8"), "utf-8"
    except UnicodeDecodeError:
        text, enc = content.decode("latin-1"), "latin-1"
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
    lines = [ln for ln in lines if ln != ""]
    if not lines:
        return enc, None, [], 0
    rows = [next(csv.reader(io.StringIO(ln))) for ln in lines]
    header, recs, skipped = rows[0], [], 0
    for r in rows[1:]:
        if len(r) > len(header):
            skipped += 1
            continue
        r = [x if x != "" else None for x in r]
        recs.append(r + [None] * (len(header) - len(r)))
    return enc, header, recs, skipped


def _expected(root):
    files = pq.read_table(f"{root}/raw_files.parquet").to_pylist()
    return {f["path"]: _parse(f["content"]) for f in files
            if f["path"].endswith(".csv") or f["path"].endswith(".CSV")}


def _type(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return "string"
    if all(INT_OK.match(v) for v in vals):
        return "bigint"
    if all(DEC_OK.match(v) for v in vals):
        return "double"
    return "string"


@pytest.fixture(scope="module")
def expected(small_root):
    return _expected(small_root)


def test_discover(spark, small_root, expected):
    got = {r.path: r for r in profiling.discover_csv_files(spark, small_root).collect()}
    assert set(got) == set(expected)
    for path, r in got.items():
        assert r.folder + "/" + r.file_name == path


def test_records_and_preview(spark, small_root, expected):
    got = {}
    for r in profiling.read_csv_tolerant(spark, small_root).collect():
        got.setdefault(r.path, {})[r.record_no] = (r.encoding, list(r.fields))
    for path, (enc, header, recs, _) in expected.items():
        assert len(got.get(path, {})) == len(recs), path
        for i, rec in enumerate(recs, 1):
            assert got[path][i] == (enc, rec)
    preview = profiling.preview_rows(spark, small_root).collect()
    assert len(preview) == sum(min(5, len(e[2])) for e in expected.values())


def test_schema_and_stats(spark, small_root, expected):
    schema = {(r.path, r.position): r for r in profiling.profile_schema(spark, small_root).collect()}
    stats = {(r.path, r.column): r for r in profiling.profile_stats(spark, small_root).collect()}
    approx = {(r.path, r.column): r for r in profiling.approx_profile_stats(spark, small_root).collect()}
    n_stats = 0
    for path, (enc, header, recs, _) in expected.items():
        if header is None:
            continue
        types = []
        for pos, name in enumerate(header, 1):
            col = [rec[pos - 1] for rec in recs]
            row = schema[(path, pos)]
            assert (row.column, row.rows, row.columns) == (name, len(recs), len(header))
            assert row.non_null == sum(v is not None for v in col)
            assert row.inferred_type == _type(col), (path, name)
            types.append(row.inferred_type)
        numeric = any(t != "string" for t in types)
        for pos, name in enumerate(header, 1):
            col = [rec[pos - 1] for rec in recs if rec[pos - 1] is not None]
            if numeric and types[pos - 1] == "string":
                assert (path, name) not in stats
                continue
            s = stats[(path, name)]
            n_stats += 1
            assert s["count"] == len(col)
            if numeric:
                x = np.array([float(v) for v in col])
                assert math.isclose(s.mean, x.mean(), rel_tol=1e-9)
                assert (s.std is None) if len(x) < 2 else math.isclose(s.std, x.std(ddof=1),
                                                                       rel_tol=1e-9)
                for got, q in ((s.p25, 25), (s.p50, 50), (s.p75, 75)):
                    assert math.isclose(got, np.percentile(x, q), rel_tol=1e-9, abs_tol=1e-12)
                a = approx[(path, name)]
                assert (a["count"], a.min, a.max) == (len(x), x.min(), x.max())
                xs = sorted(x)
                for got, q in ((a.p25, 0.25), (a.p50, 0.5), (a.p75, 0.75)):
                    assert got in xs
                    assert sum(v < got for v in xs) - 0.01 * len(xs) - 1 <= q * len(xs) \
                        <= sum(v <= got for v in xs) + 0.01 * len(xs) + 1
            else:
                from collections import Counter
                c = Counter(col)
                assert s.unique == len(c)
                if c:
                    best = min(c.items(), key=lambda kv: (-kv[1], kv[0]))
                    assert (s.top, s.freq) == best
    assert n_stats > 0


def test_directory_status(spark, small_root, expected):
    got = {r.path: r for r in profiling.profile_directory(spark, small_root).collect()}
    assert set(got) == set(expected)
    for path, (enc, header, recs, skipped) in expected.items():
        r = got[path]
        if header is None:
            assert r.status == "error" and r.error and r.rows is None
        else:
            assert (r.status, r.error, r.encoding, r.rows, r.columns, r.skipped_lines) == \
                ("ok", None, enc, len(recs), len(header), skipped)


def test_blank_files_have_no_header(spark):
    rows = [("a.csv", b""), ("b.csv", b"  \n\t\r\n "), ("c.csv", None), ("d.csv", b" x \n1\n")]
    parsed = parse_csv_files(spark.createDataFrame(rows, "path string, content binary"))
    assert {r["path"]: r["has_header"] for r in parsed.collect()} == {
        "a.csv": False, "b.csv": False, "c.csv": False, "d.csv": True}


def test_records_are_parsed_once_for_each_file(spark):
    files = spark.createDataFrame([("a.csv", bytearray(b"x,y\n1,2\n3\n"))], "path string, content binary")
    parsed = parse_csv_files(files.repartition(1))

    def splits(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all")

    records = csv_records(parsed)
    assert splits(records) <= splits(parsed)
    assert [r["fields"] for r in records.orderBy("record_no").collect()] == [["1", "2"], ["3", None]]
