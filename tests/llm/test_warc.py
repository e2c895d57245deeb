import base64
import gzip
import hashlib
import time

from pitwall.llm import warc


def record(n, payload=b"text"):
    return warc.record_bytes({"WARC-Type": "response", "Page-ID": str(n),
                              "WARC-Payload-Digest": "sha1:" + warc.payload_digest(payload)}, payload)


def test_salvage_skips_only_what_is_damaged():
    good = [record(i, b"payload %d" % i * 50) for i in range(5)]
    # Deliberately corrupted bytes, made up for this test.
    broken = good[1][:60] + b"\0\0\0" + good[1][63:]
    cut = good[3][:-20]
    plain = gzip.decompress(record(9, b"WARC/1.1\r\n in a payload"))
    wrong = gzip.compress(gzip.decompress(good[4]).replace(b"payload 4", b"payload 5", 1))
    data = b"junk" + good[0] + broken + good[2] + cut + plain + wrong + good[4] + b"\0"
    found = list(warc.salvage(data))
    assert [r.headers.get("page-id") for r in found if not r.problem] == ["0", "2", "9", "4"]
    assert sum(r.length for r in found) == len(data) - 1
    assert [data[r.start:r.start + r.length] for r in found if r.problem] == [b"junk", broken, cut, wrong]
    assert list(warc.salvage(b"")) == [] and len(list(warc.salvage(b"nothing here"))) == 1


def test_time_grows_with_an_archive_not_its_square():
    """Thirty thousand small records, every tenth deliberately cut for this test, in one archive."""
    good = record(1)
    data = b"".join(good[:-9] if i % 10 == 0 else good for i in range(30_000))
    begun = time.process_time()
    found = list(warc.salvage(data))
    assert time.process_time() - begun < 20
    assert sum(not r.problem for r in found) == 27_000 and sum(r.length for r in found) == len(data)


def test_pages_round_trip(spark, tmp_path):
    rows = [(3, "http://a/1", "<p>é</p>", 1), (1, None, "<p>é</p>", 1), (2, "u\r\nv", None, 1), (5, "", "", 1),
            (7, "http://b", "WARC/1.1\r\n\r\n\x00" * 500, 1), (3, "http://a/1", "<p>é</p>", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_type int")
    want = []
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        first = min(r[0] for r in rows if (r[2] or "").encode() == data)
        want.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if page_id == first else "revisit", None if page_id == first else first))
    assert sorted(map(tuple, warc.archived_pages(pages).collect()), key=str) == sorted(want, key=str)
    warc.write_archives(pages.coalesce(1), str(tmp_path / "small"), archive_bytes=100)
    stored = warc.read_archives(spark, str(tmp_path / "small"))
    assert stored.select("archive").distinct().count() > 1
    assert stored.where("problem is not null").count() == 0
    assert {bytes(r["payload"]) for r in stored.collect()} == {(r[2] or "").encode() for r in rows}
    assert warc.archived_pages(pages.where("false")).count() == 0
