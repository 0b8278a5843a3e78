"""Web archives: round trips at every split size, copies, odd rows and foreign records."""

from __future__ import annotations

import glob
import gzip
import random
from hashlib import sha1

import pytest

from grantline.llm import warc

PAGES = "page_id int, url string, html string, digest string"


def some_pages(count: int) -> list[tuple]:
    chosen = random.Random(count)
    texts = ["".join(chosen.choices("abcdefgh \n<>é中", k=chosen.choice([0, 5, 1200, 6000]))) for _ in range(count // 2)]
    return [(i, f"http://a.example/{i}", chosen.choice(texts), "clash") for i in range(count)]


def expected(rows: list[tuple]) -> dict[int, tuple]:
    bodies = {row[0]: (row[2] or "").encode() for row in rows}
    out = {}
    for key, body in bodies.items():
        holder = max(k for k, other in bodies.items() if other == body)
        revisit = len(body) >= 1000 and holder != key
        out[key] = len(body), sha1(body).hexdigest(), "revisit" if revisit else "response", holder if revisit else None
    return out


@pytest.mark.parametrize("split", ["700", "20000", "128m"])
def test_records_come_back_at_any_split_size(spark, scratch_dir, split):
    rows = some_pages(300)
    pages = spark.createDataFrame(rows, PAGES)
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "100")
        listed = warc.archived_pages(pages.coalesce(3), f"{scratch_dir}/archives").collect()
        read = warc.read_warc(spark, f"{scratch_dir}/archives").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(listed) == len(read) == len(rows)
    want = expected(rows)
    assert {r.page_id: tuple(r)[1:5] for r in listed} == want
    assert {r.record_id: bytes(r.payload).decode() for r in read if r.record_type == "response"} == {
        f"urn:page:{row[0]}": row[2] for row in rows if want[row[0]][2] == "response"
    }


def test_archives_are_plain_gzip(spark, scratch_dir):
    warc.write_warc(spark.createDataFrame([(1, "http://a.example/", "<p>text", None)], PAGES).coalesce(1), scratch_dir + "/a")
    (path,) = glob.glob(scratch_dir + "/a/part-*")
    text = gzip.open(path).read()
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and text.endswith(b"\r\n\r\n<p>text\r\n\r\n")


def test_odd_rows(spark, scratch_dir):
    long = "long text " * 200
    rows = [
        (None, None, None, None),
        (None, "http://a.example/with space\r\nand break", long, None),
        (4, None, long, None),
        (7, "", long, None),
        (7, "http://b.example/", long, None),
        (8, None, "", None),
    ]
    got = warc.archived_pages(spark.createDataFrame(rows, PAGES), scratch_dir + "/a").collect()
    found = sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in got)
    assert found == [(0, "response", 0, 0), (0, "revisit", 7, 2000), (4, "revisit", 7, 2000), (7, "response", 0, 2000), (7, "response", 0, 2000), (8, "response", 0, 0)]
    assert "http://a.example/with%20space%0D%0Aand%20break" in {r.url for r in got}
    assert warc.archived_pages(spark.createDataFrame([], PAGES), scratch_dir + "/b").count() == 0


def test_very_long_page_spans_members_and_ranges():
    payload = random.Random(1).randbytes(2 * warc.MEMBER + 5)
    record = warc.record_bytes(3, None, payload, "0", None, "2020-01-01T00:00:00Z")
    assert record[-1] == 0
    found, end = warc.next_record(record + record[:100], 0)
    assert end == len(record) and warc.parse_record(found)["payload"] == payload
    assert warc.next_record(record[:-1], 0) is None and warc.first_record(record[1:]) == -1


def test_records_of_other_kinds():
    # made-up record as a crawler writes at the beginning of an archive
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n"
    found = warc.parse_record(record)
    assert (found["record_type"], found["payload"], found["url"], found["payload_bytes"]) == ("warcinfo", b"a: b", None, 4)


def test_cut_archive_raises(spark, scratch_dir):
    record = warc.record_bytes(3, None, b"text", "0", None, "2020-01-01T00:00:00Z")
    spark.createDataFrame([(record[:-9],)], "r binary").selectExpr("cast(r AS string)").write.option("lineSep", "\0").text(scratch_dir + "/a")
    with pytest.raises(Exception, match="ends within a record"):
        warc.read_warc(spark, scratch_dir + "/a").collect()
