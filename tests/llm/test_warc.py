from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from boxline.llm import warc


def arc_file(version, records):
    """An ARC file; records are (address, date, HTTP response or other content)."""
    extra = b" 200 - - 0 x.arc" if version == 2 else b""
    about = b"%d 0 Test\nURL IP-address Archive-date Content-type Archive-length\n" % version
    out = b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain%s %d\n%s\n" % (extra, len(about), about)
    for url, date, block in records:
        out += b"%s 1.2.3.4 %s text/html%s %d\n%s\n" % (url, date, extra, len(block), block)
    return out


PAGE = b"HTTP/1.0 200 OK\r\nX-Page-Id: %d\r\n\r\n"
BIG = b"<html>\r\n\r\nWARC/1.0\r\n\r\n" + bytes(range(256)) * 5


def test_round_trip_through_both_versions(spark, scratch):
    records = [(b"http://a.example/with space", b"20010203040506", PAGE % 1 + BIG), (b"http://b.example/", b"2002", PAGE % 2 + BIG),
               (b"http://c.example/", b"20030203040506", PAGE % 3 + b"small"), (b"dns:c.example", b"20030203040507", b"1.2.3.4"),
               (b"http://d.example/", b"20030203040506", PAGE % 4 + b"small"), (b"http://e.example/", b"20030203040506", PAGE % 5)]
    for version in (1, 2):
        with open(f"{scratch}/{version}.arc", "wb") as f:
            f.write(arc_file(version, records))
    arc = warc.read_arc(spark, scratch).collect()
    assert len({r.record_id for r in arc}) == 12
    path = warc.convert_archives(spark, scratch, [F.col("date")])
    got = {(r.record_id): r for r in warc.read_warc(spark, path).collect()}
    assert got.keys() == {r.record_id for r in arc}
    for r in arc:
        back = got[r.record_id]
        assert (back.url, back.date, back.http_head, back.payload_sha1) == (r.url, r.date, r.http_head, sha1(r.payload).hexdigest())
        assert back.payload == (None if back.record_type == "revisit" else r.payload)
    big = [got[r.record_id] for r in arc if r.payload == BIG]
    kept = [r for r in big if r.record_type == "response"]
    assert len(big) == 4 and len(kept) == 1 and kept[0].url == "http://b.example/"
    assert {r.refers_to for r in big if r.record_type == "revisit"} == {kept[0].record_id}
    assert {r.record_type for r in got.values() if r.url == "dns:c.example"} == {"resource"}


@pytest.mark.parametrize("content", [b"http://a 1.2.3.4 2001 text/html 3\nabc\n", arc_file(1, [])[:-20],
                                     arc_file(2, []) + b"http://a 1.2.3.4 2001 text/html 3\nabc\n", arc_file(1, []) + b"x y 10\nab"])
def test_broken_archives_raise(content):
    with pytest.raises(ValueError):
        list(warc.parse_arc(content))


def test_windows_line_ends_and_empty_files():
    assert [b for _, b in warc.parse_arc(arc_file(1, [(b"u", b"2001", b"a\nb")]).replace(b" 3\na", b" 3\r\na"))] == [b"a\nb"]
    assert list(warc.parse_arc(b"")) == []


def test_large_pages_pass_through_files_of_bounded_size(spark, scratch, monkeypatch):
    """Made-up pages of up to three megabytes; batches and files hold one megabyte or a single page."""
    monkeypatch.setattr(warc, "BATCH_BYTES", 1 << 20)
    sizes = [3 << 20, 10, 700_000, 700_000, 0, 200_000, 2 << 20]
    records = [(b"http://a.example/%d" % n, b"20200101000000", PAGE % n + b"%d" % n * size) for n, size in enumerate(sizes)]
    with open(f"{scratch}/x.arc", "wb") as f:
        f.write(arc_file(1, records))
    path = warc.convert_archives(spark, scratch)
    files = spark.read.format("binaryFile").load(path).select("content").collect()
    held = [[len(block) for _, block in warc.parse_warc(bytes(r.content))] for r in files]
    assert sorted(map(len, held)) == [1, 1, 2, 3] and all(len(h) == 1 or sum(h) <= 1 << 20 for h in held)
    assert sorted(len(r.payload) for r in warc.read_warc(spark, path).collect()) == sorted(sizes)


def test_no_archives_and_no_pages(spark, scratch):
    with open(f"{scratch}/x.arc", "wb") as f:
        f.write(arc_file(2, []))
    assert warc.read_arc(spark, scratch).count() == 0
    records = warc.with_kept(warc.read_warc(spark, warc.convert_archives(spark, scratch)), F.col("url"), "kept_url")
    assert records.collect() == []
