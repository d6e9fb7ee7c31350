"""Web archives: an exact round trip, with magic lines and whole fake records inside payloads."""

import hashlib
import tempfile

from emberpanel.llm import warc

SCHEMA = "page_id long, url string, html string, value string"


def round_trip(spark, rows, partitions=3):
    folder = tempfile.mkdtemp(prefix="archives-") + "/new"
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(partitions), folder)
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    last = {}
    for i, _, html, _ in rows:
        if len((html or "").encode()) >= 1000:
            last[html] = max(i, last.get(html, i))
    assert set(got) == {r[0] for r in rows}
    for i, _, html, _ in rows:
        payload, refers = (html or "").encode(), last.get(html, i)
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == hashlib.sha1(payload).hexdigest()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if refers == i else ("revisit", refers))


def test_round_trip(spark):
    # Made-up records inside payloads: complete ones, one with a false length, and bare magic lines.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    far = fake.replace("Content-Length: 5", "Content-Length: 70000")
    rows = [(i, f"http://a.example/{i}", f"<p>page {i} é</p>\n" * (i % 70 + 1), "x") for i in range(150)]
    rows += [(200, None, None, None), (201, "", "", None), (202, "u", "same\n" * 300, None), (203, "u\r\nv", "same\n" * 300, None),
             (204, "u", "same\n" * 300, None), (205, "u", fake, None), (206, "u", fake * 40, None), (207, "u", far + "x", None),
             (208, "u", "WARC/1.1\r\n", None), (209, "u", "a\r\n\r\nWARC/1.1\r\nb" * 9 + fake, None), (210, "u", fake * 40, None)]
    rows += [(211, "data:" + "x" * 200_000, "same\n" * 300, None), (212, "y" * 200_000, "own", None)]
    round_trip(spark, rows)
    round_trip(spark, rows, partitions=1)


def test_no_pages(spark):
    folder = tempfile.mkdtemp(prefix="archives-") + "/new"
    warc.write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert warc.read_archives(spark, folder).count() == 0
