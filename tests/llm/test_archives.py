"""Fields of archive records, and archived pages against a plain version.

All pages here are made up for the tests.
"""

import gzip
import hashlib

from shelfwise.llm import warc

LONG, LONGER = "<p>many</p>" * 200, "<p>more</p>" * 30_000
PAGES = [(1, "http://a.example/", LONG), (2, "http://b.example/", LONG), (5, None, LONG), (3, "c", "short"),
         (4, "d", "short"), (6, "http://e.example/ä", None), (7, "f", LONGER), (8, "g", LONGER), (9, "h", "é" * 499)]
SCHEMA = "page_id long, url string, html string"


def test_records_have_the_required_fields(spark, tmp_path):
    path, date = str(tmp_path / "archive"), "2006-06-30T12:00:00Z"
    warc.write_archives(spark.createDataFrame(PAGES, SCHEMA), path, date)
    found = [headers for f in (tmp_path / "archive").glob("*.gz")
             for headers, _ in warc.records_in(gzip.decompress(f.read_bytes()))]
    kinds = [h["warc-type"] for h in found]
    assert kinds.count("revisit") == 3 and kinds.count("response") == 6 and "continuation" in kinds
    for headers in found:
        assert headers["warc-date"] == date and headers["warc-record-id"] and headers["content-length"]
        assert ("warc-profile" in headers) == (headers["warc-type"] == "revisit")
        assert ("content-type" in headers) == (headers["warc-type"] == "response")


def test_archived_pages_match_a_plain_version(spark, tmp_path):
    spark.createDataFrame(PAGES, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    payloads = {page: (html or "").encode() for page, _, html in PAGES}
    expected = []
    for page, payload in payloads.items():
        first = max(p for p, other in payloads.items() if other == payload)
        again = len(payload) >= 1000 and first != page
        expected.append((page, len(payload), hashlib.sha1(payload).hexdigest(),
                         "revisit" if again else "response", first if again else None))
    got = warc.archived_page_digests(spark, str(tmp_path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, got.collect())) == sorted(expected)
