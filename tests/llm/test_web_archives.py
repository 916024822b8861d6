"""Archives give back exactly what was written."""

import gzip
import hashlib
import io

import pytest

from fleetlake.llm.web_archives import BrokenArchive, archive_round_trip, read_archive, read_archives, record, write_archives


def test_pages_come_back_whole(spark, scratch):
    long = "é\r\n\r\n<p>" * 40
    rows = [(5, "http://a/ö b\r\nX: 1", long), (3, None, long), (9, "u", long), (None, "n", long), (1, "v", None), (2, "", ""),
            (4, "u", "WARC/1.1"), (6, "u", "WARC/1.1"), (7, "big", "ab" * 300000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    back = read_archives(write_archives(pages, f"{scratch}/w", "2024-01-01T00:00:00Z", archive_bytes=500)).collect()
    assert len(back) == len(rows)
    by_id = {r.page_id: r for r in back}
    for page_id, url, html in rows:
        raw, row = (html or "").encode(), by_id[page_id]
        revisit = html == long and page_id != 3
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(raw), hashlib.sha256(raw).hexdigest())
        assert (row.record_type, row.refers_to, bytes(row.payload)) == (("revisit", 3, b"") if revisit else ("response", None, raw))
    assert archive_round_trip(pages.limit(0)).count() == 0


def test_faults_are_found():
    good = record(1, "u", b"payload " * 9, None, "d") + record(2, "u", b"", None, "d")
    assert [r["page_id"] for r, _ in read_archive(io.BytesIO(good))] == [1, 2]
    changed = gzip.compress(gzip.decompress(good).replace(b"payload payload", b"payload Payload"))
    for bad in (changed, good[:-9], good[:60], gzip.compress(b"no record")):
        with pytest.raises(BrokenArchive):
            list(read_archive(io.BytesIO(bad)))
