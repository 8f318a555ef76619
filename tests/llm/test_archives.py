"""Archives written, made seekable and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib

from storelens.llm import archives


def test_round_trip(spark, scratch):
    pages = {1: "<p>é</p>", 2: "same", 3: "same", 4: None, 5: "", 6: "x\r\n\r\nWARC/1.1\r\n" * 200_000, 7: "same"}
    rows = [(k, None if k == 3 else f"http://a.example/{k} \n", html, 0) for k, html in pages.items()]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, sha1 int")
    streams = archives.write_archives(table, f"{scratch}/streams", archive_bytes=1000)
    seekable = archives.normalise_archives(streams, f"{scratch}/streams", f"{scratch}/records")
    got = {r.page_id: r for r in archives.read_archives(seekable, f"{scratch}/records").collect()}
    assert got.keys() == pages.keys()
    for k, html in pages.items():
        data = (html or "").encode()
        assert (got[k].payload_bytes, got[k].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {3: 2, 7: 2, 5: 4}
    for row in seekable.collect():
        assert gzip.open(f"{scratch}/records/{row.file}").read().startswith(b"WARC/1.1")
    none = archives.write_archives(table.limit(0), f"{scratch}/none")
    assert none.count() == 0
    assert archives.read_archives(archives.normalise_archives(none, f"{scratch}/none", f"{scratch}/no"), f"{scratch}/no").count() == 0
