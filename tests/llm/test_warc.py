"""Archives: exact round trips, one response per payload, and an index in order."""

from __future__ import annotations

import gzip
import hashlib
import random
from datetime import datetime
from pathlib import Path

from shoplake.llm import warc

SCHEMA = "page_id long, url string, html string, captured timestamp, refers_to string"


def _pages():
    """Made-up pages, some full of line breaks and archive headers, with copies, nulls and repeated rows."""
    rng = random.Random(3)
    odd = ["\r\n\r\n", "\r", "\n", "\r\n", "WARC/1.1\r\n", "Content-Length: 5\r\n\r\n", "é漢\U0001f600", "x" * 60]
    rows = []
    for i in range(400):
        html = "".join(rng.choice(odd) for _ in range(rng.randint(0, 12)))
        url = f"https://{rng.choice(['www.', 'Blog.', ''])}example.{rng.choice(['org', 'com'])}/p{rng.randint(0, 20)}#top"
        rows.append((i, url, html, datetime(2025, 1, rng.randint(1, 28), 12), "x"))
    copied = "<p>copied page</p>" * 20
    rows += [(i, f"http://copy.net/{i}", copied, datetime(2025, 3, 1), None) for i in range(500, 600)]
    rows += [(700, None, None, None, None), (701, "no address\r\nat all", "x" * 2_000_000, None, None)]
    rows += [(None, "http://copy.net/", copied, datetime(2025, 3, 1), None), rows[405], rows[405]]
    return rows


def test_round_trip(spark, scratch):
    rows = _pages()
    folder = f"{scratch}/archives"
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(5), folder)
    found = warc.read_archives(spark, folder, payload=True).collect()
    assert len(found) == len(rows)

    first = {}
    for page, _, html, *_ in rows:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    expected = []
    for page, url, html, captured, _ in rows:
        data = (html or "").encode()
        original = first.get(html or "")
        revisit = page is not None and len(data) >= 100 and original != page
        url = url and url.replace(" ", "%20").replace("\r\n", "%0D%0A")
        expected.append((
            page if page is not None else -1, "revisit" if revisit else "response", original if revisit else None, url, captured,
            hashlib.sha256(data).hexdigest(), len(data), None if revisit else data,
        ))
    got = [
        (r.page_id if r.page_id is not None else -1, r.record_type, r.refers_to, r.url, r.captured, r.payload_digest,
         r.payload_bytes, None if r.payload is None else bytes(r.payload))
        for r in found
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

    one = next(r for r in found if r.page_id == 701)
    with gzip.open(Path(folder) / one.archive) as archive:
        archive.seek(one.offset)
        assert archive.read(8) == b"WARC/1.1"


def test_index_is_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "_RANGE", 100)
    rows = _pages()
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(7), f"{scratch}/archives")
    index = warc.archive_index(warc.read_archives(spark, f"{scratch}/archives"))
    low = datetime(1, 1, 1)
    parts = sorted(Path(index.inputFiles()[0].removeprefix("file://")).parent.glob("part-*"))
    assert len(parts) > 3
    keys = [
        (r.url_key or "", r.captured or low, -1 if r.page_id is None else r.page_id)
        for part in parts
        for r in spark.read.parquet(str(part)).collect()
    ]
    assert len(keys) == len(rows)
    assert keys == sorted(keys)
    assert {key.split(")")[0] for key, *_ in keys} >= {"org,example,blog", "com,example,www", "net,copy"}


def test_merges_runs_of_any_number_and_length():
    rng = random.Random(1)
    for runs in range(1, 12):
        parts = [sorted(rng.randint(0, 9) for _ in range(rng.randint(1, 6))) for _ in range(runs)]
        keys = [key for part in parts for key in part]
        bounds = [0]
        for part in parts:
            bounds.append(bounds[-1] + len(part))
        order = list(warc.merged_order(keys, bounds))
        assert sorted(order) == list(range(len(keys)))
        assert [keys[i] for i in order] == sorted(keys)


def test_empty_table(spark, scratch):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/archives")
    assert warc.archive_index(warc.read_archives(spark, f"{scratch}/archives")).count() == 0
