"""Pages in WARC archives, and an index of all captures in the order of their addresses.

Writing. Each page becomes a record with the HTTP response around its payload. Pages with equal
payloads are stored once: that with the smallest id is the response, the others revisit it and
keep only its headers. Small payloads are not worth a reference and are always stored. A record
ends with two line breaks, so Spark's text writer, with these between its rows, writes valid
archives to any file system. They are compressed as a whole, so that one task reads an archive
from its start.

Reading. The text reader streams an archive in pieces between double line breaks. Payloads may
hold such breaks too, so records are put together again by the lengths in their headers.

Index. The captures of the archives that one task reads are sorted by address and time: a run. Ranges of
addresses and times, of a bounded number of captures each, are then cut through all runs, and
one task merges the sorted pieces of a range with a loser tree. The ranges in turn
are the whole index, sorted by address, time and page.

* A null payload is an empty one. A null address or time is left out of the record and read back as null.
* Blanks and line breaks in addresses, which cannot stand there, are percent-encoded.
* A page without an id is always stored whole and is no other page's response. Rows that are
  equal in id and payload are stored alike.
* An empty table gives an archive without records and an empty index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import free_name, join_spread, stored

BREAK = "\r\n"
_PAGE = "urn:x-page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RANGE = 200_000  # captures that one task merges
_BATCH = 10_000

RECORD = (
    "record_type string, page_id long, refers_to long, url string, captured timestamp, payload_digest string, "
    "payload_bytes long, archive string, offset long, payload binary"
)


def find_revisits(pages: DataFrame, page_id: str, payload: str, min_bytes: int) -> DataFrame:
    """``(page, digest, refers_to)`` for pages whose payload a page with a smaller id has as well."""
    whole = F.coalesce(payload, F.lit(""))
    known = pages.where(F.col(page_id).isNotNull() & (F.octet_length(whole) >= min_bytes))
    known = stored(known.select(F.col(page_id).alias("page"), F.sha2(whole, 256).alias("digest")), "payload-digests")
    firsts = known.groupBy("digest").agg(F.min("page").alias("refers_to"), F.count(F.lit(1)).alias("held"))
    firsts = stored(firsts.where("held > 1"), "repeated-payloads")
    return join_spread(known, firsts, "digest", "held").where("page != refers_to").select("page", "digest", "refers_to").distinct()


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)), F.lit(""))


def _as_url(url: Column) -> Column:
    for code in (*range(33), 127):
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    return url


def write_archives(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    captured: str = "captured",
    min_bytes: int = 100,
) -> None:
    """Write one record per row of ``pages`` to archives in the new folder ``folder``."""
    page, digest, refers_to = (free_name(name, pages) for name in ("revisiting", "payload_digest", "refers_to"))
    revisits = find_revisits(pages, page_id, payload, min_bytes)
    revisits = revisits.withColumnsRenamed({"page": page, "digest": f"{digest}_of", "refers_to": refers_to})
    digested = pages.withColumn(digest, F.sha2(F.coalesce(payload, F.lit("")), 256))
    joined = digested.join(
        revisits, (F.col(page_id) == F.col(page)) & (F.col(digest) == F.col(f"{digest}_of")), "left"
    )
    whole, revisit = F.coalesce(payload, F.lit("")), F.col(refers_to).isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}"),
        _header("Content-Length", F.octet_length(whole).cast("string")),
        F.lit(BREAK),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(whole))
    seconds = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(captured))
    record = F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit(f"<{_PAGE}"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))),
        _header("WARC-Date", F.concat(F.replace(seconds.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))),
        _header("WARC-Target-URI", _as_url(F.col(url))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col(digest))),
        _header("WARC-Refers-To", F.concat(F.lit(f"<{_PAGE}"), F.col(refers_to).cast("string"), F.lit(">"))),
        _header("WARC-Profile", F.when(revisit, F.lit(_REVISIT))),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(BREAK),
        block,
    )
    joined.select(record.alias("value")).write.text(folder, compression="gzip", lineSep=BREAK * 2)


def _headers(block: bytes) -> dict[str, str]:
    """Header lines by their names in lower case; the first line, which has no name, is left out."""
    lines = block.decode("utf-8", "replace").split(BREAK)[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _page_of(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(_PAGE)
    return int(number) if number.lstrip("-").isdigit() else None


def _record(headers: dict[str, str], block: bytes, keep_payload: bool) -> tuple:
    """The fields of ``RECORD`` up to ``payload_bytes``, and the payload."""
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = headers.get("warc-type")
    if kind == "revisit":
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
        size = int(_headers(http).get("content-length", 0))
    else:
        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
    time = headers.get("warc-date")
    return (
        kind, _page_of(headers.get("warc-record-id")), _page_of(headers.get("warc-refers-to")),
        headers.get("warc-target-uri"), pd.Timestamp(time) if time else None, digest, size,
        payload if keep_payload and kind != "revisit" else None,
    )


def records(pieces: Iterator[bytes], keep_payload: bool) -> Iterator[tuple]:
    """``(offset, *fields)`` of the records of one archive, given its bytes between double line breaks."""
    held, start, needed, head = bytearray(), 0, 0, None
    for piece in pieces:
        held += piece
        held += b"\r\n\r\n"
        while len(held) > needed:
            if head is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                head = _headers(bytes(held[:end]))
                body = end + 4
                needed = body + int(head["content-length"]) + 3
                continue
            yield start, *_record(head, bytes(held[body:needed - 3]), keep_payload)
            start += needed + 1
            del held[:needed + 1]
            needed, head = 0, None
    if head is not None:
        raise ValueError(f"the archive ends inside the record at byte {start}")


def _parser(keep_payload: bool):
    names = [field.split()[0] for field in RECORD.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def pieces() -> Iterator[tuple[str, bytes]]:
            for batch in batches:
                yield from zip(batch["archive"], batch["value"])

        source, ahead = pieces(), []

        def of_one(archive: str) -> Iterator[bytes]:
            """The archive's pieces; the first piece of the next one is put back."""
            while ahead or (found := next(source, None)):
                name, value = ahead.pop() if ahead else found
                if name != archive:
                    ahead.append((name, value))
                    return
                yield value

        rows, size = [], 0
        while ahead or (found := next(source, None)):
            if not ahead:
                ahead.append(found)
            archive = ahead[0][0]
            for offset, *fields, payload in records(of_one(archive), keep_payload):
                rows.append((*fields, archive, offset, payload))
                size += len(payload or b"")
                if len(rows) >= _BATCH or size > 1 << 25:
                    yield _frame(rows, names)
                    rows, size = [], 0
        yield _frame(rows, names)

    return parse


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    times = pd.to_datetime(frame["captured"], utc=True)
    numbers = {name: frame[name].astype("Int64") for name in ("page_id", "refers_to", "payload_bytes", "offset")}
    return frame.assign(captured=times, **numbers)


def read_archives(spark: SparkSession, folder: str, payload: bool = False) -> DataFrame:
    """One row per record of the gzipped archives in ``folder``, with the columns of ``RECORD``.

    Size and digest of a response are taken from its payload, those of a revisit from its
    headers. ``offset`` is the record's place in the unpacked archive. Payloads are null unless
    asked for, and always for revisits.
    """
    pieces = spark.read.text(folder, lineSep=BREAK * 2)
    pieces = pieces.select(F.col("_metadata.file_name").alias("archive"), F.col("value").cast("binary").alias("value"))
    return pieces.mapInPandas(_parser(payload), RECORD)


def url_key(url: Column) -> Column:
    """An address that sorts by site: ``http://blog.a.org/x?y`` gives ``org,a,blog)/x?y``."""
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)", 1))
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(url, r"^[^:/?#]+://[^/?#]*|#.*$", "")
    )


def merged_order(keys: Sequence, bounds: Sequence[int]) -> Iterator[int]:
    """Positions of ``keys`` in ascending order, where ``keys[bounds[i]:bounds[i + 1]]`` are sorted runs.

    The runs' first keys play a knock-out tournament. Each node of the tree remembers the loser
    of its match. The winner leaves, and the next key of its run only replays the matches on
    its way up. Equal keys leave in the order of their runs.
    """
    at, ends, runs = list(bounds[:-1]), bounds[1:], len(bounds) - 1

    def beats(one: int, two: int) -> bool:
        if at[one] == ends[one] or at[two] == ends[two]:
            return at[two] == ends[two]
        return (keys[at[one]], one) < (keys[at[two]], two)

    losers = [None] * runs
    winner = None
    for run in range(runs):
        winner, node = run, (run + runs) // 2
        while node and winner is not None:
            waiting = losers[node]
            if waiting is None or beats(waiting, winner):
                losers[node], winner = winner, waiting
            node //= 2
    for _ in range(len(keys)):
        yield at[winner]
        at[winner] += 1
        node = (winner + runs) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The captures of one range in order. They arrive as sorted pieces of runs; each step back begins a new one."""
    parts = [batch for batch in batches if len(batch)]
    if not parts:
        return
    rows = pd.concat(parts, ignore_index=True)
    times = rows["captured"].fillna(pd.Timestamp.min.tz_localize(rows["captured"].dt.tz)).array.asi8
    pages = rows["page_id"].astype("Int64").fillna(np.iinfo(np.int64).min)
    keys = list(zip(rows["url_key"].fillna(""), times.tolist(), pages.tolist()))
    steps = [i for i in range(1, len(keys)) if keys[i] < keys[i - 1]]
    order = np.fromiter(merged_order(keys, [0, *steps, len(keys)]), dtype=np.int64, count=len(keys))
    for first in range(0, len(order), _BATCH):
        yield rows.iloc[order[first:first + _BATCH]]


def archive_index(captures: DataFrame) -> DataFrame:
    """The rows of :func:`read_archives` without payloads, with ``url_key``, sorted by it, ``captured`` and ``page_id``."""
    order = ["url_key", "captured", "page_id"]
    keyed = captures.drop("payload").withColumn("url_key", url_key(F.col("url")))
    runs = stored(keyed.sortWithinPartitions(*order), "capture-runs")
    ranges = max(ceil(runs.count() / _RANGE), 1)
    return stored(runs.repartitionByRange(ranges, *order).mapInPandas(_merge, runs.schema), "capture-index")
