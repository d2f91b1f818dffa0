"""Web archives (WARC) packaged in ZIP files, written and read in pieces.

An archive holds stored (uncompressed) members: WARC data whose records are
gzip members of their own, and an index with the place of every record.  A
reader needs the end of the file to find the ZIP directory, the index to find a
record, and then only that record's bytes; nothing is extracted.  Directories
beyond 4 GB or 65,535 members use the ZIP64 records.

Archives are written by Spark's text writer, one member after the other, so
that a task never holds more than one member and lost tasks are repeated like
any other.  The line end it adds after each member lies between members, where
ZIP allows it, and after the directory, where it is the archive's comment.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm.expressions import saved
from cobasket.operators.sizing import broadcast_if_small

SMALLEST_SHARED = 1000  # payload bytes from which equal payloads are stored once
MEMBER_BYTES = 4_000_000
READ_BYTES = 4_000_000
LOCAL, CENTRAL, END, END64, LOCATOR64 = b"PK\x03\x04", b"PK\x01\x02", b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"
BIG = 0xFFFFFFFF
DAY = 0x21  # 1980-01-01 in the format of ZIP
CRLF = b"\r\n"
RECORD_ID = "<urn:page:{}>"
NO_ID = "none"
TASK_BYTES = 64_000_000  # of archives, for a task that reads them
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Member(NamedTuple):
    """A stored member: its data are ``size`` bytes, the local header starts at ``header``."""

    name: str
    header: int
    size: int
    crc: int


# --- ZIP ---------------------------------------------------------------------


def local_entry(name: str, data: bytes) -> bytes:
    """Header and data of a stored member of less than 4 GB."""
    raw = name.encode()
    return struct.pack("<4s5H3L2H", LOCAL, 20, 0, 0, 0, DAY, zlib.crc32(data), len(data), len(data), len(raw), 0) + raw + data


def directory(members: list[Member], at: int, comment: bytes = b"") -> bytes:
    """The central directory that starts at byte ``at``, without the comment's own bytes."""
    entries = []
    for m in members:
        raw = m.name.encode()
        big = [n for n in (m.size, m.size, m.header) if n >= BIG]
        extra = struct.pack(f"<2H{len(big)}Q", 1, 8 * len(big), *big) if big else b""
        size, header = min(m.size, BIG), min(m.header, BIG)
        entries.append(
            struct.pack("<4s6H3L5H2L", CENTRAL, 45, 45, 0, 0, 0, DAY, m.crc, size, size, len(raw), len(extra), 0, 0, 0, 0, header)
            + raw
            + extra
        )
    body = b"".join(entries)
    n, end = len(members), at + len(body)
    if n >= 0xFFFF or end >= BIG:
        body += struct.pack("<4sQ2H2L4Q", END64, 44, 45, 45, 0, 0, n, n, len(body), at)
        body += struct.pack("<4sLQL", LOCATOR64, 0, end, 1)
    few = min(n, 0xFFFF)
    return body + struct.pack("<4s4H2LH", END, 0, 0, few, few, min(end - at, BIG), min(at, BIG), len(comment))


def read_directory(file: BinaryIO, length: int) -> list[Member]:
    """The stored members of the ZIP file ``file`` of ``length`` bytes.

    Raises ValueError if there is no directory or a member is compressed.
    """
    tail_at = max(0, length - 65_557 - 20)
    file.seek(tail_at)
    tail = file.read(length - tail_at)
    end = tail.rfind(END)
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(END, 0, end)
    if end < 0:
        raise ValueError("no ZIP directory")
    n, size, at = struct.unpack("<H2L", tail[end + 10 : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == LOCATOR64:
        file.seek(struct.unpack("<Q", tail[end - 12 : end - 4])[0])
        n, size, at = struct.unpack("<3Q", file.read(56)[32:56])
    file.seek(at)
    body = file.read(size)
    members, p = [], 0
    for _ in range(n):
        method = int.from_bytes(body[p + 10 : p + 12], "little")
        crc, packed, full, named, extra, note = struct.unpack("<3L3H", body[p + 16 : p + 34])
        header = int.from_bytes(body[p + 42 : p + 46], "little")
        name = body[p + 46 : p + 46 + named].decode()
        if method:
            raise ValueError(f"{name} is compressed")
        q, stop = p + 46 + named, p + 46 + named + extra
        while q + 4 <= stop:
            kind, width = struct.unpack("<2H", body[q : q + 4])
            if kind == 1:
                values = iter(struct.unpack(f"<{width // 8}Q", body[q + 4 : q + 4 + width // 8 * 8]))
                full = next(values) if full == BIG else full
                packed = next(values) if packed == BIG else packed
                header = next(values) if header == BIG else header
            q += 4 + width
        members.append(Member(name, header, full, crc))
        p = stop + note
    return members


def data_start(file: BinaryIO, member: Member) -> int:
    file.seek(member.header + 26)
    return member.header + 30 + sum(struct.unpack("<2H", file.read(4)))


# --- WARC --------------------------------------------------------------------


def record(page_id: int | str, url: str | None, payload: bytes, refers_to: int | str | None, date: str) -> bytes:
    """One gzipped record; with ``refers_to`` a revisit, which has no payload but its size and digest."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url:
        fields["WARC-Target-URI"] = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": RECORD_ID.format(refers_to), "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(head.encode() + CRLF + block + CRLF + CRLF, 3, mtime=0)


def parse_record(packed: bytes) -> dict:
    """Page, type and payload of a record; a payload that doesn't fit its digest raises ValueError."""
    head, _, rest = gzip.decompress(packed).partition(CRLF + CRLF)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(CRLF + CRLF)
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        number = fields.get(name, NO_ID).rpartition(":")[2].rstrip(">")
        return None if number == NO_ID else int(number)

    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


# --- Spark -------------------------------------------------------------------


def shared_payloads(pages: DataFrame, smallest: int = SMALLEST_SHARED) -> DataFrame:
    """``digest, refers_to`` for payloads of at least ``smallest`` bytes on several pages; the largest id holds it."""
    large = pages.where(F.octet_length("html") >= smallest).select("page_id", F.sha1("html").alias("digest"))
    shared = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    return shared.where("n > 1 AND refers_to IS NOT NULL").select("digest", "refers_to")


def write_archives(pages: DataFrame, path: str, date: str = "1980-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id, url, html``) as archives under the new folder ``path``.

    A null ``html`` is an empty payload, a null ``url`` is left out.  ``page_id``
    is an integer.  Every row becomes a record, also repeated ones and those
    without an id.  ``path`` may lie in any store Spark writes to.
    """
    shared = saved(shared_payloads(pages), "shared-payloads")
    rows = pages.select("page_id", "url", "html", F.sha1("html").alias("digest")).join(
        broadcast_if_small(shared, shared.count()), "digest", "left"
    )
    refers_to = F.when(F.coalesce(F.col("page_id") < F.col("refers_to"), F.lit(True)), F.col("refers_to"))
    # Ids go as text, since a column of numbers with gaps loses digits in pandas.
    rows = rows.select(F.coalesce(F.col("page_id").cast("string"), F.lit(NO_ID)), "url", "html", refers_to.cast("string"))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, members = 0, []

        def stored(records: list[tuple[int, bytes]]) -> Iterator[pd.DataFrame]:
            nonlocal at
            index, begin = [], 0
            for page_id, data in records:
                index.append(json.dumps({"page_id": page_id, "offset": begin, "length": len(data)}))
                begin += len(data)
            number = len(members) // 2
            for name, data in (
                (f"archive/data-{number:05}.warc.gz", b"".join(r for _, r in records)),
                (f"indexes/data-{number:05}.json", "\n".join(index).encode()),
            ):
                entry = local_entry(name, data)
                members.append(Member(name, at, len(data), zlib.crc32(data)))
                at += len(entry) + 1
                yield pd.DataFrame({"value": [entry]})

        records, size = [], 0
        for batch in batches:
            for page_id, url, html, refers_to in batch.itertuples(index=False):
                records.append((page_id, record(page_id, url, (html or "").encode(), refers_to, date)))
                size += len(records[-1][1])
                if size >= MEMBER_BYTES:
                    yield from stored(records)
                    records, size = [], 0
        if records:
            yield from stored(records)
        if members:
            yield pd.DataFrame({"value": [directory(members, at, b"\n")]})

    rows.mapInPandas(packed, "value binary").select(F.col("value").cast("string")).write.text(path)


def _open(path: str):
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path).replace("s3a://", "s3://", 1))
    return store.open_input_file(name)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``.

    Columns: ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest`` (hex SHA-1) and ``payload``, null for revisits.  Files are
    opened by the tasks through Arrow's file systems, which must know the store.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")

    def located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, length in batch.itertuples(index=False):
                with _open(name) as file:
                    members = {m.name: m for m in read_directory(file, length)}
                    rows = []
                    for m in members.values():
                        if m.name.startswith("archive/"):
                            index = members[m.name.replace("archive/", "indexes/").replace(".warc.gz", ".json")]
                            rows.append((name, data_start(file, m), data_start(file, index), index.size))
                yield pd.DataFrame(rows, columns=["path", "data_at", "index_at", "index_bytes"])

    def fetched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data_at, index_at, index_bytes in batch.itertuples(index=False):
                with _open(name) as file:
                    file.seek(index_at)
                    places = [json.loads(line) for line in file.read(index_bytes).split(b"\n")]
                    while places:
                        # Neighbouring records are fetched with one request.
                        n, first = 1, places[0]["offset"]
                        while n < len(places) and places[n]["offset"] + places[n]["length"] - first <= READ_BYTES:
                            n += 1
                        file.seek(data_at + first)
                        data = file.read(places[n - 1]["offset"] + places[n - 1]["length"] - first)
                        cut = [data[p["offset"] - first :][: p["length"]] for p in places[:n]]
                        out = pd.DataFrame([parse_record(c) for c in cut])
                        yield out.astype({"page_id": "Int64", "refers_to": "Int64"})
                        places = places[n:]

    members = files.mapInPandas(located, "path string, data_at long, index_at long, index_bytes long")
    # The few index rows stand for all records, so the number of tasks follows from the archives' size.
    size = files.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(size // TASK_BYTES, 2 * spark.sparkContext.defaultParallelism)
    return members.repartition(n_tasks, "path", "data_at").mapInPandas(
        fetched,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary",
    )
