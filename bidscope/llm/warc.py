"""WARC archives of web pages: written with an index, read back by byte ranges.

Each page becomes one record, compressed as a gzip member of its own. While
writing, the place of every record is noted in an index table. To read records
back, their index rows are sorted by place, neighbouring ranges are read with
one request, and only the selected records are decompressed.

Pages with equal content are stored once. The others become revisit records
that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.tables import stored

#: An archive file ends with the record that takes it over this many bytes.
FILE_BYTES = 1_000_000_000
#: Ranges this close are read together, up to this many bytes.
GAP_BYTES, READ_BYTES = 64_000, 8_000_000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def record(name: str, url: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record with an HTTP response; a revisit has the response's headers only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        http += payload
    else:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in head.items()), f"Content-Length: {len(http)}", "", ""]
    return "\r\n".join(lines).encode("utf-8") + http + b"\r\n\r\n"


def parsed_record(data: bytes) -> dict:
    """Type, URL, digest, payload, and the full payload's size of one record; raises if the payload is damaged."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {
        "record_type": fields["WARC-Type"],
        "url": fields["WARC-Target-URI"],
        "payload_digest": digest,
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload": None if revisit else payload,
    }


def _writer(folder: str, date: str):
    """A function for mapInArrow: writes archives and returns the index rows.

    Files have new names in every attempt. The index holds only rows of attempts that
    succeeded, so files that a lost executor left behind are never read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, name, at = None, "", 0
        for batch in batches:
            places = []
            for page, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("name", "url", "html", "refers_name"))):
                if out is None:
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                pack = zlib.compressobj(4, zlib.DEFLATED, 31)
                payload = html.encode("utf-8")
                data = pack.compress(record(page, url, payload, refers_to, date)) + pack.flush()
                out.write(data)
                places.append((payload_digest(payload), name, at, len(data)))
                at += len(data)
                if at > FILE_BYTES:
                    out.close()
                    out = None
            kinds = {"digest": pa.string(), "file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
            own = [pa.array([place[k] for place in places], kind) for k, kind in enumerate(kinds.values())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page", "refers_to", "url")), *own], ["page", "refers_to", "url", *kinds])
        if out is not None:
            out.close()

    return write


def write_archives(pages: DataFrame, folder: str, page: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 0) -> DataFrame:
    """Writes a record for every row of `pages` to `folder` and returns the index.

    The index has columns page, refers_to, url, digest (SHA-1 in base32),
    file, offset and length, and is stored on shared storage. `folder` must
    exist and be reachable by pyarrow from all executors.

    Of rows with equal content of at least `min_bytes` bytes, those with the
    smallest id are stored and the others refer to that id; shorter contents
    are always stored. A null content or URL counts as empty. Rows with a null
    id are always stored. Repeated rows get a record each, and other columns
    are ignored.
    """
    kind = pages.schema[page].dataType.simpleString()
    rows = pages.select(F.col(page).alias("page"), F.coalesce(url, F.lit("")).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    digests = stored(rows.where(F.octet_length("html") >= min_bytes).select("page", "digest"), "payload-digests")
    first = digests.groupBy("digest").agg(F.min("page").alias("refers_to"), F.max("page").alias("last")).where("refers_to < last")
    again = digests.join(first, "digest").where("page > refers_to").select("page", "digest", "refers_to").distinct()

    linked = rows.join(again, ["page", "digest"], "left")
    linked = linked.select("page", F.coalesce(F.col("page").cast("string"), F.lit("")).alias("name"), "url", "html", "refers_to", F.col("refers_to").cast("string").alias("refers_name"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = linked.mapInArrow(_writer(folder, date), f"page {kind}, refers_to {kind}, url string, digest string, file string, offset long, length long")
    return stored(index, "archive-index")


def _reader(folder: str):
    """A function for mapInArrow over index rows sorted by file and offset."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        kind = pa.schema([("record_type", pa.string()), ("url", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            a = 0
            while a < len(places):
                name, start, length = places[a]
                b, end = a + 1, start + length
                while b < len(places) and places[b][0] == name and places[b][1] - end <= GAP_BYTES and places[b][1] + places[b][2] - start <= READ_BYTES:
                    end = places[b][1] + places[b][2]
                    b += 1
                with store.open_input_file(f"{root}/{name}") as f:
                    data = f.read_at(end - start, start)
                found = [parsed_record(zlib.decompress(data[p - start : p - start + n], 31)) for _, p, n in places[a:b]]
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [part.column("page"), part.column("refers_to"), *pa.Table.from_pylist(found, kind).combine_chunks().to_batches()[0].columns],
                    ["page", "refers_to", *kind.names],
                )
                a = b

    return read


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of the given index rows, read from the archives in `folder`.

    Columns: page, refers_to, record_type, url, payload_digest, payload_bytes
    and payload. Revisits have no payload, but digest and size of the page's
    full content. Any selection of index rows can be read; none gives none.
    """
    kind = index.schema["page"].dataType.simpleString()
    sorted_rows = index.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return sorted_rows.mapInArrow(
        _reader(folder), f"page {kind}, refers_to {kind}, record_type string, url string, payload_digest string, payload_bytes long, payload binary"
    )


def archive_folder(root: str) -> str:
    """A new folder for archives under `root`, made on whatever store it names."""
    folder = os.path.join(root, f"warc-{uuid.uuid4().hex[:12]}")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return folder
