"""Writes pages as WARC archives with an index, and reads selected records back.

Archives are gzipped record by record, so a record can be read on its own. The
writer lists every record's file, offset, length, address and digest in an
index; a reader selects rows of that index first and then fetches only their
bytes. Ranges are sorted by file and offset, and neighbours are fetched in one
read.

Pages with the same payload are stored once: the others become revisit records
that name the stored one. Archives are ordinary WARC 1.1 files in the folder
given, which every executor must reach (a local path or any store that Arrow
can open). A task that is run again writes new files, and only files named in
the index count.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import materialize

FILE_BYTES = 1 << 30          # a new archive begins after this much
READ_BYTES = 8 << 20          # neighbouring records are read together up to this much
GAP_BYTES = 64 << 10          # and across gaps of this size

INDEX = ("page_id long, url string, file string, offset long, length long, payload_digest string, "
         "payload_bytes long, record_type string, refers_to long")
_PAGE = re.compile(rb"<urn:page:(-?\d+)>")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The folder as Arrow opens it, which knows S3 by one name only."""
    folder = re.sub("^s3[an]://", "s3://", folder)
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzipped record; a revisit keeps the page's headers, not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:{f'page:{page_id}' if page_id is not None else f'uuid:{uuid.uuid4()}'}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='!#$%&()*+,/:;=?@[]~' + chr(39))}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        file, name = None, ""
        try:
            for batch in batches:
                rows = []
                for page in batch.to_pylist():
                    if file is None or file.tell() >= FILE_BYTES:
                        if file is not None:
                            file.close()
                        name = f"pages-{uuid.uuid4().hex}.warc.gz"
                        file = store.open_output_stream(f"{root}/{name}", compression=None)
                    payload = (page["html"] or "").encode()
                    record = _record(page["page_id"], page["url"], payload, page["digest"], page["refers_to"], date)
                    rows.append({
                        "page_id": page["page_id"], "url": page["url"], "file": name, "offset": file.tell(),
                        "length": len(record), "payload_digest": page["digest"], "payload_bytes": len(payload),
                        "record_type": "response" if page["refers_to"] is None else "revisit",
                        "refers_to": page["refers_to"]})
                    file.write(record)
                yield pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)
        finally:
            if file is not None:
                file.close()
    return run


_INDEX_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def write_archives(pages: DataFrame, folder: str, shared_bytes: int = 1000) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder`` and return
    their index (see ``INDEX``), which is kept in ``folder``/index.

    Of pages with equal payloads of at least ``shared_bytes`` bytes, the one with
    the largest page_id holds the payload and the others refer to it. A null page
    has an empty payload. Repeated rows are all written; rows without an id are
    always stored whole. Other columns are ignored.
    """
    spark = pages.sparkSession
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(html.cast("binary")).alias("digest"))
    large = rows.filter((F.octet_length(html) >= shared_bytes) & F.col("page_id").isNotNull())
    shared = large.groupBy("digest").agg(F.max("page_id").alias("kept"), F.min("page_id").alias("first"))
    shared = materialize(shared.filter("first < kept").select(F.col("digest").alias("same"), "kept"), "archive-shared")
    refers_to = F.when(F.col("page_id") < F.col("kept"), F.col("kept"))
    rows.join(shared, rows["digest"] == shared["same"], "left").select(
        "page_id", "url", "html", "digest", refers_to.alias("refers_to")
    ).mapInArrow(_write(folder, date), INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _parse(record: bytes) -> tuple:
    content = zlib.decompress(record, 31)
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    block = rest[:int(fields[b"Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields[b"WARC-Payload-Digest"].removeprefix(b"sha1:")).hex()
    page = _PAGE.fullmatch(fields[b"WARC-Record-ID"])
    refers_to = _PAGE.fullmatch(fields.get(b"WARC-Refers-To", b""))
    stored = fields[b"WARC-Type"] == b"response"
    if stored and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record of page {page and page[1].decode()}")
    return (page and int(page[1]), fields.get(b"WARC-Target-URI", b"").decode() or None, fields[b"WARC-Type"].decode(),
            refers_to and int(refers_to[1]), size, digest, payload.decode("utf-8", "replace") if stored else None)


def _read(folder: str):
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]

    def fetch(store, root: str, ranges: list[tuple[str, int, int]]) -> pa.RecordBatch:
        begin = ranges[0][1]
        with store.open_input_file(f"{root}/{ranges[0][0]}") as file:
            content = file.read_at(max(at + n for _, at, n in ranges) - begin, begin)
        rows = [_parse(content[at - begin:at - begin + n]) for _, at, n in ranges]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        together: list[tuple[str, int, int]] = []
        for batch in batches:
            for one in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if together:
                    name, at, n = together[-1]
                    if one[0] != name or one[1] > at + n + GAP_BYTES or one[1] + one[2] - together[0][1] > READ_BYTES:
                        yield fetch(store, root, together)
                        together = []
                together.append(one)
        if together:
            yield fetch(store, root, together)
    return run


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records of ``selected`` index rows: ``page_id``, ``url``,
    ``record_type``, ``refers_to``, ``payload_bytes`` and ``payload_digest`` (of
    the full payload) and ``payload`` (null for revisits). Payloads are checked
    against their digests; a damaged one raises an error."""
    ranges = selected.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions(
        "file", "offset")
    return ranges.mapInArrow(_read(folder), "page_id long, url string, record_type string, refers_to long, "
                                            "payload_bytes long, payload_digest string, payload string")
