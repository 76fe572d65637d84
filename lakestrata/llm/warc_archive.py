"""WARC archives with one Zstandard dictionary each, and a reader for them.

An archive starts with a skippable frame that holds a dictionary built from its own records;
every record follows as a frame of its own. Pages whose payload was already archived become
``revisit`` records that name the page holding it.

Tasks write archives of limited size straight to the shared folder under fresh names, and hand
back one row per archive. A task that is run again writes new files, and readers only follow the
rows of the attempts that counted, so a lost executor leaves no half-written archive in use.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha256
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.config import checkpoint_root, run_id
from lakestrata.llm.batches import text_slices

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20
ARCHIVE_BYTES = 16 << 20
#: Smaller payloads are always stored.
LEAST_REVISIT = 100
#: Beyond this number of archives, a task reads several back.
MOST_READ_TASKS = 20_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page: dict, date: str) -> bytes:
    payload, revisit = page["payload"], page["refers_to"] is not None
    http = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    ).encode()
    body = http if revisit else http + payload
    # control characters and spaces would end a header line or field
    url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"] or "")
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
    }
    if revisit:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{page['refers_to']}>"}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> bytes:
    """A dictionary from evenly spread records; empty if there is too little to learn from."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    samples = [record[: SAMPLE_BYTES // 8] for record in records[::step]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def archive_bytes(records: list[bytes]) -> Iterator[bytes]:
    """The frames of one archive."""
    content = _dictionary(records)
    yield DICTIONARY_MAGIC.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content
    trained = zstandard.ZstdCompressionDict(content) if content else None
    compressor = zstandard.ZstdCompressor(dict_data=trained)
    yield from map(compressor.compress, records)


def _filesystem(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", folder))


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
    html_column: str = "html", archive_size: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Archive every page under ``folder`` and return the stored list ``(path, records)``.

    ``folder`` has to be shared by all machines. A null html is an empty payload. Of equal
    payloads of at least 100 bytes the page with the smallest id is stored, and the others
    refer to it; rows that repeat that id are stored too. A page without an id is stored unless
    an equal payload has one.
    """
    payload = F.encode(F.coalesce(F.col(html_column), F.lit("")), "UTF-8")
    rows = pages.select(
        F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), payload.alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    # Stored first, so that the join knows its size and moves no payloads while it is small.
    shared = (
        rows.where(F.octet_length("payload") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("digest", "first")
    )
    shared.write.parquet(f"{folder}/shared")
    shared = pages.sparkSession.read.parquet(f"{folder}/shared")
    repeats = (F.octet_length("payload") >= LEAST_REVISIT) & ~F.col("page_id").eqNullSafe(F.col("first"))
    planned = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(repeats, F.col("first")).cast("string").alias("refers_to"),
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _filesystem(folder)

        def store(records: list[bytes]) -> pa.RecordBatch:
            name = f"pages-{uuid4().hex}.warc.zst"
            with filesystem.open_output_stream(f"{root}/{name}", compression=None) as out:
                for frame in archive_bytes(records):
                    out.write(frame)
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(records)]})

        records: list[bytes] = []
        size = 0
        for part in text_slices(batches, 2):
            for page in part.to_pylist():
                records.append(_record(page, date))
                size += len(records[-1])
                if size >= archive_size:
                    yield store(records)
                    records, size = [], 0
        if records:
            yield store(records)

    planned.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/list")
    return pages.sparkSession.read.parquet(f"{folder}/list")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of every record of an open archive."""
    magic, size = (int.from_bytes(stream.read(4), "little") for _ in range(2))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    content = stream.read(size)
    trained = zstandard.ZstdCompressionDict(content) if content else None
    plain = zstandard.ZstdDecompressor(dict_data=trained).stream_reader(stream, read_across_frames=True)
    held = b""
    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            more = plain.read(1 << 16)
            if not more:
                if held:
                    raise ValueError("the archive ends inside a record")
                return
            held += more
        _, *lines = held[:end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        stop = end + 4 + int(headers["Content-Length"]) + 4
        parts, size = [held], len(held)
        while size < stop:
            more = plain.read(max(1 << 16, stop - size))
            if not more:
                raise ValueError("the archive ends inside a record")
            parts.append(more)
            size += len(more)
        held = b"".join(parts)
        yield headers, held[end + 4 : stop - 4]
        held = held[stop:]


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives listed in ``path``.

    Columns are ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and ``payload`` (null for revisits, and without ``with_payload``). A
    response whose payload does not have the digest of its header is an error.
    """
    schema = pa.schema(
        [("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
         ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
         ("payload", pa.binary())]
    )

    def row(headers: dict[str, str], content: bytes) -> dict:
        http, _, payload = content.partition(b"\r\n\r\n")
        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        stored = headers["WARC-Type"] == "response"
        if stored and sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
        page, source = (
            headers[name][len("<urn:page:") : -1] or None if name in headers else None
            for name in ("WARC-Record-ID", "WARC-Refers-To")
        )
        return {
            "page_id": page, "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
            "refers_to": source, "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": digest, "payload": payload if stored and with_payload else None,
        }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                filesystem, name = _filesystem(path)
                with filesystem.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for headers, content in read_records(stream):
                        rows.append(row(headers, content))
                        size += len(content)
                        if size > 1 << 21:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    # An archive is the unit of work. Without a number, Spark would judge the short paths by their
    # own size and give them all to one task.
    tasks = min(max(archives.count(), 1), MOST_READ_TASKS)
    return archives.select("path").repartition(tasks).mapInArrow(
        read,
        "page_id string, url string, record_type string, refers_to string, payload_bytes long, "
        "payload_digest string, payload binary",
    )


def new_archive_folder(pages: DataFrame) -> str:
    """A fresh folder in the session's shared checkpoint folder."""
    return f"{checkpoint_root(pages.sparkSession)}/archives-{run_id()}"
