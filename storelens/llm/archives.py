"""WARC archives: writing pages, and making whole-file gzip streams seekable.

Many tools compress an archive as one gzip stream, which can only be read from
its start. The normaliser inflates such a stream once, writes every record as a
gzip member of its own, and lists where each begins in an index beside the
archive, so any record can then be read alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.storage import file_system, new_folder, written

#: Bytes of records after which a task begins a further archive.
ARCHIVE_BYTES = 64 << 20
CHUNK = 1 << 20
GZIP = 31
LEVEL = 5
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def record_bytes(page_id: int, url: str | None, payload: bytes, sha1: str, first: int | None, date: str) -> bytes:
    """A ``response`` record with the payload, or a ``revisit`` of page ``first`` without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{first}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each page into archives in ``folder``, each one gzip stream; returns their ``file`` names.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html counts as empty.
    Of the pages with equal html of at least ``least_bytes`` bytes, that with the smallest
    ``page_id`` is written in full and the others refer to it; copies of that very
    row are written in full, too. Only names that this returns belong to the result: a
    task that was lost can leave an unlisted file behind.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    shared = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha1")
    shared = shared.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("sha1", "first")
    rows = rows.join(shared, "sha1", "left").select("page_id", "url", "payload", "sha1", F.expr("nullif(first, page_id)").alias("first"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, name = file_system(folder)
        files.create_dir(name)
        out, size, done = None, 0, []
        for batch in batches:
            for k in range(batch.num_rows):
                if out is None:
                    done.append(f"{uuid.uuid4().hex}.warc.gz")
                    raw = files.open_output_stream(f"{name}/{done[-1]}", compression=None)
                    out, size = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=LEVEL), 0
                size += out.write(record_bytes(*(c[k].as_py() for c in batch.columns), date))
                if size >= archive_bytes:
                    out.close(), raw.close()
                    out = None
        if out is not None:
            out.close(), raw.close()
        yield pa.RecordBatch.from_pydict({"file": pa.array(done, pa.string())})

    return written(rows.mapInArrow(packed, "file string"), f"{folder}-files")


def _records(stream: BinaryIO) -> Iterator[tuple[bytes, dict[str, str], int]]:
    """The head, the fields and the block length of each record; the caller reads block and end before the next."""
    while line := stream.readline():
        if not line.strip():
            continue
        head, fields = [line], {}
        while (line := stream.readline()).strip():
            head.append(line)
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        yield b"".join([*head, line]), fields, int(fields["content-length"])


def normalise_archives(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite the archives that ``archives`` names in folder ``source`` into ``target``; returns the new ``file`` names.

    Beside each new archive lies an index, ``<file>.idx``, with one JSON line for each
    record: its ``offset`` and ``length`` in the archive, its ``id`` and ``type``. Records
    are copied piece by piece, so their size does not matter.
    """

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, to = file_system(target)
        _, origin = file_system(source)
        files.create_dir(to)
        for batch in batches:
            for old in batch.column(0).to_pylist():
                new, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                with (
                    files.open_input_stream(f"{origin}/{old}", compression=None, buffer_size=CHUNK) as raw,
                    gzip.open(raw) as stream,
                    files.open_output_stream(f"{to}/{new}", compression=None, buffer_size=CHUNK) as out,
                    files.open_output_stream(f"{to}/{new}.idx", compression=None, buffer_size=CHUNK) as index,
                ):
                    for head, fields, left in _records(stream):
                        member = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
                        length = out.write(member.compress(head))
                        left += 4  # the two line ends after the block
                        while left:
                            piece = stream.read(min(left, CHUNK))
                            if not piece:
                                raise EOFError(f"{old} ends within a record")
                            length += out.write(member.compress(piece))
                            left -= len(piece)
                        length += out.write(member.flush())
                        entry = {"offset": offset, "length": length, "id": fields["warc-record-id"], "type": fields["warc-type"]}
                        index.write(json.dumps(entry).encode() + b"\n")
                        offset += length
                yield pa.RecordBatch.from_pydict({"file": [new]})

    # Each archive is a task of its own.
    spread = archives.repartition(max(1, archives.count()))
    return written(spread.mapInArrow(rewritten, "file string"), f"{target}-files")


def read_record(archive: pa.NativeFile, offset: int, length: int) -> dict:
    """The record whose member lies at ``offset``, without its payload but with the payload's size and digest."""
    archive.seek(offset)
    data = zlib.decompress(archive.read(length), GZIP)
    head, _, block = data.partition(b"\r\n\r\n")
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    if fields["WARC-Type"] == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return {
        "page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"), "url": fields["WARC-Target-URI"],
    }


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """What :func:`read_record` tells of every record that the indexes of the archives list."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = file_system(folder)
        for batch in batches:
            for file in batch.column(0).to_pylist():
                with files.open_input_stream(f"{at}/{file}.idx", compression=None) as index, files.open_input_file(f"{at}/{file}") as archive:
                    entries = map(json.loads, index.read().splitlines())
                    rows = [read_record(archive, entry["offset"], entry["length"]) for entry in entries]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.repartition(max(1, archives.count())).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table, make the archives seekable and read every record back."""
    folder = new_folder(spark, "archives")
    streams = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), f"{folder}/streams")
    seekable = normalise_archives(streams, f"{folder}/streams", f"{folder}/records")
    return read_archives(seekable, f"{folder}/records")
