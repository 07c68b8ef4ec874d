"""Web archives with one Zstandard frame per record and a shared dictionary.

A dictionary built from some of the records goes into a skippable frame at the
head of each archive, so that every record can be read on its own and small
pages still compress well.  Pages whose body was archived before become
``revisit`` records, which name the page that holds the body.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apmeter.llm.words import slices
from apmeter.plans.storage import scratch_path

_DICTIONARY_FRAME = 0x184D2A5D
_CRLF = b"\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FOUND = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string"


def _open_folder(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder) if ":" in folder else os.path.abspath(folder))


def build_record(page_id: int | None, row: int, url: str | None, payload: bytes, refers_to: tuple[int | None, int] | None, date: str) -> bytes:
    """One WARC 1.1 record; with ``refers_to`` it is a revisit, which leaves the body out."""
    name = "<urn:page:{}:{}>".format
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": name("" if page_id is None else page_id, row),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": name("" if refers_to[0] is None else refers_to[0], refers_to[1])}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + _CRLF + block + _CRLF + _CRLF


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The named fields and the block of a record."""
    head, _, rest = record.partition(_CRLF + _CRLF)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def read_archive(source, chunk: int = 1 << 16) -> Iterator[bytes]:
    """The records of an archive, one at a time, from an open binary file."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != _DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    dictionary = source.read(size)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    data = source.read(chunk)
    while data:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(chunk)
        yield b"".join(parts)
        data = data or source.read(chunk)


def train_dictionary(pages: DataFrame, samples: int = 500, size: int = 1 << 16, longest: int = 1 << 17) -> bytes:
    """A Zstandard dictionary from about ``samples`` records of pages up to ``longest`` bytes.

    Too few or too uniform pages give an empty dictionary, which archives may have.
    """
    short = pages.where(F.octet_length("payload") <= longest)
    total = short.count()
    draw = F.pmod(F.xxhash64("page_id", "digest"), F.lit(1_000_000))
    rows = short.where(draw < 1_000_000 * min(1.0, samples / max(total, 1))).select("page_id", "url", "payload").limit(2 * samples).collect()
    records = [build_record(r.page_id, 0, r.url, bytes(r.payload), None, "2000-01-01T00:00:00Z") for r in rows]
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, records)) // 10), records).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 1000, archive_bytes: int = 1 << 26, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for each row of ``pages(page_id, url, html)``; returns ``archive, records``.

    Null html counts as empty.  Of equal bodies of at least ``least_revisit``
    bytes the page with the largest id is archived in full (one row of it, if
    it is repeated), the others refer to it.  Archives are files in ``folder``,
    each with records of about ``archive_bytes``.  A task that runs again
    writes new files; only those in the returned table count.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"), F.monotonically_increasing_id().alias("row"))
    dictionary = train_dictionary(pages)

    # A body may be shared by a large part of all pages: its rows are spread by a salt, and met by as many copies of its one summary row.
    spread = 64
    shared = (
        pages.where(F.octet_length("payload") >= least_revisit)
        .groupBy("digest")
        .agg(F.max(F.struct("page_id", "row")).alias("first"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("salt"))
    )
    marked = pages.withColumn("salt", (F.pmod(F.col("row"), F.lit(spread))).cast("int")).join(shared, ["digest", "salt"], "left")
    own = F.col("first.row") == F.col("row")
    rows = marked.select("page_id", "row", "url", "payload", F.when(~own, F.col("first.page_id")).alias("to_page"), F.when(~own, F.col("first.row")).alias("to_row"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open_folder(folder)
        writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        out, path, size, count = None, "", 0, 0
        for batch in slices(batches, "payload"):
            for page_id, row, url, body, to_page, to_row in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                if out is None:
                    path, size, count = f"{root}/{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = system.open_output_stream(path)
                    out.write(struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary)
                record = build_record(page_id, row, url, body, None if to_row is None else (to_page, to_row), date)
                out.write(writer.compress(record))
                size, count = size + len(record), count + 1
                if size >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [os.path.basename(path)], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [os.path.basename(path)], "records": [count]})

    system, root = _open_folder(folder)
    system.create_dir(root, recursive=True)
    manifest = scratch_path(spark, "archives")
    rows.mapInArrow(write, "archive string, records long").write.parquet(manifest)
    return spark.read.parquet(manifest)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """What the records of ``archives(archive)`` in ``folder`` say of each page.

    Every body is checked against its digest.
    """

    def page(name: str | None) -> int | None:
        number = name.split(":")[2] if name else ""
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open_folder(folder)
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                found = []
                with system.open_input_stream(f"{root}/{archive}") as source:
                    for record in read_archive(source):
                        fields, block = parse_record(record)
                        http, _, payload = block.partition(_CRLF + _CRLF)
                        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                        if fields["WARC-Type"] == "response" and hashlib.sha1(payload).digest() != digest:
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {archive}")
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        found.append((page(fields["WARC-Record-ID"]), size, digest.hex(), fields["WARC-Type"], page(fields.get("WARC-Refers-To")), archive))
                names = [f.split()[0] for f in FOUND.split(", ")]
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    parts = max(1, int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return archives.select("archive").repartition(parts, "archive").mapInArrow(read, FOUND)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and returns what the archives hold of each."""
    folder = scratch_path(spark, "warc")
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet"))
    return read_archives(write_archives(pages, folder), folder)
