"""Write web pages to Zstandard-compressed WARC archives and read them back.

An archive begins with a skippable frame that holds the compression
dictionary; then each record is one Zstandard frame.  Pages with equal large
payloads are stored once: one record holds the payload, the others are
``revisit`` records that refer to it and keep only the HTTP header.

Tasks write archives of bounded size into a shared folder and report their
names.  Only reported archives are read, so what a lost task left behind does
no harm.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnflow.session import materialize, new_run_id, work_dir

_DICTIONARY_FRAME = 0x184D2A5D
_FRAME = 0xFD2FB528
_ARCHIVE_BYTES = 8_000_000
_SAMPLE_PAGES = 500
_SAMPLE_BYTES = 20_000
_PAGE = "urn:page:"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

READ_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
               "payload_digest string, payload binary")


def encode_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps only the HTTP header of its payload."""
    body = _HTTP.format(len(payload)).encode() + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{_PAGE}{page_id}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url.encode("utf-8", "surrogatepass"), safe="%:/?#[]@!$&'()*+,;=~")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{_PAGE}{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", str(len(body)))]
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields), "", ""]).encode() + body + b"\r\n\r\n"


def _fields(head: bytes, first: bytes) -> dict[str, str]:
    lines = head.split(b"\r\n")
    if not lines[0].startswith(first):
        raise ValueError(f"expected {first.decode()}, found {lines[0][:40]!r}")
    pairs = (line.decode("utf-8").partition(":") for line in lines[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(value: str) -> int:
    return int(value.removeprefix(f"<{_PAGE}").removesuffix(">"))


def decode_record(record: bytes) -> tuple:
    """The fields of ``READ_SCHEMA``; raises ``ValueError`` if headers, lengths or digest are wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head, b"WARC/1.")
    length = int(fields["content-length"])
    if not gap or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} isn't as long as its header says")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_fields(http, b"HTTP/")["content-length"])
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    kind, refers_to = fields["warc-type"], None
    if kind == "revisit":
        refers_to, payload = _page(fields["warc-refers-to"]), None
    elif len(payload) != size or hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"the payload of record {fields.get('warc-record-id')} is damaged")
    return (_page(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, refers_to, size, digest.hex(), payload)


def frames(archive: bytes) -> Iterator[tuple[int, memoryview]]:
    """``(magic number, frame)`` of each frame; a data frame's end follows from its block headers."""
    view, at = memoryview(archive), 0
    while at < len(view):
        magic, = struct.unpack_from("<I", view, at)
        if magic == _FRAME:
            end = at + zstandard.frame_header_size(view[at:at + 18])
            last = False
            while not last:
                header = int.from_bytes(view[end:end + 3], "little")
                last, kind, size = header & 1, header >> 1 & 3, header >> 3
                end += 3 + (1 if kind == 1 else size)
            end += 4 * zstandard.get_frame_parameters(view[at:at + 18]).has_checksum
        elif magic >> 4 == _DICTIONARY_FRAME >> 4:
            end = at + 8 + struct.unpack_from("<I", view, at + 4)[0]
        else:
            raise ValueError(f"no Zstandard frame at byte {at}")
        if end > len(view):
            raise ValueError(f"the frame at byte {at} is cut off")
        yield magic, view[at:end]
        at = end


def read_archive(archive: bytes) -> Iterator[tuple]:
    """Decoded records of one archive."""
    reader = zstandard.ZstdDecompressor()
    for place, (magic, frame) in enumerate(frames(archive)):
        if magic == _FRAME:
            yield decode_record(reader.decompress(frame))
        elif magic == _DICTIONARY_FRAME and not place:
            reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(frame[8:])))


def train_dictionary(samples: list[bytes]) -> bytes:
    """A compression dictionary; empty if there are too few samples to learn from."""
    try:
        return zstandard.train_dictionary(64_000, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _archives(folder: str, dictionary: bytes, date: str):
    def run(batches):
        files, base = FileSystem.from_uri(folder)
        packer = zstandard.ZstdCompressor(
            level=3, write_checksum=True, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        start = struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""
        parts, size, names = [], 0, []

        def close():
            name = f"{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(posixpath.join(base, name), compression=None) as out:
                out.write(b"".join([start, *parts]))
            names.append(name)
            parts.clear()

        for batch in batches:
            for page, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                parts.append(packer.compress(encode_record(page, url, payload, refers_to, date)))
                size += len(parts[-1])
                if size >= _ARCHIVE_BYTES:
                    close()
                    size = 0
        if parts:
            close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["archive"])
    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Write a record per page into ``folder``, which exists or can be made; returns the ``archive`` names.

    ``pages`` has ``page_id`` (unique), ``url`` and ``html``; a null ``html``
    is an empty payload, and a null ``url`` is left out of the record.  Of
    pages with equal payloads of at least ``least_bytes`` the one with the
    largest ``page_id`` keeps it.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         payload.alias("payload"))
    large = pages.where(F.length("payload") >= least_bytes).select("page_id", F.sha1("payload").alias("digest"))
    kept = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(kept, "digest").where("page_id <> refers_to").select("page_id", "refers_to")
    samples = pages.where(F.length("payload") > 0).select(F.substring("payload", 1, _SAMPLE_BYTES)).limit(_SAMPLE_PAGES)
    dictionary = train_dictionary([bytes(r[0]) for r in samples.collect()])
    files, base = FileSystem.from_uri(folder)
    files.create_dir(base, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialize(pages.join(revisits, "page_id", "left").select("page_id", "url", "payload", "refers_to")
                       .mapInArrow(_archives(folder, dictionary, date), "archive string"))


def read_archives(spark: SparkSession, folder: str, archives: DataFrame | None = None) -> DataFrame:
    """Records of all archives in ``folder``, or of those named in ``archives``, as ``READ_SCHEMA``."""
    names = [part.split()[0] for part in READ_SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    if archives is not None:
        found = found.join(archives, F.element_at(F.split("path", "/"), -1) == F.col("archive"), "left_semi")

    def read(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = list(read_archive(content.as_py()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows
                    else [pa.array([], k) for k in kinds], names)
    return found.select("content").mapInArrow(read, READ_SCHEMA)


def archived_pages(spark, folder: str) -> DataFrame:
    """``pages`` written to archives and read back."""
    archives = work_dir(spark, "archives", new_run_id())
    written = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_archives(spark, archives, written).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
