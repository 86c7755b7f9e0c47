"""Web pages in seekable, compressed archive files.

Records are written in the WARC format. A file is a row of independent Zstandard frames of
many records each, followed by a seek table in a frame that decoders skip. An index maps every
record to its file, frame and place in the unpacked frame, so one record costs one frame
to read. Pages with the same payload are stored once; the others refer to the first.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from .scratch import save

FRAME_BYTES = 1 << 20
FILE_BYTES = 256 << 20
SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1


class BundleWriter:
    """One archive file, written frame by frame."""

    def __init__(self, folder: str):
        import zstandard

        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        self.name = f"pages-{uuid.uuid4().hex}.warc.zst"
        self.out = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.sizes: list[tuple[int, int]] = []
        self.frame = bytearray()
        self.written = 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """File, frame, offset in the frame and length of the record."""
        if len(self.frame) >= FRAME_BYTES:
            self.flush()
        place = self.name, len(self.sizes), len(self.frame), len(record)
        self.frame += record
        return place

    def flush(self) -> None:
        if self.frame:
            packed = self.compressor.compress(bytes(self.frame))
            self.out.write(packed)
            self.sizes.append((len(packed), len(self.frame)))
            self.written += len(packed)
            self.frame = bytearray()

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *x) for x in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Random access to the frames of one archive file."""

    def __init__(self, folder: str, name: str):
        import zstandard

        store, path = fs.FileSystem.from_uri(folder)
        self.file = store.open_input_file(f"{path}/{name}")
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, _ in struct.iter_unpack("<II", table):
            self.frames.append((at, packed))
            at += packed
        self.unpack = zstandard.ZstdDecompressor().decompress

    def frame(self, number: int) -> bytes:
        at, size = self.frames[number]
        return self.unpack(self.file.read_at(size, at))


def _record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


INDEX = pa.schema([("page_id", pa.int64()), ("file", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())])


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    bundle = None
    for batch in batches:
        places = []
        for row in batch.to_pylist():
            if bundle is None:
                bundle = BundleWriter(folder)
            digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
            first = row["first"]
            places.append((row["page_id"], *bundle.add(_record(row["page_id"], row["url"], (row["html"] or "").encode(), digest, None if first == row["page_id"] else first))))
            if bundle.written >= FILE_BYTES:
                bundle.close()
                bundle = None
        if places:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*places), INDEX.types)], schema=INDEX)
    if bundle:
        bundle.close()


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to archive files and return the saved index.

    ``folder`` is a new folder that all executors share, as a URI. A task that runs again writes
    a new file; the index names only the files of the runs that counted. A null html is an
    empty payload. Pages without an id are left out; of rows that repeat an id, each is written.
    """
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("sha1")).where("page_id is not null")
    first = pages.groupBy("sha1").agg(F.min("page_id").alias("first"))
    refers = save(pages.select("page_id", "sha1").join(first, "sha1").distinct(), "payloads")
    return save(pages.join(refers, ["page_id", "sha1"]).mapInArrow(
        lambda x: _write(x, folder), "page_id long, file string, frame int, offset long, length long"), "index")


RECORDS = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("payload_digest", pa.string()),
                     ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def _parse(record: bytes) -> tuple:
    head, block = record.split(b"\r\n\r\n", 1)
    warc = _headers(head)
    http, payload = block[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    number = lambda name: int(warc[name].removeprefix("<urn:page:").removesuffix(">")) if name in warc else None
    revisit = warc["WARC-Type"] == "revisit"
    return (number("WARC-Record-ID"), warc["WARC-Type"], warc["WARC-Target-URI"], warc["WARC-Payload-Digest"].removeprefix("sha1:"),
            int(_headers(http)["Content-Length"]), number("WARC-Refers-To"), None if revisit else payload)


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    name = number = reader = frame = None
    for batch in batches:
        found, held = [], 0
        for row in batch.to_pylist():
            if row["file"] != name:
                name, number, reader = row["file"], None, BundleReader(folder, row["file"])
            if row["frame"] != number:
                number, frame = row["frame"], reader.frame(row["frame"])
            found.append(_parse(frame[row["offset"]:row["offset"] + row["length"]]))
            held += row["length"]
            if held > 32 * FRAME_BYTES:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), RECORDS.types)], schema=RECORDS)
                found, held = [], 0
        if found:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), RECORDS.types)], schema=RECORDS)


def read(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists; each frame is unpacked once."""
    rows = index.repartition("file", "frame").sortWithinPartitions("file", "frame", "offset")
    return rows.mapInArrow(lambda x: _read(x, folder), "page_id long, record_type string, url string, payload_digest string, "
                           "payload_bytes long, refers_to long, payload binary")
