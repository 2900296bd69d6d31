"""WARC archives in seekable Zstandard bundles.

A bundle holds WARC records in independent Zstandard frames and ends with a seek
table, itself a skippable frame, so any Zstandard tool reads the whole bundle and
a reader that knows the table decompresses one frame alone.  An index maps each
record to its frame and its offset in the decompressed frame.

Tasks write bundles under random names to a folder that all executors reach, and
return the index rows.  Only rows of tasks that succeeded reach the index, so
files of failed attempts are never read.
"""

from __future__ import annotations

import base64
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame

#: Decompressed bytes after which a frame ends, and compressed bytes after which a bundle ends.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 256 << 20
#: Magic numbers of a skippable frame and of a seek table's end.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
INDEX = "id long, bundle string, frame_offset long, frame_bytes long, record_offset long, record_bytes long"
RECORDS = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def _record(row: dict, date: str) -> bytes:
    revisit = row["refers_to"] is not None
    block = b"" if revisit else HTTP + row["payload"]
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if row['id'] is None else row['id']}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        f"WARC-Payload-Length: {row['payload_bytes']}",
    ]
    if row["url"] is not None:
        head.append(f"WARC-Target-URI: {quote(row['url'], safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{row['refers_to']}>"]
    else:
        head.append("Content-Type: application/http; msgtype=response")
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_bundles(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write records to bundles in ``folder`` and return their index; store the index, since reading it again writes again.

    ``records`` has id (long), url, payload (string, null for an empty one),
    digest (hexadecimal SHA-1 of the payload), payload_bytes and refers_to.  A
    row with refers_to becomes a revisit without payload, any other a response.
    A null id or url is left out of the record.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        system.create_dir(path, recursive=True)
        bundle = None
        for batch in batches:
            for row in batch.to_pylist():
                row["payload"] = (row["payload"] or "").encode("utf-8", "surrogatepass")
                bundle = bundle or _Bundle(system, path, folder)
                yield from bundle.add(row["id"], _record(row, date))
                if bundle.size >= BUNDLE_BYTES:
                    yield from bundle.close()
                    bundle = None
        if bundle:
            yield from bundle.close()

    return records.select("id", "url", "payload", "digest", "payload_bytes", "refers_to").mapInArrow(write, INDEX)


class _Bundle:
    """One file being written; ``add`` and ``close`` return index rows once their frame is written."""

    def __init__(self, system: fs.FileSystem, path: str, folder: str) -> None:
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.uri, self.out = f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.size, self.frames = 0, []
        self.parts, self.rows, self.filled = [], [], 0

    def add(self, id: int | None, record: bytes) -> list[pa.RecordBatch]:
        self.rows.append((id, self.filled, len(record)))
        self.parts.append(record)
        self.filled += len(record)
        return self._end_frame() if self.filled >= FRAME_BYTES else []

    def _end_frame(self) -> list[pa.RecordBatch]:
        packed = self.packer.compress(b"".join(self.parts))
        self.out.write(packed)
        ids, offsets, sizes = zip(*self.rows)
        n = len(ids)
        columns = [pa.array(ids, pa.int64()), pa.array([self.uri] * n), *(pa.array(x, pa.int64()) for x in ([self.size] * n, [len(packed)] * n, offsets, sizes))]
        self.frames.append((len(packed), self.filled))
        self.size += len(packed)
        self.parts, self.rows, self.filled = [], [], 0
        return [pa.RecordBatch.from_arrays(columns, ["id", "bundle", "frame_offset", "frame_bytes", "record_offset", "record_bytes"])]

    def close(self) -> list[pa.RecordBatch]:
        last = self._end_frame() if self.rows else []
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        return last


def bundle_frames(bundles: DataFrame) -> DataFrame:
    """(bundle, frame_offset, frame_bytes) of every frame, from the seek tables of the bundles in the first column."""

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                system, path = _open(uri)
                with system.open_input_file(path) as file:
                    end = file.size()
                    count, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
                    if magic != SEEKABLE:
                        raise ValueError(f"{uri} has no seek table")
                    sizes = [x for x, _ in struct.iter_unpack("<II", file.read_at(8 * count, end - 9 - 8 * count))]
                offsets = [sum(sizes[:i]) for i in range(count)]
                yield pa.RecordBatch.from_arrays([pa.array([uri] * count, pa.string()), pa.array(offsets, pa.int64()), pa.array(sizes, pa.int64())], ["bundle", "frame_offset", "frame_bytes"])

    return bundles.mapInArrow(frames, "bundle string, frame_offset long, frame_bytes long")


def read_frames(frames: DataFrame) -> DataFrame:
    """The records of the given frames, each task reading only the bytes of its own."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                data = read_frame(row["bundle"], row["frame_offset"], row["frame_bytes"])
                yield pa.RecordBatch.from_pylist(list(parse_records(data)), schema)

    return frames.select("bundle", "frame_offset", "frame_bytes").mapInArrow(read, RECORDS)


def read_frame(bundle: str, offset: int, size: int) -> bytes:
    """One decompressed frame; an index row's record_offset and record_bytes cut its record out."""
    system, path = _open(bundle)
    with system.open_input_file(path) as file:
        return zstandard.ZstdDecompressor().decompress(file.read_at(size, offset))


def parse_records(data: bytes) -> Iterator[dict]:
    """The WARC records that stand one after another in ``data``."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        start, length = end + 4, int(head["Content-Length"])
        refers = head.get("WARC-Refers-To")
        yield {
            "id": _page(head["WARC-Record-ID"]),
            "url": head.get("WARC-Target-URI"),
            "record_type": head["WARC-Type"],
            "refers_to": refers and _page(refers),
            "payload_bytes": int(head["WARC-Payload-Length"]),
            "payload_digest": base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
            "payload": None if refers else data[start + len(HTTP) : start + length],
        }
        at = start + length + 4


def _page(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None
