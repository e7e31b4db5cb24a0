"""Web archives in seekable Zstandard bundles.

Records are packed into frames that decompress on their own. A bundle ends with a seek table in a
skippable frame, as in the public seekable Zstandard format, so ordinary Zstandard tools read the
whole file and a reader with the table fetches one frame. The index maps each record to its
bundle, its frame and its offset inside the decompressed frame.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.files import new_name, open_folder, record_batch
from kestrel.session import run_folder, stored

#: Decompressed bytes after which a frame, and compressed bytes after which a bundle, is closed.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class BundleWriter:
    """Adds records to frames of one output stream; ``close`` appends the seek table."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        self.out, self.frame_bytes, self.frames = out, frame_bytes, []
        self.packer, self.buffer, self.written = zstandard.ZstdCompressor(level=3), [], 0
        self.offset = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The frame of the record and its offset there."""
        place = len(self.frames), self.offset
        self.buffer.append(record)
        self.offset += len(record)
        if self.offset >= self.frame_bytes:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.buffer))
        self.out.write(packed)
        self.frames.append((len(packed), self.offset))
        self.written += len(packed)
        self.buffer, self.offset = [], 0

    def close(self) -> None:
        if self.buffer:
            self._end_frame()
        entries = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        self.out.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries
                       + struct.pack("<IBI", len(self.frames), 0, SEEKABLE))


def seek_table(source) -> list[tuple[int, int, int]]:
    """Start, compressed size and decompressed size of every frame of a seekable file."""
    source.seek(0, io.SEEK_END)
    end = source.tell()
    source.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    source.seek(end - 9 - 8 * count)
    frames, start = [], 0
    for packed, size in struct.iter_unpack("<II", source.read(8 * count)):
        frames.append((start, packed, size))
        start += packed
    return frames


def read_frame(source, frame: tuple[int, int, int]) -> bytes:
    start, packed, size = frame
    source.seek(start)
    return zstandard.ZstdDecompressor().decompress(source.read(packed), max_output_size=size)


def warc_record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None,
                captured: str) -> bytes:
    """A response record, or a revisit of page ``first_id`` that leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first_id is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if first_id is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {captured}",
            f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if first_id is not None:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{first_id}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(frame: bytes, offset: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Fields and block of the record at ``offset``, and where the next one starts."""
    end = frame.index(b"\r\n\r\n", offset)
    fields = dict(line.split(": ", 1) for line in frame[offset:end].decode().split("\r\n")[1:])
    size = int(fields["Content-Length"])
    return fields, frame[end + 4:end + 4 + size], end + 8 + size


def with_first_page(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """``pages`` with ``first_id``: the smallest ``page_id`` with the same payload, null for that
    page itself and for payloads under ``min_bytes``."""
    keyed = pages.withColumn("_key", F.unhex(F.sha2("html", 256)))
    firsts = keyed.groupBy("_key").agg(F.min("page_id").alias("first_id"), F.count("*").alias("_n"))
    firsts = stored(firsts.where("_n > 1").drop("_n"), folder, "first_pages")
    again = (F.octet_length("html") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return keyed.join(firsts, "_key", "left").withColumn("first_id", F.when(again, F.col("first_id"))).drop("_key")


def write_bundles(pages: DataFrame, folder: str, captured: str = "2024-01-01T00:00:00Z",
                  min_bytes: int = 0) -> DataFrame:
    """Archive every page and return the index: ``page_id``, ``bundle``, ``frame``, ``offset``.

    Null html is an empty payload. Rows that repeat a ``page_id`` each get a record. Bundles that
    a lost task left behind are in no index and are never read.
    """
    index = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), ("offset", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = open_folder(folder)
        out = writer = name = None
        for batch in batches:
            rows = []
            for page_id, url, html, first_id in zip(*(column.to_pylist() for column in batch.columns)):
                if writer is None:
                    name = new_name("pages", TaskContext.get().partitionId(), "warc.zst")
                    out = files.open_output_stream(f"{at}/{name}", compression=None)
                    writer = BundleWriter(out)
                rows.append((page_id, name, *writer.add(warc_record(page_id, url, html.encode(), first_id, captured))))
                if writer.written >= BUNDLE_BYTES:
                    writer.close()
                    out.close()
                    writer = None
            yield record_batch(rows, index)
        if writer is not None:
            writer.close()
            out.close()

    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    return (with_first_page(rows, folder, min_bytes).select("page_id", "url", "html", "first_id")
            .mapInArrow(write, "page_id long, bundle string, frame int, offset long"))


def payload_facts(fields: dict[str, str], block: bytes) -> tuple[int, str]:
    """Length and SHA-1 of a record's payload: measured for a response, which must agree with its
    headers, and as stated for a revisit, which has no payload."""
    head, _, payload = block.partition(b"\r\n\r\n")
    size = re.search(rb"\r\nContent-Length: (\d+)(?:\r\n|\Z)", head)
    stated = int(size[1]) if size else None, fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        return stated
    found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if found != stated:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}: length and SHA-1 are {found}, its headers say {stated}")
    return found


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """Every record of the indexed frames, read back from the archives frame by frame. A payload
    that differs from its record's headers is an error."""
    out = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64())])

    def number(fields: dict[str, str], name: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
        return int(found[1]) if found else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = open_folder(folder)
        for batch in batches:
            for name, wanted in zip(batch["bundle"].to_pylist(), batch["frames"].to_pylist()):
                with files.open_input_file(f"{at}/{name}") as source:
                    table = seek_table(source)
                    for number_of_frame in wanted:
                        frame, offset, rows = read_frame(source, table[number_of_frame]), 0, []
                        while offset < len(frame):
                            fields, block, offset = parse_record(frame, offset)
                            rows.append((number(fields, "WARC-Record-ID"), *payload_facts(fields, block),
                                         fields["WARC-Type"], number(fields, "WARC-Refers-To")))
                        yield record_batch(rows, out)

    frames = index.select("bundle", "frame").distinct()
    tasks = frames.groupBy("bundle", (F.col("frame") / 16).cast("int").alias("_part")).agg(F.collect_list("frame").alias("frames"))
    # the list of frames is small, so nothing but a fixed number keeps Spark from reading all in one task
    spread = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tasks.select("bundle", "frames").repartition(spread).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def read_payload(folder: str, bundle: str, frame: int, offset: int) -> bytes:
    """The payload of one response record, found through its index entry."""
    files, at = open_folder(folder)
    with files.open_input_file(f"{at}/{bundle}") as source:
        _, block, _ = parse_record(read_frame(source, seek_table(source)[frame]), offset)
    return block.split(b"\r\n\r\n", 1)[1]


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` below the shared folder and describe each record from the archives."""
    folder = run_folder(pages.sparkSession, "page-archive")
    return read_bundles(stored(write_bundles(pages, folder), folder, "index"), folder)
