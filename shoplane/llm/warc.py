"""Web archives compressed with Zstandard: one frame per record and a dictionary in a leading skippable frame.

Tasks write their pages as ``.warc.zst`` files into a shared folder and return
the files' names; only files named in that list are read, so what a lost task
left behind never counts. The reader loads the dictionary, decodes frame by
frame and checks headers, lengths and digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.session import run_dir

#: Magic number of the skippable frame that holds the dictionary, and of a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY = b"\x37\xa4\x30\xec"
DICTIONARY_BYTES = 64 << 10
#: The dictionary is trained on an archive's first records, up to this many bytes.
TRAINING_BYTES = 1 << 20
ARCHIVE_BYTES = 512 << 20
READ_BYTES = 128 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_NO_ID = 1 << 127


class ArchiveError(ValueError):
    """An archive that breaks the format."""


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or a URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def record_id(page_id: int | None) -> str:
    number = _NO_ID if page_id is None else page_id % (1 << 64)
    return f"<urn:uuid:{uuid.UUID(int=number)}>"


def page_of(record: str) -> int | None:
    number = uuid.UUID(record[10:-1]).int
    if number == _NO_ID:
        return None
    return number - (1 << 64) if number >= 1 << 63 else number


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response, or a revisit of the page ``refers_to`` that has headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    fields = (line.partition(":") for line in block.decode("utf-8").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def parse_record(raw: bytes) -> dict:
    """Read one record and check it; raises :class:`ArchiveError` where it breaks the format."""
    head, gap, rest = raw.partition(b"\r\n\r\n")
    if not gap or not re.match(rb"WARC/1\.[01]\r\n", head):
        raise ArchiveError("a record starts with its version and headers")
    headers = _headers(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(headers)
    if missing:
        raise ArchiveError(f"missing headers: {sorted(missing)}")
    size = int(headers["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ArchiveError(f"a block of {size} bytes and two line ends expected, {len(rest)} bytes found")
    http, gap, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(_headers(http).get("content-length", len(payload)))
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = headers["warc-type"] == "revisit"
    if revisit and payload:
        raise ArchiveError("a revisit has no payload of its own")
    if not revisit and (len(payload) != length or digest != payload_digest(payload)):
        raise ArchiveError("the payload differs from its length or digest")
    return {
        "page_id": page_of(headers["warc-record-id"]), "url": headers.get("warc-target-uri"),
        "payload_bytes": length, "payload_digest": digest, "record_type": headers["warc-type"],
        "refers_to": page_of(headers["warc-refers-to"]) if revisit else None,
        "html": None if revisit else payload.decode("utf-8"),
    }


class ArchiveWriter:
    """Writes records as frames; the first records are held back to train the dictionary."""

    def __init__(self, out):
        self.out, self.held, self.size, self.frames = out, [], 0, None

    def add(self, record: bytes) -> None:
        if self.frames is None:
            self.held.append(record)
            self.size += len(record)
            if self.size >= TRAINING_BYTES:
                self._start()
            return
        self._frame(record)

    def _frame(self, record: bytes) -> None:
        frame = self.frames.compress(record)
        self.out.write(frame)
        self.size += len(frame)

    def _start(self) -> None:
        self.size = 0
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, [r[: 16 << 10] for r in self.held])
            raw = trained.as_bytes()
            self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
        except zstandard.ZstdError:  # too few or too uniform records: an archive needs no dictionary
            trained = None
        self.frames = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
        for record in self.held:
            self._frame(record)
        self.held = []

    def close(self) -> None:
        if self.frames is None:
            self._start()
        self.out.close()


def read_records(source) -> Iterator[bytes]:
    """The records of an archive, a frame each, from a binary file."""
    chunk = source.read(8)
    known = None
    if len(chunk) == 8 and struct.unpack("<I", chunk[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", chunk[4:])[0]
        raw = source.read(size)
        if len(raw) != size:
            raise ArchiveError("the dictionary is cut short")
        if not raw.startswith(DICTIONARY):  # the dictionary itself may be compressed
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        known, chunk = zstandard.ZstdCompressionDict(raw), b""
    frames = zstandard.ZstdDecompressor(dict_data=known)
    while chunk := chunk or source.read(READ_BYTES):
        frame, parts = frames.decompressobj(), []
        while not frame.eof:
            if not chunk:
                raise ArchiveError("the last frame is cut short")
            parts.append(frame.decompress(chunk))
            chunk = frame.unused_data if frame.eof else source.read(READ_BYTES)
        yield b"".join(parts)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html`` (null: empty) and ``refers_to``: the smallest id with an equal payload.

    Payloads below ``least_bytes`` are never revisits. Rows without an id are
    responses, as are rows repeated under the smallest id.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("payload", F.unhex(F.sha2("html", 256)))
    marks = rows.where(F.octet_length("html") >= least_bytes).select("page_id", "payload")
    first = marks.groupBy("payload").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = marks.join(first, "payload").where("page_id <> refers_to").select("page_id", "payload", "refers_to").distinct()
    return rows.join(again, ["page_id", "payload"], "left").drop("payload")


def write_archives(pages: DataFrame, folder: str, *, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write one record per page into archives under ``folder`` and return their names (``path``) and ``records``.

    ``folder`` is one that all executors reach. An empty table writes no archive.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(f"{folder}/archives")
        system.create_dir(base, recursive=True)
        writer, name, count = None, "", 0

        def finish() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count], pa.int64())], names=["path", "records"])

        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                if writer is None:
                    name, count = f"{uuid.uuid4().hex}.warc.zst", 0
                    writer = ArchiveWriter(system.open_output_stream(f"{base}/{name}", compression=None))
                writer.add(make_record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date))
                count += 1
                if writer.size >= ARCHIVE_BYTES:
                    yield finish()
                    writer = None
        if writer is not None:
            yield finish()

    with_revisits(pages, least_bytes).mapInArrow(work, "path string, records long").write.parquet(f"{folder}/list")
    return pages.sparkSession.read.parquet(f"{folder}/list")


def read_archives(archives: DataFrame, folder: str, *, with_html: bool = True) -> DataFrame:
    """The records of the archives named in ``archives``, checked: page, url, payload length and digest, type, text."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"] + ["html"] * with_html
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()] + [pa.string()] * with_html

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[dict]) -> pa.RecordBatch:
            columns = [pa.array([r[n] for r in rows], t) for n, t in zip(names, types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names=names)

        system, base = open_folder(f"{folder}/archives")
        for name in (x.as_py() for b in batches for x in b.column(0)):
            rows, size = [], 0
            with system.open_input_stream(f"{base}/{name}", compression=None) as source:
                for raw in read_records(source):
                    rows.append(parse_record(raw))
                    size += len(raw) if with_html else 1024
                    if size >= 8 << 20:
                        yield batch(rows)
                        rows, size = [], 0
            if rows:
                yield batch(rows)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    spread = archives.select("path").repartition(max(1, archives.count()))  # about one archive for each task
    return spread.mapInArrow(work, schema + ", html string" * with_html)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages into archives in the shared folder and read the records' facts back."""
    folder = run_dir(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder), folder, with_html=False)
