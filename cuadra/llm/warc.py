"""Web archives (WARC) with a Zstandard dictionary.

An archive begins with a skippable frame that holds a dictionary built from
its own first records; every record follows as a frame of its own, compressed
with that dictionary, so a reader can start at any record. Pages of equal
content are stored once: later copies become revisit records.

Every task writes archives into a shared folder and reports them; only
archives in the report of a finished job count, so files of lost or repeated
tasks are never read. Folders are reached through pyarrow's file systems.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra._ship import ship_by_value

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame that holds a dictionary
DICTIONARY_BYTES = 100_000
SAMPLE_BYTES = 8_000_000  # records from which an archive's dictionary is built
ARCHIVE_BYTES = 64_000_000  # an archive is closed once it is this large
READ_BYTES = 1_000_000
LEAST_SHARED = 1000  # bytes; equal payloads below this size are stored each time


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page: dict) -> bytes:
    """One record: a response with its payload, or a revisit that refers to one."""
    payload = (page["html"] or "").encode()
    revisit = page["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + payload
    header = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": record_uri(page["page_id"]),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join(c for c in page["url"] or "" if c.isprintable()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["payload_digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        header |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": record_uri(page["refers_to"])}
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in header.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on records; with too few to train on, the records' own first bytes."""
    samples = [r[:READ_BYTES] for r in records]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 4), samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class Archive:
    """An archive being written; its first records wait until the dictionary can be built."""

    def __init__(self, folder: str):
        self.name = f"{uuid.uuid4()}.warc.zst"
        self.system, path = fs.FileSystem.from_uri(folder)
        self.out = self.system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.waiting: list[bytes] = []
        self.waiting_bytes = self.written = self.records = 0
        self.compressor: zstandard.ZstdCompressor | None = None

    def add(self, data: bytes) -> None:
        self.records += 1
        if self.compressor:
            self.put(self.compressor.compress(data))
            return
        self.waiting.append(data)
        self.waiting_bytes += len(data)
        if self.waiting_bytes >= SAMPLE_BYTES:
            self.start()

    def put(self, data: bytes) -> None:
        self.out.write(data)
        self.written += len(data)

    def start(self) -> None:
        dictionary = build_dictionary(self.waiting)
        content = dictionary.as_bytes()
        self.put(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        self.compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=True)
        for data in self.waiting:
            self.put(self.compressor.compress(data))
        self.waiting = []

    def close(self) -> dict:
        if not self.compressor:
            self.start()
        self.out.close()
        return {"file": self.name, "records": self.records, "bytes": self.written}


def record_types(pages: DataFrame) -> DataFrame:
    """Adds payload_bytes, payload_digest, record_type and refers_to.

    Of rows with equal payloads of at least LEAST_SHARED bytes, that with the
    largest page_id is the response and the others revisit it; a null payload
    is empty. Rows that repeat the largest page_id are responses too.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumns({"payload_bytes": F.octet_length("html").cast("bigint"), "payload_digest": F.sha1("html"), "key": F.when(F.octet_length("html") >= LEAST_SHARED, F.sha2("html", 256))})
    shared = pages.where("key is not null").groupBy("key").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = pages.join(shared, "key", "left")
    revisits = F.col("last").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("last"))
    return pages.select("page_id", "url", F.when(~revisits, F.col("html")).alias("html"), "payload_bytes", "payload_digest", F.when(revisits, "revisit").otherwise("response").alias("record_type"), F.when(revisits, F.col("last")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes every page (page_id, url, html) into archives below ``folder``.

    Returns the finished archives: file, records, bytes. They are also listed
    in the table ``<folder>/finished``, which ``read_archives`` goes by.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                archive = archive or Archive(f"{folder}/archives")
                archive.add(record(batch.slice(i, 1).to_pylist()[0]))
                if archive.written >= ARCHIVE_BYTES:
                    done.append(archive.close())
                    archive = None
        if archive:
            done.append(archive.close())
        yield pa.RecordBatch.from_pylist(done, pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(f"{path}/archives", recursive=True)
    record_types(pages).mapInArrow(written, "file string, records bigint, bytes bigint").write.parquet(f"{folder}/finished")
    return pages.sparkSession.read.parquet(f"{folder}/finished")


def parse(data: bytes) -> dict:
    """Fields of one record; the payload is checked against its digest."""
    head, block = data.split(b"\r\n\r\n", 1)
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[: int(header["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(next(line[16:] for line in http.decode().split("\r\n") if line.startswith("Content-Length: ")))
    digest = base64.b32decode(header["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = header["WARC-Type"] == "revisit"
    if not revisit and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged record {header['WARC-Record-ID']}")
    number = lambda uri: int(uri[10:-1]) if uri and uri[10:-1] else None
    return {
        "page_id": number(header["WARC-Record-ID"]), "url": header["WARC-Target-URI"], "payload": None if revisit else payload,
        "payload_bytes": size, "payload_digest": digest, "record_type": header["WARC-Type"], "refers_to": number(header.get("WARC-Refers-To")),
    }


def read_records(source: io.RawIOBase) -> Iterator[dict]:
    """Records of one archive, one frame in memory at a time."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
    frame, parts = decompressor.decompressobj(), []
    data = source.read(READ_BYTES)
    while data:
        parts.append(frame.decompress(data))
        if frame.eof:
            yield parse(b"".join(parts))
            data, parts = frame.unused_data, []
            frame = decompressor.decompressobj()
            data = data or source.read(READ_BYTES)
        else:
            data = source.read(READ_BYTES)
    if parts:
        raise ValueError("the archive ends within a record")


RECORDS = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the finished archives below ``folder``; a revisit has no payload of its own.

    Archives are spread over tasks by their size.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, at = fs.FileSystem.from_uri(path)
                with system.open_input_stream(at, compression=None) as source:
                    rows, size = [], 0
                    for row in read_records(source):
                        rows.append(row)
                        size += row["payload_bytes"]
                        if size > 4 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    finished = spark.read.parquet(f"{folder}/finished").select("file")
    files = spark.read.format("binaryFile").load(f"{folder}/archives").select("path", F.element_at(F.split("path", "/"), -1).alias("file"))
    return files.join(finished, "file", "left_semi").select("path").mapInArrow(records, RECORDS)


ship_by_value(__name__)
