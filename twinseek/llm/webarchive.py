"""Write web pages as Zstandard-compressed WARC archives and read them back.

An archive starts with a skippable frame that holds the compression dictionary;
each record is a frame of its own. Pages with equal payloads are stored once: the
page with the largest id is the response and the others are revisits of it.
Executors write and read the archives in the shared folder themselves; only the
list of finished archives, a table, connects the two steps. Files of lost task
attempts are never listed.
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
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinseek.session import fresh_dir

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 16 << 10
SAMPLE_RECORDS, SAMPLE_BYTES = 200, 2 << 20
ARCHIVE_BYTES = 64 << 20
_READ_BYTES = 64 << 10

ARCHIVES = "path string, records bigint"
RECORDS = ("page_id string, url string, record_type string, payload_bytes bigint, payload_digest string, "
           "refers_to string, payload binary, problem string")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1 digest."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC/1.1 record; a revisit (``refers_to`` given) leaves the payload out, and a null id is empty."""
    kind = "response" if refers_to is None else "revisit"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    headers = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date),
               ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"), ("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", str(len(block)))]
    if url:
        headers.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return "".join(["WARC/1.1\r\n", *[f"{k}: {v}\r\n" for k, v in headers], "\r\n"]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The record's fields; ``problem`` says what is wrong with it, or is None."""
    out = dict.fromkeys(("page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"))

    def broken(why: str) -> dict:
        return out | {"problem": why}

    head, gap, rest = record.partition(b"\r\n\r\n")
    version, _, lines = head.decode("utf-8", "replace").partition("\r\n")
    if not gap or version not in ("WARC/1.0", "WARC/1.1"):
        return broken("no WARC header")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines.split("\r\n"))}

    def page(name: str) -> str | None:
        found = re.fullmatch(r"<urn:page:(.*)>", headers.get(name, ""))
        return found[1] if found else None

    out |= {"page_id": page("warc-record-id"), "url": headers.get("warc-target-uri"), "record_type": headers.get("warc-type"),
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:"), "refers_to": page("warc-refers-to")}
    length = headers.get("content-length", "")
    if out["record_type"] not in ("response", "revisit") or out["page_id"] is None or not length.isdigit():
        return broken("missing or bad header")
    if len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return broken("content length differs")
    http, gap, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)
    if not gap or not stated:
        return broken("bad HTTP header")
    out["payload_bytes"] = int(stated[1])
    if out["record_type"] == "response":
        out["payload"] = payload
        if len(payload) != out["payload_bytes"]:
            return broken("payload length differs")
        if payload_digest(payload) != out["payload_digest"]:
            return broken("payload digest differs")
    elif out["refers_to"] is None:
        return broken("revisit without target")
    return out | {"page_id": out["page_id"] or None, "problem": None}


def open_shared(path: str):
    """``(file system, path)`` for a URI or a plain path, on any executor."""
    from pyarrow import fs
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri("file://" + path[5:] if re.match("file:/[^/]", path) else path)
    return fs.LocalFileSystem(), path


def write_archive(path: str, records: list[bytes]) -> None:
    """Dictionary frame first, then one frame per record."""
    store, name = open_shared(path)
    samples = [record[:SAMPLE_BYTES // SAMPLE_RECORDS] for record in records[:SAMPLE_RECORDS]]
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few or too uniform records
        trained = None
    with store.open_output_stream(name) as out:
        if trained:
            content = trained.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
        pack = zstandard.ZstdCompressor(level=3, dict_data=trained).compress
        for record in records:
            out.write(pack(record))


def read_archive(path: str) -> Iterator[bytes]:
    """The records of an archive, one frame at a time."""
    store, name = open_shared(path)
    with store.open_input_stream(name) as source:
        data = source.read(8)
        trained = None
        if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
            content = source.read(struct.unpack("<I", data[4:])[0])
            if content[:4] == struct.pack("<I", zstandard.MAGIC_NUMBER):
                content = zstandard.ZstdDecompressor().decompress(content)
            trained = zstandard.ZstdCompressionDict(content)
            data = b""
        reader = zstandard.ZstdDecompressor(dict_data=trained)
        while data := data or source.read(_READ_BYTES):
            frame, pieces = reader.decompressobj(), []
            while not frame.eof:
                if not data and not (data := source.read(_READ_BYTES)):
                    raise EOFError(f"{path} ends within a record")
                pieces.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else b""
            yield b"".join(pieces)


def mark_revisits(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """``(page_id, url, html, refers_to)``: equal payloads refer to their largest page id.

    A null payload is empty. Only payloads that occur more than once are joined back.
    """
    payload = F.coalesce(F.col(f"`{html}`").cast("string"), F.lit(""))
    marked = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col("url").cast("string").alias("url"),
                          payload.alias("html"), F.sha1(payload.cast("binary")).alias("payload_key"))
    repeated = (marked.groupBy("payload_key").agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
                .where("copies > 1").drop("copies"))
    return marked.join(repeated, "payload_key", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("response_id"), F.col("response_id")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", page_id: str = "page_id",
                   html: str = "html") -> DataFrame:
    """Write every page as a record below ``folder``, which all executors must reach.

    Returns ``(path, records)`` of the finished archives, saved as a table so that
    nothing is written twice. An archive closes at about ARCHIVE_BYTES of records.
    Rows with a null id are read back with one; repeated rows are written each.
    """
    def write(batches):
        records, size = [], 0

        def close():
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            write_archive(path, records)
            return pa.RecordBatch.from_pydict({"path": [path], "records": [len(records)]})

        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                record = build_record(row[0], row[1], row[2].encode(), row[3], date)
                records.append(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    yield close()
                    records, size = [], 0
        if records:
            yield close()

    spark = pages.sparkSession
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(fs)
    listed = f"{folder}-list"
    mark_revisits(pages, page_id, html).mapInArrow(write, ARCHIVES).write.parquet(listed)
    return spark.read.parquet(listed)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the listed archives, each checked; see ``problem``.

    A revisit has the length and digest of the payload it refers to, and no payload.
    """
    names = [part.split()[0] for part in RECORDS.split(", ")]

    def rows(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                found, size = [], 0
                for record in read_archive(path):
                    parsed = parse_record(record)
                    if not with_payload:
                        parsed["payload"] = None
                    found.append(parsed)
                    size += len(record)
                    if size > 8 << 20:
                        yield as_batch(found)
                        found, size = [], 0
                yield as_batch(found)

    def as_batch(found):
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_pydict({n: pa.array([r[n] for r in found], types.get(n, pa.string())) for n in names})

    spread = archives.select("path").repartition(max(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1), "path")
    return spread.mapInArrow(rows, RECORDS)


def archive_folder(spark) -> str:
    """A new folder for archives below the shared folder."""
    return fresh_dir(spark, "archives")
