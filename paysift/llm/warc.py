"""Web archives (WARC 1.1) written in parallel and read from any byte range.

Every record is a gzip member of its own. A page whose payload repeats that of another
page becomes a revisit record, which names the first page instead of holding the payload.

Reading splits large files: a task looks for the gzip signature in its range of bytes,
accepts a place if a WARC header can be unpacked there, and reads all records that start
inside its range, to their ends. (Payloads that are uncompressible WARC files themselves
would look like records to a task that starts within them; pages are text.)

Edge cases: a null payload is an empty one, a null url is left out. Rows with a null id
are left out, as a record needs one. Rows that repeat an id are written as often as they
occur, each with its own payload. An empty table gives no record. When reading, records
other than responses and revisits are passed over, and a missing digest is computed.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import NativeFile
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.files import create_file, file_size, open_file
from paysift.llm.tables import write_once
from paysift.llm.words import text_slices

SPLIT_BYTES = 16 << 20
DATE = "2025-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_OWN_ID = "<urn:page:"
_SIGNATURE = b"\x1f\x8b\x08"
_READ = 256 << 10
_COLUMNS = "record_id string, record_type string, url string, payload_digest string, payload_bytes long, refers_to string, payload binary"


def build_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str = DATE) -> bytes:
    """One response or revisit record as a gzip member."""
    digest = b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"{_OWN_ID}{record_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"{_OWN_ID}{refers_to}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    record = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    return packer.compress(record) + packer.flush()


def _plain_id(value: str | None) -> str | None:
    """An id as pages have it, if this module wrote it, else as it is."""
    return value and (value[len(_OWN_ID) : -1] if value.startswith(_OWN_ID) else value)


def _fields(head: bytes) -> dict[str, str]:
    """The fields of a header by their names in lower case."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.removeprefix(" ") for name, _, value in lines}


def parse_record(record: bytes) -> dict[str, object] | None:
    """A response or a revisit; None for records of other types, which hold no page."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    size = _fields(http).get("content-length", "")
    if kind == "response":
        found = f"sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}"
        if digest and digest.startswith("sha1:") and digest != found:
            raise ValueError(f"damaged payload in {fields.get('warc-record-id')}")
        digest = digest or found
    return {
        "record_id": _plain_id(fields.get("warc-record-id")),
        "record_type": kind,
        "url": fields.get("warc-target-uri"),
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "payload_bytes": len(payload) if kind == "response" else int(size) if size.isdigit() else None,
        "refers_to": _plain_id(fields.get("warc-refers-to")),
        "payload": payload if kind == "response" else None,
    }


def _data(payload: str) -> Column:
    return F.coalesce(F.col(payload), F.lit("")).cast("binary")


def _digest(payload: str) -> Column:
    return F.unhex(F.sha1(_data(payload))).alias("digest")


def find_revisits(pages: DataFrame, id_col: str, payload: str, min_bytes: int) -> DataFrame:
    """``id`` and ``digest`` of each page whose payload a page with a smaller id has, and that page's id."""
    digests = pages.where(F.octet_length(_data(payload)) >= min_bytes).select(F.col(id_col).alias("id"), _digest(payload))
    digests = write_once(digests.where("id IS NOT NULL"), "payload-digests")
    first = digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.max("id").alias("last")).where("refers_to < last")
    first = write_once(first.drop("last"), "repeated-payloads")
    return digests.join(first, "digest").where("id > refers_to").select("id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url: str = "url", payload: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write all pages to WARC files in ``folder``; returns their list (``path``, ``records``).

    Payloads of fewer than ``min_bytes`` are written in full however often they occur.
    """
    revisits = write_once(find_revisits(pages, id_col, payload, min_bytes), "revisits")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url).alias("url"), F.col(payload).alias("payload"), _digest(payload)).where("id IS NOT NULL")
    rows = rows.join(revisits, ["id", "digest"], "left").select(F.col("id").cast("string").alias("id"), "url", "payload", F.col("refers_to").cast("string"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, n = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with create_file(path) as out:
            for batch in text_slices(batches, "payload"):
                for row in batch.to_pylist():
                    out.write(build_record(row["id"], row["url"], (row["payload"] or "").encode(), row["refers_to"]))
                    n += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    return write_once(rows.mapInArrow(write, "path string, records long"), "archive-files")


def _unpacks_to_header(data: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data, 5) == b"WARC/"
    except zlib.error:
        return False


def find_first_record(file: NativeFile, start: int, end: int) -> int | None:
    """The first place from ``start`` to before ``end`` where a record begins."""
    while start < end:
        file.seek(start)
        data = file.read(min(_READ, end - start) + _READ)
        at = data.find(_SIGNATURE)
        while 0 <= at < min(_READ, end - start):
            if _unpacks_to_header(data[at : at + _READ]):
                return start + at
            at = data.find(_SIGNATURE, at + 1)
        start += _READ
    return None


def read_range(uri: str, start: int, end: int) -> Iterator[bytes]:
    """All records of a file that begin from ``start`` to before ``end``."""
    with open_file(uri) as file:
        at = find_first_record(file, start, end)
        if at is None:
            return
        file.seek(at)
        data = b""
        while at < end:
            data = data or file.read(_READ)
            if not data:
                return
            unpacker, parts, used = zlib.decompressobj(31), [], 0
            while not unpacker.eof:
                if not data and not (data := file.read(_READ)):
                    raise EOFError(f"{uri} ends within a record")
                parts.append(unpacker.decompress(data))
                used += len(data) - len(unpacker.unused_data)
                data = unpacker.unused_data
            at += used
            yield b"".join(parts)


def read_archives(spark: SparkSession, paths: list[str], columns: tuple[str, ...] = (), split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All responses and revisits of WARC files, with the given columns or all of them."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"path": batch["path"], "size": pa.array([file_size(p) for p in batch["path"].to_pylist()], pa.int64())})

    tasks = 16 * spark.sparkContext.defaultParallelism  # each takes several ranges
    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, min(len(paths), tasks)))
    low = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long")))
    ranges = write_once(files.mapInArrow(measure, "path string, size long").where("size > 0").select("path", "size", low.alias("low")), "archive-ranges")
    ranges = ranges.select("path", "low", F.least("size", F.col("low") + split_bytes).alias("high"))
    schema = [c.split() for c in _COLUMNS.split(", ") if not columns or c.split()[0] in columns]
    kinds = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind]) for name, kind in schema])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            found, size = [], 0
            for record in read_range(row["path"], row["low"], row["high"]):
                parsed = parse_record(record)
                if parsed is None:
                    continue
                found.append({name: parsed[name] for name in kinds.names})
                size += len(record)
                if size > SPLIT_BYTES:
                    yield pa.RecordBatch.from_pylist(found, kinds)
                    found, size = [], 0
            yield pa.RecordBatch.from_pylist(found, kinds)

    return ranges.repartition(max(1, min(ranges.count(), tasks))).mapInArrow(read, ", ".join(" ".join(c) for c in schema))
