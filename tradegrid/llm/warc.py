"""Web archives (WARC 1.1): writing them, and reading them in byte ranges.

An archive is a row of gzip members, one for each record, so reading can start
at any member. The reader deals out byte ranges of the files. Each task looks
for gzip magic from the start of its range and takes a place for a record only
if it inflates to a WARC header. It then owns every record that starts inside
its range, also when that record ends beyond it.

A payload may be an archive itself, and what doesn't compress lies in a gzip
member as it is. Such copies come in blocks of 64 KB at most, so records found
inside one soon break off, while real ones follow each other up to the end of
the file. A task looks that far before it believes its first record.

Archives lie in any file system that Arrow opens by URI (local or mounted
folders, HDFS, object stores), and all executors must reach it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradegrid.llm.tables import saved

FILE_BYTES = 1 << 30
RANGE_BYTES = 32 << 20
READ_BYTES = 1 << 20
MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
# Longest run of bytes that a gzip member can hold uncompressed and unbroken.
STORED_BYTES = 65535
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit of ``refers_to`` without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date)]
    if uri is not None:
        # Characters that would end the line, and others outside ASCII, are percent-encoded.
        fields.append(("WARC-Target-URI", quote(uri, safe="!#$%&'()*+,/:;=?@[]~")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write rows of ``record_id, uri, payload, refers_to`` as archives below ``folder``.

    ``record_id`` and ``refers_to`` are URIs without white space; a row with a
    ``refers_to`` becomes a revisit record. A null payload is an empty one and a
    null ``uri`` leaves the field out. Returns the files written: ``path,
    size``. A task that runs again writes files of new names, and only the files
    of its successful run are returned.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        paths, sizes, out = [], [], None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None or out.tell() >= FILE_BYTES:
                    if out is not None:
                        sizes.append(out.tell())
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    paths.append(f"{folder.rstrip('/')}/{name}")
                out.write(record_bytes(row["record_id"], row["uri"], row["payload"] or b"", row["refers_to"], date))
        if out is not None:
            sizes.append(out.tell())
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(sizes, pa.int64())], ["path", "size"])

    rows = records.select("record_id", "uri", F.col("payload").cast("binary").alias("payload"), "refers_to")
    return saved(rows.mapInArrow(write, "path string, size long"), "archive-files")


def archives_in(spark: SparkSession, folder: str) -> DataFrame:
    """``path, size`` of all ``.warc.gz`` files below a folder."""
    store, root = fs.FileSystem.from_uri(folder)
    found = [x for x in store.get_file_info(fs.FileSelector(root, recursive=True)) if x.is_file and x.path.endswith(".warc.gz")]
    return spark.createDataFrame([(folder.rstrip("/") + x.path[len(root.rstrip("/")) :], x.size) for x in found], "path string, size long")


class _Window:
    """Bytes of a file from some place on, read as needed."""

    def __init__(self, file, start: int, size: int):
        self.file, self.start, self.size, self.data = file, start, size, b""

    def at(self, place: int, more: bool = False) -> bytes:
        """What is loaded from ``place`` on; with ``more``, with another piece of the file."""
        self.data, self.start = self.data[place - self.start :] if place >= self.start else b"", place
        end = self.start + len(self.data)
        if (more or not self.data) and end < self.size:
            self.file.seek(end)
            self.data += self.file.read(READ_BYTES)
        return self.data


def _starts_record(window: _Window, place: int) -> bool:
    """Whether a gzip member with a WARC header starts here."""
    data = window.at(place)
    if len(data) < 512:
        data = window.at(place, more=True)
    try:
        return data.startswith(MAGIC) and zlib.decompressobj(31).decompress(data[:4096], len(VERSION)) == VERSION
    except zlib.error:
        return False


def _member(window: _Window, place: int) -> tuple[bytes, int]:
    """The inflated member at ``place`` and where it ends."""
    inflate, parts, start, data = zlib.decompressobj(31), [], place, window.at(place)
    while data:
        try:
            parts.append(inflate.decompress(data))
        except zlib.error as error:
            raise ValueError(f"damaged record at byte {start}") from error
        place += len(data) - len(inflate.unused_data)
        if inflate.eof:
            return b"".join(parts), place
        data = window.at(place)
    raise ValueError(f"the archive ends inside the record at byte {start}")


def _breaks_off(window: _Window, place: int) -> int | None:
    """None if real records begin at ``place``, else where to look for others."""
    first = place
    while place < window.size and place - first <= STORED_BYTES:
        if not _starts_record(window, place):
            return place
        try:
            place = _member(window, place)[1]
        except ValueError:
            return place + 1
    return None


def _first_record(window: _Window, start: int, end: int) -> int:
    """Where the first real record from ``start`` on begins, or some place from ``end`` on."""
    place = start
    while place < end:
        if _starts_record(window, place):
            # Nothing lies around a record in the first range.
            after = None if start == 0 else _breaks_off(window, place)
            if after is None:
                return place
            place = after
            continue
        found = window.at(place).find(MAGIC, 1)
        if found >= 0:
            place += found
        elif place + len(window.data) >= window.size:
            return window.size
        else:
            # The magic may begin in the last two bytes.
            place += max(1, len(window.data) - 2)
            window.at(place, more=True)
    return place


def records_in_range(file, start: int, end: int, size: int) -> Iterator[bytes]:
    """Inflated records whose gzip members start from ``start`` to before ``end``.

    Damage in the first 64 KB of a range can look like the end of an archive inside
    a payload. So the records after the last own one are checked as far as that.
    """
    window = _Window(file, start, size)
    place = _first_record(window, start, end)
    if place >= end:
        return
    checked = size
    while place < checked:
        if not _starts_record(window, place):
            raise ValueError(f"no record at byte {place}, where the one before it ends")
        own = place < end
        record, place = _member(window, place)
        if own:
            yield record
            checked = size if place < end else min(size, place + STORED_BYTES + 1)


def parse_record(record: bytes) -> dict:
    """The fields of ``RECORD`` from one inflated record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[: int(fields["content-length"])]
    kind, payload, length = fields["warc-type"], block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = next((int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), len(payload))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind != "revisit":
        length, sha = len(payload), hashlib.sha1(payload).digest()
        if digest and base64.b32decode(digest) != sha:
            raise ValueError(f"damaged payload in record {fields.get('warc-record-id')}")
    else:
        sha = base64.b32decode(digest)
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": sha.hex(),
        "payload_bytes": length,
        "payload": None if kind == "revisit" else payload,
    }


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES, with_payload: bool = True) -> DataFrame:
    """All records of the archives listed in ``files`` (``path, size``), with the columns of ``RECORD``.

    The digest is a bare hexadecimal SHA-1. It and the length belong to the full
    payload, for revisits too, whose own payload is null. Without
    ``with_payload`` all payloads are null. A damaged payload or a file cut off
    inside a record is an error. Bytes between records are skipped.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
    ranges = files.select("path", "size", starts.alias("start"))
    spread = ranges.repartition(max(1, ranges.count()), "path", "start")
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(part["path"])
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for record in records_in_range(file, part["start"], min(part["start"] + range_bytes, part["size"]), part["size"]):
                        rows.append(parse_record(record))
                        if not with_payload:
                            rows[-1]["payload"] = None
                        held += len(record) if with_payload else 500
                        if held > READ_BYTES * 8:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spread.mapInArrow(read, RECORD)


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to`` to rows of ``id, uri, payload``: of equal payloads, the one with the largest id is kept whole.

    The others refer to it, also those with a null id. Payloads below
    ``least_bytes`` are all kept, and so are rows that share the largest id or have
    no other id than null. A null payload counts as empty. Every row stays one row.
    """
    digest = F.unhex(F.sha1("payload"))
    digests = saved(pages.where(F.octet_length("payload") >= least_bytes).select("id", digest.alias("digest"), F.octet_length("payload").alias("size")), "payload-digests")
    repeated = saved(digests.groupBy("digest", "size").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    others = digests.join(repeated, ["digest", "size"]).where("refers_to IS NOT NULL AND NOT id <=> refers_to")
    revisits = others.select(F.col("id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), "refers_to").distinct()
    same = F.col("page.id").eqNullSafe(F.col("revisit.revisit_id")) & (F.unhex(F.sha1("page.payload")) == F.col("revisit.revisit_digest"))
    return pages.alias("page").join(revisits.hint("shuffle_hash").alias("revisit"), same, "left").select("page.*", "revisit.refers_to")
