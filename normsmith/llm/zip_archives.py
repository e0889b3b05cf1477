"""Web pages in WARC files that are packed in ZIP archives, and read in place.

An archive holds ``archive/data.warc.gz``, where every record is compressed by itself,
and ``indexes/index.cdxj`` with the place of each record. Both members are stored as
they are, so a reader that knows the ZIP directory can fetch any record with one
range read and unpack nothing else. Archives lie in one folder, which all executors share.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WARC = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
ARCHIVE_BYTES = 1 << 30
ARCHIVE_RECORDS = 100_000  # bounds the index that a writer holds
READ_BYTES = 4 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

WRITTEN = pa.schema([("path", pa.string()), ("records", pa.int64())])
PLACES = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("lengths", pa.list_(pa.int64()))])
RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                    ("refers_to", pa.string()), ("payload_digest", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload", pa.binary())])
RECORD_COLUMNS = ("record_id string, record_type string, url string, refers_to string, "
                  "payload_digest string, payload_bytes long, payload binary")


def _record(row: dict, written_at: str) -> bytes:
    """One WARC record. That of a repeated payload has the page's HTTP header alone."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % row["payload_bytes"])
    revisit = row["refers_to"] is not None
    block = http if revisit else http + row["payload"]
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", f"<{row['record_id']}>"), ("WARC-Date", written_at),
              ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    if row["url"] is not None:  # a line break would end the field
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["url"])))
    if revisit:
        fields += [("WARC-Refers-To", f"<{row['refers_to']}>"), ("WARC-Profile", REVISIT)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def _write(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows = (row for batch in batches for k in range(len(batch)) for row in batch.slice(k, 1).to_pylist())
        row = next(rows, None)
        while row is not None:
            # A repeated task writes files of its own; the list of archives names those that count.
            name = f"{uuid.uuid4().hex}.wacz"
            with (files.open_output_stream(f"{root}/{name}") as out,
                  zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive):
                index, offset = [], 0
                with archive.open(WARC, "w", force_zip64=True) as member:
                    while row is not None and offset < ARCHIVE_BYTES and len(index) < ARCHIVE_RECORDS:
                        data = _record(row, written_at)
                        member.write(data)
                        index.append(f"{row['record_id']} " + json.dumps({"offset": offset, "length": len(data)}))
                        offset += len(data)
                        row = next(rows, None)
                archive.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]}, WRITTEN)

    return write


def write_archives(pages: DataFrame, folder: str, least_shared: int = 1000) -> DataFrame:
    """Writes each row as a record into archives in ``folder``, a path or URI that all
    executors share, and returns their ``path`` and number of ``records``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Of equal
    payloads of ``least_shared`` bytes or more, only that of the largest ``page_id`` is
    written; the others become revisit records that refer to it. A null html is empty, a
    null url is left out. A repeated row is written each time. Rows without id refer to
    a row with the same payload and an id, if there is one. No rows give no archives.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    name = lambda id: F.concat(F.lit("urn:page:"), F.coalesce(id.cast("string"), F.lit("")))
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha1("payload").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"))
    shared = (rows.where((F.col("payload_bytes") >= least_shared)).groupBy("payload_digest")
              .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
              .where("n > 1 AND original IS NOT NULL"))
    listed = f"{folder}/shared"
    shared.write.parquet(listed)
    shared = spark.read.parquet(listed)
    # At most a thousand payloads can each have a thousandth of all rows: these are small enough
    # to broadcast, and their rows need not meet in one task.
    common = pages.count() // 1000
    frequent = shared.where(F.col("n") > common).select("payload_digest", F.col("original").alias("known"))
    rare = shared.where(F.col("n") <= common).select(F.col("payload_digest").alias("key"), "original")
    spread = F.concat_ws(" ", F.lit("alone"), "page_id", "url")
    lookup = (F.col("payload_bytes") >= least_shared) & F.col("known").isNull()
    found = (rows.join(F.broadcast(frequent), "payload_digest", "left")
             .withColumn("key", F.when(lookup, F.col("payload_digest")).otherwise(spread))
             .join(rare, "key", "left")
             .withColumn("original", F.when(F.col("payload_bytes") >= least_shared, F.coalesce("known", "original"))))
    repeated = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    records = found.select(
        name(F.col("page_id")).alias("record_id"), "url", "payload_digest", "payload_bytes",
        F.when(repeated, name(F.col("original"))).alias("refers_to"),
        F.when(~repeated, F.col("payload")).alias("payload"))
    written = f"{folder}/written"
    records.mapInArrow(_write(folder), "path string, records long").write.parquet(written)
    return spark.read.parquet(written)


def _range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    file.seek(offset)
    data = file.read(length)
    if len(data) < length:
        raise ValueError("the archive ends early")
    return data


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member of a ZIP archive, from its central
    directory. Sizes and offsets beyond 4 GB stand in ZIP64 fields."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the last record and the longest comment after it
    tail = _range(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive")
    length, start = struct.unpack_from("<LL", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        (far_end,) = struct.unpack_from("<Q", tail, end - 12)
        far = _range(file, far_end, 56)
        if far[:4] != b"PK\x06\x06":
            raise ValueError("the ZIP64 directory is not where the archive says")
        length, start = struct.unpack_from("<QQ", far, 40)
    directory, at, members = _range(file, start, length), 0, {}
    while at < length:
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("the ZIP directory is damaged")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, comment_size = struct.unpack_from("<LLHHH", directory, at + 20)
        header, = struct.unpack_from("<L", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        field, extra_end = at + 46 + name_size, at + 46 + name_size + extra_size
        while field + 4 <= extra_end:
            kind, width = struct.unpack_from("<HH", directory, field)
            if kind == 1:  # holds, in this order, the values that don't fit above
                far = iter(struct.unpack_from(f"<{width // 8}Q", directory, field + 4))
                plain, packed, header = (next(far) if value == 0xFFFFFFFF else value
                                         for value in (plain, packed, header))
            field += 4 + width
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", _range(file, header + 26, 4))
            members[name] = (header + 30 + own_name + own_extra, packed)
        at = extra_end + comment_size
    return members


def _lines(file: pa.NativeFile, offset: int, length: int) -> Iterator[bytes]:
    """The lines of a range, read piece by piece."""
    rest = b""
    for at in range(0, length, READ_BYTES):
        *lines, rest = (rest + _range(file, offset + at, min(READ_BYTES, length - at))).split(b"\n")
        yield from lines
    if rest:
        yield rest


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring records of every archive as ranges of a few MB."""
    for path in (p for batch in batches for p in batch["path"].to_pylist()):
        files, name = FileSystem.from_uri(path)
        with files.open_input_file(name) as file:
            members = stored_members(file)
            if WARC not in members or INDEX not in members:
                raise ValueError(f"{path} has no stored {WARC} with its {INDEX}")
            begin, _ = members[WARC]
            offset, lengths = begin, []
            for line in _lines(file, *members[INDEX]):
                place = json.loads(line[line.index(b"{"):])
                if lengths and (sum(lengths) + place["length"] > READ_BYTES or len(lengths) == 1000
                                or begin + place["offset"] != offset + sum(lengths)):
                    yield pa.RecordBatch.from_pydict({"path": [path], "offset": [offset], "lengths": [lengths]}, PLACES)
                    lengths = []
                if not lengths:
                    offset = begin + place["offset"]
                lengths.append(place["length"])
            if lengths:
                yield pa.RecordBatch.from_pydict({"path": [path], "offset": [offset], "lengths": [lengths]}, PLACES)


def _parse(data: bytes, with_payload: bool) -> dict:
    head, block = zlib.decompress(data, wbits=31).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    stated = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    strip = lambda id: id and id.strip("<>")
    return {"record_id": strip(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
            "url": fields.get("WARC-Target-URI"), "refers_to": strip(fields.get("WARC-Refers-To")),
            "payload_digest": digest, "payload_bytes": len(payload) if response else stated,
            "payload": payload if response and with_payload else None}


def _read(with_payload: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place in (row for batch in batches for row in batch.to_pylist()):
            files, name = FileSystem.from_uri(place["path"])
            with files.open_input_file(name) as file:
                data, at, records = _range(file, place["offset"], sum(place["lengths"])), 0, []
            for length in place["lengths"]:
                records.append(_parse(data[at:at + length], with_payload))
                at += length
            yield pa.RecordBatch.from_pylist(records, RECORD)

    return read


def read_archives(spark: SparkSession, archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the archives whose ``path`` is in ``archives``: ``record_id``,
    ``record_type``, ``url``, ``refers_to``, ``payload_digest`` (SHA-1 in hex),
    ``payload_bytes`` and ``payload``.

    Digest and size are those of the full payload, also for revisit records, which have no
    payload themselves. Payloads are checked against their digest; a damaged archive, or
    one without index, raises ``ValueError``. Without ``with_payload`` that column is null.
    """
    places = archives.select("path").repartition("path").mapInArrow(
        _locate, "path string, offset long, lengths array<long>")
    return (places.repartition(spark.sparkContext.defaultParallelism * 4, "path", "offset")
            .mapInArrow(_read(with_payload), RECORD_COLUMNS))
