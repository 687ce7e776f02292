"""Legacy ARC archives converted to WARC, and WARC archives read back.

An ARC file names its version in its first record; the version says which fields a
record's header line has, and the last field is the length of what follows.  WARC identifiers,
timestamps, types and digests are derived from those, so converting again gives the same files.
"""

from __future__ import annotations

import gzip
from base64 import b32decode, b32encode
from hashlib import sha1
from io import BufferedReader, BytesIO
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import workspace_dir
from .common import stored

#: Fields of a record's header line by ARC version; only the address may hold spaces.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "file", "length"),
}


#: What ends a WARC record.
_END = b"\r\n\r\n"
#: Bytes of records that a task holds at a time, and that go into one WARC file; a larger record is alone.
BATCH_BYTES = 8 << 20


def _opened(content: bytes) -> BufferedReader:
    """An archive's bytes as a stream, unpacked on the way if it is compressed as a whole or by record."""
    return BufferedReader(gzip.GzipFile(fileobj=BytesIO(content)) if content.startswith(b"\x1f\x8b") else BytesIO(content))


def _by_bytes(items, size, most: int):
    """Lists of consecutive items of at most ``most`` bytes; a larger item is alone."""
    held, total = [], 0
    for item in items:
        if held and total + size(item) > most:
            yield held
            held, total = [], 0
        held.append(item)
        total += size(item)
    if held:
        yield held


def parse_arc(content: bytes):
    """Header fields (as bytes, with the record's ``at`` in the file) and block of each record of an ARC file.

    The record that describes the file is left out.  A header line that doesn't fit
    the file's version, or a block that ends too soon, raises ValueError.
    """
    source, at, fields = _opened(content), 0, None
    while full := source.readline():
        line = full.lstrip(b"\r\n")
        start, at = at + len(full) - len(line), at + len(full)
        if not line:
            continue
        line = line.rstrip(b"\r\n")
        length = line.rpartition(b" ")[2]
        block = source.read(int(length)) if length.isdigit() else b""
        if not length.isdigit() or len(block) < int(length):
            raise ValueError(f"no whole ARC record at byte {start}")
        at += len(block)
        if fields is None:
            fields = ARC_FIELDS.get(block[:1])
            if not line.startswith(b"filedesc:") or fields is None:
                raise ValueError("not an ARC file of version 1 or 2")
            continue
        values = line.rsplit(b" ", len(fields) - 1)
        if len(values) != len(fields):
            raise ValueError(f"ARC header with {len(values)} fields instead of {len(fields)} at byte {start}")
        yield dict(zip(fields, values), at=start), block


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head (with its empty line) and payload; all is payload where there is no head."""
    head, gap, payload = block.partition(b"\r\n\r\n")
    return (head + gap, payload) if gap and head.startswith(b"HTTP/") else (b"", block)


_RECORD = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()),
                     ("content_type", pa.string()), ("http_head", pa.string()), ("payload", pa.binary()),
                     ("payload_sha1", pa.string())])
_RECORD_DDL = ("record_id string, url string, ip string, date string, content_type string, http_head string, "
               "payload binary, payload_sha1 string")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files below ``path``, with WARC identifiers, timestamps and payload digests.

    An identifier is a UUID of the file's name and the record's place in it.
    """
    def record(name, head, block):
        text = {k: v.decode("utf-8", "replace") for k, v in head.items() if k != "at"}
        http, payload = _split_http(block)
        d = text["date"] + "00000101000000"[len(text["date"]):]
        return {"record_id": f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{name}#{head["at"]}')}>",
                "url": text["url"], "ip": text["ip"], "content_type": text["content_type"],
                "date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
                "http_head": http.decode("latin-1"), "payload": payload, "payload_sha1": sha1(payload).hexdigest()}

    def task(batches):
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                rows = (record(name, *found) for found in parse_arc(content.as_py()))
                for part in _by_bytes(rows, lambda r: len(r["payload"]), BATCH_BYTES):
                    yield pa.RecordBatch.from_pylist(part, schema=_RECORD)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content").mapInArrow(task, _RECORD_DDL)


def mark_revisits(records: DataFrame, newest: list, least_bytes: int = 1000) -> DataFrame:
    """Records with ``refers_to``: the identifier of the record that keeps an equal payload, or null.

    Of equal payloads of ``least_bytes`` or more, the record that is largest by the columns
    ``newest`` (then by identifier) keeps it.
    """
    kept = records.where(F.length("payload") >= least_bytes).groupBy(F.col("payload_sha1").alias("sha1")).agg(
        F.count("*").alias("n"), F.max(F.struct(*newest, F.col("record_id").alias("keeper"))).alias("top")) \
        .where("n > 1").select("sha1", F.col("top.keeper").alias("keeper"))
    # Written first, so that its true size decides whether the join has to move the payloads.
    kept = stored(kept, "repeated-payloads")
    return records.join(kept, records.payload_sha1 == kept.sha1, "left").withColumn(
        "refers_to", F.when(F.col("keeper") != F.col("record_id"), F.col("keeper"))).drop("sha1", "keeper")


def warc_record(row: dict) -> bytes:
    """A WARC record without the empty lines that end it; a revisit has the HTTP head but no payload."""
    revisit, http = row["refers_to"] is not None, row["http_head"].encode("latin-1")
    block = http if revisit else http + row["payload"]
    head = {
        "WARC-Type": "revisit" if revisit else "response" if http else "resource",
        "WARC-Record-ID": row["record_id"], "WARC-Date": row["date"], "WARC-Target-URI": row["url"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(row["payload_sha1"])).decode(),
        "WARC-Block-Digest": "sha1:" + b32encode(sha1(block).digest()).decode(),
    }
    if revisit:
        head |= {"WARC-Refers-To": row["refers_to"],
                 "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"}
    head |= {"Content-Type": "application/http; msgtype=response" if http else row["content_type"],
             "Content-Length": str(len(block))}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block


def write_warc(records: DataFrame, path: str) -> None:
    """Write records with ``refers_to`` as compressed WARC files of about BATCH_BYTES before compression.

    Files are short because a task reads a file whole.
    """
    def task(batches):
        made = (warc_record(row) for batch in batches for n in range(batch.num_rows) for row in batch.slice(n, 1).to_pylist())
        for part in _by_bytes(made, len, BATCH_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array([_END.join(part)], pa.binary())], ["records"])

    records.select(*_RECORD.names, "refers_to").mapInArrow(task, "records binary") \
        .select(F.col("records").cast("string")).write.option("lineSep", _END.decode()) \
        .option("maxRecordsPerFile", 1) \
        .option("zlib.compress.level", "BEST_SPEED").text(path, compression="gzip")


def parse_warc(content: bytes):
    """Header fields (lower-case names) and block of each record of a WARC file."""
    source = _opened(content)
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record where one should start")
        head = {}
        while (line := source.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        block = source.read(int(head["content-length"]))
        if len(block) < int(head["content-length"]):
            raise ValueError("a WARC record ends too soon")
        yield head, block
        source.read(len(_END))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files below ``path``.

    Columns: record_id, record_type, url, date, refers_to, payload_sha1 (hexadecimal, as declared), http_head and
    payload, which a revisit lacks (null).
    """
    schema = pa.schema([(c, pa.string()) for c in ("record_id", "record_type", "url", "date", "refers_to",
                                                   "payload_sha1", "http_head")] + [("payload", pa.binary())])

    def record(head, block):
        http, payload = _split_http(block)
        digest = head.get("warc-payload-digest", "").partition(":")[2]
        return {"record_id": head["warc-record-id"], "record_type": head["warc-type"],
                "url": head.get("warc-target-uri"), "date": head.get("warc-date"),
                "refers_to": head.get("warc-refers-to"), "payload_sha1": b32decode(digest).hex() if digest else None,
                "http_head": http.decode("latin-1"), "payload": None if head["warc-type"] == "revisit" else payload}

    def task(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = (record(*found) for found in parse_warc(content.as_py()))
                for part in _by_bytes(rows, lambda r: len(r["payload"] or b""), BATCH_BYTES):
                    yield pa.RecordBatch.from_pylist(part, schema=schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("content")
    return files.mapInArrow(task, "record_id string, record_type string, url string, date string, refers_to string, "
                                  "payload_sha1 string, http_head string, payload binary")


def http_field(name: str):
    """Column with a field of ``http_head``; null where it is absent."""
    found = F.regexp_extract("http_head", rf"(?im)^{name}:[ \t]*(.*?)\r?$", 1)
    return F.when(found != "", found)


def with_kept(records: DataFrame, column, name: str) -> DataFrame:
    """Records with ``name``: what ``column`` is in the record that a revisit refers to; null for other records."""
    kept = records.where("record_type <> 'revisit'").select(F.col("record_id").alias("_kept"), column.alias(name))
    revisits = records.where("refers_to is not null").join(kept, F.col("refers_to") == F.col("_kept"), "left").drop("_kept")
    return records.where("refers_to is null").withColumn(name, F.lit(None).cast(kept.schema[name].dataType)).unionByName(revisits)


def convert_archives(spark: SparkSession, arc_path: str, newest: list | None = None, least_bytes: int = 1000) -> str:
    """Convert all ARC files below a folder to WARC files in the shared folder; returns their folder.

    ``newest``: columns, also of ``http_field``, that decide which of equal payloads is kept (date by default).
    """
    from uuid import uuid4

    path = workspace_dir(spark, "llm", "warc", uuid4().hex)
    write_warc(mark_revisits(stored(read_arc(spark, arc_path), "arc"), newest or [F.col("date")], least_bytes), path)
    return path
