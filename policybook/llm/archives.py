"""Converts legacy ARC web archives to WARC, and reads WARC archives back.

An ARC file starts with a version block that names its header fields; each
record is one header line, the declared number of bytes, and a line break.
``convert_arc`` reads these by the file's own version and writes an equivalent
WARC record for each: an identifier derived from the record, the timestamp in
ISO form, record type, and SHA-1 digests. Records whose payloads are equal
become one response and revisits that refer to it.

Archives are gzip files of one member per record. Every member is followed by
an empty one, which readers skip.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Fields of an ARC header line by the version that the file declares.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"],
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: What decides which of equal payloads is kept, and what is shuffled of each record.
_DECIDING = "rank long, place string, uri string, date string, digest string, size long, id string"
_CONVERTED = "digest string, size long, response binary"
_WARC = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
         "payload_bytes long, refers_to string, http_headers string, payload binary")


def gzip_member(data: bytes) -> bytes:
    """``data`` as one gzip member, the same bytes on every run."""
    packer = zlib.compressobj(4, zlib.DEFLATED, 31, 9)
    return packer.compress(data) + packer.flush()


def write_members(members: DataFrame, path: str) -> None:
    """Writes the one binary column of gzip members to archive files at a new ``path``."""
    empty = gzip_member(b"").decode("latin-1")
    (members.select(F.col(members.columns[0]).cast("string")).write
     .option("encoding", "ISO-8859-1").option("lineSep", empty).text(path))


def _opened(content: pa.BinaryScalar) -> io.BufferedIOBase:
    """An archive's records, whether it is compressed or not."""
    data = io.BytesIO(content.as_buffer())
    packed = data.read(2) == b"\x1f\x8b"
    data.seek(0)
    return io.BufferedReader(gzip.GzipFile(fileobj=data) if packed else data)


def digest(data: bytes) -> str:
    """Base32 SHA-1, as web archives label payloads."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_records(archive: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and block of every record of an ARC file."""
    first = archive.readline()
    if not first:
        return
    about = archive.read(int(first.split()[-1]))
    fields = ARC_FIELDS[about.split(b" ", 1)[0].decode()]
    # Addresses and types can hold spaces; the date between them can't.
    line_of = re.compile(" ".join({"url": "(.*)", "date": r"(\d+)", "type": "(.*)", "length": r"(\d+)"}.get(f, r"(\S*)") for f in fields))
    number = 0
    while line := archive.readline():
        if line.strip():
            parsed = line_of.fullmatch(line.decode("utf-8", "replace").rstrip("\r\n"))
            if not parsed:
                raise ValueError(f"record {number} has no header line of this archive's version")
            header = dict(zip(fields, parsed.groups()))
            block = archive.read(int(header["length"]))
            if len(block) != int(header["length"]):
                raise ValueError(f"record {number} ends before its declared length")
            yield number, header, block
            number += 1


def _http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header and payload of a captured block; no header when it is not HTTP."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, found, payload = block.partition(b"\r\n\r\n")
    return (head + found, payload) if found else (block, b"")


def _header(head: bytes | str, name: str) -> str | None:
    """Value of a header line, or None."""
    for line in (head.decode("utf-8", "replace") if isinstance(head, bytes) else head).split("\r\n")[1:]:
        key, _, value = line.partition(":")
        if key.lower() == name.lower():
            return value.strip()
    return None


def _iso(date: str) -> str:
    """An ARC date, yyyymmddhhmmss, as WARC writes it."""
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def _warc(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v)
    return f"WARC/1.1\r\nWARC-Type: {kind}\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _capture(uri: str, date: str, digested: str, size: int, identifier: str) -> dict[str, str | None]:
    return {"WARC-Record-ID": f"<urn:uuid:{identifier}>", "WARC-Date": date, "WARC-Target-URI": uri,
            "WARC-Payload-Digest": f"sha1:{digested}", "X-Payload-Length": str(size),
            "Content-Type": "application/http; msgtype=response"}


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, rank_header: str | None = None,
                least_bytes: int = 0) -> None:
    """Writes the ARC archives at ``arc_path`` as WARC archives at a new ``warc_path``.

    Of records with equal payloads of ``least_bytes`` or more, one is kept as
    the response: that with the largest integer in the HTTP header
    ``rank_header``, ties and missing numbers by place in the archives. All files are
    read, compressed or not, whatever their names. The
    others become revisits. Empty payloads count as equal to each other. An
    empty folder of archives gives no WARC records.
    """
    files = spark.read.format("binaryFile").load(arc_path).select("path", "content")

    def read(with_records: bool):
        def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                    found, held = [], 0
                    for number, header, block in arc_records(_opened(content)):
                        head, payload = _http(block)
                        value = _header(head, rank_header) if rank_header else None
                        place, date, labelled = f"{path}:{number:012d}", _iso(header["date"]), digest(payload)
                        identifier = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{place} {header['url']} {date} {labelled}"))
                        row = {"rank": int(value) if value else None, "place": place, "uri": header["url"],
                               "date": date, "digest": labelled, "size": len(payload), "id": identifier}
                        if with_records:
                            headers = _capture(header["url"], date, labelled, len(payload), identifier)
                            headers |= {"WARC-IP-Address": header["ip"], "WARC-Block-Digest": f"sha1:{digest(block)}"}
                            row["response"] = gzip_member(_warc("response", headers, block))
                        found.append({name: row[name] for name in schema.names})
                        held += len(block)
                        if held > 4_000_000:
                            yield pa.RecordBatch.from_pylist(found, schema)
                            found, held = [], 0
                    yield pa.RecordBatch.from_pylist(found, schema)

        columns = (_CONVERTED if with_records else _DECIDING).split(", ")
        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in columns])
        return files.mapInArrow(convert, ", ".join(columns))

    # Digests with more than one record, and the record each keeps.
    kept = (read(False).where(F.col("size") >= least_bytes).groupBy("digest")
            .agg(F.max(F.struct("rank", "place", "id", "uri", "date")).alias("kept"), F.count("*").alias("n"))
            .where("n > 1")
            .select("digest", F.col("kept.id").alias("original_id"),
                    F.col("kept.uri").alias("original_uri"), F.col("kept.date").alias("original_date")))
    records = read(True)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([gzip_member(_warc("warcinfo", {
            "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))])], names=["member"])
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if r["original_id"] is None:
                    out.append(r["response"])
                    continue
                head, _, block = gzip.decompress(r["response"]).partition(b"\r\n\r\n")
                uri, date, identifier = (_header(head, f"WARC-{name}") for name in ("Target-URI", "Date", "Record-ID"))
                identifier = identifier[len("<urn:uuid:"):-1]
                if identifier == r["original_id"]:
                    out.append(r["response"])
                    continue
                headers = _capture(uri, date, r["digest"], r["size"], identifier) | {
                    "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:uuid:{r['original_id']}>",
                    "WARC-Refers-To-Target-URI": r["original_uri"], "WARC-Refers-To-Date": r["original_date"]}
                out.append(gzip_member(_warc("revisit", headers, _http(block)[0])))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["member"])

    joined = records.join(kept, (records["digest"] == kept["digest"]) & (records["size"] >= least_bytes), "left").drop(kept["digest"])
    write_members(joined.mapInArrow(finish, "member binary"), warc_path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Response and revisit records of the WARC archives at ``path``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, of a
    revisit too; its ``payload`` is null and ``refers_to`` names the response's
    ``record_id``. A response whose payload differs from its digest is an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in _WARC.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                archive = _opened(content)
                found, held = [], 0
                while line := archive.readline():
                    if not line.strip():
                        continue
                    head = line
                    while (line := archive.readline()).strip():
                        head += line
                    text = head.decode()
                    block = archive.read(int(_header(text, "Content-Length")))
                    kind = _header(text, "WARC-Type")
                    if kind not in ("response", "revisit"):
                        continue
                    http, payload = _http(block)
                    labelled = _header(text, "WARC-Payload-Digest").removeprefix("sha1:")
                    if kind == "response" and digest(payload) != labelled:
                        raise ValueError(f"payload of {_header(text, 'WARC-Record-ID')} differs from its digest")
                    found.append({
                        "record_id": _header(text, "WARC-Record-ID"), "record_type": kind,
                        "target_uri": _header(text, "WARC-Target-URI"), "date": _header(text, "WARC-Date"),
                        "payload_digest": labelled, "refers_to": _header(text, "WARC-Refers-To"),
                        "payload_bytes": len(payload) if kind == "response" else int(_header(text, "X-Payload-Length")),
                        "http_headers": http.decode("utf-8", "replace"), "payload": payload if kind == "response" else None})
                    held += len(block)
                    if held > 4_000_000:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, held = [], 0
                yield pa.RecordBatch.from_pylist(found, schema)

    return files.mapInArrow(read, _WARC)
