"""Conversion of ARC web archives, versions 1 and 2, to WARC 1.1.

An ARC record is one header line, whose fields depend on the version that the
file's first record states, and as many bytes as the line declares. The
conversion reads the archives twice: once for the digests of all payloads, once
to write. Between equal payloads only a few numbers per record move, never the
payloads. Archives may be plain or compressed record by record.

Old archives are often cut short or damaged. A damaged record is listed with the
reason and not converted. Reading goes on after it where the next record can be
found, and otherwise with the next archive.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import new_file, open_file, stored

#: Fields of a header line by version, as the format defines them; a URL may hold spaces, so they are cut from the right.
HEADER_FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
#: Payload that one task writes, and with it the usual size of a WARC file before compression.
TASK_BYTES = 16 << 20
_READ = 1 << 20


class ArcRecord(NamedTuple):
    offset: int
    version: int | None
    header: dict[str, str]
    content: bytes
    damage: str | None = None


class UnreadableRecord(ValueError):
    """A record that hides where the next one starts."""

    def __init__(self, offset: int, reason: str):
        super().__init__(f"{reason} (record at {offset})")
        self.offset, self.reason = offset, reason


def sha1(data: bytes) -> str:
    """The SHA-1 digest in upper-case base32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _parse(line: bytes, version: int) -> dict[str, str]:
    names = HEADER_FIELDS[version]
    parts = line.decode("utf-8", "replace").strip("\r\n").rsplit(" ", len(names) - 1)
    if len(parts) != len(names) or not parts[-1].isdigit():
        raise ValueError(f"not a header line of ARC version {version}: {line[:200]!r}")
    return dict(zip(names, parts))


def gzip_members(source, offset: int = 0) -> Iterator[tuple[int, bytes]]:
    """The decompressed members of a file from ``offset`` on, each with its position."""
    source.seek(offset)
    data = source.read(_READ)
    while data:
        unpack, out, taken = zlib.decompressobj(31), [], 0
        while not unpack.eof:
            if not data:
                raise UnreadableRecord(offset, "the file ends within the record")
            try:
                out.append(unpack.decompress(data))
            except zlib.error:
                raise UnreadableRecord(offset, "the record cannot be decompressed") from None
            taken += len(data)
            data = unpack.unused_data if unpack.eof else source.read(_READ)
        yield offset, b"".join(out)
        offset += taken - len(data)
        data = data or source.read(_READ)


def _plain_records(source, offset: int, version: int) -> Iterator[tuple[int, bytes]]:
    """Header line and content of uncompressed records; the declared length tells where the next one starts."""
    while True:
        source.seek(offset)
        line = b""
        while not line.endswith(b"\n"):
            byte = source.read(1)
            if not byte:
                return
            line = b"" if not line and byte in b"\r\n" else line + byte
            offset += not line
        length = line.rpartition(b" ")[2].strip()
        if not length.isdigit():
            raise UnreadableRecord(offset, "the header line has no length")
        yield offset, line + source.read(int(length))
        offset = source.tell()


def arc_records(source, offset: int = 0, version: int | None = None) -> Iterator[ArcRecord]:
    """The records of an ARC file from ``offset`` on; its first record states the version unless it is given.

    A damaged record has no header and no content, but the reason in ``damage``.
    """
    source.seek(0)
    packed = source.read(2) == b"\x1f\x8b"
    try:
        for at, data in gzip_members(source, offset) if packed else _plain_records(source, offset, version or 1):
            line, _, rest = data.lstrip(b"\r\n").partition(b"\n")
            if not line:
                continue
            if version is None:
                # The header of the file's own record has version 1 fields in old files and version 2 fields in new ones.
                stated = rest.split(None, 1)[:1]
                if stated not in ([b"1"], [b"2"]):
                    raise UnreadableRecord(at, "the first record states no known version")
                version = int(stated[0])
            try:
                header = _parse(line, version)
            except ValueError as error:
                yield ArcRecord(at, version, {}, b"", str(error))
                continue
            length = int(header["length"])
            if len(rest) < length:
                yield ArcRecord(at, version, {}, b"", f"{len(rest)} of {length} bytes are there")
            else:
                yield ArcRecord(at, version, header, rest[:length])
    except UnreadableRecord as error:
        yield ArcRecord(error.offset, version, {}, b"", error.reason)


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """The HTTP headers with their blank line, and the payload; other content is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, blank, payload = content.partition(b"\r\n\r\n")
    return head + blank, payload


def http_field(head: bytes, name: str) -> str | None:
    for line in head.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def record_id(archive: str, offset: int) -> str:
    """The identifier of the record at ``offset`` of ``archive``: the same on every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}>"


def timestamp(date: str) -> str:
    """A 14-digit ARC date as WARC writes it; missing digits are the earliest possible."""
    d = (date if date.isdigit() else "")[:14]
    d += "19700101000000"[len(d) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(fields: dict[str, object], block: bytes) -> bytes:
    """One compressed WARC record; fields without a value are left out."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v not in (None, "")), f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _convert(archive: str, arc: ArcRecord, row: dict) -> bytes:
    head, payload = split_http(arc.content)
    fields = {
        "WARC-Type": row["kind"],
        "WARC-Record-ID": record_id(archive, arc.offset),
        "WARC-Date": timestamp(arc.header["date"]),
        "WARC-Target-URI": arc.header["url"],
        "WARC-IP-Address": arc.header["ip"].strip("-0.") and arc.header["ip"],
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
    }
    block = arc.content
    if row["kind"] == "warcinfo":
        fields |= {"WARC-Target-URI": None, "WARC-Filename": arc.header["url"].rpartition("/")[2], "Content-Type": "text/plain"}
    elif row["kind"] == "revisit":
        block = head
        fields |= {
            "WARC-Refers-To": record_id(row["to_archive"], row["to_offset"]),
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
    if head:
        fields["Content-Type"] = "application/http; msgtype=response"
    elif row["kind"] == "resource":
        fields["Content-Type"] = arc.header["mime"]
    return warc_record(fields | {"WARC-Block-Digest": f"sha1:{sha1(block)}"}, block)


def scan_archives(archives: DataFrame, key_field: str) -> DataFrame:
    """One row per record of the ARC files in ``archives`` (archive): place, kind, payload size and digest, and its key.

    The key is the number in the HTTP header ``key_field``, or null. Damaged
    records are of kind ``damaged``; ``damage`` tells why.
    """

    schema = "archive string, offset long, version int, kind string, payload_bytes long, digest string, key long, damage string"

    def scan(batches):
        import pyarrow as pa

        for batch in batches:
            for archive in batch.column(0).to_pylist():
                rows = []
                with open_file(archive) as source:
                    for arc in arc_records(source):
                        if arc.damage:
                            rows.append((archive, arc.offset, arc.version, "damaged", None, None, None, arc.damage))
                            continue
                        head, payload = split_http(arc.content)
                        url = arc.header["url"]
                        kind = "warcinfo" if url.startswith("filedesc:") else "response" if head else "resource"
                        key = http_field(head, key_field) or ""
                        rows.append((archive, arc.offset, arc.version, kind, len(payload), sha1(payload), int(key) if key.isdigit() else None, None))
                if rows:
                    types = (pa.string(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[f.split()[0] for f in schema.split(", ")])

    spread = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return spread.mapInArrow(scan, schema)


def convert_archives(archives: DataFrame, folder: str, key_field: str, least_bytes: int = 0) -> DataFrame:
    """Write the ARC files in ``archives`` (archive) as WARC files under ``folder``; returns their addresses (file).

    Of responses with equal payloads of ``least_bytes`` or more the one with the
    largest key is kept whole and the others become revisits of it; without keys
    it is the last one in order of archive and offset. Damaged records are left
    out; ``scan_archives`` lists them.
    """
    found = stored(scan_archives(archives, key_field), "arc-records").where("kind != 'damaged'")
    large = (F.col("kind") == "response") & (F.col("payload_bytes") >= least_bytes)
    place = F.struct("key", "archive", "offset")
    copies = found.where(large).groupBy("digest").agg(F.max(place).alias("to"), F.count("*").alias("n")).where("n > 1")
    kept = stored(copies.select("digest", F.lit("response").alias("kind"), "to"), "arc-payloads")
    other = F.col("to").isNotNull() & large & (place != F.col("to"))
    decided = found.join(kept, ["digest", "kind"], "left").select(
        "archive",
        "offset",
        "version",
        "digest",
        F.when(other, "revisit").otherwise(F.col("kind")).alias("kind"),
        F.col("to.archive").alias("to_archive"),
        F.col("to.offset").alias("to_offset"),
    )

    def write(batches):
        import pyarrow as pa

        out = address = archive = source = records = None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    out, address = new_file(folder, ".warc.gz")
                if row["archive"] != archive:
                    if source:
                        source.close()
                    archive, source = row["archive"], open_file(row["archive"])
                    records = arc_records(source, row["offset"], row["version"])
                # Neighbours in an archive follow each other here too, so the file is read on without a search.
                arc = next(records)
                if arc.offset != row["offset"]:
                    records = arc_records(source, row["offset"], row["version"])
                    arc = next(records)
                out.write(_convert(archive, arc, row))
        if out is not None:
            source.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [address]})

    # The rows are small but stand for whole payloads, so the number of tasks follows the payloads' size.
    tasks = 1 + (found.agg(F.sum("payload_bytes")).first()[0] or 0) // TASK_BYTES
    order = ["archive", "offset"]
    return stored(decided.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(write, "file string"), "warc-files")


def read_warc(files: DataFrame, key_field: str) -> DataFrame:
    """The records of WARC files (file): record_id, type, uri, date, key, payload_bytes, payload_digest, refers_to_id.

    Size and digest are those of the payload in the file. A revisit holds none:
    its digest is the stated one and its size is null.
    """
    schema = "record_id string, type string, uri string, date string, key long, payload_bytes long, payload_digest string, refers_to_id string"

    def read(batches):
        import pyarrow as pa

        names = [f.split()[0] for f in schema.split(", ")]
        types = [pa.int64() if f.endswith("long") else pa.string() for f in schema.split(", ")]
        for batch in batches:
            for address in batch.column(0).to_pylist():
                rows = []
                with open_file(address) as source:
                    for _, data in gzip_members(source):
                        head, _, rest = data.partition(b"\r\n\r\n")
                        fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
                        http, payload = split_http(rest[: int(fields["Content-Length"])])
                        revisit, key = fields["WARC-Type"] == "revisit", http_field(http, key_field) or ""
                        digest = fields["WARC-Payload-Digest"].partition(":")[2] if revisit else sha1(payload)
                        rows.append((fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Target-URI"), fields["WARC-Date"], int(key) if key.isdigit() else None, None if revisit else len(payload), digest, fields.get("WARC-Refers-To")))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return files.select("file").repartition(max(1, files.count()), "file").mapInArrow(read, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add to stored ``read_warc`` records the key and payload size of the record that a revisit refers to (refers_to)."""
    whole = records.where("type != 'revisit'").selectExpr("record_id AS refers_to_id", "key AS refers_to", "payload_bytes AS whole_bytes")
    # Most records refer to none and need no join, which would put them all in one task.
    joined = records.where("refers_to_id IS NOT NULL").join(whole, "refers_to_id", "left")
    joined = joined.withColumn("payload_bytes", F.coalesce("payload_bytes", "whole_bytes")).drop("whole_bytes")
    return joined.unionByName(records.where("refers_to_id IS NULL").withColumn("refers_to", F.lit(None).cast("long")))
