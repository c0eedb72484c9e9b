"""Web archives: WARC records in Zstandard files, written and read back by Spark tasks.

An archive begins with a skippable frame that holds the dictionary of its other frames.  Each of these is one
record, so a reader needs memory for one record only.  Pages with equal payloads are stored once; the others
become ``revisit`` records that name the stored one.

Archives are opened with ``pyarrow.fs``, which knows local and shared folders, S3, GCS and HDFS.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.groups import with_group
from riskloom.session import materialize, remove_at_end, run_folder
from riskloom.sources.tables import read_table

#: Mark of the skippable frame that holds a dictionary, and of a dictionary that is itself compressed.
DICTIONARY_FRAME = 0x184D2A5D
_COMPRESSED = b"\x28\xb5\x2f\xfd"
_READ_BYTES = 1 << 17
#: Payload bytes that a reading task hands over at a time; a larger record goes alone.
_BATCH_BYTES = 8 << 20

#: The dictionary is trained on the beginnings of this many pages.  It changes the size of archives only.
SAMPLE_PAGES = 400
SAMPLE_CHARS = 8192
DICTIONARY_BYTES = 1 << 16
#: A task begins a new archive when its current one has reached this size.
ARCHIVE_BYTES = 1 << 30

_PAGE = "urn:x-page:"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
RECORD_SCHEMA = ("archive string, frame long, record_type string, record_id string, refers_to string, target_uri string, "
                 "payload_digest string, payload_bytes long, payload binary, problem string")
_ARROW_SCHEMA = pa.schema([
    ("archive", pa.string()), ("frame", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())])


def page_record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """One WARC record.  A revisit has no ``payload``, but the HTTP header still tells its ``size``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{_PAGE}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if url:
        # White space and control characters would end the header line.
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_PAGE}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_frames(file) -> Iterator[tuple[int, bytes | None]]:
    """Number and content of each frame behind the dictionary; the content is None where the file is damaged or cut off."""
    data, dictionary = file.read(8), None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        raw = file.read(struct.unpack("<I", data[4:])[0])
        if raw[:4] == _COMPRESSED:
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        dictionary, data = zstandard.ZstdCompressionDict(raw), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    number = 0
    while True:
        data = data or file.read(_READ_BYTES)
        if not data:
            return
        frame, parts = decompressor.decompressobj(), []
        try:
            while not frame.eof:
                data = data or file.read(_READ_BYTES)
                if not data:
                    raise zstandard.ZstdError("the file ends inside a frame")
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else b""
        except zstandard.ZstdError:
            yield number, None
            return
        yield number, b"".join(parts)
        number += 1


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _length(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"[0-9]{1,18}", text) else None


def parse_record(data: bytes | None) -> dict:
    """The fields of :data:`RECORD_SCHEMA` that a frame's content tells, and in ``problem`` what is wrong with it."""
    if data is None:
        return {"problem": "the frame cannot be decoded"}
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if version not in (b"WARC/1.0", b"WARC/1.1"):
        return {"problem": "the record does not begin with a WARC version"}
    headers = _headers(lines)
    out = {"record_type": headers.get("warc-type"), "target_uri": headers.get("warc-target-uri"),
           "record_id": headers.get("warc-record-id", "").strip("<>") or None,
           "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
           "payload_digest": headers.get("warc-payload-digest")}
    missing = [name for name in REQUIRED if not headers.get(name)]
    if missing:
        return out | {"problem": "missing header " + missing[0]}
    length = _length(headers["content-length"])
    if length is None or len(rest) != length + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"problem": f"the block is not of length {headers['content-length']}"}
    payload, stated = rest[:length], None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        stated = _length(_headers(http.split(b"\r\n")[1:]).get("content-length"))
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": stated}
    out |= {"payload": payload, "payload_bytes": len(payload)}
    if stated not in (None, len(payload)):
        return out | {"problem": f"the payload is not of length {stated}"}
    digest = out["payload_digest"] or ""
    if digest.startswith("sha1:") and digest[5:] != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        return out | {"problem": "the payload does not have the stated digest"}
    return out


def _dictionary(pages: DataFrame) -> bytes:
    """A dictionary trained on some pages.  If they are too few for that, their records themselves are one."""
    starts = pages.select(F.substring("html", 1, SAMPLE_CHARS).alias("html")).na.drop().limit(SAMPLE_PAGES).collect()
    samples = [page_record(i, "https://", r["html"].encode(), len(r["html"]), "", None, "") for i, r in enumerate(starts)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _write(folder: str, dictionary: bytes, date: str, archive_bytes: int):
    """Writes a task's pages and returns the archives it has finished."""

    def run(batches):
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if known:
            known.precompute_compress(level=3)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known)
        done, file, name, records = [], None, None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if file is None:
                    # Attempts of one task must not write to the same file.
                    name, records = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst", 0
                    # Without this the ending .zst would have the file compressed once more.
                    file = system.open_output_stream(f"{root}/{name}", compression=None)
                    if dictionary:
                        file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                payload = None if row["html"] is None else row["html"].encode()
                digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                file.write(compressor.compress(page_record(
                    row["page_id"], row["url"], payload, row["payload_bytes"], digest, row["refers_to"], date)))
                records += 1
                if file.tell() >= archive_bytes:
                    file.close()
                    done.append((name, records))
                    file = None
        if file is not None:
            file.close()
            done.append((name, records))
        yield pa.RecordBatch.from_pydict({"path": pa.array([f"{folder}/{n}" for n, _ in done], pa.string()),
                                          "records": pa.array([n for _, n in done], pa.int64())})

    return run


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with payload_bytes, sha1 and, for pages to store as revisits, ``refers_to``.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the largest id is stored.  Pages without an
    id and repeated rows of the largest id are stored, too.  A null html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    # A second, unrelated hash keeps apart payloads that were made to have the same SHA-1.
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"),
                         F.octet_length(payload).cast("long").alias("payload_bytes"),
                         F.sha1(payload.cast("binary")).alias("sha1"), F.xxhash64(payload).alias("check"))
    keys = ["sha1", "check"]
    prints = materialize(pages.select("page_id", *keys, "payload_bytes"), "payload-digests")
    named = prints.filter((F.col("payload_bytes") >= least_bytes) & F.col("page_id").isNotNull()).drop("payload_bytes")
    groups = named.groupBy(*keys).agg(F.max("page_id").alias("refers_to"), F.count("*").alias("members"))
    repeats = with_group(named, groups.filter("members > 1"), keys, "members", prints.count(), "inner").filter(
        "page_id < refers_to").select("page_id", *keys, "refers_to").distinct()
    return pages.join(repeats, ["page_id", *keys], "left").drop("check")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record for each of ``pages`` (page_id, url, html) to archives in the shared ``folder``.

    Returns ``path`` and number of ``records`` of each archive.  Only these are whole: a task that was lost
    may have left another file behind.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = revisits(pages, least_bytes).withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))
    return materialize(rows.mapInArrow(_write(folder, _dictionary(pages), date, archive_bytes), "path string, records long"),
                       "archive-list")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives at ``path``, with the columns of :data:`RECORD_SCHEMA`.

    Each record is checked: version, required headers, length of block and payload, digest.  A bad one is a row that
    names its ``problem``.  Behind a frame that cannot be decoded nothing can be read, so that row is its archive's last.
    Without ``payloads`` their column is null.
    """

    def run(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                system, place = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with system.open_input_stream(place, compression=None) as file:
                    for number, data in read_frames(file):
                        row = {"archive": path, "frame": number} | parse_record(data)
                        if not payloads:
                            row["payload"] = None
                        rows.append(row)
                        size += 500 + len(row.get("payload") or b"")
                        if size >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)

    # One archive a task: the list itself is small and would stand in a single partition.
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives and tell what the archives say of each; a damaged record is an error."""
    place = run_folder(spark, "web-archives")
    archives = write_archives(read_table(spark, folder, "pages"), place)
    remove_at_end(spark, place)
    records = read_archives(archives, payloads=False)
    sound = F.when(F.col("problem").isNotNull(), F.raise_error(F.concat_ws(": ", "archive", "problem")).cast("string"))

    def page(name):
        return F.regexp_extract(name, "([0-9-]+)$", 1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes",
                          F.substring("payload_digest", 6, 32).alias("payload_digest"),
                          F.coalesce(sound, "record_type").alias("record_type"), page("refers_to").alias("refers_to"))
