"""Write web pages to WARC archives and find them again by URL.

Each record is a gzip member of its own, so one range read gets it. Pages with equal
payloads are stored once: the page with the smallest id is a response, the others are
revisits that refer to it. Captures are indexed on two levels: their keys, with hosts
reversed so that a site's pages lie together, are sorted into compressed blocks, and a
sparse directory holds each block's first key. A lookup searches index files,
directory and block by bisection, then reads the records' byte ranges.

A page without a URL has an empty key; a page without HTML has an empty payload.
Pages that share the smallest id of their payload are all responses.
"""

from __future__ import annotations

import base64
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha1
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged

BLOCK_LINES = 1000
CAPTURES = "key string, page_id bigint, file string, offset bigint, length bigint"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """``http://www.Example.org:80/a?b#c`` becomes ``org,example,www:80)/a?b``."""
    try:
        parts = urlsplit(url or "")
        host, _, port = parts.netloc.rpartition("@")[2].lower().partition(":")
    except ValueError:
        return url or ""
    if not host:
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port and ':'}{port}){parts.path or '/'}{query}"


def file_system(folder: str):
    """The file system that holds ``folder``, and the folder's path on it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def deflated(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, original: int, date: str) -> bytes:
    """One uncompressed record; ``original`` is the page that holds the payload."""
    revisit = original != page_id
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if revisit:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{original}>"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """A record's fields. A response's payload must match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and base64.b32encode(sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")

    def page(name: str) -> int | None:
        return int(fields[name][len("<urn:page:") : -1]) if name in fields else None

    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": kind,
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "payload": payload if kind == "response" else None,
    }


@dataclass
class Archive:
    """Index files of an archive in key order: first and last key, path, and where
    the directory of blocks lies. There is one per task that wrote the index."""

    folder: str
    parts: list[tuple[str, str, str, int, int]]


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> Archive:
    """Write ``pages`` (``page_id``, ``url``, ``html``) below ``folder`` and index them.

    A repeated task writes new files; only files of tasks that succeeded are indexed."""
    hashed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("sha1", F.sha1("payload"))
    originals = hashed.groupBy("sha1").agg(F.min("page_id").alias("original"))

    def write(batches):
        files, root = file_system(folder)
        name, offset, out = f"{root}/pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                data = deflated(warc_record(row["page_id"], row["url"], row["payload"], digest, row["original"], date))
                if out is None:
                    out = files.open_output_stream(name, compression=None)
                out.write(data)
                rows.append((url_key(row["url"]), row["page_id"], name, offset, len(data)))
                offset += len(data)
            yield _batch(rows, [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()], ["key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    files, root = file_system(folder)
    files.create_dir(root)
    captures = staged(hashed.join(originals, "sha1").mapInArrow(write, CAPTURES), "captures")
    return Archive(folder, index_captures(captures, folder))


def _batch(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def index_captures(captures: DataFrame, folder: str) -> list[tuple[str, str, str, int, int]]:
    """Sort captures by key into index files of compressed blocks, each file ending
    with its sparse directory; return what ``Archive.parts`` holds."""

    def write(batches):
        files, root = file_system(folder)
        name, offset, directory, lines, last, out = f"{root}/index-{uuid.uuid4().hex}", 0, [], [], "", None

        def flush():
            nonlocal offset, out
            data = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            if out is None:
                out = files.open_output_stream(name, compression=None)
            out.write(data)
            directory.append((lines[0][0], offset, len(data)))
            offset += len(data)
            lines.clear()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(row)
                last = row[0]
                if len(lines) == BLOCK_LINES:
                    flush()
        if lines:
            flush()
        if directory:
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data)
            out.close()
            kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield _batch([(directory[0][0], last, name, offset, len(data))], kinds, ["first", "last", "file", "offset", "length"])

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    parts = staged(ordered.mapInArrow(write, "first string, last string, file string, offset bigint, length bigint"), "index")
    return sorted(tuple(r) for r in parts.collect())


def find_captures(archive: Archive, urls: DataFrame) -> DataFrame:
    """The records of all captures whose key equals that of one of ``urls`` (column
    ``url``); repeated URLs count once.

    A key whose captures span several index files is looked up in each by another task."""
    folder, parts = archive.folder, archive.parts
    firsts, lasts = [p[0] for p in parts], [p[1] for p in parts]

    def locate(batches):
        for batch in batches:
            keys = {url_key(u) for u in batch.column(0).to_pylist()}
            found = [(n, key) for key in keys for n in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            yield _batch(found, [pa.int32(), pa.string()], ["part", "key"])

    def read(batches):
        files, _ = file_system(folder)
        opened = lru_cache(32)(files.open_input_file)

        def ranged(name: str, offset: int, length: int) -> bytes:
            file = opened(name)
            file.seek(offset)
            return file.read(length)

        @lru_cache(2)
        def blocks(part: int) -> list:
            return json.loads(zlib.decompress(ranged(*parts[part][2:])))

        @lru_cache(4)
        def captures(part: int, block: int) -> list:
            lines = zlib.decompress(ranged(parts[part][2], *blocks(part)[block][1:]))
            return [json.loads(line) for line in lines.split(b"\n")]

        def matches(part: int, key: str):
            directory = blocks(part)
            block = max(0, bisect_left(directory, key, key=lambda b: b[0]) - 1)
            while block < len(directory) and directory[block][0] <= key:
                lines = captures(part, block)
                for line in lines[bisect_left(lines, key, key=lambda c: c[0]) : bisect_right(lines, key, key=lambda c: c[0])]:
                    yield line[2:]
                block += 1

        names = [c.split(" ")[0] for c in RECORDS.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            rows, held = [], 0
            for part, key in zip(*(c.to_pylist() for c in batch.columns)):
                for place in matches(part, key):
                    record = parse_record(zlib.decompress(ranged(*place), 31))
                    rows.append(tuple(record[n] for n in names))
                    held += record["payload_bytes"]
                    if held > 1 << 24:
                        yield _batch(rows, kinds, names)
                        rows, held = [], 0
            yield _batch(rows, kinds, names)

    lookups = urls.select("url").mapInArrow(locate, "part int, key string").distinct()
    # Lookups are small but each costs range reads, so their number of tasks doesn't follow their size.
    tasks = max(len(parts), urls.sparkSession.sparkContext.defaultParallelism)
    ordered = lookups.repartitionByRange(tasks, "part", "key").sortWithinPartitions("part", "key")
    return ordered.mapInArrow(read, RECORDS)
