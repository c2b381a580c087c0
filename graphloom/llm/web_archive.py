"""Write web pages to WARC files and find them again through a two-level index.

*Archives*: one gzip member per record, so that any record can be read alone.
Pages with equal payloads are stored once; the others become *revisit* records
that refer to the stored one.

*Index*: captures sorted by URL key (the host's labels reversed, then the path),
in compressed blocks of some thousand entries, and a sparse directory with the
first key of each block.  A search goes through the directory by bisection, reads
one block, bisects it, and then reads just the bytes of the record.

Tasks write their files under names of their own into a shared folder and return
what they wrote.  Only returned rows count, so a file left by a lost task is never
read.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import uuid
import zlib
from contextlib import closing

import pyarrow as pa
import pyarrow.dataset as pds
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.operators.iteration import cut
from graphloom.session import work_dir

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRIES_PER_BLOCK = 3000
#: Ranges of one archive are read together when so many bytes at most lie in one read.
READ_TOGETHER = 4_000_000


def open_store(uri: str) -> tuple[FileSystem, str]:
    """The file system of a shared folder, and the folder's path there."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return FileSystem.from_uri(uri)


def tasks(df: DataFrame) -> int:
    """The session's number of shuffle partitions.  Asking for it outright keeps Spark from
    joining partitions whose rows are few bytes but stand for much reading."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def url_key(url: Column) -> Column:
    """Sort key of a URL: ``com,example,www)/path``; an empty one for a null URL."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def capture_key(url: Column, page_id: Column) -> Column:
    """Key of one capture: its URL's key and the page it came from."""
    return F.concat(url_key(url), F.lit(" "), F.coalesce(page_id.cast("string"), F.lit("")))


def _record(page_id, url, payload: bytes, digest: str, first_id, date: str) -> bytes:
    """One WARC record; with ``first_id``, a revisit of that page's record."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if first_id is not None else http + payload
    # Line ends inside a URL would break the header.
    uri = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {RESPONSE if first_id is None else REVISIT}",
            f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if first_id is not None:
        head += [f"WARC-Profile: {IDENTICAL}", f"WARC-Refers-To: {name(first_id)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The parts of a WARC record that :func:`write_archives` wrote."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    page = lambda uri: int(uri[10:-1]) if uri[10:-1] else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    stored = fields["WARC-Type"] == RESPONSE
    if stored and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "payload": payload if stored else None, "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"],
            "refers_to": None if stored else page(fields["WARC-Refers-To"])}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``(page_id, url, html)`` into archives in
    ``folder``.  Returns ``(key, archive, offset, length)`` of every record.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes the one
    with the smallest page_id is stored; the others revisit it.
    """
    full = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                        capture_key(F.col("url"), F.col("page_id")).alias("key")) \
                .withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    repeated = cut(full.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
                   .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "repeated-payloads")
    typed = full.join(repeated, "digest", "left").withColumn(
        "first_id", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")))

    def write(batches):
        store, root = open_store(folder)
        archive, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with closing(store.open_output_stream(f"{root}/{archive}", compression=None)) as out:
            for batch in batches:
                offsets, lengths = [], []
                for page_id, url, html, digest, first_id in zip(*[
                        batch.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "first_id")]):
                    gz = zlib.compressobj(4, zlib.DEFLATED, 31)
                    member = gz.compress(_record(
                        page_id, url, html.encode(), base64.b32encode(bytes.fromhex(digest)).decode(),
                        first_id, date)) + gz.flush()
                    out.write(member)
                    offsets.append(at)
                    lengths.append(len(member))
                    at += len(member)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array([archive] * len(batch), pa.string()),
                     pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                    ["key", "archive", "offset", "length"])

    return cut(typed.select("page_id", "url", "html", "digest", "first_id", "key").mapInArrow(
        write, "key string, archive string, offset bigint, length bigint"), "archived-records")


def write_index(records: DataFrame, folder: str) -> DataFrame:
    """Write the captures, sorted by key, in compressed blocks into ``folder``.
    Returns the sparse directory, sorted: ``(first_key, last_key, blocks, offset, length)``."""

    def write(batches):
        store, root = open_store(folder)
        name, at, waiting = f"{uuid.uuid4().hex}.cdx.gz", 0, []
        with closing(store.open_output_stream(f"{root}/{name}", compression=None)) as out:
            def block(entries):
                nonlocal at
                keys = [e[0] for e in entries]
                data = zlib.compress("\n".join("\t".join(map(str, e)) for e in entries).encode())
                out.write(data)
                at += len(data)
                return pa.RecordBatch.from_pylist([{
                    "first_key": keys[0], "last_key": keys[-1], "blocks": name,
                    "offset": at - len(data), "length": len(data)}])
            for batch in batches:
                waiting += zip(*[batch.column(c).to_pylist() for c in ("key", "archive", "offset", "length")])
                while len(waiting) >= ENTRIES_PER_BLOCK:
                    yield block(waiting[:ENTRIES_PER_BLOCK])
                    del waiting[:ENTRIES_PER_BLOCK]
            if waiting:
                yield block(waiting)

    # Tabs and line ends part the entries of a block.
    clean = records.withColumn("key", F.regexp_replace("key", r"[\t\r\n]", "%20"))
    return cut(clean.repartitionByRange("key", "archive", "offset")
               .sortWithinPartitions("key", "archive", "offset")
               .mapInArrow(write, "first_key string, last_key string, blocks string, offset bigint, length bigint"),
               "block-directory")


def find_captures(keys: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """``(archive, offset, length)`` of each capture whose key is in ``keys``.

    The keys are sorted first, so a task needs a stretch of the directory and each
    block once.
    """
    files = directory.inputFiles()

    def search(batches):
        store, root = open_store(folder)
        sparse = pds.dataset([open_store(f)[1] for f in files], filesystem=open_store(files[0])[0]) if files else None
        loaded, entries, entry_keys = None, [], []
        for batch in batches:
            keys = batch.column("key").to_pylist()
            found = []
            if keys and sparse is not None:
                part = sparse.to_table(filter=(pds.field("last_key") >= keys[0])
                                       & (pds.field("first_key") <= keys[-1])).sort_by("first_key").to_pylist()
                last_keys = [b["last_key"] for b in part]
                for key in keys:
                    k = bisect.bisect_left(last_keys, key)
                    while k < len(part) and part[k]["first_key"] <= key:
                        b = part[k]
                        if loaded != (b["blocks"], b["offset"]):
                            with store.open_input_file(f"{root}/{b['blocks']}") as source:
                                data = source.read_at(b["length"], b["offset"])
                            entries = [e.split("\t") for e in zlib.decompress(data).decode().split("\n")]
                            entry_keys = [e[0] for e in entries]
                            loaded = (b["blocks"], b["offset"])
                        own = slice(bisect.bisect_left(entry_keys, key), bisect.bisect_right(entry_keys, key))
                        found += [{"archive": a, "offset": int(o), "length": int(n)} for _, a, o, n in entries[own]]
                        k += 1
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema(
                [("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))

    wanted = keys.select(F.regexp_replace("key", r"[\t\r\n]", "%20").alias("key")).distinct()
    return wanted.repartitionByRange(tasks(wanted), "key").sortWithinPartitions("key").mapInArrow(
        search, "archive string, offset bigint, length bigint")


def read_records(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records at ``(archive, offset, length)``: page_id, url, payload_bytes,
    payload_digest, record_type, refers_to and, if asked for, payload.

    Each archive is read front to back, near ranges in one go.
    """
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
              ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    fields += [("payload", pa.binary())] if payloads else []
    schema = pa.schema(fields)

    def read(batches):
        store, root = open_store(folder)
        for batch in batches:
            ranges = list(zip(*[batch.column(c).to_pylist() for c in ("archive", "offset", "length")]))
            while ranges:
                archive, start, _ = ranges[0]
                n = 1
                while n < len(ranges) and ranges[n][0] == archive and sum(ranges[n][1:]) - start <= READ_TOGETHER:
                    n += 1
                with store.open_input_file(f"{root}/{archive}") as source:
                    data = source.read_at(sum(ranges[n - 1][1:]) - start, start)
                rows = [parse_record(zlib.decompress(data[o - start:o - start + length], 31))
                        for _, o, length in ranges[:n]]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                del ranges[:n]

    kinds = {"int64": "bigint", "string": "string", "binary": "binary"}
    return (captures.repartitionByRange(tasks(captures), "archive", "offset").sortWithinPartitions("archive", "offset")
            .mapInArrow(read, ", ".join(f"{n} {kinds[str(t)]}" for n, t in fields)))


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  folder: str | None = None, payloads: bool = False) -> DataFrame:
    """Archive all pages, index the archives, and read every page back through the index.

    ``folder`` (a new one under the shared checkpoint folder if none is given)
    keeps the archives and index blocks.  Returns one row per row of ``pages``:
    ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (of the whole
    payload, SHA-1 in base32), ``record_type`` and ``refers_to`` (the stored page of
    a revisit).  A null html is an empty payload and a null URL an empty one;
    repeated rows are archived once each; an empty table gives no rows.  Other
    columns are ignored.
    """
    chosen = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                          F.col(html_col).cast("string").alias("html"))
    folder = folder or work_dir(pages.sparkSession, "archives")
    store, root = open_store(folder)
    store.create_dir(root)
    directory = write_index(write_archives(chosen, folder), folder)
    wanted = chosen.select(capture_key(F.col("url"), F.col("page_id")).alias("key"))
    return read_records(find_captures(wanted, directory, folder), folder, payloads)
