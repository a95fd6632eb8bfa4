"""Web archives: writing pages as WARC records and reading them as payload chunks.

``write_archives`` stores each page as a ``response`` record, or as a
``revisit`` that refers to an equal payload already stored.  ``read_chunks``
streams the archives as a table with one row per payload chunk, keyed by record
and chunk number, so a record of any size passes through in pieces of
``CHUNK_BYTES``.  Every chunk carries the bytes and the digest of the payload up
to its end; those of the last chunk are the record's own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.llm.storage import create, locate, spread
from caskline.operators.joins import lookup_join
from caskline.operators.materialize import materialize

CHUNK_BYTES = 1 << 20
RECORD_URN = "urn:page:"
BROADCAST_REVISITS = 1_000_000
CHUNK_SCHEMA = ("page_id bigint, record_type string, refers_to bigint, chunk int, is_last boolean, "
                "payload binary, bytes_so_far bigint, digest_so_far string")


def base32_sha1(digest) -> str:
    """The bare upper-case base32 form of a SHA-1 hash object."""
    return base64.b32encode(digest.digest()).decode()


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(page_id, digest, refers_to)`` of pages whose payload equals that of a page with a smaller id.

    Payloads under ``least_bytes`` never count as equal.  Where rows repeat a ``page_id``, the digest
    tells which of them is meant.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    digests = materialize(pages.where(F.col("page_id").isNotNull())
                          .select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
                          .where(F.col("size") >= least_bytes))
    shared = materialize(digests.groupBy("digest", "size").agg(F.min("page_id").alias("refers_to"),
                                                               F.max("page_id").alias("last"))
                         .where(F.col("refers_to") != F.col("last")).drop("last"))
    return (digests.join(shared, ["digest", "size"]).where(F.col("page_id") != F.col("refers_to"))
            .select("page_id", "digest", "refers_to").distinct())


def payload_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """A row per payload chunk, those of a page in order, with the size and digest of the whole payload.

    Pages have ``page_id``, ``url``, ``html`` and ``refers_to``; a revisit is one row without a part.
    """
    payload, revisit = F.coalesce(F.col("html"), F.lit("")), F.col("refers_to").isNotNull()
    # As text, references stay exact where most pages have none; pandas would make them doubles.
    whole = pages.select("page_id", "url", F.col("refers_to").cast("string"), payload.cast("binary").alias("payload"),
                         F.octet_length(payload).alias("size"), F.sha1(payload).alias("digest"))
    last = F.when(revisit, 0).otherwise(F.floor((F.greatest("size", F.lit(1)) - 1) / chunk_bytes).cast("int"))
    part = F.substring(F.col("payload"), F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes))
    return (whole.withColumn("chunk", F.explode(F.sequence(F.lit(0), last)))
            .select("page_id", "url", "refers_to", "size", "digest", "chunk", F.when(~revisit, part).alias("part")))


def _record_head(row, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.size}\r\n\r\n".encode()
    revisit = not pd.isna(row.refers_to)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_URN}{int(row.page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row.url or "", safe=";/?:@&=+$,-_.!~*'()#%[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row.digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row.size),
    }
    if revisit:
        head |= {"WARC-Refers-To": f"<{RECORD_URN}{int(row.refers_to)}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + http


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z",
                   least_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``); returns the archives' paths.

    Payloads are the html in UTF-8, empty for NULL, and are written chunk by chunk.  Each record is a
    gzip member of its own.  Rows need a ``page_id``; rows that repeat one give a record each.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = out = member = digest = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    path, out = create(folder, ".warc.gz")
                if row.chunk == 0:
                    member, digest, left = zlib.compressobj(3, wbits=31), hashlib.sha1(), row.size
                    out.write(member.compress(_record_head(row, date)))
                if row.part is not None:
                    out.write(member.compress(row.part))
                    digest.update(row.part)
                    left -= len(row.part)
                    if not left and digest.hexdigest() != row.digest:
                        raise ValueError(f"the chunks of page {row.page_id} do not give its digest")
                if row.part is None or not left:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path]})

    named = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    rows = lookup_join(named, materialize(revisits(pages, least_bytes)), ["page_id", "digest"], max_rows=BROADCAST_REVISITS)
    return materialize(payload_chunks(rows, chunk_bytes).mapInPandas(write, "path string"))


def _head(stream) -> dict[str, str]:
    """The named fields of a header block; its first line is under the empty name."""
    fields = {"": stream.readline().decode().strip()}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def records(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Chunk rows of one archive, read front to back from a decompressed stream."""
    number = lambda urn: int(urn.strip("<>").removeprefix(RECORD_URN)) if urn else None
    while (head := _head(stream))[""]:
        start = stream.tell()
        length = int(_head(stream)["content-length"])
        kind, refers_to = head["warc-type"], number(head.get("warc-refers-to"))
        page_id = number(head["warc-record-id"])
        left = int(head["content-length"]) - (stream.tell() - start)
        if kind == "revisit":
            yield page_id, kind, refers_to, 0, True, None, length, head["warc-payload-digest"].removeprefix("sha1:")
        else:
            digest, done, chunk = hashlib.sha1(), 0, 0
            while chunk == 0 or left:
                part = stream.read(min(left, chunk_bytes))
                if len(part) < min(left, chunk_bytes):
                    raise EOFError(f"record {page_id} is cut off")
                digest.update(part)
                left -= len(part)
                done += len(part)
                yield page_id, kind, refers_to, chunk, not left, part, done, base32_sha1(digest)
                chunk += 1
        stream.readline()
        stream.readline()


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the archives in ``archives.path``.

    A revisit is one row without a payload; its size and digest are those of the payload it refers to.
    """
    names = [field.split()[0] for field in CHUNK_SCHEMA.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                system, inner = locate(path)
                held, size = [], 0
                with system.open_input_stream(inner) as file, gzip.open(file) as plain:
                    for row in records(io.BufferedReader(plain), chunk_bytes):
                        held.append(row)
                        size += len(row[5] or b"")
                        if size >= 8 * chunk_bytes or len(held) >= 5000:
                            yield _frame(held, names)
                            held, size = [], 0
                if held:
                    yield _frame(held, names)

    return spread(archives, "path").mapInPandas(read, CHUNK_SCHEMA)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame.assign(refers_to=frame["refers_to"].astype("Int64"))
