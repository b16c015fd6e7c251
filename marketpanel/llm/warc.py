"""WARC archives of web pages: written in shards that are the same on every run, and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.stages import stored

BINS = 4096
MANIFEST = "file string, written_as string, n_records long, n_bytes long"
RECORDS = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"


def _filesystem(path: str):
    """pyarrow's file system for a path or URI, and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    lines = [f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def page_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with the whole payload, or a revisit that has its length and digest only."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date, "Content-Type": "application/http;msgtype=response"}
    if url:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url)
    headers["WARC-Payload-Digest"] = _digest(payload)
    if refers_to is None:
        return _record("response", headers, block + payload)
    headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return _record("revisit", headers, block)


def _writer(folder: str, date: str, max_file_bytes: int):
    """Writes rows sorted by shard and id; a shard's files roll over once they reach the size.

    A row without a payload comes before the page of the same id and says which page that one revisits.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, inner = _filesystem(folder)
        out, shard, number, done, revisited = None, None, 0, [], {}

        def close() -> None:
            out.close()
            done[-1]["n_bytes"] = size

        for batch in batches:
            for row_shard, page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if payload is None:
                    revisited = {page_id: refers_to}
                    continue
                if out is None or row_shard != shard or size >= max_file_bytes:
                    if out is not None:
                        close()
                    number = number + 1 if row_shard == shard else 0
                    shard = row_shard
                    file = f"pages-{shard:06d}-{number:05d}.warc.gz"
                    # Each attempt writes under its own name; only the manifest decides which one counts.
                    done.append({"file": file, "written_as": f".{file}.{uuid.uuid4().hex}", "n_records": 0})
                    out = filesystem.open_output_stream(f"{inner}/{done[-1]['written_as']}", compression=None)
                    info = {"WARC-Record-ID": f"<urn:archive:{file}>", "WARC-Date": date, "WARC-Filename": file, "Content-Type": "application/warc-fields"}
                    size = out.write(gzip.compress(_record("warcinfo", info, b"format: WARC File Format 1.1\r\n"), mtime=0))
                deflate = zlib.compressobj(6, wbits=31)
                size += out.write(deflate.compress(page_record(page_id, url, payload.encode(), revisited.get(page_id), date)) + deflate.flush())
                done[-1]["n_records"] += 1
        if out is not None:
            close()
        yield pa.RecordBatch.from_pylist(done, pa.schema([("file", pa.string()), ("written_as", pa.string()), ("n_records", pa.int64()), ("n_bytes", pa.int64())]))

    return write


def _publisher(folder: str):
    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, inner = _filesystem(folder)
        for batch in batches:
            for file, written_as in zip(batch["file"].to_pylist(), batch["written_as"].to_pylist(), strict=True):
                # A second attempt finds the file moved already.
                if filesystem.get_file_info(f"{inner}/{written_as}").type != fs.FileType.NotFound:
                    filesystem.move(f"{inner}/{written_as}", f"{inner}/{file}")
            yield batch

    return publish


def _place(starts: list[int]):
    """Which range an id lies in, given the first id of each, in order."""
    bounds = np.array(starts[1:], np.int64)

    @F.arrow_udf("int")
    def place(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.to_numpy(), "right").astype(np.int32))

    return place("id")


def _shard_starts(keys: DataFrame, shard_bytes: int) -> list[int]:
    """The first id of each shard, from the ``id`` and ``size`` of all pages.

    The range of the ids is cut into equal bins, and bins that are too large for a
    shard are cut again, until none is, or it holds a single id.
    """
    low, high = keys.agg(F.min("id"), F.max("id")).first()
    if low is None:
        return [0]
    bins, sizes = {low: high + 1}, {}
    new = _cut(low, high + 1, BINS)
    while new:
        bins |= new
        starts = sorted(bins)
        found = {starts[place]: size for place, size in keys.groupBy(_place(starts)).agg(F.sum("size")).collect()}
        sizes = {start: found.get(start, 0) for start in starts}
        new = {}
        for start, end in bins.items():
            if sizes[start] > shard_bytes and end - start > 1:
                new |= _cut(start, end, 4 * -(-sizes[start] // shard_bytes))
    shards, held = [low], 0
    for start, size in sorted(sizes.items()):
        if held and held + size > shard_bytes:
            shards.append(start)
            held = 0
        held += size
    return shards


def _cut(low: int, high: int, parts: int) -> dict[int, int]:
    """The range of whole numbers cut into parts of one width: the end of each by its start."""
    width = -(-(high - low) // parts)
    return {start: min(start + width, high) for start in range(low, high, width)}


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    text_col: str = "html",
    date: str = "2024-01-01T00:00:00Z",
    shard_bytes: int = 32 << 20,
    max_file_bytes: int = 32 << 20,
    least_shared_bytes: int = 1000,
) -> DataFrame:
    """Write one record per page and return the manifest: ``file``, ``n_records`` and ``n_bytes``.

    Pages are sorted by id and cut into shards of about ``shard_bytes`` of text, however their ids are spread, so the same table gives the same files, byte for byte. A
    shard's files roll over at ``max_file_bytes`` of compressed data. Of pages with
    equal payloads of at least ``least_shared_bytes``, the one with the largest id is
    a response and the others revisit it. A null text is an empty payload; ids
    must be unique and not null. ``folder`` is new and all executors share it.

    Tasks write under temporary names. The manifest lists those of the attempts
    that succeeded, and only these files are then moved to their final names.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("payload"),
    )
    keys = stored(rows.select("id", F.octet_length("payload").alias("size"), F.sha1("payload").alias("digest")), "digests")
    large = keys.where(F.col("size") >= least_shared_bytes)
    shared = large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(shared, "digest").where("id < refers_to").select("id", "refers_to")

    first_ids = _shard_starts(keys, shard_bytes)

    filesystem, inner = _filesystem(folder)
    filesystem.create_dir(inner, recursive=True)
    marks = revisits.selectExpr("id", "cast(null as string) as url", "cast(null as string) as payload", "refers_to")
    dealt = rows.withColumn("refers_to", F.lit(None).cast("long")).union(marks).withColumn("shard", _place(first_ids))
    dealt = dealt.repartitionByRange(len(first_ids), "shard").sortWithinPartitions("shard", "id", F.col("refers_to").desc_nulls_last())
    written = dealt.select("shard", "id", "url", "payload", "refers_to").mapInArrow(_writer(folder, date, max_file_bytes), MANIFEST)
    manifest = stored(written, "manifest")
    published = manifest.mapInArrow(_publisher(folder), MANIFEST).select("file", "n_records", "n_bytes")
    path = f"{folder}/manifest"
    published.write.parquet(path)
    return spark.read.parquet(path)


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, block


def _page(headers: dict[str, str], block: bytes) -> dict:
    head, _, payload = block.partition(b"\r\n\r\n")
    def number(name: str) -> int | None:
        return int(headers[name].rpartition(":")[2].rstrip(">")) if name in headers else None

    digest, kind = headers["warc-payload-digest"], headers["warc-type"]
    if kind == "response" and _digest(payload) != digest:
        raise ValueError(f"the payload of record {headers['warc-record-id']} does not match its digest")
    return {
        "id": number("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "record_type": kind,
        "refers_to": number("warc-refers-to"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", head)[1]),
        "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
        "payload": payload.decode() if kind == "response" else None,
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The page records of the archives that the folder's manifest lists.

    ``payload`` is null for revisits; ``payload_bytes`` and ``payload_digest`` (SHA-1, hex) are
    those of the full payload for both. A payload that does not match its digest
    or a file that is cut off is an error.
    """
    fields = pa.schema(
        [(name, {"long": pa.int64(), "string": pa.string()}[kind]) for name, kind in (f.split() for f in RECORDS.split(", "))]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, inner = _filesystem(folder)
        for batch in batches:
            for file in batch["file"].to_pylist():
                with filesystem.open_input_stream(f"{inner}/{file}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows = []
                    for headers, block in _records(stream):
                        if headers["warc-type"] != "warcinfo":
                            rows.append(_page(headers, block))
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, fields)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, fields)

    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    return manifest.repartition(max(1, manifest.count()), "file").mapInArrow(read, RECORDS)
