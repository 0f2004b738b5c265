"""Web pages as WARC files: a sharded writer with the same output on every run, and a reader.

Records lie in ascending order of their keys. The key range is cut into shards from exact
counts, each shard is written by one task, and a file is closed once its compressed size reaches
a limit. A payload that occurs on several pages is stored once; the other pages get a revisit
record that names the first. Every record is a gzip member of its own.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.llm.files import NewFile, open_store
from reportflow.llm.tables import stored

FILE_BYTES = 1 << 30
# The key range is counted in at most so many equal parts to cut it into shards. A part with more
# rows than a shard should have is counted again in 2 ** FINER_BITS parts.
BINS = 4096
FINER_BITS = 6
# Payload bytes per shard, at most, where keys are spread evenly.
SHARD_BYTES = 1 << 30
DATE = "1970-01-01T00:00:00Z"
RECORD_IDS = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard namespace for URLs
READ_BYTES = 64 << 10

MANIFEST = pa.schema([("shard", pa.int32()), ("number", pa.int32()), ("uri", pa.string()), ("n_records", pa.int64()), ("n_bytes", pa.int64()), ("sha1", pa.string())])
MANIFEST_DDL = "shard int, number int, uri string, n_records long, n_bytes long, sha1 string"
READ = "key long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    return "".join((url or "about:blank").splitlines()).strip() or "about:blank"


def record_id(key: int | None, target: str, digest: str) -> str:
    return f"<{uuid.uuid5(RECORD_IDS, f'{key} {target} {digest}').urn}>"


def record(key: int | None, url: str | None, payload: bytes, original: tuple[int, str | None] | None = None, date: str = DATE) -> bytes:
    """One gzip-compressed record. The same page always gives the same bytes.

    ``original`` is the key and URL of the page that stores the same payload.
    """
    target = target_uri(url)
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = original is not None
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(key, target, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        stored_at = target_uri(original[1])
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": record_id(original[0], stored_at, digest),
            "WARC-Refers-To-Target-URI": stored_at,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page": original[0],
        }
    if key is not None:
        headers["Page"] = key
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _writer(folder: str, file_bytes: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of shard and key; the references of a key come just before its pages.
        A reference has the digest of the payload that another page stores, and that page's URL."""
        file, digest, shard, number, n_records = None, None, None, 0, 0
        page, originals = None, {}

        def close() -> pa.RecordBatch:
            file.commit()
            row = {"shard": shard, "number": number, "uri": file.uri, "n_records": n_records, "n_bytes": file.size, "sha1": digest.hexdigest()}
            return pa.RecordBatch.from_pylist([row], MANIFEST)

        for batch in batches:
            for own, key, first, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != page:
                    page, originals = key, {}
                if first is not None:
                    originals[html] = (first, url)
                    continue
                if file and (own != shard or file.size >= file_bytes):
                    yield close()
                    file, number = None, number + 1 if own == shard else 0
                if not file:
                    shard, n_records, digest = own, 0, hashlib.sha1()
                    file = NewFile(folder, f"pages-{shard:06d}-{number:06d}.warc.gz")
                payload = (html or "").encode()
                data = record(key, url, payload, originals.get(hashlib.sha1(payload).hexdigest()) if originals else None)
                file.write(data)
                digest.update(data)
                n_records += 1
        if file:
            yield close()

    return run


def _shards(keys: DataFrame, shards: int) -> list[int]:
    """The smallest key of each shard, from exact counts over parts of the key range.

    Parts are keys that agree in all but their last ``bits`` bits. Crowded parts are divided until
    they fit a shard or hold a single key, so keys far from all others do no harm.
    """
    keys = keys.where("key is not null")
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    if low is None:
        return []
    bits = 0
    while (high >> bits) - (low >> bits) >= BINS:
        bits += 1
    count = lambda rows, bits: {r.part << bits: r["count"] for r in rows.groupBy(F.shiftright("key", bits).alias("part")).count().collect()}
    parts = count(keys, bits)
    total = sum(parts.values())
    crowded = [start for start, n in parts.items() if n * shards > total]
    while bits and crowded:
        inside = keys.where(F.shiftright("key", bits).isin([start >> bits for start in crowded]))
        for start in crowded:
            del parts[start]
        bits = max(0, bits - FINER_BITS)
        finer = count(inside, bits)
        parts |= finer
        crowded = [start for start, n in finer.items() if n * shards > total]
    before, edges = 0, []
    for start in sorted(parts):
        if before * shards >= len(edges) * total:
            edges.append(start)
        before += parts[start]
    return edges


def write_warc_files(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", min_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per page and return the manifest, one row per file in order.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest key is a response and the others revisit it; all other pages are responses. Pages that
    share a key but not a payload are judged one by one. Rows
    that share that smallest key are all responses. A null payload counts as empty. Pages with a
    null key are responses, are spread over all shards and come first there. Files are complete once they have their name; a
    reader takes the files that the manifest lists.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    own = pages.select(F.col(key).cast("long").alias("key"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"), F.col(url).cast("string").alias("url"))
    own = stored(own, "warc-digests")
    size = own.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    shards = max(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))
    edges = _shards(own.select("key"), shards)
    repeated = own.where((F.col("size") >= min_revisit_bytes) & F.col("key").isNotNull())
    firsts = stored(repeated.groupBy("digest").agg(F.min(F.struct("key", "url")).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", F.col("first.key").alias("first"), F.col("first.url").alias("first_url")), "warc-firsts")
    revisits = repeated.select("key", "digest").join(firsts, "digest").where("key > first").distinct()

    shard = F.coalesce(F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e <= F.col("key"))), F.lit(0)) if edges else F.lit(0)
    nothing = F.lit(None)
    rows = revisits.select("key", "first", F.col("first_url").alias("url"), F.col("digest").alias("html")).unionByName(
        pages.select(F.col(key).cast("long").alias("key"), nothing.cast("long").alias("first"), F.col(url).cast("string").alias("url"), F.col(html).cast("string").alias("html"))
    )
    spread = F.pmod(F.xxhash64("url", "html"), F.lit(shards)) + 1  # as the first key's shard is 1
    rows = rows.select(F.when(F.col("key").isNull(), spread).otherwise(shard).cast("int").alias("shard"), "key", "first", "url", "html")
    ordered = rows.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "key", F.col("first").desc_nulls_last(), "url", "html")
    return stored(ordered.mapInArrow(_writer(folder, file_bytes), MANIFEST_DDL), "warc-manifest")


def read_records(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of one file, as headers and block, one at a time."""
    store, path = open_store(uri)
    with store.open_input_stream(path, compression=None) as stream:
        rest = stream.read(READ_BYTES)
        while rest:
            member, parts = zlib.decompressobj(31), []
            while not member.eof:
                parts.append(member.decompress(rest))
                rest = member.unused_data if member.eof else stream.read(READ_BYTES)
                if not rest and not member.eof:
                    raise EOFError(f"{uri} ends within a record")
            head, _, body = b"".join(parts).partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, body[: int(headers["Content-Length"])]
            rest = rest or stream.read(READ_BYTES)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("key", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    for batch in batches:
        for uri in batch.column("uri").to_pylist():
            rows = []
            for headers, block in read_records(uri):
                http, _, payload = block.partition(b"\r\n\r\n")
                size = int(http.rpartition(b"Content-Length: ")[2])
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if headers["WARC-Type"] == "response" and (len(payload) != size or payload_digest(payload) != digest):
                    raise ValueError(f"a payload in {uri} does not fit its digest")
                page, first = headers.get("Page"), headers.get("Refers-To-Page")
                rows.append({"key": page and int(page), "payload_bytes": size, "payload_digest": digest, "record_type": headers["WARC-Type"], "refers_to": first and int(first)})
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc_files(spark: SparkSession, manifest: DataFrame, key: str = "page_id") -> DataFrame:
    """Per record of the listed files: the key, the full payload's size and digest, the record's
    type, and for a revisit the key of the page it refers to. Payloads are checked."""
    files = manifest.select("uri").repartition(max(1, manifest.count()))
    return files.mapInArrow(_read, READ).withColumnRenamed("key", key)
