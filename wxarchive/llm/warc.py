"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own, so that one
record can be read without the rest of its file.  The index sorts captures by
a key that starts with the reversed host, which keeps a site together.  Its
lines lie in compressed blocks, and a sparse directory holds the first and
last key of each block.  A lookup searches the directory, reads the blocks
that may hold its key, and then only the byte ranges of the records.

Files are read and written with pyarrow's file systems, so ``root`` can be any
shared location that pyarrow knows.  A repeated task writes new files; only
those of the attempt that succeeded are named in the tables beside them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.llm.url_filter import host_of

CAPTURED_AT = "2024-01-01T00:00:00Z"
LINES_PER_BLOCK = 3_000
MAX_FILE_BYTES = 1_000_000_000
# Bytes of payloads that a task holds at once, about.
MAX_PAYLOADS = 16_000_000
LEVEL = 4

LOCATION = "file string, offset long, length long"
CAPTURE = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def url_key(url: Column) -> Column:
    """Sort key of an address: reversed host, ``)``, then the rest; empty for null."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    reversed_host = F.array_join(F.reverse(F.split(host_of(url), r"\.")), ",")
    return F.coalesce(F.when(url.contains("://"), F.concat(reversed_host, F.lit(")"), rest)).otherwise(url), F.lit(""))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if pd.isna(page_id) else int(page_id)}>"


def _page_id(record_id: str | None) -> int | None:
    name = (record_id or "none>").rpartition(":")[2][:-1]
    return None if name == "none" else int(name)


def pack_record(page_id: int | None, url: str | None, payload: bytes, response_id: int | None, is_response: bool) -> bytes:
    """One compressed record: a response with its payload, or a revisit that refers to a response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if is_response else b"")
    header = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": CAPTURED_AT,
        # Quoted as JSON, an address cannot break the header; null has no line.
        **({} if url is None else {"WARC-Target-URI": json.dumps(url)[1:-1]}),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if not is_response:
        header["WARC-Refers-To"] = _record_id(response_id)
        header["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items())
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def unpack_record(data: bytes) -> tuple:
    """The fields of :data:`CAPTURE` from one compressed record; a damaged payload raises ``ValueError``."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(header["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b": ")[2])
    digest = header["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = header["WARC-Type"]
    if kind == "response" and (len(payload), _digest(payload)) != (size, digest):
        raise ValueError(f"record {header['WARC-Record-ID']} does not match its digest")
    url = json.loads(f'"{header["WARC-Target-URI"]}"') if "WARC-Target-URI" in header else None
    refers_to = _page_id(header.get("WARC-Refers-To"))
    return _page_id(header["WARC-Record-ID"]), url, size, digest, kind, refers_to, payload if kind == "response" else None


class _Files:
    """Appends pieces to new files under a folder and tells where each piece lies."""

    def __init__(self, folder: str, suffix: str) -> None:
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.store.create_dir(self.folder, recursive=True)
        self.suffix, self.stream = suffix, None

    def append(self, data: bytes) -> tuple[str, int, int]:
        if self.stream is not None and self.stream.tell() >= MAX_FILE_BYTES:
            self.close()
        if self.stream is None:
            self.name = f"{uuid.uuid4().hex}{self.suffix}"
            self.stream = self.store.open_output_stream(f"{self.folder}/{self.name}", compression=None)
        offset = self.stream.tell()
        self.stream.write(data)
        return self.name, offset, len(data)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.stream = None


def _with_roles(pages: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Pages as page_id, url, html, response_id and is_response.

    Of equal payloads the one with the smallest id is the response.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    marked = rows.withColumn("digest", F.unhex(F.sha1("html")))
    firsts = marked.groupBy("digest").agg(F.min("page_id").alias("response_id"))
    first = F.col("response_id").isNull() | F.col("page_id").eqNullSafe(F.col("response_id"))
    small = F.octet_length("html") < revisit_from_bytes
    return marked.join(firsts, "digest").select(
        "page_id", "url", "html", "response_id", (first | small).alias("is_response"), url_key(F.col("url")).alias("key")
    )


@contextmanager
def _pages_sent_by_size(spark: SparkSession) -> Iterator[None]:
    """While a job runs, send pages to Python workers by their bytes; Spark's usual 10,000 at once may be far too much."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, MAX_PAYLOADS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_archive(pages: DataFrame, root: str, revisit_from_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as archives under ``root``, with their index.

    A null html is an empty payload.  Payloads of at least
    ``revisit_from_bytes`` that equal an earlier page's are stored once, and
    the other pages refer to it.  Repeated rows give repeated records; of
    several rows with the smallest id each is a response.
    """

    def write_records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files = _Files(f"{root}/archive", ".warc.gz")
        for frame in frames:
            columns = (frame[c] for c in ("page_id", "url", "html", "response_id", "is_response"))
            packed = (
                pack_record(page_id, url, html.encode("utf-8", "replace"), response_id, is_response)
                for page_id, url, html, response_id, is_response in zip(*columns, strict=True)
            )
            places = pd.DataFrame(map(files.append, packed), columns=["file", "offset", "length"])
            yield places.assign(key=frame["key"].to_numpy())
        files.close()

    def write_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files = _Files(f"{root}/index", ".gz")
        for frame in frames:
            for at in range(0, len(frame), LINES_PER_BLOCK):
                lines = frame[["key", "file", "offset", "length"]].iloc[at : at + LINES_PER_BLOCK]
                text = "\n".join(map(json.dumps, lines.to_numpy().tolist()))
                place = files.append(gzip.compress(text.encode(), LEVEL))
                yield pd.DataFrame(
                    [(*place, lines["key"].iloc[0], lines["key"].iloc[-1])],
                    columns=["file", "offset", "length", "first_key", "last_key"],
                )
        files.close()

    captures = f"{root}/captures"
    records = _with_roles(pages, revisit_from_bytes).mapInPandas(write_records, f"{LOCATION}, key string")
    with _pages_sent_by_size(pages.sparkSession):
        records.write.parquet(captures)
    order = ["key", "file", "offset"]
    blocks = (
        pages.sparkSession.read.parquet(captures)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(write_blocks, f"{LOCATION}, first_key string, last_key string")
    )
    blocks.write.parquet(f"{root}/directory")


def _locate(keys: DataFrame, root: str) -> DataFrame:
    """Each block that may hold wanted keys, with some of those keys; never more than Spark sends to a task at once."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(f"{root}/directory")
        directory = ds.dataset(folder, filesystem=store, format="parquet")
        done = None
        for frame in frames:
            # Keys come in order, so a key repeated from the frame before is its last one.
            wanted = sorted(set(frame["key"]) - {done})
            if not wanted:
                continue
            done = wanted[-1]
            # Only the part of the directory that these keys fall into.
            near = (ds.field("last_key") >= wanted[0]) & (ds.field("first_key") <= wanted[-1])
            blocks = directory.to_table(filter=near).to_pandas().sort_values(["first_key", "last_key"], ignore_index=True)
            first, last = blocks["first_key"].tolist(), blocks["last_key"].tolist()
            hits = defaultdict(list)
            for k in wanted:
                for i in range(bisect_left(last, k), bisect_right(first, k)):
                    hits[i].append(k)
            if hits:
                yield blocks.loc[list(hits), ["file", "offset", "length"]].assign(keys=list(hits.values()))

    ordered = keys.where("key IS NOT NULL").repartitionByRange("key").sortWithinPartitions("key")
    located = ordered.select("key").mapInPandas(search, f"{LOCATION}, keys array<string>")
    # Each row stands for thousands of reads, so few bytes must not end up in few tasks.
    tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return located.repartition(tasks, "file", "offset", "length")


def read_captures(keys: DataFrame, root: str, with_payload: bool = False) -> DataFrame:
    """Every capture whose :func:`url_key` is in the column ``key`` of ``keys``.

    Columns: page_id, url, payload_bytes, payload_digest, record_type,
    refers_to and payload (null for revisits, and unless asked for).  Keys
    that the archive lacks give no row; repeated keys change nothing.
    """

    names = [c.split()[0] for c in CAPTURE.split(", ")]

    def as_frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(root)
        for frame in frames:
            for name, offset, length, wanted in frame[["file", "offset", "length", "keys"]].itertuples(index=False):
                with store.open_input_file(f"{folder}/index/{name}") as block:
                    lines = map(json.loads, gzip.decompress(block.read_at(length, offset)).decode().split("\n"))
                keys_here, places = set(wanted), defaultdict(list)
                for key, file, start, size in lines:
                    if key in keys_here:
                        places[file].append((start, size))
                rows, held = [], 0
                for file, ranges in places.items():
                    with store.open_input_file(f"{folder}/archive/{file}") as archive:
                        for start, size in sorted(ranges):
                            *fields, payload = unpack_record(archive.read_at(size, start))
                            rows.append((*fields, payload if with_payload else None))
                            held += len(payload or b"") if with_payload else 0
                            if held > MAX_PAYLOADS:
                                yield as_frame(rows)
                                rows, held = [], 0
                yield as_frame(rows)

    return _locate(keys, root).mapInPandas(read, CAPTURE)
