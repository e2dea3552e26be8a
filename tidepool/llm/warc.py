"""WARC archives of web pages with a two-level capture index.

Pages are sorted by a key that has the host's labels reversed, so captures of a
site lie together.  Each task writes one archive (a gzip member per record) and,
beside it, an index of its captures in compressed blocks.  A small directory
keeps the first key and the place of every block.  To find a capture, search the
directory, read one block, search that, and read the record's byte range.

Files go through ``pyarrow.fs``, so the folder may be in any store that it
reaches.  File names are new for each attempt of a task, and only files of
attempts that succeeded enter the directory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import read_table, run_dir, stage

BLOCK = 512
DATE = "2000-01-01T00:00:00Z"
_DIRECTORY = "archive string, block int, first_key string, index_at long, index_bytes long, records_at long, records_bytes long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels reversed, then path and query; a text that is no URL is its own key."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url or ""
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "") if host else url or ""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _payload() -> Column:
    return F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))


def roles(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Columns page_id, url, digest (hex), payload_bytes and refers_to, without payloads.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest page_id keeps its payload; the others refer to it.  A NULL html
    is an empty payload.  Rows with the same page_id all keep theirs.
    """
    read = pages.select("page_id", "url", F.sha1(_payload()).alias("digest"), F.octet_length(_payload()).cast("long").alias("payload_bytes"))
    newest = read.groupBy("digest").agg(F.max("page_id").alias("newest"))
    again = (F.col("payload_bytes") >= least_bytes) & (F.col("newest") != F.col("page_id"))
    return read.join(newest, "digest").select("page_id", "url", "digest", "payload_bytes", F.when(again, F.col("newest")).alias("refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes | None, digest: str, size: int, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to the page that has it."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = head + (payload or b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Payload-Bytes: {size}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """The page of one record; a response's digest and size are taken from the payload itself."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    page = lambda name: None if name not in fields or fields[name] == "<urn:page:None>" else int(fields[name][10:-1])
    fresh = fields["WARC-Type"] == "response"
    return {
        "page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "payload_bytes": len(payload) if fresh else int(fields["WARC-Payload-Bytes"]),
        "payload_digest": payload_digest(payload) if fresh else fields["WARC-Payload-Digest"][5:],
        "refers_to": page("WARC-Refers-To"), "payload": payload if fresh else None,
    }


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write pages as archives with their index into ``folder``; return the block directory.

    A page whose url is NULL is filed under the empty key.
    """
    key = F.pandas_udf(lambda urls: urls.map(url_key, na_action=None), "string")
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Payloads are shuffled once: each page's role is dealt beside it and read just before it.
    own = pages.select("page_id", "url", F.sha1(_payload()).alias("digest"), _payload().alias("payload"))
    dealt = roles(pages, least_bytes).distinct().unionByName(own, allowMissingColumns=True).withColumn("key", key("url"))
    place = ("key", "page_id", "url", "digest", F.col("payload").isNotNull())
    ordered = dealt.repartitionByRange(partitions, "key", "page_id").sortWithinPartitions(*place)

    def with_roles(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        size = refers_to = None
        for frame in frames:
            for row in frame.astype(object).itertuples(index=False):
                if row.payload is None:
                    size, refers_to = row.payload_bytes, row.refers_to
                else:
                    yield row.key, row.page_id, row.url, row.payload if pd.isna(refers_to) else None, row.digest, size, refers_to

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        archive, rows = uuid.uuid4().hex, with_roles(frames)
        first = next(rows, None)
        if first is None:
            return
        store.create_dir(base, recursive=True)
        with store.open_output_stream(f"{base}/{archive}.warc.gz", compression=None) as records, \
                store.open_output_stream(f"{base}/{archive}.index.gz", compression=None) as index:
            at = index_at = 0
            numbered = enumerate(r for part in ([first], rows) for r in part)
            for block, members in groupby(numbered, lambda x: x[0] // BLOCK):
                lines, start, first_key = [], at, None
                for _, (row_key, page_id, url, payload, digest, size, refers_to) in members:
                    whole = lambda x: None if pd.isna(x) else int(x)
                    made = gzip.compress(record(whole(page_id), url, payload, base64.b32encode(bytes.fromhex(digest)).decode(),
                                                int(size), whole(refers_to)), 6, mtime=0)
                    records.write(made)
                    row_key = row_key or ""
                    lines.append(f"{row_key.encode('unicode_escape').decode()}\t{at}\t{len(made)}")
                    first_key = row_key if first_key is None else first_key
                    at += len(made)
                packed = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
                index.write(packed)
                yield pd.DataFrame([(archive, block, first_key, index_at, len(packed), start, at - start)],
                                   columns=[c.split()[0] for c in _DIRECTORY.split(", ")])
                index_at += len(packed)

    return stage(ordered.mapInPandas(write, _DIRECTORY), "warc-directory")


def _range(store: fs.FileSystem, path: str, at: int, size: int) -> bytes:
    with store.open_input_file(path) as f:
        return f.read_at(size, at)


def _captures(store: fs.FileSystem, base: str, block) -> list[tuple[str, int, int]]:
    lines = gzip.decompress(_range(store, f"{base}/{block.archive}.index.gz", block.index_at, block.index_bytes)).decode()
    split = (line.rsplit("\t", 2) for line in lines.split("\n"))
    return [(k.encode().decode("unicode_escape"), int(at), int(size)) for k, at, size in split]


_PAGE = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def read_archives(directory: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """All captures, block by block: one read of the index and one of the archive for each block."""
    schema = _PAGE if payloads else _PAGE.rpartition(", ")[0]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for frame in frames:
            for block in frame.itertuples():
                raw = _range(store, f"{base}/{block.archive}.warc.gz", block.records_at, block.records_bytes)
                found = [parse(gzip.decompress(raw[at - block.records_at : at - block.records_at + size]))
                         for _, at, size in _captures(store, base, block)]
                yield _pages(found, schema)

    # With a number given, the few rows of the directory are not put into one task.
    tasks = int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return directory.repartition(tasks, "archive", "block").mapInPandas(read, schema)


def _pages(found: list[dict], schema: str) -> pd.DataFrame:
    columns = [c.split()[0] for c in schema.split(", ")]
    return pd.DataFrame(found, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})


def look_up(directory: DataFrame, folder: str, urls: DataFrame, url: str = "url") -> DataFrame:
    """All captures of the distinct URLs in column ``url``; a URL without captures has no row.

    The first key of each archive (one for each writing task) says which
    archives may hold a URL; its blocks are then found by binary search.
    """
    tops = directory.groupBy("archive").agg(F.min("first_key").alias("first")).orderBy("first", "archive").collect()
    firsts, names = [t.first for t in tops], [t.archive for t in tops]

    def holders(wanted: pd.Series) -> pd.Series:
        keys = wanted.map(url_key, na_action=None)
        return keys.map(lambda k: names[max(0, bisect_left(firsts, k) - 1) : bisect_right(firsts, k)])

    def search(key: tuple, blocks: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        store, base = fs.FileSystem.from_uri(folder)
        blocks = blocks.sort_values("block")
        starts, found = blocks["first_key"].tolist(), []
        for k in sorted({url_key(u) for u in wanted["wanted"]} if len(blocks) else ()):
            for block in blocks.iloc[max(0, bisect_left(starts, k) - 1) : bisect_right(starts, k)].itertuples():
                captures = _captures(store, base, block)
                keys = [c[0] for c in captures]
                for _, at, size in captures[bisect_left(keys, k) : bisect_right(keys, k)]:
                    found.append(parse(gzip.decompress(_range(store, f"{base}/{block.archive}.warc.gz", at, size))))
        return _pages(found, _PAGE)

    wanted = urls.select(F.col(url).alias("wanted")).distinct().select(
        "wanted", F.explode(F.pandas_udf(holders, "array<string>")("wanted")).alias("archive"))
    return directory.groupBy("archive").cogroup(wanted.groupBy("archive")).applyInPandas(search, _PAGE)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page stored under ``root`` to archives and read all records back through the index."""
    folder = run_dir(spark, "warc")
    directory = write_archives(read_table(spark, root, "pages"), folder)
    return read_archives(directory, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
