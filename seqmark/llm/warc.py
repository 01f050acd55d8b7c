"""Write pages to WARC archives and read them back.

An archive is a sequence of gzip members, one per record, so any record can be
read on its own. Archives are written by Spark's own file writer: they appear
only when their task has succeeded, on any storage that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"
EMPTY_MEMBER = zlib.compressobj(wbits=31).flush()
READ_SIZE = 1 << 16
RECORD = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long, url string, payload binary")


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: object, url: str | None, payload: bytes, date: str, first: object = None) -> bytes:
    """A gzip member with the response record of a page or, when ``first``
    names the page that holds the same payload, with a revisit record. Without
    a page id the record is named after its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if first is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    name = f"urn:sha1:{_digest(payload)}" if page_id is None else f"{PAGE}{page_id}"
    fields = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
              f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
              f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"WARC-Block-Digest: sha1:{_digest(block)}"]
    if first is not None:
        fields += [f"WARC-Refers-To: <{PAGE}{first}>", f"WARC-Profile: {PROFILE}"]
    fields += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(wbits=31)
    head = "\r\n".join(fields).encode("utf-8", "replace") + b"\r\n\r\n"
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   least_bytes: int = 0, records_per_file: int = 5_000) -> None:
    """Write one record per page (page_id, url, html) to archives in ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest id is stored and the others refer to it; rows that repeat this
    id are all stored. A null html is an empty payload. Payloads are compressed
    before they are shuffled.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    repeated = (rows.filter(F.octet_length("html") >= least_bytes)
                .groupBy(F.sha1("html").alias("sha1")).agg(F.min("page_id").cast("string").alias("first"), F.count("*").alias("n"))
                .filter("n > 1").drop("n"))

    @F.pandas_udf("binary")
    def responses(ids: pd.Series, urls: pd.Series, pages: pd.Series) -> pd.Series:
        return pd.Series([record(i, u, h.encode("utf-8", "replace"), date) for i, u, h in zip(ids, urls, pages)])

    @F.pandas_udf("binary")
    def final(ids: pd.Series, urls: pd.Series, firsts: pd.Series, members: pd.Series) -> pd.Series:
        def as_revisit(page_id, url, first, member):
            _, payload = parse_record(b"".join(next(split_members(member))))
            return record(page_id, url, payload, date, first)
        return pd.Series([m if f is None or f == i else as_revisit(i, u, f, m)
                          for i, u, f, m in zip(ids, urls, firsts, members)])

    # Ids go through pandas as text, which keeps them exact beside nulls.
    written = (rows.withColumn("page_id", F.col("page_id").cast("string"))
               .select("page_id", "url", F.sha1("html").alias("sha1"),
                       responses("page_id", "url", "html").alias("member"))
               .join(repeated, "sha1", "left")
               .select(final("page_id", "url", "first", "member").alias("member")))
    # Spark's text writer puts the bytes of a string and a separator. The last
    # byte of a gzip member is 0 for records under 16 MB, so it can be the
    # separator; behind a larger record comes an empty member that ends in 0.
    ends_in_zero = F.substring("member", -1, 1) == F.lit(b"\x00")
    whole = F.when(ends_in_zero, F.col("member")).otherwise(F.concat("member", F.lit(EMPTY_MEMBER)))
    (written.select(whole.alias("member"))
     .select(F.expr("substring(member, 1, octet_length(member) - 1)").cast("string").alias("value"))
     .write.option("lineSep", "\x00").option("compression", "none")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def split_members(data: bytes) -> Iterator[Iterator[bytes]]:
    """The gzip members of an archive, each as chunks of unpacked bytes. A
    member must be read to its end before the next one is asked for."""
    view, at = memoryview(data), 0

    def chunks() -> Iterator[bytes]:
        nonlocal at
        unpacker = zlib.decompressobj(wbits=31)
        while not unpacker.eof:
            piece = view[at:at + READ_SIZE]
            if not piece:
                raise ValueError("archive ends inside a record")
            out = unpacker.decompress(piece)
            at += len(piece) - len(unpacker.unused_data)
            if out:
                yield out

    while at < len(view):
        yield chunks()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of an unpacked record. Its length and digests
    must be right."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields["Content-Length"])
    block = rest[:size]
    if not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"broken record {fields.get('WARC-Record-ID')}")
    http, _, payload = block.partition(b"\r\n\r\n")
    checks = [("WARC-Block-Digest", block)] + [("WARC-Payload-Digest", payload)] * (fields["WARC-Type"] == "response")
    for name, content in checks:
        if fields[name] != f"sha1:{_digest(content)}":
            raise ValueError(f"wrong {name} in record {fields['WARC-Record-ID']}")
    fields["Payload-Length"] = re.search(rb"Content-Length: (\d+)", http)[1].decode()
    return fields, payload


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record: page, full payload's length and digest, type, the
    page a revisit refers to, URL, and the payload (null for revisits, or when
    ``payloads`` is false). A broken record fails the read."""

    def page_of(field: str | None) -> int | None:
        return int(field[len(PAGE) + 1:-1]) if field and field.startswith(f"<{PAGE}") else None

    def rows(data: bytes) -> Iterator[tuple]:
        for member in split_members(data):
            if unpacked := b"".join(member):
                f, payload = parse_record(unpacked)
                kept = payload if payloads and f["WARC-Type"] == "response" else None
                yield (page_of(f["WARC-Record-ID"]), int(f["Payload-Length"]), f["WARC-Payload-Digest"][5:],
                       f["WARC-Type"], page_of(f.get("WARC-Refers-To")), f["WARC-Target-URI"], kept)

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]
        whole = {"page_id": "Int64", "refers_to": "Int64"}
        for part in parts:
            for data in part["content"]:
                batch: list[tuple] = []
                for row in rows(data):
                    batch.append(row)
                    if len(batch) == 1000:
                        yield pd.DataFrame(batch, columns=names, dtype=object).astype(whole)
                        batch = []
                yield pd.DataFrame(batch, columns=names, dtype=object).astype(whole)

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(read, RECORD)
