"""WARC archives: writing pages, making archives seekable, reading records back.

An archive compressed as a whole can only be read from its start. The normaliser
inflates each such file once, as a stream, rewrites every record as a gzip member of its
own and writes an index of where the members stand, so any record can then be read
alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from typing import IO

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.text import free_name, work_path, written
from pricewell.sources.snapshots import write_table

INDEX = "file string, offset long, length long, record_id string"
RECORD = ("page_id string, payload_bytes long, payload_digest string, record_type string, "
          "refers_to string, uri string, payload binary")
_ID = "urn:page:"


def base32_sha1(hexadecimal: Column) -> Column:
    """Column: a SHA-1 in hexadecimal digits rewritten in base 32, as archives hold it."""
    parts = [F.lpad(F.conv(F.substring(hexadecimal, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 0) -> str:
    """Write one record per page into gzip-compressed WARC files below ``folder``; return where.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    largest id is stored as a response and the others as revisits of it. A NULL page is
    an empty payload. Rows that repeat the largest id are responses alike; pages without
    an id are responses. Spark's text writer makes the files: the blank lines that end a
    record are its line separator, so any file system that Spark writes to will do.
    """
    digest, response = free_name(pages, "digest"), free_name(pages, "response")
    payload = F.coalesce(F.col(html), F.lit(""))
    pages = pages.select(F.col(page_id).cast("string").alias("id"), F.col(page_id).alias("order"), F.col(url).alias("url"),
                         payload.alias("payload"), F.sha1(payload).alias("digest"))
    first = pages.groupBy("digest").agg(F.max("order").alias("response"))
    size = F.octet_length("payload")
    revisit = F.coalesce((F.col("order") != F.col("response")) & (size >= revisit_bytes), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    size.cast("string"), F.lit("\r\n\r\n"))
    body = F.when(revisit, http).otherwise(F.concat(http, "payload"))

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n"))

    uri = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    record = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit(f"<{_ID}"), F.coalesce("id", F.lit("")), F.lit(">"))),
        field("WARC-Date", date), F.coalesce(field("WARC-Target-URI", uri), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("digest")))),
        F.when(revisit, F.concat(
            field("WARC-Refers-To", F.concat(F.lit(f"<{_ID}"), F.col("response").cast("string"), F.lit(">"))),
            field("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        field("Content-Type", "application/http;msgtype=response"),
        field("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body)
    return write_table(pages.join(first, "digest").select(record.alias("value")), folder, fmt="text",
                       options={"compression": "gzip", "lineSep": "\r\n\r\n"})


def arrow_uri(path: str) -> str:
    """A path as Spark names it in the form that Arrow knows."""
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^(?:file:)?/+", "file:///", path))


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark names it, and the path within."""
    return fs.FileSystem.from_uri(arrow_uri(path))


def read_record(stream: IO[bytes]) -> tuple[dict[str, str], bytes, bytes] | None:
    """The next record's header fields, by lower-case name, its header and its block; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    head, fields = [line], {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        head.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    length = int(fields["content-length"])
    block = stream.read(length)
    if len(block) != length:
        raise EOFError(f"record {fields.get('warc-record-id')} is cut short")
    return fields, b"".join(head) + b"\r\n", block


def normalised(path: str, folder: str) -> Iterator[tuple[str, int, int, str]]:
    """Rewrite one archive with a member per record, and its index beside it; yield index rows."""
    source, name = located(path)
    target, place = located(folder)
    stem = posixpath.basename(name).split(".")[0]
    out = f"{place}/{stem}-{uuid.uuid4().hex[:8]}.warc.gz"  # a repeated task writes another file
    target.create_dir(place)
    with (source.open_input_stream(name, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream,
          target.open_output_stream(out, compression=None) as archive,
          target.open_output_stream(f"{out}.index", compression=None) as index):
        offset = 0
        while record := read_record(stream):
            fields, head, block = record
            member = gzip.compress(head + block + b"\r\n\r\n", 6, mtime=0)
            archive.write(member)
            row = (posixpath.basename(out), offset, len(member), fields.get("warc-record-id", ""))
            index.write(json.dumps(dict(zip(("file", "offset", "length", "record_id"), row, strict=True))).encode() + b"\n")
            yield row
            offset += len(member)


def normalise_archives(spark: SparkSession, archives: str, folder: str) -> DataFrame:
    """Make every archive below ``archives`` seekable, in ``folder``; return the index of all.

    Each file is one stream in one task and is never held whole. Archives that already
    have a member per record come out the same. Files of tasks that were repeated may be
    left over in ``folder``; the index names complete ones only. Tasks open files
    through Arrow, which knows local and shared folders, HDFS, S3 and GCS.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows = list(normalised(path, folder))
                yield pd.DataFrame(rows, columns=["file", "offset", "length", "record_id"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(archives).select("path")
    return written(files.mapInPandas(run, INDEX), "warc-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The page records that an index lists, each read alone at its offset.

    Size and digest are those of the full payload: counted for responses, and taken from
    the header for revisits, whose ``payload`` is NULL. A response whose payload does not
    match its digest raises an error. Every task takes equally many neighbouring records,
    however few archives they are in and however small the index is.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = located(folder)
        for batch in batches:
            for name, members in batch.groupby("file", sort=False):
                with store.open_input_file(f"{place}/{name}") as file:
                    rows, held = [], 0
                    for offset, length in zip(members["offset"], members["length"], strict=True):
                        file.seek(offset)
                        with gzip.GzipFile(fileobj=file) as member:
                            rows.append(page_record(*read_record(member)))
                        held += len(rows[-1][-1] or b"")
                        if held > 1 << 24:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=columns)

    columns = [c.split()[0] for c in RECORD.split(", ")]
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.repartitionByRange(tasks, "file", "offset").mapInPandas(run, RECORD)


def page_record(fields: dict[str, str], head: bytes, block: bytes) -> tuple:
    """The columns of ``RECORD`` from a record."""
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    kind = fields["warc-type"]
    size = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
    if kind == "response" and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
        raise ValueError(f"record {fields['warc-record-id']} does not match its digest")

    def page(name: str) -> str | None:
        return fields.get(name, "").strip("<>").removeprefix(_ID) or None

    return (page("warc-record-id"), size, digest, kind, page("warc-refers-to"), fields.get("warc-target-uri"),
            payload if kind == "response" else None)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the cluster's shared folder."""
    return work_path(spark, f"warc/{uuid.uuid4().hex}")
