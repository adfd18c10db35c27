"""Write web pages as WARC archives and read such archives as a Spark data source.

Pages with equal payloads are stored once: one record is the response, the
others are revisits that refer to it.  The reader plans its tasks over the
files, decides by a record's headers whether it is wanted, and passes over the
payloads of all other records.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanlink.session import broadcast_if_small

#: Payloads from this size on are stored once.
MIN_SHARED_BYTES = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"

#: Columns that come from headers, with the header of each.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
SCHEMA = ("record_type string, record_id string, target_uri string, date string, refers_to string, payload_digest string, "
          "payload_length bigint, payload binary")
#: Bytes of archives that one task reads, unless a single file has more.
TASK_BYTES = 64 * 1024 * 1024
_BATCH_BYTES = 8 * 1024 * 1024


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_shared_bytes: int = MIN_SHARED_BYTES) -> None:
    """Write a WARC record for every row of ``pages`` to files in the new folder ``path``.

    Of equal payloads of at least ``min_shared_bytes``, the one with the largest
    id is a response and the others revisit it.  Null payloads are empty.  A
    record without a URL has no target, and one without an id an empty id.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    made = pages.select(F.col(id_col).alias("id"), F.regexp_replace(url_col, r"[\r\n]+", " ").alias("url"), payload.alias("payload"),
                        F.octet_length(payload).alias("bytes"), F.sha1(F.encode(payload, "UTF-8")).alias("digest"))
    shared = (made.where(F.col("bytes") >= min_shared_bytes).groupBy("digest").agg(F.max("id").alias("first_id"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first_id"))
    records = made.join(broadcast_if_small(shared), "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    reference = lambda number: F.concat(F.lit(f"<{_ID}"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")), header("WARC-Record-ID", reference(F.col("id"))),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ssXXX")), header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), header("WARC-Profile", F.when(revisit, _PROFILE)),
        header("WARC-Refers-To", F.when(revisit, reference(F.col("first_id")))), F.lit("Content-Type: application/http; msgtype=response\r\n"),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)  # two line ends close a record


class _Files(InputPartition):
    """The files that one task reads."""

    def __init__(self, paths: list[str]):
        super().__init__(None)
        self.paths = paths


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The store and the path within it; plain paths and file: addresses are local."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


class WarcReader(DataSourceReader):
    """Reads the records whose headers pass the pushed filters."""

    def __init__(self, schema: StructType, path: str):
        self.schema, self.path = schema, path
        self.tests: list[tuple[str, str, Any]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over tests of header columns; the others stay with Spark."""
        for f in filters:
            column = f.attribute[0] if len(f.attribute) == 1 else None
            if column in HEADERS and isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)):
                self.tests.append((column, type(f).__name__, getattr(f, "value", None)))
            else:
                yield f

    def _wanted(self, headers: dict[str, str]) -> bool:
        for column, test, value in self.tests:
            own = headers.get(HEADERS[column])
            if own is None or test == "EqualTo" and own != value or test == "In" and own not in value or test == "StringStartsWith" and not own.startswith(value):
                return False
        return True

    def partitions(self) -> list[_Files]:
        """Files grouped to about ``TASK_BYTES`` a task; the larger ones come first."""
        store, path = _open_store(self.path)
        if store.get_file_info(path).type == fs.FileType.File:
            return [_Files([self.path])]
        below = lambda f: f.path[len(path.rstrip("/")):].lstrip("/")
        found = [f for f in store.get_file_info(fs.FileSelector(path, recursive=True))
                 if f.is_file and f.size and not any(part[0] in "._" for part in below(f).split("/"))]
        groups: list[list[str]] = []
        room = 0
        for f in sorted(found, key=lambda f: (-f.size, f.path)):
            if f.size > room:
                groups.append([])
                room = TASK_BYTES
            groups[-1].append(f"{self.path.rstrip('/')}/{below(f)}")
            room -= f.size
        return [_Files(g) for g in groups or [[]]]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows, held = [], 0
        for path in partition.paths:
            store, name = _open_store(path)
            with store.open_input_file(name) as raw:
                stream = io.BufferedReader(raw, 1 << 20)
                for row in self._records(gzip.GzipFile(fileobj=stream) if name.endswith(".gz") else stream):
                    rows.append(row)
                    held += 500 + len(row.get("payload") or b"")
                    if held > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, stream: io.BufferedIOBase) -> Iterator[dict[str, Any]]:
        columns = set(self.schema.names)
        look_inside = bool(columns & {"payload", "payload_length"})
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record where one should begin: {line[:80]!r}")
            headers = _headers(stream)
            length = int(headers["content-length"])
            if not self._wanted(headers) or not look_inside:
                stream.seek(length, io.SEEK_CUR)
                if self._wanted(headers):
                    yield {c: headers.get(h) for c, h in HEADERS.items() if c in columns}
                continue
            row: dict[str, Any] = {c: headers.get(h) for c, h in HEADERS.items() if c in columns}
            inner, left = {}, length
            if headers.get("content-type", "").startswith("application/http"):
                begin = stream.tell()
                stream.readline()
                inner = _headers(stream)
                left -= stream.tell() - begin
            row["payload_length"] = int(inner.get("content-length", left))
            if "payload" in columns and headers.get("warc-type") != "revisit":
                row["payload"] = stream.read(left)
            else:
                stream.seek(left, io.SEEK_CUR)
            yield row


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)``: a row for each record of the archives in a file or folder.

    Give a schema with some of the columns to leave out the others; without
    ``payload``, payloads are passed over.  Revisit records have none.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options["path"])


def read_archives(spark: SparkSession, path: str, schema: str = SCHEMA) -> DataFrame:
    """The records of WARC archives, plain or gzipped; filters on header columns are tested before payloads are read.

    Switches on ``spark.sql.python.filterPushdown.enabled`` for the session.  An empty folder gives no rows.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").schema(schema).load(path)


def page_number(reference: Column) -> Column:
    """The page id in a record id that ``write_archives`` made."""
    return F.regexp_extract(reference, rf"^<{_ID}(-?\d*)>$", 1).try_cast("bigint")
