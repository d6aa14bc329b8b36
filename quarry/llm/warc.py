"""WARC archives: written by Spark's text writer, read by a Python data source.

Pages are archived as HTTP responses; a page whose payload was archived before becomes a revisit record.
The reader plans one partition per file, parses a record's header first, and passes over the payloads
of records that the query doesn't want.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
#: The header field behind each text column.
FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
          "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
BATCH_BYTES = 8 << 20


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32, as WARC digests are written."""
    code = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(code, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")))


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped WARC files in ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest page_id is a
    response and the others are revisits of it; all smaller payloads are responses. Rows that repeat the smallest
    page_id are responses too. A NULL html is an empty payload; a NULL url leaves its field out; line breaks
    in a url are escaped. A page without an id is never revisited, and revisits a page with an equal payload and an id.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace("url", "[\r\n]+", "%0A").alias("url"),
                         payload.alias("payload"), base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    first = (pages.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
             .where("n > 1 and first is not null").select("digest", "first"))
    pages = pages.join(first, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")) & (F.col("bytes") >= least_bytes)

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    link = lambda urn: F.concat(F.lit("<"), urn, F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", link(page_urn(F.col("page_id")))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), field("WARC-Target-URI", F.col("url")),
        field("WARC-Refers-To", F.when(revisit, link(page_urn(F.col("first"))))),
        field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("Content-Type", F.lit("application/http; msgtype=response")), field("Content-Length", F.octet_length(block)),
        F.lit("\r\n"), block, F.lit("\r\n"))
    record.alias("value")
    pages.select(record.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip").text(folder)


def read_archive(spark: SparkSession, files: DataFrame | list[str]) -> DataFrame:
    """Records of the WARC files whose paths are given, plain or gzipped."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("paths", "\n".join(files)).load()


class WarcSource(DataSource):
    """``spark.read.format("warc").option("paths", ...)``; paths are separated by line breaks.

    With option ``payload`` set to ``false`` no payload is kept, only its size.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)


class FilePartition(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.paths = [p for p in options["paths"].split("\n") if p]
        self.payload = options.get("payload", "true").lower() != "false"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality with a constant on header fields; Spark applies the rest."""
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            column = f.attribute[0] if values is not None and len(f.attribute) == 1 else None
            if column in FIELDS:
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        return [FilePartition(p) for p in self.paths] or [FilePartition("")]

    def read(self, partition: FilePartition) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        names = [*FIELDS, "payload_bytes", "payload"]
        rows, held = [], 0
        with open_file(partition.path) as raw:
            stream = gzip.GzipFile(fileobj=raw) if raw.peek(2)[:2] == b"\x1f\x8b" else raw
            for row in records(io.BufferedReader(stream, 1 << 20), self.wanted, self.payload):
                rows.append(row)
                held += 500 + len(row[-1] or b"")
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def open_file(path: str) -> io.BufferedReader:
    """A file on a disk that all workers share, or in a store that Arrow can reach."""
    if urlsplit(path).scheme in ("", "file"):
        return open(unquote(urlsplit(path).path) if path.startswith("file:") else path, "rb")
    from pyarrow import fs
    store, name = fs.FileSystem.from_uri(path)
    return io.BufferedReader(store.open_input_stream(name, compression=None))


def _header(stream: io.BufferedReader) -> dict[str, str]:
    """Fields up to the blank line, by lower-case name."""
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _skip(stream: io.BufferedReader, n: int) -> None:
    while n > 0 and (got := len(stream.read(min(n, 1 << 20)))):
        n -= got


def records(stream: io.BufferedReader, wanted: dict[str, set[str]], payload: bool = True) -> Iterator[tuple]:
    """Records whose header fields have one of the ``wanted`` values, in the order of SCHEMA.

    Lines between records are passed over. The payload is what follows the HTTP header in a record of type
    application/http, else the whole block; a revisit has none, and its size is the one its HTTP header states.
    """
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = _header(stream)
        length = int(fields.get("content-length", 0))
        row = {c: fields.get(name) for c, name in FIELDS.items()}
        row = {c: v.strip("<>") if v and c in ("record_id", "refers_to") else v for c, v in row.items()}
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        if any(row[c] not in values for c, values in wanted.items()):
            _skip(stream, length)
            continue
        size = length
        if fields.get("content-type", "").startswith("application/http"):
            head = b""
            while length > len(head) and (part := stream.readline(length - len(head))):
                head += part
                if part in (b"\r\n", b"\n"):
                    break
            length -= len(head)
            size = length
            if row["record_type"] == "revisit":
                size = int(_header(io.BufferedReader(io.BytesIO(head))).get("content-length", 0))
        if payload and row["record_type"] != "revisit":
            yield (*row.values(), size, stream.read(length))
        else:
            _skip(stream, length)
            yield (*row.values(), size, None)
