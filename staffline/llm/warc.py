"""Write web pages as WARC archives and make archives readable at any record.

Spark's text writer compresses each archive as one gzip stream, which can only
be read from its start. The normaliser inflates such a stream once, writes
every record as a gzip member of its own, and returns an index of where each
record lies. Readers then go straight to the records they need.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.tables import input_partitions, saved

#: Payloads below this size are always stored; a reference would save little.
LEAST_SHARED_BYTES = 100
CHUNK = 1 << 20

INDEX_SCHEMA = ("archive string, offset bigint, length bigint, record_type string, record_id string, refers_to string, "
                "target_uri string, payload_digest string, payload_bytes bigint")
_INDEX_FIELDS = pa.schema([
    ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_type", pa.string()),
    ("record_id", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])


def write_archives(spark: SparkSession, pages: DataFrame, path: str, page_id: str = "page_id",
                   url: str = "url", payload: str = "html") -> None:
    """Write one WARC record per page to gzip files in a new folder.

    Of pages with the same payload of at least ``LEAST_SHARED_BYTES`` bytes,
    the one with the smallest id is stored as a response and the others as
    revisits that refer to it. A null payload counts as empty. A page without
    id is stored under an empty name, and rows that repeat an id are stored
    once each. White space in a URL is escaped; a page without URL is filed
    under its record id.
    """
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    pages = (pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), body.alias("body"))
             .withColumn("size", F.octet_length("body")).withColumn("digest", F.sha2("body", 256)))
    shared = saved(spark, pages.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest")
                   .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared-payloads")

    def name(column: str) -> F.Column:
        encoded = F.coalesce(F.url_encode(F.col(column).cast("string")), F.lit(""))
        return F.concat(F.lit("<urn:page:"), encoded, F.lit(">"))

    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    uri = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.regexp_replace(name("id"), "[<>]", ""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    lines = [F.lit("WARC/1.1"),
             F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: "), name("id")),
             F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
             F.concat(F.lit("WARC-Target-URI: "), uri),
             F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
             F.when(revisit, F.concat(
                 F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                       "WARC-Refers-To: "), name("first"))),
             F.lit("Content-Type: application/http; msgtype=response"),
             F.concat(F.lit("Content-Length: "),
                      (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string"))]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), http, F.when(revisit, "").otherwise(F.col("body")))
    (pages.join(shared, "digest", "left").select(record.alias("value"))
     .write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(path))


def _headers(stream) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        found[name.decode().lower()] = value.strip().decode()
    return found


class _Copy:
    """Copies what is read from a stream into a gzip member of its own."""

    def __init__(self, stream, out):
        self.stream, self.out, self.length = stream, out, 0
        self.packer = zlib.compressobj(6, zlib.DEFLATED, 31)

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.length += len(data)

    def readline(self) -> bytes:
        line = self.stream.readline()
        self._write(self.packer.compress(line))
        return line

    def skip(self, size: int) -> None:
        while size > 0:
            data = self.stream.read(min(size, CHUNK))
            if not data:
                raise EOFError("the archive ends inside a record")
            self._write(self.packer.compress(data))
            size -= len(data)

    def close(self) -> int:
        self._write(self.packer.flush())
        return self.length


def _split_archives(target: str):
    """Rewrite whole archives record by record; one index row for each record."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            files, source = FileSystem.from_uri(path)
            to, folder = FileSystem.from_uri(target)
            # Each attempt of a task writes a file of its own; only that of the
            # attempt whose index rows are kept is ever read.
            name = f"{source.rsplit('/', 1)[-1].split('.')[0]}-{TaskContext.get().taskAttemptId()}.warc.gz"
            rows, offset = [], 0
            with files.open_input_stream(source, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream, \
                    to.open_output_stream(f"{folder}/{name}", compression=None) as out:
                while True:
                    copy = _Copy(stream, out)
                    if not copy.readline():
                        break
                    warc = _headers(copy)
                    rest = int(warc["content-length"])
                    before = stream.tell()
                    http = {}
                    if warc.get("content-type", "").startswith("application/http"):
                        http = _headers(copy)
                    copy.skip(rest - (stream.tell() - before))
                    copy.skip(4)  # the empty lines that end a record
                    length = copy.close()
                    rows.append({
                        "archive": f"{target}/{name}", "offset": offset, "length": length,
                        "record_type": warc["warc-type"], "record_id": warc["warc-record-id"],
                        "refers_to": warc.get("warc-refers-to"), "target_uri": warc.get("warc-target-uri"),
                        "payload_digest": warc.get("warc-payload-digest", "").removeprefix("sha256:") or None,
                        "payload_bytes": int(http.get("content-length", rest))})
                    offset += length
                    if len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema=_INDEX_FIELDS)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_INDEX_FIELDS)
    return split


def normalise_archives(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Rewrite gzip archives so that every record is a member of its own.

    Reads each file of the folder ``path`` once, as a stream, whatever its
    size. Writes the archives and, in the folder ``index`` beside them, the
    offset index, which is returned. The folder ``target`` must be new and on a
    file system that all executors share. An empty folder gives an empty index.
    """
    spark.range(0).write.parquet(f"{target}/started")  # makes the folder; fails if it was used before
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path")
    (archives.repartition(input_partitions(spark)).mapInArrow(_split_archives(target), INDEX_SCHEMA)
     .write.parquet(f"{target}/index"))
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{target}/index")


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opened, file = None, None
    for batch in batches:
        payloads, size, first = [], 0, 0
        for i, row in enumerate(batch.select(["archive", "offset", "length", "record_type"]).to_pylist()):
            if row["archive"] != opened:
                if file:
                    file.close()
                files, source = FileSystem.from_uri(row["archive"])
                opened, file = row["archive"], files.open_input_file(source)
            file.seek(row["offset"])
            record = zlib.decompress(file.read(row["length"]), 31)
            block = record.partition(b"\r\n\r\n")[2][:-4]
            payloads.append(None if row["record_type"] == "revisit" else block.partition(b"\r\n\r\n")[2])
            size += len(record)
            if size > 4 * CHUNK or i == batch.num_rows - 1:
                part = batch.slice(first, i + 1 - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(payloads, pa.binary())],
                                                 names=[*part.schema.names, "payload"])
                payloads, size, first = [], 0, i + 1
    if file:
        file.close()


def read_records(index: DataFrame) -> DataFrame:
    """Read the indexed records back: the index's columns and ``payload``, which is null for revisits."""
    return index.mapInArrow(_read_records, f"{INDEX_SCHEMA}, payload binary")


def page_name(record_id: str) -> F.Column:
    """The page id, as a string, in a record id column; null for a page without id."""
    return F.nullif(F.url_decode(F.regexp_extract(record_id, "<urn:page:(.*)>", 1)), F.lit(""))
