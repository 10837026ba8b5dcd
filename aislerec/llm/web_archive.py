"""Web archives: writing captures as WARC records and putting them together again.

A capture is three records: a request, a response (or a revisit, if an earlier
response has the same payload) and metadata.  Request and metadata name the
response in ``WARC-Concurrent-To``, and reading joins the three by that name.
Spark's own writers and readers move the files, so any storage works.
"""

from __future__ import annotations

import gzip
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A payload of fewer bytes is always stored, never referred to.
LEAST_SHARED_BYTES = 100
#: Records in one archive file at most; a file is read as a whole.
RECORDS_PER_FILE = 3000
END = "\r\n\r\n"
GZIP = b"\x1f\x8b"


def _record(kind: str, name: Column, headers: dict[str, Column], block: Column) -> Column:
    """One record as text, without the two empty lines that end it."""
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), name)]
    lines += [F.concat(F.lit(f"{key}: "), value) for key, value in headers.items()]  # null values are left out
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", date: str = "2026-01-01T00:00:00Z") -> None:
    """Write each row as a capture into gzipped files in a new folder ``path``.

    Of equal payloads of ``LEAST_SHARED_BYTES`` or more, that with the smallest
    id is stored and the others are revisits of it.  Null payloads are empty.
    Line ends in URLs are written as ``%0D`` and ``%0A``; a null URL has no
    header.  Copies of a row are captures of their own; those with the smallest
    id all store the payload.
    """
    clean = F.replace(F.replace(F.col(url_col), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = pages.select(F.col(id_col).alias("id"), clean.alias("url"),
                        F.coalesce(payload_col, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("bytes", F.octet_length("payload"))
    rows = rows.withColumn("key", F.md5(F.to_json(F.struct("id", "url", "digest"))))
    name = lambda key, copy: F.concat(F.lit("<urn:capture:"), key, F.lit(":"), copy, F.lit(":response>"))

    # Which capture refers to which is found without payloads, so that a
    # payload moves once, by a key that only copies of its row share
    shared = rows.where((F.col("bytes") >= LEAST_SHARED_BYTES) & F.col("id").isNotNull()).select("key", "id", "digest")
    first = (shared.groupBy("digest").agg(F.min(F.struct("id", "key")).alias("first"), F.max("id").alias("last"))
             .where("last > first.id").select("digest", "first"))
    later = (shared.join(first, "digest").where("id > first.id").groupBy("key").agg(F.first("first").alias("first")))
    copy = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    rows = rows.join(later, "key", "left").withColumn("name", name(F.col("key"), copy))
    revisit = F.col("first").isNotNull()

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes"), F.lit(END))
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url")}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest"))}
    answer = {"Content-Type": F.lit("application/http; msgtype=response")}
    response = _record("response", F.col("name"), common | digest | answer, F.concat(http, F.col("payload")))
    again = _record("revisit", F.col("name"), common | digest | answer | {
        "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To": name(F.col("first.key"), F.lit(1))}, http)
    beside = common | {"WARC-Concurrent-To": F.col("name")}
    request = _record("request", F.replace("name", F.lit(":response>"), F.lit(":request>")),
                      beside | {"Content-Type": F.lit("application/http; msgtype=request")},
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1" + END)))
    metadata = _record("metadata", F.replace("name", F.lit(":response>"), F.lit(":metadata>")),
                       beside | {"Content-Type": F.lit("application/warc-fields")},
                       F.concat_ws("\r\n", F.concat(F.lit("capture-id: "), F.col("id").cast("string")),
                                   F.concat(F.lit("payload-bytes: "), F.col("bytes")),
                                   F.concat(F.lit("refers-to-capture-id: "), F.col("first.id").cast("string"))))
    records = rows.select(F.explode(F.array(request, F.when(revisit, again).otherwise(response), metadata)).alias("value"))
    (records.write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("compression", "gzip").text(path))


def _parse(content: memoryview):
    """(headers, block) of each record of an archive file, plain or gzipped."""
    content, at = bytes(content), 0
    if content.startswith(GZIP):
        content = gzip.decompress(content)
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {key.lower(): value for key, _, value in (line.partition(": ") for line in lines)}
        begin = end + 4
        at = begin + int(headers["content-length"])
        yield headers, content[begin:at]
        at += 4


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files under ``path``.

    ``payload`` is the block, without its HTTP headers in a response;
    ``payload_sha256`` and ``payload_bytes`` are computed from it.
    """
    fields = {"kind": "warc-type", "name": "warc-record-id", "concurrent_to": "warc-concurrent-to",
              "refers_to": "warc-refers-to", "url": "warc-target-uri", "date": "warc-date",
              "digest": "warc-payload-digest"}

    def run(batches):
        for batch in batches:
            for file in batch.column("content"):
                rows = {name: [] for name in [*fields, "payload", "payload_sha256", "payload_bytes"]}
                for headers, block in _parse(file.as_buffer()):
                    if headers["warc-type"] in ("response", "revisit"):
                        block = block.partition(b"\r\n\r\n")[2]
                    for name, header in fields.items():
                        rows[name].append(headers.get(header))
                    rows["payload"].append(block)
                    rows["payload_sha256"].append(hashlib.sha256(block).hexdigest())
                    rows["payload_bytes"].append(len(block))
                kinds = dict.fromkeys(rows, pa.string()) | {"payload": pa.binary(), "payload_bytes": pa.int64()}
                yield pa.record_batch({name: pa.array(values, kinds[name]) for name, values in rows.items()})

    schema = ", ".join(f"{name} string" for name in fields)
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, f"{schema}, payload binary, payload_sha256 string, payload_bytes bigint")


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each response or revisit: ``capture`` with ``request``,
    ``response`` and ``metadata`` as nested records.

    A capture without a request or metadata has null there.  Records that are
    concurrent to nothing are in no capture.
    """
    nested = F.struct(*records.columns)
    part = lambda kind: records.where(F.col("kind") == kind).select(
        F.col("concurrent_to").alias("name"), nested.alias(kind))
    answers = records.where(F.col("kind").isin("response", "revisit")).select("name", nested.alias("response"))
    return (answers.join(part("request"), "name", "left").join(part("metadata"), "name", "left")
            .select(F.struct("request", "response", "metadata").alias("capture")))
