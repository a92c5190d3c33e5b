"""Web archives as tables of chunks.

``write_archives`` turns rows of a table into WARC 1.1 files and
``read_archives`` turns such files into one row per record and chunk number.
A payload longer than a chunk is written as a segmented record (a ``response``
followed by ``continuation`` records), so neither the writer nor the reader
ever builds the text of a whole record.  While it reads, each chunk row carries
the length and the SHA-1 of the payload up to and including that chunk; the
last chunk of a record thus has those of the whole payload.

Files are written and read with Spark's text source, with the blank lines that
end a record as the separator of rows, so any storage that Spark reaches will
do and a lost task is simply run again.  They are gzip files: Spark never
splits those, which keeps the chunks of a record in order within one task.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.session import new_run_dir
from stellate.sources import read_source

CHUNK_BYTES = 1 << 20
RECORD_END = "\r\n\r\n"
RECORD_NAME = "urn:record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id string, url string, record_type string, refers_to string, chunk long, data binary, "
          "bytes_so_far long, digest_so_far string, last boolean, payload_bytes long, payload_digest string, intact boolean")


def base32_sha1(data: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32: five hex digits make four base-32 digits."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add digest and refers_to to ``records`` (record_id, url, payload).

    Of records with equal payloads of at least ``least_bytes`` bytes the one
    with the smallest record_id is kept in full; refers_to names it in the
    others.  Only ids and digests are grouped, never payloads.
    """
    records = records.withColumn("digest", base32_sha1(F.col("payload")))
    named = records.where(F.octet_length("payload") >= least_bytes).select("record_id", "digest")
    firsts = named.groupBy("digest").agg(F.min("record_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = named.join(firsts.drop("n"), "digest").where("record_id <> refers_to").distinct()
    r, v = records.alias("r"), revisits.alias("v")
    return r.join(v, F.col("r.record_id").eqNullSafe(F.col("v.record_id")) & (F.col("r.digest") == F.col("v.digest")), "left") \
        .select("r.*", "v.refers_to")


def write_archives(records: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write ``records`` (record_id, url, payload, digest, refers_to) as gzip WARC files under ``path``.

    Records with a refers_to become revisits, which carry no payload.  Null
    payloads count as empty, null URLs are left out, and blanks and control
    characters in a URL are written as ``%20``.
    """
    def name(record_id: Column, segment: Column | None = None) -> Column:
        parts = [F.lit(f"<{RECORD_NAME}"), F.coalesce(record_id.cast("string"), F.lit("null"))]
        return F.concat(*parts, *([F.lit(":"), segment.cast("string")] if segment is not None else []), F.lit(">"))

    def line(key: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{key}: "), value, F.lit("\r\n")), F.lit(""))

    payload = F.coalesce("payload", F.lit(b""))
    stored = F.when(F.col("refers_to").isNull(), payload).otherwise(F.lit(b""))
    pieces = F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(F.octet_length(stored) / chunk_bytes).cast("int") - 1, F.lit(0))),
                         lambda i: F.substring(stored, i * chunk_bytes + 1, F.lit(chunk_bytes)))
    chunks = records.select("record_id", "url", "digest", "refers_to", F.octet_length(payload).alias("total"),
                            F.octet_length(stored).alias("stored"), F.posexplode(pieces).alias("chunk", "data"))
    first = F.col("chunk") == 0
    http = F.when(first, F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                                  F.col("total").cast("string"), F.lit(RECORD_END))).otherwise("")
    kind = F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")
    parts = F.col("stored") > chunk_bytes
    last = F.col("chunk") == F.ceil(F.col("stored") / chunk_bytes) - 1
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind),
        line("WARC-Record-ID", F.when(first, name(F.col("record_id"))).otherwise(name(F.col("record_id"), F.col("chunk")))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        line("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        line("WARC-Refers-To", F.when(F.col("refers_to").isNotNull(), name(F.col("refers_to")))),
        line("WARC-Profile", F.when(F.col("refers_to").isNotNull(), F.lit(SAME_PAYLOAD))),
        line("WARC-Segment-Number", F.when(parts, (F.col("chunk") + 1).cast("string"))),
        line("WARC-Segment-Origin-ID", F.when(~first, name(F.col("record_id")))),
        line("WARC-Segment-Total-Length", F.when(parts & last, (F.col("stored") + 0).cast("string"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length("data") + F.octet_length(http)).cast("string")), F.lit("\r\n"), http)
    chunks.select(F.concat(header.cast("binary"), F.col("data")).cast("string").alias("value")) \
        .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def parse_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in a stream of pieces that are parted by blank lines."""
    separator = RECORD_END.encode()
    buffer = bytearray()
    headers, need = None, 0
    for piece in pieces:
        buffer += piece
        buffer += separator
        while True:
            if headers is None:
                # A payload that ends with a line end leaves blank lines over at the end of its file.
                while buffer.startswith(b"\r\n"):
                    del buffer[:2]
                end = buffer.find(separator)
                if end < 0:
                    break
                lines = bytes(buffer[:end]).decode("utf-8", "replace").split("\r\n")
                headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
                del buffer[:end + len(separator)]
                need = int(headers.get("content-length", 0))
            if len(buffer) < need + len(separator):
                break
            yield headers, bytes(buffer[:need])
            del buffer[:need + len(separator)]
            headers = None


def chunk_rows(records: Iterator[tuple[dict[str, str], bytes]], with_data: bool) -> Iterator[tuple]:
    """One row per record segment, in the order of ``CHUNKS``."""
    def bare(value: str | None) -> str | None:
        return value and value.strip("<>").removeprefix(RECORD_NAME)

    digest, seen, total, about = hashlib.sha1(), 0, 0, ()
    for headers, block in records:
        kind = headers["warc-type"]
        if kind not in ("response", "revisit", "continuation"):
            continue
        if kind != "continuation":
            http, _, block = block.partition(RECORD_END.encode())
            fields = dict(x.split(": ", 1) for x in http.decode("latin-1").split("\r\n")[1:] if ": " in x)
            digest, seen, total, chunk = hashlib.sha1(), 0, int(fields.get("Content-Length", len(block))), 0
            about = (bare(headers["warc-record-id"]), headers.get("warc-target-uri"), kind, bare(headers.get("warc-refers-to")))
            stated = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        else:
            chunk = int(headers["warc-segment-number"]) - 1
        digest.update(block)
        seen += len(block)
        so_far = base64.b32encode(digest.digest()).decode()
        last = seen == total or kind == "revisit"
        whole = (total, stated if about[2] == "revisit" else so_far, about[2] == "revisit" or so_far == stated) if last else (None, None, None)
        yield (*about, chunk, block if with_data else None, seen, so_far, last, *whole)


def read_archives(spark: SparkSession, path: str, with_data: bool = True) -> DataFrame:
    """Chunk table of the gzip WARC files under ``path``: one row per record_id and chunk (from 0).

    The last chunk's row has payload_bytes and payload_digest of the whole
    payload (for revisits: as stated, since they hold none) and ``intact``,
    whether the digest read is the one stated.  ``with_data=False`` leaves the
    payload itself out.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (x.as_py() or b"" for batch in batches for x in batch.column(0))
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            kinds = [pa.string()] * 4 + [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_(), pa.int64(), pa.string(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [x.split()[0] for x in CHUNKS.split(", ")])

        for row in chunk_rows(parse_records(pieces), with_data):
            rows.append(row)
            size += 200 + len(row[5] or b"")
            if size > 4 * CHUNK_BYTES:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    text = spark.read.option("lineSep", RECORD_END).text(path)
    return text.select(F.col("value").cast("binary").alias("value")).mapInArrow(read, CHUNKS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC files, equal payloads once, and report what the files hold."""
    pages = read_source(spark, root, "pages")
    records = pages.select(F.col("page_id").alias("record_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    path = new_run_dir(spark, "archives")
    write_archives(mark_revisits(records), path)
    held = read_archives(spark, path, with_data=False).where("last")
    return held.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       F.col("refers_to").cast("long").alias("refers_to"))
