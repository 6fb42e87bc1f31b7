"""Web pages in compressed WARC archives, written and read back by Spark.

An archive begins with a Zstandard dictionary in a skippable frame, and each
record is a frame of its own, so single records stay readable and short ones
still compress well. The dictionary is built from a sample of the records.

Spark's text files carry the frames: they can be written and split on any
storage, and a lost task leaves no half archive. What separates their lines is
itself an empty skippable frame, which every reader of Zstandard passes over.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import checkpointed, fresh_dir

SEPARATOR = "P*M\x18\0\0\0\0"
DICTIONARY_MAGIC = bytes.fromhex("5d2a4d18")
DICTIONARY_BYTES, LEVEL = 1 << 16, 3
SAMPLE_RECORDS, SAMPLE_BYTES, SEED = 2000, 1 << 14, 7
RECORD_ID = "urn:page:"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id string, record_type string, refers_to string, url string, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: object, digest: str) -> str:
    """The record of a page, or, without an id, of any page with this payload."""
    return f"<urn:sha1:{digest}>" if page_id is None else f"<{RECORD_ID}{quote(str(page_id), safe='')}>"


def make_record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """A WARC record: a response with its payload or, with ``refers_to``, a revisit of that page without one."""
    revisit, http, digest = refers_to is not None, HTTP.format(len(payload)).encode(), payload_digest(payload)
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda blank: quote(blank[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": _record_id(refers_to, digest) if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The columns of ``RECORD`` from a WARC record; a response is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    digest, response = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "response"
    if response and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")

    def page(name: str) -> str | None:
        found = headers.get(name, "")[1:-1]
        return unquote(found.removeprefix(RECORD_ID)) if found.startswith(RECORD_ID) else None

    return {"page_id": page("WARC-Record-ID"), "record_type": headers["WARC-Type"], "refers_to": page("WARC-Refers-To"), "url": headers.get("WARC-Target-URI"),
            "payload_digest": digest, "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": payload if response else None}


def compress(compressor: zstandard.ZstdCompressor, record: bytes) -> bytes:
    """One frame for a record. It never holds the separator: where a page does, shorter blocks break it up."""
    frame, step = compressor.compress(record), len(record)
    while SEPARATOR.encode() in frame:
        step = max(step // 2, 4)
        blocks = compressor.compressobj()
        parts = [blocks.compress(record[n:n + step]) + blocks.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK) for n in range(0, len(record), step)]
        frame = b"".join([*parts, blocks.flush()])
    return frame


def build_dictionary(pages: DataFrame, page_id: str, url: str, html: str, date: str) -> bytes:
    """A Zstandard dictionary for the records of some pages, or none if they are too few or too short.

    Learns from the starts (16 KiB) of about 2,000 records, chosen at random: the
    later parts of a long record can refer to its own start.
    """
    chosen = pages.sample(min(1.0, SAMPLE_RECORDS / max(1, pages.count())), seed=SEED)
    sample = chosen.select(F.col(page_id).cast("string").alias("page_id"), F.col(url).cast("string").alias("url"),
                          F.substring(F.coalesce(html, F.lit("")), 1, SAMPLE_BYTES).alias("html"))

    def learn(rows: pa.Table) -> pa.Table:
        records = [make_record(r["page_id"], r["url"], r["html"].encode(), None, date)[:SAMPLE_BYTES] for r in rows.to_pylist()]
        try:
            found = zstandard.train_dictionary(DICTIONARY_BYTES, sorted(records)).as_bytes()
        except zstandard.ZstdError:  # too little to learn from
            found = b""
        return pa.table({"dictionary": pa.array([found], pa.binary())})

    found = sample.groupBy().applyInArrow(learn, "dictionary binary").collect()
    return bytes(found[0].dictionary) if found else b""


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0, date: str | None = None,
                   page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a WARC record for every page into archives in a new folder.

    The payload is the html in UTF-8, a null being empty. Of pages with equal
    payloads of ``revisit_from`` bytes or more, the one with the smallest id is a
    response and the others are revisits that refer to it. A page without an id
    is never referred to; rows that repeat the smallest id are responses too.
    ``date`` (now) is the records' WARC-Date. Other columns are ignored. No pages
    give no records.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = build_dictionary(pages, page_id, url, html, date)
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"), F.coalesce(html, F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    long = rows.filter(F.octet_length("payload") >= revisit_from).select("page_id", "digest").transform(checkpointed)
    firsts = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1 and refers_to is not null").drop("n")
    revisits = long.join(firsts, "digest").filter("page_id is null or page_id > refers_to").distinct().select(
        F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to")
    # Stored, so that Spark knows their size: where it is small, the payloads needn't move to meet them.
    stored = fresh_dir(pages.sparkSession, "revisits")
    revisits.write.parquet(stored)
    revisits = pages.sparkSession.read.parquet(stored)
    rows = rows.join(revisits, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")), "left").select("page_id", "url", "payload", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if known:
            known.precompute_compress(level=LEVEL)  # else every record would read it in anew
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_checksum=True)
        leading = [DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary] if dictionary else []
        for batch in batches:
            frames = (compress(compressor, make_record(*(column[n].as_py() for column in batch.columns), date)) for n in range(len(batch)))
            yield pa.RecordBatch.from_arrays([pa.array([*leading, *frames], pa.binary())], ["frame"])
            leading = []

    rows.mapInArrow(run, "frame binary").select(F.col("frame").cast("string")).write.text(path, compression="none", lineSep=SEPARATOR)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records in a folder that ``write_archives`` wrote, with the columns of ``RECORD``.

    Ids come back as text, and blanks in addresses as percent codes. ``payload`` is null for revisits, and for all records
    without ``payloads``; its digest and length are always those of the whole. A
    response that doesn't match its digest fails the job.
    """
    frames = spark.read.text(path, lineSep=SEPARATOR).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    leading = frames.filter(is_dictionary).head()  # every archive of the folder has the same
    dictionary = bytes(leading.frame[8:]) if leading else b""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        schema = pa.schema([(n, pa.string()) for n in ("page_id", "record_type", "refers_to", "url", "payload_digest")] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            found, waiting = [], 0
            for frame in batch.column(0):
                found.append(parse_record(reader.decompressobj().decompress(frame.as_py())))
                if not payloads:
                    found[-1]["payload"] = None
                waiting += len(found[-1]["payload"] or b"")
                if waiting > 1 << 24:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, waiting = [], 0
            yield pa.RecordBatch.from_pylist(found, schema)

    return frames.filter(~is_dictionary).mapInArrow(run, RECORD)
