"""Web archives compressed with Zstandard (``.warc.zst``): one frame for each record, after a shared dictionary.

A file begins with a skippable frame that holds the dictionary.  The writer puts
pages into archives as HTTP responses; of pages with equal payloads one is a
response and the others are revisits that refer to it.  The reader takes any
such archive, decodes frame by frame and checks headers, lengths and digests.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame.  Decoders pass over it, and it is plain ASCII, so Spark's text writer can end rows with it.
FRAME_END = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
#: Payloads shorter than this are stored again rather than referred to.
REVISIT_BYTES = 1000
DICTIONARY_BYTES = 64 << 10
#: Pages that the dictionary is trained on at most, and characters taken from each.
DICTIONARY_PAGES, DICTIONARY_CHARACTERS = 400, 20_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_STEP = 64 << 10

RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, http_length long, "
           "payload binary, payload_sha1 string, problem string")


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary made from a bounded sample of pages; empty when they are too few or too small for one."""
    rows = pages.select(F.substring("html", 1, DICTIONARY_CHARACTERS)).where("html is not null").limit(DICTIONARY_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[0].encode() for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def with_revisits(pages: DataFrame) -> DataFrame:
    """Adds the payload's size and SHA-1, and ``refers_to``: the largest page_id with the same payload, if another's."""
    pages = pages.withColumns({"html": F.coalesce("html", F.lit(""))})
    pages = pages.withColumns({"_size": F.octet_length("html"), "_sha1": F.sha1("html")})
    groups = (pages.where(F.col("_size") >= REVISIT_BYTES).groupBy("_sha1")
              .agg(F.max("page_id").alias("_last"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("_last")), F.col("_last"))
    return pages.join(groups, "_sha1", "left").withColumn("refers_to", refers).drop("_last")


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(page_id, url, html: str, sha1: str, refers_to) -> bytes:
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
            "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}", f"Content-Length: {len(block)}"]
    if url:
        head.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if revisit:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes a record for every row of ``pages`` (page_id, url, html), an archive for each partition.

    A null html is an empty payload.  Rows with equal page_id and payload are
    all responses or all revisits.  Other columns aren't written.  The
    archives go through Spark's own writer, so ``path`` may be in any store that Spark
    writes to, and a task that is run again leaves one copy.
    """
    dictionary = train_dictionary(pages)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True, write_content_size=True)
        head = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary] if dictionary else []
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = zip(*(batch.column(c).slice(start, 256).to_pylist() for c in ("page_id", "url", "html", "_sha1", "refers_to")))
                yield pa.RecordBatch.from_arrays([pa.array(head + [packer.compress(_record(*r)) for r in rows], pa.binary())], ["frame"])
                head = []

    marked = with_revisits(pages).select("page_id", "url", "html", "_sha1", "refers_to")
    (marked.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", FRAME_END).option("compression", "none").text(path))


def split_frames(archive: bytes) -> Iterator[tuple[bytes, str | None]]:
    """The content of each data frame, or what is wrong with it; nothing follows a damaged frame."""
    view, at, dictionary = memoryview(archive), 0, None
    while at < len(view):
        if len(view) - at < 8:
            yield b"", "cut off in a frame's header"
            return
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_MAGIC and at == 0:
                raw = bytes(view[8:8 + size])
                if raw[:4] == zstandard.FRAME_HEADER:
                    raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
                dictionary = zstandard.ZstdCompressionDict(raw)
            at += 8 + size
            continue
        reader, parts = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(), []
        try:
            while not reader.eof and at < len(view):
                parts.append(reader.decompress(view[at:at + _STEP]))
                at += min(_STEP, len(view) - at)
        except zstandard.ZstdError as error:
            yield b"", f"damaged frame: {error}"
            return
        if not reader.eof:
            yield b"", "cut off in a frame"
            return
        at -= len(reader.unused_data)
        yield b"".join(parts), None


def parse_record(record: bytes) -> tuple:
    """The fields of RECORDS; ``problem`` says what is wrong with the record, if anything is."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    out = [fields.get(k) for k in ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")]
    length = fields.get("content-length", "")
    wrong = ("not a WARC record" if not first.startswith("WARC/1.") or not gap
             else "a required header is missing" if not (out[0] and out[1] and fields.get("warc-date"))
             else "its length isn't that of its header" if not length.isdigit() or rest[int(length):] != b"\r\n\r\n" else None)
    if wrong:
        return (*out, None, None, None, wrong)
    payload, http_length = rest[:int(length)], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        http_length = next((int(v) for k, _, v in (line.partition(b":") for line in http.split(b"\r\n")) if k.strip().lower() == b"content-length" and v.strip().isdigit()), None)
    given = fields.get("warc-payload-digest", "")
    sha1 = base64.b32decode(given[5:]).hex() if given.startswith("sha1:") and len(given) == 37 else None
    if out[1] == "response":
        if http_length is not None and http_length != len(payload):
            wrong = "the payload's length isn't that of the HTTP header"
        elif sha1 and hashlib.sha1(payload).hexdigest() != sha1:
            wrong = "the payload doesn't have its digest"
    return (*out, http_length, payload, sha1, wrong)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record of the archives in ``path``, as in RECORDS; a damaged file ends in a row with its problem.

    One task reads an archive, and holds it in memory.
    """
    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.split()[0] for f in RECORDS.split(", ")]
        for frame in frames:
            for content in frame["content"]:
                rows, size = [], 0
                for record, problem in split_frames(content):
                    rows.append((None,) * 7 + (problem,) if problem else parse_record(record))
                    size += len(record)
                    if size > 8 << 20:
                        yield pd.DataFrame(rows, columns=names).astype({"http_length": "Int64"})
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names).astype({"http_length": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(records, RECORDS)
