"""Write web pages to WARC archives and read them back, tolerating corrupt data.

All file I/O goes through Spark, so archives can be on any file system that Spark supports, and a
lost executor leaves no partial files.
"""

import hashlib
import logging
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from epimart.llm.frames import Lookup
from epimart.llm.warc_records import (
    GZIP_WBITS,
    Gap,
    Record,
    encode_record,
    recover_records,
)

MIN_REVISIT_BYTES = 100
FILE_MEGABYTES = 16

_MEGABYTE = 1 << 20
_COMPRESSION_LEVEL = 3
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f\s]")
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"(?im)^content-length: *([0-9]{1,18})\r?$")
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "content": pa.binary(),
    }
)

log = logging.getLogger(__name__)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_megabytes: int = FILE_MEGABYTES,
) -> None:
    """Write one gzipped record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is
    written as a response record and the rest as revisit records that refer to it. Rows with that
    same ID or a null ID are also responses. Null HTML becomes an empty payload, and a null URL
    becomes ``about:blank``. Records are dated ``captured_at``, which defaults to now. Files roll
    over at about ``file_megabytes``.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads = pages.select(
        col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    payloads = payloads.withColumn("digest", unhex(sha2("payload", 256)))
    id_ranges = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
    )
    duplicate_lookup = Lookup(
        id_ranges.where("first_id < last_id").drop("last_id"), ["digest"]
    )
    refers_to = when(col("page_id") > col("first_id"), col("first_id"))
    records = duplicate_lookup.join(payloads, "left").select(
        "page_id", "url", "payload", "digest", refers_to.alias("refers_to")
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    blocks = records.mapInArrow(partial(_encode_blocks, date=date), "block binary")
    writer = blocks.select(col("block").cast("string")).write
    writer.option("maxRecordsPerFile", file_megabytes).text(
        output_dir, "none", lineSep="\0"
    )
    _rename_archive_files(pages.sparkSession, output_dir)


def scan_archives(spark: SparkSession, path: str) -> DataFrame:
    """Scan ``.warc`` and ``.warc.gz`` files for valid records and gaps (corrupt byte ranges).

    Each row has its file's ``path``, an ``offset`` and a ``length``. Gaps are logged, and have the
    validation error in ``problem`` and their bytes in ``content``. Records have a null ``problem``
    and their payload in ``content``. A revisit has no payload, but reports the ``payload_bytes``
    and ``payload_digest`` (hex SHA-256) of the page that it ``refers_to``. Rows from the same gzip
    member share its offset and length, and any gap among them holds decompressed bytes.

    Each task loads one whole file at a time, and Spark rejects files over 2 GB.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        _scan_files, from_arrow_schema(_ENTRY_SCHEMA)
    )


def read_archives(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Return only the valid records from ``scan_archives``.

    If ``quarantine`` is set, an initial pass appends the gaps to the Parquet table at that path.
    """
    entries = scan_archives(spark, path)
    if quarantine:
        gaps = entries.where("problem IS NOT NULL")
        gaps.select("path", "offset", "length", "problem", "content").write.parquet(
            quarantine, mode="append"
        )
    return entries.where("problem IS NULL").drop("problem")


def _record_id(page_id: int | None, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest.hex()}').urn}>"


def _encode_page(page: dict, date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URL_CHARS.sub(
            lambda match: quote(match[0]), page["url"] or _NO_URL
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest'].hex()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    block = _HTTP_HEADER.format(len(page["payload"])).encode()
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["refers_to"], page["digest"])
        fields["Refers-To-Page-ID"] = page["refers_to"]
    else:
        block += page["payload"]
    return zlib.compress(encode_record(fields, block), _COMPRESSION_LEVEL, GZIP_WBITS)


def _chunk_by_megabyte(sized_items: Iterable[tuple[int, object]]) -> Iterator[list]:
    """Group items into chunks, flushing each chunk once its total size reaches one megabyte."""
    chunk, chunk_bytes = [], 0
    for size, item in sized_items:
        chunk.append(item)
        chunk_bytes += size
        if chunk_bytes >= _MEGABYTE:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    """Encode pages as blocks of gzip members, stripping each block's trailing zero byte.

    The text writer restores that byte as the line separator. A gzip member ends with its
    uncompressed size, whose last byte is zero below 16 MB. A block that ends in a larger member is
    padded with an empty member, which does not change the decompressed output.
    """
    slices = (batch.slice(i, 64) for batch in batches for i in range(0, len(batch), 64))
    members = (
        _encode_page(page, date) for pages in slices for page in pages.to_pylist()
    )
    for chunk in _chunk_by_megabyte((len(member), member) for member in members):
        if not chunk[-1].endswith(b"\0"):
            chunk.append(zlib.compress(b"", wbits=GZIP_WBITS))
        yield pa.record_batch({"block": [b"".join(chunk)[:-1]]})


def _rename_archive_files(spark: SparkSession, output_dir: str) -> None:
    """Rename the text writer's ``.txt`` output files to ``.warc.gz``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()
    )
    for status in fs.listStatus(hadoop_path(output_dir)):
        source_path = status.getPath().toString()
        if source_path.endswith(".txt"):
            target_path = hadoop_path(f"{source_path.removesuffix('.txt')}.warc.gz")
            if not fs.rename(status.getPath(), target_path):
                raise OSError(f"could not rename {source_path}")


def _scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            entries = _iter_entries(path, memoryview(content.as_buffer()).cast("B"))
            for chunk in _chunk_by_megabyte(
                (e["length"] + len(e["content"]), e) for e in entries
            ):
                yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)


def _iter_entries(path: str, archive: memoryview) -> Iterator[dict]:
    for entry in recover_records(archive):
        location = {"path": path, "offset": entry.offset, "length": entry.length}
        if isinstance(entry, Gap):
            offset, length, problem, decompressed = entry
            content = decompressed or bytes(archive[offset : offset + length])
            log.warning(
                "%s: %s at byte %d, %d bytes skipped",
                path,
                problem,
                offset,
                len(content),
            )
            yield location | {"problem": problem, "content": content}
        else:
            yield location | _record_to_row(entry)


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        match = _HTTP_LENGTH.search(http_header)
        algorithm, _, digest = (
            fields.get("warc-payload-digest", "").lower().partition(":")
        )
        size = match and int(match[1])
        digest = digest if algorithm == "sha256" else None
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_page_id(fields.get("page-id", "")),
        "refers_to": _parse_page_id(fields.get("refers-to-page-id", "")),
        "payload_bytes": size,
        "payload_digest": digest,
        "content": payload,
    }


def _parse_page_id(text: str) -> int | None:
    is_bigint = re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_bigint else None
