"""WARC 1.1 record serialization, and recovery of valid records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = rb"WARC/1\.[01]\r\n"
_POSSIBLE_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE)
_HEADER = re.compile(_VERSION_LINE + rb"((?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)++)\r\n")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_SIZE = 1 << 14


class Record(NamedTuple):
    """A valid record: its byte range, header fields keyed by lowercase name, and content block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range outside any valid record, and the validation error at its start.

    If the gap shares a gzip member with valid records, ``unpacked`` holds its decompressed bytes.
    """

    offset: int
    length: int
    problem: str
    unpacked: bytes | None = None


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and length and omitting fields set to None."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def recover_records(archive: bytes | memoryview) -> Iterator[Record | Gap]:
    """Yield the records and gaps of an uncompressed or gzipped archive, in file order.

    After a validation error, parsing resumes at the next gzip member or version line that passes
    validation. Decompressed members are scanned the same way, and all records and gaps from one
    member report that member's offset and length.
    """
    return _scan_with_recovery(archive, _read_member_or_record)


def _scan_with_recovery(
    data: bytes | memoryview,
    read_entries: Callable[[bytes | memoryview, int], tuple[list, int]],
) -> Iterator[Record | Gap]:
    position, gap = 0, None
    while position < len(data):
        try:
            entries, end = read_entries(data, position)
        except _CorruptRecordError as error:
            gap = gap or Gap(position, 0, str(error))
            match = _POSSIBLE_START.search(data, position + 1)
            position = match.start() if match else len(data)
            continue
        if gap:
            yield gap._replace(length=position - gap.offset)
        yield from entries
        position, gap = end, None
    if gap:
        yield gap._replace(length=position - gap.offset)


def _read_member_or_record(
    archive: bytes | memoryview, start: int
) -> tuple[list[Record | Gap], int]:
    """Return the entries and end offset of the gzip member or uncompressed record at ``start``."""
    if archive[start : start + len(_GZIP_MAGIC)] != _GZIP_MAGIC:
        return _read_record(archive, start)
    data, end = _inflate(archive, start)
    entries = []
    for entry in _scan_with_recovery(data, _read_record):
        if isinstance(entry, Gap):
            if entry.length == len(data):
                raise _CorruptRecordError(entry.problem)
            entry = entry._replace(
                unpacked=data[entry.offset : entry.offset + entry.length]
            )
        entries.append(entry._replace(offset=start, length=end - start))
    return entries, end


def _inflate(archive: bytes | memoryview, position: int) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(GZIP_WBITS)
    parts = []
    while not decompressor.eof:
        chunk = archive[position : position + _READ_SIZE]
        if not chunk:
            raise _CorruptRecordError("truncated gzip member")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        position += len(chunk)
    return b"".join(parts), position - len(decompressor.unused_data)


def _read_record(data: bytes | memoryview, start: int) -> tuple[list[Record], int]:
    header = _HEADER.match(data, start)
    if not header:
        raise _CorruptRecordError("no record header")
    lines = _HEADER_CONTINUATION.sub(" ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    pairs = [line.partition(":") for line in lines]
    names = [name.lower() for name, _, _ in pairs]
    # A truncated header merges with the next record's header, producing duplicate fields.
    if any(names.count(name) != 1 for name in _REQUIRED_FIELDS):
        raise _CorruptRecordError("missing or repeated field")
    fields = {
        name: value.strip() for name, (_, _, value) in zip(names, pairs, strict=True)
    }
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("unreadable length")
    end = header.end() + int(fields["content-length"])
    if data[end : end + len(_BLANK_LINE)] != _BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    block = bytes(data[header.end() : end])
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("wrong digest")
    end += len(_BLANK_LINE)
    return [Record(start, end - start, fields, block)], end


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    """Verify a block against a hex or Base32 digest. Missing digests and unknown algorithms pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
