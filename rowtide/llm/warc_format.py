"""WARC (ISO 28500) record serialization and corruption-tolerant parsing."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_RECORD_START_BYTES = 11
_MAX_HEADER_BYTES = 2**22
_CHUNK_BYTES = 2**13
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """Header fields keyed by lowercase name, and the content block with any HTTP header removed."""

    fields: dict[str, str]
    payload: bytes


class Segment(NamedTuple):
    """A byte range of an archive, with either a valid record or a failure reason in `problem`."""

    offset: int
    length: int
    record: Record | None
    problem: str | None


class _CorruptRecordError(Exception):
    """Raised when no valid record starts at an offset. The message names the failed check."""


def encode(fields: Mapping[str, str], block: bytes, gzip_level: int | None) -> bytes:
    """Serialize one record as a gzip member, or uncompressed if `gzip_level` is None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        f"Content-Length: {len(block)}",
    ]
    record = _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])
    return (
        record
        if gzip_level is None
        else zlib.compress(record, gzip_level, _GZIP_FORMAT)
    )


def scan_archive(
    archive: BinaryIO, size: int, max_record_bytes: int
) -> Iterator[Segment]:
    """Yield a seekable archive's valid records and the gaps between them, covering every byte.

    A corrupt record's declared length cannot be trusted, so scanning resumes at the next gzip
    member or version line after its first byte. Consecutive failures merge into one gap that
    reports the first problem. Records in the same gzip member share its offset and length.
    """
    offset, gap_start, problem = 0, 0, None
    while offset < size:
        try:
            records = _read_records_at(archive, offset, max_record_bytes)
        except _CorruptRecordError as error:
            if problem is None:
                gap_start, problem = offset, str(error)
            offset = _find_next_record_start(archive, offset + 1, size)
            continue
        if problem is not None:
            yield Segment(gap_start, offset - gap_start, None, problem)
        end = archive.tell()
        yield from (Segment(offset, end - offset, record, None) for record in records)
        offset, problem = end, None
    if problem is not None:
        yield Segment(gap_start, size - gap_start, None, problem)


def _find_next_record_start(archive: BinaryIO, offset: int, size: int) -> int:
    for start in range(offset, size, _CHUNK_BYTES):
        archive.seek(start)
        match = _RECORD_START.search(
            archive.read(_CHUNK_BYTES + _MAX_RECORD_START_BYTES)
        )
        if match:
            return start + match.start()
    return size


def _read_records_at(archive: BinaryIO, offset: int, max_bytes: int) -> list[Record]:
    archive.seek(offset)
    is_gzip = archive.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    archive.seek(offset)
    if not is_gzip:
        return [_read_record(archive, max_bytes)]
    content = _decompress_member(archive, max_bytes)
    member = io.BytesIO(content)
    records = [_read_record(member, max_bytes)]
    while member.tell() < len(content):
        records.append(_read_record(member, max_bytes))
    return records


def _decompress_member(archive: BinaryIO, max_bytes: int) -> bytes:
    """Decompress the gzip member at the current position, verifying its CRC and length."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    parts = []
    remaining_bytes = max_bytes
    while not decompressor.eof:
        chunk = archive.read(_CHUNK_BYTES)
        if not chunk:
            raise _CorruptRecordError("truncated")
        try:
            parts.append(decompressor.decompress(chunk, remaining_bytes + 1))
        except zlib.error as error:
            raise _CorruptRecordError("bad_gzip") from error
        remaining_bytes -= len(parts[-1])
        if remaining_bytes < 0:
            raise _CorruptRecordError("too_large")
    archive.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(parts)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    if not _VERSION_LINE.fullmatch(stream.readline(_MAX_RECORD_START_BYTES)):
        raise _CorruptRecordError("no_version_line")
    fields, name, remaining_bytes = {}, None, _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        if not line.endswith(b"\n"):
            raise _CorruptRecordError("truncated" if remaining_bytes else "bad_header")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += " " + text.strip()
            continue
        name, colon, value = text.partition(":")
        name = name.lower()
        # A duplicate required field indicates a truncated header running into the next one.
        if not colon or (name in fields and name in _REQUIRED_FIELDS):
            raise _CorruptRecordError("bad_header")
        fields[name] = value.strip()
    if not all(name in fields for name in _REQUIRED_FIELDS):
        raise _CorruptRecordError("bad_header")
    return fields


def _read_record(stream: BinaryIO, max_bytes: int) -> Record:
    fields = _read_fields(stream)
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("bad_length")
    length = int(fields["content-length"])
    if length > max_bytes:
        raise _CorruptRecordError("too_large")
    payload = block = stream.read(length)
    if (trailer := stream.read(len(_BLANK_LINE))) != _BLANK_LINE:
        raise _CorruptRecordError(
            "truncated" if len(trailer) < len(_BLANK_LINE) else "bad_length"
        )
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], block)
    elif fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _check_digest(fields.get("warc-payload-digest", ""), payload)
    return Record(fields, payload)


def _check_digest(expected_digest: str, content: bytes) -> None:
    """Verify a hex or base32 digest. Digests with an unknown algorithm are skipped."""
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if value != digest.hex():
            if value.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
                "="
            ):
                raise _CorruptRecordError("bad_digest")
