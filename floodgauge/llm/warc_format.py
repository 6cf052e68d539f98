"""Low-level WARC format handling: encode records and recover valid records from corrupt files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

from floodgauge.llm.gzip_member import GzipMember

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_PATTERN.pattern)
_START_BYTES = len(b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 1 << 26
_READ_BYTES = 1 << 13


class Record(NamedTuple):
    """A validated WARC record and its byte range in the file."""

    start: int
    end: int
    headers: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the first validation error found in it."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation."""


def compute_digest(content: bytes) -> str:
    """Return the Base32 SHA-1 digest with its algorithm prefix, as used in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, as its own gzip member if ``compress``. Null headers are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    return gzip.compress(record, compresslevel=4, mtime=0) if compress else record


def recover_records(
    file: BinaryIO, size: int, max_record_bytes: int
) -> Iterator[Record | Gap]:
    """Yield a file's valid records and the gaps between them, in file order.

    After a validation error, scanning resumes at the next byte because the declared length may be
    corrupt. Each subsequent gzip magic number or version line is tried until one starts a valid
    record; failed candidates are merged into the same gap.

    A gzip member may contain any number of records, and ``max_record_bytes`` applies to each. If
    such a member is corrupt, records before the corruption are recovered if their digests verify.
    """
    position, gap = 0, None
    while position < size:
        try:
            entries, end = _read_at(file, position, size, max_record_bytes)
        except _CorruptRecordError as error:
            gap = gap or Gap(position, size, str(error))
            position = _find_next_record_start(file, position + 1, size)
            continue
        if gap:
            yield gap._replace(end=position)
        yield from entries
        position, gap = end, None
    if gap:
        yield gap


def _find_next_record_start(
    file: BinaryIO,
    position: int,
    size: int,
    pattern: re.Pattern = _RECORD_START_PATTERN,
) -> int:
    for start in range(position, size, _READ_BYTES):
        file.seek(start)
        if match := pattern.search(file.read(_READ_BYTES + _START_BYTES)):
            return start + match.start()
    return size


def _read_at(
    file: BinaryIO, start: int, size: int, max_record_bytes: int
) -> tuple[Iterable[Record | Gap], int]:
    """Read the record or gzip member at ``start`` and return its entries and the next offset."""
    file.seek(start)
    prefix = file.read(_START_BYTES)
    if _VERSION_PATTERN.match(prefix):
        record = _read_record(file, start, size, max_record_bytes)
        return [record], record.end
    if not prefix.startswith(_GZIP_MAGIC):
        raise _CorruptRecordError("no record start")
    member = GzipMember(file, start)
    entries, end = _read_member_records(member, max_record_bytes), member.end
    if member.fault:
        entries, end = _recover_corrupt_member(member, max_record_bytes)
    return (entry._replace(start=start, end=end) for entry in entries), end


def _read_member_records(
    member: GzipMember, max_record_bytes: int
) -> Iterable[Record | Gap]:
    content = member.open()
    if (
        _find_next_record_start(content, 0, member.size, _VERSION_PATTERN)
        == member.size
    ):
        return [Gap(0, member.size, "no record start")]
    return recover_records(content, member.size, max_record_bytes)


def _recover_corrupt_member(
    member: GzipMember, max_record_bytes: int
) -> tuple[Iterable[Record | Gap], int]:
    """Return the entries through the last verified record, and that record's end file offset."""
    verified_ranges = (
        (entry.start, entry.end)
        for entry in _read_member_records(member, max_record_bytes)
        if _is_verified_record(entry)
    )
    last_range = max(verified_ranges, default=None)
    # For a single-record member, the gzip checksum is part of that record's validation.
    if last_range in (None, (0, member.size)):
        raise _CorruptRecordError(member.fault)
    recovered = (
        (
            entry
            if _is_verified_record(entry)
            else Gap(entry.start, entry.end, member.fault)
        )
        for entry in _read_member_records(member, max_record_bytes)
        if entry.end <= last_range[1]
    )
    return recovered, member.end_of(last_range[1])


def _is_verified_record(entry: Record | Gap) -> bool:
    """Return whether ``entry`` is a record whose digest was verified."""
    if isinstance(entry, Gap):
        return False
    declared_digest = entry.headers.get("warc-block-digest")
    if declared_digest is None and entry.headers["warc-type"] != "revisit":
        declared_digest = entry.headers.get("warc-payload-digest")
    return (declared_digest or "").lower().partition(":")[0] in _DIGEST_ALGORITHMS


def _read_record(
    file: BinaryIO, start: int, size: int, max_record_bytes: int
) -> Record:
    headers = _read_headers(file)
    length = int(headers["content-length"])
    if file.tell() + length + len(_BLANK_LINE) > size:
        raise _CorruptRecordError("truncated")
    if length > max_record_bytes:
        raise _CorruptRecordError("too large")
    block = file.read(length)
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # The block digest already covers the payload. A revisit record's payload digest refers to a
    # payload stored elsewhere, so it cannot be verified here.
    if "warc-block-digest" in headers:
        _check_digest(headers["warc-block-digest"], block)
    elif "warc-payload-digest" in headers and headers["warc-type"] != "revisit":
        _check_digest(headers["warc-payload-digest"], payload)
    return Record(start, file.tell(), headers, payload)


def _read_headers(file: BinaryIO) -> dict[str, str]:
    headers = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := file.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        # A truncated header runs into the version line of the next record.
        if not line.endswith(b"\r\n") or _VERSION_PATTERN.match(line[-_START_BYTES:]):
            raise _CorruptRecordError("malformed header")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            headers[name] += " " + text.strip()
        elif ":" in text:
            raw_name, _, value = text.partition(":")
            name = raw_name.lower()
            headers[name] = value.strip()
        else:
            raise _CorruptRecordError("malformed header")
    if not all(map(headers.get, _MANDATORY_HEADERS)):
        raise _CorruptRecordError("missing header")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("malformed header")
    return headers


def _check_digest(declared_digest: str, content: bytes) -> None:
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, content).digest()
        encoded_digests = actual.hex(), base64.b32encode(
            actual
        ).decode().lower().rstrip("=")
        if value.rstrip("=") not in encoded_digests:
            raise _CorruptRecordError("digest mismatch")
