"""Web archive record formats: legacy ARC (versions 1 and 2) and WARC 1.1 (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple

# Header line patterns by ARC version. Old crawlers left unescaped spaces in URLs and content types.
_ARC_HEADER_PREFIX = (
    r"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<content_type>.+?)"
)
ARC_HEADER_PATTERNS = {
    1: re.compile(rf"{_ARC_HEADER_PREFIX} (?P<length>\d{{1,18}})"),
    2: re.compile(
        rf"{_ARC_HEADER_PREFIX} (?P<status>\d+|-) \S+ \S+ (?P<offset>\d+|-) \S+ (?P<length>\d{{1,18}})"
    ),
}

MAX_HEADER_BYTES = 2**16
READ_CHUNK_BYTES = 2**24

HTTP_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")


class ArcRecord(NamedTuple):
    """A parsed ARC record, or an error record with `problem` set. `date` uses the WARC date format."""

    url: str | None = None
    ip: str | None = None
    date: str | None = None
    content_type: str | None = None
    content: bytes = b""
    problem: str | None = None

    @property
    def describes_file(self) -> bool:
        """Whether this is a version block, the first record of every ARC file."""
        return self.url is not None and self.url.startswith("filedesc:")


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records from one or more concatenated ARC files, resuming at the next header after corrupt data."""
    version, is_resyncing = None, False
    try:
        while raw_line := stream.readline(MAX_HEADER_BYTES):
            line = raw_line.decode(errors="replace").strip()
            header = _parse_arc_header(line, version)
            if header is None:
                if line and not is_resyncing:
                    is_resyncing = True
                    yield ArcRecord(problem=f"not a record header: {line[:200]}")
                continue
            record, length = header
            record, is_resyncing = (
                record._replace(content=_read_up_to(stream, length)),
                False,
            )
            if len(record.content) < length:
                yield ArcRecord(
                    record.url,
                    problem=f"{length} bytes declared, {len(record.content)} found",
                )
            elif record.describes_file:
                version = {b"1 ": 1, b"2 ": 2}.get(record.content[:2])
                yield (
                    record
                    if version
                    else ArcRecord(record.url, problem="unknown ARC version")
                )
            elif stream.readline(MAX_HEADER_BYTES).strip():
                is_resyncing = True
                yield ArcRecord(
                    record.url,
                    problem=f"the record does not end after its {length} declared bytes",
                )
            else:
                yield record
    except OSError as error:
        # Errors other than decompression failures may be transient, so fail the task and let Spark retry.
        if not re.search("inflate|compressed stream", str(error)):
            raise
        yield ArcRecord(problem=f"the rest cannot be decompressed: {error}")


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and content block. Raise on corrupt data."""
    while line := stream.readline(MAX_HEADER_BYTES):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = _read_up_to(stream, int(fields["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(
                f"record {fields.get('warc-record-id')} does not have its declared length"
            )
        yield fields, block


def encode_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode a WARC record as one gzip member, adding the block digest and length. Null fields are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip_member(f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n")


def gzip_member(data: bytes) -> bytes:
    """Compress data into a gzip member that can be appended to a file and decompressed independently."""
    return zlib.compress(data, level=1, wbits=31)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (with the status line) and payload. Non-HTTP content is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    terminator = HTTP_HEADER_TERMINATOR.search(block)
    return (
        (block[: terminator.end()], block[terminator.end() :])
        if terminator
        else (block, b"")
    )


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used by web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _parse_arc_header(line: str, version: int | None) -> tuple[ArcRecord, int] | None:
    # A version block's header precedes the version it declares, so try both formats.
    versions = (2, 1) if line.startswith("filedesc:") else (version,) if version else ()
    match = next(
        filter(
            None,
            (ARC_HEADER_PATTERNS[candidate].fullmatch(line) for candidate in versions),
        ),
        None,
    )
    if match is None:
        return None
    digits = match["date"].ljust(14, "0")
    try:
        date = f"{datetime.fromisoformat(f'{digits[:8]}T{digits[8:]}').isoformat()}Z"
    except ValueError:
        return None
    url = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", match["url"])
    ip = None if match["ip"] in ("-", "0.0.0.0") else match["ip"]
    return ArcRecord(url, ip, date, " ".join(match["content_type"].split())), int(
        match["length"]
    )


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so that a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
