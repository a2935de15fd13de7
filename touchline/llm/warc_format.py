"""The WARC record format (ISO 28500): serialize records and recover the valid ones from a corrupt archive."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

RECORD_END = b"\r\n\r\n"
# Maximum size of a single value in a row.
MAX_RECORD_BYTES = 2**31 - 1

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_MAX_VERSION_LINE_BYTES = len(b"WARC/1.10\r\n")
_RESYNC_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE_PATTERN.pattern
)
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_MAX_HEADER_BYTES = 2**20
_MAX_HELD_BYTES = 2**24
_INFLATE_STEP = 2**14
_TRUNCATED_MEMBER_MESSAGE = "truncated gzip member"


class Entry(NamedTuple):
    """A byte range of an archive: a record with its header ``fields`` and ``block``, or a gap with its ``problem``."""

    offset: int
    length: int
    problem: str | None = None
    fields: dict[str, str] | None = None
    block: bytes | None = None


class _CorruptArchiveError(Exception):
    """Raised when a record or gzip member fails validation."""


class _StreamBuffer:
    """Buffers a byte stream on demand, starting at ``offset``."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = iter(chunks)
        self.held = bytearray()
        self.offset = 0

    def fill(self, size: int) -> bytearray:
        while len(self.held) < size and (chunk := next(self._pieces, None)) is not None:
            self.held += chunk
        return self.held

    def drop(self, size: int) -> None:
        del self.held[:size]
        self.offset += size


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length and omitting header fields that are ``None``."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + RECORD_END


def recover_entries(archive: bytes) -> Iterator[Entry]:
    """Yield the valid records of a plain or gzipped archive and the gaps between them, covering every byte.

    After a failed check, parsing resumes at the next gzip member or version line, and everything up to the next valid
    record is reported as one gap. Entries within a valid gzip member have the member's offset and length.
    If the archive is truncated within a member, the complete records before that point are also recovered.
    """
    position, gap = 0, None
    while position < len(archive):
        try:
            if archive.startswith(_GZIP_MAGIC, position):
                chunks, end = _read_validated_member(archive, position)
                entries = _recover_member_entries(chunks)
            else:
                fields, start, end = _parse_header(archive, position)
                entries = [
                    Entry(
                        position,
                        end - position,
                        None,
                        fields,
                        _read_validated_block(archive, fields, start, end),
                    )
                ]
        except _CorruptArchiveError as error:
            gap = gap or Entry(position, 0, str(error))
            match = _RESYNC_PATTERN.search(archive, position + 1)
            position = match.start() if match else len(archive)
            continue
        if gap:
            yield gap._replace(length=position - gap.offset)
        for entry in entries:
            yield entry._replace(offset=position, length=end - position)
        position, gap = end, None
    if gap and gap.problem == _TRUNCATED_MEMBER_MESSAGE:
        yield from _recover_truncated_member(archive[gap.offset :], gap.offset)
    elif gap:
        yield gap._replace(length=position - gap.offset)


def _recover_member_entries(chunks: Iterable[bytes]) -> Iterator[Entry]:
    """Yield a member's entries with offsets into its decompressed content, buffering about one record at a time."""
    buffer, gap = _StreamBuffer(chunks), None
    while buffer.fill(_MAX_HEADER_BYTES):
        try:
            fields, start, end = _parse_header(buffer.held, 0)
            if end > MAX_RECORD_BYTES:
                raise _CorruptArchiveError("oversized record")
            block = _read_validated_block(buffer.fill(end), fields, start, end)
        except _CorruptArchiveError as error:
            gap = gap or Entry(buffer.offset, 0, str(error))
            match = _VERSION_LINE_PATTERN.search(buffer.held, 1)
            # Keep the tail of the buffer, which may be the start of a version line.
            buffer.drop(
                match.start()
                if match
                else max(1, len(buffer.held) - _MAX_VERSION_LINE_BYTES)
            )
            continue
        if gap:
            yield gap._replace(length=buffer.offset - gap.offset)
        yield Entry(buffer.offset, end, None, fields, block)
        buffer.drop(end)
        gap = None
    if gap:
        yield gap._replace(length=buffer.offset - gap.offset)


def _recover_truncated_member(member: bytes, offset: int) -> Iterator[Entry]:
    """Yield a truncated member's entries, then a possibly empty gap for the bytes after its last complete record."""

    def iter_entries() -> Iterator[Entry]:
        return _recover_member_entries(chunk for chunk, _ in _inflate_member(member, 0))

    valid_end = max(
        (entry.offset + entry.length for entry in iter_entries() if not entry.problem),
        default=0,
    )
    consumed = _compressed_size(member, valid_end)
    yield from (
        entry._replace(offset=offset, length=consumed)
        for entry in iter_entries()
        if entry.offset < valid_end
    )
    yield Entry(offset + consumed, len(member) - consumed, _TRUNCATED_MEMBER_MESSAGE)


def _compressed_size(member: bytes, size: int) -> int:
    """Return the number of compressed bytes needed to produce the first ``size`` bytes of a member's content."""
    decompressor = zlib.decompressobj(wbits=31)
    consumed = 0
    while size and (compressed := member[consumed : consumed + _INFLATE_STEP]):
        size -= len(decompressor.decompress(compressed, max_length=size))
        consumed += len(compressed) - len(decompressor.unconsumed_tail)
    return consumed


def _read_validated_member(
    archive: bytes, position: int
) -> tuple[Iterable[bytes], int]:
    """Validate a gzip member and return its decompressed chunks and end offset.

    The checksum comes last, so a member too large to buffer is decompressed twice: once to validate and once to read.
    """
    chunks, size = [], 0
    for chunk, end in _inflate_member(archive, position):
        size += len(chunk)
        if fits_in_buffer := size <= _MAX_HELD_BYTES:
            chunks.append(chunk)
        if end:
            return (
                chunks
                if fits_in_buffer
                else (data for data, _ in _inflate_member(archive, position))
            ), end
    raise _CorruptArchiveError(_TRUNCATED_MEMBER_MESSAGE)


def _inflate_member(
    archive: bytes, position: int
) -> Iterator[tuple[bytes, int | None]]:
    """Yield each decompressed chunk with the member's end offset, which is ``None`` until the member is complete."""
    decompressor = zlib.decompressobj(wbits=31)
    while not decompressor.eof and (
        compressed := archive[position : position + _INFLATE_STEP]
    ):
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error:
            raise _CorruptArchiveError("corrupt gzip member") from None
        position += len(compressed)
        yield chunk, (
            position - len(decompressor.unused_data) if decompressor.eof else None
        )


def _parse_header(
    archive: bytes | bytearray, position: int
) -> tuple[dict[str, str], int, int]:
    """Return a record's header fields, block start offset and expected end offset."""
    version = _VERSION_LINE_PATTERN.match(archive, position)
    if not version:
        raise _CorruptArchiveError("no version line")
    header_end = archive.find(b"\r\n\r\n", position, position + _MAX_HEADER_BYTES)
    if header_end < 0:
        raise _CorruptArchiveError("truncated header")
    fields = _parse_header_fields(
        archive[version.end() : header_end].decode(errors="replace")
    )
    start = header_end + 4
    return fields, start, start + int(fields["content-length"]) + len(RECORD_END)


def _read_validated_block(
    archive: bytes | bytearray, fields: dict[str, str], start: int, end: int
) -> bytes:
    if not archive.startswith(RECORD_END, end - len(RECORD_END)):
        raise _CorruptArchiveError("wrong length")
    block = bytes(memoryview(archive)[start : end - len(RECORD_END)])
    if not _digest_matches(block, fields.get("warc-block-digest", "")):
        raise _CorruptArchiveError("wrong digest")
    return block


def _parse_header_fields(header: str) -> dict[str, str]:
    """Parse fields, keyed by lowercase name. A duplicate mandatory field means a truncated header ran into the next."""
    fields = {}
    for line in header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n"):
        name, colon, value = line.partition(":")
        name = name.lower()
        if not colon or name in fields and name in _MANDATORY_FIELDS:
            raise _CorruptArchiveError("malformed header")
        fields[name] = value.strip(" \t")
    if not _MANDATORY_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptArchiveError("malformed header")
    return fields


def _digest_matches(block: bytes, expected_digest: str) -> bool:
    """Return whether the block matches a base32 or hex digest. A missing digest or unknown algorithm passes."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
