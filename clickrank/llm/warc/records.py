"""Serialize and parse WARC records in uncompressed and gzipped files."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

_CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3
_CHUNK_BYTES = 1 << 16
_HEADER_CHUNK_BYTES = 1 << 10
_MAX_HEADER_LINE = 1 << 26

# Gzip member header with one extra field, "ML", followed by its four-byte value: the member length.
# The field guarantees one record per member and lets a reader seek past it. Other readers ignore
# the field.
_SIZED_MEMBER = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x08\x00ML\x04\x00"
)

# Header values keyed by lowercase field name.
Headers = Mapping[str, str]


class MalformedArchive(ValueError):
    """Raised when a file contains invalid or truncated WARC records."""


class Record(NamedTuple):
    """A parsed record: its byte offset (or its gzip member's), headers and content block, if read."""

    offset: int
    headers: Headers
    block: bytes | None


def encode_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, as a separate gzip member if `compress` is set.

    Control characters in header values are percent-encoded, since a line break would end the
    header.
    """
    header_lines = [
        f"{name}: {_escape_control_chars(str(value))}"
        for name, value in headers.items()
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}"]
    ).encode()
    record = b"".join([header_bytes, 2 * _CRLF, block, 2 * _CRLF])
    if not compress:
        return record
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    member_body = compressor.compress(record) + compressor.flush() + trailer
    return (
        _SIZED_MEMBER
        + struct.pack("<I", len(_SIZED_MEMBER) + 4 + len(member_body))
        + member_body
    )


def read_records(
    file: BinaryIO, header_filter: Callable[[Headers], bool], include_blocks: bool
) -> Iterator[Record]:
    """Yield the records of a seekable file that match `header_filter`.

    The file may be uncompressed, gzipped per record or gzipped as a whole. Headers are parsed
    first. Unneeded blocks are skipped with a seek where possible, and are otherwise decompressed
    in chunks and discarded.
    """
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    is_compressed = file.read(2) == _GZIP_MAGIC
    offset = 0
    while file.seek(offset) < file_size:
        prefix = file.read(len(_SIZED_MEMBER) + 4)
        has_member_length = prefix.startswith(_SIZED_MEMBER)
        file.seek(offset)
        stream = (
            io.BufferedReader(_GzipMemberReader(file), _HEADER_CHUNK_BYTES)
            if is_compressed
            else file
        )
        while (headers := _read_headers(stream)) is not None:
            content_length = int(headers["content-length"])
            is_match = header_filter(headers)
            block = (
                _read_exactly(stream, content_length)
                if is_match and include_blocks
                else None
            )
            if is_match:
                yield Record(offset, headers, block)
            if block is None and has_member_length:
                file.seek(
                    offset + max(len(prefix), int.from_bytes(prefix[-4:], "little"))
                )
                break
            _skip_block(stream, content_length if block is None else 0)
            if not is_compressed:
                break
        offset = file.tell()
    if offset > file_size:
        raise MalformedArchive("the file ends inside a record")


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its headers (including the start line) and its raw body."""
    blank_line = re.search(rb"\r?\n\r?\n|\Z", block)
    return block[: blank_line.start()].decode("latin-1"), block[blank_line.end() :]


def _escape_control_chars(value: str) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", value)


def _read_headers(stream: BinaryIO) -> Headers | None:
    """Parse the next record's headers, or return None at EOF. Repeated fields are comma-joined."""
    lines = iter(lambda: stream.readline(_MAX_HEADER_LINE), b"")
    version = next((line for line in lines if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise MalformedArchive(f"a record starts with {version[:20]!r}")
    headers, name = {}, None
    for line in lines:
        text = line.decode(errors="replace").strip(" \t\r\n")
        if not text:
            break
        if name and line.startswith((b" ", b"\t")):
            headers[name] += f" {text}"
        else:
            name, _, value = text.partition(":")
            name, value = name.lower(), value.lstrip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise MalformedArchive("a record has no valid Content-Length")
    return headers


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    content = stream.read(length)
    if len(content) < length:
        raise MalformedArchive("the file ends inside a record")
    return content


def _skip_block(stream: BinaryIO, length: int) -> None:
    """Skip the remaining `length` bytes of a block and the two line breaks that end the record."""
    if stream.seekable():
        stream.seek(length, io.SEEK_CUR)
    else:
        for bytes_skipped in range(0, length, _CHUNK_BYTES):
            _read_exactly(stream, min(_CHUNK_BYTES, length - bytes_skipped))
    if (stream.readline(2) + stream.readline(2)).strip():
        raise MalformedArchive("a record is longer than its Content-Length")


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the gzip member at the current file position.

    Once the member is fully read, the file is positioned immediately after it.
    """

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                min(len(buffer), _CHUNK_BYTES)
            )
            content = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not content:
                raise MalformedArchive("the file ends inside a gzip member")
        buffer[: len(content)] = content
        return len(content)
