"""Serialise and parse WARC 1.1 records, either uncompressed or as one gzip member per record."""

from __future__ import annotations

import io
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class WarcRecord(NamedTuple):
    """Header fields keyed by lowercase name, the content block, and the next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialise a record, omitting any ``fields`` whose value is None."""
    header_fields = {**fields, "Content-Length": len(block)}
    header = "\r\n".join(
        f"{name}: {value}" for name, value in header_fields.items() if value is not None
    )
    record = (
        _VERSION_LINES[-1]
        + header.encode()
        + _RECORD_TERMINATOR
        + block
        + _RECORD_TERMINATOR
    )
    if not compress:
        return record
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def parse_record(
    archive: BinaryIO, offset: int, size: int, with_block: bool
) -> WarcRecord | None:
    """Parse the record at ``offset`` in an archive of ``size`` bytes; return None if invalid."""
    archive.seek(offset)
    is_gzip = archive.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    if not is_gzip:
        # A record must follow a blank line, so one can't start inside another's header. No line
        # is therefore read twice, however many false matches a payload contains.
        archive.seek(max(offset - len(_RECORD_TERMINATOR), 0))
        is_valid_start = (
            not offset or archive.read(len(_RECORD_TERMINATOR)) == _RECORD_TERMINATOR
        )
        return _parse_plain(archive, size, with_block) if is_valid_start else None
    archive.seek(offset)
    content, successor = _inflate_member(archive)
    record = _parse_plain(io.BytesIO(content), len(content), with_block)
    if record is None or record.successor != len(content):
        return None
    return record._replace(successor=successor)


def _parse_plain(stream: BinaryIO, size: int, with_block: bool) -> WarcRecord | None:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return None
    fields = _parse_fields(stream)
    raw_length = fields.get("content-length", "")
    if not (raw_length.isascii() and raw_length.isdigit() and len(raw_length) < 20):
        return None
    length = int(raw_length)
    block_end = stream.tell() + length
    if block_end + len(_RECORD_TERMINATOR) > size:
        return None
    block = stream.read(length) if with_block else b""
    stream.seek(block_end)
    return (
        WarcRecord(fields, block, block_end + len(_RECORD_TERMINATOR))
        if stream.read(len(_RECORD_TERMINATOR)) == _RECORD_TERMINATOR
        else None
    )


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the blank line; return an empty dict if the header is malformed."""
    fields: dict[str, str] = {}
    name = ""
    while True:
        line = stream.readline().decode(errors="replace")
        if line == "\r\n":
            return fields
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r\n")
        elif ":" in line and line.endswith("\r\n"):
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t\r\n")
        else:
            return {}


def _inflate_member(archive: BinaryIO) -> tuple[bytes, int]:
    """Decompress one gzip member and return its content and end offset.

    The content is empty if the member is corrupt, truncated or clearly not a WARC record.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        chunk = archive.read(2**13)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            return b"", archive.tell()
        if not chunk or not PLAIN_MAGIC.startswith(content[: len(PLAIN_MAGIC)]):
            return b"", archive.tell()
    return bytes(content), archive.tell() - len(decompressor.unused_data)
