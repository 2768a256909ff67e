"""Read and write WARC 1.1 records, one gzip member per record, with reads starting at any byte offset."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_READ_BYTES = 1 << 14
# Deflate stores incompressible data verbatim, in blocks of at most this many bytes.
_MAX_STORED_BLOCK_BYTES = 65_535


class WarcRecord(NamedTuple):
    """A WARC record and the byte offsets of its gzip member. Header field names are lowercased."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block, stripping the HTTP headers if it is an HTTP message."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return self.block
        headers_end = re.search(rb"\r?\n\r?\n", self.block)
        return self.block[headers_end.end() :] if headers_end else b""


def compress_record(
    fields: Mapping[str, object], block: bytes, level: int = 4
) -> bytes:
    """Serialize a record as a gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(header + _BLANK_LINE + block + _BLANK_LINE, level, mtime=0)


def read_records_in_range(
    file: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[WarcRecord]:
    """Yield the records that start in the byte range ``[start, end)``, even if they extend past ``end``.

    Corruption raises an OSError in at least one range of the file, so records are never silently dropped.
    """
    offset = (
        next(
            (
                pos
                for pos in _find_candidate_offsets(file, start, end)
                if _starts_record_chain(file, file_size, pos)
            ),
            end,
        )
        if start
        else 0
    )
    if offset >= end:
        return
    while offset < end and (record := _read_record_at(file, offset)):
        yield record
        offset = record.end
    if not _starts_record_chain(file, file_size, offset):
        raise OSError(f"damaged WARC record at or soon after byte {offset}")


def _find_candidate_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, _READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1)
        yield from (
            chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
        )


def _starts_record_chain(file: BinaryIO, file_size: int, offset: int) -> bool:
    """Return whether consecutive valid records from ``offset`` reach EOF or span more than one stored block.

    This rules out false matches on an archive nested inside a record's payload.
    """
    target_offset = min(file_size, offset + _MAX_STORED_BLOCK_BYTES + 1)
    while offset < target_offset and (record := _read_record_at(file, offset)):
        offset = record.end
    return offset >= target_offset


def _read_record_at(file: BinaryIO, offset: int) -> WarcRecord | None:
    """Return the record at ``offset``, or None if its gzip header, checksum, WARC header or length is invalid."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    member = bytearray()
    while not decompressor.eof:
        chunk = file.read(_READ_BYTES)
        try:
            member += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk or not _VERSION_PREFIX.startswith(member[: len(_VERSION_PREFIX)]):
            return None
    header, _, body = bytes(member).partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not _MANDATORY_FIELDS <= fields.keys()
        or not fields["content-length"].isdecimal()
    ):
        return None
    content_length = int(fields["content-length"])
    if body[content_length:] != _BLANK_LINE:
        return None
    return WarcRecord(
        offset,
        file.tell() - len(decompressor.unused_data),
        fields,
        body[:content_length],
    )
