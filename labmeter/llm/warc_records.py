"""Single records of the WARC 1.1 format (ISO 28500), as the tasks write and read them."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 1 << 13
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"


class WarcRecord(NamedTuple):
    """A record with lower-case field names, and the bytes of its file that it takes up."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int

    @property
    def http_head(self) -> bytes:
        """The status line and headers with the blank line after them, if the block is an HTTP message."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return b""
        end = self.block.find(_HEADER_TERMINATOR)
        return self.block if end < 0 else self.block[: end + len(_HEADER_TERMINATOR)]

    @property
    def payload(self) -> bytes:
        return self.block[len(self.http_head) :]


def escape_uri(uri: str) -> str:
    """Percent-encode what a URI may not hold, which includes anything that could end a header line."""
    return quote(uri, safe=_URI_SAFE_CHARS)


def pack(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """A record as a gzip member of its own, so that readers can seek to it. Null fields are left out."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(head + block + _HEADER_TERMINATOR, level, _GZIP_WBITS)


def to_gzip_member(stored: bytes, level: int) -> bytes:
    """A record's stored bytes as a gzip member, which they may be already."""
    return (
        stored
        if stored.startswith(_GZIP_MAGIC)
        else zlib.compress(stored, level, _GZIP_WBITS)
    )


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Stream the records of a seekable file that is plain or has one gzip member per record.

    Raises ``ValueError`` for anything else, and for a record that is cut off.
    """
    while True:
        offset = file.tell()
        data = file.read(_READ_BYTES)
        if not data:
            return
        if data.startswith(_GZIP_MAGIC):
            data, length = _decompress_member(file, data)
            fields, start, end = _parse_header(data)
            if data[end:].strip():
                raise ValueError(
                    f"the gzip member at byte {offset} holds more than one WARC record"
                )
        else:
            while (
                _HEADER_TERMINATOR not in data
                and data.startswith(b"WARC/")
                and (more := file.read(_READ_BYTES))
            ):
                data += more
            fields, start, end = _parse_header(data)
            length = end + len(_HEADER_TERMINATOR)
            data += file.read(max(0, length - len(data)))
        if len(data) < end:
            raise ValueError(f"the WARC record at byte {offset} is cut off")
        file.seek(offset + length)
        yield WarcRecord(fields, data[start:end], offset, length)


def _decompress_member(file: BinaryIO, data: bytes) -> tuple[bytes, int]:
    """The content and the stored length of the gzip member that begins with ``data``."""
    member = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    length = 0
    while data:
        parts.append(member.decompress(data))
        length += len(data) - len(member.unused_data)
        if member.eof:
            return b"".join(parts), length
        data = file.read(_READ_BYTES)
    raise ValueError("a gzip member is cut off")


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int]:
    """A record's fields, and where its block starts and ends."""
    size = data.find(_HEADER_TERMINATOR)
    if size < 0 or not data.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    unfolded = (
        data[:size]
        .decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in lines}
    start = size + len(_HEADER_TERMINATOR)
    return fields, start, start + int(fields["content-length"])
