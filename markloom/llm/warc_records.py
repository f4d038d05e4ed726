"""Parse and serialise WARC records (ISO 28500): a version line, named fields, a blank line, a block and two CRLFs."""

from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

CRLF = b"\r\n"
MAX_HEADER_BYTES = 1 << 24
READ_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when the next record in the stream is malformed or truncated."""


class Record(NamedTuple):
    """A WARC record: raw header including the trailing blank line, fields by lowercase name, and content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        return b"".join([self.header, self.block, CRLF, CRLF])

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP headers stripped if it is an HTTP message."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(CRLF + CRLF)[2]
        return self.block


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting fields that are None. Field values must not contain line breaks."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = "".join(["WARC/1.1\r\n", *lines, f"Content-Length: {len(block)}\r\n\r\n"])
    return b"".join([header.encode(), block, CRLF, CRLF])


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream. Blocks are read by Content-Length, so they may contain any bytes."""
    while line := stream.readline(MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("A record does not begin with a version line.")
        header, fields = _read_header(stream, line)
        length = fields.get("content-length", "")
        if not (length.isascii() and length.isdigit() and len(length) < 20):
            raise CorruptArchiveError("A record has no usable Content-Length.")
        yield Record(header, fields, _read_block(stream, int(length)))


def _read_header(stream: BinaryIO, version_line: bytes) -> tuple[bytes, dict[str, str]]:
    header = bytearray(version_line)
    fields = {}
    name = None
    while True:
        line = stream.readline(MAX_HEADER_BYTES)
        header += line
        if not line.endswith(b"\n") or len(header) > MAX_HEADER_BYTES:
            raise CorruptArchiveError("A record's header does not end.")
        if line in (CRLF, b"\n"):
            return bytes(header), fields
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += " " + text.strip()
        else:
            raw_name, _, value = text.partition(":")
            name = raw_name.strip().lower()
            fields[name] = value.strip()


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a content block in chunks, so that a corrupt length cannot trigger a huge upfront allocation."""
    chunks = []
    while length > 0:
        if not (chunk := stream.read(min(length, READ_BYTES))):
            raise CorruptArchiveError("The stream ends inside a record.")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
