"""Serialize and parse WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS

_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
# Archives store HTTP messages verbatim, and some servers end lines with a bare LF.
_HTTP_HEAD_END = re.compile(rb"\n\r?\n|\Z")
_CHUNKED_HEADER = re.compile(
    rb"\ntransfer-encoding:[ \t]*chunked[ \t]*\r?\n", re.IGNORECASE
)
_CHUNK_SIZE = re.compile(rb"\r?\n([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*|\r?)\n")
_TRAILERS = re.compile(rb"(?:[\w-]+:[^\n]*\n)*\r?\n")
_INFLATE_BYTES = 4096
_BUFFER_BYTES = 1 << 20


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def open_archive(path: str) -> BinaryIO:
    """Open an archive as a buffered, seekable stream."""
    file_system, file_path = resolve_file_system(path)
    return io.BufferedReader(file_system.open_input_file(file_path), _BUFFER_BYTES)


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def escape_header_url(url: str) -> str:
    """Percent-encode spaces and control characters so the URL stays on one header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def plain_record_end(stream: BinaryIO, file_size: int) -> int | None:
    """Return the end offset of the complete record at the current position, or None if absent."""
    # Every record except the first follows a blank line. Headers also end at a blank line, so no
    # header line is read for two candidates, however many version strings a payload contains.
    if start := stream.tell():
        stream.seek(max(start - len(_BLANK_LINE), 0))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            return None
    fields = _read_header(stream)
    if fields is None:
        return None
    end = stream.tell() + int(fields["content-length"]) + len(_BLANK_LINE)
    if end > file_size:
        return None
    stream.seek(end - len(_BLANK_LINE))
    return end if stream.read(len(_BLANK_LINE)) == _BLANK_LINE else None


def gzip_record_end(stream: BinaryIO, file_size: int) -> int | None:
    """Like :func:`plain_record_end`, but decompress a gzip member to find where it ends."""
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    prefix = b""
    while (
        not decompressor.eof
        and stream.tell() < file_size
        and PLAIN_MAGIC.startswith(prefix)
    ):
        try:
            decompressed = decompressor.decompress(stream.read(_INFLATE_BYTES))
        except zlib.error:
            return None
        prefix += decompressed[: len(PLAIN_MAGIC) - len(prefix)]
    if decompressor.eof and prefix == PLAIN_MAGIC:
        return stream.tell() - len(decompressor.unused_data)
    return None


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes] | None]:
    """Yield the header fields and payload of each record in uncompressed data or a gzip member.

    Field names are lowercased, and the payload of an HTTP message is its body. On a malformed or
    truncated record, yield None and stop.
    """
    if data.startswith(GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_WINDOW)
    stream = io.BytesIO(data)
    while stream.tell() < len(data):
        fields = _read_header(stream)
        block = stream.read(int(fields["content-length"])) if fields else b""
        if fields is None or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            yield None
            return
        is_http = fields.get("content-type", "").startswith("application/http")
        yield fields, _extract_http_body(block) if is_http else block


def _extract_http_body(message: bytes) -> bytes:
    """Return the HTTP message body, decoding chunked transfer encoding if present.

    Some crawlers dechunk the body but keep the header, or truncate the download. A body that is not
    a complete sequence of chunks is therefore returned unchanged.
    """
    body_start = _HTTP_HEAD_END.search(message).end()
    if _CHUNKED_HEADER.search(message, 0, body_start):
        # Every chunk size follows a newline, so start at the newline that ends the headers.
        chunks, offset = [], body_start - 1
        while size_match := _CHUNK_SIZE.match(message, offset):
            size = int(size_match[1], 16)
            if not size:
                is_complete = _TRAILERS.fullmatch(message, size_match.end())
                return b"".join(chunks) if is_complete else message[body_start:]
            offset = size_match.end() + size
            chunks.append(message[size_match.end() : offset])
    return message[body_start:]


def _read_header(stream: BinaryIO) -> dict[str, str] | None:
    if stream.read(len(_VERSIONS[0])) not in _VERSIONS:
        return None
    field_lines, name = {}, None
    while line := stream.readline().decode(errors="replace"):
        if line == "\r\n":
            fields = {field: " ".join(values) for field, values in field_lines.items()}
            return (
                fields
                if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
                else None
            )
        if name and line.startswith((" ", "\t")):
            field_lines[name].append(line.strip(" \t\r\n"))
            continue
        name, colon, value = line.partition(":")
        if not colon:
            return None
        name = name.lower()
        field_lines[name] = [value.strip(" \t\r\n")]
    return None
