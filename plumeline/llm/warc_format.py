"""Encoding and parsing of WARC records (ISO 28500). Content blocks are read only on demand."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa

_VERSION = "WARC/1.1"
_SKIP_CHUNK_BYTES = 1 << 20
_CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")

_GZIP_MEMBER = re.compile(rb"(\x1f\x8b\x08)")
_PLAIN_RECORD = re.compile(rb"\r\n\r\n(WARC/)")
_RECORD_HEAD = re.compile(
    rb"WARC/\d+\.\d+\r\n(?:[^\r\n]+\r\n)*?content-length:", re.IGNORECASE
)
_SEARCHED_AT_ONCE, _HEAD_BYTES = 1 << 20, 1 << 14


def encode_record(
    headers: Mapping[str, str | None], block: bytes, compress: bool
) -> bytes:
    """Serialize a record, as a separate gzip member if ``compress`` is set.

    Headers whose value is None are omitted. Control characters are percent-encoded so that a value cannot
    inject a line break.
    """
    fields = (
        f"{_escape_control_characters(name)}: {_escape_control_characters(value)}"
        for name, value in headers.items()
        if value is not None
    )
    head = "\r\n".join([_VERSION, *fields, f"Content-Length: {len(block)}", "", ""])
    record = b"".join([head.encode(), block, b"\r\n\r\n"])
    return gzip.compress(record, compresslevel=1, mtime=0) if compress else record


def split_http(headers: Mapping[str, str], block: bytes) -> tuple[bytes | None, bytes]:
    """Split a block into its HTTP head (including the blank line) and payload. Non-HTTP blocks are all payload."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    blank_line = _END_OF_HTTP_HEAD.search(block)
    end = blank_line.end() if blank_line else len(block)
    return block[:end], block[end:]


def open_records(
    file: pa.NativeFile, start: int, end: int, compressed: bool
) -> io.BufferedIOBase:
    """Open a decompressed stream of the records that start in a byte range.

    Adjacent ranges neither drop nor duplicate records. Record boundaries in the middle of a file are detected
    heuristically, and a payload that is itself an archive can cause a false match. The preceding range then
    ends mid-record, so reading it raises an error.
    """
    if (start, end) != (0, file.size()):
        aligned_start = _find_next_record(file, start, end, compressed) if start else 0
        if aligned_start is None:
            return io.BytesIO()
        aligned_end = (
            _find_next_record(file, end, file.size(), compressed) or file.size()
        )
        file = file.get_stream(aligned_start, aligned_end - aligned_start)
    return io.BufferedReader(
        pa.CompressedInputStream(file, "gzip") if compressed else file
    )


class RecordScanner:
    """Yields each record's headers with lowercase names, skipping any block the caller does not read.

    Raises ``ValueError`` if the archive is malformed or truncated.
    """

    def __init__(self, stream: io.BufferedIOBase, name: str):
        self._stream = stream
        self._name = name
        self._unread = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while line := self._stream.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(
                    f"{self._name}: expected a WARC record, found {line[:40]!r}"
                )
            headers = self._read_headers()
            if not headers.get("content-length", "").isdecimal():
                raise ValueError(f"{self._name}: a record has no valid Content-Length")
            self._unread = int(headers["content-length"])
            yield headers
            self._skip_block()

    def read_block(self) -> bytes:
        return self._take(self._unread)

    def _read_headers(self) -> dict[str, str]:
        headers, name = {}, None
        while line := self._stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if name and line[0] in " \t":
                headers[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                name, value = name.lower(), value.strip(" \t")
                headers[name] = (
                    f"{headers[name]}, {value}" if name in headers else value
                )
        return headers

    def _skip_block(self) -> None:
        """Skip the rest of the block, always reading the last byte to detect truncation."""
        if self._unread and self._stream.seekable():
            try:
                self._stream.seek(self._unread - 1, io.SEEK_CUR)
            except OSError as error:
                raise ValueError(
                    f"{self._name}: the last record is cut short"
                ) from error
            self._unread = 1
        while self._unread:
            self._take(min(self._unread, _SKIP_CHUNK_BYTES))

    def _take(self, size: int) -> bytes:
        data = self._stream.read(size)
        if len(data) < size:
            raise ValueError(f"{self._name}: the last record is cut short")
        self._unread -= size
        return data


def _find_next_record(
    file: pa.NativeFile, start: int, end: int, compressed: bool
) -> int | None:
    for offset in range(start, end, _SEARCHED_AT_ONCE):
        chunk_size = min(_SEARCHED_AT_ONCE, end - offset)
        window = file.read_at(chunk_size + _HEAD_BYTES, offset)
        for match in (_GZIP_MEMBER if compressed else _PLAIN_RECORD).finditer(window):
            head = window[match.start(1) : match.start() + _HEAD_BYTES]
            if match.start() < chunk_size and _RECORD_HEAD.match(
                _decompress_head(head) if compressed else head
            ):
                return offset + match.start(1)
    return None


def _decompress_head(member: bytes) -> bytes:
    """Decompress the start of a gzip member, or return empty bytes if the magic number was a false match."""
    try:
        return zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(member, _HEAD_BYTES)
    except zlib.error:
        return b""


def _escape_control_characters(text: str) -> str:
    return _CONTROL_CHARACTERS.sub(lambda match: quote(match[0]), text)
