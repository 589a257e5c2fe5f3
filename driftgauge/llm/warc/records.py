"""Encode and parse WARC records, either uncompressed or as gzip members."""

import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa

Headers = dict[str, str]

_READ_BYTES = 1 << 12
_DISCARD_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 26
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")

# A gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes.
# Standard gzip readers ignore it; ours uses it to skip a record without decompressing it.
_SKIPPABLE_HEADER_FORMAT = "<4sI2s6sII"
_SKIPPABLE_HEADER_BYTES = struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"


def encode_record(headers: Mapping[str, str], block: bytes, level: int | None) -> bytes:
    """Encode a record as its own gzip member, or uncompressed if ``level`` is None."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = (
        f"{_escape_newlines(name)}: {_escape_newlines(value)}\r\n"
        for name, value in fields.items()
    )
    record = b"".join(
        [f"WARC/1.1\r\n{''.join(lines)}\r\n".encode(), block, b"\r\n\r\n"]
    )
    if level is None:
        return record
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _SKIPPABLE_HEADER_BYTES + len(compressed) + len(trailer)
    header = _GZIP_WITH_EXTRA, 0, b"\x00\xff", _SKIP_FIELD, size, len(record)
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, *header) + compressed + trailer


def read_records(
    file: pa.NativeFile, predicate: Callable[[Headers], bool], include_blocks: bool
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield records whose headers satisfy ``predicate``, skipping the blocks of all others.

    Header names are lowercased, and the values of a repeated header are joined by commas. Raises
    ValueError if the file is truncated or is not a WARC archive.
    """
    is_compressed = file.read_at(2, 0) == _GZIP_WITH_EXTRA[:2]
    reader = (_GzipMemberReader if is_compressed else _UncompressedReader)(file)
    while (raw_headers := reader.read_head()) is not None:
        headers = _parse_headers(raw_headers)
        is_match = predicate(headers)
        length = int(headers["content-length"])
        block = (
            reader.read(length) if is_match and include_blocks else reader.skip(length)
        )
        if is_match:
            yield headers, block


def split_http(headers: Headers, block: bytes) -> tuple[bytes | None, bytes]:
    """Split a block into its HTTP header section (None if absent) and its undecoded payload."""
    if not headers.get("content-type", "").startswith("application/http"):
        return None, block
    separator = _BLANK_LINE.search(block)
    return (
        (block[: separator.start()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def _escape_newlines(text: str) -> str:
    return text.replace("\r", "%0D").replace("\n", "%0A")


def _parse_headers(raw_headers: bytes) -> Headers:
    version, *lines = _HEADER_FOLD.sub(" ", raw_headers.decode(errors="replace")).split(
        "\n"
    )
    headers: Headers = {}
    for line in lines:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t\r")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"Not the head of a WARC record: {raw_headers[:80]!r}")
    return headers


class _UncompressedReader:
    """Sequential reader with a small lookahead buffer, backed by large file reads."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0
        self._page, self._page_start = b"", 0
        self._ahead = bytearray()

    def read_head(self) -> bytes | None:
        """Read the next record's header lines, or return None at end of file."""
        while not self._ahead.strip(b"\r\n"):
            self._ahead.clear()
            if not self._fill():
                return None
        self._ahead = self._ahead.lstrip(b"\r\n")
        search_offset = 0
        while not (separator := _BLANK_LINE.search(self._ahead, search_offset)):
            search_offset = max(len(self._ahead) - 3, 0)
            if search_offset > _MAX_HEADER_BYTES or not self._fill():
                raise ValueError("A record's headers have no end.")
        return self.read(separator.end())[: separator.start()]

    def read(self, length: int) -> bytes:
        """Read exactly ``length`` bytes."""
        while len(self._ahead) < length:
            if not self._fill():
                raise ValueError("The archive ends within a record.")
        data = bytes(self._ahead[:length])
        del self._ahead[:length]
        return data

    def skip(self, length: int) -> None:
        """Skip the next ``length`` bytes."""
        self._seek(self._position + max(length - len(self._ahead), 0))
        del self._ahead[:length]

    def _fill(self) -> bool:
        data = self._peek()
        self._position += len(data)
        self._ahead += data
        return bool(data)

    def _peek(self) -> bytes:
        start = self._position
        end = min(self._position + _READ_BYTES, self._size)
        if end > self._page_start + len(self._page):
            self._page, self._page_start = (
                self._file.read_at(_DISCARD_BYTES, start),
                start,
            )
        return self._page[start - self._page_start : end - self._page_start]

    def _seek(self, position: int) -> None:
        if position > self._size:
            raise ValueError("The archive ends within a record.")
        self._position = position


class _GzipMemberReader(_UncompressedReader):
    """Sequential reader that decompresses gzip members on demand."""

    # Enough for the headers of most records.
    _FIRST_BYTES = 768

    def __init__(self, file: pa.NativeFile):
        super().__init__(file)
        self._inflater = None
        self._member_end = self._uninflated = 0

    def skip(self, length: int) -> None:
        """Skip a block, seeking to the member's end if known and only line endings follow."""
        if (
            self._inflater
            and self._member_end
            and 0 <= self._left_in_member() - length <= 4
        ):
            self._seek(self._member_end)
            self._inflater = None
            self._ahead.clear()
            return
        for offset in range(0, length, _DISCARD_BYTES):
            self.read(min(length - offset, _DISCARD_BYTES))

    def _left_in_member(self) -> int:
        return len(self._ahead) + self._uninflated

    def _fill(self) -> bool:
        compressed, limit = self._peek(), _DISCARD_BYTES
        if self._inflater is None:
            if not compressed:
                return False
            self._open_member(compressed)
            limit = self._FIRST_BYTES
        data = self._inflater.decompress(compressed, limit)
        if not compressed and not data:
            raise ValueError("The archive ends within a gzip member.")
        at_member_end = self._inflater.eof
        unconsumed = (
            self._inflater.unused_data
            if at_member_end
            else self._inflater.unconsumed_tail
        )
        self._position += len(compressed) - len(unconsumed)
        self._uninflated -= len(data)
        self._ahead += data
        if at_member_end:
            self._inflater = None
        return True

    def _open_member(self, compressed: bytes) -> None:
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        magic, _, _, extra_field, size, self._uninflated = struct.unpack_from(
            _SKIPPABLE_HEADER_FORMAT, compressed.ljust(_SKIPPABLE_HEADER_BYTES)
        )
        is_skippable = (magic, extra_field) == (_GZIP_WITH_EXTRA, _SKIP_FIELD)
        self._member_end = self._position + size if is_skippable else 0
