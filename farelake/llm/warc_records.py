"""Byte-level parsing of WARC records, stored uncompressed or as one gzip member per record."""

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

RECORD_END = b"\r\n\r\n"

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_LINES_PATTERN = re.compile(
    rb"WARC/1\.\d\r\n(?:(?:[^\s:]+:|[ \t])[^\r\n]*\r\n)*+"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"(?i)\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n"
)
_LINE_FOLDING_PATTERN = re.compile(r"\r\n[ \t]+")
_READ_BYTES = 4096


class Split:
    """An archive's byte range from `start` to `stop`. A record starting in it may end past `stop`."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file = file
        self._size = file.size()
        self._start = start
        self._stop = stop
        self._zipped = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._magic = _GZIP_MAGIC if self._zipped else _PLAIN_MAGIC
        self._data = file.read_at(stop - start + len(self._magic) - 1, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offsets of each complete candidate record."""
        for magic_match in re.finditer(re.escape(self._magic), self._data):
            offset = self._start + magic_match.start()
            next_offset = (
                self._inflate(offset) if self._zipped else self._plain_end(offset)
            )
            if next_offset:
                yield offset, next_offset

    def records(self) -> Iterator[tuple[int, bytes]]:
        """Yield the offset and bytes of each record from `start`, stopping if the chain breaks."""
        offset = self._start
        while offset < self._stop:
            chunks: list[bytes] = []
            next_offset = (
                self._inflate(offset, chunks)
                if self._zipped
                else self._plain_end(offset)
            )
            if not next_offset:
                return
            record = (
                b"".join(chunks)
                if self._zipped
                else self._read(offset, next_offset - offset)
            )
            yield offset, record
            offset = next_offset

    def _read(self, offset: int, size: int) -> bytes:
        buffer_offset = offset - self._start
        if buffer_offset + size <= len(self._data):
            return self._data[buffer_offset : buffer_offset + size]
        return self._file.read_at(size, offset) if offset < self._size else b""

    def _plain_end(self, offset: int) -> int | None:
        read_size = _READ_BYTES
        while header_match := _HEADER_LINES_PATTERN.match(
            data := self._read(offset, read_size)
        ):
            if data.startswith(b"\r\n", header_match.end()):
                if not (
                    length_match := _CONTENT_LENGTH_PATTERN.search(header_match[0])
                ):
                    break
                block_end = offset + header_match.end() + 2 + int(length_match[1])
                is_terminated = self._read(block_end, len(RECORD_END)) == RECORD_END
                return block_end + len(RECORD_END) if is_terminated else None
            if len(data) < read_size or b"\n" in data[header_match.end() :]:
                break
            read_size *= 8
        return None

    def _inflate(self, offset: int, chunks: list[bytes] | None = None) -> int | None:
        decompressor = zlib.decompressobj(wbits=31)
        while not decompressor.eof:
            if not (data := self._read(offset, _READ_BYTES)):
                return None
            try:
                chunk = decompressor.decompress(data)
            except zlib.error:
                return None
            if chunks is not None:
                chunks.append(chunk)
            offset += len(data)
        return offset - len(decompressor.unused_data)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its header fields, keyed by lowercase name, and its content block."""
    header, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = _LINE_FOLDING_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in parts}
    length = int(fields.get("content-length", len(rest)))
    if not version.startswith("WARC/") or rest[length:] != RECORD_END:
        raise ValueError("A gzip member must hold exactly one WARC record")
    return fields, rest[:length]
