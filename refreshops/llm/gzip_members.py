"""Read multi-member gzip files, skipping corrupt members without losing the rest of the file."""

import io
import re
import zlib
from collections.abc import Iterator

GZIP_MAGIC_PATTERN = re.compile(b"\x1f\x8b\x08")

# zlib copies all unused input at the end of each member, so feed it small chunks.
_READ_AHEAD_BYTES = 4 << 10
_MAX_BUFFERED_BYTES = 32 << 20


class VerifiedMemberReader(io.RawIOBase):
    """Reader for gzip members with valid checksums; ``gaps`` records where members were skipped.

    Output is buffered until its checksum is verified. Two exceptions support files compressed as a
    single member: a member over 32 MB is streamed in chunks before verification, and a truncated
    single-member file returns its partial content.
    """

    def __init__(self, compressed: memoryview):
        self.gaps: set[int] = set()
        self._packed, self._member_at = compressed, {0: 0}
        self.seek(0)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def seek(self, position: int, whence: int = io.SEEK_SET) -> int:
        """Seek to an absolute position, decompressing from the closest known member start."""
        if whence != io.SEEK_SET:
            raise io.UnsupportedOperation("positions count from the start")
        self._position = next(
            offset for offset in reversed(self._member_at) if offset <= position
        )
        self._pieces = filter(None, self._inflated(self._member_at[self._position]))
        self._piece = memoryview(b"")
        while self._position < position and self._take(position - self._position):
            pass
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = self._take(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def _take(self, max_bytes: int) -> memoryview:
        chunk = self._piece or memoryview(next(self._pieces, b""))
        data, self._piece = chunk[:max_bytes], chunk[max_bytes:]
        self._position += len(data)
        return data

    def _inflated(self, start: int) -> Iterator[bytearray]:
        while start < len(self._packed):
            self._member_at.setdefault(self._position, start)
            decompressor = zlib.decompressobj(wbits=31)
            end = start
            buffer = bytearray()
            try:
                while not decompressor.eof and (
                    chunk := self._packed[end : end + _READ_AHEAD_BYTES]
                ):
                    if len(buffer) > _MAX_BUFFERED_BYTES:
                        yield buffer
                        buffer = bytearray()
                    buffer += decompressor.decompress(chunk)
                    end += len(chunk)
            except zlib.error:
                buffer.clear()
            if decompressor.eof:
                yield buffer
                start = end - len(decompressor.unused_data)
                continue
            next_header = GZIP_MAGIC_PATTERN.search(self._packed, start + 1)
            next_start = next_header.start() if next_header else len(self._packed)
            if not start and not next_header:
                yield buffer
            # Zero padding, as added by tape storage, does not count as corruption.
            if any(self._packed[start:next_start]):
                self.gaps.add(self._position)
            start = next_start
