"""Random-access reads and searches in bounded memory, over a file or one of its decompressed gzip members."""

from __future__ import annotations

import re
import zlib
from abc import ABC, abstractmethod
from bisect import bisect_right
from contextlib import suppress
from copy import copy
from dataclasses import dataclass

import pyarrow as pa

READ_BYTES = 4 << 20
INFLATE_BYTES = 4 << 10
SEARCH_BYTES, LONGEST_PATTERN = 16 << 10, 16
GZIP_WINDOW = 16 + zlib.MAX_WBITS


class ByteSource(ABC):
    """A random-access byte source whose length need not be known in advance."""

    _marked = 0

    @abstractmethod
    def read(self, offset: int, length: int) -> bytes:
        """Read ``length`` bytes at ``offset``, returning fewer only at the end of the source."""

    def mark(self, offset: int) -> None:
        """Declare that nothing before ``offset`` will be read again. Call immediately after a read at that offset."""
        self._marked = offset

    def find(
        self, pattern: re.Pattern[bytes], start: int, stop: float = float("inf")
    ) -> int:
        """Return the offset of a short pattern's first match, or else the earlier of ``stop`` and the end of input."""
        while start < stop and (
            chunk := self.read(start, SEARCH_BYTES + LONGEST_PATTERN)
        ):
            if (match := pattern.search(chunk)) and match.start() < SEARCH_BYTES:
                return min(start + match.start(), stop)
            start += min(len(chunk), SEARCH_BYTES)
        return min(start, stop)


class FileSource(ByteSource):
    """A file-backed byte source with a single read buffer."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._start = 0
        self._buffer = b""

    def read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        if length <= 0:
            return b""
        if offset < self._start or offset + length > self._start + len(self._buffer):
            self._start, self._buffer = offset, self._file.read_at(
                max(length, READ_BYTES), offset
            )
        return self._buffer[offset - self._start : offset - self._start + length]


@dataclass
class _InflateState:
    """Decompression state of a gzip member. ``window`` buffers the decompressed bytes from offset ``start``.

    ``steps`` holds the starting (decompressed offset, file offset) of each inflate call that filled the window.
    """

    inflater: zlib._Decompress
    consumed: int
    start: int
    window: bytearray
    steps: list[tuple[int, int]]
    error: str | None = None

    def copy(self) -> _InflateState:
        return _InflateState(*map(copy, vars(self).values()))


class GzipMember(ByteSource):
    """The decompressed content of the gzip member at a file offset, up to the first decompression error.

    Only a sliding window is buffered. The state is saved before the marked offset is evicted, so reads can rewind.
    """

    def __init__(self, file: ByteSource, offset: int):
        self._file, self._saved = file, None
        self._now = _InflateState(
            zlib.decompressobj(GZIP_WINDOW), offset, 0, bytearray(), []
        )

    @property
    def consumed(self) -> int:
        """The file offset reached so far. Once a valid member is fully read, this is its end offset."""
        return self._now.consumed

    @property
    def failure(self) -> str | None:
        """The error encountered while reading, if any: ``truncated`` or ``bad_gzip``."""
        return self._now.error and (
            "truncated" if self._now.error == "truncated" else "bad_gzip"
        )

    @property
    def is_corrupt(self) -> bool:
        """Whether the member decompressed completely but failed its checksum."""
        return "incorrect data check" in (self._now.error or "")

    def file_offset(self, offset: int) -> int:
        """Map a decompressed offset within the window to a file offset shortly before the input that produced it."""
        steps = self._now.steps
        return steps[max(bisect_right(steps, (offset,)) - 1, 0)][1]

    def read(self, offset: int, length: int) -> bytes:
        if offset < self._now.start:
            self._now = self._saved.copy()
        state = self._now
        while state.start + len(state.window) < offset + length and not (
            state.inflater.eof or state.error
        ):
            self._inflate()
            evictable_bytes = min(offset - state.start, len(state.window)) - READ_BYTES
            if evictable_bytes > READ_BYTES:
                if state.start <= self._marked < state.start + evictable_bytes:
                    self._saved = state.copy()
                state.start += evictable_bytes
                del (
                    state.window[:evictable_bytes],
                    state.steps[: bisect_right(state.steps, (state.start,)) - 1],
                )
        return bytes(state.window[offset - state.start : offset - state.start + length])

    def _inflate(self) -> None:
        state = self._now
        compressed = self._file.read(state.consumed, INFLATE_BYTES)
        saved_inflater = state.inflater.copy()
        state.steps.append((state.start + len(state.window), state.consumed))
        try:
            state.window += state.inflater.decompress(compressed)
            state.consumed += len(compressed) - len(state.inflater.unused_data)
            state.error = None if compressed else "truncated"
        except zlib.error as error:
            state.error = str(error)
            # A failed call returns no output, so retry byte by byte to recover the data before the corruption.
            with suppress(zlib.error):
                for index in range(len(compressed)):
                    state.window += saved_inflater.decompress(
                        compressed[index : index + 1]
                    )
                    state.consumed += 1
