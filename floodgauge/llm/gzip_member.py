"""Block-by-block decompression of a gzip member of any size, up to any truncation or corruption."""

from __future__ import annotations

import bisect
import io
import math
import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO, NamedTuple

_READ_BYTES = 1 << 13
_BLOCK_BYTES = 1 << 24


class _BlockCheckpoint(NamedTuple):
    """The decompressed offset, file position and zlib state (about 40 kB) at a block's start."""

    offset: int
    position: int
    inflater: Any

    def resume(self) -> Any:
        return self.inflater.copy() if self.inflater else zlib.decompressobj(wbits=31)


class GzipMember:
    """The gzip member at file position ``start``.

    An initial scan sets ``size`` (decompressed bytes), ``end`` (file position) and ``fault`` (the
    error, if any). It also checkpoints each block, so blocks can be decompressed again in any order.
    """

    def __init__(self, file: BinaryIO, start: int):
        self._file = file
        self._marks = [_BlockCheckpoint(0, start, None)]
        self._bytewise_from = math.inf
        self._scan()
        if self.fault == "corrupt gzip member":
            # A failed decompress call returns no output, so retry its input one byte at a time.
            self._bytewise_from = self.end
            self._scan()

    def open(self) -> BinaryIO:
        """Return the decompressed content as a seekable file object."""
        if len(self._marks) == 1:
            return io.BytesIO(self._held[0])
        return io.BufferedReader(_MemberReader(self))

    def bytes_from(self, offset: int) -> memoryview:
        """Return the content from ``offset`` to the end of its block, using a 2-block LRU cache."""
        block_index = self._block_at(offset)
        checkpoint = self._marks[block_index]
        if (block := self._held.pop(block_index, None)) is None:
            end = (
                self._marks[block_index + 1].offset
                if block_index + 1 < len(self._marks)
                else self.size
            )
            chunks = self._steps(
                checkpoint.resume(), checkpoint.position, self._bytewise_from
            )
            block = bytearray()
            while checkpoint.offset + len(block) < end:
                block += next(chunks)[0]
        self._held = dict([*list(self._held.items())[-1:], (block_index, block)])
        return memoryview(block)[offset - checkpoint.offset :]

    def end_of(self, size: int) -> int:
        """Return the file position to read up to in order to decompress the first ``size`` bytes."""
        checkpoint = self._marks[self._block_at(size - 1)]

        def find_last_read_start(bytewise_from: float) -> int:
            offset = checkpoint.offset
            start = checkpoint.position
            for content, position in self._steps(
                checkpoint.resume(), start, bytewise_from
            ):
                if (offset := offset + len(content)) >= size:
                    break
                start = position
            return start

        return (
            find_last_read_start(
                min(find_last_read_start(self._bytewise_from), self._bytewise_from)
            )
            + 1
        )

    def _block_at(self, offset: int) -> int:
        return (
            bisect.bisect_right(
                self._marks, offset, key=lambda checkpoint: checkpoint.offset
            )
            - 1
        )

    def _scan(self) -> None:
        checkpoint, block = self._marks[-1], bytearray()
        self.size, self.end, inflater = (
            checkpoint.offset,
            checkpoint.position,
            checkpoint.resume(),
        )
        try:
            for content, position in self._steps(
                inflater, checkpoint.position, self._bytewise_from
            ):
                block += content
                self.size, self.end = self.size + len(content), position
                if len(block) >= _BLOCK_BYTES:
                    self._marks.append(
                        _BlockCheckpoint(self.size, position, inflater.copy())
                    )
                    block = bytearray()
            self.fault = None if inflater.eof else "truncated"
        except zlib.error:
            self.fault = "corrupt gzip member"
        self._held = {len(self._marks) - 1: block}

    def _steps(
        self, inflater: Any, position: int, bytewise_from: float
    ) -> Iterator[tuple[bytes, int]]:
        """Yield the decompressed bytes and the ending file position of each read."""
        self._file.seek(position)
        while not inflater.eof:
            if not (
                compressed := self._file.read(
                    _READ_BYTES if position < bytewise_from else 1
                )
            ):
                return
            content = inflater.decompress(compressed)
            position += len(compressed) - len(inflater.unused_data)
            yield content, position


class _MemberReader(io.RawIOBase):
    def __init__(self, member: GzipMember):
        self._member, self._offset = member, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._offset = offset + (0, self._offset, self._member.size)[whence]
        return self._offset

    def readinto(self, buffer: memoryview) -> int:
        content = self._member.bytes_from(self._offset)[: len(buffer)]
        buffer[: len(content)] = content
        self._offset += len(content)
        return len(content)
