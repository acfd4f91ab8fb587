"""The Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard decoder can read these files sequentially. Decoders that support the seek table also
get random access to individual frames.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and binary layouts defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its seek table, index or headers."""


class SeekableWriter:
    """Appends compressed frames to a stream, each with a content checksum."""

    def __init__(self, stream: pa.NativeFile, level: int = 3):
        self._stream, self._entries = stream, []
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)

    def add_frame(self, content: bytes) -> int:
        """Write one frame and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stream.write(_SKIPPABLE_HEADER.pack(SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Reads individual frames using the seek table at the end of the file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER.size
        if table_end < 0:
            raise CorruptArchiveError("the file is too short to have a seek table")
        n_frames, flags, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
        table_size = n_frames * _ENTRY.size
        if magic != SEEKABLE_MAGIC or flags or table_size > table_end:
            raise CorruptArchiveError("the file does not end in a plain seek table")
        entries = _ENTRY.iter_unpack(file.read_at(table_size, table_end - table_size))
        self._starts = list(accumulate((size for size, _ in entries), initial=0))

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        start = self._starts[index]
        end = self._starts[index + 1]
        try:
            return self._decompressor.decompress(self._file.read_at(end - start, start))
        except zstandard.ZstdError as error:
            raise CorruptArchiveError(f"frame {index} is damaged") from error
