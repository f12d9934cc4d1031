"""Token files in the Zstandard seekable format, with one independent frame per document.

File layout (all values are little-endian):

1. one frame per document, containing its token IDs as 2- or 4-byte unsigned integers;
2. a skippable frame containing that byte width (4 bytes) and the document IDs (8 bytes each);
3. the seek table: a skippable frame containing each preceding frame's compressed size, decompressed
   size and checksum, followed by the frame count, a descriptor and a magic number.

Any Zstandard decoder can therefore decompress the file to a plain stream of token IDs.
"""

from __future__ import annotations

from array import array
from struct import calcsize, pack, unpack, unpack_from

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest
from zstandard import ZstdDecompressor, ZstdError

from emberfit.llm.batches import lengths_to_offsets
from emberfit.llm.shards import FileFormat

# Magic numbers and the descriptor for a seek table with checksums, as defined by the format spec.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
DOCUMENT_INDEX_MAGIC = 0x184D2A50

FRAME_HEAD, ENTRY, FOOTER = "<II", "<III", "<IBI"
FRAME_HEAD_BYTES, ENTRY_BYTES, FOOTER_BYTES = map(calcsize, (FRAME_HEAD, ENTRY, FOOTER))


def checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableFormat(FileFormat):
    """Builds the seek table as frames are written."""

    suffix = ".tokens.zst"

    def __init__(self, byte_width: int):
        self._width = byte_width
        self._entries = bytearray()
        self._doc_ids = array("q")

    def note(self, row: dict) -> None:
        sizes = len(row["record"]), row["units"] * self._width
        self._entries += pack(ENTRY, *sizes, row["checksum"])
        self._doc_ids.append(row["id"])

    def trailer(self) -> bytes:
        index_payload = (
            pack("<I", self._width) + np.array(self._doc_ids, "<i8").tobytes()
        )
        index_frame = (
            pack(FRAME_HEAD, DOCUMENT_INDEX_MAGIC, len(index_payload)) + index_payload
        )
        seek_table = self._entries + pack(ENTRY, len(index_frame), 0, checksum(b""))
        seek_table += pack(FOOTER, len(self._doc_ids) + 1, HAS_CHECKSUMS, FOOTER_MAGIC)
        return (
            index_frame
            + pack(FRAME_HEAD, SEEK_TABLE_MAGIC, len(seek_table))
            + seek_table
        )


class TokenFile:
    """Random-access reader for an open token file. Initialization reads only the last two frames.

    ``doc_ids`` is sorted ascending, and ``starts`` holds each document's token offset in the file.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = ZstdDecompressor()
        table_end = file.size() - FOOTER_BYTES
        num_frames, descriptor, magic = unpack(
            FOOTER, file.read_at(FOOTER_BYTES, table_end)
        )
        if (descriptor, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        seek_table = file.read_at(
            num_frames * ENTRY_BYTES, table_end - num_frames * ENTRY_BYTES
        )
        compressed_sizes, decompressed_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._offsets = lengths_to_offsets(compressed_sizes).tolist()
        index_frame = self._frame(num_frames - 1)
        (byte_width,) = unpack_from("<I", index_frame, FRAME_HEAD_BYTES)
        self._type = f"<u{byte_width}"
        self.doc_ids = np.frombuffer(
            index_frame, "<i8", offset=FRAME_HEAD_BYTES + 4
        ).copy()
        self.starts = lengths_to_offsets(decompressed_sizes[:-1] // byte_width)

    def ids_at(self, index: int) -> np.ndarray:
        """Decompress the document at ``index``, verify its checksum and return its token IDs."""
        try:
            content = self._decompressor.decompress(self._frame(index))
        except ZstdError as error:
            raise ValueError(
                f"the frame of document {self.doc_ids[index]} is damaged"
            ) from error
        if checksum(content) != self._checksums[index]:
            raise ValueError(f"the frame of document {self.doc_ids[index]} is damaged")
        return np.frombuffer(content, self._type)

    def _frame(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2]
        return self._file.read_at(end - start, start)
