"""Binary file format for token ids, bit-packed at the minimum width the vocabulary allows.

All numbers are little-endian::

    blocks           ids of ``bits`` bits each, least significant bit first; every block is byte-aligned
    block table      per block, plus an end sentinel: token offset and byte offset (2 x int64)
    document table   per document: id (int64), id validity flag (1 byte), token offset (int64)
    trailer          bit width, block count, document count (3 x int64), then the 8 bytes of ``MAGIC``

Readers locate the blocks for a token range by binary search and fetch only those blocks.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

MAGIC = b"BITPACK1"
BLOCK_IDS = 1 << 16
_TRAILER = struct.Struct("<qqq8s")
_BLOCK_DTYPE = np.dtype([("start", "<i8"), ("offset", "<i8")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("start", "<i8")])


def min_bit_width(id_count: int) -> int:
    """Return the minimum number of bits needed to store any id below ``id_count``."""
    return max(1, (id_count - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids at a width of ``bits`` (1 to 32)."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"the id {ids.max()} does not fit in {bits} bits")
    # Groups of eight ids are byte-aligned, so each lane has the same shift in every group.
    groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        shifted = (groups[:, lane].astype("<u8") << shift).view(np.uint8).reshape(-1, 8)
        for byte in range((shift + bits + 7) // 8):
            packed[:, byte_offset + byte] |= shifted[:, byte]
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of ``pack_bits``."""
    groups = np.empty(((count + 7) // 8, 8), "<u4")
    padded = packed + bytes(bits + 8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(groups), "<u8", padded, byte_offset, (bits,))
        groups[:, lane] = (words >> shift) & ((1 << bits) - 1)
    return groups.ravel()[:count]


class TokenFileWriter:
    """Streaming token file writer. Only the block and document tables are buffered until ``finish``."""

    def __init__(self, sink: BinaryIO, bits: int, block_ids: int = BLOCK_IDS):
        self._sink = sink
        self._bits = bits
        self._block_ids = block_ids
        self._blocks = [(0, 0)]
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]
        self.n_documents = self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents whose token ids are delimited by ``offsets``."""
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            has_id,
            self.n_tokens + offsets[:-1],
        ]
        self._documents.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
        self.n_documents += len(doc_ids)
        for start in range(0, len(token_ids), self._block_ids):
            block = token_ids[start : start + self._block_ids]
            self._sink.write(pack_bits(block, self._bits))
            self.n_tokens += len(block)
            self._blocks.append((self.n_tokens, self._sink.tell()))

    def finish(self) -> None:
        self._sink.write(np.array(self._blocks, _BLOCK_DTYPE).tobytes())
        self._sink.write(np.concatenate(self._documents).tobytes())
        self._sink.write(
            _TRAILER.pack(self._bits, len(self._blocks) - 1, self.n_documents, MAGIC)
        )


class TokenFileReader:
    """Random-access reader. Document i has id ``doc_ids[i]`` and spans ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer_offset = source.size() - _TRAILER.size
        trailer = source.read_at(_TRAILER.size, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("not a token file, or one that was cut short")
        self.bits, n_blocks, n_documents, _ = _TRAILER.unpack(trailer)
        tables_size = (
            n_blocks + 1
        ) * _BLOCK_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        tables = source.read_at(tables_size, trailer_offset - tables_size)
        blocks = np.frombuffer(tables, _BLOCK_DTYPE, n_blocks + 1)
        documents = np.frombuffer(tables[blocks.nbytes :], _DOCUMENT_DTYPE)
        self._block_starts = blocks["start"].copy()
        self._block_offsets = blocks["offset"].tolist()
        self.n_tokens = int(self._block_starts[-1])
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.offsets = np.append(documents["start"], self.n_tokens)

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the offset range ``[start, end)``."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(
                f"ids {start} to {end} lie outside the file's {self.n_tokens}"
            )
        starts = self._block_starts
        offsets = self._block_offsets
        first_block = np.searchsorted(starts, start, side="right") - 1
        chunks = [np.empty(0, "<u4")]
        for block in range(first_block, np.searchsorted(starts, end)):
            packed = self._source.read_at(
                offsets[block + 1] - offsets[block], offsets[block]
            )
            chunks.append(
                unpack_bits(packed, self.bits, starts[block + 1] - starts[block])
            )
        return np.concatenate(chunks)[
            start - starts[first_block] : end - starts[first_block]
        ]
