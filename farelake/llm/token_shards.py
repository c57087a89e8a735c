"""Token shard file format: fixed-size blocks of token IDs as compressed planes, plus an index.

    chunk 0 .. chunk n-1   one block of IDs each, stored as one zstandard frame per plane
    documents              one frame of int64 triples: doc_id, null flag, n_tokens
    chunk index            one frame of int64: start offset of each chunk's planes, then end offset
    trailer                sizes of the two frames, IDs per block, bits per plane, magic bytes

A plane holds the same byte or bit position of every ID in a block. High-order planes are nearly
constant and compress to a few bytes, so one format suits any vocabulary. Integers are little-endian.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from farelake.llm.batches import lengths_to_offsets
from farelake.llm.bpe import TOKEN_ID_DTYPE

_MAGIC = b"TOKPLANE"
_TRAILER_FORMAT = "<QQII8s"
_ID_BITS = 32
_INDEX_DTYPE = np.dtype("<i8")
_COMPRESSION_LEVEL = 1


def to_planes(block: np.ndarray, plane_bits: int) -> np.ndarray:
    """Transpose token IDs into 4 byte planes or 32 bit planes, least significant first."""
    planes = np.ascontiguousarray(
        block.view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T
    )
    if plane_bits == 8:
        return planes
    return np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)


def from_planes(planes: np.ndarray, n_tokens: int) -> np.ndarray:
    """Reconstruct `n_tokens` token IDs from the output of `to_planes`."""
    if len(planes) == _ID_BITS:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=n_tokens), axis=0, bitorder="little"
        )
    return np.stack(planes, axis=1).view(TOKEN_ID_DTYPE).ravel()


class ShardWriter:
    """Streaming writer for one shard. Buffers less than one block of token IDs between calls."""

    def __init__(self, stream: pa.NativeFile, block_ids: int, plane_bits: int):
        self._stream = stream
        self._block_ids = block_ids
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, write_checksum=True
        )
        self._waiting = np.zeros(0, TOKEN_ID_DTYPE)
        self._plane_sizes: list[int] = []
        self._documents: list[np.ndarray] = []
        self.n_tokens = self.n_docs = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given as a flat array of token IDs and their document offsets."""
        null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
        self._documents.append(
            np.column_stack([doc_ids.fill_null(0), null_mask, np.diff(offsets)])
        )
        self.n_tokens += len(token_ids)
        self.n_docs += len(doc_ids)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._block_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush any remaining partial block and write the footer."""
        if len(self._waiting):
            self._write_chunk()
        tables = np.concatenate(self._documents), lengths_to_offsets(self._plane_sizes)
        sizes = [self._write_frame(table.astype(_INDEX_DTYPE)) for table in tables]
        self._stream.write(
            struct.pack(
                _TRAILER_FORMAT, *sizes, self._block_ids, self._plane_bits, _MAGIC
            )
        )

    def _write_chunk(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        self._plane_sizes.extend(
            map(self._write_frame, to_planes(block, self._plane_bits))
        )

    def _write_frame(self, values: np.ndarray) -> int:
        return self._stream.write(self._compressor.compress(values.tobytes()))


class ShardReader:
    """Random-access shard reader. Document `doc_ids[i]` spans tokens `bounds[i]:bounds[i + 1]`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = file.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = (
            file.read_at(struct.calcsize(_TRAILER_FORMAT), trailer_offset)
            if trailer_offset >= 0
            else b""
        )
        if not trailer.endswith(_MAGIC):
            raise ValueError("Not a complete token file")
        documents_size, index_size, self._block_ids, plane_bits, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._planes = _ID_BITS // plane_bits
        index_offset = trailer_offset - index_size
        footer = self._read_frames(
            np.array([index_offset - documents_size, index_offset, trailer_offset])
        )
        documents, self._index = (frame.view(_INDEX_DTYPE) for frame in footer)
        doc_ids, null_mask, lengths = documents.reshape(-1, 3).T
        self.doc_ids = pa.array(doc_ids, mask=null_mask == 1)
        self.bounds = lengths_to_offsets(lengths)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token IDs in `[start, stop)`, fetching only the chunks that contain them."""
        start_chunk = start // self._block_ids
        stop_chunk = -(-stop // self._block_ids)
        token_ids = np.concatenate(
            [
                np.zeros(0, TOKEN_ID_DTYPE),
                *map(self._read_chunk, range(start_chunk, stop_chunk)),
            ]
        )
        return token_ids[start - start_chunk * self._block_ids :][: stop - start]

    def _read_chunk(self, chunk_index: int) -> np.ndarray:
        planes = self._read_frames(
            self._index[chunk_index * self._planes :][: self._planes + 1]
        )
        n_tokens = min(self._block_ids, self.bounds[-1] - chunk_index * self._block_ids)
        return from_planes(np.stack(planes), n_tokens)

    def _read_frames(self, offsets: np.ndarray) -> list[np.ndarray]:
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        frames = np.split(data, offsets[1:-1] - offsets[0])
        return [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
