"""Shard file format: fixed-size chunks of token ids, split into separately compressed bit or byte planes.

A plane holds the same bit or byte of every id in a chunk. Low ids are the most frequent, so the high planes
compress far better than the raw ids. Planes above a chunk's maximum id are omitted. The file layout is::

    magic | chunks | chunk index | document table | trailer

A chunk holds one Zstandard frame per plane, least significant first. The chunk index stores each chunk's
``offset``, ``n_ids`` and ``plane_sizes``, and the document table stores each ``doc_id`` and ``n_tokens``; both
are Arrow IPC streams. The trailer stores their offsets, the ids per chunk, the bits per plane, and the magic bytes.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from meteolake.llm.tokenizer import TOKEN_ID_DTYPE

MAGIC = b"IDPLANE1"
PLANE_BITS = (1, 8)

_TRAILER = struct.Struct("<QQQQ8s")
_INDEX_SCHEMA = pa.schema(
    {"offset": pa.int64(), "n_ids": pa.int64(), "plane_sizes": pa.list_(pa.int64())}
)


class ShardWriter:
    """Writes documents to an open shard file, buffering less than one chunk of token ids between calls."""

    def __init__(
        self, file: pa.NativeFile, chunk_ids: int, plane_bits: int, level: int
    ):
        self._file = file
        self._chunk_ids = chunk_ids
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._waiting = np.zeros(0, TOKEN_ID_DTYPE)
        self._index: list[dict] = []
        self._documents: list[pa.RecordBatch] = []
        self.n_documents = self.n_tokens = 0
        file.write(MAGIC)

    def add(
        self, doc_ids: pa.Array, n_tokens: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and concatenated token ids."""
        # Copy doc_ids, since a slice would keep its whole parent batch in memory, including the texts.
        self._documents.append(
            pa.record_batch(
                {"doc_id": pa.concat_arrays([doc_ids]), "n_tokens": n_tokens}
            )
        )
        self.n_documents, self.n_tokens = self.n_documents + len(
            doc_ids
        ), self.n_tokens + len(token_ids)
        self._waiting = np.append(self._waiting, token_ids)
        while len(self._waiting) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush the last chunk, then write the chunk index, document table and trailer."""
        if len(self._waiting):
            self._write_chunk()
        offsets = []
        for table in (
            pa.Table.from_pylist(self._index, _INDEX_SCHEMA),
            pa.Table.from_batches(self._documents),
        ):
            offsets.append(self._file.tell())
            buffer = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                buffer, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as stream:
                stream.write_table(table.combine_chunks())
            self._file.write(buffer.getvalue())
        self._file.write(
            _TRAILER.pack(*offsets, self._chunk_ids, self._plane_bits, MAGIC)
        )

    def _write_chunk(self) -> None:
        token_ids, self._waiting = np.split(self._waiting, [self._chunk_ids])
        planes = [
            (token_ids >> shift).astype(np.uint8)
            for shift in range(0, int(token_ids.max()).bit_length(), self._plane_bits)
        ]
        if self._plane_bits == 1:
            planes = [np.packbits(plane & 1) for plane in planes]
        frames = [self._compressor.compress(plane) for plane in planes]
        self._index.append(
            {
                "offset": self._file.tell(),
                "n_ids": len(token_ids),
                "plane_sizes": list(map(len, frames)),
            }
        )
        self._file.write(b"".join(frames))


class ShardReader:
    """Reads any range of token ids from an open shard file, decompressing only the chunks that overlap it."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = max(0, file.size() - _TRAILER.size)
        trailer = file.read_at(_TRAILER.size, trailer_offset)
        if len(trailer) < _TRAILER.size or not trailer.endswith(MAGIC):
            raise ValueError("The file is not a complete token shard.")
        index_offset, documents_offset, self._chunk_ids, self._plane_bits, _ = (
            _TRAILER.unpack(trailer)
        )
        self._index = (
            pa.ipc.open_stream(
                file.read_at(documents_offset - index_offset, index_offset)
            )
            .read_all()
            .to_pylist()
        )
        self.documents = pa.ipc.open_stream(
            file.read_at(trailer_offset - documents_offset, documents_offset)
        ).read_next_batch()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids from position ``start`` (inclusive) to ``stop`` (exclusive)."""
        first_chunk, offset_in_chunk = divmod(start, self._chunk_ids)
        chunks = [
            self._read_chunk(**entry)
            for entry in self._index[first_chunk : -(-stop // self._chunk_ids)]
        ]
        return np.concatenate([np.zeros(0, TOKEN_ID_DTYPE), *chunks])[
            offset_in_chunk : offset_in_chunk + stop - start
        ]

    def _read_chunk(
        self, offset: int, n_ids: int, plane_sizes: list[int]
    ) -> np.ndarray:
        frames = pa.BufferReader(self._file.read_at(sum(plane_sizes), offset))
        token_ids = np.zeros(n_ids, TOKEN_ID_DTYPE)
        for plane_index, size in enumerate(plane_sizes):
            plane = np.frombuffer(
                self._decompressor.decompress(frames.read(size)), np.uint8
            )
            if self._plane_bits == 1:
                plane = np.unpackbits(plane, count=n_ids)
            token_ids |= plane.astype(TOKEN_ID_DTYPE) << plane_index * self._plane_bits
        return token_ids
