"""Whole columns of text as one byte array, so numpy can scan many documents at once.

Functions here run inside Arrow tasks. A batch is cut into pieces of bounded
size first, because the scans hold several eight-byte values per text byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS = {_MULTIPLIER: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def pieces(batches: Iterable[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes in ``column``; one longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        before = np.cumsum(sizes) - sizes
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(before, before[start] + limit)))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # workers live on after their task, beside those of other stages


def flat(column: pa.Array, separator: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, each followed by ``separator``, and the bounds of each text.

    Text ``i`` with its separator is ``data[bounds[i]:bounds[i + 1]]``. Null is an empty text.
    """
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    if separator:
        texts = pc.binary_join_element_wise(texts, pa.scalar(separator, pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    values = texts.buffers()[2]
    data = np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]] if values else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _powers(base: int, count: int) -> np.ndarray:
    known = _POWERS[base]
    if len(known) < count:
        steps = np.full(1 << count.bit_length(), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if count <= 2 * PIECE_BYTES:  # those of a very long text are not kept for the life of the worker
            _POWERS[base] = known
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class SpanHashes:
    """64-bit hashes of any byte spans of one array; equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        terms = _BYTE_VALUES[data]
        terms *= _powers(_MULTIPLIER, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._inverse = _powers(_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hashes of the spans of ``width`` bytes at every start."""
        count = len(self._sums) - width
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:count]) * self._inverse[:count] + np.uint64(width))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers ``starts[i] .. starts[i] + lengths[i] - 1`` of every i, one after another."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shift + np.arange(total, dtype=np.int64)


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds ``data[bounds[i]:bounds[i + 1]]`` (bounds in bytes)."""
    large = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    )
    return large.cast(pa.binary())


def pack(values: np.ndarray, width: int = 4) -> bytes:
    """Non-negative integers of at most ``width`` bytes as compressed byte planes, led by their count."""
    planes = np.ascontiguousarray(values, f"u{width}").view(np.uint8).reshape(-1, width).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(blob: bytes, width: int = 4) -> np.ndarray:
    count = int.from_bytes(blob[:8], "little")
    raw = pa.decompress(blob[8:], decompressed_size=width * count, codec="zstd", asbytes=True) if count else b""
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, count).T).view(f"u{width}").reshape(count)
