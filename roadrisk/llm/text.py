"""Hash words and substrings of whole Arrow text columns with numpy.

Texts are handled as UTF-8 bytes.  A column is walked in runs of whole rows of
about a megabyte, so memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_numbers(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * _STEP)


BYTE_CODES = random_numbers(1, 256)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]

#: True for the bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class SubstringHasher:
    """Polynomial hashes of any substrings of a byte run, modulo 2**64."""

    _up = _powers(_BASE, 1 << 16)
    _down = _powers(_BASE_INVERSE, 1 << 16)

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        cls = SubstringHasher
        if len(data) >= len(cls._up):
            cls._up = _powers(_BASE, len(data) + len(data) // 4 + 1)
            cls._down = _powers(_BASE_INVERSE, len(cls._up))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * cls._up[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * SubstringHasher._down[starts])


def runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, row offsets) for runs of whole rows; a null counts as an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + run_bytes, "right")) - 1)
        yield data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray,
          separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a run, and the first word of each row (one more entry than rows)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def pack(data: bytes) -> bytes:
    """Bytes compressed with zstd, behind their length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpack(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)


def packed(text: Column) -> Column:
    """A text in the form of :func:`pack`, for shuffles of whole texts; a null stays null."""

    @F.arrow_udf("binary")
    def pack_all(texts: pa.Array) -> pa.Array:
        return pa.array([None if x is None else pack(x) for x in texts.cast(pa.large_binary()).to_pylist()], pa.binary())

    return pack_all(text)
